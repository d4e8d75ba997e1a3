"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from boutframe.llm.arrays import slice_by_size

TOKENIZER_FILE = "word_bpe_49k.json"

_BYTES_PER_BATCH = 1_000_000
_PLAIN_WORD = r"^(?P<stem>[A-Za-z]+)(?P<mark>[.,]?)$"
_PROBE_TEXT = " Plain  words,\tUnheardofword.\nand THEIR\v\fends., café's,\r\n12.5 x"


def default_tokenizer_path() -> str:
    """Return the tokenizer file path under the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. It is serialised with the job, so executors do not need the file."""
    return Path(path).read_text("utf-8")


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    If a tokenizer ignores whitespace and case and splits punctuation from letters, a text's ids are the concatenated
    ids of its words. When a probe text confirms this, each distinct word is encoded once and cached, which is
    several times faster. Otherwise, texts are encoded whole. Frequent words tend to appear early, so the cache
    stops growing once it reaches ``memory_bytes``.
    """

    def __init__(self, definition: str, memory_bytes: int = 24 << 20):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._memory_bytes = memory_bytes
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        self._is_by_word = self._word_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == _encode_to_bytes(self._tokenizer, _PROBE_TEXT)

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all(pa.array([text])))

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
        ):
            if self._is_by_word:
                packed_ids = self._word_by_word(texts[batch_slice]).to_pylist()
            else:
                packed_ids = (
                    _encode_to_bytes(self._tokenizer, text)
                    for text in texts[batch_slice].to_pylist()
                )
            yield from (np.frombuffer(ids, np.int32) for ids in packed_ids)

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed token ids. Plain words are cached in lowercase, without a trailing period or comma."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        matches = pc.extract_regex(words.dictionary, _PLAIN_WORD)
        stems = pc.coalesce(
            pc.ascii_lower(pc.struct_field(matches, "stem")), words.dictionary
        )
        parts = pa.concat_arrays(
            [stems, pc.struct_field(matches, "mark").fill_null("")]
        ).dictionary_encode()
        ids_per_part = self._ids_of(parts.dictionary).take(parts.indices)
        ids_per_word = pc.binary_join_element_wise(
            ids_per_part[: len(stems)], ids_per_part[len(stems) :], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, ids_per_word.take(words.indices)
            ),
            b"",
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(
            pc.invert(pc.is_in(words, cache_hits["word"].combine_chunks()))
        )
        new_entries = pa.table(
            {
                "word": cache_misses,
                "ids": pa.array(
                    map(self._word_ids, cache_misses.to_pylist()), pa.binary()
                ),
            }
        )
        if len(cache_misses) and self._known.nbytes < self._memory_bytes:
            self._known = pa.concat_tables([self._known, new_entries])
            if self._known["word"].num_chunks > 1 + len(self._known) // 1_000:
                self._known = self._known.combine_chunks()
        lookup_table = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup_table["ids"]
            .take(pc.index_in(words, lookup_table["word"].combine_chunks()))
            .combine_chunks()
        )

    def _word_ids(self, word: str) -> bytes:
        if (
            word.isascii() and word.isalpha()
        ):  # no normalisation or pre-tokenization needed
            return array(
                "i", [token.id for token in self._model.tokenize(word)]
            ).tobytes()
        return _encode_to_bytes(self._tokenizer, word)


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    return array("i", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
