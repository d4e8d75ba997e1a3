"""Tests for sequence packing against naive best-fit decreasing and full-text tokenization."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boutframe.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from boutframe.llm.tokens import (
    TOKENIZER_FILE,
    Encoder,
    default_tokenizer_path,
    read_tokenizer,
)
from tests.helpers import to_records
from tests.llm.made_up_text import generate_text

EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's  İstanbul's\tΟΔΟΣ \u0301é",
    "a b c\x1cd\x85",
    "x<|endoftext|> 's 1,234.5 \0 😀\r\n",
]


def naive_bin_fills(lengths, capacity):
    bin_fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, fill in enumerate(bin_fills) if fill + length <= capacity
        ]
        if candidate_bins:
            bin_fills[max(candidate_bins, key=bin_fills.__getitem__)] += length
        else:
            bin_fills.append(length)
    return sorted(bin_fills)


@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 33))
def test_packing_plan_matches_naive_best_fit_decreasing(lengths, capacity):
    bin_fills = Counter()
    for step in best_fit_decreasing(Counter(lengths), capacity):
        for rank in range(step.pieces):
            sequence_id = step.first_sequence + rank // step.per_sequence
            assert (
                bin_fills[sequence_id]
                == step.filled + rank % step.per_sequence * step.length
            )
            bin_fills[sequence_id] += step.length
    assert sorted(bin_fills.values()) == naive_bin_fills(lengths, capacity)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        best_fit_decreasing({9: 1}, 8)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(file):
    path = default_tokenizer_path().replace(TOKENIZER_FILE, file)
    encoder = Encoder(read_tokenizer(path))
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices([*"aAsSJé\u030c'.,!1 ", "<|endoftext|>"], k=12))
        for _ in range(3_000)
    ]
    texts = [generate_text(300, 1), *EDGE_CASE_TEXTS, *random_texts]
    for text, token_ids in zip(texts, encoder.encode_all(pa.array(texts)), strict=True):
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("memory_bytes", [0, 2_000, 1 << 20])
def test_token_ids_are_independent_of_encoder_cache_size(memory_bytes):
    encoder = Encoder(read_tokenizer(default_tokenizer_path()), memory_bytes)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for seed in range(5):
        texts = [
            *EDGE_CASE_TEXTS,
            f"{generate_text(200, seed).title()}.",
            generate_text(50, seed),
        ]
        actual = [
            token_ids.tolist()
            for token_ids in encoder.encode_all(pa.array(["skipped", *texts])[1:])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_documents_round_trip_through_packed_sequences(docs_of):
    texts = [
        generate_text(5_000, 0),
        None,
        *EDGE_CASE_TEXTS,
        *(generate_text(size, size) for size in range(30)),
        *["one two"] * 40,
    ]
    packed_df = pack_documents(
        docs_of(texts), default_tokenizer_path(), sequence_length=32
    )
    pieces = sorted(to_records(packed_df), key=lambda piece: piece["piece"])
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in to_records(assemble_sequences(packed_df))
    }
    assert sorted(map(len, sequences.values())) == naive_bin_fills(
        [piece["length"] for piece in pieces], 32
    )

    reconstructed = [[] for _ in texts]
    for piece in pieces:
        token_ids = sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
        assert (
            piece["start"] == len(reconstructed[piece["doc_id"]]) == 32 * piece["piece"]
        )
        assert piece["ids_crc32"] == zlib.crc32(np.array(token_ids, "<u4"))
        reconstructed[piece["doc_id"]] += token_ids
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_empty_input_returns_no_rows(docs_of):
    assert pack_documents(docs_of([]), default_tokenizer_path()).collect() == []
