"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Each word is scored by its probability of being content, and each tag is penalised in proportion to its probability of
lying outside the content. A linear scan then finds the contiguous region with the highest total score. Probabilities
are estimated per token type from labelled pages, falling back to default priors for unseen types.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boutframe.llm.arrays import to_record_batch, iter_rows
from boutframe.llm.corpus import select_page_html, repartition_if_small
from boutframe.llm.page_tokens import Token, TokenisedPage, tokenise
from boutframe.operators.markup import PageReader

Weights = Mapping[int, tuple[int, int]]
"""``(content count, total count)`` of labelled tokens, keyed by a hash of ``(is_word, setting, name)``."""

_TAG_COST = 3.25
_DEFAULT_WORD_PROBABILITIES = {
    "plain": 0.9,
    "link": 0.3,
    "outside": 0.0001,
    "suspect": 0.0001,
    "furniture": 0.0001,
}
_DEFAULT_TEXT_TAG_CHANCE = 0.95
_DEFAULT_STORY_TAG_CHANCE = 0.9999
_PRIOR_STRENGTH = 5  # weight of the prior, as a pseudo-count of labelled tokens
_LAYOUT_TAGS = {"article", "body", "div", "html", "main", "section", "table"}
_WEIGHT_BUCKETS = 1 << 20
_TOKEN_COUNT_SCHEMA = pa.schema(
    {"slot": pa.int32(), "is_content": pa.bool_(), "tokens": pa.int64()}
)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` with the blocks of each page's top-scoring region, one per line.

    HTML entities are decoded and whitespace is collapsed. Boilerplate and link blocks inside the region are removed.
    Ties go to the earliest region. Pages are processed in linear time and never truncated. A null, empty or contentless
    page yields an empty string, and empty input returns no rows. See
    :func:`~boutframe.llm.corpus.select_page_html` for the handling of null ids, duplicate ids and extra columns.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reader = PageReader()
        for batch in batches:
            texts = [
                select_main_text(parse_page(html, reader).tokens, weights)
                for (html,) in iter_rows(batch, "html")
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    extracted = repartition_if_small(select_page_html(pages), "page_id").mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def label_pages_from_markup(pages: DataFrame, max_pages: int = 2_000) -> DataFrame:
    """Return ``(html, text)`` for sampled pages that mark their content with an ``article`` or ``main`` element.

    These weak labels are a substitute for hand-labelled pages. Pages are deduplicated by id and sampled by id hash.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader()
        for batch in batches:
            parsed_pages = (
                parse_page(html, reader) for (html,) in iter_rows(batch, "html")
            )
            texts = [
                (
                    "\n".join(_iter_content_blocks(tokens, {}))
                    if has_content_markup
                    else None
                )
                for tokens, has_content_markup in parsed_pages
            ]
            yield batch.append_column("text", pa.array(texts, pa.string())).drop_null()

    pages = select_page_html(pages)
    sampled_ids = (
        pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(max_pages)
    )
    sampled_pages = pages.select("page_id", "html").join(
        F.broadcast(sampled_ids), "page_id", "left_semi"
    )
    return sampled_pages.select("html").mapInArrow(
        label_partition, "html string, text string"
    )


def learn_weights(labelled_pages: DataFrame) -> Weights:
    """Learn token weights from ``(html, text)`` rows, where ``text`` has one block per line.

    Rows with a null are ignored. Every token is counted, and token types are hashed into a fixed number of buckets, so
    the weights stay small for any input.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader()
        for batch in batches:
            counts: Counter[tuple] = Counter()
            for html, text in iter_rows(batch, "html", "text"):
                counts.update(_label_tokens(parse_page(html, reader).tokens, text))
            yield to_record_batch(
                [(*key, count) for key, count in counts.items()], _TOKEN_COUNT_SCHEMA
            )

    token_counts = (
        labelled_pages.select("html", "text")
        .dropna()
        .mapInArrow(count_tokens, from_arrow_schema(_TOKEN_COUNT_SCHEMA))
    )
    content_count_agg = F.sum(F.when(F.col("is_content"), F.col("tokens")).otherwise(0))
    bucket_counts = token_counts.groupBy("slot").agg(content_count_agg, F.sum("tokens"))
    return {
        bucket: (content_count, total_count)
        for bucket, content_count, total_count in bucket_counts.collect()
    }


def parse_page(html: str, reader: PageReader) -> TokenisedPage:
    return tokenise(
        reader.read("<html>" + html.removeprefix("\ufeff"))
    )  # text may come before the first tag


def select_main_text(tokens: Sequence[Token], weights: Weights) -> str:
    """Return the content of the top-scoring region, expanded to block boundaries."""
    region = find_max_subarray([_score_token(token, weights) for token in tokens])
    block_ids = {token.block for token in tokens[region]}
    return "\n".join(
        _iter_content_blocks(
            [token for token in tokens if token.block in block_ids], weights
        )
    )


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = current_sum
    return best_slice


def _score_token(token: Token, weights: Weights) -> float:
    """Score a token. Boilerplate text scores zero, so it can lie inside a region but never form one on its own."""
    if token.text is None:
        return _TAG_COST * (_content_probability(token, weights) - 1)
    return (
        0.0
        if token.setting == "furniture"
        else _content_probability(token, weights) * token.words
    )


def _hash_bucket(token: Token) -> int:
    return (
        zlib.crc32(f"{token.text is None} {token.setting} {token.name}".encode())
        % _WEIGHT_BUCKETS
    )


def _content_probability(token: Token, weights: Weights) -> float:
    content_count, total_count = weights.get(_hash_bucket(token), (0, 0))
    prior = _prior_probability(token.text is not None, token.setting, token.name)
    return (content_count + _PRIOR_STRENGTH * prior) / (total_count + _PRIOR_STRENGTH)


def _prior_probability(is_word: bool, context: str, tag_name: str) -> float:
    if is_word:
        return _DEFAULT_WORD_PROBABILITIES[context]
    if context == "within":
        return _DEFAULT_STORY_TAG_CHANCE
    return (
        _DEFAULT_TEXT_TAG_CHANCE
        if context in ("plain", "link") and tag_name not in _LAYOUT_TAGS
        else 0.0
    )


def _iter_blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, list[Token]]]:
    """Yield the text and text tokens of each block that is non-empty after boilerplate removal."""
    text_tokens = (
        token for token in tokens if token.text and token.setting != "furniture"
    )
    for _, group in groupby(text_tokens, attrgetter("block")):
        block_tokens = list(group)
        if text := " ".join("".join(token.text for token in block_tokens).split()):
            yield text, block_tokens


def _iter_content_blocks(tokens: Sequence[Token], weights: Weights) -> Iterator[str]:
    """Yield blocks whose mean content probability per word is at least 0.5, ignoring ``suspect`` tokens below 0.5."""
    candidate_tokens = [
        token
        for token in tokens
        if token.setting != "suspect" or _content_probability(token, weights) >= 0.5
    ]
    for text, block_tokens in _iter_blocks(candidate_tokens):
        if (
            sum(
                token.words * (_content_probability(token, weights) - 0.5)
                for token in block_tokens
            )
            >= 0
        ):
            yield text


def _label_tokens(tokens: Sequence[Token], labelled_text: str) -> Iterator[tuple]:
    """Yield ``(bucket, is_content)`` for each token.

    Words are content if their block matches ``labelled_text``. Tags are content from the first such block to the last.
    """
    labelled_lines = set(labelled_text.split("\n"))
    fully_matched_ids = {
        block_tokens[0].block
        for block_text, block_tokens in _iter_blocks(tokens)
        if block_text in labelled_lines
    }

    def is_content_candidate(token: Token) -> bool:
        return (
            token.block in fully_matched_ids
            if token.setting == "suspect"
            else token.setting != "furniture"
        )

    blocks = list(_iter_blocks(list(filter(is_content_candidate, tokens))))
    matches = SequenceMatcher(
        None, [block_text for block_text, _ in blocks], labelled_text.split("\n")
    ).get_matching_blocks()
    content_block_ids = {
        block_tokens[0].block
        for match in matches
        for _, block_tokens in blocks[match.a : match.a + match.size]
    }
    region = (
        range(min(content_block_ids), max(content_block_ids) + 2)
        if content_block_ids
        else ()
    )  # a block's closing tag belongs to the next block
    for token in tokens:
        if token.text is None:
            yield _hash_bucket(token), token.block in region
        elif token.words:
            yield _hash_bucket(
                token
            ), token.block in content_block_ids and is_content_candidate(token)
