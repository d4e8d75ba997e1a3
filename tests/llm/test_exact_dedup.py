"""Tests comparing block-based exact deduplication with grouping by the full text."""

from boutframe.llm.exact_dedup import exact_duplicates
from tests.helpers import spark_settings, values

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def naive_exact_dedup(texts):
    groups = [
        [doc_id for doc_id, other in enumerate(texts) if (other or "") == (text or "")]
        for text in texts
    ]
    return [
        (doc_id, group[-1], len(group), doc_id == group[-1])
        for doc_id, group in enumerate(groups)
    ]


def test_groups_only_identical_texts_when_a_block_spans_partitions(spark, docs_of):
    texts = [
        "abcdefghij",
        None,
        "",
        " ",
        "abcd",
        "abcdefgh",
        "efghabcd",
        "abcdefghiJ",
        "abcé",
        "abcè",
        "abcd\0",
    ]
    texts += ["abcdabcdabcd", "abcdabcd", "abcdefghij"] * 12
    settings = {
        "adaptive.coalescePartitions.enabled": False,
        "execution.arrow.maxRecordsPerBatch": 7,
    }
    with spark_settings(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    ):
        assert values(
            exact_duplicates(docs_of(texts), block_bytes=4), *COLUMNS
        ) == naive_exact_dedup(texts)


def test_distinguishes_long_texts_that_differ_only_in_last_byte(docs_of):
    texts = ["x" * 900_000 + suffix for suffix in "aba"]
    assert values(
        exact_duplicates(docs_of(texts), block_bytes=1 << 19), *COLUMNS
    ) == naive_exact_dedup(texts)


def test_empty_table_has_no_duplicates(docs_of):
    assert exact_duplicates(docs_of([])).collect() == []
