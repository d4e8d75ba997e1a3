"""Fixtures that build small DataFrames for the corpus operator tests."""

import pyarrow as pa
import pytest

from tests.helpers import spark_settings


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use three shuffle partitions, enough to distribute small inputs while keeping the many short stages fast."""
    if "spark" not in request.fixturenames:
        yield
        return
    with spark_settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": 3}
    ):
        yield


@pytest.fixture
def table_of(spark):
    def build(rows, **columns):
        schema = pa.schema(columns)
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        )
        return spark.createDataFrame(table).coalesce(2)

    return build


@pytest.fixture
def docs_of(table_of):
    """Return a factory for documents with ids from 0, plus edge-case rows that must not affect any result.

    The added rows are one with a null id, a duplicate of the first row, and the first id with null text. The extra
    columns deliberately collide with names that the operators use internally.
    """

    def build(texts):
        rows = list(enumerate(texts))
        rows += [(None, texts[0]), rows[0], (0, None)] if texts else []
        extra_columns = "count name level fingerprint line word size length start spans terms bytes shard score".split()
        docs = table_of(rows, doc_id=pa.int64(), text=pa.string())
        return docs.selectExpr("*", *(f"7 AS {name}" for name in extra_columns))

    return build


@pytest.fixture
def pages_of(table_of):
    """Return a factory for pages with ids from 0, plus a null-id row, a duplicate row and colliding column names."""

    def build(html_docs):
        rows = [
            (i, f"https://example.com/{i} é\r\n" if i else None, html)
            for i, html in enumerate(html_docs)
        ]
        rows += [(None, None, html_docs[0]), rows[0]] if html_docs else []
        pages = table_of(rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
        return pages.selectExpr("*", "7 AS text", "7 AS digest", "7 AS response_id")

    return build
