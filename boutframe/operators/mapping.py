"""Applies user-defined Python functions to columns, for logic that built-in Spark functions cannot express.

Only the function's arguments are sent to Python, in Arrow batches. Other columns stay in the JVM, where Spark
prunes them as usual and attaches them to each result row. Arguments are plain Python values, with null as None.
"""

import traceback
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from boutframe.operators.batches import iter_slices

RowFunction = Callable[..., Iterable[tuple | dict] | None]
"""A function that returns or yields zero or more rows. Returning None produces no rows."""

CAUGHT_EXCEPTIONS = (Exception, SystemExit)
"""Exceptions treated as row-level errors. KeyboardInterrupt is excluded so that jobs can still be cancelled."""


def flat_map_rows(
    df: DataFrame,
    func: RowFunction,
    inputs: Sequence[Column | str],
    result_schema: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Apply ``func`` to each row's ``inputs`` and return one row per result, with the result columns appended.

    ``result_schema`` is a DDL string such as ``"word string, position int"``. Rows with no results are dropped, or kept
    once with nulls if ``keep_empty`` is set. Exceptions fail the job; use :func:`safe_map_rows` to capture them instead.
    """
    list_func = _wrap_as_list(func)
    data_type = ArrayType(_parse_result_schema(df, result_schema))
    arrow_type = to_arrow_type(data_type)

    def process_batch(columns: Sequence[pa.Array]) -> pa.Array:
        return pa.array(
            list(map(list_func, *(column.to_pylist() for column in columns))),
            arrow_type,
        )

    inline_func = F.inline_outer if keep_empty else F.inline
    return df.select(
        "*", inline_func(_apply_in_batches(process_batch, inputs, data_type))
    )


def safe_map_rows(
    df: DataFrame, func: RowFunction, inputs: Sequence[Column | str], result_schema: str
) -> DataFrame:
    """Like :func:`flat_map_rows`, but add an ``error`` column. A failed row is kept once, with null results.

    Partial output from a generator that fails is discarded. Other rows are unaffected.
    """
    data_type = ArrayType(_parse_result_schema(df, result_schema, "error", "_outcome"))
    outcomes_df = df.withColumn(
        "_outcome", safe_apply(_wrap_as_list(func), inputs, data_type)
    )
    non_empty_df = outcomes_df.where(
        "_outcome.error IS NOT NULL OR size(_outcome.result) > 0"
    )
    return non_empty_df.select(
        "*", F.inline_outer("_outcome.result"), "_outcome.error"
    ).drop("_outcome")


def safe_apply(
    func: Callable[..., Any],
    inputs: Sequence[Column | str],
    result_type: DataType | str,
) -> Column:
    """Apply ``func`` and return a struct with either its ``result`` or an ``error`` (exception type and message).

    Arguments that cannot be converted to Python and results that do not match the type are also reported as errors.
    """
    result_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    data_type = StructType().add("result", result_type).add("error", "string")
    arrow_type = to_arrow_type(data_type)

    def try_call(args: Sequence[pa.Scalar]) -> tuple[Any, str | None]:
        try:
            return func(*[arg.as_py() for arg in args]), None
        except CAUGHT_EXCEPTIONS as exc:
            return None, format_error(exc)

    def to_arrow_array(outcomes: list[tuple]) -> pa.Array:
        """Convert a batch to Arrow, bisecting on failure to isolate the invalid rows."""
        try:
            return pa.array(outcomes, arrow_type)
        except CAUGHT_EXCEPTIONS as exc:
            if not (midpoint := len(outcomes) // 2):
                return pa.array([(None, format_error(exc))], arrow_type)
        return pa.concat_arrays(
            [to_arrow_array(outcomes[:midpoint]), to_arrow_array(outcomes[midpoint:])]
        )

    return _apply_in_batches(
        lambda columns: to_arrow_array(list(map(try_call, zip(*columns, strict=True)))),
        inputs,
        data_type,
    )


def format_error(exc: BaseException) -> str:
    """Format an exception's type and message, escaping characters that cannot be encoded as UTF-8."""
    return (
        "".join(traceback.format_exception_only(exc))
        .strip()
        .encode(errors="backslashreplace")
        .decode()
    )


def _apply_in_batches(
    batch_func: Callable[..., pa.Array],
    inputs: Sequence[Column | str],
    data_type: DataType,
) -> Column:
    @F.arrow_udf(data_type)
    def apply(args: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_func(batch_slice.flatten()) for batch_slice in iter_slices(args)]
        )

    input_cols = [
        F.col(column) if isinstance(column, str) else column for column in inputs
    ]
    # Spark would inline a deterministic UDF into every filter on its result, evaluating it twice.
    return apply.asNondeterministic()(
        F.struct(
            *(column.alias(f"_{index}") for index, column in enumerate(input_cols))
        )
    )


def _wrap_as_list(func: RowFunction) -> Callable[..., list]:
    return lambda *args: [] if (results := func(*args)) is None else list(results)


def _parse_result_schema(
    df: DataFrame, result_schema: str, *reserved_names: str
) -> StructType:
    schema = StructType.fromDDL(result_schema)
    names = [
        name.lower() for name in (*set(df.columns), *schema.names, *reserved_names)
    ]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"These columns would appear twice: {', '.join(duplicates)}")
    return schema
