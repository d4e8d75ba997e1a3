"""Form features: the rolling mean of each metric over a fighter's previous three bouts.

Metrics stay packed in one array through windows and joins, and are unpacked into columns only at the end. With
one expression per metric, codegen produces a Java method too large for the JIT compiler.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutframe.operators.ordered import OrderedGroups
from boutframe.plans.cleaning import clean_values, fighter_rows
from boutframe.schemas import METRICS
from boutframe.scratch import materialize

FORM_BOUTS = 3

BOUT_ORDER = ("fight_date", "fight_pk", "side")

_LAG_OFFSETS = range(1, FORM_BOUTS + 1)
_BASE_COLUMNS = ("fight_pk", "side", "fighter", "res")


def unpack_metrics_sql(
    array_col: str, suffix: str = "", metrics: Sequence[str] = METRICS
) -> list[str]:
    """Return SQL expressions that unpack a metrics array into one named column per metric."""
    return [
        f"get({array_col}, {index}) AS {name}{suffix}"
        for index, name in enumerate(metrics)
    ]


def _mean(values: Sequence[Column]) -> Column:
    return reduce(add, values) / len(values)


def _strict_form_means(lags: Sequence[Column]) -> Column:
    """Average each metric over ``lags`` (latest first), returning null if any of its values is null."""
    latest, *earlier = lags
    return F.transform(
        latest.cast("array<double>"),
        lambda value, i: _mean([value, *(bout[i] for bout in earlier)]),
    )


def _form_means(lags: Sequence[Column], metrics: Sequence[str] = METRICS) -> Column:
    """Average each metric over ``lags`` (latest first), stopping at the first null and defaulting to 0."""
    latest, *earlier = lags

    def mean_until_first_null(value: Column, i: Column) -> Column:
        values = [value, *(bout[i] for bout in earlier)]
        return F.coalesce(
            *(_mean(values[:length]) for length in reversed(_LAG_OFFSETS)), F.lit(0.0)
        )

    default_form = F.array_repeat(F.lit(0.0), len(metrics))
    return F.coalesce(
        F.transform(latest.cast("array<double>"), mean_until_first_null), default_form
    )


def _lag_columns(path_template: str = "stats_lag{step}") -> list[Column]:
    return [F.col(path_template.format(step=lag)) for lag in _LAG_OFFSETS]


def _with_previous_bouts(
    fighter_fights: DataFrame, chronological_ties: bool
) -> DataFrame:
    order = [
        F.asc_nulls_last("fight_date"),
        F.asc("fight_pk") if chronological_ties else F.desc("fight_pk"),
        "side",
    ]
    df = fighter_fights.select(
        *_BASE_COLUMNS, "fight_date", F.array(*METRICS).alias("stats")
    )
    return OrderedGroups.of(df, "fighter", order).with_lags("stats", FORM_BOUTS).rows()


def build_lag_features(
    fighter_fights: DataFrame, chronological_ties: bool = False
) -> DataFrame:
    """Return each metric from the fighter's previous three bouts as ``{metric}_lag{n}`` columns.

    Bouts on the same date are ordered by descending ``fight_pk`` to match the published CSV. Set
    ``chronological_ties`` to use ascending order instead. Null dates sort last.
    """
    lags = [
        column
        for lag in _LAG_OFFSETS
        for column in unpack_metrics_sql(f"stats_lag{lag}", f"_lag{lag}")
    ]
    return _with_previous_bouts(fighter_fights, chronological_ties).selectExpr(
        *_BASE_COLUMNS, *lags
    )


def compute_fighter_form_strict(
    fighter_fights: DataFrame, chronological_ties: bool = False
) -> DataFrame:
    """Average each metric's three lags (see :func:`build_lag_features`), returning null if any lag is null."""
    df = _with_previous_bouts(fighter_fights, chronological_ties)
    return df.withColumn("form", _strict_form_means(_lag_columns())).selectExpr(
        *_BASE_COLUMNS, *unpack_metrics_sql("form")
    )


def compute_packed_form(
    fighter_fights: DataFrame, chronological_ties: bool = False
) -> DataFrame:
    """Like :func:`fighter_form`, but with the metrics packed into the ``form`` array column."""
    return _with_previous_bouts(fighter_fights, chronological_ties).select(
        *_BASE_COLUMNS, _form_means(_lag_columns()).alias("form")
    )


def fighter_form(
    fighter_fights: DataFrame, chronological_ties: bool = False
) -> DataFrame:
    """Average each metric's lags (see :func:`build_lag_features`) up to the first null, using 0 for a debut."""
    return _unpack_form(compute_packed_form(fighter_fights, chronological_ties))


def compute_packed_form_before_date(
    fighter_fights: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Like :func:`compute_form_before_date`, but with ``metrics`` packed into the ``form`` array column.

    Spark cannot prune array elements, so callers should pass only the metrics they need.
    """
    id_columns = ["fight_pk", "side", "fighter", "fight_date"]
    df = fighter_fights.select(
        *id_columns,
        F.struct("fight_date", F.array(*metrics).alias("stats")).alias("bout"),
    )
    is_first_on_date = ~F.col("fight_date").eqNullSafe(F.col("bout_lag1.fight_date"))
    prior_state = F.struct(
        (F.col("bout_no") - 1).alias("bouts"),
        *(f"bout_lag{lag}" for lag in _LAG_OFFSETS),
    )
    return (
        OrderedGroups.of(df, "fighter", [F.asc_nulls_last(name) for name in BOUT_ORDER])
        .with_lags("bout", FORM_BOUTS)
        .with_running_sums(bout_no=F.lit(1))
        .with_running_maxima(past=F.when(is_first_on_date, prior_state))
        .rows()
        .withColumn(
            "past",
            F.when(F.isnotnull("fighter") & F.isnotnull("fight_date"), F.col("past")),
        )
        .select(
            *id_columns,
            F.zeroifnull("past.bouts").alias("prior_bouts"),
            _form_means(_lag_columns("past.bout_lag{step}.stats"), metrics).alias(
                "form"
            ),
        )
    )


def compute_form_before_date(fighter_fights: DataFrame) -> DataFrame:
    """Compute form and ``prior_bouts`` from strictly earlier dates to prevent leakage between same-day bouts.

    All of a fighter's rows on one date share the features of the first. Rows with a null fighter or date have no
    prior bouts and do not contribute to any other row's form.
    """
    return _unpack_form(compute_packed_form_before_date(fighter_fights))


def _unpack_form(df: DataFrame) -> DataFrame:
    return df.selectExpr("* EXCEPT (form)", *unpack_metrics_sql("form"))


def to_recent_bouts(fighter_fights: DataFrame) -> DataFrame:
    """Convert each row with a fighter and date to ``(fighter, bouts, recent)`` for :func:`merge_recent_bouts`."""
    bout = F.struct(*BOUT_ORDER, F.array(*METRICS).alias("stats"))
    valid_rows = fighter_fights.dropna(subset=["fighter", "fight_date"])
    return valid_rows.select(
        "fighter", F.lit(1).cast("bigint").alias("bouts"), F.array(bout).alias("recent")
    )


def merge_recent_bouts(summaries: DataFrame) -> DataFrame:
    """Aggregate to one row per fighter with the count of ``bouts`` and the three most ``recent``, latest first.

    This state is enough to compute current form and can be merged incrementally with later rows. Each task keeps
    at most three rows per fighter before the shuffle, regardless of the fighter's bout count.
    """
    recency_window = Window.partitionBy("fighter").orderBy(
        *(F.desc(f"bout.{name}") for name in BOUT_ORDER)
    )
    recent = (
        summaries.select("fighter", F.explode("recent").alias("bout"))
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= FORM_BOUTS)
        .groupBy("fighter")
        .agg(F.sort_array(F.collect_list("bout"), asc=False).alias("recent"))
    )
    return (
        summaries.groupBy("fighter")
        .agg(F.sum("bouts").alias("bouts"))
        .join(recent, "fighter")
    )


def compute_current_form(recent_bouts: DataFrame) -> DataFrame:
    """Compute each fighter's form for their next bout from the output of :func:`merge_recent_bouts`."""
    form = _form_means([F.get("recent.stats", index) for index in range(FORM_BOUTS)])
    last_date = F.get("recent.fight_date", 0)
    return _unpack_form(
        recent_bouts.select(
            "fighter", "bouts", last_date.alias("last_date"), form.alias("form")
        )
    )


def build_stable_fighter_rows(history: DataFrame) -> DataFrame:
    """Unpivot the history into fighter rows, using ``row_id`` as a bout key that is stable across batches.

    Within a date, ``row_id`` sorts in the same order as the dense key, so the resulting form is identical.
    """
    return fighter_rows(clean_values(history).withColumn("fight_pk", F.col("row_id")))


def build_form_table(stable_rows: DataFrame) -> DataFrame:
    """Compute fighter form from the output of :func:`build_stable_fighter_rows`, keyed by ``(row_id, side)``."""
    return compute_packed_form(stable_rows).selectExpr(
        "fight_pk AS row_id", "side", "fighter", *unpack_metrics_sql("form")
    )


def compute_form_upserts(
    form_table: DataFrame, history: DataFrame, new_bouts: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``form_table`` (see :func:`build_form_table`) for ``new_bouts``.

    ``history`` must already include ``new_bouts``. A late-arriving card also changes up to three later rows for
    each of its fighters. Other fighters are not recomputed.
    """
    names = new_bouts.selectExpr(
        "explode(array(fighter_1_fighter, fighter_2_fighter)) AS touched"
    )
    affected_fighters = materialize(names.distinct())

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(
            affected_fighters,
            F.col("fighter").eqNullSafe(F.col("touched")),
            "left_semi",
        )

    recomputed = build_form_table(filter_affected(build_stable_fighter_rows(history)))
    existing = filter_affected(form_table).select(
        "row_id", "side", F.array(*METRICS).alias("old_form")
    )
    change_type = F.when(F.isnull("old_form"), "new").when(
        F.array(*METRICS) != F.col("old_form"), "changed"
    )
    return (
        recomputed.join(existing, ["row_id", "side"], "left")
        .select("row_id", "side", change_type.alias("change_type"), "fighter", *METRICS)
        .filter(F.isnotnull("change_type"))
    )
