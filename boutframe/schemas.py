"""Explicit schemas for the input tables. The library never relies on schema inference."""

Columns = dict[str, str]
"""Ordered mapping of column names to Spark SQL types."""

SIDES = (1, 2)

PLACEHOLDER_FIGHTER = "Unknown Fighter"
"""Placeholder name that sources use for an unidentified fighter."""

SIDE_FIELDS: Columns = {
    "fighter": "string",
    "kd": "int",
    "sig_strike_landed": "int",
    "sig_strike_attempts": "int",
    "sig_strike_percent": "double",
    "strike_landed": "int",
    "strike_attempts": "int",
    "td_landed": "int",
    "td_attempts": "int",
    "td_percent": "double",
    "sub_attempts": "int",
    "pass": "int",
    "rev": "int",
}
"""Per-fighter fields reported on a fight page."""

COUNTS = tuple(name for name, dtype in SIDE_FIELDS.items() if dtype == "int")

SIDE_COLUMNS: Columns = {
    f"fighter_{side}_{name}": dtype
    for side in SIDES
    for name, dtype in SIDE_FIELDS.items()
}

DETAIL_COLUMNS: Columns = {
    "finish_method": "string",
    "round_finished": "int",
    "finish_time": "string",
    "time_format": "string",
    "referee": "string",
    "fighter_1_res": "string",
    "fighter_2_res": "string",
    "weight_class": "string",
}

SUMMARY_COLUMNS = SIDE_COLUMNS | DETAIL_COLUMNS
"""All columns parsed from a fight page."""

BOUT_COLUMNS = (
    dict.fromkeys(("index_url", "cards", "date_text", "fights"), "string")
    | SUMMARY_COLUMNS
)
"""Summary columns plus the bout date and the source index, card and fight page URLs."""

METRICS = (
    "kd",
    "kds_received",
    "sig_strike_attempts",
    "sig_strike_landed",
    "sig_strikes_avoided",
    "sig_strikes_received",
    "strike_attempts",
    "strike_landed",
    "strikes_avoided",
    "strikes_received",
    "sub_attempts",
    "td_attempts",
    "td_landed",
    "tds_defended",
    "tds_received",
)
"""Per-bout counts used to compute a fighter's form."""

RATIOS = (
    "sig_reg_mixture",
    "sig_reg_percent",
    "sig_strike_percent",
    "strike_percent",
    "td_percent",
)

_FIGHTER_VALUE_COLUMNS = (
    {"fight_date": "date"}
    | dict.fromkeys(
        ("fighter", "finish_method", "finish_time", "res", "weight_class"), "string"
    )
    | dict.fromkeys(("pass", "rev", "round_finished", "rounds", *METRICS), "int")
    | dict.fromkeys(RATIOS, "double")
)
FIGHTER_COLUMNS = {"fight_pk": "bigint", "side": "int"} | dict(
    sorted(_FIGHTER_VALUE_COLUMNS.items())
)

FIGHTER_CSV_COLUMNS = {
    name: dtype for name, dtype in sorted(FIGHTER_COLUMNS.items()) if name != "side"
}
"""CSV schema of the fighter table. It omits ``side``, which is implied by record order."""

HISTORY_COLUMNS = {"row_id": "bigint", "batch_id": "bigint"} | BOUT_COLUMNS

ODDS_COLUMNS = dict.fromkeys(
    ("card", "fighter_a", "fighter_a_odds", "fighter_b", "fighter_b_odds"), "string"
)

LINKED_KINDS = ("card", "fight", "search", "profile")
"""Page kinds that a refresh looks up by URL."""
PAGE_KINDS = ("index", *LINKED_KINDS)

PAGE_COLUMNS = {
    "fetch_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "html": "string",
}
"""Page table schema, with one row per fetch of a URL. ``html`` is null when the fetch failed."""

FETCH_ORDER = ("fetched_at", "fetch_id")
"""Sort columns that order fetches from oldest to newest."""

TABLE_SCHEMAS: dict[str, Columns] = {
    f"{kind}_pages": PAGE_COLUMNS for kind in PAGE_KINDS
} | {
    "fights_raw": HISTORY_COLUMNS,
    "fighter_fights": FIGHTER_COLUMNS,
    "odds_raw": ODDS_COLUMNS,
    "csv_files": {"file_id": "bigint", "dataset": "string", "csv_text": "string"},
    "run_log_lines": {"line_id": "bigint", "index_url": "string", "log_line": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
