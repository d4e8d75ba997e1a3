"""Tests for fight page parsing, using synthetic and deliberately malformed pages."""

from boutframe.plans import careers, fight_pages, quality
from boutframe.plans.page_store import get_current_pages
from tests.helpers import make_input_df, to_records, values
from tests.made_up_site import fetch, fight_page

PAGE = fight_page()


def test_parses_valid_page(spark):
    (row,) = to_records(
        fight_pages.read_summaries(
            make_input_df(spark, "fight_pages", [fetch("url", PAGE)])
        )
    )
    details = {
        "finish_method": "Decision - Split",
        "round_finished": 3,
        "finish_time": "5:00",
        "referee": None,
    }
    sides = {
        "fighter_1_td_percent": None,
        "fighter_2_fighter": "Bea Cruz",
        "fighter_2_strike_attempts": 50,
    }
    assert (
        row.items()
        >= (
            details | sides | {"reason": None, "weight_class": "Women's Flyweight Bout"}
        ).items()
    )


def test_malformed_pages_report_failure_reason(spark):
    pages = {
        "no_page": None,
        "no_table": PAGE.partition("<table>")[0],
        "bad_table": PAGE.replace("<td><p>50%</p>  <p>33%</p>", "", 1),
        "no_details": PAGE.replace("Round:", "Period:"),
    }
    parsed_df = fight_pages.read_summaries(
        make_input_df(spark, "fight_pages", [fetch(*page) for page in pages.items()])
    )
    assert values(parsed_df, "fights", "reason") == [
        (reason, reason) for reason in sorted(pages)
    ]


def test_sides_split_on_double_space_and_newline_handling_differs_by_table(spark):
    page = PAGE.replace("<p>Ann Lee</p>  <p>Bea", "<p>Ann\nLee</p> <p>Bea").replace(
        "Round:</i> 3", "Round:</i> n/a"
    )
    pages_df = make_input_df(spark, "fight_pages", [fetch("url", page)])
    columns = ("fighter_1_fighter", "fighter_2_fighter")
    assert values(fight_pages.fight_totals(pages_df), *columns) == [
        ("AnnLee Bea Cruz", None)
    ]
    assert values(fight_pages.read_rounds(pages_df), *columns, "round_finished") == [
        ("Ann Lee Bea Cruz", None, None)
    ]


def test_current_page_is_latest_non_null_fetch_regardless_of_content(spark):
    fetches = [
        fetch("a", "old", 0),
        fetch("a", "tied", 1),
        fetch("a", "error notice", 1),
        fetch("a", None, 2),
    ]
    current_df = get_current_pages(
        make_input_df(spark, "fight_pages", [*fetches, fetch("b", None)])
    )
    assert values(current_df, "url", "html") == [("a", "error notice")]


def test_mismatches_pace_and_revisions(spark):
    fetches = [
        fetch("a", PAGE, 0),
        fetch("a", PAGE.replace("<td>", "<TD class=x>"), 1),
        fetch("a", "<h1>Error</h1>", 2),
        fetch("a", fight_page(knockdowns=5, knockdowns_by_round=(1, 0, 1, 0)), 3),
        fetch("b", fight_page(knockdowns=5, knockdowns_by_round=(1, "--")), 0),
    ]
    pages_df = make_input_df(spark, "fight_pages", fetches)
    mismatches_df = quality.round_total_mismatches(get_current_pages(pages_df)).filter(
        "stat = 'kd'"
    )
    assert values(
        mismatches_df, "fights", "stat", "total_value", "round_sum", "round_rows"
    ) == [("a", "kd", 5, 2, 4)]

    pace_df = careers.compute_pace_by_round(
        fight_pages.read_rounds(get_current_pages(pages_df))
    ).filter("fighter = 'Ann Lee'")
    assert values(pace_df, "round_no", "rounds_fought", "sig_attempts_per_min") == [
        (1, 2, 8),
        (2, 2, 8),
        (3, 1, 8),
    ]

    revisions = values(
        quality.find_page_revisions(pages_df),
        "previous_fetch_id",
        "column_name",
        "old_value",
        "new_value",
    )
    assert revisions == [(fetches[1]["fetch_id"], "fighter_1_kd", "1", "5")]
