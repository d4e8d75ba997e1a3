"""Tests comparing fighter form features with hand-computed values."""

from datetime import date

from boutframe.jobs.features import form_increment
from boutframe.plans import form
from boutframe.sources.store import MergeTable, last_write_wins
from boutframe.sources.tables import read_table
from tests.helpers import add_input_file, assert_same_rows, make_input_df, values


def make_career_df(spark, *bouts, fighter="Ann"):
    rows = [
        {
            "fight_pk": key,
            "side": 1,
            "fighter": fighter,
            "fight_date": day and date(2020, 1, day),
            "kd": knockdowns,
        }
        for key, (day, knockdowns) in enumerate(bouts)
    ]
    return make_input_df(spark, "fighter_fights", rows)


def collect_values_by_bout(df, column="kd"):
    return [value for _, value in values(df, "fight_pk", column)]


def test_mean_lookback_stops_at_first_null(spark):
    df = make_career_df(spark, *enumerate([10, 20, 60, None, 40, 50, 70], 1))
    assert collect_values_by_bout(form.fighter_form(df)) == [0, 10, 15, 30, 0, 40, 45]
    assert collect_values_by_bout(form.compute_fighter_form_strict(df)) == [
        None,
        None,
        None,
        30,
        None,
        None,
        None,
    ]


def test_bouts_with_tied_and_null_dates(spark):
    df = make_career_df(spark, (None, 1), (1, 10), (8, 20), (8, 60), (9, 0))
    assert collect_values_by_bout(form.build_lag_features(df), "kd_lag1") == [
        0,
        None,
        60,
        10,
        20,
    ]
    assert collect_values_by_bout(
        form.build_lag_features(df, chronological_ties=True), "kd_lag1"
    ) == [0, None, 10, 20, 60]
    form_df = form.compute_form_before_date(df)
    assert (
        collect_values_by_bout(form_df),
        collect_values_by_bout(form_df, "prior_bouts"),
    ) == ([0, 0, 10, 10, 30], [0, 0, 1, 1, 3])


def test_null_fighters_share_history_except_in_form_before_date(spark):
    df = make_career_df(spark, (1, 2**31 - 1), (2, 2**31 - 1), (3, 0), fighter=None)
    assert collect_values_by_bout(form.fighter_form(df)) == [0, 2**31 - 1, 2**31 - 1]
    assert collect_values_by_bout(form.compute_form_before_date(df)) == [0, 0, 0]


def test_incremental_updates_match_full_rebuild(spark, tmp_path):
    def add_batch(batch_id, day):
        bout = {
            "row_id": batch_id,
            "batch_id": batch_id,
            "date_text": f"May {day}, 2020",
        }
        add_input_file(
            tmp_path,
            "fights_raw",
            [
                bout
                | {
                    "fighter_1_fighter": "Ann",
                    "fighter_1_kd": day,
                    "fighter_2_fighter": f"opponent {batch_id}",
                }
            ],
        )

    def run_increment():
        return values(
            form_increment(spark, str(tmp_path), str(tmp_path / "out")).filter(
                "side = 1"
            ),
            "row_id",
            "change_type",
        )

    for batch_id, day in enumerate([10, 20, 15]):
        add_batch(batch_id, day)
    assert run_increment() == [(1, "changed"), (2, "new")]
    assert run_increment() == []
    add_batch(3, day=25)
    add_batch(4, day=18)
    assert run_increment() == [(1, "changed"), (3, "new"), (4, "new")]

    stored_df = MergeTable(
        spark, str(tmp_path / "out"), "form", last_write_wins("row_id", "side")
    ).read()
    assert_same_rows(
        stored_df,
        form.build_form_table(
            form.build_stable_fighter_rows(
                read_table(spark, str(tmp_path), "fights_raw")
            )
        ),
    )
