"""Tests that queries over game snapshots avoid unnecessary sorts."""

from pagelake.ml.anomalies import compute_deviations
from pagelake.operators import snapshots
from tests.builders import DAY, NEXT_DAY, THIRD_DAY, games
from tests.support import to_multiset, get_executed_plan, rows


def test_game_history_windows_share_one_sort(spark):
    silver_df = games(
        spark, *[{"dt": day, "ccu": 5} for day in (THIRD_DAY, DAY, NEXT_DAY)]
    )
    deviations_df = compute_deviations(silver_df)
    assert get_executed_plan(deviations_df).count("Sort [") == 1
    assert to_multiset(deviations_df, "dt", "ccu.expected") == rows(
        (DAY, None), (NEXT_DAY, 5), (THIRD_DAY, 5)
    )


def test_get_latest_snapshots_does_not_sort_before_shuffle(spark):
    days = {
        1: [DAY, THIRD_DAY, THIRD_DAY],
        2: [DAY, NEXT_DAY, NEXT_DAY, "2026-3-7"],
        None: [DAY],
    }
    silver_df = games(
        spark, *[{"appid": appid, "dt": day} for appid in days for day in days[appid]]
    )
    latest_df = snapshots.get_latest_snapshots(silver_df)
    assert "Sort [" not in get_executed_plan(latest_df).partition("Exchange")[2]
    assert latest_df.columns == [*silver_df.columns, "day"]
    assert to_multiset(latest_df, "appid", "dt") == rows((1, THIRD_DAY), (2, NEXT_DAY))
    assert snapshots.get_latest_snapshots(games(spark, {"dt": None})).isEmpty()
