"""Tests that marts stay in sync with silver across new days, backfills and rewrites."""

from datetime import date

from pagelake.analytics.current import merge_into_current
from pagelake.analytics.marts import Marts
from pagelake.analytics.sketches import estimate_distinct_counts
from pagelake.analytics.versions import VersionHistory
from pagelake.sources.merging import KeyedTable
from tests.builders import DAY, NEXT_DAY, THIRD_DAY, games
from tests.support import to_multiset, timestamp_at_minute


def collect_versions(history) -> list[tuple]:
    rows = history.read().orderBy("appid", "version").collect()
    return [
        (r.appid, r.game_title, r.valid_from.day, r.valid_to, r.days_seen) for r in rows
    ]


def test_refresh_applies_new_backfilled_and_rewritten_partitions(spark, lake):
    marts = Marts(spark, f"{lake.root}/marts")

    def load(day, title):
        lake.silver.overwrite(
            games(spark, {"dt": day, "game_title": title, "price": day[-1]})
        )
        assert marts.refresh(lake.silver, lake.checkpoints).partitions == [day]

    load(DAY, "a")
    load(THIRD_DAY, "a")
    assert collect_versions(marts.versions) == [(1, "a", 1, None, 2)]

    load(NEXT_DAY, "b")
    assert collect_versions(marts.versions) == [
        (1, "a", 1, date(2026, 3, 2), 1),
        (1, "b", 2, date(2026, 3, 3), 1),
        (1, "a", 3, None, 1),
    ]

    load(NEXT_DAY, "a")
    assert collect_versions(marts.versions) == [(1, "a", 1, None, 3)]
    assert to_multiset(marts.current.read(), "dt") == {(THIRD_DAY,): 1}
    assert to_multiset(marts.facts.read(), "price_cents") == {(1,): 1, (2,): 1, (3,): 1}
    estimates_df = estimate_distinct_counts(marts.sketches.read()).where(
        "column_name = 'game_title'"
    )
    assert to_multiset(estimates_df, "grain", "estimate") == {
        ("day", 1): 3,
        ("week", 1): 2,
        ("all", 1): 1,
    }
    assert marts.refresh(lake.silver, lake.checkpoints).action == "up_to_date"


def test_extending_version_history_is_idempotent(spark, tmp_path):
    history = VersionHistory(spark, str(tmp_path))
    history.extend(games(spark, {"game_title": "a"}, {"appid": 2}))
    for _ in range(2):
        history.extend(games(spark, {"dt": NEXT_DAY}, {"appid": 2, "dt": NEXT_DAY}))
        assert collect_versions(history) == [
            (1, "a", 1, date(2026, 3, 2), 1),
            (1, None, 2, None, 1),
            (2, None, 1, None, 2),
        ]


def test_merge_updates_current_row_only_for_later_day_or_ingestion_time(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["appid"])
    merges = [
        (NEXT_DAY, 1, "first", "first"),
        (DAY, 9, "late backfill", "first"),
        (NEXT_DAY, 1, "tie", "first"),
        (NEXT_DAY, 2, None, None),
        (THIRD_DAY, 0, "later day", "later day"),
    ]
    for day, minute, title, expected_title in merges:
        row = {
            "dt": day,
            "ingestion_timestamp": timestamp_at_minute(minute),
            "game_title": title,
        }
        merge_into_current(table, games(spark, row), "merge")
        assert to_multiset(table.read(), "game_title") == {(expected_title,): 1}


def test_deleting_latest_row_restores_previous_row_or_removes_game(spark, lake):
    marts = Marts(spark, f"{lake.root}/marts")
    titles = {"2026-02-27": "z", "2026-02-28": "a", DAY: "a", NEXT_DAY: "b"}
    history = [{"dt": day, "game_title": title} for day, title in titles.items()]
    lake.silver.overwrite(games(spark, *history, {"appid": 2, "dt": NEXT_DAY}))
    marts.refresh(lake.silver, lake.checkpoints)
    tables = marts.facts, marts.sketches, marts.versions
    unchanged_files = {
        path
        for table in tables
        for path in table.read().inputFiles()
        if "-02-2" in path
    }

    lake.silver.overwrite(games(spark, {"appid": None, "dt": NEXT_DAY}))
    marts.refresh(lake.silver, lake.checkpoints)

    assert to_multiset(marts.current.read(), "appid", "dt") == {(1, DAY): 1}
    first_version = 1, "z", 27, date(2026, 2, 28), 1
    assert collect_versions(marts.versions) == [first_version, (1, "a", 28, None, 2)]
    assert unchanged_files < {
        path for table in tables for path in table.read().inputFiles()
    }
