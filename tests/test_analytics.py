"""Tests for catalog analytics queries, using synthetic games and hand-computed results."""

from datetime import date

from pagelake.analytics.queries import company_dimension
from tests.builders import game
from tests.exports import write_export
from tests.support import to_multiset, rows

# 2026-03-01 is a Sunday.
D1, D2, D3, D4, D8, D9 = (f"2026-03-0{day}" for day in (1, 2, 3, 4, 8, 9))
LOW, HIGH = "0 .. 20,000", "20,000 .. 50,000"


def make_invalid_snapshot_rows(**fields) -> list[dict]:
    """Build rows with a null appid or a null or invalid date, which time series exclude."""
    return [
        game(None, D3, **fields),
        game(1, "2026-02-30", **fields),
        game(1, None, **fields),
    ]


CREDITS = [
    game(1, D1, developer="a, a", publisher="p, llc"),
    game(1, D4, developer="a, b", publisher="p, llc"),
    game(2, D2, developer="a", publisher="a"),
    game(3, D1, developer="b"),
    game(3, D2, publisher="b"),
    *make_invalid_snapshot_rows(developer="a", publisher="q"),
]


def test_cube_distinguishes_null_values_from_subtotals(answer):
    silver = [game(1, D1, price="00", ccu=1), game(1, None, price="0", ccu=4)]
    silver += [game(None, D1, price="1.5", ccu=-1)]
    cube = answer("catalog_cube", silver_games=silver)
    assert cube.total() == 16
    assert cube >= rows(
        (0, None, None, "free", 1, 1, 4, 4.0),
        (0, D1, None, "unknown", 1, 0, None, None),
        (3, D1, None, None, 2, 1, 1, 1.0),
        (6, None, None, "free", 2, 1, 5, 2.5),
        (7, None, None, None, 3, 1, 5, 2.5),
    )


def test_daily_changes_compare_snapshots_with_null_safe_equality(answer):
    silver = [
        game(1, D1, price="5"),
        game(1, D4, game_title="a"),
        game(2, D1),
        game(3, D4),
    ]
    silver += [game(4, D1, ccu=1), game(4, D4, ccu=2), *make_invalid_snapshot_rows()]
    assert answer("catalog_daily_changes", silver_games=silver) == rows(
        (D4, 1, D1, "edited", "game_title,price"),
        (D4, 2, D1, "removed", None),
        (D4, 3, D1, "added", None),
    )


def test_listing_period_ends_only_when_game_is_missing_from_snapshot(answer):
    days_by_appid = {1: [D1, D2, D4], 2: [D1, D4, D9]}
    silver = [
        game(appid, day) for appid, days in days_by_appid.items() for day in days
    ] + make_invalid_snapshot_rows()
    assert answer("listing_spells", silver_games=silver) == rows(
        (1, D1, D4, 3, False), (2, D1, D1, 1, False), (2, D4, D9, 2, True)
    )


def test_owner_band_transitions_skip_malformed_bands(answer):
    bands = {D1: LOW, D2: LOW, D3: "0..20", D4: LOW, D8: None, D9: HIGH}
    silver = [game(1, day, owners=band) for day, band in bands.items()]
    silver += [
        game(2, D1, owners=LOW),
        game(2, D9, owners=LOW),
        *make_invalid_snapshot_rows(owners=HIGH),
    ]
    assert answer("owner_band_transitions", silver_games=silver) == rows(
        (LOW, LOW, 3, 2, 0.75), (LOW, HIGH, 1, 1, 0.25)
    )


def test_player_ranks_allow_ties_and_skip_days_without_valid_counts(answer):
    counts = {D1: [9, 9, 0, None], D2: [-1], D4: [1, None, 5, 3]}
    silver = [
        game(n, day, ccu=ccu) for day in counts for n, ccu in enumerate(counts[day], 1)
    ]
    assert answer(
        "daily_player_ranks", silver_games=silver + make_invalid_snapshot_rows(ccu=99)
    ) == rows(
        (D1, 1, 9, 1, None, None),
        (D1, 2, 9, 1, None, None),
        (D1, 3, 0, 3, None, None),
        (D4, 3, 5, 1, 3, 2),
        (D4, 4, 3, 2, None, None),
        (D4, 1, 1, 3, 1, -2),
    )


def test_moving_average_covers_previous_seven_calendar_days(answer):
    counts = {D1: 0, D2: 4, D3: -1, D4: None, D8: 8, D9: 3}
    silver = [
        game(1, day, ccu=ccu) for day, ccu in counts.items()
    ] + make_invalid_snapshot_rows(ccu=99)
    assert answer("player_moving_average", silver_games=silver) == rows(
        (1, D1, 0, 0, None, None, None),
        (1, D2, 4, 1, 0.0, 0, None),
        (1, D8, 8, 2, 2.0, 4, 4.0),
        (1, D9, 3, 2, 6.0, 8, 0.5),
    )


def test_review_gain_is_attributed_to_week_of_later_snapshot(answer):
    totals = {
        D1: (10, 5),
        D2: (12, 5),
        D3: (99, None),
        D4: (-1, 0),
        D8: (15, 4),
        D9: (14, 3),
    }
    silver = [
        game(1, day, positive=pos, negative=neg) for day, (pos, neg) in totals.items()
    ]
    assert answer("weekly_review_gains", silver_games=silver) == rows(
        (1, date(2026, 3, 2), 2, 5, -1, 1), (1, date(2026, 3, 9), 1, -1, -1, 1)
    )


def test_discount_baseline_uses_undiscounted_days_of_previous_week(answer):
    snapshots = {
        D1: ("0", 90),
        D2: ("010", 6),
        D3: ("101", 2),
        D4: (None, -1),
        D9: ("100", None),
    }
    silver = [
        game(1, day, discount=discount, ccu=ccu)
        for day, (discount, ccu) in snapshots.items()
    ]
    silver += [game(2, D1, discount="9", ccu=1), game(2, D9, discount="50", ccu=2)]
    assert answer("discount_spells", silver_games=silver) == rows(
        (1, D2, D2, 1, 10, 6.0, 90.0),
        (1, D9, D9, 1, 100, None, 2.0),
        (2, D1, D9, 2, 50, 1.5, None),
    )


def test_self_publishing_requires_both_roles_in_one_row_and_bridge_lists_all_roles(
    spark, tmp_path
):
    export = write_export(tmp_path, {"silver_games": CREDITS})
    output_dir = str(tmp_path / "out")
    assert to_multiset(company_dimension(spark, export, output_dir)) == rows(
        ("a", 2, 2, 1, 1, D1, D4),
        ("b", 2, 2, 1, 0, D1, D4),
        ("p, llc", 1, 0, 1, 0, D1, D4),
    )
    assert to_multiset(spark.read.parquet(f"{output_dir}/bridge")) == rows(
        *[
            (appid, "developer", name)
            for appid, name in [(1, "a"), (1, "b"), (2, "a"), (3, "b")]
        ],
        *[
            (appid, "publisher", name)
            for appid, name in [(1, "p, llc"), (2, "a"), (3, "b")]
        ],
    )


def test_partnership_share_is_relative_to_all_developer_games(answer):
    assert answer("company_partnerships", silver_games=CREDITS) == rows(
        ("a", "p, llc", 1, D1, D4, 0.5), ("b", "p, llc", 1, D4, D4, 0.5)
    )


def test_canonical_name_is_chosen_by_game_count_then_lexicographic_order(answer):
    names = [
        (1, "z  w"),
        (2, "z  w"),
        (3, "Z W Co. L.t.d"),
        (4, "y"),
        (5, "Y"),
        (None, "llc"),
    ]
    silver = [game(appid, None, developer=name) for appid, name in names]
    assert answer("company_name_variants", silver_games=silver) == rows(
        ("z  w", 2, "z w", "z  w", 2),
        ("Z W Co. L.t.d", 1, "z w", "z  w", 2),
        ("y", 1, "y", "Y", 2),
        ("Y", 1, "y", "Y", 2),
        ("llc", 0, "llc", "llc", 1),
    )


def test_heavy_hitters_use_one_percent_threshold_and_count_each_row_once(answer):
    silver = [
        game(None, f"odd {n}", developer="heavy", publisher="heavy") for n in range(3)
    ]
    silver += [
        game(0, developer="light, light", publisher="light"),
        *map(game, range(1, 297)),
    ]
    assert answer("approx_heavy_companies", silver_games=silver) == rows(("heavy", 3))


def test_rollup_counts_game_fully_per_publisher_and_once_in_daily_total(answer):
    silver = [
        game(1, publisher="a, b, a", ccu=2, positive=5, negative=-1),
        game(2, publisher="a", ccu=None, positive=1, negative=3),
        game(3, ccu=6),
        game(1, D2, publisher="a", ccu=-1),
        *make_invalid_snapshot_rows(publisher="a", ccu=9),
    ]
    assert answer("publisher_daily_rollup", silver_games=silver) == rows(
        (D1, "a", 2, 2, 6, 3, 0.25),
        (D1, "b", 1, 2, 5, 0, 0.25),
        (D2, "a", 1, 0, 0, 0, None),
    )


def test_top_games_break_ties_by_lowest_appid(answer):
    silver = [
        game(n, publisher="a, a", ccu=ccu)
        for n, ccu in [(4, 5), (3, 5), (2, 5), (9, 6)]
    ]
    silver += [
        game(n, publisher="b", ccu=ccu) for n, ccu in [(5, 0), (6, -1), (7, None)]
    ]
    assert answer("top_games_per_publisher", silver_games=silver) == rows(
        (D1, "a", 1, 9, None, 6),
        (D1, "a", 2, 2, None, 5),
        (D1, "a", 3, 3, None, 5),
        (D1, "b", 1, 5, None, 0),
    )
