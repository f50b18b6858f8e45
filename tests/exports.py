"""Generators for small exports dominated by edge cases.

All data is synthetic, including the deliberately corrupted pages and names.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pagelake.schemas import GAMES_DATASET, INT
from pagelake.sources.export import EXPORT_SCHEMAS
from tests.support import timestamp_at_minute

INT_MAX = 2**31 - 1

VALID_DAYS = [
    "2025-12-31",
    *(f"2026-01-{day:02d}" for day in (1, 2, 4, 5, 8, 9, 12, 20)),
]
FOLDER_DAYS = [
    "2026-01-09",
    "2026-01-21",
    "2026-1-5",
    "a b+c%20",
    "日",
    "{a,b}*",
    "10:30",
]
MALFORMED_DAYS = [
    *FOLDER_DAYS[2:],
    "2026-02-30",
    "2026-01-02 ",
    "2026-01-02\n",
    "o'clock ${x}",
    "",
    "~",
    "a/../b=c\\",
    "__HIVE_DEFAULT_PARTITION__",
]
SOURCES = ["feed", "_feed", "f e[1]"]

END_MARKERS = [None, "", "{}", " [ ]\n", "null", "0", "-0.0e3", "false", '""']
INVALID_JSON = [
    " \n",
    "<html>",
    '{"1":{"appid":1}',
    '{"1":{"appid":1}} x',
    '{"1":{"appid":1}}{}',
    '{"1":{"appid":1}},{}',
    '{"1":{"appid":1}}]}',
    '{"1":{"appid":1},}',
    "{'1':{'appid':1}}",
    '{"1":{"appid":NaN}}',
    '{"1":{"appid":01}}',
    '{"1":{"name":"a\n,"appid":1}}',
    '{"1":{"other":"\\q","appid":1}}',
    '\ufeff{"1":{"appid":1}}',
]
NON_PAGE_JSON = [
    "true",
    "7",
    '"0"',
    '[{"1":{}}]',
    '{"1":{},"2":5}',
    '{"1":""}',
    '{"1":[{}],"2":{}}',
]

COMPANIES = [
    *(
        "ab",
        "abc",
        "abd",
        "acb",
        "äbc",
        "a😀c",
        "abcc",
        "b",
        "c",
        "zeta",
        "Zeta",
        "zeta  works",
    ),
    *(
        "llc",
        "inc.",
        "ltd",
        "l.l.c.",
        "co.",
        "co",
        "corp",
        "zeta co.",
        "zeta i.n.c",
        "",
    ),
]
SEPARATORS = [",", ", ", " , ", ",,", "\x1c,\u3000", "\x00"]


def write_export(export_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every export table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in EXPORT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, export_dir / f"{name}.parquet")
    return str(export_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with many nulls, ties, duplicates and special characters."""
    rng = random.Random(seed)
    silver = _generate_silver_games(rng)
    commits = _generate_table_commits(rng)
    tables = {
        "api_responses": _with_duplicates(rng, _generate_api_responses(rng)),
        "landing_files": _generate_landing_files(rng),
        "bronze_pages": _with_duplicates(rng, _generate_bronze_pages(rng)),
        "silver_games": silver,
        "serving_games": _generate_serving_games(rng, silver),
        "table_commits": commits,
        "file_entries": _with_duplicates(rng, _generate_file_entries(rng, commits)),
        "replication_state": _with_duplicates(
            rng, _generate_replication_state(rng, commits)
        ),
    }
    requests = [
        row | {"sent_at": row["fetched_at"] - timedelta(minutes=row["page"] % 3 * 4)}
        for row in tables["api_responses"]
    ]
    return tables | {
        "fetch_requests": requests,
        "landing_rescan": _generate_landing_files(rng),
    }


def generate_company_list(rng: random.Random) -> str:
    names = rng.choices(COMPANIES, k=rng.choice([1, 1, 1, 2, 3, 5]))
    return "".join(rng.choice(SEPARATORS) + name for name in names)[
        rng.choice([0, 1, 1, 1]) :
    ]


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_page(rng) -> str:
    int_values = [
        "0",
        "7",
        "-3",
        "-0",
        '"7"',
        '""',
        "1.0",
        "1e2",
        "3000000000",
        "null",
        "true",
    ]
    int_values.append("[1]")
    string_values = [
        '"Ünï X"',
        '" a\\u00e9\\n\\"b\\\\"',
        '""',
        "12",
        "1.5",
        "null",
        "false",
    ]
    string_values.append('{"a":[1,"b"]}')

    def generate_record() -> str:
        fields = [
            ("appid", rng.choice(["1", "2", "3", "40", "5000000000", '"2"', "9" * 25]))
        ]
        for field in rng.choices(GAMES_DATASET.record.fields[1:], k=rng.randrange(6)):
            fields.append(
                (
                    field.name,
                    rng.choice(int_values if field.dataType == INT else string_values),
                )
            )
        fields += rng.choices(
            [("ccu", "4"), ("ccu", '"4"'), ("CCU", "5"), ("", "{}")], k=2
        )
        body = ",".join(f"{json.dumps(name)} : {value}" for name, value in fields)
        return rng.choice(["null", '{"appid":3}', *[f"{{{body}}}"] * 6])

    entries = [
        f'"{rng.randrange(3)}":{generate_record()}' for _ in range(rng.randrange(1, 5))
    ]
    return (
        rng.choice(["", " \r\n"])
        + "{"
        + ",\r\n".join(entries)
        + "}"
        + rng.choice(["", "\n"])
    )


def _generate_api_responses(rng):
    rows = []
    runs = [
        (s, d, r)
        for s in SOURCES
        for d in FOLDER_DAYS
        for r in "ab"
        if rng.random() < 0.8
    ]
    for source, day, run_id in runs:
        last_page = rng.randrange(4)
        for page in [-1, *range(last_page + 2), INT_MAX]:
            for attempt in rng.choice(
                [[1], [1], [1], [1, 2], [1, 2, 3], [0, 3, 4], [4]]
            ):
                valid_payload = (
                    rng.choice(END_MARKERS)
                    if page == last_page
                    else _generate_page(rng)
                )
                invalid_payload = rng.choice(INVALID_JSON + NON_PAGE_JSON)
                row = {"source": source, "dt": day, "run_id": run_id, "page": page}
                row["attempt"], row["fetched_at"] = attempt, timestamp_at_minute(
                    rng.randrange(6) * 5
                )
                row["http_status"] = rng.choice([200] * 16 + [304, 399, 400, 429, None])
                row["payload"] = (
                    valid_payload if rng.random() < 0.85 else invalid_payload
                )
                if rng.random() < 0.95:
                    rows.append(row)
    failed_request = {
        "source": "down",
        "dt": "x",
        "run_id": "a",
        "page": 0,
        "fetched_at": timestamp_at_minute(0),
    }
    return rows + [{**failed_request, "attempt": attempt} for attempt in (1, 2, 3)]


def _generate_landing_files(rng):
    file_names = [
        "page=0000.json",
        "page=0001.json",
        "page=1.json",
        "page=0002.json",
        "page=70000.json",
    ]
    file_names += [f"page={INT_MAX}.json", "old-page=3.json.gz", "_page=4.json", ".tmp"]
    file_names.append("sub/page=5.json")
    object_names = {
        f"{source}/raw/request=all/dt={day}/{file_name}"
        for source in SOURCES
        for day in FOLDER_DAYS
        for file_name in rng.sample(file_names, 5)
    }
    object_names |= {
        "stray.txt",
        "feed/_trash/page=0000.json",
        "feed/raw/request=top/dt=2026-01-09/page=0000.json",
        "feed/raw/request=all/dt=/page=0000.json",
        "feed/raw/request=all/dt=2026-01-02/page=0000.json",
        f"_feed/raw/request=all/dt=2026-01-02/page={INT_MAX + 1}.json",
        "feed/raw/request=all/dt=page=7.json/notes",
    }
    return [
        {
            "object_name": object_name,
            "payload": rng.choice(
                [_generate_page(rng)] * 6
                + ["", rng.choice(INVALID_JSON + NON_PAGE_JSON)]
            ),
            "modified_at": timestamp_at_minute(rng.randrange(3)),
        }
        for object_name in sorted(object_names)
    ]


def _generate_bronze_pages(rng):
    days = [
        "2026-01-01",
        "2026-01-09",
        "2026-01-20",
        "2026-01-22",
        "",
        "~",
        "o'clock ${x}",
    ]
    pages = [(rng.choice(days), _generate_page(rng)) for _ in range(40)]
    invalid_payloads = ["", "{ }", *INVALID_JSON, *NON_PAGE_JSON]
    pages += [(rng.choice([*days, "2026-01-02"]), text) for text in invalid_payloads]
    rows = {}
    for day, payload in pages:
        source_file = f"{day}/{rng.choice('aBcé😀ｚ')}"
        ingested_at = timestamp_at_minute(rng.randrange(3))
        rows[source_file, ingested_at] = {
            "payload": payload,
            "ingestion_timestamp": ingested_at,
            "ingestion_date": date(2026, 3, 1),
            "source": "feed",
            "run_id": rng.choice("ab"),
            "dt": day,
            "page": rng.randrange(2),
            "source_file": source_file,
        }
    return list(rows.values())


def _generate_silver_games(rng):
    counts = [None, -1, 0, 0, 1, 5, 5, 65535, 65536, 200000, INT_MAX]
    prices = [
        None,
        "",
        "0",
        "000",
        "499",
        "0499",
        "999",
        " 499",
        "499\n",
        "9" * 18,
        "9" * 19,
        "٣",
    ]
    values_by_column = {
        "game_title": [None, "", "a", "😀 " * 700],
        "score_rank": [None, ""],
        "owners": [
            None,
            "0 .. 20,000",
            "20,000 .. 50,000",
            ", .. ,",
            "1 .,. 2",
            "1 .. 2\n",
            "x",
        ],
        "price": prices,
        "initialprice": prices[:5],
        "discount": [None, "0", "0", "10", "050", "0050", "100", "101", "5%"],
        **{
            field.name: counts
            for field in GAMES_DATASET.record
            if field.dataType == INT
        },
    }
    rows = []
    for appid in [None, -5, 0, 1, 2, 3, 10, 11, 12, 13, 14, 5000000000]:
        game = {}
        for day in [*VALID_DAYS, *MALFORMED_DAYS, None]:
            for column, values in values_by_column.items():
                if column not in game or rng.random() < (
                    0.1 if column == "game_title" else 0.4
                ):
                    game[column] = rng.choice(values)
            for column in ("developer", "publisher"):
                if column not in game or rng.random() < 0.2:
                    game[column] = rng.choice(
                        [None, f"solo {appid}", *[generate_company_list(rng)] * 3]
                    )
            if rng.random() < (0.75 if day in VALID_DAYS else 0.3):
                lineage = {
                    "run_id": "a",
                    "ingestion_timestamp": timestamp_at_minute(1),
                    "dt": day,
                }
                rows.append({"appid": appid, **game, **lineage})
    rng.shuffle(rows)
    return rows


def _generate_serving_games(rng, silver):
    scenario_by_day = {day: rng.randrange(5) for day in [*VALID_DAYS, *MALFORMED_DAYS]}
    rows = [
        {**silver[0], "dt": day}
        for day in ("gone", "gone ", "it's ${gone}", "~gone", "stays")
    ]
    for row in silver:
        swapped_row = {
            **row,
            "price": row["initialprice"],
            "initialprice": row["price"],
        }
        corrupted_rows = rng.choice(
            [[], [row, row], [row, swapped_row], [{**row, "appid": 99}]]
        )
        rows += [[], [row], [row], [swapped_row], corrupted_rows][
            scenario_by_day.get(row["dt"], 0)
        ]
    return rows


def _generate_table_commits(rng):
    table_names = ["silver_games"] * 8 + ["a"] * 12 + ["A"] * 6 + list("bbbcccdddeeffg")
    snapshot_ids = rng.sample(range(-20, 60), len(table_names))
    return [
        {
            "snapshot_id": snapshot_ids[index],
            "table_name": table_name,
            "committed_at": timestamp_at_minute(
                index // 2 * 600 + rng.choice([0, 0, 0.01])
            ),
            "parent_id": rng.choice(
                [snapshot_ids[index - 1]] * 7 + [None, 999, rng.choice(snapshot_ids)]
            ),
            "operation": "append",
        }
        for index, table_name in enumerate(table_names)
    ]


def _generate_file_entries(rng, commits):
    days = [
        None,
        "gone",
        "it's ${gone}",
        "~gone",
        "nowhere",
        *VALID_DAYS,
        *MALFORMED_DAYS,
    ]
    rows = []
    for commit in [*commits, {"snapshot_id": 999, "table_name": "expired"}]:
        is_silver = commit["table_name"] == "silver_games"
        candidate_days = days if is_silver else days[:3]
        for _ in range(8 if is_silver else rng.randrange(4)):
            data_file = {
                "file_path": rng.choice([None, "x", "y"]),
                "partition": rng.choice(
                    [None, *[{"dt": rng.choice(candidate_days)}] * 9]
                ),
                "file_size_in_bytes": rng.choice([None, 1, 2**40]),
            }
            entry = {"snapshot_id": commit["snapshot_id"], "data_file": data_file}
            rows.append(entry | {"status": rng.choice([0, 1, 1, 1, 2])})
    return rows


def _generate_replication_state(rng, commits):
    rows = [
        {
            "table_name": "dropped",
            "last_snapshot_id": 1,
            "last_replicated_at": timestamp_at_minute(0),
        }
    ]
    for commit in [commits[2], *rng.sample(commits[8:], 14)]:
        for delay_minutes in rng.sample([-1, 0, 30, 60, 60, 61], 2):
            snapshot_id = commit["snapshot_id"]
            rows.append(
                {
                    "table_name": commit["table_name"],
                    "last_snapshot_id": rng.choice(
                        [snapshot_id] * 8 + [None, commits[0]["snapshot_id"]]
                    ),
                    "last_replicated_at": commit["committed_at"]
                    + (timestamp_at_minute(delay_minutes) - timestamp_at_minute(0)),
                }
            )
    return rows
