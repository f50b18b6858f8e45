"""Tests that shards are evenly sized and stratified by source."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pagelake.llm.queries import document_shards
from pagelake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_documents_df, with_conflicting_columns
from tests.support import to_multiset, get_executed_plan

MIXTURE = {"hot": 3000, "mid": 700, "small": 45, None: 200}


def make_mixed_source_df(spark, num_partitions=3):
    sources = Counter(MIXTURE).elements()
    return make_documents_df(
        spark, [(n, "same", None, s) for n, s in enumerate(sources)], num_partitions
    )


def group_by_shard(sharded_df) -> list[list]:
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row.row)
    return list(shards.values())


def test_shards_and_shard_prefixes_preserve_source_distribution(spark):
    sharded_df = assign_shards(make_mixed_source_df(spark), 7)
    shards = group_by_shard(sharded_df)
    assert sorted(map(len, shards)) == [563] * 3 + [564] * 4
    for rows in [*shards, *[shard[:100] for shard in shards]]:
        counts = Counter(row.source for row in rows)
        for source, total in MIXTURE.items():
            assert counts[source] == pytest.approx(total * len(rows) / 3945, abs=2.5)
    assert "SinglePartition" not in get_executed_plan(sharded_df)


def test_assignment_depends_on_seed_but_not_input_partitioning(spark):
    def collect_assignments(num_partitions, seed):
        sharded_df = assign_shards(
            make_mixed_source_df(spark, num_partitions), 4, seed=seed
        )
        return to_multiset(sharded_df, "row.doc_id", "shard", "slot")

    baseline = collect_assignments(1, 0)
    assert baseline == collect_assignments(5, 0)
    assert (baseline & collect_assignments(1, 1)).total() < 20


def test_handles_nulls_duplicates_and_conflicting_columns_with_fewer_rows_than_shards(
    spark,
):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, "x" * 1_000_000)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    shards = group_by_shard(assign_shards(docs_df, 24))
    assert Counter(tuple(row) for (row,) in shards) == to_multiset(docs_df)


def test_writes_all_documents_in_slot_order(spark, tmp_path):
    write_shards(make_mixed_source_df(spark), str(tmp_path / "out"), 3)
    doc_ids = []
    for shard_dir in sorted((tmp_path / "out").glob("shard=*")):
        files = sorted(shard_dir.glob("part-*"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(1315))
        doc_ids += [row["document"]["doc_id"] for row in rows]
    assert sorted(doc_ids) == list(range(3945))


def test_size_counts_bytes_and_treats_null_text_as_empty(spark, awkward_corpus):
    sizes = to_multiset(document_shards(spark, awkward_corpus), "size", "text_crc32")
    assert sizes[8, 0] == 2
    assert sizes[12, 88978756] == 1


def test_empty_input_returns_empty_output(spark):
    assert assign_shards(make_documents_df(spark, []), 3).isEmpty()
