"""Cluster documents with similar word shingle sets using an exact Jaccard self-join.

1. Documents with identical sets are deduplicated to one representative.
2. Each set is encoded as a count vector (see `count_tree`) and assigned to one *block* for each of
   its rarest shingles. Similar sets always share a block (Xiao, Wang, Lin and Yu, "Efficient
   similarity joins for near duplicate detection", WWW 2008), so Spark can distribute the trees.
3. Blocks are partitioned into cells of bounded size, each indexed by an R-tree. Some members of a
   block *probe* all its cells (the `visits` and `visitor` columns refer to these probes). Candidate
   pairs that the trees do not prune are verified against their texts.
4. A block is finished when its remaining members are known to be connected. The first probe is its
   most typical member, so a cluster of near duplicates costs about one comparison per member.
   Members that are still unconnected probe in later iterations, until every pair is resolved.

`find_similar_pairs` returns every edge instead, using all members as probes in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.llm.count_tree import (
    NUM_TOKEN_GROUPS,
    BoundingBoxes,
    meets_jaccard_threshold,
    find_candidate_pairs,
)
from pagelake.llm.frames import (
    Batches,
    hint_shuffle_hash,
    select_id_and_text,
    store,
    uniform,
    with_row_struct,
)
from pagelake.llm.shingles import compute_set_signatures, build_shingle_sets
from pagelake.llm.words import get_text_bytes, iter_text_slices
from pagelake.operators.components import connected_components
from pagelake.operators.latest import get_latest_per_key
from pagelake.operators.skew import join_summary

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_LABEL_COLUMNS = ["component", "first_block", "previous_block"]
_EDGE_COLUMNS = ["a", "b", "shared", "combined"]
_EDGES_PER_BATCH = 10_000
_PROBE_GROWTH_FACTOR = 32


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, with identical shingle sets collapsed to one representative.

    Attributes:
        pairs: Matching representatives `a` < `b`, with their Jaccard `similarity`.
        membership: Each `doc_id` with its `representative`, the smallest id with the same set.
    """

    pairs: DataFrame
    membership: DataFrame


def find_similarity_components(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    cell_size: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest connected id) per input row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set contains its
    distinct shingles, compared by 64-bit hash, or a single shingle of all its words if there are
    fewer than `shingle_words`. Two documents match if their Jaccard similarity is at least
    `percent` percent, and matches are grouped transitively. `cell_size` affects only performance.

    A null or blank text has an empty set and matches nothing. A row with a null id also matches
    nothing and has a null component. Rows that share an id are treated as one document, using the
    text with the most shingles, and all get the same component.
    """
    texts = select_id_and_text(documents)
    signatures, doc_digests, representatives = _group_identical_sets(
        texts, shingle_words, percent
    )
    members, count_vectors = _get_block_members(signatures, representatives)
    components = _find_connected_components(
        members, count_vectors, texts, shingle_words, percent, cell_size
    )
    labelled_docs = join_summary(
        doc_digests, representatives.join(components, "node", "left"), _DIGEST_COLUMNS
    )
    labels = store(
        labelled_docs.select(
            "doc_id", F.coalesce("component", "node").alias("component")
        )
    )
    return signatures.join(labels, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    cell_size: int = 256,
) -> SimilarPairs:
    """Return all matching pairs of distinct sets, using the rules of `find_similarity_components`.

    Rows with a null id or no words are excluded from both tables, and empty input yields two empty
    tables. The cost grows with the number of pairs, which is quadratic in the size of a
    near-duplicate cluster; use this to review clusters, and `find_similarity_components` to find
    them.
    """
    texts = select_id_and_text(documents)
    signatures, doc_digests, representatives = _group_identical_sets(
        texts, shingle_words, percent
    )
    members, count_vectors = _get_block_members(signatures, representatives)
    block_sizes = members.groupBy("block").agg(F.count("*").alias("members"))
    probes = join_summary(members, block_sizes, ["block"]).withColumns(
        {
            "component": F.col("doc_id"),
            "visitors": F.col("members"),
            "visits": F.lit(True),
        }
    )
    candidates = store(_search_cells(probes, count_vectors, percent, cell_size))
    edges = store(_verify(candidates, texts, shingle_words, percent, spanning=False))
    membership = join_summary(doc_digests, representatives, _DIGEST_COLUMNS)
    return SimilarPairs(
        edges.select(
            "a", "b", (F.col("shared") / F.col("combined")).alias("similarity")
        ),
        membership.select("doc_id", F.col("node").alias("representative")),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one unchanged row for the smallest id in each component, plus all rows with a null id.

    The texts are shuffled once, and only those with a duplicate id are sorted to select one.
    """
    has_id = F.col("doc_id").isNotNull()
    duplicates = store(
        find_similarity_components(documents, shingle_words, percent)
        .where(has_id)
        .groupBy("doc_id", (F.col("doc_id") != F.col("component_id")).alias("is_copy"))
        .count()
        .where(F.col("is_copy") | (F.col("count") > 1))
    )
    rows = with_row_struct(documents).drop("text")
    deduplicated_df = rows.where(has_id).join(
        hint_shuffle_hash(duplicates), "doc_id", "left_anti"
    )
    if not (repeated_ids := duplicates.where(~F.col("is_copy"))).isEmpty():
        versions = rows.where(has_id).join(
            hint_shuffle_hash(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            get_latest_per_key(versions, ["doc_id"], ["row.text"])
        )
    return deduplicated_df.union(rows.where(~has_id)).select("row.*")


def _group_identical_sets(
    texts: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the signature per row, the digest per document and the minimum id `node` per digest."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word, and the threshold must be from 1 to 100 percent."
        )
    signatures = store(compute_set_signatures(texts, shingle_words, percent))
    is_matchable = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    row_digests = signatures.where(is_matchable).select(
        "doc_id", "size", *_DIGEST_COLUMNS
    )
    doc_digests = store(
        get_latest_per_key(row_digests, ["doc_id"], ["size", *_DIGEST_COLUMNS])
    )
    return (
        signatures,
        doc_digests,
        store(doc_digests.groupBy(*_DIGEST_COLUMNS).agg(F.min("doc_id").alias("node"))),
    )


def _get_block_members(
    signatures: DataFrame, representatives: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the representatives in each multi-member block, and their set sizes and count vectors.

    A pair is resolved in the first block it shares. Members therefore carry their `position`, which
    bounds their overlap in that block, and two of their earlier blocks, which identify most pairs
    that have already shared a block.
    """
    join_keys = ["doc_id", *_DIGEST_COLUMNS]
    representative_keys = representatives.withColumnRenamed("node", "doc_id")
    representative_signatures = signatures.join(
        representative_keys, join_keys, "left_semi"
    )
    postings = representative_signatures.select(
        "doc_id", F.posexplode("blocks").alias("position", "block")
    )
    shared_blocks = store(
        postings.groupBy("block").count().where(F.col("count") > 1).select("block")
    )

    doc_window = Window.partitionBy("doc_id").orderBy("position", "block")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    sentinel_block = F.xxhash64("doc_id")
    members = store(
        postings.join(shared_blocks, "block", "left_semi")
        .repartition("doc_id")
        .distinct()
        .withColumn(
            "first_block",
            F.coalesce(F.first("block").over(preceding_window), sentinel_block),
        )
        .withColumn(
            "previous_block",
            F.coalesce(F.last("block").over(preceding_window), sentinel_block),
        )
    )
    member_keys = representative_keys.join(members, "doc_id", "left_semi")
    member_signatures = get_latest_per_key(
        signatures.join(member_keys, join_keys, "left_semi"),
        ["doc_id"],
        _DIGEST_COLUMNS,
    )
    return members, store(member_signatures.select("doc_id", "size", "point"))


def _find_connected_components(
    members: DataFrame,
    count_vectors: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    cell_size: int,
) -> DataFrame:
    """Return the `component` of every representative `node` with at least one edge."""
    null_id = F.lit(None).cast("long")
    components = count_vectors.select(
        null_id.alias("node"), null_id.alias("component")
    ).limit(0)
    for iteration in count():
        members = store(_select_probes(members, components, iteration))
        if members.isEmpty():
            return components
        candidates = store(_search_cells(members, count_vectors, percent, cell_size))
        if not candidates.isEmpty():
            new_edges = store(_verify(candidates, texts, shingle_words, percent))
            if not new_edges.isEmpty():
                edges = new_edges.select("a", "b").union(components.toDF("a", "b"))
                components = store(
                    connected_components(edges).select("node", "component")
                )
        members = members.where(~F.col("visits"))


def _select_probes(
    members: DataFrame, components: DataFrame, iteration: int
) -> DataFrame:
    """Return the members of blocks that still span components, with `visits` flagging the probes."""
    doc_components = components.withColumnRenamed("node", "doc_id")
    labelled_members = (
        members.select("block", "doc_id", "position", "first_block", "previous_block")
        .join(doc_components, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    aggregations = {
        "typical": F.min,
        "least_previous": F.min,
        "greatest_previous": F.max,
    }
    unresolved_blocks = (
        labelled_members.groupBy("block", "component")
        .agg(
            F.count("*").alias("members"),
            F.min(F.struct("position", "doc_id")).alias("typical"),
            F.min("previous_block").alias("least_previous"),
            F.max("previous_block").alias("greatest_previous"),
        )
        .groupBy("block")
        .agg(
            F.sum("members").alias("members"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.max(F.struct("members", "component"))["component"].alias("largest"),
            *[agg_func(name).alias(name) for name, agg_func in aggregations.items()],
        )
        .where(
            (F.col("outsiders") > 0)
            & (F.col("least_previous") < F.col("greatest_previous"))
        )
    )
    num_probes = F.least("outsiders", F.lit(_PROBE_GROWTH_FACTOR**iteration))
    is_sampled = uniform(iteration, F.col("doc_id")) * F.col("outsiders") < num_probes
    is_outside_largest = F.col("component") != F.col("largest")
    is_probe = (
        is_outside_largest & is_sampled
        if iteration
        else F.col("doc_id") == F.col("typical.doc_id")
    )
    return join_summary(labelled_members, unresolved_blocks, ["block"]).select(
        *labelled_members.columns,
        "members",
        num_probes.alias("visitors"),
        is_probe.alias("visits"),
    )


def _search_cells(
    members: DataFrame, count_vectors: DataFrame, percent: int, cell_size: int
) -> DataFrame:
    """Return each R-tree candidate pair `a` < `b`, with a `cell` and probe (`visitor`) that found it."""

    def assign_buckets(count_column: str, is_bucketed_side: Column) -> Column:
        num_buckets = F.ceil(F.col(count_column) / cell_size)
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(count_column)), num_buckets)
        all_buckets = F.sequence(F.lit(0).cast("long"), num_buckets - 1)
        return F.explode(
            F.when(is_bucketed_side, F.array(bucket)).otherwise(all_buckets)
        )

    def search_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_cell(batches):
            labels = np.column_stack([batch[name] for name in _LABEL_COLUMNS])
            counts = get_text_bytes(batch["point"])[0].reshape(-1, NUM_TOKEN_GROUPS)
            set_sizes = batch["size"].to_numpy()
            boxes = BoundingBoxes(
                counts,
                set_sizes,
                set_sizes - batch["position"].to_numpy(),
                labels,
                labels,
            )
            is_probe = batch["asks"].to_numpy(zero_copy_only=False)
            cells = batch["cell"].to_numpy()
            doc_ids = batch["doc_id"].to_numpy()
            build_indices = np.flatnonzero(~is_probe)
            probe_indices = np.flatnonzero(is_probe)
            tree_cells, tree_sizes = np.unique(cells[build_indices], return_counts=True)
            probe_indices = probe_indices[np.isin(cells[probe_indices], tree_cells)]
            if not len(probe_indices):
                continue
            probe_trees = np.searchsorted(tree_cells, cells[probe_indices])
            for probe_matches, build_matches in find_candidate_pairs(
                boxes.take(build_indices),
                tree_sizes,
                boxes.take(probe_indices),
                probe_trees,
                percent,
            ):
                probe_ids = doc_ids[probe_indices[probe_matches]]
                matched_cells = cells[build_indices[build_matches]]
                a, b = np.sort(
                    [probe_ids, doc_ids[build_indices[build_matches]]], axis=0
                )
                yield pa.record_batch(
                    {"a": a, "b": b, "cell": matched_cells, "visitor": probe_ids}
                )

    # A cell pairs one bucket of a block's members with one bucket of its probes.
    is_probe_side = F.col("asks")
    join_sides = F.when(F.col("visits"), F.array(F.lit(False), F.lit(True)))
    return (
        members.join(count_vectors, "doc_id")
        .withColumn("asks", F.explode(join_sides.otherwise(F.array(F.lit(False)))))
        .withColumn("member_part", assign_buckets("members", ~is_probe_side))
        .withColumn("visitor_part", assign_buckets("visitors", is_probe_side))
        .withColumn("cell", F.xxhash64("block", "member_part", "visitor_part"))
        .select("cell", "asks", "doc_id", "size", "position", "point", *_LABEL_COLUMNS)
        .repartition("cell")
        .sortWithinPartitions("cell", "position", "size")
        .mapInArrow(search_partition, "a LONG, b LONG, cell LONG, visitor LONG")
        .groupBy("a", "b")
        .agg(F.min("cell").alias("cell"), F.min_by("visitor", "cell").alias("visitor"))
    )


def _rebatch_by_cell(batches: Batches) -> Batches:
    """Rebatch rows that are sorted by `cell` so that no cell is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        cells = combined["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        pending = [combined.slice(last_cell_start)]
        if last_cell_start:
            yield combined.slice(0, last_cell_start)
    yield from pending


def _verify(
    pairs: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    spanning: bool = True,
) -> DataFrame:
    """Return the candidate pairs `a` < `b` that meet the Jaccard threshold.

    `shared` and `combined` are the intersection and union sizes of their shingle sets.

    If `spanning`, a pair is skipped once the edges found in its cell connect it. Each text is
    shuffled once to every cell that needs it, regardless of its number of pairs there. A cell's
    probes are sorted first and only their sets are kept in memory; other members are streamed.
    """

    def iter_member_shingles(batches: Batches) -> Iterator[tuple[dict, np.ndarray]]:
        for batch in iter_text_slices(batches):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
            members = batch.drop_columns("text").to_pylist()
            yield from zip(members, np.split(shingles, offsets[1:-1]))

    def verify_partition(batches: Batches) -> Batches:
        cells = groupby(iter_member_shingles(batches), lambda row: row[0]["cell"])
        edges = (
            edge
            for _, rows in cells
            for edge in _find_edges_in_cell(rows, percent, spanning)
        )
        while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
            yield pa.record_batch(
                dict(zip(_EDGE_COLUMNS, np.array(edge_batch, np.int64).T))
            )

    directed_pairs = [
        F.struct(F.col(src).alias("doc_id"), F.col(dst).alias("partner"))
        for src, dst in ("ab", "ba")
    ]
    is_probe = F.bool_or(F.col("visitor") == F.col("doc_id"))
    cell_members = (
        pairs.select("cell", "visitor", F.inline(F.array(*directed_pairs)))
        .groupBy("cell", "doc_id")
        .agg(is_probe.alias("visits"), F.collect_list("partner").alias("partners"))
    )
    return (
        texts.join(store(cell_members), "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", F.desc("visits"), "doc_id")
        .mapInArrow(
            verify_partition, ", ".join(f"{name} LONG" for name in _EDGE_COLUMNS)
        )
    )


def _find_edges_in_cell(
    rows: Iterable[tuple[dict, np.ndarray]], percent: int, spanning: bool
) -> Iterator[tuple[int, int, int, int]]:
    """Yield a cell's edges by comparing each member with the earlier probes among its candidates."""
    probe_shingles: dict[int, np.ndarray] = {}
    parents: dict[int, int] = {}

    def find_root(doc_id: int) -> int:
        while (parent := parents.get(doc_id, doc_id)) != doc_id:
            doc_id = parent
        return doc_id

    def get_size_and_digest(shingles: np.ndarray) -> tuple[int, int]:
        return len(shingles), shingles.view(np.int64).sum()

    for member, versions in groupby(rows, itemgetter(0)):
        doc_id, doc_shingles = member["doc_id"], max(
            map(itemgetter(1), versions), key=get_size_and_digest
        )
        for probe_id in probe_shingles.keys() & member["partners"]:
            if spanning and find_root(probe_id) == find_root(doc_id):
                continue
            overlap = len(
                np.intersect1d(
                    doc_shingles, probe_shingles[probe_id], assume_unique=True
                )
            )
            size_sum = len(doc_shingles) + len(probe_shingles[probe_id])
            if meets_jaccard_threshold(overlap, size_sum, percent):
                parents[find_root(doc_id)] = find_root(probe_id)
                yield min(doc_id, probe_id), max(
                    doc_id, probe_id
                ), overlap, size_sum - overlap
        if member["visits"]:
            probe_shingles[doc_id] = doc_shingles
