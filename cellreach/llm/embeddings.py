"""Near-duplicate detection for embeddings: cross-polytope LSH finds candidates, verified in double precision.

Identical vectors form one ``node``. Nodes within half the threshold angle of a common pivot form a ``clique``: by the
triangle inequality they are all linked, so a large group of near duplicates is verified with one cosine per member.
Only pairs from different cliques are compared, block by block, and only link counts and a spanning forest are kept.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cellreach.functions.batches import expand_ranges, lengths_to_offsets
from cellreach.llm.batches import find_run_boundaries, rebatch_by_group
from cellreach.llm.components import merge_trees, with_component_minimum
from cellreach.llm.cross_polytope import AXES, CrossPolytopeHash, normalize_rows
from cellreach.llm.groups import salted_left_join, with_group_aggregate
from cellreach.operators.columns import with_columns_evaluated_once
from cellreach.scratch import broadcast_if_small, materialize

_VALUES_AT_ONCE = 1 << 17
# Buckets above this size are rare, and each is too large for a single join task.
_HUGE_BUCKET = 100_000


def _build_bucket_entries(nodes: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Build one entry per node and bucket. ``stands_for`` is the bucket's entry count on its first entry, else 0."""
    order = np.argsort(buckets, axis=None)
    sorted_buckets = buckets.ravel()[order]
    entry_counts = np.zeros(len(order), np.int32)
    bounds = find_run_boundaries(sorted_buckets)
    entry_counts[bounds[:-1]] = np.diff(bounds)
    return pa.record_batch(
        {
            "node": nodes[order // buckets.shape[1]],
            "bucket": sorted_buckets,
            "stands_for": entry_counts,
        }
    )


def _drop_singleton_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entries in rebatch_by_group(batches, ["bucket"]):
        sizes = np.diff(find_run_boundaries(entries["bucket"].to_numpy()))
        has_collision = np.repeat(sizes > 1, sizes) | (
            entries["stands_for"].to_numpy() != 1
        )
        yield from entries.select(["node", "bucket"]).filter(has_collision).to_batches()


def _find_shared_buckets(vectors: DataFrame, family: CrossPolytopeHash) -> DataFrame:
    """Return each ``node`` with every non-singleton ``bucket`` it belongs to, and that bucket's ``size``.

    Most entries are singletons, so they are dropped in the first shuffle, before anything is materialized. Each batch
    sends one entry per bucket to that bucket's partition. The rest are known collisions and are partitioned by node.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths()
            for dim in dims.unique().to_pylist():
                same_dim = batch.filter(pc.equal(dims, dim))
                chunk_size = max(1, _VALUES_AT_ONCE // max(dim, AXES))
                for start in range(0, len(same_dim), chunk_size):
                    chunk = same_dim.slice(start, chunk_size)
                    buckets = family.buckets(
                        chunk["vector"].flatten().to_numpy().reshape(-1, dim)
                    )
                    yield _build_bucket_entries(chunk["node"].to_numpy(), buckets)

    bucketed = vectors.mapInArrow(
        assign_buckets, "node long, bucket long, stands_for int"
    )
    sorted_entries = bucketed.repartition(
        expr("if(stands_for > 0, bucket, node)")
    ).sortWithinPartitions("bucket")
    entries = materialize(
        sorted_entries.mapInArrow(_drop_singleton_buckets, "node long, bucket long")
    )
    sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
    shared_buckets = materialize(sizes.filter("size > 1"))
    skewed_buckets = broadcast_if_small(
        shared_buckets.filter(col("size") > _HUGE_BUCKET)
    )
    non_skewed_entries = entries.join(skewed_buckets, "bucket", "left_anti").join(
        shared_buckets, "bucket"
    )
    return materialize(
        non_skewed_entries.unionByName(entries.join(skewed_buckets, "bucket"))
    )


def _dot(left: str, right: str) -> Column:
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (sum, term) -> sum + term)"
    )


def _normalize_vectors(vectors: DataFrame, name: str) -> DataFrame:
    """L2-normalize a vector column, dropping rows whose squared values risk overflowing or underflowing a double."""
    with_norm = with_columns_evaluated_once(
        vectors, norm=sqrt(_dot(name, name))
    ).filter("norm BETWEEN 1e-50 AND 1e50")
    return with_norm.withColumn(
        name, transform(name, lambda value: try_divide(value, "norm"))
    ).drop("norm")


def _assign_cliques(
    entries: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Assign a negative ``clique`` id to each node that is close enough to a pivot, given oversized buckets' entries.

    A pivot is the mean direction of the nodes that share the same largest bucket. Each bucket propagates its nodes'
    best pivot to all of them as a candidate, so near duplicates agree on a pivot even if no bucket contains them all.
    """
    node_pivots = materialize(
        entries.groupBy("node").agg(F.max(struct("size", "bucket")).alias("pivot"))
    )
    unit_vectors = materialize(
        _normalize_vectors(vectors.join(node_pivots, "node"), "vector")
    )
    sums = (
        unit_vectors.selectExpr("pivot", "posexplode(vector)")
        .groupBy("pivot", "pos")
        .agg(F.sum("col").alias("value"))
    )
    centroids = sums.groupBy("pivot").agg(
        expr("array_sort(collect_list(struct(pos, value))).value AS centre")
    )

    bucket_pivots = (
        entries.join(node_pivots, "node")
        .groupBy("bucket")
        .agg(F.max("pivot").alias("pivot"))
    )
    candidates = (
        salted_left_join(entries, bucket_pivots, "bucket", spread_by="node")
        .select("node", "pivot")
        .union(node_pivots)
        .distinct()
    )
    pairs = salted_left_join(
        materialize(candidates),
        _normalize_vectors(centroids, "centre"),
        "pivot",
        spread_by="node",
    )
    is_close = _dot("vector", "centre") > math.sqrt((1 + threshold) / 2) + 1e-9
    clique = F.max("pivot")["bucket"].bitwiseOR(-(2**63)).alias("clique")
    return materialize(
        pairs.join(unit_vectors.drop("pivot"), "node")
        .filter(is_close)
        .groupBy("node", "copies")
        .agg(clique)
    )


def _with_blocks(entries: DataFrame, block_rows: int) -> DataFrame:
    """Add each entry's ``block`` within its bucket, and ``meet``, the number of blocks (from 0) to compare it with.

    The largest clique in an oversized bucket is its core. Core blocks come last and are not compared with each other.
    """
    clique_sizes = (
        entries.filter(col("size") > block_rows)
        .dropna(subset="clique")
        .groupBy("bucket", "clique")
        .count()
    )
    cores = clique_sizes.groupBy("bucket").agg(
        F.max(struct("count", "clique")).alias("core")
    )
    in_core = col("clique") == col("core.clique")
    core_size = coalesce("core.count", lit(0))
    core_blocks = ceil(core_size / block_rows)
    non_core_blocks = ceil((col("size") - core_size) / block_rows)
    block = when(
        in_core, non_core_blocks + pmod(xxhash64("node"), core_blocks)
    ).otherwise(pmod(xxhash64("node"), non_core_blocks))
    with_cores = salted_left_join(entries, cores, "bucket", spread_by="node")
    return with_cores.withColumns(
        {
            "block": block,
            "meet": when(in_core, non_core_blocks).otherwise(
                non_core_blocks + core_blocks
            ),
        }
    )


def _tiles(blocked: DataFrame, vectors: DataFrame) -> DataFrame:
    """Replicate each vector to its tiles (block pairs), listing its preceding shared buckets in ``earlier``."""
    entry = struct("bucket", "block", "meet")
    node_buckets = (
        blocked.filter("meet > 0")
        .groupBy("node", "clique")
        .agg(array_sort(collect_list(entry)).alias("own"))
    )
    entries = node_buckets.join(vectors, "node").selectExpr(
        "*", "posexplode(own) AS (place, entry)"
    )
    block_pairs = entries.selectExpr(
        *(
            "node",
            "copies",
            "vector",
            "size(vector) AS length",
            "entry.bucket",
            "entry.block",
        ),
        "coalesce(clique, node) AS clique",
        "slice(own.bucket, 1, place) AS earlier",
        "explode(sequence(0, entry.meet - 1)) AS other",
    )
    return block_pairs.withColumn(
        "tile", shiftleft(least("block", "other"), 32) + greatest("block", "other")
    )


def _lists_overlap(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix of whether each list in ``left`` shares a value with each list in ``right``."""
    sides = [
        expand_ranges(offsets[rows], offsets[rows + 1] - offsets[rows])
        for rows in (left, right)
    ]
    common = np.intersect1d(*(values[positions] for positions, _ in sides))
    if not len(common):
        return np.zeros((len(left), len(right)), bool)
    indicators = [
        np.zeros((len(rows), len(common)), np.float32) for rows in (left, right)
    ]
    for matrix, (positions, row_indices) in zip(indicators, sides):
        columns = np.searchsorted(common[:-1], values[positions])
        found = common[columns] == values[positions]
        matrix[row_indices[found], columns[found]] = 1
    return indicators[0] @ indicators[1].T > 0


def _verify_candidate_pairs(tiles: pa.Table, threshold: float) -> pa.RecordBatch:
    """Verify the pairs in complete tiles, returning each linked row's ``links`` count and ``root`` within its tile.

    A pair that collides in several buckets is counted only in the first. Individual pairs never leave the task.
    """
    columns = {
        name: tiles[name].to_numpy()
        for name in tiles.column_names
        if name not in ("vector", "earlier")
    }
    values = pc.list_flatten(tiles["vector"]).to_numpy()
    value_offsets = lengths_to_offsets(columns["length"])
    earlier_buckets = pc.list_flatten(tiles["earlier"]).to_numpy()
    earlier_offsets = lengths_to_offsets(
        pc.list_value_length(tiles["earlier"]).to_numpy()
    )
    in_lower = columns["block"] <= columns["other"]
    in_upper = columns["block"] >= columns["other"]
    link_counts = np.zeros(len(tiles), np.int64)
    roots = columns["node"].copy()

    for start, stop in itertools.pairwise(
        find_run_boundaries(columns["bucket"], columns["tile"], columns["length"])
    ):
        unit_vectors = normalize_rows(
            values[value_offsets[start] : value_offsets[stop]].reshape(stop - start, -1)
        )
        left = np.flatnonzero(in_lower[start:stop])
        right = np.flatnonzero(in_upper[start:stop])
        linked = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            left[:, None] < right
        )
        linked &= (
            columns["clique"][start + left, None] != columns["clique"][start + right]
        )
        if linked.any():
            linked &= ~_lists_overlap(
                earlier_buckets, earlier_offsets, start + left, start + right
            )
            link_counts[start + left] += linked @ columns["copies"][start + right]
            link_counts[start + right] += columns["copies"][start + left] @ linked
            forest = np.arange(stop - start)
            pairs = np.nonzero(linked)
            merge_trees(forest, left[pairs[0]], right[pairs[1]])
            roots[start:stop] = columns["node"][start + forest]
    return pa.record_batch(
        {"node": columns["node"], "root": roots, "links": link_counts}
    ).filter(link_counts > 0)


def _find_links(
    vectors: DataFrame, family: CrossPolytopeHash, threshold: float, block_rows: int
) -> DataFrame:
    """Return rows with a ``node``, a connected ``root``, and a partial count of its ``links`` to other nodes' rows."""
    keys = ["bucket", "tile", "length"]

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_candidate_pairs(tiles, threshold)
            for tiles in rebatch_by_group(batches, keys)
        )

    entries = _find_shared_buckets(vectors, family)
    cliques = _assign_cliques(
        entries.filter(col("size") > block_rows), vectors, threshold
    )
    clique_totals = with_group_aggregate(
        cliques, "total", F.sum, col("copies"), key="clique", spread_by="node"
    )
    tiles = _tiles(
        _with_blocks(materialize(entries.join(cliques, "node", "left")), block_rows),
        vectors,
    )
    sorted_tiles = tiles.repartition(*keys).sortWithinPartitions(*keys, "block", "node")
    cross_clique_links = sorted_tiles.mapInArrow(
        verify_tiles, "node long, root long, links long"
    )
    return cross_clique_links.union(
        clique_totals.selectExpr("node", "clique", "total - copies")
    )


def _hash_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its 128-bit ``digest``, which is null for vectors that cannot be linked."""
    df = embeddings.select(col(id_col).cast("long"), vector_col).toDF(
        "vec_id", "vector"
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists("vector", lambda value: value != 0)
    return with_columns_evaluated_once(
        df,
        digest=when(is_valid, struct(xxhash64("vector"), xxhash64(lit(1), "vector"))),
    )


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    block_rows: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors are linked only if their cosine similarity is at least ``threshold``. A pair exactly at the threshold is
    found with probability ``recall``, closer pairs with higher probability, and identical vectors always. ``n_links``
    counts the other directly linked rows. ``component_id`` is the minimum id in the connected component, and that row
    is ``kept``. A task compares two blocks of about ``block_rows`` vectors at a time, regardless of bucket size.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked, nor are vectors of
    different dimensions. Duplicate rows are linked to each other. Null ids sort last. Empty input returns no rows,
    and other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    hashed = _hash_vectors(embeddings, id_col, vector_col)
    groups = (
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(count("*").alias("copies"))
    )
    nodes = materialize(groups.withColumn("node", monotonically_increasing_id()))
    family = CrossPolytopeHash.sized_for(nodes.count(), threshold, recall)
    links = materialize(
        _find_links(nodes.drop("digest"), family, threshold, block_rows)
    )

    link_counts = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    ids = materialize(
        hashed.select("vec_id", "digest", monotonically_increasing_id().alias("row"))
    )
    valid_df = salted_left_join(
        ids.filter("digest IS NOT NULL"), link_counts, "digest", spread_by="row"
    ).selectExpr("vec_id", "node", "coalesce(links, 0) + copies - 1 AS n_links")
    labelled_df = with_component_minimum(
        materialize(valid_df), links, "vec_id", "component_id"
    ).drop("node")
    invalid_df = ids.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return invalid_df.unionByName(labelled_df).withColumn(
        "kept", expr("vec_id <=> component_id")
    )
