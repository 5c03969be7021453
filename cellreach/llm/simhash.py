"""SimHash near-duplicate detection using a grid range join on the popcounts of fingerprint segments.

Each fingerprint is embedded as a point with one axis per segment, where the coordinate is the segment's popcount.
Flipping a bit changes one coordinate by 1, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. The range join generates candidate pairs, which are verified on the fingerprints.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, lit, struct

from cellreach.functions.batches import expand_ranges
from cellreach.llm.batches import (
    bounded_slices,
    find_run_boundaries,
    utf8_values,
    rebatch_by_group,
    iter_words,
)
from cellreach.llm.components import merge_trees, with_component_minimum
from cellreach.llm.documents import select_ids_and_texts, filter_kept_rows
from cellreach.operators.columns import ensure_parallelism, union_all
from cellreach.scratch import broadcast_if_small, materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 19
# Above this many candidates per point, refining a cell is cheaper than comparing its points pairwise.
_CANDIDATES_PER_POINT = 24


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = iter_words(text.lower())
    first_shingle = list(itertools.islice(words, shingle_words))
    word_iters = itertools.tee(
        itertools.chain(first_shingle, words), len(first_shingle)
    )
    shifted = (
        itertools.islice(word_iter, offset, None)
        for offset, word_iter in enumerate(word_iters)
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), itertools.repeat(_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(itertools.islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle is treated as a
    single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value, shingle_words) for value in utf8_values(texts)],
            pa.int64(),
        )

    return simhash(text)


@dataclass(frozen=True)
class SegmentGrids:
    """Unit grids over subsets of the embedding axes. Each grid is identified by the bitmask of its segments.

    Points within ``radius`` differ on at most that many axes. If a grid's unused axes are split across ``radius + 1``
    finer grids, then by the pigeonhole principle two such points that share a cell also share one in some finer grid.
    """

    segment_bits: int
    radius: int

    def __post_init__(self):
        if (
            self.segment_bits not in (1, 2, 4, 8, 16)
            or not 0 <= self.radius < 64 // self.segment_bits
        ):
            raise ValueError(
                "segments must have 1, 2, 4, 8 or 16 bits and outnumber the bits that may differ"
            )

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Replace each segment with its popcount in unary, so that Manhattan distance is the popcount of an XOR."""
        points = np.zeros_like(fingerprints)
        for shift in range(0, 64, self.segment_bits):
            counts = np.bitwise_count(fingerprints & self._segment(shift)).astype(
                np.uint64
            )
            points |= ((1 << counts) - 1) << shift
        return points

    def finer(self, grid: int) -> list[int]:
        """Return the grids that refine ``grid``, or an empty list if too few unused axes remain."""
        unused_axes = [
            self._segment(shift)
            for shift in range(0, 64, self.segment_bits)
            if not grid >> shift & 1
        ]
        fanout = self.radius + 1
        return (
            [grid | sum(unused_axes[i::fanout]) for i in range(fanout)]
            if len(unused_axes) >= fanout
            else []
        )

    def components(self, fingerprints: np.ndarray, grid: int) -> np.ndarray:
        """Connect fingerprints within the radius that share a cell of ``grid`` and return each one's root index.

        Dense cells are refined, and points already in the same component are not compared.
        """
        points = self.embed(fingerprints)
        roots = np.arange(len(fingerprints))
        stack = [(grid, roots.copy())]
        while stack:
            grid, members = stack.pop()
            members = members[np.lexsort((roots[members], points[members] & grid))]
            cell_bounds = find_run_boundaries(points[members] & grid)
            component_bounds = find_run_boundaries(
                points[members] & grid, roots[members]
            )
            sizes = np.diff(cell_bounds)
            component_ends = np.repeat(component_bounds[1:], np.diff(component_bounds))
            n_candidates = np.repeat(cell_bounds[1:], sizes) - component_ends

            is_dense = np.repeat(
                np.add.reduceat(n_candidates, cell_bounds[:-1])
                > _CANDIDATES_PER_POINT * sizes,
                sizes,
            )
            if is_dense.any() and (finer_grids := self.finer(grid)):
                stack += zip(finer_grids, itertools.repeat(members[is_dense]))
                n_candidates[is_dense] = 0
            for chunk in bounded_slices(n_candidates, _PAIRS_PER_BATCH):
                right, left = expand_ranges(component_ends[chunk], n_candidates[chunk])
                candidate_pairs = self._within_radius(
                    points, members[chunk][left], members[right]
                )
                merge_trees(roots, *self._within_radius(fingerprints, *candidate_pairs))
        return roots

    def _segment(self, shift: int) -> int:
        return ((1 << self.segment_bits) - 1) << shift

    def _within_radius(
        self, values: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_range = np.bitwise_count(values[left] ^ values[right]) <= self.radius
        return left[in_range], right[in_range]


def _group_by_grid(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    grids, fingerprints = (
        rows[name].to_numpy().view(np.uint64) for name in ("grid", "fingerprint")
    )
    return ((int(grid), fingerprints[grids == grid]) for grid in np.unique(grids))


def _to_signed_batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: values.view(np.int64) for name, values in columns.items()}
    )


def _partition_into_cells(
    fingerprints: DataFrame, grids: SegmentGrids, cell_rows: int
) -> DataFrame:
    """Assign each fingerprint to one cell per grid, refining cells with more than ``cell_rows`` points."""

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent_grid, values in itertools.chain.from_iterable(
            map(_group_by_grid, batches)
        ):
            points = grids.embed(values)
            for grid in grids.finer(parent_grid):
                fanout = np.full_like(values, len(grids.finer(grid)))
                yield _to_signed_batch(
                    grid=np.full_like(values, grid),
                    cell=points & grid,
                    fingerprint=values,
                    ways=fanout,
                )

    to_refine = fingerprints.withColumn("grid", lit(0).cast("long"))
    finalized = []
    while True:
        assigned = materialize(
            to_refine.mapInArrow(
                refine, "grid long, cell long, fingerprint long, ways long"
            )
        )
        cell_sizes = assigned.filter("ways > 0").groupBy("grid", "cell").count()
        oversized_cells = broadcast_if_small(
            cell_sizes.filter(col("count") > cell_rows)
        )
        finalized.append(
            assigned.join(oversized_cells, ["grid", "cell"], "left_anti").drop("ways")
        )
        if oversized_cells.count() == 0:
            return union_all(finalized)
        to_refine = assigned.join(oversized_cells, ["grid", "cell"], "left_semi")


def spanning_links(
    fingerprints: DataFrame, grids: SegmentGrids, cell_rows: int = 250_000
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all fingerprint pairs within the radius.

    Each cell emits at most one edge per point, regardless of how many matching pairs it contains.
    """

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grid, values in itertools.chain.from_iterable(
            map(_group_by_grid, rebatch_by_group(batches, ["grid", "cell"]))
        ):
            roots = values[grids.components(values, grid)]
            yield _to_signed_batch(
                node=values[roots != values], root=roots[roots != values]
            )

    cells = _partition_into_cells(
        fingerprints.select("fingerprint").distinct(), grids, cell_rows
    )
    sorted_cells = cells.repartition("grid", "cell").sortWithinPartitions(
        "grid", "cell"
    )
    return sorted_cells.mapInArrow(emit_edges, "node long, root long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segment_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` for each input row.

    Documents match if their fingerprints are within Hamming distance ``max_distance``; no match is missed.
    ``component_id`` is the minimum id in the connected component, and that document is marked ``kept``.
    ``segment_bits`` only affects performance: the popcounts of wide segments concentrate around their mean, so they
    partition a large corpus poorly.

    Null and empty texts have fingerprint 0 and are matched like any other. Null ids sort last, duplicate rows get the
    same result, and empty input returns no rows. Long texts are not truncated, and other columns are ignored.
    """
    grids = SegmentGrids(segment_bits, max_distance)
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    texts = ensure_parallelism(select_ids_and_texts(docs, id_col, text_col), "doc_id")
    nodes = materialize(
        texts.select(
            sort_key.alias("rank"), fingerprint("text", shingle_words).alias("node")
        )
    )
    edges = spanning_links(nodes.select(col("node").alias("fingerprint")), grids)
    return with_component_minimum(nodes, edges, "rank", "first").selectExpr(
        "rank.doc_id",
        "node AS fingerprint",
        "first.doc_id AS component_id",
        "rank = first AS kept",
        "rank.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per ``near_duplicates`` component: the one with the minimum id."""
    decisions = near_duplicates(
        docs, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    return filter_kept_rows(docs, decisions, id_col, text_col)
