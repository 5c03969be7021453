"""Test embedding near-duplicate detection against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from cellreach.llm import cross_polytope, embeddings, queries
from tests.llm.corpus import find_connected_components, add_conflicting_columns
from tests.support import read_table, rows


def make_embeddings_df(spark, records):
    return add_conflicting_columns(
        spark.createDataFrame(records, "vec_id long, embedding array<double>")
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to each input vector."""
    vectors, noise = normalize_vectors(vectors), rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_deduplicate(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, count - 1, roots[n], roots[n] == n)
        for n, count in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("order", [1, 2, 16, 64, 256])
def test_fast_transform_matches_hadamard_matrix(order):
    index = np.arange(order)
    assert (
        cross_polytope.hadamard(np.eye(order))
        == (-1.0) ** np.bitwise_count(index[:, None] & index)
    ).all()


@pytest.mark.parametrize(
    ("length", "corpus_size"), [(3, 10**3), (64, 10**5), (300, 10**5), (64, 10**10)]
)
def test_lsh_has_high_recall_and_few_false_positives_across_corpus_sizes(
    length, corpus_size
):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((400, length))
    lsh = cross_polytope.CrossPolytopeHash.sized_for(corpus_size, 0.95, 0.995)
    buckets = lsh.buckets(vectors)
    neighbor_buckets = lsh.buckets(make_vectors_at_cosine(vectors, 0.95, rng))
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(buckets, neighbor_buckets)])
        > 0.98
    )
    assert length == 3 or len(np.unique(buckets)) > 0.99 * buckets.size


def test_drops_only_singleton_buckets_within_and_across_batches(spark):
    rng = np.random.default_rng(4)
    lsh = cross_polytope.CrossPolytopeHash(tables=4, hashes=3, probes=3)
    random_vectors = rng.standard_normal((200, 64))
    cluster = make_vectors_at_cosine(random_vectors[-1:].repeat(150, 0), 0.999, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                make_vectors_at_cosine(random_vectors[:100], 0.98, rng),
                cluster,
            ]
        )
    )
    buckets = lsh.buckets(vectors).tolist()
    sizes = Counter(bucket for row in buckets for bucket in row)
    expected = [
        (n, bucket, sizes[bucket])
        for n, row in enumerate(buckets)
        for bucket in row
        if sizes[bucket] > 1
    ]
    nodes_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "node long, vector array<double>"
    )
    assert rows(
        embeddings._find_shared_buckets(nodes_df, lsh), "node", "bucket", "size"
    ) == sorted(expected)


@pytest.mark.parametrize("block_rows", [16, 256])
def test_counts_each_edge_once_with_skewed_bucket(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings, "_HUGE_BUCKET", 4 * block_rows)
    rng = np.random.default_rng(2)
    random_vectors = rng.standard_normal((120, 64))
    chain = make_vectors_at_cosine(random_vectors[:30], 0.97, rng)
    cluster = make_vectors_at_cosine(
        np.repeat(random_vectors[-1:], 110, axis=0), 0.99, rng
    )
    below_threshold = make_vectors_at_cosine(random_vectors[30:60], 0.9499, rng)
    vectors = np.vstack(
        [
            random_vectors,
            chain,
            make_vectors_at_cosine(chain, 0.97, rng),
            cluster,
            cluster[:9],
            below_threshold,
            5 * chain[:3],
        ]
    )
    result_df = embeddings.near_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())), block_rows=block_rows
    )
    assert rows(result_df) == brute_force_deduplicate(vectors)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    captured_tiles = []
    original_tiles = embeddings._tiles
    monkeypatch.setattr(
        embeddings,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args))
        or captured_tiles[-1],
    )
    center = rng.standard_normal((1, 64))
    cluster = make_vectors_at_cosine(center.repeat(2_000, 0), 0.998, rng)
    border_points = make_vectors_at_cosine(center.repeat(3, 0), 0.97, rng)
    vectors = np.vstack(
        [border_points, cluster, cluster[:5], rng.standard_normal((50, 64))]
    )
    result_df = embeddings.near_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())), block_rows=16
    )
    assert rows(result_df) == brute_force_deduplicate(vectors) and captured_tiles[
        0
    ].count() < 40 * len(vectors)


def test_sample_embeddings_match_brute_force(spark, data_dir):
    records = sorted(
        (row["vec_id"], row["embedding"]) for row in read_table(data_dir, "embeddings")
    )
    expected = brute_force_deduplicate(np.array([vector for _, vector in records]))
    assert rows(queries.embedding_near_duplicates(spark, data_dir)) == expected


def test_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0]),
    ]
    actual = rows(
        embeddings.near_duplicates(
            make_embeddings_df(spark, [*enumerate(invalid), *valid, valid[-1]])
        )
    )
    assert actual == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid))),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
    ]


def test_empty_input(spark):
    assert rows(embeddings.near_duplicates(make_embeddings_df(spark, []))) == []
