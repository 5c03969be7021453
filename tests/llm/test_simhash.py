"""Test SimHash against bit-by-bit reference fingerprints and a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from cellreach.llm import queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_text,
)
from tests.support import read_table, rows


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_reference_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    ids = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    return find_connected_components(ids, ((ids[a], ids[b]) for a, b in pairs if a < b))


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Return signed 64-bit fingerprints: random values, near-duplicate chains and a dense cluster varying in few bits."""
    rng, fingerprints = random.Random(seed), []

    def make_flip_mask(bits, max_flips: int) -> int:
        return sum(1 << bit for bit in rng.sample(bits, rng.randint(1, max_flips)))

    for _ in range(300):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(rng.randrange(4)):
            fingerprints.append(fingerprints[-1] ^ make_flip_mask(range(64), 6))
    variable_bits = rng.sample(range(64), 24)
    fingerprints += [
        fingerprints[0] ^ make_flip_mask(variable_bits, 9) for _ in range(600)
    ]
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()


@pytest.mark.parametrize(
    ("segment_bits", "radius"), [(2, 4), (2, 0), (1, 3), (4, 6), (8, 4), (16, 3)]
)
def test_grid_join_components_match_brute_force(segment_bits, radius):
    fingerprints = generate_clustered_fingerprints(segment_bits)
    roots = simhash.SegmentGrids(segment_bits, radius).components(
        np.array(fingerprints).view(np.uint64), grid=0
    )
    assert dict(enumerate(roots)) == find_reference_components(
        dict(enumerate(fingerprints)), radius
    )


def test_embedding_preserves_manhattan_distance_and_lower_bounds_hamming_distance():
    left, right = np.random.default_rng(0).integers(
        2**64, size=(2, 500), dtype=np.uint64
    )
    popcounts = [
        np.bitwise_count(side.view(np.uint8)).reshape(-1, 8).astype(int)
        for side in (left, right)
    ]
    grids = simhash.SegmentGrids(8, 4)
    distances = np.bitwise_count(grids.embed(left) ^ grids.embed(right))
    assert (distances == abs(popcounts[0] - popcounts[1]).sum(axis=1)).all()
    assert (distances <= np.bitwise_count(left ^ right)).all()
    with pytest.raises(ValueError, match="outnumber"):
        simhash.SegmentGrids(16, 4)


def test_splitting_oversized_cells_preserves_components(spark):
    fingerprints = generate_clustered_fingerprints(7)
    df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = rows(simhash.spanning_links(df, simhash.SegmentGrids(2, 4), cell_rows=150))
    assert find_connected_components(fingerprints, edges) == find_reference_components(
        dict(zip(fingerprints, fingerprints)), 4
    )


def test_sample_corpus_matches_reference(spark, data_dir):
    expected = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_table(data_dir, "documents")
    }
    roots = find_reference_components(expected, 4)
    assert len(set(roots.values())) < len(set(expected.values()))
    assert rows(queries.simhash_near_duplicates(spark, data_dir)) == [
        (doc_id, f"{value:016x}", roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, value in sorted(expected.items())
    ]


def test_edge_case_texts(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "ONE",
                "école İ ß\u00a0x",
                "a b c d e",
                "a\tB\n\nc d  e ",
            ]
        )
    )
    actual = rows(
        simhash.near_duplicates(documents(spark, texts.items())),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert [value % 2**64 for _, value, _ in actual] == list(
        map(plain_fingerprint, texts.values())
    )
    assert [component_id for *_, component_id in actual] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        3,
        9,
        10,
        10,
    ]


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    docs_df = documents(
        spark,
        [
            (5, generate_text(1)),
            (5, generate_text(1)),
            (None, generate_text(1)),
            (None, generate_text(2)),
            (5, generate_text(3)),
        ],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(actual := rows(deduped_df, "doc_id", "text")) == {
        (5, generate_text(1)),
        (None, generate_text(2)),
        (5, generate_text(3)),
    }
    assert len(actual) == 3


def test_empty_input(spark):
    assert rows(simhash.near_duplicates(documents(spark, []))) == []
