import numpy as np
import pyarrow as pa

from placeweave.llm import embedding_dedup
from placeweave.llm.embedding_dedup import find_near_duplicate_vectors
from placeweave.llm.projections import HASH_BITS, SKETCH_HASHES, Passes
from tests.llm.samples import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_recall_against_brute_force_with_clusters_larger_than_the_window(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "PIVOTS", 20)
    rng = np.random.default_rng(5)
    clusters = [(400, 0.05), (150, 0.2), (150, 0.27), *[(2, 0.25)] * 250]
    vectors = np.concatenate(
        [
            rng.normal(size=32) + noise * rng.normal(size=(size, 32))
            for size, noise in clusters
        ]
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    result = sorted(find_near_duplicate_vectors(df, window=16).collect())

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    link_counts = np.array([row.n_links for row in result])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    for subset in (slice(0, 400), slice(400, 700), slice(700, None)):
        assert link_counts[subset].sum() >= 0.99 * adjacency[subset].sum() > 0
    expected = connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    assert np.mean([row.component_id == expected[row.vec_id] for row in result]) > 0.995
    assert all(expected[row.component_id] == expected[row.vec_id] for row in result)
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)


def test_sketch_filter_keeps_pairs_at_threshold_and_drops_unrelated_vectors():
    rng = np.random.default_rng(7)
    basis = np.linalg.qr(rng.normal(size=(900, 900)))[0]
    anchors, orthogonal, unrelated = np.split(basis, 3)
    vectors = np.concatenate(
        [anchors, 0.93 * anchors + np.sqrt(1 - 0.93**2) * orthogonal, unrelated]
    )
    bits = (vectors @ rng.normal(size=(900, SKETCH_HASHES * HASH_BITS)) > 0).reshape(
        900, SKETCH_HASHES, HASH_BITS
    )
    sketches = (bits @ (1 << np.arange(HASH_BITS))).tolist()
    columns = {
        "rank": range(900),
        "reach": [900] * 900,
        "core": [-1] * 900,
        "label": ["a"] * 900,
        "sketch": sketches,
    }
    passes = Passes.reaching(
        recall=0.999, threshold=0.93, window=256, largest_label=1_000_000, seed=0
    )
    assert passes.screen_blocks(0, 0, 0, pa.table(columns))["rank"].to_pylist() == list(
        range(600)
    )


def test_handles_edge_case_rows(spark):
    base_vector = [1.0, 2.0]
    nan = float("nan")
    inf = float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    unmatched = [
        (10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)
    ] + [(30, base_vector, None), (31, base_vector, None)]
    unmatched += [
        (32, base_vector, 2),
        (33, [1.0, 2.0, 0.0], 1),
        (34, [-1.0, -2.0], 1),
        (None, [9.0, -1.0], 1),
    ]
    duplicates = [
        (3, base_vector, 1),
        (3, base_vector, 1),
        (None, base_vector, 1),
        (4, [1e30, 2e30], 1),
    ]
    df = spark.createDataFrame(unmatched + duplicates, SCHEMA).selectExpr(
        "*", "7 AS node", "7 AS record", "7 AS n_links"
    )
    result = find_near_duplicate_vectors(df).select(
        "vec_id", "n_links", "component_id", "kept", "node", "record"
    )
    expected = [(row[0], 0, row[0], True, 7, 7) for row in unmatched] + [
        (row[0], 3, 3, row[0] == 3, 7, 7) for row in duplicates
    ]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA))
        .select("n_links", "kept")
        .collect()
        == []
    )
