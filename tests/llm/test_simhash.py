import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from placeweave.llm import simhash
from placeweave.llm.golay import GolayKeys
from placeweave.llm.simhash import link_similar_fingerprints, group_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_colliding_columns,
    make_documents,
    extra_columns_preserved,
    random_text,
    connected_components,
)


def reference_fingerprint(text):
    words = WORD_PATTERN.findall(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % (1 << 64)).bit_count()


def test_fingerprints_within_hamming_distance_three_share_a_key():
    golay = GolayKeys()
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    for original in [0, -1, *np.random.default_rng(0).integers(-(2**63), 2**63, 6)]:
        keys, fingerprints = golay.keys(
            np.array(flip_masks, np.uint64).view(np.int64) ^ original
        )
        assert len(
            np.unique(fingerprints[np.isin(keys, keys[fingerprints == original])])
        ) == len(flip_masks)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = GolayKeys().keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 50_000)
    )
    assert 30 < len(keys) / 50_000 < 34 and len(keys) - len(np.unique(keys)) < 200


@pytest.mark.parametrize("largest_bucket, max_distance", [(8192, 3), (60, 3), (60, 2)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, settings, largest_bucket, max_distance
):
    monkeypatch.setattr(simhash, "LARGEST_COMPARED_BUCKET", largest_bucket)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(60)]
    samples = {
        centre
        ^ sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.randint(2, 4) if centre == centres[0] else n % 4
            )
        )
        for n, centre in enumerate([centres[0]] * 400 + rng.choices(centres, k=300))
    }
    fingerprints = np.array(list(samples), np.uint64).view(np.int64).tolist()
    edges = link_similar_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), max_distance
    ).collect()
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(a, b) <= max_distance
    ]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, expected_edges
    )


def test_groups_near_duplicates_and_edge_case_rows(spark):
    near_duplicates = [
        f"{random_text(seed, 400)} {random_text(edit, edit % 3)}"
        for seed in range(5)
        for edit in range(8)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *near_duplicates, random_text(9, 40_000), "two words"]
        ),
        (None, "one"),
        (None, "alone"),
    ]
    rows += [(90, "repeated row")] * 100
    extra_columns = make_colliding_columns("leader")
    result = group_near_duplicates(
        make_documents(spark, rows, fingerprint="replaced", **extra_columns)
    ).collect()
    assert len(result) == len(rows) and extra_columns_preserved(result, extra_columns)
    fingerprint_by_text = {text: reference_fingerprint(text) for _, text in rows}
    assert all(
        row.fingerprint == f"{fingerprint_by_text[row.text]:016x}" for row in result
    )

    fingerprints = {
        doc_id: fingerprint_by_text[text] for doc_id, text in rows if doc_id is not None
    }
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = connected_components(fingerprints, expected_edges)
    assert len(set(expected.values())) < len(set(fingerprints.values()))
    assert {
        row.doc_id: row.component_id for row in result if row.doc_id is not None
    } == expected
    assert {row.text: row.component_id for row in result if row.doc_id is None} == {
        "one": 4,
        "alone": None,
    }
    retained_ids = [row.doc_id for row in result if row.kept]
    assert sorted(retained_ids, key=str) == sorted({*expected.values(), None}, key=str)
