"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy keys for candidate generation.

Fingerprints are deduplicated first, then shuffled and sorted by bucket key. Each task verifies the candidate pairs in
its buckets and emits only a spanning forest of the matches. Fingerprints in oversized buckets are instead linked
through shared neighbours in Hamming space, which is also exact and runs in linear time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.evaluation import apply_arrow_udf
from placeweave.llm.golay import MAX_HAMMING_DISTANCE, GolayKeys
from placeweave.llm.records import wrap_records, unwrap_records, join_results
from placeweave.operators.components import connected_components, label_local_components
from placeweave.scratch import materialize, materialize_with_count, release
from placeweave.sizing import repartition_for_compute
from placeweave.skew import salted_join

HASH_SEED = 42
# Approximate bucket size at which pairwise comparison costs as much as enumerating 2,081 neighbours per fingerprint.
LARGEST_COMPARED_BUCKET = 8192
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeats. A shingle is
    ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms a single shingle.
    Null text, or text with no words, hashes to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary())
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in encoded], pa.int64()
        )

    return apply_arrow_udf(compute_fingerprints, "long", text)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits. No match is missed.

    Adds ``fingerprint`` (hex), ``component_id`` (the group's smallest id, or null if all ids are null) and ``kept``.
    ``kept`` is true for exactly one row per group: the row with the smallest id, or one such row if the id or row is
    duplicated. Null and empty texts have fingerprint zero and are matched like any other text.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    records = wrap_records(documents, id_column)
    fingerprint = simhash(F.col("record")[text_column], shingle_words)
    hashed = materialize(records.select("row_key", fingerprint.alias("fingerprint")))
    distinct = hashed.groupBy("fingerprint").agg(
        F.min("row_key").alias("first"), F.count("*").alias("count")
    )
    distinct = materialize(distinct)

    components = connected_components(
        link_similar_fingerprints(distinct.select("fingerprint"), max_distance)
    )
    linked = materialize(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    leaders = linked.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("count")
    )
    members = linked.select("fingerprint", "component")
    with_leader = salted_join(
        members,
        leaders.drop("count"),
        ["component"],
        sizes=leaders,
        spread_by=["fingerprint"],
    )
    groups = distinct.join(with_leader, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS leader"
    )
    grouped = materialize(
        salted_join(
            hashed, groups, ["fingerprint"], sizes=distinct, spread_by=["row_key"]
        )
    )
    release(hashed, distinct, linked)

    result_columns = {
        "fingerprint": F.lower(F.lpad(F.hex("fingerprint"), 16, "0")),
        "component_id": F.col("leader.id"),
        "kept": F.col("row_key") == F.col("leader"),
    }
    return unwrap_records(join_results(records, grouped), result_columns)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges have the same connected components as the graph of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_HAMMING_DISTANCE}")
    repartitioned = repartition_for_compute(fingerprints, bytes_per_task=1 << 20)
    keys = repartitioned.mapInArrow(_add_bucket_keys, "key long, fingerprint long")
    hot_keys, num_hot_keys = materialize_with_count(
        keys.groupBy("key").count().where(f"count > {LARGEST_COMPARED_BUCKET}")
    )
    if not num_hot_keys:
        return _compare_within_buckets(keys, max_distance)

    hot_rows, regular_rows = (
        salted_join(
            keys, hot_keys, ["key"], how, sizes=hot_keys, spread_by=["fingerprint"]
        )
        for how in ("left_semi", "left_anti")
    )
    hot_fingerprints = materialize(hot_rows.select("fingerprint").distinct())
    return _compare_within_buckets(regular_rows, max_distance).union(
        _link_via_shared_neighbours(hot_fingerprints, max_distance)
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _add_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    golay = GolayKeys()
    for batch in batches:
        yield pa.record_batch(
            list(golay.keys(batch["fingerprint"].to_numpy())), ["key", "fingerprint"]
        )


def _compare_within_buckets(keys: DataFrame, max_distance: int) -> DataFrame:
    buckets = keys.repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a long, b long"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row with the preceding rows in its bucket, carrying the last bucket over to the next batch."""
    keys = hashes = np.empty(0, np.int64)
    for batch in batches:
        num_carried = len(keys)
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        hashes = np.concatenate([hashes, batch["fingerprint"].to_numpy()])
        roots = np.arange(len(keys))
        rows = np.arange(num_carried, len(keys))
        lag = 1
        index_in_bucket = roots - np.searchsorted(keys, keys)
        while len(rows := rows[index_in_bucket[rows] >= lag]):
            matches = rows[
                np.bitwise_count((hashes[rows] ^ hashes[rows - lag]).view(np.uint64))
                <= max_distance
            ]
            if len(matches):
                roots = label_local_components(
                    roots[matches], roots[matches - lag], len(keys)
                )[roots]
            lag += 1
        has_edge = hashes != hashes[roots]
        yield pa.record_batch([hashes[has_edge], hashes[roots[has_edge]]], ["a", "b"])
        in_last_bucket = keys == keys[-1:]
        keys = keys[in_last_bucket]
        hashes = hashes[in_last_bucket]


def _link_via_shared_neighbours(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Link fingerprints within ``max_distance`` by joining their Hamming balls.

    Two fingerprints match if some point is within half the distance (the inner radius) of one and within the
    remainder (the outer radius) of the other. Every fingerprint in a point's inner radius matches every one in its
    outer radius, so an edge to the smallest inner fingerprint is sufficient.
    """
    inner_radius = max_distance // 2
    outer_radius = max_distance - max_distance // 2
    repartitioned = repartition_for_compute(
        fingerprints, "fingerprint", bytes_per_task=1 << 14
    )
    min_by_point = (
        _expand_hamming_ball(repartitioned, inner_radius)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("host"))
    )
    matches = (
        _expand_hamming_ball(repartitioned, outer_radius)
        .join(min_by_point, "point")
        .where("fingerprint != host")
    )
    return matches.selectExpr("fingerprint AS a", "host AS b")


def _expand_hamming_ball(fingerprints: DataFrame, radius: int) -> DataFrame:
    bits = [1 << bit for bit in range(63)] + [-1 << 63]
    xor_masks = [
        sum(subset)
        for distance in range(radius + 1)
        for subset in combinations(bits, distance)
    ]
    exploded = fingerprints.withColumn(
        "flip", F.explode(F.from_json(F.lit(str(xor_masks)), "array<long>"))
    )
    return exploded.selectExpr("fingerprint", "fingerprint ^ flip AS point")
