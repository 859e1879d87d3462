"""Builders for small synthetic DataFrames and geometries."""

import math
import random
import struct
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeweave.sources.tables import SCHEMAS

START_TIME = datetime(2025, 12, 8, tzinfo=UTC)


def _wkb_header(geom_type, order, srid=None):
    endian_flag = b"\1" if order == "<" else b"\0"
    return endian_flag + (
        struct.pack(f"{order}I", geom_type)
        if srid is None
        else struct.pack(f"{order}II", geom_type | 1 << 29, srid)
    )


def point(lon, lat, order="<", srid=None):
    return _wkb_header(1, order, srid) + struct.pack(f"{order}dd", lon, lat)


def polygon(*rings, order="<"):
    body = b"".join(
        struct.pack(
            f"{order}I{2 * len(ring)}d",
            len(ring),
            *(value for vertex in ring for value in vertex),
        )
        for ring in rings
    )
    return _wkb_header(3, order) + struct.pack(f"{order}I", len(rings)) + body


def multipolygon(shape, order="<"):
    """Encode a list of polygons, each a list of closed rings, as a WKB multipolygon."""
    body = b"".join(polygon(*rings, order=order) for rings in shape)
    return _wkb_header(6, order) + struct.pack(f"{order}I", len(shape)) + body


def closed_ring(*vertices):
    return [*vertices, vertices[0]]


def square(x, y, side):
    return closed_ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def random_ring(rng: random.Random, x, y, radius, num_vertices, roughness=0.5):
    """Generate an irregular, non-self-intersecting ring with a random winding order."""
    angle_step = rng.choice([1, -1]) * 2 * math.pi / num_vertices
    radii = [radius * (1 - roughness * rng.random()) for _ in range(num_vertices)]
    return closed_ring(
        *(
            (x + r * math.cos(angle_step * n), y + r * math.sin(angle_step * n))
            for n, r in enumerate(radii)
        )
    )


def random_multipolygon(rng: random.Random, x, y, radius, num_vertices):
    """Generate a polygon with a hole, a second polygon inside the hole, and a tiny polygon outside both."""
    return [
        [
            random_ring(rng, x, y, radius, num_vertices),
            random_ring(rng, x, y, radius * 0.4, max(num_vertices // 4, 12)),
        ],
        [random_ring(rng, x, y, radius * 0.15, 9)],
        [random_ring(rng, x + radius * 1.1, y, radius * 0.02, 7)],
    ]


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Missing columns default to null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_place(key, lon=None, lat=None, name=None, **columns):
    return {
        "id": key,
        "geometry": None if lon is None else point(lon, lat),
        "names": {"primary": name},
    } | columns


def area(key, *rings, **columns):
    return {"id": key, "geometry": polygon(*rings) if rings else None} | columns


def make_edit(edit_number, place_key, hour, lon=None, lat=None, delay=0, **columns):
    event_time = START_TIME + timedelta(hours=hour)
    timestamps = {
        "edited_at": event_time,
        "received_at": event_time + timedelta(hours=delay),
    }
    geometry = None if lon is None else point(lon, lat)
    return (
        {
            "edit_id": edit_number,
            "place_id": place_key,
            "is_delete": False,
            "geometry": geometry,
        }
        | timestamps
        | columns
    )


def random_skewed_positions(
    rng: random.Random, count, x=85.0, y=5.0, spreads=(0.001, 0.02, 0.5, 20)
):
    """Generate positions clustered around ``(x, y)``, with a third of them exactly at that point."""
    positions = [
        (x + rng.gauss(0, spread), y + rng.gauss(0, spread))
        for spread in rng.choices(spreads, k=count)
    ]
    return [(x, y) if n % 3 == 0 else position for n, position in enumerate(positions)]


def rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_records(map(tuple, df.collect()))


def sort_records(records):
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def explain_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def counting_rows(spark):
    """Yield a dict that is populated on exit with input and shuffle metrics for the jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    metrics["read"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled_bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)
