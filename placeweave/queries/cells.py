"""Queries for hexagonal cell indexing, adaptive clustering and profiling of stored clusterings."""

from pyspark.sql import DataFrame, SparkSession

from placeweave.functions.cells import cell_ancestor, cell_to_string, cells_containing
from placeweave.functions.points import position
from placeweave.operators import cell_checks, cell_shapes, cell_stats, clustering
from placeweave.operators.density import find_dense_regions
from placeweave.operators.history import list_release_names
from placeweave.plans.cluster_study import THRESHOLDS, ClusterStudy, build_clusterings
from placeweave.scratch import new_scratch_path
from placeweave.sources.store import StoredTable
from placeweave.sources.tables import read_places, read_table

STREET_THRESHOLD = 20
MAP_THRESHOLD = 200


def index_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index places at resolutions 10, 5 and 1, and add the finest cell's ancestors, which may differ from those cells."""
    point = position()
    indexed = read_places(spark, data_dir).withColumns(
        {"point": point, "cells": cells_containing(point, [10, 5, 1])}
    )
    place_cells = indexed.selectExpr(
        "id",
        "point.*",
        "cells[0] AS cell_10",
        "cells[1] AS cell_5",
        "cells[2] AS cell_1",
    )
    place_cells = place_cells.withColumns(
        {f"parent_{res}": cell_ancestor("cell_10", res) for res in (5, 1)}
    )
    return _format_cell_ids(
        place_cells, "cell_10", "cell_5", "cell_1", "parent_5", "parent_1"
    )


def cell_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places and non-empty leaf cells under each cell at resolutions 1 to 10."""
    return _format_cell_ids(
        clustering.build_pyramid(
            clustering.count_places_per_leaf(read_places(spark, data_dir))
        ),
        "cell",
    )


def adaptive_cells_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an adaptive clustering of places for each default threshold."""
    return build_clusterings(
        read_places(spark, data_dir), THRESHOLDS, _create_store(spark)
    )


def cluster_store_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load existing clusterings, rebuild two thresholds from the current places, and return the full table."""
    store = _create_store(spark)
    store.put_each(_read_stored_cells(spark, data_dir), "threshold")
    build_clusterings(read_places(spark, data_dir), [MAP_THRESHOLD, 5_000], store)
    return store.read()


def cluster_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, profile and validate a clustering per default threshold, returning one summary row each."""
    study = ClusterStudy(
        spark, new_scratch_path(spark, "cluster-study"), _create_store(spark)
    )
    study.choose_cases()
    return study.run(read_places(spark, data_dir))


def place_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each place to a street-level cluster, with the per-level counts that determine its resolution."""
    assignments = clustering.assign_clusters(
        read_places(spark, data_dir).select("id", "geometry"), STREET_THRESHOLD
    )
    return _format_cell_ids(
        assignments.select("id", "leaf", "cell", "res", "level_counts"), "leaf", "cell"
    )


def places_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join places to map clusters by indexing them at each cluster's resolution."""
    places = read_places(spark, data_dir)
    matches = cell_checks.join_places_to_cells(
        places, _build_clusters(places, MAP_THRESHOLD)
    )
    return _format_cell_ids(
        matches.select("place_id", "cell", "res", "place_count"), "cell"
    )


def boundary_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that a spatial join on the cluster polygons would miss."""
    places = read_places(spark, data_dir)
    mismatches = cell_checks.find_boundary_mismatches(
        places, _build_clusters(places, MAP_THRESHOLD, 5_000)
    )
    return _format_cell_ids(
        mismatches.selectExpr(
            "threshold", "cell", "place_id", "* EXCEPT (threshold, cell, place_id)"
        ),
        "cell",
    )


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the street-level clustering between consecutive archived releases."""
    archive = read_table(spark, data_dir, "old_places")
    return cell_checks.compute_cluster_drift(
        archive, list_release_names(archive), STREET_THRESHOLD
    )


def cluster_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marker position, top category and category diversity of each map cluster."""
    return _format_cell_ids(
        clustering.profile_categories(read_places(spark, data_dir), MAP_THRESHOLD),
        "cell",
    )


def cluster_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the five highest-confidence places per map cluster as a spatially balanced sample for rendering."""
    places = read_places(spark, data_dir).select("id", "geometry", "confidence")
    return _format_cell_ids(
        clustering.downsample_clusters(places, MAP_THRESHOLD, per_cluster=5), "cell"
    )


def dense_cell_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find built-up regions formed by adjacent resolution-7 cells with at least five places each."""
    return _format_cell_ids(
        find_dense_regions(read_places(spark, data_dir), res=7, min_places=5),
        "cell",
        "region_id",
    )


def area_cell_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polyfill each area by cell centre, at resolution 3 for major areas and 7 for local areas."""
    major_cells = cell_shapes.cell_cover(
        read_table(spark, data_dir, "major_areas"), res=3
    )
    return _format_cell_ids(
        major_cells.union(
            cell_shapes.cell_cover(read_table(spark, data_dir, "local_areas"), res=7)
        ),
        "cell",
    )


def cell_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre and renderable polygon of each valid stored cell."""
    cells = _filter_valid_cells(
        _read_stored_cells(spark, data_dir).select("cell").distinct()
    )
    return _format_cell_ids(cell_shapes.with_shapes(cells), "cell")


def coarsen_stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarsen the stored clustering from a threshold of 10,000 places per cell to 30,000."""
    cells = _filter_valid_cells(
        _read_stored_cells(spark, data_dir).where("threshold = 10000")
    )
    return _format_cell_ids(clustering.coarsen(cells, 30_000), "cell")


def cell_stats_by_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored clustering by resolution."""
    return cell_stats.by_resolution(_read_stored_cells(spark, data_dir))


def cell_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored clustering by decile of places per cell."""
    return cell_stats.deciles(_read_stored_cells(spark, data_dir))


def cell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and distribution statistics for each stored clustering."""
    return cell_stats.totals(_read_stored_cells(spark, data_dir))


def cell_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored cell, compute the share of its clustering's places in cells with an equal or lower count."""
    shares = cell_stats.with_cumulative_share(_read_stored_cells(spark, data_dir))
    return shares.select("threshold", "cell", "place_count", "cumulative_share")


def cell_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of places per cell for each stored clustering."""
    return cell_stats.gini(_read_stored_cells(spark, data_dir))


def approx_cell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of places per cell for each stored clustering."""
    return cell_stats.compute_percentiles(
        _read_stored_cells(spark, data_dir), [10, 25, 50, 75, 90, 95, 99]
    )


def cell_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored clustering, count invalid cell IDs and cells with an ancestor in the same clustering."""
    return cell_checks.count_overlaps(
        cell_checks.with_cell_ids(_read_stored_cells(spark, data_dir))
    )


def threshold_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by place count that exceed each stored clustering's threshold."""
    return cell_stats.get_top_oversized_cells(_read_stored_cells(spark, data_dir))


def _build_clusters(places: DataFrame, *thresholds: int) -> DataFrame:
    return clustering.adaptive_cells(
        clustering.count_places_per_leaf(places), thresholds
    )


def _create_store(spark: SparkSession) -> StoredTable:
    return StoredTable(spark, new_scratch_path(spark, "clusterings"))


def _read_stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_cells")


def _filter_valid_cells(stored_cells: DataFrame) -> DataFrame:
    return cell_checks.with_cell_ids(stored_cells).where("cell IS NOT NULL")


def _format_cell_ids(rows: DataFrame, *cell_columns: str) -> DataFrame:
    return rows.withColumns({name: cell_to_string(name) for name in cell_columns})
