"""Load the themes of the latest release into the warehouse.

To load an additional table, define a ``Theme`` and pass it along with the built-in ones::

    links = Theme("division_links", DIVISION_AREAS, keeping("id", "division_id", "parent_division_id"))
    import_release(spark, source, target, ["division_links"], themes=[*THEMES, links])

A theme can also be defined in a config file, without any code; see ``read_theme_configs``.
"""

import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from placeweave.functions.points import with_position
from placeweave.operators.area_shapes import with_measures
from placeweave.operators.clustering import with_leaf
from placeweave.operators.constraints import (
    enforce_constraints,
    geometry_faults,
    point_faults,
)
from placeweave.operators.flatten import (
    flatten_divisions,
    flatten_places,
    sanitize_for_storage,
)
from placeweave.plans.warehouse import CLUSTERINGS, Warehouse
from placeweave.sources.filesystem import Folder
from placeweave.sources.layout import sort_for_lookup
from placeweave.sources.releases import (
    DIVISION_AREAS,
    PLACES,
    FeatureKind,
    ReleaseStore,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Theme:
    """Specification for loading one table from one release directory.

    ``faults`` returns the conditions that fail the load, in addition to a null or duplicate ``key``. ``derived_tables``
    are dropped whenever the table is loaded, because they would be stale. ``arrange`` sorts the validated rows before
    writing, and may add lookup columns.
    """

    name: str
    source: FeatureKind
    project: Callable[[DataFrame], DataFrame]
    key: str | Sequence[str] = "id"
    faults: Callable[[], Mapping[str, Column]] = dict
    derived_tables: Sequence[str] = ()
    arrange: Callable[[DataFrame], DataFrame] | None = None

    def checked_rows(
        self, release_store: ReleaseStore, release: str
    ) -> tuple[DataFrame, int]:
        """Return the validated rows of a release and the row count, or raise ``ConstraintError``."""
        df = self.project(release_store.read(release, self.source))
        return df, enforce_constraints(df, self.name, self.key, self.faults())


def _sort_divisions(divisions: DataFrame) -> DataFrame:
    return sort_for_lookup(
        with_measures(divisions),
        "(xmin + xmax) / 2",
        "(ymin + ymax) / 2",
        "admin_level",
    )


def _sort_places(places: DataFrame) -> DataFrame:
    return with_leaf(
        sort_for_lookup(with_position(places), "lon", "lat", "basic_category")
    )


THEMES = (
    Theme(
        "divisions",
        DIVISION_AREAS,
        flatten_divisions,
        "id",
        geometry_faults,
        arrange=_sort_divisions,
    ),
    Theme(
        "places",
        PLACES,
        flatten_places,
        "id",
        point_faults,
        (CLUSTERINGS,),
        arrange=_sort_places,
    ),
)


class ImportResult(NamedTuple):
    theme: str
    action: str  # loaded, replaced or skipped
    stored_rows: int


def keeping(*columns: Column | str) -> Callable[[DataFrame], DataFrame]:
    """Return a projection that selects ``columns``, serializes nested ones to JSON and strips NULs from strings."""
    return lambda raw_df: sanitize_for_storage(raw_df.select(*columns))


def read_theme_configs(spark: SparkSession, config_dir: str) -> list[Theme]:
    """Read one theme from each ``NAME.toml`` file in ``config_dir``.

    Each file sets ``theme`` and ``type`` (the release directory), ``key`` (a list of columns) and ``rows`` (a Spark SQL
    query over ``{source}``). As in the built-in themes, nested columns become JSON and NULs are stripped from strings.
    """
    folder = Folder(spark, config_dir)
    if not folder.has(""):
        raise FileNotFoundError(
            f"there is no folder of theme declarations at {config_dir}"
        )

    def parse_theme(filename: str) -> Theme:
        config = tomllib.loads(folder.read_text(filename))
        if config.keys() != {"theme", "type", "key", "rows"}:
            raise ValueError(
                f"{filename} must set theme, type, key and rows, and nothing else"
            )

        def project(raw_df: DataFrame) -> DataFrame:
            return sanitize_for_storage(spark.sql(config["rows"], source=raw_df))

        source = FeatureKind(config["theme"], config["type"])
        return Theme(filename.removesuffix(".toml"), source, project, config["key"])

    return [
        parse_theme(filename)
        for filename in folder.names()
        if filename.endswith(".toml")
    ]


def import_release(
    spark: SparkSession,
    source: str,
    target: str,
    theme_names: Sequence[str] = (),
    drop: bool = False,
    themes: Sequence[Theme] = THEMES,
    release: str | None = None,
) -> list[ImportResult]:
    """Load the named themes (default: all, in name order) from ``release`` (default: the latest with place files).

    A theme whose table is already fully written is skipped unless ``drop`` is set. A failed or interrupted load leaves
    the table unchanged.
    """
    themes_by_name = {theme.name: theme for theme in themes}
    if unknown := [name for name in theme_names if name not in themes_by_name]:
        raise ValueError(
            f"unknown themes {unknown}; choose from {sorted(themes_by_name)}"
        )
    release_store = ReleaseStore(spark, source)
    warehouse = Warehouse(spark, target)
    release = release or release_store.latest()
    results = []
    for name in theme_names or sorted(themes_by_name):
        results.append(
            _load_theme(themes_by_name[name], release_store, release, warehouse, drop)
        )
        logger.info("release %s: %s %s, %d rows", release, *results[-1])
    return results


def _load_theme(
    theme: Theme,
    release_store: ReleaseStore,
    release: str,
    warehouse: Warehouse,
    drop: bool,
) -> ImportResult:
    table = warehouse.table(theme.name)
    existed = table.exists()
    if existed and not drop:
        return ImportResult(theme.name, "skipped", table.notes()["rows"])

    def drop_derived_tables() -> None:
        for name in theme.derived_tables:
            warehouse.table(name).drop()

    df, row_count = theme.checked_rows(release_store, release)
    metadata = {"release": release, "rows": row_count, "columns": df.columns}
    table.replace(
        theme.arrange(df) if theme.arrange else df,
        notes=metadata,
        before_publishing=drop_derived_tables,
    )
    return ImportResult(theme.name, "replaced" if existed else "loaded", row_count)
