"""Access to releases in the publisher's folder layout, ``release/NAME/theme=THEME/type=TYPE/FILE``."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.sources.filesystem import Folder

_FILE_PATH_PATTERN = r"\Arelease/([^/]+)/theme=([^/]+)/type=([^/]+)/[^/]+\z"


class FeatureKind(NamedTuple):
    theme: str
    feature_type: str

    def folder(self, release: str) -> str:
        return f"release/{release}/theme={self.theme}/type={self.feature_type}"


PLACES = FeatureKind("places", "place")
DIVISION_AREAS = FeatureKind("divisions", "division_area")


class ReleaseStore:
    """Release folders under one root, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)

    def releases(self, kind: FeatureKind = PLACES) -> list[str]:
        """Return the releases that have files of this feature kind, in lexicographic order."""
        return [
            name
            for name in self._root.names("release")
            if self._root.has_files(kind.folder(name))
        ]

    def latest(self) -> str:
        """Return the latest release with place files. Themes are uploaded sequentially, so a release may lack them."""
        releases = self.releases()
        if not releases:
            raise FileNotFoundError(
                f"no release under {self._root.path} has place files"
            )
        return releases[-1]

    def read(self, release: str, kind: FeatureKind) -> DataFrame:
        return self._spark.read.parquet(f"{self._root.path}/{kind.folder(release)}")

    def write(self, df: DataFrame, release: str, kind: FeatureKind) -> None:
        df.write.parquet(
            f"{self._root.path}/{kind.folder(release)}", compression="zstd"
        )

    def publish(self, release: str, places_df: DataFrame, areas_df: DataFrame) -> None:
        """Write both themes. Places are written last because they make the release visible to ``latest``."""
        self.write(areas_df, release, DIVISION_AREAS)
        self.write(places_df, release, PLACES)

    def write_archive(self, df: DataFrame, kind: FeatureKind) -> None:
        """Write one release per ``release_name``, in a single pass over the data."""
        staging_dir = f"_incoming-{uuid.uuid4().hex}"
        df.write.partitionBy("release_name").parquet(f"{self._root.path}/{staging_dir}")
        for release, partition_dir in self._root.partitions(staging_dir).items():
            self._root.move(partition_dir, kind.folder(release))


def parse_feature_files(listing_df: DataFrame) -> DataFrame:
    """Filter a file listing to paths in the release layout, adding ``release_name``, ``theme`` and ``feature_type``."""
    capture_groups = enumerate(("release_name", *FeatureKind._fields), start=1)
    return listing_df.where(F.col("file_path").rlike(_FILE_PATH_PATTERN)).withColumns(
        {
            name: F.regexp_extract("file_path", _FILE_PATH_PATTERN, group)
            for group, name in capture_groups
        }
    )


def filter_place_files(files_df: DataFrame) -> DataFrame:
    return files_df.where(
        (F.col("theme") == PLACES.theme)
        & (F.col("feature_type") == PLACES.feature_type)
    )


def get_latest_listed_release(listing_df: DataFrame) -> DataFrame:
    """Return the latest listed release with place files, and their count. Fails on evaluation if there is none."""
    file_counts_df = (
        filter_place_files(parse_feature_files(listing_df))
        .groupBy("release_name")
        .agg(F.count_distinct("file_path").alias("n"))
    )
    return file_counts_df.agg(
        F.coalesce(
            F.max("release_name"), F.raise_error("the listing has no place files")
        ).alias("release_name"),
        F.max_by("n", "release_name").alias("place_files"),
    )
