"""Tables with atomic, manifest-based commits.

Every write goes to a new folder. A small JSON manifest, written last, lists the folders that make up the table,
and readers use the latest manifest. An interrupted job therefore leaves the table unchanged, and overwriting a table
never deletes files that an active reader needs. Concurrent writers are not supported.

Only folders written by the current process are ever deleted: those of failed writes automatically, and those of
superseded versions by ``vacuum``. ``unused_folders`` lists folders left by other processes, for a retention job.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeweave.sources.filesystem import Folder

DEFAULT_PART = "all"
_PART_COLUMN = "stored_part"
# Unique names of the data folders created by this process, and the subset that was never committed.
_WRITTEN: set[str] = set()
_ABANDONED: set[str] = set()


class StoredTable:
    """A table made of named parts, each of which can be read or replaced independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format
        self._options = dict(options or {})

    @property
    def path(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        return bool(self._newest()[1])

    def parts(self) -> list[str]:
        """Return the part names, oldest first."""
        return list(self._newest()[1].get("parts", ()))

    def notes(self) -> dict:
        """Return the metadata that writers committed with their changes."""
        return self._newest()[1].get("notes", {})

    def folders(self, parts: Iterable | None = None) -> list[str]:
        """Return the paths of the current data folders, for use by other tools."""
        return self._locate(self._newest()[1], parts)

    def read(self, parts: Iterable | None = None) -> DataFrame:
        """Read the current rows of the given parts, or of all parts by default."""
        manifest = self._newest()[1]
        if not manifest:
            raise FileNotFoundError(f"there is no complete table at {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        return self.spark.read.load(
            self._locate(manifest, parts), self._format, schema, **self._options
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
        before_publishing: Callable[[], None] | None = None,
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        version = self._newest()[0]
        with self._written(rows, partition_by) as folder:
            if before_publishing:
                before_publishing()
            self._publish(version, {}, rows.schema, {DEFAULT_PART: folder}, notes)

    def put(
        self,
        part: str,
        rows: DataFrame,
        instead_of: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Add or replace one part, and remove the parts listed in ``instead_of`` in the same commit."""
        version, manifest = self._newest()
        manifest["parts"] = {
            name: path
            for name, path in manifest.get("parts", {}).items()
            if name not in instead_of
        }
        with self._written(rows) as folder:
            self._publish(version, manifest, rows.schema, {part: folder}, notes)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the rows as a new part and return them read back from storage."""
        part = uuid.uuid4().hex
        self.put(part, rows)
        return self.read([part])

    def put_each(
        self, rows: DataFrame, partition_col: str, expected_values: Iterable = ()
    ) -> None:
        """Add or replace a part per ``partition_col`` value in one job. Missing ``expected_values`` get empty parts."""
        version, manifest = self._newest()
        with self._written(
            rows.withColumn(_PART_COLUMN, F.col(partition_col)), [_PART_COLUMN]
        ) as folder:
            parts = dict.fromkeys(map(str, expected_values)) | self._folder.partitions(
                folder
            )
            self._publish(version, manifest, rows.schema, parts, None)

    def note(self, notes: Mapping, schema: StructType) -> None:
        """Commit metadata without changing any data, creating an empty table if none exists."""
        self._publish(*self._newest(), schema, {}, notes)

    def drop(self) -> None:
        """Mark the table as dropped. Its files remain until ``vacuum`` or a retention job removes them."""
        version, manifest = self._newest()
        if manifest:
            self._folder.create_text(_manifest_name(version + 1), "{}")

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded versions and incomplete writes."""
        return [f"{self.path}/data/{name}" for name in self._unused()]

    def vacuum(self) -> None:
        """Delete superseded and dropped versions written by this process. They must have no active readers."""
        self._remove_unused(_WRITTEN)

    def _unused(self) -> list[str]:
        referenced_folders = {
            path.split("/")[1]
            for path in self._newest()[1].get("parts", {}).values()
            if path
        }
        return [
            name
            for name in self._folder.names("data")
            if name not in referenced_folders
        ]

    def _remove_unused(self, owned_folders: set[str]) -> None:
        for name in owned_folders and owned_folders.intersection(self._unused()):
            self._folder.remove(f"data/{name}")

    def _newest(self) -> tuple[int, dict]:
        """Find the latest version and its manifest by exponential search, as streams write too many to list."""
        version, step = 0, 1
        while step:
            if self._folder.has(_manifest_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return version, (
            json.loads(self._folder.read_text(_manifest_name(version)))
            if version
            else {}
        )

    def _locate(self, manifest: dict, parts: Iterable | None) -> list[str]:
        part_paths = manifest.get("parts", {})
        selected_parts = part_paths if parts is None else map(str, parts)
        return [
            f"{self.path}/{part_paths[name]}"
            for name in selected_parts
            if part_paths.get(name)
        ]

    @contextmanager
    def _written(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Iterator[str]:
        """Write to a new folder and yield its path. Tasks may outlive a failed write, so later writes retry cleanup."""
        name = uuid.uuid4().hex
        _WRITTEN.add(name)
        try:
            writer = rows.write.options(**self._options).partitionBy(*partition_by)
            writer.save(f"{self.path}/data/{name}", self._format)
            yield f"data/{name}"
        except BaseException:
            _ABANDONED.add(name)
            raise
        finally:
            self._remove_unused(_ABANDONED)

    def _publish(
        self,
        version: int,
        previous_manifest: dict,
        schema: StructType,
        parts: dict,
        notes: Mapping | None,
    ) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "parts": previous_manifest.get("parts", {}) | parts,
            "notes": previous_manifest.get("notes", {}) | dict(notes or {}),
        }
        self._folder.create_text(_manifest_name(version + 1), json.dumps(manifest))


def _manifest_name(version: int) -> str:
    return f"manifests/{version:010d}.json"
