"""File system operations that jobs need besides DataFrame I/O, for any Hadoop URI."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, excluding the hidden entries that Spark also skips."""
        if not self.has(subfolder):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in entry_names if not _is_hidden(name))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def has_files(self, subfolder: str) -> bool:
        path = self._at(subfolder)
        if not self._files.isDirectory(path):
            return False
        files = self._files.listFiles(path, False)
        while files.hasNext():
            if not _is_hidden(files.next().getPath().getName()):
                return True
        return False

    def partitions(self, subfolder: str) -> dict[str, str]:
        """Map each partition value to the ``column=value`` folder created by a partitioned write."""
        return {
            unquote(name.partition("=")[2]): f"{subfolder}/{name}"
            for name in self.names(subfolder)
        }

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry within the folder. Fails if the target already exists."""
        destination = self._at(target)
        self._files.mkdirs(destination.getParent())
        if self.has(target) or not self._files.rename(self._at(source), destination):
            raise FileExistsError(f"{self.path}/{target} exists already")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only for entries written by the current run."""
        self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._as_path(f"{self.path}/{name}")


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
