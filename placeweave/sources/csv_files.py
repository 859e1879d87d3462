"""CSV readers and writers for exchanging data with other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placeweave.sources.store import StoredTable

# RFC 4180 quoting. Whitespace and line breaks in values are preserved; nulls and empty strings become empty fields.
# Files with multi-line records are not splittable on read, so the number of records per file is capped instead.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "maxRecordsPerFile": "1000000",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame as CSV to a new folder."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).csv(path, schema)


def csv_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a CSV-backed table, for human-readable output that is overwritten in full."""
    return StoredTable(spark, path, "csv", CSV_OPTIONS)
