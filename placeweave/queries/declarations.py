"""Query that adds a custom theme using a declaration file and the CLI."""

from pyspark.sql import DataFrame, SparkSession

from placeweave.cli import main
from placeweave.plans.warehouse import Warehouse
from placeweave.scratch import new_scratch_path
from placeweave.sources.filesystem import Folder
from placeweave.sources.releases import ReleaseStore
from placeweave.sources.tables import CURRENT_RELEASE, read_areas, read_places

PLACE_ADDRESSES = """
theme = "places"
type = "place"
key = ["id", "address_number"]
rows = '''
    SELECT id, position + 1 AS address_number, geometry,
        address.freeform, address.locality, address.region, address.country
    FROM {source} LATERAL VIEW posexplode(addresses) listed AS position, address
    WHERE address IS NOT NULL
'''
"""


def import_declared_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare an addresses table in TOML, import it with the built-in themes, then drop and reimport only that table."""
    source, target, declarations_dir = (
        new_scratch_path(spark, label) for label in ("releases", "warehouse", "themes")
    )
    ReleaseStore(spark, source).publish(
        CURRENT_RELEASE, read_places(spark, data_dir), read_areas(spark, data_dir)
    )
    Folder(spark, declarations_dir).create_text("place_addresses.toml", PLACE_ADDRESSES)
    main(["import", target, source, "--declarations", declarations_dir], spark)
    main(
        [
            "import",
            target,
            source,
            "place_addresses",
            "--drop",
            "--declarations",
            declarations_dir,
        ],
        spark,
    )
    return Warehouse(spark, target).flat("place_addresses")
