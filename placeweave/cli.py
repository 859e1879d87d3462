"""Command-line interface: ``python -m placeweave COMMAND``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.outlines import normalize_wkb
from placeweave.operators import area_counts, cell_stats
from placeweave.operators.area_shapes import SHAPES, build_outline_variants
from placeweave.plans.cluster_study import THRESHOLDS, ClusterStudy, build_clusterings
from placeweave.plans.containment_study import CASES, ContainmentStudy
from placeweave.plans.importer import THEMES, read_theme_configs, import_release
from placeweave.plans.refresh import refresh
from placeweave.plans.warehouse import CLUSTERINGS, Warehouse
from placeweave.queries import (
    areas,
    cells,
    loading,
    models,
    quality,
    searching,
    streams,
)
from placeweave.session import open_session
from placeweave.sources.csv_files import write_csv
from placeweave.sources.database import Database


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("placeweave").setLevel(logging.INFO)
    result = args.run(spark or SparkSession.getActiveSession() or open_session(), args)
    if result is None:
        return
    if args.csv:
        write_csv(result, args.csv)
    elif args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(args.rows, truncate=40)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load themes of the newest release into the warehouse."""
    themes = [
        *THEMES,
        *(read_theme_configs(spark, args.declarations) if args.declarations else ()),
    ]
    import_release(
        spark, args.source, args.warehouse, args.themes, args.drop, themes, args.release
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a newer release if there is one, rebuild pairs and clusters, and report each division's change."""
    print(refresh(spark, args.source, args.warehouse))


def _cluster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build and store the adaptive clusterings of some thresholds."""
    table = Warehouse(spark, args.warehouse).table(CLUSTERINGS)
    clusterings_df = build_clusterings(
        _read_table(spark, args, "places"), args.thresholds, table
    )
    return cell_stats.totals(clusterings_df).orderBy("threshold")


def _cluster_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build, profile and validate one clustering per threshold."""
    study = ClusterStudy(
        spark, args.folder, Warehouse(spark, args.warehouse).table(CLUSTERINGS)
    )
    if not (args.resume and study.case_file.exists()):
        study.choose_cases(args.thresholds)
    return study.run(_read_table(spark, args, "places"), resume=args.resume).orderBy(
        "case_id"
    )


def _containment_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the places in the largest divisions under their exact and simplified outlines."""
    study = ContainmentStudy(spark, args.folder)
    divisions = _read_table(spark, args, "divisions")
    if not (args.resume and study.case_file.exists()):
        study.choose_cases(divisions, args.cases)
    run_study = study.resume if args.resume else study.run
    return run_study(_read_table(spark, args, "places"), divisions).orderBy(
        F.desc("area")
    )


def _places_in(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List or count the places that one division area covers."""
    tables = (_read_table(spark, args, "places"), _read_table(spark, args, "divisions"))
    outline = build_outline_variants()[args.shape]
    if args.count:
        return area_counts.count_in_division(
            *tables, args.area_id, {args.shape: outline}
        )
    return area_counts.places_in_division(*tables, args.area_id, outline).drop(
        "geometry"
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bulk-load a table into a relational database, with its geometry as hex text."""
    df = Warehouse(spark, args.warehouse).flat(args.table)
    if "geometry" in df.columns:
        df = df.withColumn("geometry", F.hex(normalize_wkb())).withColumnRenamed(
            "geometry", "geometry_hex"
        )
    loaded = Database(spark, args.url).export(df, args.table, args.key, args.drop)
    print(
        f"loaded {args.table}"
        if loaded
        else f"skipped {args.table}: it exists, use --drop to replace it"
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the tables of the warehouse."""
    return Warehouse(spark, args.warehouse).sql(
        args.statement, dict(pair.split("=", 1) for pair in args.parameters)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of input tables."""
    return _discover_queries()[args.name](spark, args.data_dir)


def _read_table(
    spark: SparkSession, args: argparse.Namespace, table_name: str
) -> DataFrame:
    return Warehouse(spark, args.warehouse).table(table_name).read()


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: func
        for module in (loading, areas, cells, searching, quality, models, streams)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "placeweave", description="Geospatial analytics for places and areas on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to print"
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="write the whole result to a new folder instead"
    )
    output_group.add_argument(
        "--parquet",
        metavar="FOLDER",
        help="write the whole result to a new folder instead",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str, **options: object
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        command_parser.set_defaults(run=handler)
        for positional in positionals:
            command_parser.add_argument(positional)
        return command_parser

    import_parser = add_command("import", _import, "warehouse", "source")
    import_parser.add_argument("themes", nargs="*", help="by default all")
    import_parser.add_argument(
        "--release", help="by default the newest that has place files"
    )
    import_parser.add_argument(
        "--declarations",
        metavar="FOLDER",
        help="a folder of NAME.toml files with further themes",
    )
    add_command("refresh", _refresh, "warehouse", "source")
    export_parser = add_command("export", _export, "warehouse", "table", "url")
    export_parser.add_argument("--key", default="id")
    for subparser in (import_parser, export_parser):
        subparser.add_argument(
            "--drop",
            action="store_true",
            help="replace a table that exists instead of skipping it",
        )

    cluster_study_parser = add_command(
        "cluster-study", _cluster_study, "warehouse", "folder"
    )
    for subparser in (
        add_command("cluster", _cluster, "warehouse"),
        cluster_study_parser,
    ):
        subparser.add_argument("--thresholds", type=int, nargs="+", default=THRESHOLDS)
    containment_study_parser = add_command(
        "containment-study", _containment_study, "warehouse", "folder"
    )
    containment_study_parser.add_argument("--cases", type=int, default=CASES)
    for subparser in (cluster_study_parser, containment_study_parser):
        subparser.add_argument(
            "--continue",
            dest="resume",
            action="store_true",
            help="skip the cases that are finished",
        )

    places_in_parser = add_command("places-in", _places_in, "warehouse", "area_id")
    places_in_parser.add_argument("--shape", choices=SHAPES, default="exact")
    places_in_parser.add_argument("--count", action="store_true")
    add_command("sql", _sql, "warehouse", "statement").add_argument(
        "parameters", nargs="*", metavar="NAME=VALUE"
    )

    query_help = "\n".join(
        f"{name}\n    {func.__doc__}" for name, func in _discover_queries().items()
    )
    query_parser = add_command(
        "query",
        _query,
        "data_dir",
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=_discover_queries(), metavar="name")
    return parser
