"""The command line: one subcommand for each job that a scheduler would call."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waystone.contributors import queries as contributor_queries
from waystone.imports import queries as import_queries
from waystone.imports.osm import MapImport
from waystone.imports.registry import RegistryImport
from waystone.learning import queries as learning_queries
from waystone.people import queries as people_queries
from waystone.plans import queries as plan_queries
from waystone.plans.catalog import FEEDS, layer_namespaces, publish_warehouse
from waystone.plans.nightly import run_nightly_refresh
from waystone.plans.retention import ImportWithRetention
from waystone.quality import queries as quality_queries
from waystone.session import build_session
from waystone.sites import queries as site_queries
from waystone.sites.report import publish_duplicate_report
from waystone.sources import schemas
from waystone.sources.jdbc import DatabaseTable
from waystone.sources.parquet import read_validated_parquet
from waystone.sources.published import AppendLog, VersionedTable, publish_table
from waystone.sources.tables import find_table, read_table
from waystone.streaming import activity, records, sites
from waystone.streaming import queries as streaming_queries
from waystone.streaming.feeds import read_file_stream

QUERY_MODULES = (
    import_queries,
    plan_queries,
    people_queries,
    site_queries,
    contributor_queries,
    quality_queries,
    streaming_queries,
    learning_queries,
)
STREAMS = (
    "objects",
    "census",
    "map",
    "timeline",
    "user-stats",
    "alerts",
    "worklist",
    "hourly-edits",
    "sessions",
)

Arguments = argparse.Namespace


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of all `queries` modules by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_registry_import(spark: SparkSession, args: Arguments) -> RegistryImport:
    return RegistryImport(
        spark, schemas.SCHEMA_BY_TABLE[args.table], args.landing, args.target, args.seed
    )


def _create_map_import(
    spark: SparkSession, args: Arguments
) -> tuple[MapImport, DataFrame]:
    job = MapImport(
        spark, args.landing, args.target, args.log, args.seed, args.log_seed
    )
    return job, read_validated_parquet(spark, args.boxes, schemas.REGION_BOXES)


def import_feed(spark: SparkSession, args: Arguments) -> None:
    """Import a registry collection from a Parquet feed of changes."""
    changes = read_validated_parquet(
        spark,
        args.source,
        schemas.SCHEMA_BY_TABLE[schemas.CHANGE_FEED_BY_TABLE[args.table]],
    )
    if args.ledger:
        _create_registry_import(spark, args).run_daily(
            changes, AppendLog(spark, args.ledger, schemas.IMPORT_RUNS)
        ).show()
    else:
        print(_create_registry_import(spark, args).run(changes))


def import_retained(spark: SparkSession, args: Arguments) -> None:
    """Import the document feed day by day, and expire the versions that this call writes and supersedes."""
    changes = read_validated_parquet(
        spark, args.source, schemas.REGISTRY_OBJECT_CHANGES
    )
    ImportWithRetention(spark, args.location, args.keep, args.seed).run(
        changes
    ).orderBy("run_date", ascending=False).show()


def import_database(spark: SparkSession, args: Arguments) -> None:
    """Import a registry collection straight from the application's database."""
    options = json.loads(args.options_file.read_text()) if args.options_file else {}
    source = DatabaseTable(args.url, args.source_table, options, args.connections)
    print(
        _create_registry_import(spark, args).run(
            source.scan(spark, schemas.SCHEMA_BY_TABLE[args.table])
        )
    )


def import_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Import the wayside nodes edited since the logged cursor from a snapshot of the map."""
    job, boxes = _create_map_import(spark, args)
    job.run_snapshot(
        read_validated_parquet(spark, args.source, schemas.OSM_ELEMENTS),
        boxes,
        args.run_time,
    )


def import_responses(spark: SparkSession, args: Arguments) -> None:
    """Import saved responses of the map service, run by run."""
    job, boxes = _create_map_import(spark, args)
    responses = read_validated_parquet(spark, args.source, schemas.OSM_RESPONSES)
    summaries = job.run_responses(
        responses, boxes, args.reports, cautious=args.cautious
    )
    summaries.orderBy("run_date", ascending=False).show()


def build_models(spark: SparkSession, args: Arguments) -> None:
    """Rebuild all models from the stored tables."""
    plan_queries.model_build(spark, args.data, args.output).show()


def report_duplicates(spark: SparkSession, args: Arguments) -> None:
    """Write the moderators' report from the published table of candidate pairs."""
    publish_duplicate_report(
        VersionedTable(spark, args.candidates).read(), args.output, args.run_date
    )


def nightly(spark: SparkSession, args: Arguments) -> None:
    """Run the three imports, all models and the duplicate report."""
    run_nightly_refresh(spark, args.data, args.warehouse, args.run_date).show()


def stream(spark: SparkSession, args: Arguments) -> None:
    """Bring a streaming job's table up to date with the files that have arrived."""

    def feed(name: str = "registry_object_changes") -> DataFrame:
        return read_file_stream(
            spark,
            f"{args.feeds}/{name}",
            schemas.SCHEMA_BY_TABLE[name],
            args.files_per_batch,
        )

    def stored(name: str = "registry_objects") -> DataFrame:
        return read_table(spark, args.data, name)

    def seed(name: str = "registry_objects") -> str | None:
        return find_table(spark, args.data, name)

    at = args.location
    census = "registry_census"
    census_feed = "registry_census_changes"
    jobs = {
        "objects": lambda: records.maintain_records(
            feed(), schemas.REGISTRY_OBJECTS, at, seed()
        ),
        "census": lambda: records.maintain_records(
            feed(census_feed), schemas.REGISTRY_CENSUS, at, seed(census)
        ),
        "map": lambda: sites.maintain_map_table(
            feed("osm_responses"), stored("region_boxes"), at, seed("osm_objects")
        ),
        "timeline": lambda: records.maintain_death_timeline(feed(), at, seed()),
        "user-stats": lambda: records.maintain_user_stats(
            feed(), feed(census_feed), at, seed(), seed(census)
        ),
        "alerts": lambda: sites.alert_on_duplicates(feed(), stored(), at),
        "worklist": lambda: sites.maintain_unregistered_nodes(
            feed("osm_responses"), stored(), at
        ),
        "hourly-edits": lambda: activity.maintain_hourly_edits(feed(), at),
        "sessions": lambda: activity.maintain_contributor_sessions(feed(), at),
    }
    jobs[args.job]().show()


def publish_catalog(spark: SparkSession, args: Arguments) -> None:
    """Catch up with all feeds, rebuild the models and register everything in the session's catalog."""
    feeds = {
        table: read_file_stream(
            spark, f"{args.feeds}/{feed}", schemas.SCHEMA_BY_TABLE[feed]
        )
        for table, feed in FEEDS.items()
    }
    seeds = {table: find_table(spark, args.data, table) for table in FEEDS}
    boxes = read_table(spark, args.data, "region_boxes")
    publish_warehouse(
        feeds, seeds, boxes, args.warehouse, layer_namespaces(args.prefix)
    ).show()


def query(spark: SparkSession, args: Arguments) -> None:
    """Answer one of the named queries from the tables in a data folder."""
    rows = get_queries_by_name()[args.name](spark, args.data)
    (publish_table(rows, args.name, args.output) if args.output else rows).show()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Locations may be on any file system that Spark can reach."""
    parser = argparse.ArgumentParser(prog="waystone")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable[[SparkSession, Arguments], None], **required: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for name, meaning in required.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", required=True, help=meaning
            )
        return subparser

    data = "folder of the input tables"
    tables = {
        "landing": "location of the landing table",
        "target": "location of the stored table",
    }
    map_tables = {
        **tables,
        "boxes": "Parquet table of region boxes",
        "log": "location of the sync log",
    }

    from_feed = command(import_feed, source="Parquet feed of changes", **tables)
    from_feed.add_argument(
        "--ledger", help="run once per day of the feed, and account for the runs here"
    )
    from_database = command(
        import_database, url="JDBC URL", source_table="the collection's table", **tables
    )
    from_database.add_argument(
        "--options-file",
        type=Path,
        help="JSON object of JDBC options, such as the login",
    )
    from_database.add_argument("--connections", type=int, default=8)
    from_snapshot = command(
        import_snapshot, source="Parquet table of map elements", **map_tables
    )
    from_snapshot.add_argument(
        "--run-time", required=True, type=datetime.fromisoformat, help="with its zone"
    )
    from_responses = command(
        import_responses,
        source="Parquet feed",
        reports="folder for the reports",
        **map_tables,
    )
    from_responses.add_argument(
        "--cautious",
        action="store_true",
        help="log the cursor of the box furthest behind",
    )
    retained = command(
        import_retained,
        source="Parquet feed of changes",
        location="folder for the tables and ledger",
    )
    retained.add_argument(
        "--keep", type=int, default=1, help="versions to keep of each table"
    )
    for subparser in (
        from_feed,
        from_database,
        from_snapshot,
        from_responses,
        retained,
    ):
        subparser.add_argument(
            "--seed", help="plain Parquet table that the stored table starts from"
        )
    for subparser in (from_feed, from_database):
        subparser.add_argument("table", choices=schemas.CHANGE_FEED_BY_TABLE)
    for subparser in (from_snapshot, from_responses):
        subparser.add_argument(
            "--log-seed", help="plain Parquet table that the sync log continues"
        )

    command(build_models, data=data, output="folder for the model tables")
    for subparser in (
        command(
            report_duplicates,
            candidates="location of the candidates table",
            output="folder for the report",
        ),
        command(
            nightly, data=data, warehouse="folder for everything that the night writes"
        ),
    ):
        subparser.add_argument("--run-date", required=True, type=date.fromisoformat)

    inputs = {
        "feeds": "folder with a subfolder of arriving files per feed",
        "data": "folder of the starting tables",
    }
    command(
        publish_catalog,
        **inputs,
        warehouse="folder for all tables",
        prefix="namespaces are <prefix>_<layer>",
    )
    streaming = command(
        stream, **inputs, location="folder for the job's tables and checkpoint"
    )
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("--files-per-batch", type=int, default=1000)

    querying = command(query, data=data)
    querying.add_argument(
        "name",
        choices=sorted(get_queries_by_name()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    querying.add_argument("--output", help="publish the whole result under this folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("waystone").setLevel(logging.INFO)
    args.run(build_session(args.master), args)
