"""Derive, publish and analyse warehouse lineage from the command line.

A setting not passed as ``--some-name`` falls back to the ``LINELOOM_SOME_NAME`` environment
variable. Database credentials are read only from ``LINELOOM_JDBC_USER`` and
``LINELOOM_JDBC_PASSWORD`` to keep them out of process listings.
"""

import logging
import os
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lineloom.errors import LineageError
from lineloom.jobs import maintenance
from lineloom.jobs.column_mappings import publish_mappings
from lineloom.jobs.exports import EdgeFileLoader, sync_exports
from lineloom.jobs.purge import CatalogPurger
from lineloom.jobs.scheduled_sync import ScheduledSync
from lineloom.jobs.sync import (
    SyncSettings,
    register_stage_load_type,
    run_mirror,
    run_sync,
)
from lineloom.rules import DEFAULT_RULES, LineageRules
from lineloom.session import build_session
from lineloom.sinks.catalog import CatalogReplica
from lineloom.sources.database import DatabaseView
from lineloom.sources.tables import read_with_inferred_schema, read_table, stream_table
from lineloom.streaming.publishing import ContinuousSync

logger = logging.getLogger("lineloom")

ENV_VAR_PREFIX = "LINELOOM_"

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Exits with 2 on bad arguments and returns 1 if the job fails."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args = _build_parser().parse_args(argv)
        result = args.command(build_session(), args)
    except LineageError as error:
        logger.error("%s", error, exc_info=error.__cause__)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=100)
    return 0


def _sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish warehouse lineage that is missing from the catalog."""
    published = run_sync(
        spark, _build_sync_settings(args, args.focus), args.destination
    )
    return published.rows.select("guid", "type_name", "name")


def _mirror(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert missing processes and delete those that no longer have a matching edge."""
    return run_mirror(spark, _build_sync_settings(args), args.destination, args.deleter)


def _sync_new(spark: SparkSession, args: Namespace) -> None:
    """Incrementally sync access records that arrived since the last run of this command."""
    job = ScheduledSync(
        _open_catalog(spark, args), args.host, args.rules, args.destination
    )
    job.run(args.until)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Publish lineage from the access log as a stream."""
    job = ContinuousSync(
        _open_catalog(spark, args), args.host, args.rules, args.destination
    )
    history = stream_table(spark, args.tables, "access_history")
    job.start(history, every=args.every).awaitTermination()


def _sync_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish lineage from other accounts' exports, rejecting any invalid export in full."""
    exports = read_with_inferred_schema(spark, args.tables, "edge_extracts")
    return sync_exports(_open_catalog(spark, args), exports, args.destination)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a directory of CSV exports into the edge and quarantine tables."""
    loader = EdgeFileLoader(spark, args.store)
    loader.load(args.folder)
    return loader.outcome().groupBy("destination", "null_columns").count()


def _purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the entities of a source host and, with --apply, delete them."""
    purger = CatalogPurger(
        CatalogReplica(spark, args.tables, args.store), not args.apply, args.deleter
    )
    if args.match == "mentions":
        return purger.mentioning(args.host_url)
    return purger.host(args.host_url, cascade=args.match == "cascade")


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the change feed into the catalog replica, resolving placeholder GUIDs and renames."""
    catalog = CatalogReplica(spark, args.tables, args.store)
    changes = read_table(spark, args.tables, "catalog_changes")
    maintenance.resolve_placeholder_guids(catalog, changes)
    merged = maintenance.apply_changes_and_renames(catalog, changes)
    return merged.entities.groupBy("merge_result").count()


def _rebase(spark: SparkSession, args: Namespace) -> None:
    """Rebase the catalog replica on a newer export stored outside the input table directory."""
    catalog = CatalogReplica(spark, args.tables, args.store)
    rebased = catalog.rebase(spark.read.parquet(args.export))
    logger.info("the rebased catalog has %d entities", rebased.count)


def _sync_columns(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish source-to-target column mappings for each process."""
    statements = read_table(spark, args.tables, "access_statements")
    catalog = _open_catalog(spark, args)
    return publish_mappings(
        catalog, statements, args.host, args.rules, args.destination
    )


def _plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined plan, such as graph.downstream_impact, with its default parameters."""
    return args.plan(spark, args.tables)


def _build_sync_settings(args: Namespace, focus: str | None = None) -> SyncSettings:
    view = None
    if args.jdbc_url or args.jdbc_view:
        credentials = {
            name: _get_env_var(f"jdbc-{name}") for name in ("user", "password")
        }
        properties = {name: value for name, value in credentials.items() if value}
        partition_args = args.jdbc_connections, args.jdbc_split_by
        view = DatabaseView(args.jdbc_url, args.jdbc_view, properties, *partition_args)
    return SyncSettings(
        args.host, args.tables, args.store, focus, view, args.rules, args.respell
    )


def _open_catalog(spark: SparkSession, args: Namespace) -> CatalogReplica:
    catalog = CatalogReplica(spark, args.tables, args.store)
    register_stage_load_type(catalog)
    return catalog


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lineloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: CommandHandler,
        *option_groups: Callable[[ArgumentParser], None],
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    sync_options = _add_tables_args, _store, _add_warehouse_args, _add_destination_args
    sync = add_command(
        "sync", _sync, *sync_options, _add_edge_source_args, _add_output_args
    )
    _add_env_option(
        sync,
        "focus",
        "sync only the edges around objects whose name matches this pattern",
    )
    add_command(
        "mirror",
        _mirror,
        *sync_options,
        _add_edge_source_args,
        _add_deleter_args,
        _add_output_args,
    )
    sync_new = add_command("sync-new", _sync_new, *sync_options)
    sync_new.add_argument(
        "--until", type=_parse_timestamp, help="leave records that arrived from then on"
    )
    follow = add_command("follow", _follow, *sync_options)
    follow.add_argument(
        "--every", help="interval such as '1 minute'; without it, stop when done"
    )
    add_command(
        "sync-exports",
        _sync_exports,
        _add_tables_args,
        _store,
        _add_destination_args,
        _add_output_args,
    )
    add_command("sync-columns", _sync_columns, *sync_options, _add_output_args)
    add_command("ingest", _ingest, _store, _add_output_args).add_argument("folder")
    purge = add_command(
        "purge", _purge, _add_tables_args, _store, _add_deleter_args, _add_output_args
    )
    purge.add_argument("host_url")
    purge.add_argument(
        "--match", choices=["host", "cascade", "mentions"], default="host"
    )
    purge.add_argument(
        "--apply", action="store_true", help="delete instead of only listing"
    )
    add_command("refresh", _refresh, _add_tables_args, _store, _add_output_args)
    add_command("rebase", _rebase, _add_tables_args, _store).add_argument(
        "export", help="Parquet file or folder"
    )
    plan = add_command("plan", _plan, _add_tables_args, _add_output_args)
    plan.add_argument(
        "plan", type=lambda name: _import_callable(f"lineloom.plans.{name}")
    )
    return parser


def _add_tables_args(parser: ArgumentParser) -> None:
    _add_env_option(parser, "tables", "folder of the input tables", required=True)


def _store(parser: ArgumentParser) -> None:
    _add_env_option(
        parser,
        "store",
        "folder for the tables that jobs keep between runs",
        required=True,
    )


def _add_warehouse_args(parser: ArgumentParser) -> None:
    _add_env_option(
        parser, "host", "the warehouse's host, as in qualified names", required=True
    )
    parser.add_argument(
        "--rules",
        type=LineageRules.from_file,
        default=DEFAULT_RULES,
        help="TOML file of rules",
    )


def _add_edge_source_args(parser: ArgumentParser) -> None:
    _add_env_option(
        parser,
        "jdbc-url",
        "read the edges over this connection instead of deriving them",
    )
    _add_env_option(
        parser, "jdbc-view", "the lineage view to read over that connection"
    )
    parser.add_argument(
        "--jdbc-connections", type=int, default=1, help="tasks for a full read"
    )
    _add_env_option(
        parser,
        "jdbc-split-by",
        "whole-number SQL expression that shares rows among them",
    )
    parser.add_argument(
        "--respell",
        action="store_true",
        help="accept ends catalogued under another kind or case",
    )


def _add_destination_args(parser: ArgumentParser) -> None:
    destination_group = parser.add_mutually_exclusive_group()
    destination_group.add_argument(
        "--batches",
        dest="destination",
        metavar="FOLDER",
        help="write JSON batches here",
    )
    destination_group.add_argument(
        "--sender",
        dest="destination",
        metavar="MODULE:FUNCTION",
        type=_import_callable,
        help="call this with each JSON batch",
    )


def _add_deleter_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--deleter",
        metavar="MODULE:FUNCTION",
        type=_import_callable,
        help="call this with each guid",
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="write the result to this new Parquet folder")


def _add_env_option(
    parser: ArgumentParser, name: str, text: str, required: bool = False
) -> None:
    env_value = _get_env_var(name)
    parser.add_argument(
        f"--{name}", default=env_value, required=required and not env_value, help=text
    )


def _get_env_var(name: str) -> str | None:
    return os.environ.get(ENV_VAR_PREFIX + name.upper().replace("-", "_")) or None


def _import_callable(name: str) -> Callable:
    try:
        function = pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise ArgumentTypeError(f"cannot find {name}: {error}") from error
    if not callable(function):
        raise ArgumentTypeError(f"{name} is not a function")
    return function


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
