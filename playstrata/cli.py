"""The command line: run and keep up the layers, audit and query them, make up deliveries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from playstrata.incremental import activity, compaction, erasure, files, games, reports
from playstrata.plans import bronze, export, gold, refresh, silver
from playstrata.quality import landed_files, reconciliation, salvage
from playstrata.schemas import GAMES, PLAYERS
from playstrata.session import build_session
from playstrata.sources.landing import list_hidden_deliveries, read_file_table
from playstrata.sources.scratch import materialize
from playstrata.sources.synthetic import SyntheticFeed
from playstrata.sources.tables import GAMES_UPDATES, PLAYERS_ACTIVITY
from playstrata.sources.warehouse import Warehouse
from playstrata.streaming import layers

logger = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "plans",
    "quality",
    "incremental",
    "analytics",
    "streaming",
    "approximate",
    "models",
)

Command = Callable[[SparkSession, argparse.Namespace], None]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the packages' ``queries`` modules, by name."""
    modules = [
        import_module(f"playstrata.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playstrata").setLevel(logging.INFO)
    options.command(build_session(options.format), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from the landing folder."""
    policy = refresh.RetryPolicy(options.retries, options.retry_wait)
    switches = {"resume": options.resume, "infer_schema": options.infer_schema}
    refresh.refresh(
        _create_warehouse(spark, options), options.landing, policy, **switches
    )


def _bronze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the bronze tables from the landing folder."""
    bronze.run(
        _create_warehouse(spark, options),
        options.landing,
        infer_schema=options.infer_schema,
    )


def _silver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the silver tables from the stored bronze ones."""
    silver.run(_create_warehouse(spark, options))


def _gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the gold reports from the stored silver tables."""
    gold.run(_create_warehouse(spark, options))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append only newly landed files to bronze, once or continuously."""
    warehouse = _create_warehouse(spark, options)
    if options.every or warehouse.transactional or _uses_streaming_ingestion(warehouse):
        layers.load_new_files(warehouse, options.landing, options.run, options.every)
    else:
        files.load_new_files(warehouse, options.landing, options.run)


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Carry only newly landed files through bronze, silver and gold."""
    files.catch_up(_create_warehouse(spark, options), options.landing)


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase the players of whom nothing has landed since a given time, and correct gold."""
    try:
        erasure.erase_dormant_players(
            _create_warehouse(spark, options), options.silent_since
        )
    except erasure.ErasureIncomplete as error:
        raise SystemExit(str(error)) from error


def _expired(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders of old versions and replaced partitions, which are safe to remove."""
    warehouse = _create_warehouse(spark, options)
    for table in warehouse.tables():
        for folder in warehouse.expired(table, warehouse.keep_versions):
            print(folder)


def _merge_games(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of later game records into the silver catalogue."""
    games.upsert_games(
        _create_warehouse(spark, options),
        GAMES_UPDATES.read_files(spark, options.input),
    )


def _merge_sessions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of activity into the silver table of one row per session."""
    records = PLAYERS_ACTIVITY.read_files(spark, options.input)
    activity.merge_sessions(_create_warehouse(spark, options), records, options.batch)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a batch of activity, however late, to the silver table that is stored by play date."""
    records = PLAYERS_ACTIVITY.read_files(spark, options.input)
    activity.add_by_play_date(_create_warehouse(spark, options), records, options.batch)


def _update_gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a batch of activity to the running totals and refresh the gold reports from them."""
    warehouse = _create_warehouse(spark, options)
    if warehouse.checkpoint(reports.TOTALS_TABLE).exists():
        raise SystemExit(
            "A stream keeps this warehouse's totals, under batch numbers of its own"
        )
    records = silver.clean_activities(PLAYERS_ACTIVITY.read_files(spark, options.input))
    reports.add_increment(
        warehouse, records, warehouse.read(silver.GAMES_TABLE), options.batch
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify the landed files and quarantine those that a load would lose records of."""
    landed_files.audit(
        _create_warehouse(spark, options), read_file_table(spark, options.landing)
    )
    for path in list_hidden_deliveries(spark, options.landing):
        logger.warning("No load sees %s, as a name in it starts with _ or .", path)


def _salvage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the whole records of the files that the last audit quarantined as sound files."""
    salvage.salvage(_create_warehouse(spark, options), options.landing)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare each layer with the one before it, and fail if any figure differs."""
    landed = read_file_table(spark, options.landing)
    balances = materialize(
        reconciliation.reconcile(_create_warehouse(spark, options), landed)
    )
    balances.show()
    if not balances.filter("NOT is_balanced").isEmpty():
        raise SystemExit("The layers are out of balance")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the landed records into few JSON Lines files per dataset and day."""
    landed = read_file_table(spark, options.landing)
    compaction.compact(landed, options.output, options.target_bytes).show(
        truncate=False
    )


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write made-up deliveries into a landing folder."""
    sizes = (options.deliveries, options.games, options.activities)
    feed = SyntheticFeed(options.first, *sizes, options.seed)
    export.write_to_landing(feed.games(spark), GAMES, options.landing)
    export.write_to_landing(feed.activities(spark), PLAYERS, options.landing)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL that names the stored tables by layer and table."""
    _write_or_show(_create_warehouse(spark, options).sql(options.text), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of raw input tables."""
    query = discover_queries()[options.name]
    chosen = {
        "warehouse": options.warehouse and _create_warehouse(spark, options),
        "every": options.every,
    }
    arguments = {name: value for name, value in chosen.items() if value}
    if unknown := arguments.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} does not take --{min(unknown)}")
    _write_or_show(query(spark, options.data, **arguments), options)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    layout = (options.warehouse, options.format, options.prefix)
    return Warehouse(spark, *layout, keep_versions=options.keep_versions)


def _uses_streaming_ingestion(warehouse: Warehouse) -> bool:
    table = bronze.ACTIVITY_TABLE
    return warehouse.checkpoint(table).exists() and not warehouse.versions(table)


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.replace(tzinfo=time.tzinfo or UTC)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.format(options.format).save(options.output)
    else:
        result.show(options.show, truncate=False)


def _build_warehouse_parser(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=required, help="root folder of the layers"
    )
    parser.add_argument(
        "--format", default="parquet", help="table format (default: parquet)"
    )
    parser.add_argument(
        "--prefix", default="", help="text to put before the database names"
    )
    parser.add_argument(
        "--keep-versions", type=int, default=2, help="retention of each table"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    warehouse = _build_warehouse_parser(required=True)
    records = argparse.ArgumentParser(add_help=False)
    records.add_argument(
        "--input", required=True, help="Parquet of raw records with landed_at"
    )
    batch = argparse.ArgumentParser(add_help=False, parents=[records])
    batch.add_argument(
        "--batch", type=int, required=True, help="its number; the same on a retry"
    )
    repeated = argparse.ArgumentParser(add_help=False)
    repeated.add_argument(
        "--every", help="keep a stream running, at an interval like '1 minute'"
    )
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing", required=True, help="folder that holds Games and Players"
    )
    load = argparse.ArgumentParser(add_help=False, parents=[landing])
    load.add_argument(
        "--infer-schema", action="store_true", help="take the types from the files"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--output", help="new folder to store the whole result in")
    result.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="playstrata", description=__doc__)
    parser.set_defaults(format="parquet")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> Callable[..., object]:
        name = command.__name__.lstrip("_").replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    option = add(_refresh, warehouse, load)
    option(
        "--resume", action="store_true", help="continue the latest run where it stopped"
    )
    option(
        "--retries",
        type=int,
        default=refresh.RetryPolicy.retries,
        help="per failed layer",
    )
    option(
        "--retry-wait",
        type=float,
        default=refresh.RetryPolicy.wait_seconds,
        help="in seconds",
    )

    add(_bronze, warehouse, load)
    add(_silver, warehouse)
    add(_gold, warehouse)

    option = add(_ingest, warehouse, landing, repeated)
    option(
        "--run", type=int, default=1, help="number to store with the rows of this run"
    )
    add(_catch_up, warehouse, landing)
    add(_merge_games, warehouse, records)
    add(_merge_sessions, warehouse, batch)
    add(_backfill, warehouse, batch)
    add(_update_gold, warehouse, batch)

    option = add(_erase, warehouse)
    option("--silent-since", type=_utc_time, required=True, help="ISO time")
    add(_expired, warehouse)

    add(_audit, warehouse, landing)
    add(_salvage, warehouse, landing)
    add(_reconcile, warehouse, landing)
    option = add(_compact, landing)
    option("--output", required=True, help="folder to hold the compacted records")
    option(
        "--target-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="size per file",
    )

    option = add(_generate, landing)
    option("--first", type=_utc_time, default=datetime.now(UTC), help="ISO time")
    option("--deliveries", type=int, default=SyntheticFeed.deliveries)
    option(
        "--games",
        type=int,
        default=SyntheticFeed.games_per_delivery,
        help="per delivery",
    )
    option(
        "--activities",
        type=int,
        default=SyntheticFeed.activities_per_delivery,
        help="likewise",
    )
    option("--seed", type=int, default=SyntheticFeed.seed)

    option = add(_sql, warehouse, result)
    option("text", help="the SQL statement")

    option = add(_query, result, _build_warehouse_parser(required=False), repeated)
    option(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    option("--data", required=True, help="folder that holds the raw input tables")
    return parser
