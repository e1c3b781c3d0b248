"""The jobs as commands, for a scheduler to call. Any of them may simply be run again."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import RETAIL, Entity, index_by_name, load_entities
from tillhouse.errors import JobError, QualityGateError, SchemaChangeError
from tillhouse.functions.times import date_range
from tillhouse.jobs import channels, maintenance, marts
from tillhouse.jobs.backfill import replay_nights
from tillhouse.jobs.bronze import Extract
from tillhouse.jobs.daily import DailyRun
from tillhouse.operators.frames import union_all
from tillhouse.operators.manifests import get_latest_manifests
from tillhouse.operators.versions import PER_BATCH
from tillhouse.plans.index import discover_queries
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.exports import read_exports
from tillhouse.sources.tables import DECLARED_SCHEMAS
from tillhouse.storage.lake import Lake

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50


def daily(options: Namespace) -> None:
    """Take one day, or several in turn, from the sources to gold, or resume where it stopped."""
    settings = options.after, options.revision, options.initial_load
    day = DailyRun(
        _open_lake(options),
        options.data_date,
        _load_entity_definitions(options),
        *settings,
    )
    extract = _build_extract(day, options)
    if options.through:
        nights = day.catch_up(extract, options.through)
    else:
        nights = [(day, day.run(extract, options.ingest_date))]
    for night, _ in nights:
        night.report().show(MAX_DISPLAY_ROWS, truncate=False)
    if extract.blocked is not None and (blocked := extract.blocked.first()):
        raise SchemaChangeError(
            f"{blocked.entity} of {blocked.source_name}: {blocked.reason}"
        )
    _fail_if_blocked(union_all(night.held_back() for night, _ in nights))
    if options.enforce_deadline:
        for _, freshness in nights:
            freshness.enforce()


def receive(options: Namespace) -> None:
    """Take partners' feeds and uploads to gold, and pages of the event service to silver."""
    lake, sources = _open_lake(options), []
    if options.inbox:
        announced = None
        if options.announced:
            announced = get_latest_manifests(
                _read_table(lake, "batch_manifests", options.announced)
            )
        sources.append(
            channels.PartnerFiles.in_folder(lake.spark, options.inbox, announced)
        )
    if options.pages:
        sources.append(
            channels.EventPages(_read_table(lake, "api_pages", options.pages))
        )
    if not sources:
        raise JobError("name --inbox or --pages")
    _fail_if_blocked(
        channels.Intake(lake, options.dates, _select_entities(options), PER_BATCH).run(
            sources
        )
    )


def backfill(options: Namespace) -> None:
    """Replay a range of ingest dates from bronze through silver and the gate into gold."""
    dates = date_range(options.first, options.last)
    entities = _select_entities(options)
    settings = options.withdraw, _load_entity_definitions(options), options.initial_load
    _fail_if_blocked(replay_nights(_open_lake(options), entities, dates, *settings))


def compact(options: Namespace) -> None:
    """Merge small files in silver, the registry and the logs."""
    lake = _open_lake(options)
    maintenance.compact(lake, _select_entities(options), options.dates).show(
        MAX_DISPLAY_ROWS
    )
    maintenance.compact_logs(lake)


def expire(options: Namespace) -> None:
    """Take ingest dates that are past their retention out of silver."""
    maintenance.expire(
        _open_lake(options), _select_entities(options), options.as_of
    ).show(MAX_DISPLAY_ROWS)


def unused(options: Namespace) -> None:
    """List the folders that no table uses any more, and the raw files that no job reads."""
    lake = _open_lake(options)
    folders = maintenance.find_unused_folders(lake, _select_entities(options))
    for path in chain(folders, maintenance.find_unused_raw_files(lake)):
        print(path)


def publish_marts(options: Namespace) -> None:
    """Rebuild the reporting tables from gold."""
    marts.publish(_open_lake(options), options.as_of, options.marts)


def status(options: Namespace) -> None:
    """Count the batches at each stage."""
    state = _open_lake(options).registry.state()
    group = ["entity", "stage", "quarantined"]
    state.groupBy(group).count().orderBy(group).show(MAX_DISPLAY_ROWS)


def query(options: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    result = discover_queries()[options.name](_create_session(options), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def queries(_: Namespace) -> None:
    """List the named queries."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name:32}{_summary(function)}")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. A failure that the job itself diagnosed is logged and gives status 1."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except JobError as failure:
        log.error("%s: %s", type(failure).__name__, failure)
        return 1
    return 0


def _create_session(options: Namespace) -> SparkSession:
    return build_session(
        settings=dict(setting.split("=", 1) for setting in options.conf)
    )


def _open_lake(options: Namespace) -> Lake:
    return Lake(_create_session(options), options.lake)


def _load_entity_definitions(options: Namespace) -> Sequence[Entity]:
    return load_entities(options.definitions) if options.definitions else RETAIL


def _select_entities(options: Namespace) -> Sequence[Entity]:
    defined = _load_entity_definitions(options)
    if unknown := set(options.entities) - set(index_by_name(defined)):
        raise JobError(f"no definition of {', '.join(sorted(unknown))}")
    return [
        entity
        for entity in defined
        if entity.name in options.entities or not options.entities
    ]


def _build_extract(day: DailyRun, options: Namespace) -> Extract:
    spark = day.lake.spark
    entities = _select_entities(options)
    if options.exports:
        return Extract.from_headed_lines(
            read_exports(spark, options.exports, entities), entities
        )
    database = Database(**json.loads(options.database.read_text(encoding="utf-8")))
    after = day.extraction_start(database.source_name, entities)
    last = replace(day, data_date=options.through or day.data_date)
    return Extract.from_database(spark, database, entities, after, last.ceiling)


def _read_table(lake: Lake, name: str, path: str) -> DataFrame:
    return lake.spark.read.schema(DECLARED_SCHEMAS[name]).parquet(path)


def _fail_if_blocked(batches: DataFrame) -> None:
    if held := batches.count():
        raise QualityGateError(
            f"{held} batch(es) are held back; see the table audit/quality"
        )


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = date.fromisoformat
    today = datetime.now(UTC).date()

    def command(function: Callable[[Namespace], None]) -> ArgumentParser:
        name = function.__name__.replace("_", "-")
        summary = _summary(function)
        own = commands.add_parser(name, help=summary, description=summary)
        own.set_defaults(command=function)
        own.add_argument(
            "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
        )
        return own

    def lake_command(function: Callable[[Namespace], None]) -> ArgumentParser:
        own = command(function)
        own.add_argument("--lake", required=True, help="root folder of the lake")
        return own

    def entity_command(function: Callable[[Namespace], None]) -> ArgumentParser:
        own = lake_command(function)
        own.add_argument(
            "--definitions", help="TOML file of entities; default: the retail model"
        )
        own.add_argument(
            "--entities", nargs="+", default=(), help="default: all that are defined"
        )
        return own

    own = entity_command(daily)
    own.add_argument(
        "--data-date", type=day, required=True, help="the last day of data to load"
    )
    source = own.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--exports", help="folder of export files, as SOURCE/ENTITY/FILE"
    )
    source.add_argument(
        "--database", type=Path, help="JSON file: source_name, url and options"
    )
    nights = own.add_mutually_exclusive_group()
    nights.add_argument(
        "--ingest-date", type=day, default=today, help="given to new batches"
    )
    nights.add_argument(
        "--through", type=day, help="catch up night by night to this data date"
    )
    own.add_argument(
        "--initial-load", action="store_true", help="let a new source's history pass"
    )
    own.add_argument(
        "--after", type=datetime.fromisoformat, help="overrides the watermarks"
    )
    own.add_argument(
        "--revision", type=int, default=1, help="raise it to load corrected exports"
    )
    own.add_argument(
        "--enforce-deadline", action="store_true", help="fail if gold was late"
    )

    own = entity_command(backfill)
    own.add_argument("--first", type=day, required=True)
    own.add_argument("--last", type=day, required=True)
    own.add_argument(
        "--withdraw", nargs="+", default=(), help="batch ids to take out for good"
    )
    own.add_argument(
        "--initial-load", action="store_true", help="let a new source's history pass"
    )

    own = entity_command(receive)
    own.add_argument(
        "--inbox", help="folder of partners' files and their _MANIFEST.json"
    )
    own.add_argument(
        "--announced", help="Parquet table of the manifests of feeds in the inbox"
    )
    own.add_argument("--pages", help="Parquet table of requests to the event service")
    own.add_argument("--dates", type=day, nargs="+", help="ingest dates; default: all")

    entity_command(compact).add_argument("--dates", type=day, nargs="+", default=())
    entity_command(expire).add_argument("--as-of", type=day, default=today)
    entity_command(unused)

    own = lake_command(publish_marts)
    own.add_argument("--as-of", type=day, default=today)
    own.add_argument(
        "--marts", nargs="+", choices=marts.MARTS, default=tuple(marts.MARTS)
    )

    lake_command(status)

    own = command(query)
    own.add_argument("name", choices=discover_queries(), metavar="NAME")
    own.add_argument("--data", required=True, help="folder of the input tables")
    own.add_argument(
        "--output", help="new folder for the whole result; default: show some rows"
    )

    command(queries)
    return parser
