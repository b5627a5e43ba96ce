"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from gradyield.analytics import queries as analytics_queries
from gradyield.errors import GradyieldError
from gradyield.feeds import jobs
from gradyield.feeds import queries as feed_queries
from gradyield.ml import queries as ml_queries
from gradyield.models import queries as model_queries
from gradyield.plans import build, file_load, institution_load, job_load, snapshot
from gradyield.plans import queries as plan_queries
from gradyield.plans.catch_up import catch_up
from gradyield.plans.refresh import refresh_warehouse
from gradyield.quality import queries as quality_queries
from gradyield.schemas import FEED_TABLES, LOOKUP_TABLES
from gradyield.session import build_session, is_local
from gradyield.sources.dataset import Dataset
from gradyield.sources.envelopes import stream_envelopes
from gradyield.sources.warehouse import Warehouse
from gradyield.streaming import aggregates, alerts, ingest, postings
from gradyield.streaming import queries as streaming_queries

log = logging.getLogger(__name__)

REPORTS = {
    name: query
    for module in (
        feed_queries,
        plan_queries,
        model_queries,
        quality_queries,
        analytics_queries,
        ml_queries,
        streaming_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Each entry takes the warehouse and a function that reads a landed table as a stream.
STREAMS = {
    "jobs": lambda wh, read_stream: ingest.ingest_jobs(wh, read_stream("job_extracts")),
    "layoffs": lambda wh, read_stream: ingest.ingest_layoffs(
        wh, read_stream("layoff_lines")
    ),
    "institution-history": lambda wh, read_stream: ingest.ingest_institution_history(
        wh, read_stream("institution_pages"), wh["institutions"]
    ),
    "skill-demand": lambda wh, read_stream: aggregates.maintain_skill_demand(
        wh, read_stream("job_listings")
    ),
    "group-outlook": lambda wh, read_stream: aggregates.maintain_group_outlook(
        wh, read_stream("job_listings"), wh
    ),
    "weekly-layoffs": lambda wh, read_stream: aggregates.maintain_weekly_layoffs(
        wh, read_stream("layoff_lines")
    ),
    "new-postings": lambda wh, read_stream: postings.detect_new_postings(
        wh, read_stream("job_extracts"), wh["job_listings"]
    ),
    "posting-spells": lambda wh, read_stream: postings.track_spells(
        wh, read_stream("job_listings")
    ),
    "alerts": lambda wh, read_stream: alerts.alert_hiring_near_layoffs(
        wh, read_stream("job_listings"), read_stream("layoff_events")
    ),
}

FILE_FEEDS = {
    "projections": file_load.PROJECTIONS,
    "layoffs": file_load.LAYOFFS,
    "layoffs-null-safe": file_load.LAYOFFS_NULL_SAFE,
}

_IMPORTABLE_TABLES = {spec.name: spec for spec in (*FEED_TABLES, *LOOKUP_TABLES)}

_ARGUMENTS = {
    "data": {"help": "folder that holds tables as <name>.parquet"},
    "files": {"nargs": "+", "help": "files, or folders of them"},
    "folder": {"help": "folder in which envelope files land"},
    "feed": {"choices": FILE_FEEDS},
    "tables": {
        "nargs": "*",
        "choices": list(_IMPORTABLE_TABLES),
        "help": "default: all",
    },
    "models": {
        "nargs": "*",
        "choices": [*build.LAYERS, *build.MODELS],
        "help": "default: all",
    },
    "stream": {"choices": STREAMS},
    "report": {"choices": REPORTS, "metavar": "report", "help": ", ".join(REPORTS)},
    "statement": {"help": "Spark SQL"},
    "--date": {"type": date.fromisoformat, "help": "only this load date"},
    "--strict": {
        "dest": "rules",
        "action": "store_const",
        "const": jobs.STRICT_RULES,
        "default": jobs.STANDARD_RULES,
        "help": "demand five fields and file jobs under category labels",
    },
    "--loaded-at": {
        "type": datetime.fromisoformat,
        "help": "identifies the load; default: now",
    },
    "--until": {"type": date.fromisoformat, "help": "the last run date to load"},
    "--single-line": {
        "dest": "multiline",
        "action": "store_false",
        "help": "no cell holds a line break, so large files can be split between tasks",
    },
    "--uniform": {
        "action": "store_true",
        "help": "all files are laid out like the first",
    },
    "--files-per-batch": {"type": int},
    "--json-lines": {
        "action": "store_true",
        "help": "files hold one document per line",
    },
    "--output": {
        "help": "write all rows as Parquet to this new folder instead of showing some"
    },
}


def import_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite feed or lookup tables with copies from a folder."""
    specs = [_IMPORTABLE_TABLES[name] for name in args.tables or _IMPORTABLE_TABLES]
    warehouse.import_tables(Dataset(warehouse.spark, args.data), specs)


def load_jobs(warehouse: Warehouse, args: Namespace) -> None:
    """Load landed job search pages."""
    pages = Dataset(warehouse.spark, args.data)["job_pages"]
    job_load.load_pages(warehouse, pages, args.date, args.rules)


def extract_jobs(warehouse: Warehouse, args: Namespace) -> None:
    """Extract records from landed job pages to JSON envelopes and print the output folder."""
    pages = Dataset(warehouse.spark, args.data)["job_pages"]
    print(job_load.extract_to_files(warehouse, pages, args.date, args.rules))


def transform_jobs(warehouse: Warehouse, args: Namespace) -> None:
    """Transform JSON envelopes into cleaned CSV files and print the output folder."""
    folder, _ = job_load.transform_files(
        warehouse, args.files, args.rules, args.uniform
    )
    print(folder)


def load_job_files(warehouse: Warehouse, args: Namespace) -> None:
    """Load CSV files of cleaned jobs."""
    job_load.load_files(warehouse, args.files, args.multiline, args.uniform)


def load_institutions(warehouse: Warehouse, args: Namespace) -> None:
    """Load landed institution pages."""
    pages = Dataset(warehouse.spark, args.data)["institution_pages"]
    institution_load.load_pages(warehouse, pages, args.date)


def load_lines(warehouse: Warehouse, args: Namespace) -> None:
    """Load the landed lines of the projection or layoff feed."""
    feed = FILE_FEEDS[args.feed]
    file_load.load_lines(
        warehouse, feed, Dataset(warehouse.spark, args.data)[feed.landed.name]
    )


def load_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Load CSV files with a header row for the projection or layoff feed."""
    feed = FILE_FEEDS[args.feed]
    file_load.load_files(warehouse, feed, args.files, args.loaded_at, args.multiline)


def build_models(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild models."""
    build.build_models(warehouse, args.models)


def check_models(warehouse: Warehouse, args: Namespace) -> int:
    """Run the data tests, show sample failing rows and exit with status 1 if any test fails."""
    test_run = build.run_model_tests(warehouse, args.models)
    test_run.results.show(truncate=False)
    for test in test_run.failed:
        print(f"{test}:")
        test_run.failures(test).show(5)
    return 0 if test_run.passed else 1


def take_snapshot(warehouse: Warehouse, args: Namespace) -> None:
    """Add the institution table's new and reloaded rows to its history."""
    snapshot.snapshot_table(warehouse, warehouse["institutions"])


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Load all four feeds, then build, test and snapshot."""
    refresh_warehouse(warehouse, Dataset(warehouse.spark, args.data))


def run_catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill pending run dates sequentially, recording the group outlook for each."""
    catch_up(warehouse, Dataset(warehouse.spark, args.data), args.until)


def run_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Process the Parquet files that have landed since a streaming job last ran."""
    dataset = Dataset(warehouse.spark, args.data)
    STREAMS[args.stream](
        warehouse, lambda name: dataset.stream(name, args.files_per_batch)
    )


def ingest_envelopes(warehouse: Warehouse, args: Namespace) -> None:
    """Load the JSON envelope files that have landed since the last run."""
    extracts = stream_envelopes(
        warehouse.spark, args.folder, multiline=not args.json_lines
    )
    ingest.ingest_jobs(warehouse, extracts, name="ingest_envelopes")


def run_sql(warehouse: Warehouse, args: Namespace) -> None:
    """Query the warehouse's tables and views."""
    build.register_tables_and_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def run_report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report on a folder of tables, which may be a warehouse's root/namespace."""
    _write_or_show(REPORTS[args.report](warehouse.spark, args.data), args.output)


def list_unused(warehouse: Warehouse, args: Namespace) -> None:
    """Print the folders that are no longer referenced by any table or export."""
    for path in warehouse.unused_versions():
        print(path)


_COMMANDS: dict[str, tuple[Callable[[Warehouse, Namespace], int | None], list[str]]] = {
    "import": (import_tables, ["data", "tables"]),
    "load-jobs": (load_jobs, ["data", "--date", "--strict"]),
    "extract-jobs": (extract_jobs, ["data", "--date", "--strict"]),
    "transform-jobs": (transform_jobs, ["files", "--strict", "--uniform"]),
    "load-job-files": (load_job_files, ["files", "--single-line", "--uniform"]),
    "load-institutions": (load_institutions, ["data", "--date"]),
    "load-lines": (load_lines, ["feed", "data"]),
    "load-csv": (load_csv, ["feed", "files", "--loaded-at", "--single-line"]),
    "build": (build_models, ["models"]),
    "test": (check_models, ["models"]),
    "snapshot": (take_snapshot, []),
    "refresh": (refresh, ["data"]),
    "catch-up": (run_catch_up, ["data", "--until"]),
    "stream": (run_stream, ["stream", "data", "--files-per-batch"]),
    "stream-envelopes": (ingest_envelopes, ["folder", "--json-lines"]),
    "sql": (run_sql, ["statement", "--output"]),
    "report": (run_report, ["report", "data", "--output"]),
    "unused": (list_unused, []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gradyield").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    if not (args.root or is_local(spark)):
        log.error(
            "on a cluster, --root must name a folder that every executor can reach"
        )
        return 2
    try:
        return (
            args.run(Warehouse(spark, args.root or "warehouse", args.namespace), args)
            or 0
        )
    except (GradyieldError, AnalysisException, FileNotFoundError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("gradyield", description=__doc__)
    parser.add_argument(
        "--root", help="folder shared by executors; local default: ./warehouse"
    )
    parser.add_argument(
        "--namespace", default="gradyield", help="subfolder and SQL database"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()
