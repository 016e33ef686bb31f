"""The command line: `python -m logkiln <command>`, or `spark-submit logkiln/__main__.py <command>` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from logkiln.jobs.catalog import discover_jobs
from logkiln.learning.extractor import LearnedLayout
from logkiln.operators.evaluation import save
from logkiln.parsers import (
    MIXED_LAYOUTS,
    FirstMatch,
    HttpModel,
    Parser,
    RememberedReplies,
    select_parser,
)
from logkiln.parsers.examples import PIPE_DELIMITED_PARSER, KEY_VALUE_PARSER
from logkiln.plans import repair, retention
from logkiln.plans.file_ledger import FileLedger
from logkiln.plans.imports import WarehouseImport
from logkiln.plans.ingest import ingest_files
from logkiln.plans.promote import promote
from logkiln.reports.backlog import audit_findings, audit_totals
from logkiln.reports.catalog import LAYER_REPORTS, run_report
from logkiln.reports.search import search
from logkiln.schemas import BRONZE_SCHEMA
from logkiln.session import get_session
from logkiln.sources.files import list_files
from logkiln.store.folders import Folder
from logkiln.store.warehouse import DEFAULT_LIMIT, Warehouse
from logkiln.streaming.layers import FolderWatcher, StreamingPromoter

_MAX_COLUMN_WIDTH = 80


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_arg_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logkiln").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        return options.action(Warehouse(spark, options.warehouse), options) or 0
    except (ConnectionError, FileNotFoundError, ValueError) as error:
        print(f"logkiln: {error}", file=sys.stderr)
        return 2


def _init(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create both layers if they are absent."""
    warehouse.init()
    if options.register:
        warehouse.register()
    print(f"both layers are ready in {warehouse.folder.uri}")


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load log files into Bronze."""
    files = list_files(warehouse.spark, options.paths, options.source)
    outcome = (
        FileLedger(warehouse).ingest(files)
        if options.once
        else ingest_files(warehouse, files)
    )
    print(f"added {outcome.added} records; rejected {outcome.rejected} files")


def _import(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Bring both layers of another warehouse into this one, under new ids."""
    print(
        f"added {WarehouseImport(warehouse, Warehouse(warehouse.spark, options.other)).run()} records"
    )


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Parse the pending Bronze rows into Silver."""
    outcome = promote(warehouse, _resolve_parser(warehouse, options))
    print(
        f"added {outcome.added} rows, {outcome.unmatched} of them unread; {outcome.pending} still pending"
    )


def _show(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Print the first rows of a layer."""
    _print_rows(warehouse.show(options.layer, options.limit), options)


def _search(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Print the rows whose message has all of the given words."""
    hits = search(
        warehouse.bronze.read(), warehouse.silver.read(), options.words, options.without
    )
    _print_rows(hits.orderBy("id", "parsed_at"), options)


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load files into Bronze as they land in a folder."""
    watcher = FolderWatcher(
        warehouse, options.folder, options.source, options.unfinished
    )
    watcher.start(options.every).awaitTermination()


def _follow(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Parse Bronze rows into Silver as they are loaded. It fails after a rewrite of Bronze, and can be restarted."""
    promoter = StreamingPromoter(
        warehouse, warehouse.init().bronze.stream(), _resolve_parser(warehouse, options)
    )
    promoter.start(options.every).awaitTermination()


def _audit(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Check the layers' invariants, and exit with 1 if anything but a backlog is found."""
    archive = warehouse.table(retention.BRONZE_ARCHIVE_TABLE, BRONZE_SCHEMA)
    archived = archive.read() if archive.exists() else None
    findings = save(
        audit_findings(warehouse.bronze.read(), warehouse.silver.read(), archived),
        options.findings,
    )
    totals = dict(audit_totals(findings).collect())
    for check, violations in totals.items():
        print(f"{check}: {violations}")
    return int(
        any(violations for check, violations in totals.items() if check != "pending")
    )


def _repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Restore one Silver row per Bronze id."""
    repair.repair_repeats(warehouse)


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Derive Silver afresh from all of Bronze."""
    repair.rebuild_silver(warehouse, _resolve_parser(warehouse, options))


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rewrite both layers into few files per day."""
    retention.compact_bronze(warehouse)
    retention.compact_silver(warehouse)


def _archive(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Move old, parsed logs out of both layers."""
    retention.Archive(warehouse, options.keep_days).move_old_rows()


def _superseded(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Print the bytes and path of each folder that no table needs any more. Nothing is deleted."""
    for path in warehouse.superseded:
        print(f"{Folder(warehouse.spark, path).size()}\t{path}")


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a report on the two layers."""
    _print_rows(run_report(options.name, warehouse), options)


def _job(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of Parquet datasets."""
    job = discover_jobs()[options.name]
    stores = "output" in inspect.signature(job).parameters
    _print_rows(
        job(
            warehouse.spark,
            options.data_dir,
            **({"output": options.output} if stores else {}),
        ),
        options,
    )


def _resolve_parser(warehouse: Warehouse, options: argparse.Namespace) -> Parser:
    extra = [
        KEY_VALUE_PARSER,
        PIPE_DELIMITED_PARSER,
        FirstMatch(MIXED_LAYOUTS, "mixed"),
    ]
    if options.learned:
        extra.append(FirstMatch([LearnedLayout.load(warehouse.spark, options.learned)]))
    live = HttpModel(tasks=options.model_tasks, calls_per_task=options.calls_per_task)
    return select_parser(
        options.parser, options.model, RememberedReplies(live, warehouse), extra
    )


def _print_rows(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.result:
        rows = save(rows, options.result)
    rows.show(options.limit, truncate=_MAX_COLUMN_WIDTH)


def _build_arg_parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(
        prog="logkiln", description="Turn raw application logs into queryable tables."
    )
    top.add_argument(
        "--warehouse",
        default="warehouse",
        help="the folder that holds the layers (default: warehouse)",
    )
    commands = top.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        added.set_defaults(action=action)
        return added

    labelling, parsing, printing, pacing = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    labelling.add_argument(
        "--source", help="the label of the records (default: each file's name)"
    )
    parsing.add_argument(
        "--parser",
        help="regex (default), mixed, pairs, bars, learned, or llm for a language model",
    )
    parsing.add_argument("--model", help="the language model to ask")
    parsing.add_argument(
        "--model-tasks",
        type=int,
        default=HttpModel.tasks,
        help="how many tasks call the model",
    )
    parsing.add_argument(
        "--calls-per-task",
        type=int,
        default=HttpModel.calls_per_task,
        help="calls under way in each",
    )
    parsing.add_argument(
        "--learned", metavar="PATH", help="where the parser named learned was saved"
    )
    printing.add_argument(
        "--limit", type=int, default=DEFAULT_LIMIT, help="the number of rows to print"
    )
    printing.add_argument(
        "--result", metavar="PATH", help="a new folder to write all rows to, as Parquet"
    )
    pacing.add_argument(
        "--every",
        help="keep running at this pace, such as '1 minute' (default: stop when done)",
    )

    command(_init).add_argument(
        "--register", action="store_true", help="also enter them in Spark's catalog"
    )
    ingest = command(_ingest, labelling)
    ingest.add_argument("paths", nargs="+", help="files, folders or glob patterns")
    ingest.add_argument(
        "--once",
        action="store_true",
        help="pass over the files that were loaded this way before",
    )
    command(_import).add_argument("other", help="the folder of the other warehouse")
    command(_run, parsing)
    command(_show, printing).add_argument("layer", choices=("bronze", "silver"))
    words = command(_search, printing)
    words.add_argument("words", nargs="+")
    words.add_argument("--without", nargs="+", default=(), metavar="WORD")
    watch = command(_watch, labelling, pacing)
    watch.add_argument("folder")
    watch.add_argument(
        "--unfinished",
        metavar="REGEX",
        help="pass over names like this, as uploads in progress",
    )
    command(_follow, parsing, pacing)
    command(_audit).add_argument("findings", help="a new folder for the offending ids")
    command(_repair)
    command(_rebuild, parsing)
    command(_compact)
    command(_archive).add_argument(
        "--keep-days", type=int, default=retention.RETENTION_DAYS
    )
    command(_superseded)
    _add_function_choices(command(_report, printing), LAYER_REPORTS)
    job = command(_job, printing)
    _add_function_choices(job, discover_jobs())
    job.add_argument("data_dir")
    job.add_argument(
        "--output",
        metavar="PATH",
        help="where a job that stores tables or models keeps them",
    )
    return top


def _add_function_choices(
    command: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> None:
    command.add_argument(
        "name", choices=functions, metavar="name", help="one of those listed below"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in functions.items()
    )
