"""CLI command handlers. Each docstring is used as help text, and any return value is printed."""

from __future__ import annotations

import json
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from txnwatch.cli import options
from txnwatch.cli.options import Options, option, pairs, required
from txnwatch.jobs import privacy, repair, reports, retention, setup
from txnwatch.jobs.end_to_end import run_end_to_end
from txnwatch.jobs.messages import publish_transactions, screen_messages
from txnwatch.jobs.validation import run_validation
from txnwatch.models.fraud import fit_payment_scorer
from txnwatch.plans.catalog import named_queries
from txnwatch.runtime.workspace import allocate_folder
from txnwatch.schemas import CORE_TABLES, ERASURE_REQUESTS
from txnwatch.sources.parquet import ParquetStore
from txnwatch.sources.tables import TableFolder
from txnwatch.streaming import behaviour, detector, monitors, scoring

Command = Callable[[SparkSession, Namespace], object]

COMMANDS: dict[str, tuple[Command, Sequence[Options]]] = {}

_MONITORS = {
    "categories": monitors.monitor_categories,
    "jumps": behaviour.alert_location_jumps,
    "bursts": behaviour.alert_bursts,
    "sessions": behaviour.track_sessions,
    "watchlist": behaviour.route_watched_payments,
}

_REPORT_FOLDER = required("--reports", "the folder for report files")
_REPORT_FILE = required("--output", "the file to write")
_RESULT_FOLDER = option(
    "--output", "a new Parquet folder for the result; without it, a preview"
)
_NEW_FOLDER = required("--output", "a new Parquet folder")
_TABLE_FOLDER = required("--tables", "a folder of <table>.parquet files")
_PARQUET_STORE = required("--store", "the folder of a Parquet store")


class _ListQueriesAction(Action):
    def __call__(self, parser: ArgumentParser, *_args: object) -> None:
        for name, query in named_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        parser.exit()


def _register_command(name: str, *option_sets: Options) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, option_sets)
        return handler

    return register


@_register_command(
    "setup",
    options.add_store,
    option("--load-from", "a folder of <table>.parquet files"),
)
def _setup(spark: SparkSession, args: Namespace) -> object:
    """Create the ledger, alert and validated tables, and optionally load existing rows."""
    store = options.open_store(spark, args)
    setup.create_tables(store)
    return (
        setup.load_tables(store, TableFolder(spark, args.load_from))
        if args.load_from
        else None
    )


@_register_command(
    "detect",
    options.add_messages,
    options.add_store,
    options.add_stream_run,
    options.add_rules,
)
def _detect(spark: SparkSession, args: Namespace) -> object:
    """Stream messages into the ledger and raise alerts."""
    messages = options.open_messages(spark, args)
    store = options.open_store(spark, args)
    stream_run = options.build_stream_run(args)
    rules = options.build_rules(args)
    return dict(detector.run_detector(messages, store, stream_run, *rules))


@_register_command(
    "monitor",
    option("name", "what to watch", choices=_MONITORS),
    options.add_messages,
    _PARQUET_STORE,
    options.add_stream_run,
)
def _monitor(spark: SparkSession, args: Namespace) -> object:
    """Run an additional streaming rule or monitor alongside the detector."""
    messages = options.open_messages(spark, args)
    store = ParquetStore(spark, args.store)
    return dict(_MONITORS[args.name](messages, store, options.build_stream_run(args)))


@_register_command("screen", _TABLE_FOLDER, _NEW_FOLDER, options.add_rules)
def _screen(spark: SparkSession, args: Namespace) -> object:
    """Apply the fraud rules to archived messages in one batch, without modifying any store."""
    messages = TableFolder(spark, args.tables).messages
    return {
        "alerts": screen_messages(
            messages, args.output, options.build_rules(args)
        ).count()
    }


@_register_command("validate", options.add_store, _REPORT_FOLDER)
def _validate(spark: SparkSession, args: Namespace) -> object:
    """Validate unflagged transactions and reconcile the totals."""
    return run_validation(options.open_store(spark, args), args.reports)


@_register_command("statement", options.add_tables, _REPORT_FILE)
def _statement(spark: SparkSession, args: Namespace) -> None:
    """Write the reconciliation statement."""
    reports.write_statement(options.open_tables(spark, args), args.output)


@_register_command("merchant-csv", options.add_tables, _REPORT_FILE)
def _merchant_csv(spark: SparkSession, args: Namespace) -> None:
    """Write fraud metrics per merchant category as CSV."""
    reports.write_merchant_csv(options.open_tables(spark, args), args.output)


@_register_command(
    "analysis",
    options.add_tables,
    _REPORT_FOLDER,
    option("--formats", "what to write", nargs="+", choices=reports.ANALYSIS_FORMATS),
)
def _analysis(spark: SparkSession, args: Namespace) -> None:
    """Write the analysis report, by default in all formats."""
    formats = args.formats or reports.ANALYSIS_FORMATS
    reports.write_analysis_report(
        options.open_tables(spark, args), args.reports, formats
    )


@_register_command("analytical", options.add_tables, _REPORT_FOLDER)
def _analytical(spark: SparkSession, args: Namespace) -> None:
    """Write the tables of the analytical report."""
    reports.write_analytical_report(options.open_tables(spark, args), args.reports)


@_register_command(
    "run",
    options.add_messages,
    options.add_store,
    _REPORT_FOLDER,
    option("--checkpoint", "a shared folder that lets this run resume after a failure"),
    options.add_rules,
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run detection, validation and reporting on a complete message backlog."""
    checkpoint = args.checkpoint or str(allocate_folder(spark, "checkpoint"))
    messages = options.open_messages(spark, args)
    store = options.open_store(spark, args)
    statement_df = run_end_to_end(
        messages, store, checkpoint, args.reports, *options.build_rules(args)
    )
    statement_df.show(vertical=True)


@_register_command(
    "sql",
    option("statement", "a query on the three tables, with :name markers"),
    options.add_tables,
    pairs("--param", "the value of a marker"),
    _RESULT_FOLDER,
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query with bound parameters."""
    parameters = {name: _parse_parameter_value(text) for name, text in args.param}
    _write_or_show(
        options.open_tables(spark, args).sql(args.statement, parameters), args.output
    )


@_register_command(
    "query",
    option("name", "the query to run", choices=named_queries(), metavar="NAME"),
    option("--list", "list the queries and exit", action=_ListQueriesAction, nargs=0),
    _TABLE_FOLDER,
    _RESULT_FOLDER,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(named_queries()[args.name](spark, args.tables), args.output)


@_register_command("publish", options.add_tables, options.add_topic)
def _publish(spark: SparkSession, args: Namespace) -> object:
    """Publish the ledger's transactions to a topic."""
    ledger_df = options.open_tables(spark, args).ledger
    return {"sent": publish_transactions(ledger_df, options.open_topic(args))}


@_register_command(
    "train",
    options.add_tables,
    required(
        "--before",
        "learn from what was known before this time",
        type=datetime.fromisoformat,
    ),
    required("--model", "a new folder for the model"),
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on reviewed transactions for real-time scoring."""
    fit_payment_scorer(options.open_tables(spark, args), args.before).save(
        spark, args.model
    )


@_register_command(
    "score",
    required("--model", "a folder that `train` wrote"),
    options.add_messages,
    options.add_store,
    options.add_stream_run,
)
def _score(spark: SparkSession, args: Namespace) -> object:
    """Score streaming messages with a saved model."""
    messages = options.open_messages(spark, args)
    store = options.open_store(spark, args)
    return dict(
        scoring.score_messages(
            messages, store, options.build_stream_run(args), args.model
        )
    )


@_register_command("backfill", options.add_store, options.add_rules)
def _backfill(spark: SparkSession, args: Namespace) -> object:
    """Backfill alerts that the streaming detector missed."""
    added_df = repair.backfill_alerts(
        options.open_store(spark, args), options.build_rules(args)
    )
    return {"added": added_df.count()}


@_register_command("resync", _PARQUET_STORE)
def _resync(spark: SparkSession, args: Namespace) -> object:
    """Resync the validated table with the unflagged ledger rows."""
    return {"changed": repair.resync_validated(ParquetStore(spark, args.store)).count()}


@_register_command("dedup", _PARQUET_STORE)
def _dedup(spark: SparkSession, args: Namespace) -> object:
    """Deduplicate alerts."""
    return {"kept": repair.deduplicate_alerts(ParquetStore(spark, args.store)).count()}


@_register_command("compact", _PARQUET_STORE)
def _compact(spark: SparkSession, args: Namespace) -> object:
    """Compact small files in the core tables and list superseded folders that can be deleted."""
    store = ParquetStore(spark, args.store)
    for table in CORE_TABLES:
        store.compact(table)
    return "\n".join(
        folder for table in CORE_TABLES for folder in store.superseded(table)
    )


@_register_command(
    "erase",
    _PARQUET_STORE,
    required("--requests", f"a folder with {ERASURE_REQUESTS.name}.parquet"),
)
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Process user erasure requests. Fails until stale table versions are deleted."""
    requests_df = TableFolder(spark, args.requests).read(ERASURE_REQUESTS)
    store = ParquetStore(spark, args.store)
    privacy.erase_users(store, requests_df).show(truncate=False)
    if stale_folders := privacy.list_stale_version_folders(store):
        raise RuntimeError(
            f"the erasure is incomplete until you delete {', '.join(stale_folders)}"
        )


@_register_command(
    "archive",
    _PARQUET_STORE,
    required("--archive", "the folder of the archive"),
    required("--before", "the first date that stays live", type=date.fromisoformat),
)
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move old rows into a date-partitioned archive."""
    retention.archive_before(ParquetStore(spark, args.store), args.archive, args.before)


@_register_command("mask", options.add_tables, _NEW_FOLDER)
def _mask(spark: SparkSession, args: Namespace) -> None:
    """Export the ledger with fraud flags and tokenized user IDs and locations."""
    privacy.export_masked(
        options.open_tables(spark, args), args.output, privacy.get_masking_secret()
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _parse_parameter_value(text: str) -> object:
    """Parse a JSON value such as 5000, true or "5000", falling back to the raw string."""
    try:
        return json.loads(text, parse_float=Decimal)
    except ValueError:
        return text
