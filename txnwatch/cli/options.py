"""Shared CLI options and factories that build objects from the parsed arguments."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators.rules import HighValueRule, TravelRule, SlidingWindows
from txnwatch.schemas import MESSAGES
from txnwatch.sources.bucketed import DEFAULT_BUCKETS, BucketedStore
from txnwatch.sources.jdbc import JdbcStore
from txnwatch.sources.parquet import ParquetStore
from txnwatch.sources.store import Store
from txnwatch.sources.tables import TableFolder, TableSource
from txnwatch.sources.topics import KafkaTopic, MessageFolder, Topic
from txnwatch.streaming.runner import DEFAULT_WATERMARK_DELAY, StreamRun, StopCondition

# Read database credentials from environment variables to keep them off the command line.
_CREDENTIAL_ENV_VARS = {"user": "TXNWATCH_DB_USER", "password": "TXNWATCH_DB_PASSWORD"}

_STORE_HELP = "a folder, a JDBC URL, or catalog:DATABASE for bucketed tables"

Options = Callable[[ArgumentParser], object]


def option(name: str, description: str, **details: object) -> Options:
    """Return a function that adds an option to a parser, passing `details` to `add_argument`."""
    return lambda parser: parser.add_argument(name, help=description, **details)


def required(name: str, description: str, **details: object) -> Options:
    """Define a required option."""
    return option(name, description, required=True, **details)


def pairs(name: str, description: str) -> Options:
    """Define a repeatable NAME=VALUE option."""
    return option(
        name,
        description,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def add_store(parser: ArgumentParser) -> None:
    """Add options for the store a job writes to; see `open_store`."""
    parser.add_argument("--store", required=True, help=_STORE_HELP)
    parser.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="per catalog table"
    )
    pairs("--table-name", "what a JDBC database calls a table")(parser)


def open_store(spark: SparkSession, args: Namespace) -> Store:
    """Open the JDBC, bucketed or Parquet store specified by `--store`."""
    if args.store.startswith("jdbc:"):
        credentials = {
            key: os.environ[env_var]
            for key, env_var in _CREDENTIAL_ENV_VARS.items()
            if os.getenv(env_var)
        }
        return JdbcStore(spark, args.store, credentials, dict(args.table_name))
    if args.store.startswith("catalog:"):
        return BucketedStore(spark, args.store.removeprefix("catalog:"), args.buckets)
    return ParquetStore(spark, args.store)


def add_tables(parser: ArgumentParser) -> None:
    """Add table source options for read-only jobs; see `open_tables`."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help=_STORE_HELP)
    source_group.add_argument("--tables", help="a folder of <table>.parquet files")
    pairs("--table-name", "what a JDBC database calls a table")(parser)
    parser.set_defaults(buckets=DEFAULT_BUCKETS)


def open_tables(spark: SparkSession, args: Namespace) -> TableSource:
    """Open the table source specified by `--tables` or `--store`."""
    return TableFolder(spark, args.tables) if args.tables else open_store(spark, args)


def add_topic(parser: ArgumentParser, or_archive: bool = False) -> None:
    """Add message transport options; see `open_topic`."""
    transport_group = parser.add_mutually_exclusive_group(required=True)
    transport_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    transport_group.add_argument(
        "--message-folder", help="a folder of files with a message per line"
    )
    if or_archive:
        transport_group.add_argument(
            "--tables", help=f"a folder with {MESSAGES.name}.parquet"
        )
    parser.add_argument("--topic", default=KafkaTopic.name, help="the Kafka topic")
    pairs("--topic-option", "a setting of the Kafka or file source")(parser)


def open_topic(args: Namespace) -> Topic:
    """Return the configured Kafka topic or message folder."""
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, dict(args.topic_option))
    return MessageFolder(args.message_folder, dict(args.topic_option))


def add_messages(parser: ArgumentParser) -> None:
    """Add message source options; see `open_messages`."""
    add_topic(parser, or_archive=True)


def open_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the topic or message archive as a streaming DataFrame."""
    if args.tables:
        return TableFolder(spark, args.tables).message_stream()
    return open_topic(args).stream(spark)


def add_rules(parser: ArgumentParser) -> None:
    """Add options for the high-value and travel fraud rules; see `build_rules`."""
    add_argument = parser.add_argument_group("rules").add_argument
    add_argument("--threshold", type=Decimal, default=HighValueRule.threshold)
    add_argument("--window-minutes", type=_parse_minutes, default=SlidingWindows.size)
    add_argument("--slide-minutes", type=_parse_minutes, default=SlidingWindows.slide)
    add_argument("--min-locations", type=int, default=TravelRule.min_locations)


def build_rules(args: Namespace) -> tuple[HighValueRule, TravelRule]:
    """Build the high-value and travel fraud rules from the parsed arguments."""
    windows = SlidingWindows(args.window_minutes, args.slide_minutes)
    return HighValueRule(args.threshold), TravelRule(windows, args.min_locations)


def add_stream_run(parser: ArgumentParser) -> None:
    """Add checkpoint, stop condition, watermark and trigger options; see `build_stream_run`."""
    add_argument = parser.add_argument_group("stream").add_argument
    add_argument(
        "--checkpoint",
        required=True,
        help="the shared folder that a restart resumes from",
    )
    add_argument(
        "--until",
        choices=[condition.value for condition in StopCondition],
        default="stopped",
        help="when to return",
    )
    add_argument(
        "--wait-minutes",
        type=_parse_minutes,
        default=DEFAULT_WATERMARK_DELAY,
        help="the wait for late messages",
    )
    add_argument(
        "--interval-seconds",
        type=float,
        default=0,
        help="the least time between micro-batches",
    )


def build_stream_run(args: Namespace) -> StreamRun:
    """Build the streaming query configuration from the parsed arguments."""
    trigger_interval = timedelta(seconds=args.interval_seconds)
    return StreamRun(
        args.checkpoint, StopCondition(args.until), args.wait_minutes, trigger_interval
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return key, value


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))
