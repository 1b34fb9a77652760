"""Move old rows from the live tables into an archive: `<archive>/<table>/row_date=<date>/`."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions.times import to_utc_date
from txnwatch.operators.relational import union_all
from txnwatch.runtime.files import SharedPath
from txnwatch.runtime.session import run_concurrently
from txnwatch.runtime.workspace import materialize
from txnwatch.schemas import ALERTS, CORE_TABLES, LEDGER, Table
from txnwatch.sources.parquet import ParquetStore


def archive_before(store: ParquetStore, archive: str, cutoff: date) -> None:
    """Archive rows dated before `cutoff`. Alerts are archived with their transactions.

    Rows are inserted into the archive by key before being deleted from the live table, so retrying
    after any failure neither loses nor duplicates rows. Only files containing expired rows are
    rewritten. Their remaining rows are clustered by date so later runs need not copy them again.
    """
    dated_tables = [
        (table, _read_live_rows_with_date(store, archive, table))
        for table in CORE_TABLES
    ]
    tasks = (
        partial(_move_to_archive, store, archive, table, rows, cutoff)
        for table, rows in dated_tables
    )
    run_concurrently(store.spark, *tasks)


def read_archive(spark: SparkSession, archive: str, table: Table) -> DataFrame:
    """Read a table's archived rows. Filtering on the `row_date` column prunes partitions."""
    folder = SharedPath(spark, f"{archive}/{table.name}").make_folder()
    return spark.read.schema(f"{table.ddl}, row_date date").parquet(str(folder))


def count_rows_by_tier(store: ParquetStore, archive: str) -> DataFrame:
    """Count rows per table, date and storage tier."""

    def count_rows(table: Table, tier: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy(
            F.lit(table.name).alias("table_name"), "row_date", F.lit(tier).alias("tier")
        ).agg(F.count("*").alias("row_count"))

    live = (
        count_rows(table, "live", _read_live_rows_with_date(store, archive, table))
        for table in CORE_TABLES
    )
    archived = (
        count_rows(t, "archive", read_archive(store.spark, archive, t))
        for t in CORE_TABLES
    )
    return union_all([*live, *archived])


def _move_to_archive(
    store: ParquetStore, archive: str, table: Table, rows: DataFrame, cutoff: date
) -> None:
    if table is ALERTS:
        # Materialize so the ledger join runs once. After a failure, a payment may be in both tiers.
        alert_dates = materialize(
            rows.groupBy("alert_id").agg(F.min("row_date").alias("row_date"))
        )
        rows = store.read_with_file(ALERTS).join(alert_dates, "alert_id")
    is_expired = F.col("row_date") < F.lit(cutoff)
    files = rows.filter(is_expired).agg(F.collect_set("file")).first()[0]
    if not files:
        return
    affected_rows = rows.filter(F.col("file").isin(files)).drop("file")
    expired_rows = affected_rows.filter(is_expired)
    unarchived = expired_rows.join(
        read_archive(store.spark, archive, table), list(table.key), "left_anti"
    )
    # Rebalance to limit the file count per date while still splitting skewed dates.
    writer = unarchived.hint("rebalance", "row_date").write.partitionBy("row_date")
    writer.mode("append").parquet(f"{archive}/{table.name}")
    store.replace_files(
        table,
        files,
        affected_rows.filter(F.isnull("row_date") | ~is_expired),
        "row_date",
    )


def _read_live_rows_with_date(
    store: ParquetStore, archive: str, table: Table
) -> DataFrame:
    """Read live rows with their source `file` and `row_date`.

    `row_date` is the payment's event date, falling back to the detection date for orphan alerts.
    """
    rows = store.read_with_file(table)
    if table is not ALERTS:
        return rows.withColumn("row_date", to_utc_date("event_time"))
    payments = union_all([store.ledger, read_archive(store.spark, archive, LEDGER)])
    return (
        rows.join(
            payments.select("transaction_id", "event_time"), "transaction_id", "left"
        )
        .withColumn("row_date", to_utc_date(F.coalesce("event_time", "detection_time")))
        .select(*rows.columns, "row_date")
    )
