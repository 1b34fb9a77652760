"""Export all stored data for each requesting user as a single JSON document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.money import TOTAL_TYPE
from txnwatch.operators.skew import lookup_join
from txnwatch.runtime.workspace import materialize
from txnwatch.schemas import ALERTS, LEDGER, REVIEWS, VALIDATED
from txnwatch.sources.tables import TableSource

# Source table and sort columns for each array in a document. The row ID is the final tiebreaker.
_EXPORT_SECTIONS = {
    "ledger": (LEDGER, ("event_time", "transaction_id")),
    "validated": (VALIDATED, ("event_time", "transaction_id")),
    "alerts": (ALERTS, ("alert_id",)),
    "reviews": (REVIEWS, ("review_id",)),
}

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_user_data(
    tables: TableSource, requests: DataFrame, folder: str
) -> DataFrame:
    """Write one JSON line per requesting user to a new folder and return the written documents.

    Each document contains the user's ledger and validated rows, their reviews, and the user's
    alerts, excluding alerts on another user's payment. A document must fit in a single row.
    """
    users = materialize(requests.select("user_id").dropna().distinct())

    def filter_to_users(df: DataFrame) -> DataFrame:
        return materialize(lookup_join(df, users, ["user_id"], "left_semi"))

    ledger, alerts, validated = map(filter_to_users, tables.books)
    payers = tables.ledger.select("transaction_id", F.col("user_id").alias("payer"))
    user_transactions = (
        ledger.union(validated).select("transaction_id", "user_id").distinct()
    )
    section_dfs = {
        "ledger": ledger,
        "validated": validated,
        "alerts": alerts.join(payers, "transaction_id", "left").filter(
            "nvl(payer = user_id, true)"
        ),
        "reviews": tables.reviews.join(user_transactions, "transaction_id").distinct(),
    }
    documents = users
    for name, (table, sort_cols) in _EXPORT_SECTIONS.items():
        entry = F.struct(*sort_cols, F.struct(*table.columns).alias("row"))
        sorted_rows = F.sort_array(F.collect_list(entry))["row"]
        section_by_user = (
            section_dfs[name].groupBy("user_id").agg(sorted_rows.alias(name))
        )
        documents = documents.join(section_by_user, "user_id", "left")
        documents = documents.withColumn(name, F.coalesce(name, F.array()))
    documents.select(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS)).write.text(
        folder
    )

    written = tables.spark.read.text(folder).toDF("document")
    parsed = F.from_json(
        "document", documents.schema, {**_LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"}
    )
    return written.select("document", F.inline(F.array(parsed)))


def build_export_index(documents: DataFrame) -> DataFrame:
    """Return each exported document with the IDs in each section and its total ledger amount."""

    def add_amount(acc: Column, amount: Column) -> Column:
        # One digit of precision headroom keeps Spark from reducing the scale of the sum.
        return (acc.cast("decimal(37,2)") + F.coalesce(amount, F.lit(0))).cast(
            TOTAL_TYPE
        )

    return documents.select(
        "user_id",
        "document",
        F.col("ledger.transaction_id").alias("ledger_ids"),
        F.col("validated.transaction_id").alias("validated_ids"),
        F.col("alerts.alert_id").alias("alert_ids"),
        F.col("reviews.review_id").alias("review_ids"),
        F.aggregate("ledger.amount", F.lit(0).cast(TOTAL_TYPE), add_amount).alias(
            "total_amount"
        ),
    )
