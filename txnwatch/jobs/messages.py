"""Batch jobs that route or screen archived messages and publish historical transactions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnwatch.operators.alert_quality import ALERT_DEDUP_KEY
from txnwatch.operators.messages import (
    filter_accepted,
    parse_messages,
    filter_rejected,
    to_messages,
    valid_payments,
    without_accepted_text,
)
from txnwatch.operators.rules import DEFAULT_RULES, Rule, detect_fraud
from txnwatch.runtime.session import run_concurrently
from txnwatch.runtime.workspace import cached, materialize, write_and_read
from txnwatch.schemas import ACCEPTED, QUARANTINE
from txnwatch.sources.store import Store
from txnwatch.sources.topics import Topic

log = logging.getLogger(__name__)


def route_messages(messages: DataFrame, store: Store) -> dict[str, int]:
    """Store accepted messages as typed rows and quarantine the rest raw, with a rejection reason."""
    with cached(without_accepted_text(parse_messages(messages))) as parsed:
        accepted_count, rejected_count = run_concurrently(
            store.spark,
            lambda: store.insert(ACCEPTED, filter_accepted(parsed)),
            lambda: store.insert(QUARANTINE, filter_rejected(parsed)),
        )
    return {ACCEPTED.name: accepted_count, QUARANTINE.name: rejected_count}


def screen_messages(
    messages: DataFrame, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Write all alerts, with their evidence and message IDs, to a new folder and return them.

    The parsed payments are materialized because the rules scan them several times.
    """
    alerts = detect_fraud(materialize(valid_payments(messages)), rules)
    output_df = alerts.select(
        "message_id", *ALERT_DEDUP_KEY, "detection_time", "details"
    )
    return write_and_read(output_df, folder)


def publish_transactions(ledger: DataFrame, topic: Topic) -> int:
    """Publish every transaction to the topic for replay and return the message count."""
    topic.send(to_messages(ledger))
    sent_count = ledger.count()
    log.info("sent %d messages", sent_count)
    return sent_count
