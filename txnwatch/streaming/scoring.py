"""Score streaming messages with a saved model, alongside the static rules."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from txnwatch.models.scorer import Scorer
from txnwatch.models.traits import payment_features, with_features
from txnwatch.schemas import LEDGER, Table
from txnwatch.sources.store import Store
from txnwatch.streaming.first_seen import on_first_payments, stored_keys
from txnwatch.streaming.runner import StreamRun, BatchContext

SCORES = Table(
    "payment_scores",
    {"transaction_id": "string", "user_id": "string", "score": "double"},
    key=("transaction_id",),
)


def score_messages(
    messages: DataFrame, store: Store, run: StreamRun, model_path: str
) -> Counter[str]:
    """Score the first valid message for each transaction ID and store the result.

    `model_path` points to a model from `fit_payment_scorer`. Saved models are never overwritten,
    so resuming with the same path produces consistent scores.
    """
    scorer = Scorer.load(store.spark, model_path)

    def score_batch(
        new_payments_df: DataFrame, context: BatchContext
    ) -> dict[str, int]:
        return context.write(
            store,
            SCORES,
            scorer.score(with_features(new_payments_df, payment_features())),
        )

    store.create(SCORES)
    existing_keys = [stored_keys(store, SCORES, run)]
    return run.execute(
        *on_first_payments(messages, run, LEDGER.columns, score_batch, existing_keys)
    )
