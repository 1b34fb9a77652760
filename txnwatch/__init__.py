"""Payment monitoring on Spark: fraud rules, a deduplicated ledger, reconciliation and reports."""

__version__ = "0.1.0"
