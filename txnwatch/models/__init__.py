"""Models trained on the ledger and on manual review labels."""
