"""Models trained on ledger data."""
