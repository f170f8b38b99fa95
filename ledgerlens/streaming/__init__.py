"""Incremental and streaming jobs over arriving ledger rows and requests."""
