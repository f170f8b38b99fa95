"""Readers and writers: ledger extracts, result tables and fitted models."""
