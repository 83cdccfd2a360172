"""Structured Streaming jobs that incrementally update the ledger and its derived outputs."""
