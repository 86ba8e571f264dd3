"""Readers and writers: ledger Parquet and CSV, the transactions table, alert CSV exports and landed files."""
