"""Data quality reports for dump files, raw rows and loaded tables."""
