"""Ingest raw dump files or extracts into typed tables, with every record accounted for."""
