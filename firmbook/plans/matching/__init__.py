"""Fuzzy name matching and entity resolution for companies and people."""
