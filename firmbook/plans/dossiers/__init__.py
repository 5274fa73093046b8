"""Establishments joined with their company, partners, tax options and code descriptions."""
