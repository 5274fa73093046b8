"""Readers and writers for dump folders, extracts, table stores and scratch space."""
