"""Spark jobs that load, validate, search and analyse a national company registry."""

from firmbook.registry import RawRegistry, Registry, StoredRegistry, open_registry
from firmbook.session import build_session
from firmbook.sources.store import TableStore

__all__ = [
    "RawRegistry",
    "Registry",
    "StoredRegistry",
    "TableStore",
    "build_session",
    "open_registry",
]
