"""Batch execution of filtered, paginated and fuzzy searches."""
