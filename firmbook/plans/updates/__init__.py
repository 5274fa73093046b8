"""Incremental updates and change history from monthly establishment deliveries."""
