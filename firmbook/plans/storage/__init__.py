"""Physical table storage: layout, statistics, sizes and type migrations."""
