"""Physical table layouts that enable data skipping for lookups and searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.functions.dates import SENTINEL_DATE
from firmbook.operators.ordering import range_partition_single_pass
from firmbook.registry import BY_PLACE, PLACE_SORT_COLUMNS, SEARCHED_COLUMNS
from firmbook.sources.store import TableStore
from firmbook.tables import ESTABLISHMENTS, Table

BY_OPENING_MONTH = "estabelecimentos_por_mes"
PARTITION_COLUMN = "inicio_mes"
SORT_COLUMNS = PLACE_SORT_COLUMNS

# A lookup reads at least the footer and the page index of one row group.
ROW_GROUP_BYTES = 32 * 1024 * 1024


def key_order(table: Table) -> list[str]:
    """Return the table's sort columns, which support lookups by both CNPJ root and full key."""
    return [*table.key_parts[:1], table.key]


def write_key_ranges(
    partitioned: DataFrame, table: Table, store: TableStore
) -> DataFrame:
    """Overwrite a table with rows that are already range-partitioned by its ``key_order``.

    A Bloom filter on the key also lets scans skip a row group when a key is in range but absent.
    """
    options = {
        "parquet.block.size": str(ROW_GROUP_BYTES),
        f"parquet.bloom.filter.enabled#{table.key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    return store.replace(
        table.name, partitioned.sortWithinPartitions(*key_order(table)), **options
    )


def write_by_place(store: TableStore) -> None:
    """Write a location-sorted copy of the newly stored establishments for searches."""
    df = store.read(ESTABLISHMENTS.name, ESTABLISHMENTS.schema).select(
        *SEARCHED_COLUMNS
    )
    store.replace(
        store.companion(ESTABLISHMENTS.name, BY_PLACE),
        df.orderBy(*PLACE_SORT_COLUMNS),
        **{"parquet.block.size": str(ROW_GROUP_BYTES)},
    )


def write_laid_out(rows: DataFrame, table: Table, store: TableStore) -> None:
    """Overwrite a uniquely keyed table with ``rows``, using the same layout as a load."""
    write_key_ranges(rows.repartitionByRange(*key_order(table)), table, store)
    if table is ESTABLISHMENTS:
        write_by_place(store)


def write_by_opening_month(establishments: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the table that is partitioned by opening month and sorted within each file.

    Rows are range-partitioned on the full sort key, so a large month is written by many tasks
    into non-overlapping files, while a small month produces a single file.
    """
    opening_date = F.coalesce("data_inicio", F.lit(SENTINEL_DATE))
    sort_columns = (PARTITION_COLUMN, *SORT_COLUMNS)
    # Even small inputs produce hundreds of files, so partitions must not coalesce into one task.
    num_partitions = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    df = establishments.withColumn(
        PARTITION_COLUMN, F.year(opening_date) * 100 + F.month(opening_date)
    )
    partitioned = range_partition_single_pass(
        df, num_partitions, sort_columns, ESTABLISHMENTS.key
    )
    # The id is redundant with its key parts, so rebuild it afterwards instead of shuffling it.
    full_id = F.concat(*ESTABLISHMENTS.key_parts)
    sorted_df = partitioned.withColumn(
        ESTABLISHMENTS.key, full_id
    ).sortWithinPartitions(*sort_columns)
    return store.export(
        BY_OPENING_MONTH, sorted_df, partition_by=[PARTITION_COLUMN], compression="zstd"
    )


def describe_partitions(df: DataFrame) -> DataFrame:
    """Return each month's row count, distinct city count, and first and last id in sort order."""
    sort_key = F.struct(*SORT_COLUMNS)
    per_city = df.groupBy(PARTITION_COLUMN, "municipio").agg(
        F.count("*").alias("rows"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    return per_city.groupBy(PARTITION_COLUMN).agg(
        F.sum("rows").alias("row_count"),
        F.count("municipio").alias("cities"),
        F.min("first")["cnpj"].alias("first_cnpj"),
        F.max("last")["cnpj"].alias("last_cnpj"),
    )
