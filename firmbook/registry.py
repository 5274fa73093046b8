"""Access to the typed registry tables, backed by raw extracts or a table store."""

import functools
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbook.operators.cleansing import (
    clean_column,
    find_hot_raw_roots,
    load_code_list_rows,
    load_rows,
)
from firmbook.operators.frames import union_all
from firmbook.operators.joins import HotKeys, find_hot_keys, restrict_to, salted_join
from firmbook.operators.lookups import CodeLists
from firmbook.sources import files
from firmbook.sources.extracts import (
    RAW_CODE_LISTS,
    read_extract,
    repartition_for_parallelism,
)
from firmbook.sources.store import TableStore
from firmbook.tables import (
    CODE_LISTS,
    COMPANIES,
    ESTABLISHMENTS,
    HEAD_OFFICE,
    PARTNERS,
    ROOT,
    TAX_OPTIONS,
    Table,
)

# Up to this many keys are pushed down as a filter, so the scan skips most pages of key-sorted files.
MAX_PUSHED_DOWN_KEYS = 1000

# Stored establishments have a secondary copy of the search filter columns, sorted in this order.
BY_PLACE = "by_place"
PLACE_SORT_COLUMNS = ("uf", "municipio", "cnae_fiscal", "cnpj")
SEARCHED_COLUMNS = (
    *PLACE_SORT_COLUMNS,
    *(
        ROOT,
        "matriz_filial",
        "nome_fantasia",
        "situacao_cadastral",
        "cnae_fiscal_secundaria",
    ),
)

# Path suffix marking a stored table that may have duplicate or missing keys.
UNCLEANED_SUFFIX = "-uncleaned"


class UncleanedTableError(ValueError):
    """Raised when a job requires unique keys but the table was stored without cleaning."""


class Registry(ABC):
    """Base class for reading the ten typed tables.

    Methods return the requested columns, or all columns by default. Pass ``among``, a materialized
    DataFrame with a single ``cnpj_basico`` or ``cnpj`` column, to filter the rows to those keys.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._hot_roots: dict[Table, HotKeys] = {}

    @abstractmethod
    def table(
        self, table: Table, *columns: str, among: DataFrame | None = None
    ) -> DataFrame:
        """Read a typed table."""

    @abstractmethod
    def code_list_rows(self) -> DataFrame:
        """Return all six code lists as (tabela, codigo, descricao) rows."""

    @abstractmethod
    def _find_hot_roots(self, table: Table) -> HotKeys:
        """Estimate which CNPJ roots are hot keys in a table, using a cheap scan."""

    def companies(self, *columns: str, among: DataFrame | None = None) -> DataFrame:
        return self.table(COMPANIES, *columns, among=among)

    def establishments(
        self, *columns: str, among: DataFrame | None = None
    ) -> DataFrame:
        return self.table(ESTABLISHMENTS, *columns, among=among)

    def establishments_by_place(self, *columns: str) -> DataFrame:
        """Read any ``SEARCHED_COLUMNS`` from the best layout for state, city or activity filters."""
        return self.establishments(*columns)

    def partners(self, *columns: str, among: DataFrame | None = None) -> DataFrame:
        return self.table(PARTNERS, *columns, among=among)

    def tax_options(self, *columns: str, among: DataFrame | None = None) -> DataFrame:
        return self.table(TAX_OPTIONS, *columns, among=among)

    @functools.cached_property
    def code_lists(self) -> CodeLists:
        return CodeLists(self.code_list_rows())

    def partner_counts(self) -> DataFrame:
        """Return ``qtd_socios`` for each CNPJ root with partners, counting duplicate rows."""
        return self.partners(ROOT).groupBy(ROOT).agg(F.count("*").alias("qtd_socios"))

    def head_offices(self, *columns: str) -> DataFrame:
        """Return the given head office columns per CNPJ root, breaking ties by lowest CNPJ."""
        return (
            self.establishments("cnpj", ROOT, "matriz_filial", *columns)
            .filter(F.col("matriz_filial") == HEAD_OFFICE)
            .groupBy(ROOT)
            .agg(F.min_by(F.struct(*columns), "cnpj").alias("head"))
            .select(ROOT, "head.*")
        )

    def hot_roots(self, table: Table) -> HotKeys:
        """Return a table's hot keys: the CNPJ roots with too many rows for a single task."""
        if table not in self._hot_roots:
            self._hot_roots[table] = self._find_hot_roots(table)
        return self._hot_roots[table]

    def join_by_root(
        self, rows: DataFrame, *dimension_dfs: DataFrame, of: Table = ESTABLISHMENTS
    ) -> DataFrame:
        """Left-join rows derived from table ``of`` to DataFrames with one row per CNPJ root.

        Hot keys are salted to avoid skew from companies with many establishments or partners.
        """
        return salted_join(
            rows, *dimension_dfs, on=[ROOT], how="left", hot_keys=self.hot_roots(of)
        )


class RawRegistry(Registry):
    """Registry backed by a folder of string-typed Parquet extracts, cleaned on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder)

    def raw(self, table: Table) -> DataFrame:
        """Read a table's raw rows without cleaning them."""
        if table in CODE_LISTS:
            code_lists_df = read_extract(self.spark, self.folder, RAW_CODE_LISTS)
            return code_lists_df.filter(F.col("tabela") == table.name).drop("tabela")
        return read_extract(self.spark, self.folder, table.name)

    def table(
        self, table: Table, *columns: str, among: DataFrame | None = None
    ) -> DataFrame:
        raw_df = self.raw(table)
        partition_by_root = table.is_keyed_by_root and not self.hot_roots(table)
        if among is not None:
            raw_df = restrict_to(raw_df, among, clean_column(table, among.columns[0]))
        elif not partition_by_root:
            raw_df = repartition_for_parallelism(raw_df)
        return load_rows(raw_df, table, columns, partition_by_root)

    def code_list_rows(self) -> DataFrame:
        return load_code_list_rows(
            read_extract(self.spark, self.folder, RAW_CODE_LISTS)
        )

    def _find_hot_roots(self, table: Table) -> HotKeys:
        return find_hot_raw_roots(self.raw(table), table)


class StoredRegistry(Registry):
    """Registry backed by typed tables in a store, with predicate pushdown and column pruning."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark)
        self.store = store

    def table(
        self, table: Table, *columns: str, among: DataFrame | None = None
    ) -> DataFrame:
        df = self._read(table)
        if among is not None:
            keys = [key for (key,) in among.take(MAX_PUSHED_DOWN_KEYS + 1)]
            if len(keys) <= MAX_PUSHED_DOWN_KEYS:
                df = df.filter(F.col(among.columns[0]).isin(keys))
            else:
                df = restrict_to(df, among)
        return df.selectExpr(*(columns or table.columns))

    def establishments_by_place(self, *columns: str) -> DataFrame:
        return self._read(ESTABLISHMENTS, prefer=BY_PLACE).select(*columns)

    def _read(self, table: Table, prefer: str | None = None) -> DataFrame:
        if self.store.location(table.name).endswith(UNCLEANED_SUFFIX):
            raise UncleanedTableError(
                f"{table.name} is from a strict import; refresh it first"
            )
        return self.store.read(table.name, table.schema, prefer=prefer)

    def code_list_rows(self) -> DataFrame:
        return union_all(
            self.table(table).select(F.lit(table.name).alias("tabela"), "*")
            for table in CODE_LISTS
        )

    def _find_hot_roots(self, table: Table) -> HotKeys:
        return find_hot_keys(self.table(table, ROOT), [ROOT])


def open_registry(spark: SparkSession, folder: str) -> Registry:
    """Return a ``StoredRegistry`` if the folder is a table store, otherwise a ``RawRegistry``."""
    if files.exists(spark, f"{folder}/{ESTABLISHMENTS.name}"):
        return StoredRegistry(TableStore(spark, folder))
    return RawRegistry(spark, folder)
