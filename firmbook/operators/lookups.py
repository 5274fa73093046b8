"""Enrich coded columns with descriptions from the code lists."""

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.structs import described
from firmbook.operators.frames import create_small_dataframe
from firmbook.operators.joins import HotKeys, find_hot_keys, salted_join
from firmbook.tables import CODE_LIST_BY_COLUMN, Table

MAX_BROADCAST_ENTRIES = 50_000

_ENTRIES_PER_BUCKET = 4


class CodeLists:
    """The loaded code lists, as (tabela, codigo, descricao) rows with one row per code.

    With at most ``MAX_BROADCAST_ENTRIES`` entries in total, the lists are collected once and
    broadcast. Otherwise they are joined like any other table.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.select("tabela", "codigo", "descricao")
        rows = self._entries.take(MAX_BROADCAST_ENTRIES + 1)
        self._fetched = rows if len(rows) <= MAX_BROADCAST_ENTRIES else None
        if self._fetched is not None:
            schema = "tabela string, codigo string, descricao string"
            self._entries = create_small_dataframe(entries.sparkSession, rows, schema)

    @property
    def are_short(self) -> bool:
        return self._fetched is not None

    def entries(self, code_list: Table | None = None) -> DataFrame:
        """Return one code list or all of them, with a broadcast hint if the lists are small."""
        entries = self._entries
        if code_list:
            entries = entries.filter(F.col("tabela") == code_list.name).drop("tabela")
        return F.broadcast(entries) if self.are_short else entries

    def describe(self, df: DataFrame, **code_columns: str) -> DataFrame:
        """Add a description column for each ``name=code_column`` pair, null for unknown codes."""
        result = df
        for name, column in code_columns.items():
            entries = self.entries(CODE_LIST_BY_COLUMN[column]).toDF(column, name)
            hot_keys = HotKeys() if self.are_short else find_hot_keys(df, [column])
            result = salted_join(
                result, entries, on=[column], how="left", hot_keys=hot_keys
            )
        return result

    def describe_each(
        self, df: DataFrame, name: str, codes: Column, code_list: Table, key: str
    ) -> DataFrame:
        """Map the ``codes`` array to (codigo, descricao) structs in a new column ``name``.

        Array order is preserved. ``key`` must be a unique key of ``df``.
        """
        if self.are_short:
            structs = F.transform(
                codes, lambda code: described(code, self.description(code, code_list))
            )
            return df.withColumn(name, structs)
        indexed_entry = F.struct(
            "position", F.struct("codigo", "descricao").alias("entry")
        )
        exploded_df = df.select(key, F.posexplode(codes).alias("position", "codigo"))
        descriptions_df = (
            salted_join(exploded_df, self.entries(code_list), on=["codigo"], how="left")
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(indexed_entry))["entry"].alias(name))
        )
        return df.join(descriptions_df, key, "left").withColumn(
            name, F.coalesce(name, F.array())
        )

    def description(self, code: Column, code_list: Table) -> Column:
        """Build a description lookup expression, usable inside arrays. Requires ``are_short``."""
        # Spark map lookups are linear scans, so hash the entries into many small maps.
        entries = [entry for entry in self._fetched if entry.tabela == code_list.name]
        buckets = [{} for _ in range(1 + len(entries) // _ENTRIES_PER_BUCKET)]
        for _, entry_code, description in entries:
            buckets[zlib.crc32(entry_code.encode()) % len(buckets)][
                entry_code
            ] = description
        maps = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,string>>")
        bucket = F.get(maps, (F.crc32(code.cast("binary")) % len(buckets)).cast("int"))
        return F.try_element_at(bucket, code)
