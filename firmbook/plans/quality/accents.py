"""Encoding audits for accented characters in the dump files and loaded tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.encodings import (
    accent_mask,
    decode_accent_mask,
    decode_latin1,
    decode_lossy_utf8,
    has_accents,
    is_broken,
    is_cp1252,
    is_utf8,
)
from firmbook.operators.frames import create_small_dataframe, top_n_per_group, union_all
from firmbook.plans.ingest.dump import Dump
from firmbook.registry import Registry
from firmbook.tables import CODE_LISTS, COMPANIES, ESTABLISHMENTS, PARTNERS

PREVIEW_LENGTH = 100

# Name columns of the main tables, with the most informative column first.
NAME_COLUMNS = {
    COMPANIES: ("razao_social",),
    ESTABLISHMENTS: ("nome_fantasia", "logradouro", "bairro"),
    PARTNERS: ("nome_socio",),
}


def file_encoding_audit(dump: Dump) -> DataFrame:
    """Test UTF-8, Latin-1, cp1252 and lossy UTF-8 on the full contents of every loaded file.

    Two decodings cover all four: strict and lossy UTF-8 give the same result on valid UTF-8,
    and cp1252 and Latin-1 decode accented letters identically.
    """
    content = F.col("conteudo")
    decoded = dump.lines.withColumns(
        {"as_utf8": decode_lossy_utf8(content), "as_latin1": decode_latin1(content)}
    )
    file_stats = decoded.groupBy("caminho").agg(
        (F.count_if(~is_utf8(content)) == 0).alias("is_utf8"),
        (F.count_if(~is_cp1252(content)) == 0).alias("is_cp1252"),
        _line_accent_stats(F.col("as_utf8")).alias("as_utf8"),
        _line_accent_stats(F.col("as_latin1")).alias("as_latin1"),
    )
    encoding_stats = file_stats.join(
        dump.loaded_files(), "caminho", "left_semi"
    ).selectExpr(
        "caminho",
        """stack(4,
            'utf-8', is_utf8, is_utf8, as_utf8,
            'latin-1', true, NOT is_utf8, as_latin1,
            'cp1252', is_cp1252, false, as_latin1,
            'utf8-lossy', true, false, as_utf8
        ) AS (encoding, readable, chosen, findings)""",
    )
    return encoding_stats.withColumn(
        "findings", F.when(F.col("readable"), F.col("findings"))
    ).select("caminho", "encoding", "readable", "chosen", "findings.*")


def _line_accent_stats(text: Column) -> Column:
    return F.struct(
        F.count("*").alias("line_count"),
        F.count_if(has_accents(text)).alias("accent_lines"),
        F.count_if(is_broken(text)).alias("broken_lines"),
        decode_accent_mask(F.bit_or(accent_mask(text))).alias("accents"),
    )


def table_accent_audit(registry: Registry) -> DataFrame:
    """Count the accented and corrupted values in each name and description column."""
    name_dfs = [
        registry.table(table, *columns).unpivot(
            F.lit(table.name).alias("tabela"), list(columns), "column_name", "text"
        )
        for table, columns in NAME_COLUMNS.items()
    ]
    descriptions = registry.code_list_rows().unpivot(
        "tabela", "descricao", "column_name", "text"
    )
    text = F.col("text")
    # Group by the rare corrupted values first so that the full scan uses a hash aggregation.
    column_stats = (
        union_all([*name_dfs, descriptions])
        .withColumn("mask", accent_mask(text))
        .groupBy(
            "tabela", "column_name", F.when(is_broken(text), text).alias("broken_text")
        )
        .agg(
            F.count(text).alias("filled"),
            F.count_if(F.col("mask") > 0).alias("accented"),
            F.bit_or("mask").alias("mask"),
        )
        .groupBy("tabela", "column_name")
        .agg(
            F.sum("filled").alias("filled"),
            F.sum("accented").alias("accented"),
            F.sum(F.when(F.isnotnull("broken_text"), F.col("filled"))).alias("broken"),
            decode_accent_mask(F.bit_or("mask")).alias("accents"),
            F.substring(F.min("broken_text"), 1, PREVIEW_LENGTH).alias(
                "broken_example"
            ),
        )
    )
    audited_columns = [
        (table.name, name)
        for table, columns in NAME_COLUMNS.items()
        for name in columns
    ]
    audited_columns += [(table.name, "descricao") for table in CODE_LISTS]
    return (
        create_small_dataframe(
            registry.spark, audited_columns, "tabela string, column_name string"
        )
        .join(column_stats, ["tabela", "column_name"], "left")
        .fillna({"filled": 0, "accented": 0, "broken": 0, "accents": ""})
    )


def table_spot_sample(registry: Registry, num_rows: int = 5) -> DataFrame:
    """Return the first rows by key of each keyed table with a name column, with accent flags."""
    name_samples = [
        registry.table(table, table.key, columns[0])
        .toDF("row_key", "text")
        .orderBy("row_key")
        .limit(num_rows)
        .withColumn("tabela", F.lit(table.name))
        for table, columns in NAME_COLUMNS.items()
        if table.unique
    ]
    entries = registry.code_list_rows().toDF("tabela", "row_key", "text")
    text = F.col("text")
    return union_all(
        [*name_samples, top_n_per_group(entries, ["tabela"], ["row_key"], num_rows)]
    ).select(
        "tabela",
        "row_key",
        F.substring(text, 1, PREVIEW_LENGTH).alias("preview"),
        has_accents(text).alias("has_accents"),
        is_broken(text).alias("is_broken"),
    )
