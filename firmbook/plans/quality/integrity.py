"""Referential integrity checks for the CNPJ roots and codes in the loaded tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import secondary_codes
from firmbook.operators.frames import union_all
from firmbook.registry import Registry
from firmbook.tables import (
    CODE_LIST_BY_COLUMN,
    COMPANIES,
    ESTABLISHMENTS,
    HEAD_OFFICE,
    PARTNERS,
    ROOT,
    Table,
)


def orphan_root_report(registry: Registry) -> DataFrame:
    """Report roots that lack a company row, an establishment or exactly one head office."""
    root_references = union_all(
        [
            registry.companies(ROOT).withColumn("company", F.lit(True)),
            registry.tax_options(ROOT).withColumn("tax_row", F.lit(True)),
            registry.partners(ROOT).withColumn("partner", F.lit(True)),
            registry.establishments(ROOT, "matriz_filial").withColumn(
                "establishment", F.lit(True)
            ),
        ]
    )
    root_stats = root_references.groupBy(ROOT).agg(
        (F.count("company") > 0).alias("has_company"),
        (F.count("tax_row") > 0).alias("has_tax_row"),
        F.count("establishment").alias("establishments"),
        F.count_if(F.col("matriz_filial") == HEAD_OFFICE).alias("head_offices"),
        F.count("partner").alias("partners"),
    )
    problem = (
        F.when(~F.col("has_company"), "no_company")
        .when(F.col("establishments") == 0, "no_establishment")
        .when(F.col("head_offices") == 0, "no_head_office")
        .when(F.col("head_offices") > 1, "several_head_offices")
    )
    report = root_stats.select(ROOT, problem.alias("problem"), *root_stats.columns[1:])
    return report.filter(F.isnotnull("problem"))


def code_usage_report(registry: Registry) -> DataFrame:
    """Count rows per code in each coded column and flag whether the code is in its code list."""
    coded_tables = (ESTABLISHMENTS, COMPANIES, PARTNERS)
    used_codes = union_all(_explode_codes(registry, table) for table in coded_tables)
    entries = registry.code_list_rows().toDF("code_list", "codigo", "descricao")
    return (
        used_codes.groupBy("tabela", "column_name", "code_list", "codigo")
        .agg(F.count("*").alias("uses"))
        .join(entries.withColumn("known", F.lit(True)), ["code_list", "codigo"], "left")
        .fillna({"known": False})
        .select("tabela", "column_name", "codigo", "uses", "known", "descricao")
    )


def _explode_codes(registry: Registry, table: Table) -> DataFrame:
    """Unpivot the coded columns to one row per source row, column and non-null code."""
    columns = [name for name in table.field_names if name in CODE_LIST_BY_COLUMN]
    multivalued_columns = {
        "cnae_fiscal_secundaria": F.array_distinct(secondary_codes())
    }
    column_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(CODE_LIST_BY_COLUMN[name].name).alias("code_list"),
            multivalued_columns.get(name, F.array(name)).alias("codes"),
        )
        for name in columns
    )
    return (
        registry.table(table, *columns)
        .select(F.lit(table.name).alias("tabela"), F.inline(F.array(*column_structs)))
        .withColumn("codigo", F.explode("codes"))
        .filter(F.isnotnull("codigo"))
    )
