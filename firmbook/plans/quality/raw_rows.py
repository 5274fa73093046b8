"""Raw data profiling: completeness, cleansing losses and duplicate keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmbook.functions.labels import lookup_value
from firmbook.functions.text import clean_text
from firmbook.operators.cleansing import clean_rows, cleaned
from firmbook.operators.frames import count_non_null, create_small_dataframe, union_all
from firmbook.operators.joins import restrict_to
from firmbook.registry import RawRegistry
from firmbook.sources.extracts import repartition_for_parallelism
from firmbook.sources.scratch import materialize
from firmbook.tables import MAIN_TABLES, Field, FieldKind, Table

CLEANSING_OUTCOMES = ("blank", "rejected", "padded", "cut", "intact")


def row_completeness(registry: RawRegistry) -> DataFrame:
    """Count the raw rows of each main table by number of populated fields."""
    populated_counts = union_all(
        repartition_for_parallelism(registry.raw(table)).select(
            F.lit(table.name).alias("tabela"),
            count_non_null(map(clean_text, table.field_names)).alias("filled_fields"),
        )
        for table in MAIN_TABLES
    )
    total_fields = lookup_value(
        "tabela", {table.name: len(table.fields) for table in MAIN_TABLES}
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("tabela"))
    return (
        populated_counts.groupBy("tabela", "filled_fields")
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / total_rows)
        .withColumn("complete", F.col("filled_fields") == total_fields)
    )


def cleansing_loss_report(registry: RawRegistry) -> DataFrame:
    """Count the raw values of each code, date and money column by ``CLEANSING_OUTCOMES``."""
    column_metadata, outcome_dfs = [], []
    for table in MAIN_TABLES:
        fields = [field for field in table.fields if field.kind is not FieldKind.TEXT]
        for position, field in enumerate(fields):
            column_metadata.append((table.name, position, field.name, field.kind.value))
        outcome_dfs.append(
            _count_outcomes_by_position(
                repartition_for_parallelism(registry.raw(table)), table, fields
            )
        )
    counts = (
        union_all(outcome_dfs)
        .groupBy("tabela", "position")
        .agg(
            *(
                F.count_if(F.col("fate") == outcome).alias(outcome)
                for outcome in CLEANSING_OUTCOMES
            )
        )
    )
    schema = "tabela string, position int, column_name string, kind string"
    return (
        create_small_dataframe(registry.spark, column_metadata, schema)
        .join(counts, ["tabela", "position"], "left")
        .drop("position")
        .fillna(0)
    )


def _count_outcomes_by_position(
    raw_df: DataFrame, table: Table, fields: list[Field]
) -> DataFrame:
    profiled_df = raw_df.select(
        *(
            F.length(clean_text(field.name)).alias(f"{field.name}_length")
            for field in fields
        ),
        *(cleaned(field) for field in fields if field.kind is not FieldKind.CODE),
    )
    return profiled_df.select(
        F.array(*map(_classify_cleansing_outcome, fields)).alias("fates")
    ).select(
        F.lit(table.name).alias("tabela"),
        F.posexplode_outer("fates").alias("position", "fate"),
    )


def _classify_cleansing_outcome(field: Field) -> Column:
    length = F.col(f"{field.name}_length")
    outcome = F.when(length.isNull(), "blank")
    if field.kind is FieldKind.CODE:
        outcome = outcome.when(length < field.width, "padded").when(
            length > field.width, "cut"
        )
    else:
        outcome = outcome.when(F.isnull(field.name), "rejected")
    return outcome.otherwise("intact")


def duplicate_key_report(registry: RawRegistry) -> DataFrame:
    """Report duplicate keys in each table's raw rows and the columns with conflicting values."""
    cleaned_dfs = {
        table: clean_rows(registry.raw(table), table)
        for table in MAIN_TABLES
        if table.unique
    }
    keys = union_all(
        df.selectExpr(f"'{table.name}' AS tabela", f"{table.key} AS row_key")
        for table, df in cleaned_dfs.items()
    )
    # Shuffle only the keys to find the few duplicates that need a full-row comparison.
    duplicate_keys = materialize(
        keys.dropna().groupBy("tabela", "row_key").count().filter("count > 1")
    )
    return union_all(
        _find_conflicting_columns(df, table, duplicate_keys)
        for table, df in cleaned_dfs.items()
    )


def _find_conflicting_columns(
    df: DataFrame, table: Table, duplicate_keys: DataFrame
) -> DataFrame:
    keys = duplicate_keys.filter(F.col("tabela") == table.name).select(
        F.col("row_key").alias(table.key)
    )
    variants = restrict_to(df, keys).groupBy(*table.columns).count()
    conflict_exprs = ", ".join(
        f"if(count({name}) NOT IN (0, count(*)) OR min({name}) < max({name}), '{name}', NULL)"
        for name in table.columns[1:]
    )
    return variants.groupBy(
        F.lit(table.name).alias("tabela"), F.col(table.key).alias("row_key")
    ).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
        F.expr(f"array_compact(array({conflict_exprs}))").alias("differing_columns"),
    )
