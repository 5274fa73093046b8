"""Time series of openings, closures, cohort survival and tax regime membership."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmbook.registry import Registry
from firmbook.tables import CLOSED, ROOT, TAX_REGIMES

SIMPLIFIED_REGIME_START_YEAR = 2007


def openings_closures_monthly(registry: Registry) -> DataFrame:
    """Return monthly openings, closures, running stock and rolling 12-month openings by state."""
    has_closure = (F.col("situacao_cadastral") == CLOSED) & F.expr(
        "data_situacao >= data_inicio"
    )
    months = F.array(
        _month_number("data_inicio"),
        F.when(has_closure, _month_number("data_situacao")),
    )
    monthly_counts = (
        registry.establishments(
            "situacao_cadastral", "data_situacao", "data_inicio", "uf"
        )
        .dropna(subset=["uf", "data_inicio"])
        .select("uf", F.posexplode(months).alias("closing", "month"))
        .dropna()
        .groupBy("uf", "month")
        .agg(
            F.sum(1 - F.col("closing")).alias("opened"),
            F.sum("closing").alias("closed"),
        )
    )

    # Window partitions stay small: each state now has at most one row per calendar month.
    state_window = Window.partitionBy("uf").orderBy("month")
    gap_months = F.zeroifnull(F.lead("month").over(state_window) - F.col("month") - 1)
    has_events = (F.col("offset") == 0).cast("int")
    gap_filled = (
        monthly_counts.withColumn("quiet_months", gap_months)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_months")))
        .withColumns(
            {
                "month": F.col("month") + F.col("offset"),
                "opened": F.col("opened") * has_events,
                "closed": F.col("closed") * has_events,
            }
        )
    )
    return gap_filled.select(
        "uf",
        F.expr("make_date(int(month DIV 12), month % 12 + 1, 1) AS month_start"),
        "opened",
        "closed",
        F.sum(F.col("opened") - F.col("closed")).over(state_window).alias("stock"),
        F.sum("opened").over(state_window.rowsBetween(-11, 0)).alias("opened_12m"),
    )


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def cohort_survival(registry: Registry, last_year: int, horizon: int = 10) -> DataFrame:
    """Compute survival rates after 1 to ``horizon`` years, by opening year and company size band.

    Closed establishments are excluded if their closing date is missing or precedes their opening.
    """
    is_closed = F.col("situacao_cadastral").eqNullSafe(CLOSED)
    lifespans = (
        registry.establishments(
            ROOT, "situacao_cadastral", "data_situacao", "data_inicio"
        )
        .filter(~is_closed | F.expr("data_situacao >= data_inicio"))
        .select(
            ROOT,
            F.year("data_inicio").alias("cohort_year"),
            F.when(is_closed, F.year("data_situacao")).alias("closing_year"),
        )
        .filter(F.col("cohort_year") < last_year)
        .groupBy(ROOT, "cohort_year", "closing_year")
        .count()
    )
    observed_years = F.least(last_year - F.col("cohort_year"), F.lit(horizon))
    survives = F.expr(
        "closing_year IS NULL OR closing_year > cohort_year + years_later"
    )
    return (
        registry.join_by_root(lifespans, registry.companies(ROOT, "porte"))
        .groupBy("cohort_year", "porte", "closing_year")
        .agg(F.sum("count").alias("count"))
        .withColumn("years_later", F.explode(F.sequence(F.lit(1), observed_years)))
        .groupBy("cohort_year", "porte", "years_later")
        .agg(
            F.sum("count").alias("cohort_size"),
            F.sum(F.col("count") * survives.cast("int")).alias("survivors"),
        )
        .withColumn("survival", F.col("survivors") / F.col("cohort_size"))
    )


def tax_regime_by_year(
    registry: Registry, last_year: int, first_year: int = SIMPLIFIED_REGIME_START_YEAR
) -> DataFrame:
    """Count yearly entries, exits and year-end members per tax regime and head office state."""
    spans = ", ".join(
        f"'{name}', data_opcao_{name}, data_exclusao_{name}" for name in TAX_REGIMES
    )
    memberships = (
        registry.tax_options()
        .join(registry.head_offices("uf"), ROOT, "left")
        .selectExpr(
            "uf", f"stack({len(TAX_REGIMES)}, {spans}) AS (regime, joined, departed)"
        )
        .filter("joined <= coalesce(departed, joined)")
        .withColumns({"joined": F.year("joined"), "departed": F.year("departed")})
        .groupBy("regime", "uf", "joined", "departed")
        .count()
    )
    conditions = {
        "entered": "joined = calendar_year",
        "exited": "departed <=> calendar_year",
        "members": "NOT departed <=> calendar_year",
    }
    return (
        memberships.withColumn(
            "calendar_year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
        )
        .filter("calendar_year BETWEEN joined AND coalesce(departed, calendar_year)")
        .groupBy("regime", "uf", "calendar_year")
        .agg(
            *(
                F.expr(f"sum(if({cond}, count, 0)) AS {name}")
                for name, cond in conditions.items()
            )
        )
    )
