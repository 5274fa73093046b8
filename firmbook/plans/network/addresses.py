"""Detection of companies that share an address or contact, concurrently or in succession."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmbook.functions.codes import extract_cnpj_root
from firmbook.functions.structs import build_struct
from firmbook.functions.text import match_or_null
from firmbook.operators.frames import top_n_per_group, union_all
from firmbook.operators.joins import salted_join
from firmbook.operators.overlap import count_shared_members
from firmbook.plans.network.links import PERSON_KEYS, person_id
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.tables import ACTIVE, CLOSED, ROOT

CONTACT_COLUMNS = (
    "numero",
    "cep",
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "email",
)


def address_key() -> Column:
    """Return postcode and street number joined by '-', or null unless the number is all digits."""
    return _concat_with_hyphen("cep", match_or_null("numero", "[0-9]+"))


def _concat_with_hyphen(first: Column | str, second: Column | str) -> Column:
    return F.concat(first, F.lit("-"), second)


def contact_points() -> Column:
    """Return an establishment's ordered, distinct (kind, contact) pairs; contact may be null."""
    first_phone = _concat_with_hyphen("ddd_1", "telefone_1")
    contacts = [
        ("address", address_key()),
        ("phone", first_phone),
        ("phone", F.nullif(_concat_with_hyphen("ddd_2", "telefone_2"), first_phone)),
        ("email", F.lower("email")),
    ]
    return F.array(
        *(build_struct(kind=F.lit(kind), contact=contact) for kind, contact in contacts)
    )


def shared_addresses_and_contacts(
    registry: Registry, min_companies: int = 3
) -> DataFrame:
    """Find addresses, phone numbers and emails shared by at least ``min_companies`` companies."""
    return (
        registry.establishments(ROOT, "situacao_cadastral", *CONTACT_COLUMNS)
        .select(ROOT, "situacao_cadastral", F.inline(contact_points()))
        .dropna(subset="contact")
        .groupBy("kind", "contact", ROOT)
        .agg(
            F.count("*").alias("establishments"),
            F.count_if(F.col("situacao_cadastral") == ACTIVE).alias("active"),
        )
        .groupBy("kind", "contact")
        .agg(
            F.count("*").alias("companies"),
            F.sum("establishments").alias("establishments"),
            F.sum("active").alias("active"),
            F.min(ROOT).alias("first_root"),
        )
        .filter(F.col("companies") >= min_companies)
    )


def successor_establishments(registry: Registry, max_gap_days: int = 180) -> DataFrame:
    """Match openings to the latest recent closure by another company at the same address."""
    columns = (
        "cnpj",
        "situacao_cadastral",
        "data_situacao",
        "data_inicio",
        "cnae_fiscal",
    )
    establishments = materialize(
        registry.establishments(*columns, "numero", "cep")
        .select(*columns, address_key().alias("address"))
        .dropna(subset="address")
    )
    is_other_company = extract_cnpj_root("latest.cnpj") != extract_cnpj_root("cnpj")
    predecessor = F.when(is_other_company, F.col("latest")).otherwise(
        F.col("latest_of_another")
    )
    successions = materialize(
        salted_join(
            establishments,
            _find_latest_prior_closures(establishments),
            on=["address", "data_inicio"],
        )
        .withColumn("predecessor", predecessor)
        .select(
            "cnpj",
            F.col("predecessor.cnpj").alias("predecessor_cnpj"),
            F.date_diff("data_inicio", "predecessor.day").alias("gap_days"),
            F.expr(
                "coalesce(cnae_fiscal = predecessor.cnae_fiscal, false) AS same_activity"
            ),
            extract_cnpj_root("cnpj").alias("node"),
            extract_cnpj_root("predecessor.cnpj").alias("target"),
        )
        .filter(F.col("gap_days") <= max_gap_days)
    )

    root_cols = ["node", "target"]
    company_roots = successions.select(F.explode(F.array(*root_cols)).alias(ROOT))
    partners = registry.partners(among=company_roots).dropna(subset=PERSON_KEYS)
    memberships = materialize(
        partners.select(ROOT, person_id()).toDF("node", "member").distinct()
    )
    shared_partner_counts = count_shared_members(
        successions.select(*root_cols).distinct(), memberships
    )
    flags = shared_partner_counts.select(
        *root_cols, F.lit(True).alias("shared_partner")
    )
    flagged = salted_join(successions, flags, on=root_cols, how="left")
    return flagged.fillna({"shared_partner": False}).drop(*root_cols)


def _find_latest_prior_closures(establishments: DataFrame) -> DataFrame:
    """Find the ``latest`` closure on or before each opening date per address, and the latest by a
    different company (``latest_of_another``). A new establishment's predecessor is one of the two.

    Each address keeps at most two closures and one opening per day, so the window partition size
    is bounded by the date range, however many establishments share the address.
    """
    company_closures = (
        establishments.filter(
            (F.col("situacao_cadastral") == CLOSED) & F.isnotnull("data_situacao")
        )
        .withColumnRenamed("data_situacao", "day")
        .groupBy("address", "day", extract_cnpj_root("cnpj"))
        .agg(F.min(F.struct("cnpj", "day", "cnae_fiscal")).alias("closure"))
        .select("address", "day", "closure")
    )
    closures = top_n_per_group(
        company_closures, ["address", "day"], ["closure.cnpj"], 2
    )
    openings = (
        establishments.selectExpr("address", "data_inicio AS day").dropna().distinct()
    )

    address_window = Window.partitionBy("address").orderBy(
        "day", F.desc_nulls_last("place")
    )
    previous_closure = F.lag("latest").over(address_window)
    company_changed = extract_cnpj_root(previous_closure["cnpj"]) != extract_cnpj_root(
        "latest.cnpj"
    )
    return (
        union_all([closures, openings])
        .withColumn("latest", F.last("closure", ignorenulls=True).over(address_window))
        .withColumn("displaced", F.when(company_changed, previous_closure))
        .withColumn(
            "latest_of_another",
            F.last("displaced", ignorenulls=True).over(address_window),
        )
        .filter("closure IS NULL AND latest IS NOT NULL")
        .selectExpr("address", "day AS data_inicio", "latest", "latest_of_another")
    )
