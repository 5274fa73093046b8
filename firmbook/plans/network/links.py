"""Ownership and partnership graphs built from the partner table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import CNPJ_WIDTH, digits_or_null, extract_cnpj_root
from firmbook.functions.text import NUL
from firmbook.registry import Registry
from firmbook.tables import CORPORATE_PARTNER, INDIVIDUAL_PARTNER, ROOT

# Document numbers are masked and not unique, so identifying a person also requires the name.
PERSON_KEYS = ("cnpj_cpf_socio", "nome_socio")


def build_ownership_edges(registry: Registry) -> DataFrame:
    """Build an edge from owned root (node) to owner root (target) per corporate partner row."""
    owner_root = extract_cnpj_root(digits_or_null("cnpj_cpf_socio", CNPJ_WIDTH))
    return (
        registry.partners()
        .filter(F.col("identificador_socio") == CORPORATE_PARTNER)
        .select(F.col(ROOT).alias("node"), owner_root.alias("target"))
        .filter("node != target")
    )


def get_individual_partners(registry: Registry) -> DataFrame:
    """Return the individual partner rows with a non-null document number and name."""
    is_individual = F.col("identificador_socio") == INDIVIDUAL_PARTNER
    return registry.partners().filter(is_individual).dropna(subset=PERSON_KEYS)


def person_id(document: str = PERSON_KEYS[0], name: str = PERSON_KEYS[1]) -> Column:
    """Build a composite string key that sorts like the (document, name) pair.

    NUL is a safe delimiter because cleaned values never contain it.
    """
    return F.concat_ws(NUL, document, name)


def is_person_id(node_col: str) -> Column:
    return F.col(node_col).contains(NUL)


def split_person_id(person_col: str) -> tuple[Column, Column]:
    return F.substring_index(person_col, NUL, 1), F.substring_index(person_col, NUL, -1)


def get_partnerships(registry: Registry) -> DataFrame:
    """Return the distinct (person, cnpj_basico) pairs."""
    return (
        get_individual_partners(registry)
        .select(person_id().alias("person"), ROOT)
        .distinct()
    )
