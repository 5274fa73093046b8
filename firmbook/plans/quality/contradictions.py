"""Cross-column consistency checks on the loaded tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from firmbook.operators.frames import union_all
from firmbook.registry import Registry
from firmbook.tables import (
    CLOSED,
    CORPORATE_PARTNER,
    ESTABLISHMENTS,
    PARTNERS,
    TAX_OPTIONS,
    Table,
)

# SQL predicates per table. A row that matches a predicate violates that rule.
RULES = {
    ESTABLISHMENTS: {
        "status_before_opening": "data_situacao < data_inicio",
        "closed_without_date": f"situacao_cadastral = '{CLOSED}' AND data_situacao IS NULL",
        "abroad_without_country": "uf = 'EX' AND pais IS NULL",
    },
    PARTNERS: {
        "company_without_id": (
            f"identificador_socio = '{CORPORATE_PARTNER}' AND NOT length(cnpj_cpf_socio) <=> 14"
        ),
        "owns_itself": (
            f"identificador_socio = '{CORPORATE_PARTNER}' AND left(cnpj_cpf_socio, 8) = cnpj_basico"
        ),
    },
    TAX_OPTIONS: {
        "left_before_joining": (
            "data_exclusao_simples < data_opcao_simples OR data_exclusao_mei < data_opcao_mei"
        ),
        "member_after_exit": "opcao_simples = 'S' AND data_exclusao_simples > data_opcao_simples",
        "sole_trader_outside_regime": "opcao_mei = 'S' AND opcao_simples = 'N'",
    },
}


def contradiction_report(
    registry: Registry, rules: Mapping[Table, Mapping[str, str]] = RULES
) -> DataFrame:
    """Report each rule's violation count and minimum violating key, scanning each table once."""
    return union_all(
        _count_violations(registry, table, rules[table]) for table in rules
    )


def _count_violations(
    registry: Registry, table: Table, rules: Mapping[str, str]
) -> DataFrame:
    agg_exprs = ", ".join(
        f"'{name}', count(*), count_if({predicate}), min(if({predicate}, {table.key}, NULL))"
        for name, predicate in rules.items()
    )
    return registry.table(table).selectExpr(
        f"'{table.name}' AS tabela",
        f"stack({len(rules)}, {agg_exprs}) AS (rule, row_count, violations, first_key)",
    )
