"""Test the market reports against hand-calculated results."""

from datetime import date

from firmbook.plans.market import queries
from tests.rows import (
    assert_rows,
    closed,
    cnpj,
    code,
    company,
    establishment,
    make_ownership_row,
    person,
    root,
)


def test_openings_and_closures_include_months_without_events(run):
    rows = [
        establishment(1, uf="SP", data_inicio="20200131", **closed("20210101")),
        establishment(2, uf="SP", data_inicio="20200201", **closed("20200131")),
        establishment(3, uf="sp", data_inicio="20200505", **closed("20200505")),
        establishment(4, data_inicio="20200101"),
        establishment(5, uf="SP"),
    ]
    assert_rows(
        run(queries.openings_closures_monthly, estabelecimentos=rows),
        [
            ("SP", date(2020, 1, 1), 1, 0, 1, 1),
            ("SP", date(2020, 2, 1), 1, 0, 2, 2),
            *(("SP", date(2020, month, 1), 0, 0, 2, 2) for month in range(3, 13)),
            ("SP", date(2021, 1, 1), 0, 1, 1, 1),
            ("sp", date(2020, 5, 1), 1, 1, 0, 1),
        ],
    )


def test_survival_by_cohort_and_size_band(run):
    opened = {"data_inicio": "20220601"}
    rows = [
        establishment(1, 1, **opened, **closed("20231231")),
        establishment(1, 2, **opened, **closed("20240101")),
        establishment(1, 3, **opened, situacao_cadastral=None),
        establishment(1, 4, **opened),
        establishment(1, 5, **opened, **closed(None)),
        establishment(1, 6, **opened, **closed("20220531")),
        establishment(2, data_inicio="20230101"),
        establishment(3, data_inicio="20240101"),
    ]
    assert_rows(
        run(
            queries.cohort_survival,
            estabelecimentos=rows,
            empresas=[company(1, porte="1")],
        ),
        [
            (2022, "01", 1, 4, 3, 0.75),
            (2022, "01", 2, 4, 2, 0.5),
            (2023, None, 1, 1, 1, 1.0),
        ],
    )


def test_tax_regimes_by_year(run):
    tax_options = [
        company(1, data_opcao_simples="20060101", data_exclusao_simples="20081231"),
        company(2, opcao_mei="N", data_opcao_mei="20231231"),
        company(3, data_opcao_mei="20240301", data_exclusao_mei="20240301"),
        company(4, data_opcao_simples="20200101", data_exclusao_simples="20190101"),
    ]
    establishments = [
        establishment(1, uf="RJ"),
        establishment(1, 2, uf="AC", matriz_filial="1"),
    ]
    establishments.append(establishment(2, 2, uf="SP"))
    assert_rows(
        run(
            queries.tax_regime_by_year,
            simples=tax_options,
            estabelecimentos=establishments,
        ),
        [
            ("simples", "RJ", 2007, 0, 0, 1),
            ("simples", "RJ", 2008, 0, 1, 0),
            ("mei", None, 2023, 1, 0, 1),
            ("mei", None, 2024, 1, 1, 1),
        ],
    )


def test_rollup_counts_company_capital_once_per_market(run):
    location = {"uf": "SP", "municipio": "0001"}
    rows = [
        establishment(1, 1, **location, cnae_fiscal="1000001"),
        establishment(1, 2, **location, cnae_fiscal="1000002"),
        establishment(1, 3, **location),
        establishment(2),
        establishment(3, **location, **closed("20200101")),
    ]
    companies = [company(1, capital_social="10"), company(3, capital_social="500")]
    assert_rows(
        run(queries.market_size_rollup, estabelecimentos=rows, empresas=companies),
        [
            (3, "SP", "0001", "10", 2, 1, 10),
            (3, "SP", "0001", None, 1, 1, 10),
            (2, "SP", "0001", None, 3, 1, 10),
            (1, "SP", None, None, 3, 1, 10),
            *((depth, None, None, None, 1, 1, 0) for depth in (1, 2, 3)),
            (0, None, None, None, 4, 2, 10),
        ],
    )


def test_company_counts_are_distinct_per_grouping_set(run):
    rows = [
        establishment(
            1, 1, uf="SP", cnae_fiscal="1000001", cnae_fiscal_secundaria="2000001,bad"
        ),
        establishment(1, 2, uf="RJ", cnae_fiscal="1000002"),
        establishment(2, uf="SP", cnae_fiscal_secundaria=" 1000001"),
        establishment(3, uf="SP"),
        establishment(4, cnae_fiscal="1000001"),
    ]
    assert_rows(
        run(queries.approx_company_counts, estabelecimentos=rows),
        [
            ("state_division", "SP", "10", 2),
            ("state_division", "SP", "20", 1),
            ("state_division", "RJ", "10", 1),
            *(("state", "SP", None, 2), ("state", "RJ", None, 1)),
            *(("division", None, "10", 2), ("division", None, "20", 1)),
            ("all", None, None, 2),
        ],
    )


def test_capital_quantiles(run):
    rows = [
        company(number, porte="01", capital_social=str(number))
        for number in range(1, 22)
    ]
    rows += [company(50, capital_social="0"), company(51)]
    assert_rows(
        run(queries.approx_capital_quantiles, empresas=rows),
        [(None, "01", 21, 6, 11, 16, 19, 21), (None, None, 1, 0, 0, 0, 0, 0)],
    )


def test_specialisation_breaks_ties_by_division(run):
    counts = {
        ("1", 10): 3,
        ("1", 20): 6,
        ("1", 30): 3,
        ("1", 40): 3,
        ("1", 50): 2,
        ("2", 10): 3,
    }
    markets = [market for market, count in counts.items() for _ in range(count)]
    rows = [
        establishment(number, municipio=city, cnae_fiscal=f"{division}00001")
        for number, (city, division) in enumerate(markets)
    ]
    rows += [establishment(90, municipio="1"), establishment(91, cnae_fiscal="1000001")]
    cities = [code("municipios", "1", "UM")]
    assert_rows(
        run(
            queries.city_activity_specialisation, estabelecimentos=rows, dominios=cities
        ),
        [
            ("0001", 1, "UM", "20", 6, 20 / 17),
            ("0001", 2, "UM", "30", 3, 20 / 17),
            ("0001", 3, "UM", "40", 3, 20 / 17),
            ("0002", 1, None, "10", 3, 20 / 6),
        ],
    )


def test_largest_company_shares_are_relative_to_total_city_capital(run):
    companies = [company(number, capital_social="1") for number in range(1, 12)]
    companies.append(company(20, capital_social="9", razao_social="BIG"))
    companies.append(company(21, capital_social="0"))
    rows = [
        establishment(number, municipio="1") for number in (*range(1, 12), 20, 21, 22)
    ]
    rows += [establishment(20, 2, municipio="1"), establishment(20, 3)]
    rows.append(establishment(20, 4, municipio="2", **closed(None)))
    assert_rows(
        run(
            queries.largest_companies_per_city,
            empresas=companies,
            estabelecimentos=rows,
        ),
        [
            ("0001", 1, root(20), "BIG", 9, 2, 0.45),
            *(
                ("0001", number + 1, root(number), None, 1, 1, 0.05)
                for number in range(1, 10)
            ),
        ],
    )


def test_branch_footprints(run):
    rows = [
        establishment(
            1, 1, uf="SP", municipio="9", data_inicio="20200101", **closed(None)
        ),
        establishment(
            1, 2, uf="RJ", municipio="5", data_inicio="20200131", matriz_filial="1"
        ),
        establishment(1, 3, uf="SP", data_inicio="20200111"),
        establishment(1, 4),
        *(establishment(2, order, data_inicio="20210101") for order in (2, 3)),
        *(
            establishment(3, 1, data_inicio="20210101"),
            establishment(3, 2),
            establishment(4),
        ),
    ]
    opening_date = date(2021, 1, 1)
    assert_rows(
        run(queries.company_branch_footprint, estabelecimentos=rows),
        [
            (root(1), 4, 3, cnpj(1), ["RJ", "SP"], 2, "0005")
            + (date(2020, 1, 1), date(2020, 1, 31), 20),
            (root(2), 2, 2, None, [], 0, None, opening_date, opening_date, 0),
            (root(3), 2, 2, cnpj(3), [], 0, None, opening_date, opening_date, None),
        ],
    )


def test_partner_ages_and_median_tenure(run):
    ages_and_entry_dates = [
        ("1", "20241231"),
        ("3", "20241228"),
        ("4", "20250101"),
        ("7", None),
    ]
    ages_and_entry_dates += [("9", None), ("9", None), ("0", None), (None, None)]
    partners = [
        person("A", 1, faixa_etaria=age_band, data_entrada_sociedade=entry_date)
        for age_band, entry_date in ages_and_entry_dates
    ]
    partners += [make_ownership_row(9, 1), person("B", 2), person("C", 3)]
    head_offices = [
        establishment(1, cnae_fiscal="1000001"),
        establishment(2, cnae_fiscal="2000001"),
    ]
    head_offices += [
        establishment(3),
        establishment(3, 2, cnae_fiscal="3000001", matriz_filial="1"),
    ]
    assert_rows(
        run(
            queries.partner_age_profile, socios=partners, estabelecimentos=head_offices
        ),
        [("10", 8, 2, 1, 1, 2, 2, 1.5), ("20", 1, 0, 0, 0, 0, 1, None)],
    )


def test_activity_cooccurrence(run):
    a, b, c = "1000001", "2000001", "3000001"
    activities = [(b, f"{a},{a},{c}")] * 4 + [
        (None, f"{b}, {a}"),
        (a, None),
        (c, c),
        (None, "bad"),
    ]
    rows = [
        establishment(number, cnae_fiscal=primary, cnae_fiscal_secundaria=secondary)
        for number, (primary, secondary) in enumerate(activities)
    ]
    actual = run(queries.activity_cooccurrence, estabelecimentos=rows)
    assert_rows(actual, [(a, b, 5, 6, 5, 5 / 6, 1.0, 7 / 6)])


def test_common_ownership_increases_market_concentration(run):
    market = {"municipio": "1", "cnae_fiscal": "1000001"}
    rows = [
        establishment(*key, **market)
        for key in ((5, 1), (6, 1), (3, 1), (3, 2), (7, 1))
    ]
    rows += [
        establishment(7, 2, **market, **closed(None)),
        establishment(8, municipio="1"),
    ]
    partners = [make_ownership_row(4, 5), person("A", 4), person("A", 6)]
    assert_rows(
        run(queries.group_market_concentration, estabelecimentos=rows, socios=partners),
        [("0001", "1000001", 5, 4, 3, 7 / 25, 9 / 25, root(3), 0.4)],
    )


def test_prospect_list_excludes_shared_contacts(run):
    shared_contact = {"ddd_1": "11", "telefone_1": "999", "email": "Books@example.org"}
    rows = [
        establishment(
            1, 1, matriz_filial="2", ddd_1="21", telefone_1="1", email="Own@example.org"
        ),
        establishment(
            1,
            2,
            matriz_filial="1",
            **shared_contact,
            ddd_2="11",
            telefone_2="2",
            uf="SP",
        ),
        establishment(2, **shared_contact),
        establishment(3, **shared_contact, **closed(None), ddd_2="11", telefone_2="3"),
        establishment(4, email="four@example.org", telefone_1="4", municipio="1"),
        establishment(5, email="no.company@example.org"),
    ]
    entry_date = {"data_entrada_sociedade": "20100101"}
    partners = [
        person("ANA", 1),
        person("ZE", 1, **entry_date),
        person("BIA", 1, **entry_date),
    ]
    actual = run(
        queries.prospect_list_export,
        estabelecimentos=rows,
        empresas=[company(1, razao_social="UM", porte="3"), *map(company, (2, 3, 4))],
        socios=[
            *partners,
            person(None, 4),
            make_ownership_row(9, 4) | {"nome_socio": "HOLDING"},
        ],
        dominios=[code("municipios", "1", "VILA")],
    )
    assert_rows(
        actual,
        [
            (
                root(1),
                "UM",
                "03",
                cnpj(1, 2),
                "SP",
                *[None] * 4,
                "11-2",
                "own@example.org",
                "BIA",
            ),
            (root(4), None, None, cnpj(4), None, "0001", "VILA")
            + (None, None, None, "four@example.org", None),
        ],
    )
