"""Test the network analyses against hand-calculated results."""

from datetime import date

from firmbook.plans.network import queries
from tests.rows import (
    assert_rows,
    closed,
    cnpj,
    company,
    establishment,
    make_ownership_row,
    person,
    root,
)

DOCUMENT = "***1**"


def test_reports_contacts_shared_by_three_companies(run):
    phone = {"ddd_1": "11", "telefone_1": "5"}
    address = {"cep": "1", "numero": "S/N"}
    rows = [
        establishment(
            1, 1, **phone, **address, ddd_2="11", telefone_2="5", email="A@example.org"
        ),
        establishment(1, 2, **phone, cep="2", numero="7"),
        establishment(1, 3, cep="2", numero="7"),
        establishment(2, **address, ddd_2="11", telefone_2="5", email="a@example.org"),
        establishment(
            3, **phone, **address, email="a@EXAMPLE.org", situacao_cadastral=None
        ),
        establishment(4, telefone_1="5", cep="2", numero="7"),
    ]
    assert_rows(
        run(queries.shared_addresses_and_contacts, estabelecimentos=rows),
        [
            ("phone", "11-5", 3, 4, 3, root(1)),
            ("email", "a@example.org", 3, 3, 2, root(1)),
        ],
    )


def test_successor_matches_latest_closure_of_another_company(run):
    address = {"cep": "1", "numero": "7"}
    activity = {"cnae_fiscal": "1000001"}
    rows = [
        establishment(1, **address, **activity, **closed("20210101")),
        establishment(2, **address, **closed("20210101")),
        establishment(3, **address, **closed("20201231")),
        establishment(4, **address, **activity, data_inicio="20210630"),
        establishment(5, **address, data_inicio="20210701"),
        establishment(1, 2, **address, data_inicio="20210101"),
        establishment(6, cep="1", numero="07", data_inicio="20210102"),
        establishment(7, **address),
    ]
    partners = [person("ANA", 1), person("ANA", 4), person("ana", 2)]
    assert_rows(
        run(queries.successor_establishments, estabelecimentos=rows, socios=partners),
        [(cnpj(4), cnpj(1), 180, True, True), (cnpj(1, 2), cnpj(2), 0, False, False)],
    )


def test_portfolios_count_each_company_once(run):
    partners = [
        person("ANA", 2, data_entrada_sociedade=day) for day in ("20010101", "20050101")
    ]
    partners += [
        person("ANA", 1),
        person("Ana", 3),
        person(None, 1),
        make_ownership_row(9, 1),
    ]
    rows = [establishment(2, 1), establishment(2, 2), establishment(1, **closed(None))]
    companies = [company(2, capital_social="10"), company(3)]
    assert_rows(
        run(
            queries.partner_portfolios,
            socios=partners,
            estabelecimentos=rows,
            empresas=companies,
        ),
        [
            (
                DOCUMENT,
                "ANA",
                2,
                [root(1), root(2)],
                1,
                10,
                date(2001, 1, 1),
                date(2005, 1, 1),
            ),
            (DOCUMENT, "Ana", 1, [root(3)], 0, 0, None, None),
        ],
    )


def test_recurring_partner_pairs_require_two_shared_companies(run):
    portfolios = {
        "BIA": (1, 2, 3),
        "ANA": (2, 3, 3, 4, 5),
        "CAIO": (1, 1, 6),
        None: (1, 2),
    }
    partners = [
        person(name, number)
        for name, numbers in portfolios.items()
        for number in numbers
    ]
    assert_rows(
        run(queries.recurring_partner_pairs, socios=partners),
        [(DOCUMENT, "ANA", DOCUMENT, "BIA", 2, root(2), 0.4)],
    )


def test_economic_groups_connect_through_corporate_and_individual_partners(run):
    partners = [
        make_ownership_row(1, 5),
        person("ANA", 5),
        person("ANA", 4),
        make_ownership_row(4, 3),
        make_ownership_row(6, 6),
    ]
    partners += [person("Ana", 7), person(None, 7), person(None, 5)]
    assert_rows(
        run(
            queries.economic_groups, socios=partners, empresas=[company(8), company(3)]
        ),
        [
            *((root(number), root(1), 4) for number in (1, 3, 4, 5)),
            *((root(number), root(number), 1) for number in (6, 7, 8)),
        ],
    )


def test_nearest_unfit_company_breaks_ties_by_lowest_cnpj_root(run):
    unfit_rows = [
        establishment(*key, situacao_cadastral="04") for key in ((1, 1), (5, 1), (8, 2))
    ]
    partners = [
        make_ownership_row(1, 2),
        person("ANA", 2),
        person("ANA", 3),
        make_ownership_row(3, 4),
        make_ownership_row(5, 4),
        make_ownership_row(8, 9),
    ]
    expected = {1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (1, 5), 5: (0, 5)}
    assert_rows(
        run(
            queries.distance_to_unfit_companies,
            estabelecimentos=unfit_rows,
            socios=partners,
        ),
        [
            (root(number), distance, root(nearest))
            for number, (distance, nearest) in expected.items()
        ],
    )


# 1 owns the cycle {2, 3, 4}. That cycle and 6 both own 5. The cycle {7, 8} has no external owner.
LINKS = [
    (1, 2),
    (2, 3),
    (3, 4),
    (4, 2),
    (2, 4),
    (4, 5),
    (6, 5),
    (6, 5),
    (6, 6),
    (7, 8),
    (8, 7),
]
CYCLIC_OWNERSHIP_ROWS = [make_ownership_row(*link) for link in LINKS]


def test_ultimate_owners_are_resolved_through_cycles(run):
    expected = [(2, 1, 1), (3, 1, 2), (4, 1, 2), (5, 1, 3), (5, 6, 1)]
    assert_rows(
        run(queries.ultimate_owners, socios=CYCLIC_OWNERSHIP_ROWS),
        [(root(owned), root(owner), distance) for owned, owner, distance in expected],
    )


def test_ownership_cycles_exclude_external_owners_and_subsidiaries(run):
    assert_rows(
        run(queries.ownership_cycles, socios=CYCLIC_OWNERSHIP_ROWS),
        [
            *((root(number), root(2), 3, 4) for number in (2, 3, 4)),
            *((root(number), root(7), 2, 2) for number in (7, 8)),
        ],
    )


def test_ownership_influence_of_parent_with_two_subsidiaries(run):
    # Each iteration maps the parent's score h to 0.9 - h * 17 / 30, oscillating towards 27 / 47.
    parent_score = 27 / 47 + (1 / 3 - 27 / 47) * (17 / 30) ** 20
    assert_rows(
        run(
            queries.ownership_influence,
            socios=[
                make_ownership_row(1, 2),
                make_ownership_row(1, 3),
                make_ownership_row(1, 3),
                make_ownership_row(4, 4),
            ],
        ),
        [
            (root(1), parent_score, 2),
            *((root(number), (1 - parent_score) / 2, 0) for number in (2, 3)),
        ],
    )
