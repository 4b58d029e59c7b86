import re
from collections import defaultdict
from itertools import pairwise

import pytest

from tallyhawk.ownership import chains, queries
from tests.helpers import (
    assert_same_rows,
    find_connected_components,
    partner_pseudonym,
    read_table,
    run_named_sql,
    values,
)
from tests.rows import (
    company,
    make_entry,
    make_company_partner,
    make_person_partner,
    make_payee,
)


@pytest.fixture
def register(inputs):
    def build_ownership_args(partners, max_depth=5):
        catalog = inputs(companies=[company("A")], company_partners=partners)
        return catalog.read("companies"), catalog.read("company_partners"), max_depth

    return build_ownership_args


def test_ownership_cycle_is_reported_but_not_traversed(register):
    partners = [
        make_company_partner("A", "B"),
        make_company_partner("B", "A"),
        make_person_partner("B", "P"),
    ]
    assert values(
        chains.ownership_paths(*register(partners)), "depth", "path_text", "is_final"
    ) == [
        (1, "A -> B Ltd", False),
        (2, "A -> B -> A Ltd", False),
        (2, "A -> B -> P", True),
    ]


@pytest.mark.parametrize(("depth", "owners"), [(5, []), (6, ["P"])])
def test_traversal_stops_at_max_depth(register, depth, owners):
    ownership_args = register(
        [
            *(make_company_partner(*edge) for edge in pairwise("ABCDEF")),
            make_person_partner("F", "P"),
        ],
        depth,
    )
    assert values(chains.ownership_paths(*ownership_args), "depth") == list(
        range(1, depth + 1)
    )
    assert (
        values(chains.find_ultimate_owners(*ownership_args), "partner_name") == owners
    )


def test_effective_share_sums_all_paths_to_same_owner(register):
    holdings = [
        make_company_partner("A", "B", 50.0),
        make_company_partner("A", "B", 50.0),
        make_company_partner("A", "C", 50.0),
    ]
    ownership_args = register(
        [
            *holdings,
            make_person_partner("B", "P", 80.0),
            make_person_partner("C", "P", 20.0),
        ]
    )
    assert values(
        chains.effective_ownership(*ownership_args),
        "effective_share",
        "walk_count",
        "min_depth",
    ) == [(0.5, 2, 2)]


def test_spend_by_owner_counts_entries_once_and_excludes_personal_ids(spark, inputs):
    branches = ["11111111000111", "11111111000222"]
    catalog = inputs(
        companies=map(company, branches),
        company_partners=[make_person_partner(branch, "P") for branch in branches],
        payees=[make_payee(1), make_payee(2, doc="111.111.110-00")],
        expense_entries=[make_entry(1), make_entry(2, payee_id=2)],
    )
    assert values(
        queries.spend_by_owner(spark, catalog.folder), "entry_count", "spend"
    ) == [(1, 100)]


def test_economic_groups_match_brute_force(spark, samples, awkward):
    for folder in (str(samples / "sf0.01"), awkward):
        company_ids = {row["company_id"] for row in read_table(folder, "companies")}
        edges = [(company_id, ("root", company_id[:8])) for company_id in company_ids]
        for row in read_table(folder, "company_partners"):
            node_by_type = {
                chains.PERSON: (row["partner_name"], row["partner_doc"]),
                chains.COMPANY: row["partner_doc"],
            }
            if row["partner_doc"] is not None and row["partner_type"] in node_by_type:
                edges.append((row["company_id"], node_by_type[row["partner_type"]]))
        groups = [group & company_ids for group in find_connected_components(edges)]
        expected = [
            (member, min(group), len(group)) for group in groups for member in group
        ]
        assert_same_rows(queries.economic_groups(spark, folder).collect(), expected)


def test_attributed_spend_matches_brute_force(spark, samples, awkward):
    for folder in (str(samples / "sf0.01"), awkward):
        doc_by_payee = {
            row["payee_id"]: re.sub("[^0-9]", "", row["vendor_doc"] or "")
            for row in read_table(folder, "payees")
        }
        entries = read_table(folder, "expense_entries")
        payments = [
            (doc_by_payee.get(row["payee_id"], ""), float(row["net_amount"]))
            for row in entries
        ]
        shares_by_owner = defaultdict(lambda: defaultdict(float))
        for row in run_named_sql(folder, "effective_ownership"):
            shares_by_owner[partner_pseudonym(row)][row["company_id"]] += row[
                "effective_share"
            ]
        expected = []
        for pseudonym, holdings in shares_by_owner.items():
            qualifying_holdings = sorted(
                (share, company_id)
                for company_id, share in holdings.items()
                if round(share, 9) >= 0.25
            )
            share_by_root = {
                company_id[:8]: share for share, company_id in qualifying_holdings
            }
            attributed_amounts = [
                net * share_by_root[doc[:8]]
                for doc, net in payments
                if len(doc) == 14 and doc[:8] in share_by_root
            ]
            if len(qualifying_holdings) >= 2 and attributed_amounts:
                expected.append(
                    (
                        pseudonym,
                        len(qualifying_holdings),
                        len(attributed_amounts),
                        sum(attributed_amounts),
                    )
                )
        assert expected
        assert_same_rows(
            queries.attributed_owner_spend(spark, folder).collect(), expected
        )
