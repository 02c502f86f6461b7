"""Tests for jobs where a row's outcome depends transitively on other rows."""

from __future__ import annotations

import pytest

from tests import one_by_one
from tests.comparing import collect_sorted_rows
from tests.making import make_customer, make_password_request, read_tables, write_tables
from tillhouse import Store, jobs

parametrize_datasets = pytest.mark.parametrize("tables", ["odd", "sf0.01"])


@parametrize_datasets
def test_linked_accounts_match_sequential_reference(
    spark, side_by_side, folder_of, tables
):
    groups = side_by_side(
        lambda _, tables: collect_sorted_rows(
            jobs.linked_accounts(spark, folder_of(tables))
        )
    )
    assert groups == one_by_one.linked_accounts(
        read_tables(folder_of(tables))["customers"]
    )


def test_linked_accounts_handle_long_chain_and_widely_shared_phone(spark, tmp_path):
    chained_customers = [
        make_customer(n, phone=f"{n // 2}", bank_account=f"{(n + 1) // 2}")
        for n in range(300)
    ]
    shared_phone_customers = [make_customer(n, phone="shared") for n in range(300, 500)]
    groups_df = jobs.linked_accounts(
        spark,
        write_tables(tmp_path, customers=chained_customers + shared_phone_customers),
    )
    assert (
        collect_sorted_rows(groups_df, "group_id", "group_size")
        == [(0, 300)] * 300 + [(300, 200)] * 200
    )


@parametrize_datasets
def test_password_requests_match_sequential_reference(
    spark, side_by_side, folder_of, tables
):
    def run_case(folder, tables):
        expected_outcomes, expected_passwords = one_by_one.guarded_update(
            read_tables(folder_of(tables))
        )
        assert (
            collect_sorted_rows(jobs.guarded_update(spark, folder_of(tables), folder))
            == expected_outcomes
        )
        customers_df = Store(spark, folder).read("customers")
        assert (
            collect_sorted_rows(customers_df, "customerid", "password")
            == expected_passwords
        )

    side_by_side(run_case)


def test_rerun_of_long_password_cycle_is_idempotent(spark, tmp_path, as_if_large):
    # These passwords are dummy test values.
    passwords = ["token-a", "token-b", "token-c"]
    requests = [
        make_password_request(n, "user1", passwords[n % 3], passwords[(n + 1) % 3])
        for n in range(100)
    ]
    data_dir = write_tables(
        tmp_path / "data", customers=[make_customer(1)], passwords=requests
    )
    for _ in range(2):
        outcomes_df = jobs.guarded_update(spark, data_dir, tmp_path / "shop")
        assert collect_sorted_rows(outcomes_df, "outcome") == [("updated",)] * 100
    customers_df = Store(spark, tmp_path / "shop").read("customers")
    assert collect_sorted_rows(customers_df, "password") == [("token-b",)]


@parametrize_datasets
def test_validated_load_matches_sequential_reference(
    spark, side_by_side, folder_of, tables
):
    def run_case(folder, tables):
        expected_summaries, expected_keys = one_by_one.validated_load(
            read_tables(folder_of(tables))
        )
        assert (
            collect_sorted_rows(jobs.validated_load(spark, folder_of(tables), folder))
            == expected_summaries
        )
        store = Store(spark, folder)
        assert (
            collect_sorted_rows(store.read("orderlines"), "orderid", "productid")
            == expected_keys
        )
        failed_row_count = sum(
            row_count
            for _, row_count, _, committed in expected_summaries
            if not committed
        )
        assert store.read("orderlines_quarantine").count() == failed_row_count

    side_by_side(run_case)
