"""Incremental updates must match a full recompute, given a complete change log and fixed prices."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.making import (
    make_change,
    make_order_line,
    make_order,
    make_product,
    write_tables,
)
from tillhouse import Shop
from tillhouse.operators import changes, derive, movements
from tillhouse.schema import CHANGES
from tillhouse.sources.readers import read_log

IDS = range(1, 5)
KEYS = st.tuples(st.sampled_from(IDS), st.sampled_from(IDS))
QUANTITIES = st.integers(1, 300)
EDITS = st.lists(st.tuples(st.none() | KEYS, st.none() | KEYS, QUANTITIES), min_size=30)


def apply_and_log_edits(order_lines: dict, edits: list[tuple]) -> list[dict]:
    """Apply the valid edits to `order_lines` in place and return the resulting change log."""
    change_log = []
    for seq, (old_key, new_key, quantity) in enumerate(edits):
        if (
            new_key in order_lines
            and new_key != old_key
            or not (new_key or old_key in order_lines)
        ):
            continue
        old_row = (
            make_order_line(*old_key, order_lines.pop(old_key))
            if old_key in order_lines
            else None
        )
        if new_key:
            order_lines[new_key] = quantity
        change_log.append(
            make_change(
                seq,
                "orderlines",
                old_row,
                new_key and make_order_line(*new_key, quantity),
            )
        )
    return change_log


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(KEYS, QUANTITIES, min_size=3), EDITS)
def test_incremental_updates_match_full_recompute(
    spark, tmp_path_factory, order_lines, edits
):
    input_dir = write_tables(
        tmp_path_factory.mktemp("shop"),
        products=[make_product(n, 1234 * n) for n in IDS],
        orders=[make_order(n) for n in IDS],
        orderlines=[
            make_order_line(*key, quantity) for key, quantity in order_lines.items()
        ],
        changes=apply_and_log_edits(order_lines, edits),
    )
    initial_shop = Shop.open(spark, input_dir)
    change_feed_df = changes.get_change_feed(
        read_log(spark, input_dir, CHANGES), "orderlines"
    )
    last_writes_df = changes.last_writes(change_feed_df, "orderlines")
    updated_shop = initial_shop.replacing(
        orderlines=changes.apply_last_writes(
            initial_shop.orderlines, last_writes_df, "orderlines"
        )
    )
    final_lines = collect_sorted_rows(
        updated_shop.orderlines, "orderid", "productid", "quantity"
    )
    assert final_lines == sorted(
        (*key, quantity) for key, quantity in order_lines.items()
    )

    signed_lines_df = derive.get_priced_lines(
        changes.to_signed_rows(change_feed_df), initial_shop.products
    )
    for table, key, deltas_df in (
        (
            "stocked_products",
            "productid",
            movements.compute_stock_deltas(signed_lines_df),
        ),
        ("totalled_orders", "orderid", movements.compute_order_deltas(signed_lines_df)),
    ):
        initial_df = getattr(initial_shop, table)
        rows = [
            *collect_sorted_rows(initial_df),
            *collect_sorted_rows(movements.apply_deltas(initial_df, deltas_df, [key])),
        ]
        assert list({row[0]: row for row in rows}.values()) == collect_sorted_rows(
            getattr(updated_shop, table)
        )
