"""Point-in-time lookups of a customer's delivered purchases from order change events.

Orders and lines arrive as events with a time `at`, a `seq` and a `sign`. A row's state at a given
time is the event with the highest `seq` and `sign` among those at or before that time.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.derive import is_delivered
from tillhouse.operators.joins import isolate_skew_join, union_by_name, with_match_flag
from tillhouse.operators.ordered import (
    running_min,
    previous_non_null,
    total,
    with_running_aggregates,
)
from tillhouse.sources.scratch import materialize, materialize_all

PURCHASE_KEY = ["customerid", "productid"]
LINE_KEY = ["orderid", "productid"]

_SNAPSHOT_SEQ = -(2**63)


def snapshot_to_signed_rows(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to signed rows that precede every change."""
    return snapshot.withColumns(
        {
            "at": F.lit(_SNAPSHOT_SEQ),
            "seq": F.lit(_SNAPSHOT_SEQ),
            "sign": F.lit(1).cast("bigint"),
        }
    )


def to_order_events(orders: DataFrame) -> DataFrame:
    """Convert signed orders to events, setting `customerid` only if the new state is delivered."""
    buyer = F.when((F.col("sign") > 0) & is_delivered(), F.col("customerid"))
    return orders.select(
        "orderid", "at", "seq", "sign", buyer.alias("customerid"), "order_date"
    )


def to_line_events(lines: DataFrame) -> DataFrame:
    """Convert signed order lines to events."""
    return lines.select(*LINE_KEY, "at", "seq", "sign")


def get_order_buyers(buyers: DataFrame) -> DataFrame:
    """Return one row per `orderid` with its `customerid`, or null if it has had several buyers."""
    unique_buyer = F.when(
        F.min("customerid") == F.max("customerid"), F.min("customerid")
    )
    return buyers.groupBy("orderid").agg(unique_buyer.alias("customerid"))


def filter_reviewed_lines(
    lines: DataFrame, order_buyers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Keep the line events of orders from `get_order_buyers` whose buyer reviewed the product.

    An order with several buyers keeps all its lines, since joining buyers to lines would fan out.
    """
    reviewed_pairs = isolate_skew_join(reviews.select(PURCHASE_KEY).distinct())
    flagged = with_match_flag(
        lines.join(order_buyers, "orderid"), reviewed_pairs, "reviewed"
    )
    return flagged.filter("reviewed OR customerid IS NULL").select(lines.columns)


def with_purchase_as_of(
    reviews: DataFrame, id_column: str, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add `purchased_date`: the earliest delivered order of the product as of the review's `at`.

    Joining each review to all of its author's orders of the product would be quadratic for a
    reseller and a best seller. Instead, purchases become validity intervals. Open-ended intervals
    reduce to a running minimum, and bounded ones to a minimum per block of reviews for the same
    customer and product.

    Args:
        orders: all events of the orders that `lines` belong to.
        lines: all events of at least the lines whose order was ever delivered to a customer who
            has reviewed their product.
    """
    intervals = _purchase_intervals(
        reviews.select(PURCHASE_KEY).distinct(), orders, lines
    )
    intervals = materialize(
        intervals.withColumn("spell", F.monotonically_increasing_id())
    )
    endpoints = intervals.selectExpr(
        *PURCHASE_KEY,
        "order_date",
        "IF(closes IS NULL, NULL, spell) AS spell",
        "explode(IF(closes IS NULL, array(opens), array(opens, closes))) AS at",
    )
    timeline = materialize(
        with_running_aggregates(
            union_by_name([reviews, endpoints]),
            PURCHASE_KEY,
            ["at", id_column],
            purchased_date=running_min(
                F.when(F.col("spell").isNull(), F.col("order_date"))
            ),
            reviews=total(F.col(id_column).isNotNull().cast("int")),
        )
    )
    review_events = timeline.dropna(subset=id_column)
    review_ranges = (
        timeline.dropna(subset="spell")
        .groupBy("spell", *PURCHASE_KEY, "order_date")
        .agg(F.min("reviews").alias("first"), F.max("reviews").alias("after"))
        .filter("first < after")
    )
    earliest_dates = _earliest_covering_date(
        review_events.selectExpr(id_column, *PURCHASE_KEY, "reviews - 1 AS place"),
        review_ranges,
    )
    return review_events.join(earliest_dates, id_column, "left").select(
        *reviews.columns, F.least("purchased_date", "earliest").alias("purchased_date")
    )


def _purchase_intervals(
    reviewed_pairs: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the intervals in which an order counted as a purchase, for at least `reviewed_pairs`.

    Each interval runs from `opens` to `closes`, which is null if the interval is open-ended.
    """
    # An event is valid until the earliest event with a higher (seq, sign) supersedes it.
    intervals = materialize(
        with_running_aggregates(
            union_by_name([orders, lines]),
            LINE_KEY,
            [F.bitwise_not("seq"), -F.col("sign")],
            closes=replace(running_min(F.col("at")), own_row=False),
        )
        .filter("sign > 0 AND (closes <= at) IS NOT TRUE")
        .selectExpr(*LINE_KEY, "customerid", "order_date", "at AS opens", "closes")
    )
    order_intervals = intervals.dropna(subset="customerid")
    line_intervals = intervals.dropna(subset="productid")
    sale = F.struct("customerid", "order_date", "closes").alias("sale")
    timeline = union_by_name(
        [
            _join_reviewed_products(
                order_intervals, line_intervals, reviewed_pairs
            ).select(*LINE_KEY, "opens", sale),
            line_intervals.select(*LINE_KEY, "opens", F.struct("closes").alias("line")),
        ]
    )
    # Intervals are disjoint per order and per line, so match each to the other side's latest only.
    as_of_lookups = {
        f"last_{name}": previous_non_null(F.col(name)) for name in ("sale", "line")
    }
    return (
        with_running_aggregates(
            timeline, LINE_KEY, ["opens", F.col("line").isNull()], **as_of_lookups
        )
        .withColumns(
            {name: F.coalesce(name, f"last_{name}") for name in ("sale", "line")}
        )
        .dropna(subset=["sale", "line"])
        .withColumn("closes", F.least("sale.closes", "line.closes"))
        .filter("(closes <= opens) IS NOT TRUE")
        .select("sale.customerid", "productid", "sale.order_date", "opens", "closes")
    )


def _join_reviewed_products(
    order_intervals: DataFrame, line_intervals: DataFrame, reviewed_pairs: DataFrame
) -> DataFrame:
    """Join each order interval to the order's products that its customer has reviewed.

    The join uses the order's lines or the customer's reviews, whichever are fewer, to limit fan-out
    from large orders and prolific reviewers. The few extra products that remain after
    `filter_reviewed_lines` are harmless, as they match either no line or no review.
    """
    reviewed_pairs, order_products = materialize_all(
        reviewed_pairs, line_intervals.select(LINE_KEY).distinct()
    )
    review_counts = reviewed_pairs.groupBy("customerid").agg(
        F.count("*").alias("reviewed")
    )
    with_counts = isolate_skew_join(
        order_intervals.drop("productid")
        .join(isolate_skew_join(review_counts), "customerid")
        .join(isolate_skew_join(order_products.groupBy("orderid").count()), "orderid")
    )
    via_lines = with_counts.filter("count <= reviewed").join(order_products, "orderid")
    via_reviews = with_counts.filter("count > reviewed").join(
        reviewed_pairs, "customerid"
    )
    return via_lines.unionByName(via_reviews)


def _earliest_covering_date(reviews: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each review's `earliest` date over the `[first, after)` ranges containing its `place`.

    Positions are grouped into power-of-two blocks, as in a segment tree. A range is covered by its
    outermost complete blocks at each level, and a review falls in one block per level, so both
    sides of the join grow only by a logarithmic factor.
    """

    def explode_levels(df: DataFrame, length_expr: str) -> DataFrame:
        return df.withColumn(
            "level", F.expr(f"explode(sequence(0, length(bin({length_expr})) - 1))")
        )

    blocks = (
        explode_levels(ranges, "after - first")
        .withColumn("low", F.expr("shiftright(first - 1, level) + 1"))
        .withColumn("high", F.expr("shiftright(after, level) - 1"))
        .filter("low <= high")
        .withColumn("block", F.explode(F.array("low", "high")))
        .groupBy(*PURCHASE_KEY, "level", "block")
        .agg(F.min("order_date").alias("earliest"))
    )
    max_lengths = ranges.groupBy(PURCHASE_KEY).agg(
        F.expr("max(after - first) AS longest")
    )
    return (
        explode_levels(
            reviews.join(isolate_skew_join(max_lengths), PURCHASE_KEY), "longest"
        )
        .withColumn("block", F.expr("shiftright(place, level)"))
        .join(blocks, [*PURCHASE_KEY, "level", "block"])
        .groupBy(reviews.columns[0])
        .agg(F.min("earliest").alias("earliest"))
    )
