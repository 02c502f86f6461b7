"""Streaming jobs that maintain the shop's derived metrics using the same rules as the batch jobs."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.balances import (
    CartCountMaintainer,
    HourlySalesMaintainer,
    SpendMaintainer,
    StockMaintainer,
)
from tillhouse.incremental.orders import (
    FixedPriceTotalsMaintainer,
    LiveOrdersMaintainer,
)
from tillhouse.incremental.replay import ReplayMaintainer
from tillhouse.streaming.runner import StreamOptions, run_log_stream


def stream_stock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Maintain each product's units sold and stock from order line changes."""
    return run_log_stream(StockMaintainer, spark, data_dir, out_dir, **options)


def stream_order_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Maintain order totals and line counts using snapshot prices."""
    return run_log_stream(
        FixedPriceTotalsMaintainer, spark, data_dir, out_dir, **options
    )


def stream_cart_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Maintain the number of lines in each customer's cart."""
    return run_log_stream(CartCountMaintainer, spark, data_dir, out_dir, **options)


def stream_total_paid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Update each customer's spend as orders are delivered, using snapshot order totals."""
    return run_log_stream(SpendMaintainer, spark, data_dir, out_dir, **options).select(
        "customerid", "total_paid"
    )


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Maintain net units and net sales per category and hour, with no cutoff for late data."""
    return run_log_stream(HourlySalesMaintainer, spark, data_dir, out_dir, **options)


def stream_change_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Maintain the orders table, valuing each line change at the price in effect at the time.

    A late-arriving price change corrects the totals that were computed without it.
    """
    return run_log_stream(LiveOrdersMaintainer, spark, data_dir, out_dir, **options)


def stream_shop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Keep products, orders, lines, carts and customers up to date and mutually consistent.

    This is the streaming version of `replay_change_log` and can resume from that job's output.
    Returns each customer's spend and cart count.
    """
    return run_log_stream(ReplayMaintainer, spark, data_dir, out_dir, **options)
