"""The ten standard reports, by default with the shop's usual arguments, and their publication."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import reports
from tillhouse.operators.joins import union_by_name
from tillhouse.parallel import map_concurrently
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import Replace, Store


def products_by_spec(
    spark: SparkSession,
    data_dir: str | Shop,
    category: str = "Laptop",
    max_price: int = 20_000_000,
    display_size: float = 15.6,
    memory: int = 8,
) -> DataFrame:
    """List a category's products within a budget that have a given screen size and memory."""
    shop = Shop.open(spark, data_dir)
    return reports.products_by_spec(shop, category, max_price, display_size, memory)


def category_sales_ranking(
    spark: SparkSession, data_dir: str | Shop, category: str = "Smartwatch"
) -> DataFrame:
    """Rank all products of a category by units sold, best first."""
    return reports.category_sales_ranking(Shop.open(spark, data_dir), category)


def product_reviews(
    spark: SparkSession, data_dir: str | Shop, product_name: str = "Tarnuvi Pleat X4 5G"
) -> DataFrame:
    """Show the reviews of a product, found by name, with author, stars and purchase date."""
    return reports.product_reviews(Shop.open(spark, data_dir), product_name)


def category_list(spark: SparkSession, data_dir: str | Shop) -> DataFrame:
    """List the name of every category."""
    return reports.category_list(Shop.open(spark, data_dir))


def cheapest_by_manufacturer(
    spark: SparkSession, data_dir: str | Shop, manufacturer: str = "Velmoq"
) -> DataFrame:
    """Find the products that tie for a maker's lowest sale price."""
    return reports.cheapest_by_manufacturer(Shop.open(spark, data_dir), manufacturer)


def category_by_price(
    spark: SparkSession, data_dir: str | Shop, category: str = "Laptop"
) -> DataFrame:
    """Rank all products of a category by sale price, cheapest first."""
    return reports.category_by_price(Shop.open(spark, data_dir), category)


def products_by_name_and_size(
    spark: SparkSession,
    data_dir: str | Shop,
    keyword: str = "uslab",
    min_size: float = 10,
) -> DataFrame:
    """Find the products of a series whose screen is larger than a given size."""
    return reports.products_by_name_and_size(
        Shop.open(spark, data_dir), keyword, min_size
    )


def category_sales_with_stock(
    spark: SparkSession,
    data_dir: str | Shop,
    category: str = "Accessory",
    ascending: bool = True,
) -> DataFrame:
    """Rank all products of a category by units sold, slowest first, with the stock that is left."""
    return reports.category_sales_with_stock(
        Shop.open(spark, data_dir), category, ascending
    )


def sold_out_products(
    spark: SparkSession, data_dir: str | Shop, include_oversold: bool = False
) -> DataFrame:
    """List the products whose stock is exactly zero."""
    return reports.sold_out_products(Shop.open(spark, data_dir), include_oversold)


def largest_order(
    spark: SparkSession,
    data_dir: str | Shop,
    start: date = date(2023, 5, 1),
    end: date = date(2023, 5, 31),
    scope: Literal["global", "window"] = "global",
) -> DataFrame:
    """Show the orders of a period that equal the largest order value of all time.

    With the scope `window` they need only equal the largest of the period.
    """
    return reports.largest_order(Shop.open(spark, data_dir), start, end, scope)


# Reports 1 to 10.
STANDARD_REPORTS = (
    products_by_spec,
    category_sales_ranking,
    product_reviews,
    category_list,
    cheapest_by_manufacturer,
    category_by_price,
    products_by_name_and_size,
    category_sales_with_stock,
    sold_out_products,
    largest_order,
)


def publish_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the ten standard reports on one snapshot and publish them together.

    Each becomes a table of `out_dir` named after it, ranked ones in rank order, in place of the
    earlier edition. Returns each report's number and how many rows were written.
    """

    def edition(report: Callable[[SparkSession, Shop], DataFrame]) -> Replace:
        rows = report(spark, shop)
        order = ["sort_position"] if "sort_position" in rows.columns else []
        return Replace(report.__name__, rows, sorted_by=order)

    store = Store.for_job(spark, out_dir, "publish_reports")
    with scratch_scope(spark):
        shop = Shop.open(spark, data_dir)
        shop = shop.replacing(products=materialize(shop.stocked_products))
        store.commit(*map_concurrently(spark, edition, STANDARD_REPORTS))
    return union_by_name(
        store.read(report.__name__).selectExpr(
            f"{number} AS report", "count(*) AS row_count"
        )
        for number, report in enumerate(STANDARD_REPORTS, start=1)
    )
