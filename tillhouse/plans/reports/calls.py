"""Run the lookups in the call log, evaluating each distinct argument only once."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import lookups
from tillhouse.operators.derive import with_totals
from tillhouse.operators.joins import union_by_name
from tillhouse.parallel import map_concurrently
from tillhouse.schema import CALLS
from tillhouse.shop import Shop
from tillhouse.sources.readers import read_log
from tillhouse.sources.scratch import materialize

# Maps each SQL function to its call expression for a logged argument and the column to sum.
_CALLS_AND_AMOUNTS = {
    "search": ("search(asked.arg_text)", "product_price"),
    "purchase_history": ("purchase_history(asked.arg_text)", "order_price"),
    "detail_order": ("detail_order(asked.arg_orderid)", "subtotal_price"),
    "bestseller": ("bestseller(asked.arg_text)", "total_sale"),
}

# The functions are session-scoped, so another shop must not re-register them until calls resolve.
_REGISTRATION_LOCK = Lock()


def _read_distinct_arguments(
    spark: SparkSession, data_dir: str, function_name: str, output_column: str
) -> DataFrame:
    argument = F.col("arg_orderid" if function_name == "detail_order" else "arg_text")
    calls = read_log(spark, data_dir, CALLS).filter(
        F.col("function_name") == function_name
    )
    return (
        calls.filter(argument.isNotNull())
        .select(argument.alias(output_column))
        .distinct()
    )


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products whose name matches each logged search keyword."""
    keywords = materialize(
        _read_distinct_arguments(spark, data_dir, "search", "keyword")
    )
    return lookups.search_products(Shop.open(spark, data_dir), keywords)


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders of each requested username, newest first."""
    usernames = _read_distinct_arguments(
        spark, data_dir, "purchase_history", "username"
    )
    return lookups.purchase_history(Shop.open(spark, data_dir), usernames)


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines of each requested order, with prices and subtotals."""
    order_ids = _read_distinct_arguments(spark, data_dir, "detail_order", "orderid")
    return lookups.order_detail(Shop.open(spark, data_dir), order_ids)


def best_sellers(
    spark: SparkSession, data_dir: str, top_n: int | None = None
) -> DataFrame:
    """Rank the products of each requested category by units sold."""
    category_names = _read_distinct_arguments(
        spark, data_dir, "bestseller", "category_name"
    )
    return lookups.best_sellers(Shop.open(spark, data_dir), category_names, top_n)


def sql_table_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four lookups as SQL table functions and use them to run the logged calls.

    Returns, for each function and argument, the call count, the number of rows one call
    returns, and the sum of their prices, order totals, subtotals or units sold.
    """
    is_order_lookup = F.col("function_name") == "detail_order"
    call_counts = materialize(
        read_log(spark, data_dir, CALLS)
        .filter(F.col("function_name").isin(*_CALLS_AND_AMOUNTS))
        .groupBy(
            "function_name",
            F.when(~is_order_lookup, F.col("arg_text")).alias("arg_text"),
            F.when(is_order_lookup, F.col("arg_orderid")).alias("arg_orderid"),
        )
        .agg(F.count_distinct("call_id").alias("calls"))
        .withColumn(
            "argument", F.coalesce("arg_text", F.col("arg_orderid").cast("string"))
        )
        .filter("argument IS NOT NULL")
    )

    def summarize_results(function_name: str) -> DataFrame:
        call_expr, amount_column = _CALLS_AND_AMOUNTS[function_name]
        # Materialize each function's arguments separately so the optimizer sees their small size.
        arguments = materialize(
            call_counts.filter(F.col("function_name") == function_name)
        )
        return spark.sql(
            f"""
            SELECT function_name, argument, count(*) AS result_rows, sum({amount_column}) AS result_total
            FROM {{arguments}} AS asked, LATERAL {call_expr}
            GROUP BY function_name, argument
            """,
            arguments=arguments,
        )

    with _REGISTRATION_LOCK:
        lookups.register_sql_functions(spark, Shop.open(spark, data_dir))
        results = union_by_name(
            map_concurrently(spark, summarize_results, _CALLS_AND_AMOUNTS)
        )
    join_key = ["function_name", "argument"]
    return with_totals(call_counts.select(*join_key, "calls"), results, join_key)
