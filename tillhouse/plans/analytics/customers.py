"""Customer analytics: spend ranking and linked account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import isolate_skew_join
from tillhouse.operators.ordered import total, with_running_aggregates
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize

# Sentinel value stored for customers who do not provide a phone number.
PLACEHOLDER_PHONE = "0000000000"


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total spend and compute the cumulative share of revenue.

    Tied customers get the same rank and cumulative share, so only distinct amounts are sorted.
    """
    spend = Shop.open(spark, data_dir).table("customers", "total_paid")
    spend = materialize(spend.select("customerid", "total_paid"))
    running_totals = with_running_aggregates(
        spend.groupBy("total_paid").agg(F.count("*").alias("tied")),
        by=[],
        order=[-F.col("total_paid")],
        customers=total(F.col("tied")),
        revenue=total(F.col("tied") * F.col("total_paid").cast("decimal(19,0)")),
    )
    total_revenue = spend.agg(
        F.sum(F.col("total_paid").cast("decimal(19,0)")).cast("double")
    ).scalar()
    return spend.join(running_totals, "total_paid", "left").select(
        "customerid",
        "total_paid",
        (F.col("customers") - F.col("tied") + 1).alias("spend_rank"),
        F.try_divide(F.col("revenue").cast("double"), total_revenue).alias(
            "cumulative_share"
        ),
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared phone number or bank account, directly or transitively.

    These groups represent households and duplicate sign-ups. Each account is linked only to the
    lowest customer id with the same value, so a widely shared value adds just one edge per account.
    """
    customers = Shop.open(spark, data_dir).customers
    identifiers = (
        customers.unpivot("customerid", ["phone", "bank_account"], "kind", "value")
        .filter(F.col("value") != "")
        .filter((F.col("kind") != "phone") | (F.col("value") != PLACEHOLDER_PHONE))
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("customerid").alias("a"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = identifiers.join(
        isolate_skew_join(shared_identifiers), ["kind", "value"]
    ).selectExpr("a", "customerid AS b")
    components = materialize(
        connected_components(edges).toDF("customerid", "component")
    )
    component_stats = components.groupBy("component").agg(
        F.min("customerid").alias("group_id"), F.count("*").alias("group_size")
    )
    account_groups = components.join(isolate_skew_join(component_stats), "component")
    return customers.join(account_groups, "customerid", "left").selectExpr(
        "customerid",
        "coalesce(group_id, customerid) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
