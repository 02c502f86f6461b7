"""Bulk DELETE and UPDATE.

Each returns the new table and a change feed (`op`, `old`, `new`), which
`operators.changes.to_change_log` converts to a change log for jobs that maintain derived columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.fitting import TOO_LONG, cast_to_field_sql
from tillhouse.operators.constraints import find_duplicate_keys
from tillhouse.operators.graph import find_reachable_nodes
from tillhouse.operators.joins import (
    prefilter_by_keys,
    isolate_skew_join,
    union_by_name,
    with_match_flag,
)
from tillhouse.operators.ordered import previous_non_null, with_running_aggregates
from tillhouse.schema import ORDER_STATUSES, Field
from tillhouse.sources.scratch import materialize

UPDATED = "updated"
CONFLICT = "conflict"
MISMATCH = "mismatch"
SKIPPED = "skipped"

STATUS_TRANSITIONS = tuple(pairwise(ORDER_STATUSES))


class EditRejectedError(ValueError):
    """Raised when a bulk edit would violate a constraint."""


class MutationResult(NamedTuple):
    """The new table and its change feed."""

    table: DataFrame
    feed: DataFrame


class UpdateResult(NamedTuple):
    """The new table, its change feed, and the original rows skipped because of a key conflict."""

    table: DataFrame
    feed: DataFrame
    conflicts: DataFrame


class GuardedUpdateResult(NamedTuple):
    """The changed rows with their final values, and `request_id`, key and `outcome` per request."""

    changed: DataFrame
    outcomes: DataFrame


def delete_where(df: DataFrame, condition: Column) -> MutationResult:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    deleted = df.filter(condition).select(
        F.lit("DELETE").alias("op"), F.struct("*").alias("old")
    )
    null_image = F.lit(None).cast(deleted.schema["old"].dataType)
    return MutationResult(
        df.filter(~condition.eqNullSafe(True)), deleted.withColumn("new", null_image)
    )


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    key: Sequence[str],
) -> UpdateResult:
    """Update several columns at once, including key columns, where the condition is true.

    The condition and assignments are evaluated against the original table. A row is left unchanged
    if its new key conflicts with another row's original key or with another updated row's new key.
    """
    key = list(key)
    new_values = [
        assignments.get(c.name, F.col(c.name)).cast(c.dataType).alias(c.name)
        for c in df.schema
    ]
    candidates = materialize(
        df.filter(condition)
        .select(F.struct("*").alias("old"), F.struct(*new_values).alias("new"))
        .select("old", "new", *[f"new.{name}" for name in key])
    )
    key_changed = F.struct(*key) != F.struct(*[f"old.{name}" for name in key])
    new_keys = candidates.filter(key_changed).select(key)
    duplicate_keys = find_duplicate_keys(
        new_keys.union(prefilter_by_keys(df.select(key), new_keys, key)), key
    )
    candidates = materialize(
        with_match_flag(candidates, isolate_skew_join(duplicate_keys), "_clash")
    )

    has_conflict = key_changed & F.col("_clash")
    feed = candidates.filter(~has_conflict).select(
        F.lit("UPDATE").alias("op"), "old", "new"
    )
    unchanged = df.join(feed.select("old.*"), key, "left_anti")
    table = feed.select("new.*").unionByName(unchanged)
    return UpdateResult(table, feed, candidates.filter(has_conflict).select("old.*"))


def advance_order_status(
    orders: DataFrame, transitions: Sequence[tuple[str, str]] = STATUS_TRANSITIONS
) -> MutationResult:
    """Apply `(from, to)` status transitions sequentially, in one pass without a shuffle.

    The feed has one row per order and 1-based `step` that changed it.
    """

    def build_row_image(status: str) -> Column:
        return F.struct(*orders.columns).withField("order_status", F.lit(status))

    updated, changes = orders, []
    for step, (from_status, to_status) in enumerate(transitions, start=1):
        matches_status = F.col("order_status") == from_status
        status = F.when(matches_status, to_status).otherwise(F.col("order_status"))
        updated = updated.withColumns(
            {f"_moved_{step}": matches_status, "order_status": status}
        )
        change = F.struct(
            F.lit(step).alias("step"),
            F.lit("UPDATE").alias("op"),
            build_row_image(from_status).alias("old"),
            build_row_image(to_status).alias("new"),
        )
        changes.append(F.when(F.col(f"_moved_{step}"), change))
    feed = (
        updated.select(F.explode(F.array(*changes)).alias("change"))
        .dropna()
        .select("change.*")
    )
    return MutationResult(updated.select(orders.columns), feed)


def guarded_update(
    df: DataFrame, requests: DataFrame, key: str, field: Field
) -> GuardedUpdateResult:
    """Compare-and-set a text column, applying the requests in order.

    A request succeeds only if its expected value matches the current value when it is applied.
    Requests may be heavily skewed towards one account, so they are not replayed per key in a single
    task. Instead, each value that could become current is linked to the next request that expects
    it. The matching requests are those reachable from the stored value.

    Args:
        requests: distinct rows of `request_id`, the key, `expected` and `replacement`.
    """
    requests = requests.selectExpr(
        "request_id",
        key,
        "expected",
        f"{cast_to_field_sql('replacement', field)} AS fitted",
        f"{key} IS NULL OR expected IS NULL OR replacement IS NULL AS skipped",
    )
    attempted = requests.filter("NOT skipped")
    df = prefilter_by_keys(df, attempted, [key]).select(df.columns)
    matched_ids = _find_requests_matching_expected(
        df.groupBy(key).agg(F.min(field.name).alias("value")), attempted, key
    )

    outcome = (
        F.when(F.col("skipped"), SKIPPED)
        .when(~F.col("_right"), MISMATCH)
        .when(F.col("fitted").isNull(), TOO_LONG)
        .otherwise(UPDATED)
    )
    outcomes = with_match_flag(requests, matched_ids, "_right").withColumn(
        "outcome", outcome
    )
    final_values = (
        outcomes.filter(F.col("outcome") == UPDATED)
        .groupBy(key)
        .agg(F.max_by("fitted", "request_id").alias(field.name))
    )
    changed = df.drop(field.name).join(final_values, key).select(df.columns)
    return GuardedUpdateResult(changed, outcomes.select("request_id", key, "outcome"))


def _find_requests_matching_expected(
    stored_values: DataFrame, requests: DataFrame, key: str
) -> DataFrame:
    """Return the `request_id` of each request whose `expected` value matches when it is applied."""
    # A replacement that is too long leaves the expected value in place.
    resulting_values = requests.selectExpr(
        key, "coalesce(fitted, expected) AS value", "request_id"
    )
    expected_values = requests.selectExpr(
        key, "expected AS value", "request_id", "request_id AS quoting"
    )
    events = union_by_name([stored_values, resulting_values, expected_values])
    latest_first = [
        F.col("request_id").isNull(),
        F.bitwise_not("request_id"),
        "quoting",
    ]
    edges = materialize(
        with_running_aggregates(
            events,
            [key, "value"],
            latest_first,
            next=previous_non_null(F.col("quoting")),
        )
        .filter("quoting IS NULL AND next IS NOT NULL")
        .selectExpr("request_id AS node", "next")
    )
    start_nodes = edges.filter("node IS NULL").selectExpr("next AS node")
    return find_reachable_nodes(start_nodes, edges.dropna()).toDF("request_id")
