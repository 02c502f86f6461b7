"""Validate incoming rows and prepare the accepted ones for storage.

A batch has a unique `row_id` that defines row order, plus the table's writable columns as strings
or typed values; see `operators.inserts` for applying defaults. The batch is read several times, so
materialize it if it is expensive to compute. Validation results include every row of the batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import constraints, derive
from tillhouse.operators.claims import find_losing_claimants
from tillhouse.operators.constraints import (
    DUPLICATE,
    UNVERIFIED,
    reject_where,
    reject_matches,
    raw_column_name,
)
from tillhouse.operators.inserts import with_defaults
from tillhouse.operators.joins import (
    make_key_prefilter,
    isolate_skew_join,
    union_by_name,
    with_match_flag,
)
from tillhouse.operators.ordered import numbered
from tillhouse.schema import FEEDBACK, PRODUCTS, Table
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize

LOADED = "loaded"
ROLLED_BACK = "rolled_back"


class LoadRejectedError(ValueError):
    """Raised when an all-or-nothing batch contains an invalid row."""


def with_new_ids(
    df: DataFrame, id_col: str, stored_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Assign sequential ids per `table_name` in `row_id` order, starting after the table's max id.

    Args:
        stored_ids: maps each table name to a single-column DataFrame of its existing ids.
    """
    max_ids = [
        F.when(F.col("table_name") == t, _max_id(ids)) for t, ids in stored_ids.items()
    ]
    ranked = numbered(df, id_col, ["row_id"], by=["table_name"])
    return ranked.withColumn(id_col, F.coalesce(*max_ids) + F.col(id_col))


def validate_inserts(
    shop: Shop,
    table: Table,
    batch: DataFrame,
    on_error: Literal["quarantine", "fail"] = "quarantine",
) -> DataFrame:
    """Validate rows as if inserted one at a time, in order, and assign ids to the loaded ones.

    Adds `outcome` (`loaded` or the rejection reason) and `rule`.

    Raises:
        LoadRejectedError: `on_error` is `fail` and a row is invalid. A review without a purchase is
            rejected but does not fail the batch.
    """
    results = _validate_against_shop(shop, table, batch)
    if table.unique:
        # Rows with the same key get the same result against stored data, so the first valid one loads.
        valid = constraints.validate_rows(batch, table).filter("outcome IS NULL")
        first_per_key = valid.groupBy(*table.unique).agg(
            F.min("row_id").alias("row_id")
        )
        flagged = with_match_flag(results, first_per_key.select("row_id"), "_first")
        results = reject_where(
            flagged, ~F.col("_first"), DUPLICATE, "earlier_row"
        ).drop("_first")
    results = materialize(results.fillna({"outcome": LOADED}))

    if on_error == "fail":
        invalid = results.filter(~F.col("outcome").isin(LOADED, UNVERIFIED))
        if (
            first_error := invalid.select("row_id", "outcome", "rule")
            .orderBy("row_id")
            .first()
        ):
            raise LoadRejectedError(
                f"row {first_error.row_id} of {table.name}: {first_error.outcome} ({first_error.rule})"
            )

    if id_col := table.generated_id:
        is_loaded = F.col("outcome") == LOADED
        new_id = _max_id(shop.table(table.name).select(id_col)) + F.col(id_col)
        loaded = numbered(results.filter(is_loaded), id_col, ["row_id"]).withColumn(
            id_col, new_id
        )
        results = union_by_name([loaded, results.filter(~is_loaded)])
    return results


def validate_insert_statements(shop: Shop, table: Table, batch: DataFrame) -> DataFrame:
    """Validate each statement's rows atomically, in ascending `statement_id` order.

    In addition to the rules of `validate_inserts`, a row is invalid if its key is duplicated within
    its statement or appears in an earlier committed statement. Valid rows of a failed statement get
    the outcome `rolled_back`, and their keys remain available to later statements.

    Args:
        table: order lines or cart lines, whose keys are supplied rather than generated.
    """
    key = list(table.unique)
    statement_col = "statement_id"
    duplicate_keys = constraints.find_duplicate_keys(batch, [statement_col, *key])
    results = _validate_against_shop(shop, table, batch)
    results = materialize(
        reject_matches(results, duplicate_keys, DUPLICATE, "same_statement")
    )

    invalid_statements = isolate_skew_join(
        results.filter("outcome IS NOT NULL").select(statement_col).distinct()
    )
    candidate_keys = materialize(
        results.select(statement_col, *key).join(
            invalid_statements, statement_col, "left_anti"
        )
    )
    conflicting_statements = isolate_skew_join(
        find_losing_claimants(candidate_keys, statement_col, key)
    )
    committed_keys = candidate_keys.join(
        conflicting_statements, statement_col, "left_anti"
    )

    key_owner = F.col("_holder")
    joined = results.join(
        committed_keys.withColumnRenamed(statement_col, "_holder"), key, "left"
    )
    joined = reject_where(
        joined, key_owner < F.col(statement_col), DUPLICATE, "earlier_statement"
    )
    commit_outcome = F.when(key_owner == F.col(statement_col), LOADED).otherwise(
        ROLLED_BACK
    )
    return materialize(
        joined.withColumn("outcome", F.coalesce("outcome", commit_outcome)).drop(
            "_holder"
        )
    )


def get_loaded_rows(results: DataFrame, table: Table, *metadata_cols: str) -> DataFrame:
    """Return accepted rows with `metadata_cols`, then the table columns, including derived ones."""
    loaded = with_defaults(results.filter(F.col("outcome") == LOADED), table)
    if table is PRODUCTS:
        loaded = derive.with_sale_price(loaded).withColumn(
            "opening_stock", F.col("stock")
        )
    return loaded.select(*metadata_cols, *[field.name for field in table.fields])


def get_rejected_rows(
    results: DataFrame, table: Table, *metadata_cols: str
) -> DataFrame:
    """Return rejected rows with `metadata_cols`, the reason and raw values, excluding secrets."""
    raw_cols = [
        F.col(raw_column_name(f.name)).alias(f.name)
        for f in table.writable
        if not f.secret
    ]
    rejected = results.filter(F.col("outcome") != LOADED)
    return rejected.select("row_id", *metadata_cols, "outcome", "rule", *raw_cols)


def _max_id(ids: DataFrame) -> Column:
    return F.coalesce(ids.agg(F.max(ids.columns[0])).scalar(), F.lit(0))


def _validate_against_shop(shop: Shop, table: Table, batch: DataFrame) -> DataFrame:
    """Apply every rule that does not depend on the other rows of the batch."""
    results = constraints.validate_rows(batch, table)
    lookup_cols = {*table.unique, *[field.name for field in table.foreign_keys]}
    if not lookup_cols:
        return results
    prefilter = make_key_prefilter(results.select(*sorted(lookup_cols)))
    if table is FEEDBACK:
        results = constraints.validate_reviews(batch, shop)
    if table.unique:
        stored_keys = (
            prefilter(shop.table(table.name), table.unique)
            .select(*table.unique)
            .distinct()
        )
        results = reject_matches(results, stored_keys, DUPLICATE, "stored_row")
    parents = {
        f.parent: prefilter(shop.table(f.parent), [f.name]) for f in table.foreign_keys
    }
    return constraints.reject_orphans(results, table, shop.replacing(**parents))
