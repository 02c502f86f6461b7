"""Track which log rows a store has already processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schema import Log
from tillhouse.sources.store import Store

# Metadata key that identifies a bulk edit's output and distinguishes it from other change logs.
EDIT_ID = "edit_id"


class IdConflictError(ValueError):
    """Rows from different sources share ids and would be mistaken for duplicates."""


def read_edit_id(spark: SparkSession, data_dir: str) -> str | None:
    """Return the id of the bulk edit that wrote `data_dir`, or None if no bulk edit did."""
    return Store(spark, data_dir).notes.get(EDIT_ID)


def claim_ids(
    store: Store, df: DataFrame, log: Log, ledger_table: str, edit: str | None
) -> dict:
    """Check for id conflicts with other sources and return the metadata to commit with the rows.

    Args:
        edit: the id of the bulk edit that produced the rows, if any.
    """
    reserved_ranges = store.notes.get("edit_ranges", {})
    id_column = F.col(log.id)
    if edit is None:
        for min_id, max_id in reserved_ranges.values():
            if not df.filter(id_column.between(min_id, max_id)).isEmpty():
                raise IdConflictError(
                    f"a bulk edit has used {log.id} {min_id} to {max_id} in {store.root}"
                )
        return {}
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    if edit in reserved_ranges or min_id is None:
        return {}
    max_processed_id = (
        store.read(ledger_table).agg(F.max(id_column)).first()[0]
        if ledger_table in store
        else None
    )
    if max_processed_id is not None and min_id <= max_processed_id:
        raise IdConflictError(
            f"{store.root} has changes up to {max_processed_id}; set first_seq above that"
        )
    return {"edit_ranges": {**reserved_ranges, edit: [min_id, max_id]}}


def filter_unprocessed(
    df: DataFrame, store: Store, ledger_table: str, *id_columns: str
) -> DataFrame:
    """Return the rows that have no match in `ledger_table` on any of the id columns.

    A job that appends to the ledger in the same commit that applies the rows processes each row
    exactly once across reruns. Ids increase over time, so each ledger file covers a narrow range,
    and Parquet min/max statistics skip the files outside the id range of `df`.
    """
    if ledger_table not in store:
        return df
    unprocessed_df = df
    for id_column in id_columns:
        min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
        processed_df = store.read(ledger_table).filter(
            F.col(id_column).between(F.lit(min_id), F.lit(max_id))
        )
        unprocessed_df = unprocessed_df.join(processed_df, id_column, "left_anti")
    return unprocessed_df.select(df.columns)
