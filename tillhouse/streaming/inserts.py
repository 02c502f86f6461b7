"""Validate incoming insert rows before they are loaded into the shop's tables."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental.base import Maintainer
from tillhouse.operators import constraints
from tillhouse.operators.inserts import METADATA_COLUMNS, parse_inserts
from tillhouse.operators.joins import union_by_name
from tillhouse.schema import INSERTS, TABLES, Table, struct_of
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Append, Create, Write
from tillhouse.streaming.runner import StreamOptions, run_log_stream

PASSED = "passed"
UNKNOWN_TABLE = "unknown_table"

_SECRET_COLUMNS = [
    field.name for table in TABLES.values() for field in table.fields if field.secret
]


class InsertValidator(Maintainer):
    """Routes valid rows to `staged_<table>` and invalid rows to `quarantine`.

    Staged rows are typed and have defaults applied. Quarantined rows stay raw, minus secret columns.
    """

    logs = (INSERTS,)

    def opening(self) -> list[Write]:
        def create_staging_table(table: Table) -> Create:
            metadata_types = {
                name: INSERTS.schema[name].dataType for name in METADATA_COLUMNS
            }
            value_types = {field.name: field.type for field in table.writable}
            return Create(
                f"staged_{table.name}",
                struct_of(**metadata_types, **value_types).toDDL(),
            )

        quarantine = Create(
            "quarantine", f"{INSERTS.schema.toDDL()}, outcome STRING, rule STRING"
        )
        return [*map(create_staging_table, TABLES.values()), quarantine]

    def relevant(self, df: DataFrame) -> DataFrame:
        return df

    def update(self, batch_df: DataFrame) -> list[Write]:
        parsed_df = parse_inserts(batch_df, *TABLES.values())
        validated_df = constraints.validate_rows(parsed_df, *TABLES.values())
        validated_df = materialize(
            validated_df.select(*parsed_df.columns, "outcome", "rule")
        )

        def stage_valid_rows(table: Table) -> Append:
            valid_df = validated_df.filter(
                f"outcome IS NULL AND table_name = '{table.name}'"
            )
            cast_exprs = [
                f"{f.name}::{f.type.simpleString()} AS {f.name}" for f in table.writable
            ]
            return Append(
                f"staged_{table.name}",
                valid_df.selectExpr(*METADATA_COLUMNS, *cast_exprs),
            )

        outcomes_df = validated_df.select("row_id", "outcome", "rule").fillna(
            {"outcome": PASSED}
        )
        non_secret_cells = F.filter(
            "cells", lambda cell: ~cell["col"].isin(_SECRET_COLUMNS).eqNullSafe(True)
        )
        rejected_df = (
            batch_df.join(outcomes_df, "row_id", "left")
            .fillna({"outcome": UNKNOWN_TABLE})
            .filter(F.col("outcome") != PASSED)
            .withColumn("cells", non_secret_cells)
        )
        return [
            *map(stage_valid_rows, TABLES.values()),
            Append("quarantine", rejected_df),
        ]

    def result(self) -> DataFrame:
        staged_dfs = [
            self.store.read(f"staged_{name}").select("row_id", "table_name")
            for name in TABLES
        ]
        rejected_df = self.store.read("quarantine").select(
            "row_id", "table_name", "outcome"
        )
        return (
            union_by_name(staged_dfs)
            .withColumn("outcome", F.lit(PASSED))
            .union(rejected_df)
        )


def stream_screen_inserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Validate inserts against type, NOT NULL and CHECK constraints, then stage or quarantine them.

    Validation is row-level only; uniqueness, foreign keys and purchases are checked at load time.
    """
    return run_log_stream(InsertValidator, spark, data_dir, out_dir, **options)
