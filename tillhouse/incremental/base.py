"""Base class and batch runner for incrementally maintaining tables from a log."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import movements
from tillhouse.parallel import run_concurrently
from tillhouse.schema import CHANGES, Log
from tillhouse.shop import Shop
from tillhouse.sources.ledger import claim_ids, read_edit_id, filter_unprocessed
from tillhouse.sources.readers import read_new_files
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import Append, Store, Write


class Maintainer(ABC):
    """Converts new log rows into store writes.

    Each row is processed exactly once, in batches of any size and in any order. The runner
    (`apply_log` or `streaming.runner.run_log_stream`) provides the exactly-once guarantee.

    Attributes:
        logs: The logs this maintainer consumes.
        owner: The kind of store it writes to, if the store is shared with other jobs.
    """

    logs: ClassVar[tuple[Log, ...]] = (CHANGES,)
    owner: ClassVar[str | None] = None

    def __init__(self, data_dir: str, store: Store) -> None:
        self.data_dir = str(data_dir)
        self.shop = Shop.open(store.spark, data_dir)
        self.store = store

    @classmethod
    def attached(cls, spark: SparkSession, data_dir: str, out_dir: str | None) -> Self:
        """Create a maintainer for the store in `out_dir`, based on the snapshot in `data_dir`."""
        return cls(data_dir, Store.for_job(spark, out_dir, cls.owner or cls.__name__))

    @property
    def ledger(self) -> str:
        """Name of the table in which batch runs record processed IDs."""
        return f"applied_{self.logs[0].name}"

    def open(self) -> None:
        """Initialize the store from the snapshot, unless it is already initialized."""
        if not self.store.version:
            self.store.commit(*self.opening())

    def opening(self) -> list[Write]:
        """Return the writes that initialize the tables before any log rows are applied."""
        return []

    @abstractmethod
    def relevant(self, rows: DataFrame) -> DataFrame:
        """Select the required log rows and columns, including IDs, using only row-level logic."""

    @abstractmethod
    def update(self, batch: DataFrame) -> list[Write]:
        """Return the writes that apply a batch of new relevant rows, which is cheap to reread."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the maintained result from the store."""


def apply_deltas_to_stored_rows(
    store: Store,
    table: str,
    deltas: DataFrame,
    key_columns: Sequence[str],
    open_new: bool = False,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Run `movements.apply_deltas` on a stored table, reading only the affected rows.

    Args:
        remember: Columns whose previous values are returned in the `before` struct.
    """
    # Materialize so Spark knows the size and can broadcast small deltas, avoiding a table shuffle.
    deltas = materialize(deltas)
    stored = store.read(table, deltas.select(*key_columns))
    if remember:
        stored = stored.withColumn("before", F.struct(*remember))
    return movements.apply_deltas(stored, deltas, key_columns, open_new)


def apply_log(
    maintainer_cls: type[Maintainer],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    up_to: int | None = None,
) -> DataFrame:
    """Apply unprocessed log rows to the store and return the maintained result.

    Row IDs are committed together with the resulting writes, so reruns are idempotent.
    Files that an earlier run fully processed are skipped.

    Args:
        up_to: The highest row ID to apply. Rows above it are left for a later run.

    Raises:
        IdConflictError: A bulk edit's change IDs collide with other changes sent to the store.
    """
    (log,) = maintainer_cls.logs
    maintainer = maintainer_cls.attached(spark, data_dir, out_dir)
    store = maintainer.store
    ledger = maintainer.ledger
    files_read_key = f"files_{ledger}"
    rows, file_markers = read_new_files(
        spark, data_dir, log, store.notes.get(files_read_key, [])
    )
    metadata = claim_ids(store, rows, log, ledger, read_edit_id(spark, data_dir))
    if up_to is None:
        metadata[files_read_key] = file_markers
    else:
        rows = rows.filter(rows[log.id] <= up_to)
    rows = filter_unprocessed(
        maintainer.relevant(rows), store, ledger, log.id
    ).distinct()
    with scratch_scope(spark):
        _, batch = run_concurrently(spark, maintainer.open, lambda: materialize(rows))
        if ledger not in store or not batch.isEmpty():
            store.commit(
                *maintainer.update(batch),
                Append(ledger, batch.select(log.id)),
                **metadata,
            )
    return maintainer.result()
