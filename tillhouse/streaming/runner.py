"""Run a maintainer on Structured Streaming, with exactly-once writes to its store."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.incremental.base import Maintainer
from tillhouse.operators.joins import union_by_name
from tillhouse.parallel import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.ledger import claim_ids, filter_unprocessed
from tillhouse.sources.readers import stream_log
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import Append


class StreamOptions(TypedDict, total=False):
    """Options for running a streaming query.

    Attributes:
        every: processing-time trigger interval, such as `1 minute`, at which to poll for new
            files. If omitted, the query processes all available data and stops.
        files_per_batch: maximum number of files read from each log per micro-batch.
        redelivery_window: guaranteed maximum delay, such as `7 days`, between a row's first arrival
            and any redelivery. Ids are kept in Spark's state for that long instead of in a ledger,
            so from then on only this stream may write to the store, always with a window set.
    """

    every: str
    files_per_batch: int
    redelivery_window: str


def run_log_stream(
    kind: type[Maintainer],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Run the streaming query until it terminates and return the maintainer's result."""
    maintainer = kind.attached(spark, data_dir, out_dir)
    start(maintainer, data_dir, reduce, **options).awaitTermination()
    # A log with no files triggers no batch, so the initial state may not have been written yet.
    maintainer.open()
    return maintainer.result()


def start(
    maintainer: Maintainer,
    data_dir: str,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
    redelivery_window: str | None = None,
) -> StreamingQuery:
    """Start a streaming query over the maintainer's logs, with `StreamOptions` as keyword arguments.

    The checkpoint is kept inside the store, and a rebuilt store gets a new one. Rows may be
    redelivered at any time, and tracking every id would make Spark's state unbounded. By default,
    processed ids are therefore written to a ledger table in the same commit as the data.

    Args:
        reduce: a streaming aggregation that is unaffected by duplicates, so ids need no tracking.
    """
    store = maintainer.store
    spark = maintainer.store.spark
    store.refresh()
    id_columns = [log.id for log in maintainer.logs]
    stream_df = maintainer.relevant(
        union_by_name(
            stream_log(spark, data_dir, log, files_per_batch) for log in maintainer.logs
        )
    )
    use_ledger = not (reduce or redelivery_window)
    if reduce:
        stream_df = reduce(stream_df)
    elif redelivery_window:
        stream_df = _deduplicate_within_watermark(
            stream_df, id_columns, redelivery_window
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Even an already committed batch must be computed to advance Spark's state.
            batch_df = batch_df.distinct() if use_ledger else batch_df
            _, df = run_concurrently(
                spark, maintainer.open, lambda: materialize(batch_df, spark)
            )
            if batch_id <= store.notes.get("batch_id", -1) and not use_ledger:
                return
            if maintainer.ledger in store:
                claim_ids(store, df, maintainer.logs[0], maintainer.ledger, edit=None)
                df = materialize(
                    filter_unprocessed(df, store, maintainer.ledger, *id_columns)
                )
            if not df.isEmpty():
                ledger_writes = (
                    [Append(maintainer.ledger, df.select(id_columns))]
                    if use_ledger
                    else []
                )
                store.commit(*maintainer.update(df), *ledger_writes, batch_id=batch_id)

    checkpoint = (
        f"_checkpoint-{store.generation}" if store.generation else "_checkpoint"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", files.join(store.root, checkpoint))
        .trigger(**trigger)
        .start()
    )


def _deduplicate_within_watermark(
    df: DataFrame, id_columns: list[str], window: str
) -> DataFrame:
    """Deduplicate by id. Watermarking on processing time expires state without dropping late rows."""
    watermarked_df = df.withColumn("_arrived", F.current_timestamp()).withWatermark(
        "_arrived", window
    )
    return watermarked_df.dropDuplicatesWithinWatermark(id_columns).drop("_arrived")
