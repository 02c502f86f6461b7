"""Remove long duplicate substrings from a corpus using suffix ranks (Lee et al., ACL 2022).

One row per byte would make every prefix-doubling pass many times larger than the corpus, so the
suffix array is sparse: suffixes start at the anchors from `phrases`, and each symbol is a phrase.
No duplicate is missed, because equal windows have anchors whose suffixes have the same rank.

Tied ranks locate the duplicates. Their exact boundaries are then determined by the *flanks*: the
few bytes before and after a tied core that complete the windows containing it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.phrases import Anchors
from tillhouse.llm.prefix_doubling import find_tied_suffixes
from tillhouse.llm.words import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    slice_batches,
)
from tillhouse.operators.joins import isolate_skew_join
from tillhouse.sources.scratch import distilled

_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` and remaining UTF-8 bytes (`kept`).

    A byte is removed if it lies in a substring of length `min_bytes` that also occurs elsewhere in
    the input, in the same text or another, overlapping or not. All occurrences are removed, and
    substrings never cross text boundaries. Spans are maximal, end-exclusive byte ranges and may
    split a multi-byte character.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. IDs do not
    affect matching, so duplicate rows count as copies and have all their text removed. Texts are
    compared by SHA-256; phrases and the flanks of windows with equal cores are compared by 64-bit
    hashes. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 2:
        raise ValueError(f"min_bytes must be at least 2, got {min_bytes}")
    text = null_to_empty(text_col).cast("binary")
    digest = F.unhex(F.sha2(text, 256))
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"), digest.alias("digest")
    )
    spans = distilled(docs.sparkSession, lambda: _find_repeated_spans(texts, min_bytes))

    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.length("text").alias("end"))
    )
    texts_with_spans = texts.join(spans, "digest", "left").withColumn(
        "spans",
        F.when(F.col("copied"), full_span).otherwise(F.coalesce("spans", F.array())),
    )
    schema = f"{texts.select('doc_id').schema.toDDL()}, n_bytes long, {_SPANS_SCHEMA}, kept binary"
    return texts_with_spans.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans, schema
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return `digest`, an exact-duplicate flag (`copied`) and `spans` for texts with repeats."""
    run_stage = partial(distilled, texts.sparkSession)
    texts = texts.filter(F.length("text") >= window).select(
        "digest", F.xxhash64("doc_id").alias("holder"), "text"
    )
    phrases = run_stage(lambda: _extract_phrases(texts, window))
    symbols = phrases.select(
        "doc", F.posexplode(F.arrays_zip("symbol", "depth"))
    ).selectExpr(
        "doc", "pos AS position", "col.symbol", "nullif(col.depth, 0) AS depth"
    )
    tied_suffixes = run_stage(
        lambda: find_tied_suffixes(symbols)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("position", "rank")).alias("ties"))
        .join(phrases.select("doc", "digest", "holder"), "doc")
    )
    cores = run_stage(
        lambda: texts.join(tied_suffixes, ["digest", "holder"])
        .select("doc", "text", "ties")
        .mapInArrow(
            partial(_extract_core_flanks, window=window),
            "doc long, first int, windows int, echoes int, rank long, lead int, flanks binary",
        )
    )
    unique_windows = run_stage(lambda: _find_unique_windows(cores))

    run = F.expr("struct(first - echoes AS first, windows + echoes AS windows)")
    runs = cores.groupBy("doc").agg(F.collect_list(run).alias("runs"))
    spans = runs.join(unique_windows, "doc", "left").mapInArrow(
        partial(_merge_windows_into_spans, window=window), f"doc long, {_SPANS_SCHEMA}"
    )
    return (
        phrases.join(spans, "doc", "left")
        .filter("copied OR size(spans) > 0")
        .select("digest", "copied", "spans")
    )


def _extract_phrases(texts: DataFrame, window: int) -> DataFrame:
    """Return each distinct text's phrases, surrogate key (`doc`) and minimum ID hash (`holder`)."""

    def encode_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            anchors = Anchors.of(batch["text"], window)
            yield (
                batch.drop_columns("text")
                .append_column("symbol", to_list_array(anchors.symbol, anchors.bounds))
                .append_column("depth", to_list_array(anchors.depth, anchors.bounds))
            )

    schema = "digest binary, holder long, symbol array<long>, depth array<int>"
    return (
        texts.mapInArrow(encode_phrases, schema)
        .groupBy("digest")
        .agg(
            F.min("holder").alias("holder"),
            (F.count("*") > 1).alias("copied"),
            F.first("symbol").alias("symbol"),
            F.first("depth").alias("depth"),
        )
        .withColumn("doc", F.monotonically_increasing_id())
    )


def _extract_core_flanks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each tied suffix's run of windows and their flanks (bytes outside the shared core).

    The first `lead` bytes of the flanks precede the core.
    """
    for batch in slice_batches(batches):
        anchors = Anchors.of(batch["text"], window)
        position, rank = (
            field.to_numpy() for field in batch["ties"].flatten().flatten()
        )
        text_idx = offsets_to_parent_indices(
            lengths_to_offsets(batch["ties"].value_lengths().to_numpy())
        )
        tied = anchors.bounds[text_idx] + position
        has_windows = anchors.windows[tied] > 0
        tied = tied[has_windows]
        text_idx = text_idx[has_windows]
        rank = rank[has_windows]

        run_start = anchors.first_window[tied]
        n_windows = anchors.windows[tied]
        core_start = anchors.at[tied]
        bounds = np.stack(
            [
                run_start,
                core_start,
                anchors.core_end[tied],
                run_start + n_windows - 1 + window,
            ],
            axis=1,
        )
        flanks = [
            anchors.data[a:b] + anchors.data[c:d] for a, b, c, d in bounds.tolist()
        ]
        yield pa.record_batch(
            {
                "doc": batch["doc"].to_numpy()[text_idx],
                "first": pa.array(run_start - anchors.offsets[text_idx], pa.int32()),
                "windows": pa.array(n_windows, pa.int32()),
                "echoes": pa.array(anchors.echoes[tied], pa.int32()),
                "rank": rank,
                "lead": pa.array(core_start - run_start, pa.int32()),
                "flanks": pa.array(flanks, pa.binary()),
            }
        )


def _find_unique_windows(cores: DataFrame) -> DataFrame:
    """Return, per `doc`, the start offsets of windows that are unique although their core repeats.

    Flanks inside a duplicate substring are also duplicated, so unique flanks occur only at its
    boundaries. Windows are compared individually only for ranks that have unique flanks.
    """
    flank_counts = distilled(
        cores.sparkSession,
        lambda: cores.groupBy("rank", "lead", "windows", "flanks").agg(
            F.count("*").alias("count"),
            F.min("doc").alias("doc"),
            F.min("first").alias("first"),
        ),
    )
    boundary_ranks = flank_counts.filter("count = 1").select("rank").distinct()
    windows = (
        flank_counts.join(isolate_skew_join(boundary_ranks), "rank", "left_semi")
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .selectExpr(
            "rank",
            "xxhash64(lead - step, substr(flanks, step + 1, length(flanks) - windows + 1)) AS rest",
            "count",
            "doc",
            "first + step AS start",
        )
    )
    return (
        windows.groupBy("rank", "rest")
        .agg(
            F.sum("count").alias("count"),
            F.min("doc").alias("doc"),
            F.min("start").alias("start"),
        )
        .filter("count = 1")
        .groupBy("doc")
        .agg(F.collect_list("start").alias("lone"))
    )


def _merge_windows_into_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge each text's windows around tied cores into spans, excluding unique windows."""
    for batch in batches:
        spans = []
        for runs, unique_starts in zip(batch["runs"], batch["lone"]):
            run_start, n_windows = (field.to_numpy() for field in runs.values.flatten())
            bounds = lengths_to_offsets(n_windows)
            is_repeat = np.zeros((run_start + n_windows).max(), bool)
            is_repeat[
                np.arange(bounds[-1]) + np.repeat(run_start - bounds[:-1], n_windows)
            ] = True
            if unique_starts.is_valid:
                is_repeat[unique_starts.values.to_numpy()] = False
            starts = np.flatnonzero(is_repeat)
            is_span_start = np.diff(starts, prepend=-window - 1) > window
            ends = starts[np.roll(is_span_start, -1)] + window
            spans.append(list(zip(starts[is_span_start].tolist(), ends.tolist())))
        yield pa.record_batch(
            {"doc": batch["doc"], "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        cleaned_texts = []
        for text, spans in zip(texts, batch["spans"].to_pylist()):
            starts = [0, *(span["end"] for span in spans)]
            ends = [*(span["start"] for span in spans), len(text)]
            cleaned_texts.append(
                b"".join(text[start:end] for start, end in zip(starts, ends))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": batch["spans"],
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
