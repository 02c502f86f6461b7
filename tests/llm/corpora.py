"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba ko mi ru te za lö ñe qui sha Vo Xe".split()

# Column names that collide with the operators' own columns or require quoting.
CLASHING_NAMES = (
    "row_key fingerprint component_id kept n_words log_ratio digest doc rank count score n_tokens "
    "size taken copies Copies_ end item item_id shard SLOT key row content kind owner value a.b"
).split()

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        + rng.choice("     .,\n").strip(" ")
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_words(text)]


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text, source) rows that mix edge cases with ordinary documents."""
    shared_text = generate_text(1, 70)
    repetitive_text = "again and again it goes round " * 30
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "two  Words",
        "É é x 🙂 \x00 # <s> ▁ a|b\n\nÉ é x\nÉ é x\n \n ",
        "a" * 450,
        repetitive_text,
        generate_text(2, 30_000),
        shared_text,
        shared_text,
        f"{generate_text(3, 400)} {shared_text} {generate_text(4, 400)}",
        f"{generate_text(3, 400)} {shared_text} {generate_text(4, 399)} changed",
        *(generate_text(seed, 20 + 7 * seed) for seed in range(10, 40)),
    ]
    sources = ["web", "web", "Books", None, "web", "ünï"]
    rows = [(i - 3, text, sources[i % 6]) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[20],
        (None, generate_text(5, 90), None),
        (rows[21][0], generate_text(6, 60), "tiny"),
    ]


def write_corpus(data_dir, **tables: list[tuple]) -> str:
    """Write the tables as Parquet and return the directory path.

    The `documents` table gets an extra column for each name in `CLASHING_NAMES`.
    """
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column in CLASHING_NAMES if name == "documents" else ():
            table = table.append_column(
                column, pa.array([column] * len(rows), pa.string())
            )
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)
