"""Test secret spans against a reference regex scan, and verdicts against secret ownership.

All keys, tokens and passwords in this file are synthetic test data.
"""

from __future__ import annotations

import hashlib
import re
from random import Random

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import make_edge_case_documents, write_corpus
from tests.making import create_df
from tillhouse.llm import jobs
from tillhouse.llm.secret_scan import find_secrets, secret_report

SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = {
    "assign": (
        rf"""(?ai)({SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_secret_scan(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_spans_match_reference_scan(spark, tmp_path):
    fragments = [
        "Token",
        "API_key",
        "secret=",
        "ſecret",
        "'",
        " ",
        " = ",
        ":",
        "🙂",
        "\n",
    ]
    fragments += ["AKIA", "QW3RT7UI", "0a1b2c3d4e5f"]
    rng = Random(8)
    texts = [
        "".join(rng.choices(fragments, [1] * 10 + [2, 3, 4], k=60)) for _ in range(150)
    ]
    texts += [
        "secret=token: abcdef",
        "x" * 200_000 + " passwd:abcdef",
        "AKIA" + "B" * 15,
        "f" * 24,
    ]
    documents = make_edge_case_documents() + [
        (100 + i, text, "web") for i, text in enumerate(texts)
    ]
    documents += [documents[-9], (*documents[-8][:2], None), (None, texts[0], None)]
    findings_df = jobs.secret_findings(
        spark, write_corpus(tmp_path, documents=documents)
    )
    expected = [(doc_id, *reference_secret_scan(text)) for doc_id, text, _ in documents]
    assert collect_sorted_rows(findings_df, *findings_df.columns[:5]) == sort_rows(
        expected
    )


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    shared_secret = "token=9f3kq7z1x"
    single_owner_secret = "token=7h2mv8c4t"
    forked_secret = "token=5r6ns3w9b"
    rows = [
        *[
            (f"{shared_secret} Zx81Lq0pVb72Nm4Rt6Yw3K", owner, "site")
            for owner in ("ann", "bo", None)
        ],
        *[(single_owner_secret, "ann", f"app{i}") for i in range(12)],
        *[(forked_secret, "cd"[i % 2], f"fork{i}") for i in range(10)],
        ("password: changeme1", "ann", "site"),
        ("see Hq47Wd92Js05Lp38Xc61Bv, token=Gt58Ue13Ko79Ma24Zi60Fy", "bo", "site"),
    ]
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    docs_df = create_df(
        spark,
        "doc_id INT, text STRING, who STRING, repo STRING",
        rows_with_ids + rows_with_ids[3:4],
    )
    findings_df = find_secrets(docs_df, "who", "repo")
    assert set(
        collect_sorted_rows(
            findings_df, "kind", "value_start", "owners", "repositories", "verdict"
        )
    ) == {
        ("assign", 6, 3, 3, "example"),
        ("assign", 6, 1, 12, "live"),
        ("assign", 6, 2, 10, "example"),
        ("assign", 10, 1, 1, "weak"),
        ("opaque", 4, 1, 1, "live"),
        ("assign", 34, 1, 1, "live"),
    }
    assert "7h2mv8c4t" not in str(
        findings_df.collect() + secret_report(docs_df, findings_df).collect()
    )
