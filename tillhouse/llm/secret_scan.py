"""Detect secrets and use corpus frequency to distinguish live credentials from copied examples.

Regex rules find candidates. Distinct repositories and owners are then counted per SHA-256 hash,
never per raw value. A value shared by many owners is assumed to be copied from documentation; a
rare, random-looking value is probably a live credential. Only DataFrame operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import row_key, null_to_empty
from tillhouse.operators.joins import isolate_skew_join
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for secrets of at least `min_length`, captured by a `group` that ends the match.

    Attributes:
        certain: whether every match is reported. If false, a match must be classified as live.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0
    certain: bool = True


SECRET_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
        certain=False,
    ),
)

# A value looks random if it has a letter, a digit, at least this many distinct characters and none
# of these common template placeholders.
MIN_DISTINCT_CHARACTERS = 6
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your|passw|secret|xxxx|123456"
)

EXAMPLE, LIVE, WEAK = "example", "live", "weak"


def find_secrets(
    docs: DataFrame,
    owner_col: str,
    repository_col: str,
    owner_threshold: int = 3,
    repository_threshold: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per finding: `row_key`, `kind`, `start`, `end`, `secret_hash` and its counts.

    Matches are leftmost and non-overlapping within a rule. Offsets are in code points and
    end-exclusive; the secret itself begins at `value_start`, after any assignment prefix. The
    `verdict` is `example` if `owners` reaches `owner_threshold`, or if there are multiple owners
    and `repositories` reaches `repository_threshold`. Otherwise it is `live` if the value looks
    random and `weak` if not. A match of a rule with `certain=False` is reported only if it is live
    and not contained in another finding.

    Null text has no findings. Null counts as a distinct owner or repository, and duplicate rows do
    not affect the counts. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    candidates = materialize(
        _find_candidates(docs, owner_col, repository_col, id_col, text_col)
    )
    secret_counts = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    n_owners = F.col("owners")
    n_repos = F.col("repositories")
    is_common = (n_owners >= owner_threshold) | (n_owners > 1) & (
        n_repos >= repository_threshold
    )
    verdict = (
        F.when(is_common, EXAMPLE).when(F.col("looks_random"), LIVE).otherwise(WEAK)
    )
    return (
        candidates.drop("owner", "repository")
        .distinct()
        .join(isolate_skew_join(secret_counts), "secret_hash")
        .withColumn("verdict", verdict)
        .filter(F.col("certain") | (F.col("verdict") == LIVE))
        .drop("looks_random")
    )


def secret_report(
    docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, sorted by start and then `SECRET_RULES` order."""
    finding = F.struct("start", "kind_no", "end", "kind", "certain", "verdict")
    findings_by_row = findings.groupBy("row_key").agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )
    rows = docs.select(
        F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key")
    )
    return rows.join(findings_by_row, "row_key", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _find_candidates(
    docs: DataFrame, owner_col: str, repository_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Extract candidate secrets and their offsets.

    Spark does not return match offsets, so they are computed as a running sum of gap and match
    lengths.
    """
    text = null_to_empty(text_col)
    matches = docs.select(
        row_key(id_col, text_col).alias("row_key"),
        F.col(owner_col).alias("owner"),
        F.col(repository_col).alias("repository"),
        F.inline(
            F.concat(
                *[
                    _matches(text, rule_idx, rule)
                    for rule_idx, rule in enumerate(SECRET_RULES)
                ]
            )
        ),
    )
    value = F.col("value")
    annotated_matches = matches.withColumns(
        {
            "length": F.length(value),
            "secret_hash": F.sha2(value, 256),
            "looks_random": value.rlike("[0-9]")
            & value.rlike("[A-Za-z]")
            & ~value.rlike(PLACEHOLDER_PATTERN)
            & (F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS),
        }
    )

    def get_rule_attribute(attribute: str) -> Column:
        return F.lit([getattr(rule, attribute) for rule in SECRET_RULES])[
            F.col("kind_no")
        ]

    partition_cols = ["row_key", "owner", "repository"]
    match_window = Window.partitionBy(*partition_cols, "kind_no").orderBy("match_no")
    coverage_window = Window.partitionBy(*partition_cols).orderBy("start")
    return (
        annotated_matches.drop("value")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("width")).over(match_window))
        .filter(F.col("length") >= get_rule_attribute("min_length"))
        .withColumn("start", F.col("end") - F.col("width"))
        .withColumn("value_start", F.col("end") - F.col("length"))
        .withColumns(
            {
                "kind": get_rule_attribute("name"),
                "certain": get_rule_attribute("certain"),
            }
        )
        .withColumn(
            "covered_to",
            F.max(F.when(F.col("certain"), F.col("end"))).over(coverage_window),
        )
        .filter("certain OR end > coalesce(covered_to, 0)")
        .drop("match_no", "gap", "width", "length", "covered_to")
    )


def _matches(text: Column, rule_idx: int, rule: SecretRule) -> Column:
    """Return an array with each match's `value`, `width` and `gap` from the previous match."""

    def to_match_struct(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule_idx).alias("kind_no"),
            index.alias("match_no"),
            F.length(match.gap).alias("gap"),
            F.length(match.whole).alias("width"),
            match.value.alias("value"),
        )

    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    matches = F.transform(
        F.filter(segments, lambda x: x.whole.isNotNull()), to_match_struct
    )
    return F.when(text.rlike(rule.pattern), matches).otherwise(F.array())
