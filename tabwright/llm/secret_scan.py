"""Detect and redact credentials, distinguishing live keys from widely copied examples.

Candidates are extracted with regular expressions. Each is then assigned a verdict using the number of distinct
repositories and owners in which its hash appears across the corpus:

* ``example``: appears under many owners, such as a key from a tutorial.
* ``placeholder``: not widespread, but implausible as a real secret.
* ``live``: plausible and appears under exactly one owner.
* ``shared``: plausible and appears under a few owners.

Matches of the three specific patterns are always reported. The fourth pattern matches any opaque token and is prone
to false positives, so its matches are reported only when classified as ``live`` or ``shared``.

Uses only built-in Spark functions, and shuffles only documents that contain a candidate.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from tabwright.llm.texts import text_or_empty
from tabwright.operators.joins import join_lookup
from tabwright.storage import checkpoint


class SecretRule(NamedTuple):
    """A rule matching a run of at least ``shortest`` ``characters`` that starts with ``prefix`` and follows ``lead``."""

    kind: str
    lead: str
    prefix: str
    characters: str
    shortest: int

    def pattern(self, min_length: int) -> str:
        """Build a regex whose only capture group matches a secret of at least ``min_length`` characters."""
        return f"{self.lead}({self.prefix}[{self.characters}]{{{min_length - len(self.prefix)},}})"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "",
        "A-Za-z0-9+/_.=-",
        6,
    ),
    SecretRule("access", "", "AKIA", "A-Z0-9", 20),
    SecretRule("hex", "", "", "0-9a-f", 24),
)
OPAQUE_RULE = SecretRule("opaque", "(?<![A-Za-z0-9+/_-])", "", "A-Za-z0-9+/_-", 24)
RULES = (*BASE_RULES, OPAQUE_RULE)

_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|password|your|xxxx"
)
_SECRETS_TYPE = "array<struct<start long, end long, kind string, verdict string, repositories long, owners long>>"


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository column names, and the thresholds for classifying a secret as an example.

    Repositories are scoped to their owner. NULL counts as a single unknown owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of (``start``, exclusive ``end``, ``kind``, ``verdict``, ``repositories``, ``owners``).

    Offsets are in code points and span the secret value or, with ``whole_matches``, also the name it is assigned to.
    Findings are sorted by start offset, then in ``RULES`` order, and findings of different kinds may overlap.

    NULL and empty texts have no findings, and long texts are scanned in full. Duplicate rows are all returned but do
    not increase the counts. Input columns are preserved unless named ``secrets``. Empty input returns an empty result.
    """
    clean_docs, suspect_docs = _split_clean_and_suspect(docs)
    fields = ("start", "end", "kind", "verdict", "repositories", "owners")
    sorted_findings = sort_array(
        collect_list(struct("start", "rule", struct(*fields).alias("find")))
    )["find"]
    findings = _detect_secrets(suspect_docs, ownership).withColumn(
        "start", col("match_start" if whole_matches else "start")
    )
    findings_by_doc = findings.groupBy("suspect").agg(sorted_findings.alias("secrets"))
    empty_array = array().cast(_SECRETS_TYPE)
    annotated_row = col("row").withField("secrets", coalesce("secrets", empty_array))
    return _union_clean_and_suspect(
        clean_docs.withColumn("secrets", empty_array),
        suspect_docs.join(findings_by_doc, "suspect", "left"),
        annotated_row,
    )


def redact_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace ``scan_secrets`` findings in ``text`` with ``[SECRET]``, or ``[EXAMPLE]`` for examples and placeholders.

    Overlapping findings are merged into one marker. All rows and columns are preserved, and NULL texts and texts
    without findings are unchanged.
    """
    clean_docs, suspect_docs = _split_clean_and_suspect(docs)
    preceding_window = (
        Window.partitionBy("suspect")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marker = when(col("verdict").isin("live", "shared"), "[SECRET]").otherwise(
        "[EXAMPLE]"
    )
    findings = _detect_secrets(suspect_docs, ownership).withColumn(
        "resume", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    redaction = when(
        col("start") >= col("resume"), struct("start", "resume", marker.alias("mark"))
    )
    redactions = findings.groupBy("suspect").agg(
        sort_array(collect_list(redaction)).alias("cuts"), F.max("end").alias("rest")
    )

    def apply_redactions(chars: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, (start + 1).cast("int"), (end - start).cast("int")), ""
            )

        segments = transform(
            "cuts", lambda x: concat(substring(x["resume"], x["start"]), x["mark"])
        )
        return concat(array_join(segments, ""), substring(col("rest"), size(chars)))

    # Slice a character array, because every string slice rescans the string from the start.
    redacted_text = transform(array(split("row.text", "")), apply_redactions)[0]
    redacted_row = col("row").withField(
        "text", when(isnull("cuts"), col("row.text")).otherwise(redacted_text)
    )
    return _union_clean_and_suspect(
        clean_docs, suspect_docs.join(redactions, "suspect", "left"), redacted_row
    )


def _split_clean_and_suspect(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows no rule can match, and the rest checkpointed as ``row`` structs with a unique ``suspect`` ID."""
    # All non-assignment rules require a long token, which is cheap to rule out at the start of each word.
    token_rules = [rule for rule in BASE_RULES if not rule.lead]
    token_char = f"[{OPAQUE_RULE.characters}]"
    indicator_pattern = "|".join(
        ["[0-9]", *(rule.pattern(rule.shortest) for rule in token_rules)]
    )
    long_token_pattern = f"{OPAQUE_RULE.lead}(?={token_char}{{{min(rule.shortest for rule in (*token_rules, OPAQUE_RULE))}}}){token_char}*?(?:{indicator_pattern})"
    assignment_pattern = "|".join(
        rule.pattern(rule.shortest) for rule in BASE_RULES if rule.lead
    )
    text = text_or_empty()
    is_suspect = text.rlike(long_token_pattern) | (
        (text.contains("=") | text.contains(":")) & text.rlike(assignment_pattern)
    )
    suspect_id = monotonically_increasing_id().alias("suspect")
    suspect_docs = docs.filter(is_suspect).select(suspect_id, struct("*").alias("row"))
    return docs.filter(~is_suspect), checkpoint(suspect_docs)


def _union_clean_and_suspect(
    clean_docs: DataFrame, suspect_docs: DataFrame, row: Column
) -> DataFrame:
    return clean_docs.union(suspect_docs.select(row.alias("row")).select("row.*"))


def _extract_candidates(
    suspect_docs: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Return one row per rule match, with its offsets and the secret's hash instead of its plaintext."""

    def extract_matches(rule_index: int, rule: SecretRule) -> Column:
        # A match that is too short still consumes its ``lead``, so assignment rules must match at any length.
        pattern = rule.pattern(
            1 if rule.lead and rule != OPAQUE_RULE else rule.shortest
        )
        full_matches, secrets = (
            regexp_extract_all("row.text", lit(pattern), group) for group in (0, 1)
        )
        gaps = split("row.text", pattern)
        lengths = zip_with(
            gaps, full_matches, lambda gap, match: struct(length(gap), length(match))
        )
        return zip_with(
            lengths,
            secrets,
            lambda pair, secret: struct(lit(rule_index), pair, secret).cast(match_type),
        )

    match_type = "struct<rule int, lengths struct<gap long, whole long>, secret string>"
    ownership_cols = [
        col("row")[ownership.owner].alias("owner"),
        col("row")[ownership.repository].alias("repository"),
    ]
    exploded = posexplode(
        concat(
            *(
                extract_matches(rule_index, rule)
                for rule_index, rule in enumerate(RULES)
            )
        )
    )
    matches = suspect_docs.select(
        "suspect", *ownership_cols, exploded.alias("order", "match")
    ).select("*", "match.*")
    running_window = (
        Window.partitionBy("suspect", "rule")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    match_features = matches.select(
        "suspect",
        "owner",
        "repository",
        "rule",
        "order",
        (col("lengths.gap") + col("lengths.whole")).alias("step"),
        "lengths.whole",
        length("secret").alias("size"),
        unhex(sha2("secret", 256)).alias("hash"),
        _is_plausible_secret(col("secret")).alias("looks_real"),
        _looks_random(col("secret")).alias("looks_random"),
    ).withColumn("end", F.sum("step").over(running_window))
    meets_min_length = (
        col("size") >= lit([rule.shortest for rule in RULES])[col("rule")]
    )
    candidates = match_features.filter(
        meets_min_length & (col("looks_random") | (col("rule") < len(BASE_RULES)))
    )
    start_offsets = {
        "start": col("end") - col("size"),
        "match_start": col("end") - col("whole"),
    }
    return candidates.withColumns(start_offsets).drop(
        "order", "step", "whole", "size", "looks_random"
    )


def _detect_secrets(suspect_docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    candidates = checkpoint(_extract_candidates(suspect_docs, ownership))
    # Each step aggregates map-side before the shuffle, so even a secret found in a third of the corpus causes no skew.
    per_owner = (
        candidates.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .count()
    )
    secret_counts = per_owner.groupBy("hash").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )
    with_counts = join_lookup(candidates, checkpoint(secret_counts), ["hash"], "inner")

    owner_count = col("owners")
    is_base_rule = col("rule") < len(BASE_RULES)
    is_widespread = (owner_count >= ownership.example_owners) & (
        col("repositories") >= ownership.example_repositories
    )
    verdict = (
        when(is_widespread, "example")
        .when(~col("looks_real"), "placeholder")
        .when(owner_count == 1, "live")
    )
    max_base_end = F.max(when(is_base_rule, col("end"))).over(
        Window.partitionBy("suspect").orderBy("start", "rule")
    )
    findings = with_counts.withColumns(
        {
            "kind": lit([rule.kind for rule in RULES])[col("rule")],
            "verdict": verdict.otherwise("shared"),
            "is_new": coalesce(max_base_end, lit(0)) < col("end"),
        }
    )
    return findings.filter(
        is_base_rule | (col("is_new") & col("verdict").isin("live", "shared"))
    )


def _is_plausible_secret(secret: Column) -> Column:
    return (size(array_distinct(split(secret, ""))) >= 5) & ~secret.rlike(
        _PLACEHOLDER_PATTERN
    )


def _looks_random(secret: Column) -> Column:
    """Check whether digits, uppercase and lowercase alternate like a generated key rather than a name or path."""
    run_count = regexp_count(secret, lit("[a-z]+|[A-Z][a-z]{2,}|[A-Z]+|[0-9]+"))
    return secret.rlike("^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])") & (
        run_count >= 0.36 * length(secret)
    )
