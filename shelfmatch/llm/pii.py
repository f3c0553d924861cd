"""PII detection by bootstrapping from seed entities, using only built-in DataFrame functions.

The seeds are validated email addresses, IP addresses, card numbers and phone numbers, plus values
that the text labels as credentials. Patterns are the context words around seeds and other
candidate identifiers. Patterns and instances form a bipartite graph, and confidence is propagated
iteratively between the two sides (Agichtein and Gravano 2000). Values matched by high-confidence
patterns are then reported wherever they occur.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    forall,
    get,
    inline,
    left,
    length,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from shelfmatch.llm.corpus import KEY, with_document_key, replace_changed_text
from shelfmatch.operators.skew import Lookup
from shelfmatch.sources.workspace import materialize

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_KINDS, DISCOVERED_KIND)

# Regex for each PII kind. The lookbehinds and possessive quantifiers do not change what matches;
# they keep the search linear and avoid stack overflows on very long runs of letters or digits.
_PII_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # A token containing a digit or "@", including inner punctuation and trailing digit groups.
    DISCOVERED_KIND: (
        r"(?<![\p{L}0-9_./-])(?=[\p{L}_./-]*+[0-9@])[\p{L}0-9]++"
        r"(?:[_./@-][\p{L}0-9]++|(?<=[0-9]) [0-9]++(?![\p{L}@]|\.[0-9]))*+"
    ),
}
_MIN_IDENTIFIER_CHARS = 6

# Dates, year ranges, amounts and versions: negative examples that lower a pattern's confidence.
_NON_PII_PATTERN = (
    r"^(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{2,4}"
    r"|[12][0-9]{3}[-/ ][12][0-9]{3}|[0-9]++\.[0-9]++|v?[0-9]{1,2}(?:\.[0-9]{1,3}){2})$"
)

# Field names that indicate a credential in a form or configuration file.
CREDENTIAL_LABELS = (
    "access_key",
    "api_key",
    "apikey",
    "passwd",
    "password",
    "secret",
    "token",
)

# Characters of context kept on each side of a mention for pattern extraction.
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence from the seeds.

    A pattern's confidence is the sum of its distinct instances' confidences divided by (their
    count + 1). A pattern is accepted if it reaches ``min_confidence`` and has at least
    ``min_support`` supporting instances. Seeds have confidence 1; other instances get ``decay``
    times the probability that at least one of their accepted patterns is correct. These two steps
    run ``iterations`` times.

    A candidate identifier that follows one of the ``labels`` and ``=`` or ``:`` also starts with
    confidence 1. Addresses and card numbers do not appear in those contexts, so the patterns could
    not be learned from them.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.7
    decay: float = 0.9
    labels: tuple[str, ...] = CREDENTIAL_LABELS

    def __post_init__(self):
        if self.iterations < 1:
            raise ValueError("bootstrapping takes at least one iteration")


class PiiDetector:
    """Detects PII in a corpus. ``patterns`` and ``identifiers`` hold the bootstrapping results.

    Seeds are the leftmost non-overlapping matches of each kind that pass validation: octets up to
    255 for an IP address, 12 to 19 digits and a valid Luhn checksum for a card, 9 to 15 digits for
    a phone number. Substrings of an invalid match are not retried. Seeds of different kinds may
    overlap; discovered identifiers never overlap another span. Null text has no spans. Duplicate
    documents add no evidence, since the graph's (pattern, instance) edges are deduplicated.
    """

    def __init__(self, docs: DataFrame, config: BootstrapConfig = BootstrapConfig()):
        rows = with_document_key(docs)
        mentions = materialize(_extract_mentions(rows))
        self.patterns, self.identifiers = _bootstrap(mentions, config)
        discovered = mentions.filter(~_is_seed()).join(
            self.identifiers, "value", "semi"
        )
        spans = _collect_spans(mentions.filter(_is_seed()).unionByName(discovered))
        self._rows = Lookup(spans).join(rows, KEY, "left")

    def spans(self) -> DataFrame:
        """Return ``doc_id`` and ``spans``, each with ``kind``, ``start`` and exclusive ``end``.

        Offsets are in code points. Spans are sorted by start, then by kind in ``KINDS`` order.
        """
        projected = transform("spans", lambda s: struct(s.kind, s.start, s["end"]))
        spans = coalesce(projected, array()).cast(
            "array<struct<kind:string,start:int,end:int>>"
        )
        return self._rows.select("doc_id", spans.alias("spans"))

    def redacted(self) -> DataFrame:
        """Return all input rows with each span replaced by a placeholder such as ``[EMAIL]``.

        Overlapping spans share one placeholder. Rows without spans are unchanged.
        """

        def redact(chars: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return array_join(F.slice(chars, start + 1, end - start), "")

            def redact_span(span: Column) -> Column:
                placeholder = concat(lit("["), upper(span.kind), lit("]"))
                segment = concat(slice_text(span.covered, span.start), placeholder)
                return when(span.start >= span.covered, segment)

            max_end = array_max(col("spans.end"))
            redacted_prefix = array_join(transform("spans", redact_span), "")
            return concat(redacted_prefix, slice_text(max_end, size(chars)))

        # A character array has constant-time indexing; a string is scanned from the start.
        text = transform(array(split("text", "")), redact)[0]
        return replace_changed_text(self._rows, col("spans").isNotNull(), text)


def _is_seed() -> Column:
    return col("kind") != DISCOVERED_KIND


def _extract_mentions(rows: DataFrame) -> DataFrame:
    """Extract seeds and the candidate identifiers overlapping no seed, with offsets and context."""
    asc_window = Window.partitionBy(*KEY).orderBy("start", desc(_is_seed()))
    prev_seed_end = F.max(when(_is_seed(), col("end"))).over(asc_window)
    desc_window = Window.partitionBy(*KEY).orderBy(desc("start"))
    next_seed_start = F.min(when(_is_seed(), col("start"))).over(desc_window)
    overlaps_seed = (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    return (
        _matches(rows)
        .filter(_passes_validation(col("kind"), col("value")))
        .withColumn("wanted", _is_seed() | ~overlaps_seed.eqNullSafe(True))
        .filter("wanted")
        .select(*KEY, "kind", "value", "start", "end", "before", "after")
    )


def _matches(rows: DataFrame) -> DataFrame:
    """Return all PII regex matches. Offsets are running sums of the match and gap lengths."""
    prefilters = {
        "email": col("text").contains("@"),
        "phone": col("text").contains("+"),
    }
    match_exprs = [
        when(
            prefilters.get(kind, lit(True)),
            struct(
                lit(kind).alias("kind"),
                regexp_extract_all("text", lit(regex), 0).alias("values"),
                split("text", regex).alias("gaps"),
            ),
        )
        for kind, regex in _PII_PATTERNS.items()
    ]
    prev_gap = get("gaps", "number")
    next_gap = get("gaps", col("number") + 1)
    running_window = Window.partitionBy(*KEY, "kind").orderBy("number")
    return (
        rows.filter(col("text").rlike("[0-9@]"))
        .select(*KEY, inline(array(*match_exprs)))
        .select(*KEY, "kind", "gaps", posexplode("values").alias("number", "value"))
        .select(
            *KEY,
            "kind",
            "number",
            "value",
            (length(prev_gap) + length("value")).alias("advance"),
            right(prev_gap, lit(_CONTEXT_CHARS)).alias("before"),
            left(next_gap, lit(_CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
        .repartition(*KEY)
        .withColumn("end", F.sum("advance").over(running_window).cast("int"))
        .withColumn("start", col("end") - length("value"))
    )


def _passes_validation(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(kind == "card", length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == "email", True)
        .otherwise((length(value) >= _MIN_IDENTIFIER_CHARS) & value.rlike("[0-9@]"))
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _lexical_patterns() -> Column:
    """Build a mention's context patterns: one word before, two before, one each side, two after."""
    word, sep = r"\p{L}+", r"[^\p{L}\p{N}\n]{0,4}"
    before, after = (regexp_replace(lower(s), r"\h+", " ") for s in ("before", "after"))
    one_before = regexp_substr(before, lit(rf"(?<!\p{{L}}){word}+{sep}\z"))
    two_before = regexp_substr(before, lit(rf"(?<!\p{{L}}){word}+{sep}{word}+{sep}\z"))
    one_after = regexp_substr(after, lit(f"^{sep}{word}"))
    two_after = regexp_substr(after, lit(f"^{sep}{word}+{sep}{word}"))
    placeholder = lit("<ID>")
    return array_compact(
        array(
            concat(one_before, placeholder),
            concat(two_before, placeholder),
            concat(one_before, placeholder, one_after),
            concat(placeholder, two_after),
        )
    )


def _bootstrap(
    mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and the discovered values, each with a ``confidence``."""
    fixed_confidence = when(_is_seed(), 1.0).when(
        col("value").rlike(_NON_PII_PATTERN), 0.0
    )
    edges = materialize(
        mentions.select(explode(_lexical_patterns()).alias("pattern"), "value", "kind")
        .groupBy("pattern", "value")
        .agg(F.max(fixed_confidence).alias("fixed"))
    )
    candidate_edges = edges.filter(col("fixed").isNull())
    instances = credentials = materialize(
        _find_credential_values(mentions, config.labels)
    )
    for _ in range(config.iterations):
        scored_edges = edges.join(instances, "value", "left")
        instance_confidence = coalesce("fixed", "confidence", lit(0.0))
        # Materialize the aggregation so Spark can split the join if a frequent pattern skews it.
        patterns = materialize(
            scored_edges.groupBy("pattern")
            .agg(
                (_deterministic_sum(instance_confidence) / (count("*") + 1)).alias(
                    "confidence"
                ),
                count_if(instance_confidence > 0).alias("support"),
            )
            .filter(col("confidence") >= config.min_confidence)
            .filter(col("support") >= config.min_support)
        )
        prob_all_wrong = exp(_deterministic_sum(log1p(-col("confidence"))))
        instances = materialize(
            candidate_edges.join(patterns, "pattern")
            .groupBy("value")
            .agg((config.decay * (1 - prob_all_wrong)).alias("confidence"))
            .join(credentials, "value", "anti")
            .unionByName(credentials)
        )
    return patterns, instances


def _find_credential_values(mentions: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """Return each ``value`` assigned to a label (case-insensitive), with ``confidence`` 1."""
    label_regex = "|".join(map(re.escape, labels)) or "(?!)"
    assignment = rf"""(?iu)(?<!\p{{L}})(?:{label_regex})["']?\h*[=:]\h*["']?\z"""
    return (
        mentions.filter(
            col("before").rlike(assignment) & ~col("value").rlike(_NON_PII_PATTERN)
        )
        .select("value", lit(1.0).alias("confidence"))
        .distinct()
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that row order affects neither the result nor the threshold checks."""
    return F.sum(values.cast("decimal(18,9)")).cast("double")


def _collect_spans(mentions: DataFrame) -> DataFrame:
    """Collect sorted ``spans`` per document; ``covered`` is the maximum end of preceding spans."""
    rank = array_position(lit(list(KINDS)), col("kind"))
    preceding_window = (
        Window.partitionBy(*KEY)
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "rank", "end", "kind", "covered")
    return (
        mentions.withColumn("rank", rank)
        .withColumn("covered", coalesce(F.max("end").over(preceding_window), lit(0)))
        .groupBy(*KEY)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
