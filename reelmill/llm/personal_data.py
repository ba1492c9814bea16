"""Detect personal data (PII) with rules, then bootstrap context patterns from the matches to find more.

Identifiers that pass a strict rule are the seeds. Every candidate identifier is linked to its context patterns,
such as ``call me on _``, forming a bipartite graph of patterns and instances. A pattern's confidence is the
fraction of its instances that are known; an instance's is the probability that at least one of its trusted
patterns is correct. The two are updated alternately until no new instances are found. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    forall,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    product,
    regexp_extract_all,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelmill.functions.evaluation import let
from reelmill.llm.corpus import document_id, text_or_empty
from reelmill.llm.expressions import find_matches_with_offsets
from reelmill.operators.joins import HotKeys
from reelmill.sources.workspace import stage_as_parquet

# Smoothing pseudo-count of unknown instances added to every pattern, so a few chance hits do not make it trusted.
PRIOR_MISSES = 2

CONTEXT_WINDOW_CHARS = 48
MIN_IDENTIFIER_LENGTH = 6

# Matches digit groups, or a word containing a digit, underscore or at sign, plus any segments joined by separators.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}._@+-])"
    r"(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9])*+|(?=[A-Za-z.+-]*+(?:[0-9@_]| ?[\[(]at[\])]))[A-Za-z])"
    r"[A-Za-z0-9]*+(?:(?:[._%+@:/-]{1,2}| ?[\[(](?:at|dot)[\])] ?)[A-Za-z0-9]++)*+"
)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Seeds must match ``rule`` and pass ``is_valid``. ``sign`` is a prefilter regex: texts that do not match it
    contain no seeds. Values discovered by bootstrapping must match ``shape``.
    """

    rule: str
    is_valid: Callable[[Column], Column]
    sign: str
    shape: str


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _is_card_number(value: Column) -> Column:
    luhn_terms = transform(
        reverse(_extract_digits(value)),
        lambda d, i: d + i % 2 * (d - 9 * (d > 4).cast("int")),
    )
    return size(_extract_digits(value)).between(16, 19) & (
        aggregate(luhn_terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


# Quantifiers are possessive and matches start only at the beginning of a run. This does not change the matches,
# but keeps matching time linear and stack depth constant on runs of any length.
PII_TYPES = {
    "email": PiiType(
        rule=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=lambda value: lit(True),
        sign="@",
        shape=r"@|[\[(]at[\])]",
    ),
    "ip": PiiType(
        rule=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_valid=lambda value: forall(
            split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
        sign="[0-9]",
        shape=r"^[0-9A-Fa-f]++(?:[.:]{1,2}[0-9A-Fa-f]++){2,8}+$",
    ),
    "card": PiiType(
        rule=r"[0-9](?:[ -]?[0-9])++",
        is_valid=_is_card_number,
        sign="[0-9]",
        shape=r"^[0-9](?:[ .-]?[0-9Xx]){11,18}$",
    ),
    "phone": PiiType(
        rule=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=lambda value: size(_extract_digits(value)).between(8, 15),
        sign=r"\+",
        shape=r"^[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}$",
    ),
}


@dataclass(frozen=True)
class PiiResult:
    """``documents`` holds each row's spans, ``patterns`` the trusted patterns and ``instances`` all known values."""

    documents: DataFrame
    patterns: DataFrame
    instances: DataFrame


def detect_pii(
    documents: DataFrame, seeds: DataFrame | None = None, threshold: float = 0.7
) -> PiiResult:
    """Find the PII spans in each document's full text, trusting patterns with a confidence of at least ``threshold``.

    ``seeds`` optionally adds known identifiers (``value``, ``kind``), including new kinds. Each output row has a
    ``doc_id`` and ``spans`` of ``kind``, ``start``, ``end`` (code points, end exclusive), ``confidence`` and
    ``by_rule``, sorted by kind in ``PII_TYPES`` order, then by start. Rule matches are always kept; a discovered
    value is marked wherever it does not overlap one. Null and empty texts have no spans. Duplicate rows get the
    same spans and add no evidence. Other columns are ignored, and empty input produces empty output.
    """
    text = text_or_empty()
    scanned = documents.select(
        monotonically_increasing_id().alias("row"),
        document_id(),
        concat(*[_find_rule_spans(text, name) for name in PII_TYPES]).alias("ruled"),
        _extract_mentions(text).alias("mentions"),
    )
    scanned = stage_as_parquet(scanned, "mentions")
    mentions = scanned.select("row", inline("mentions"))

    known_values = mentions.select(
        "value", _classify_by_rule(col("value")).alias("kind")
    )
    known_values = (
        known_values
        if seeds is None
        else known_values.unionByName(seeds.select("value", "kind"))
    )
    edges = mentions.select("value", explode("patterns").alias("pattern")).distinct()
    patterns, instances = _bootstrap_patterns(
        edges, known_values.dropna().withColumn("confidence", lit(1.0)), threshold
    )

    hot_values = HotKeys.among(mentions.groupBy("value").count(), "value", "count")
    learned_mentions = hot_values.join(mentions, instances, spread_by="row").filter(
        _classify_by_rule(col("value")).isNull()
    )
    span = struct("kind", "start", "end", "confidence", lit(False).alias("by_rule"))
    joined = scanned.join(
        learned_mentions.groupBy("row").agg(collect_list(span).alias("learnt")),
        "row",
        "left",
    )
    learned_spans = F.filter(
        coalesce("learnt", array()),
        lambda learned: ~exists(
            "ruled",
            lambda rule_span: (rule_span["start"] < learned["end"])
            & (learned["start"] < rule_span["end"]),
        ),
    )
    return PiiResult(
        joined.select(
            "doc_id", _sort_spans(concat("ruled", learned_spans)).alias("spans")
        ),
        patterns,
        instances,
    )


def _bootstrap_patterns(
    edges: DataFrame, seeds: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the known instances, each with its ``kind`` and ``confidence``."""

    def select_best_kind(candidates: DataFrame) -> DataFrame:
        best = candidates.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        return stage_as_parquet(
            best.select("value", "best.kind", "best.confidence"), "instances"
        )

    edges = stage_as_parquet(edges, "contexts")
    degrees = stage_as_parquet(edges.groupBy("pattern").count(), "degrees")
    hot_patterns = HotKeys.among(degrees, "pattern", "count")
    hot_values = HotKeys.among(edges.groupBy("value").count(), "value", "count")
    instances = seeds = select_best_kind(seeds)
    while True:
        hits = hot_values.join(edges, instances, spread_by="pattern").groupBy(
            "pattern", "kind"
        )
        # Sum as decimals so the result does not depend on row order.
        hits = hits.agg(
            F.sum(col("confidence").cast("decimal(7,6)")).cast("double").alias("hits")
        )
        confidence = (col("hits") / (col("count") + PRIOR_MISSES)).alias("confidence")
        patterns = hits.join(degrees, "pattern").select("pattern", "kind", confidence)
        patterns = stage_as_parquet(
            patterns.filter(col("confidence") >= threshold), "patterns"
        )

        candidates = (
            hot_patterns.join(edges, patterns, spread_by="value")
            .filter(_matches_pii_format())
            .groupBy("value", "kind")
        )
        candidates = candidates.agg(
            F.round(1 - product(1 - col("confidence")), 6).alias("confidence")
        )
        previous_instances = instances
        instances = select_best_kind(seeds.unionByName(candidates))
        if instances.count() <= previous_instances.count():
            return patterns, instances


def _prefilter_text(text: Column, required_pattern: str) -> Column:
    return when(text.rlike(required_pattern), text).otherwise("")


def _find_rule_spans(text: Column, type_name: str) -> Column:
    pii_type = PII_TYPES[type_name]
    matches = find_matches_with_offsets(
        _prefilter_text(text, pii_type.sign), pii_type.rule
    )
    valid_matches = F.filter(matches, lambda match: pii_type.is_valid(match["value"]))
    spans = transform(
        valid_matches,
        lambda match: struct(
            lit(type_name), match["start"], match["end"], lit(1), lit(True)
        ),
    )
    return spans.cast(
        "array<struct<kind: string, start: int, end: int, confidence: double, by_rule: boolean>>"
    )


def _extract_mentions(text: Column) -> Column:
    """Extract a text's candidate identifiers, each with its context ``patterns``: up to three words before, one after."""

    def tokenise(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)

    def build_patterns(before: Column, after: Column) -> Column:
        def left_ngram(n: int) -> Column:
            return when(size(before) >= n, array_join(F.slice(before, -n, n), " "))

        two_sided = concat(left_ngram(1), lit(" _ "), get(after, 0))
        return array_compact(
            array(*[concat(left_ngram(n), lit(" _")) for n in (1, 2, 3)], two_sided)
        )

    def to_mention(match: Column) -> Column:
        context_chars = lit(CONTEXT_WINDOW_CHARS)
        before = tokenise(right(match["before"], context_chars))
        after = tokenise(left(match["after"], context_chars))
        patterns = let(before, lambda preceding: build_patterns(preceding, after))
        return match.withField("patterns", patterns).dropFields("before", "after")

    candidates = find_matches_with_offsets(
        _prefilter_text(text, r"[0-9@_\[(]"), _CANDIDATE_PATTERN
    )
    return transform(
        F.filter(
            candidates, lambda match: length(match["value"]) >= MIN_IDENTIFIER_LENGTH
        ),
        to_mention,
    )


def _classify_by_rule(value: Column) -> Column:
    cases = [
        when(value.rlike(rf"\A{pii_type.rule}\z") & pii_type.is_valid(value), name)
        for name, pii_type in PII_TYPES.items()
    ]
    return coalesce(*cases)


def _matches_pii_format() -> Column:
    """Check whether ``value`` matches the format of its ``kind``. Custom kinds from the caller's seeds always match."""
    cases = [
        when(col("kind") == name, col("value").rlike(pii_type.shape))
        for name, pii_type in PII_TYPES.items()
    ]
    return coalesce(*cases, lit(True))


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        type_rank = array_position(lit(list(PII_TYPES)), span["kind"])
        return struct(type_rank == 0, type_rank, span.alias("span"))

    return sort_array(transform(spans, add_sort_key))["span"]
