"""Detect personal data (PII) by bootstrapping context patterns, using only DataFrame operations.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and serve as
seeds. The words around each mention form patterns, such as ``call me at _``. Patterns and their
values form a bipartite graph that is scored iteratively: a pattern is trusted when most of its
values are known PII, and a value matching a trusted pattern is labelled as PII, which may in turn
make more patterns trusted.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from clicksieve.functions.arrays import bind, prefix_sums
from clicksieve.llm.columns import ROW_KEY, row_key, text_or_empty
from clicksieve.llm.skew import salted_join_aggregate, observed_salts
from clicksieve.sources.scratch import Store, materialize, workspace

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARS = 64
_Z_95 = 1.96


class Recognizer(NamedTuple):
    """A regex for one kind of PII, and a check validating its leftmost, non-overlapping matches."""

    pattern: str
    check: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_luhn_check(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""
    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted_digits = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    checksum = aggregate(
        weighted_digits, lit(0), lambda acc, n: acc + n + (n > 9).cast("int")
    )
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_candidate_identifier(value: Column) -> Column:
    return (length(value) >= 7) & (
        (length(_extract_digits(value)) >= 3) | value.contains("@")
    )


# Quantifiers are possessive and matches are anchored to the start of a run. The matches are the
# same, but this avoids quadratic time and stack overflows on very long runs of letters or digits.
SEED_RECOGNIZERS = {
    "email": Recognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": Recognizer(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address),
    "card": Recognizer(r"[0-9](?:[\x20-]?[0-9])++", _passes_luhn_check),
    "phone": Recognizer(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
# Candidate identifiers: tokens containing a digit or an @, or groups of digits.
_CANDIDATE_RECOGNIZER = Recognizer(
    r"(?<![\w./@-])(?=\(?[A-Za-z_./-]*+[0-9@])"
    r"(?:\(?[0-9]++\)?\x20(?=[0-9]))*+[\w@]++(?:[./-][\w@]++)*+",
    _is_candidate_identifier,
)
_RECOGNIZERS = SEED_RECOGNIZERS | {DISCOVERED_KIND: _CANDIDATE_RECOGNIZER}


def find_personal_data(
    docs: DataFrame, *, min_confidence: float = 0.5, iterations: int = 3
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each input row.

    Each span has ``kind``, ``start``, ``end`` and ``confidence``. Offsets are in code points and
    ``end`` is exclusive. Spans are sorted by kind, in ``SEED_RECOGNIZERS`` order, then by start.
    Seeds have confidence 1 and may overlap. Discovered values come last, with the kind
    ``identifier``, and are reported wherever in the corpus they do not overlap a seed.

    Texts are never truncated, and null or empty text has no spans. Duplicate rows and null ids are
    preserved; duplicates do not affect the scores. Other columns are ignored, and empty input
    returns no rows.

    Args:
        min_confidence: A pattern is trusted if, with 95% confidence, at least this fraction of its
            distinct values is known PII.
        iterations: Maximum number of bootstrapping iterations. More iterations improve recall but
            increase semantic drift from the seeds.
    """
    text = text_or_empty()
    all_mentions = flatten(
        array_compact(array(*(_extract_mentions(text, kind) for kind in _RECOGNIZERS)))
    )
    keyed_docs = docs.select("doc_id", "text").withColumns(row_key())
    with workspace(docs.sparkSession) as store:
        scanned_docs = store(
            keyed_docs.withColumn(
                "found", when(text.rlike("[0-9@]"), all_mentions)
            ).drop("text")
        )
        mentions = store(
            _drop_seed_overlaps(
                scanned_docs.select(*ROW_KEY, inline("found")).distinct()
            )
        )
        pii_values = bootstrap_personal_values(
            _build_pattern_graph(mentions), store, min_confidence, iterations
        )
        spans = _collect_spans(mentions, pii_values)
        empty_spans = array().cast(spans.schema["spans"].dataType)
        joined = scanned_docs.drop("found").join(spans, ROW_KEY, "left")
        return materialize(
            joined.select("doc_id", coalesce("spans", empty_spans).alias("spans"))
        )


def bootstrap_personal_values(
    graph: DataFrame, store: Store, min_confidence: float, iterations: int
) -> DataFrame:
    """Propagate confidence from the seeds and return each PII ``value`` with its ``confidence``.

    Args:
        graph: One row per distinct ``pattern`` and ``value``, with ``confidence`` 1 for a seed and
            0 otherwise. A discovered value inherits the confidence of its highest-scoring pattern.
    """
    graph, previous_count = store(graph), None
    for _ in range(iterations):
        trust = _wilson_lower_bound(avg("confidence"), F.count("*")).alias("trust")
        pattern_scores = graph.groupBy("pattern").agg(trust, observed_salts("value"))
        propagated_confidence = when(
            col("trust") >= min_confidence, F.round("trust", 6)
        )
        value_scores = (
            salted_join_aggregate(graph, pattern_scores, ["pattern"], "value")
            .groupBy("value")
            .agg(
                F.max(greatest("confidence", propagated_confidence)).alias(
                    "confidence"
                ),
                observed_salts("pattern"),
            )
        )
        graph = store(
            salted_join_aggregate(
                graph.drop("confidence"), value_scores, ["value"], "pattern"
            )
        )
        if (pii_edge_count := graph.filter("confidence > 0").count()) == previous_count:
            break
        previous_count = pii_edge_count
    return graph.filter("confidence > 0").select("value", "confidence").distinct()


def _extract_mentions(text: Column, kind: str) -> Column:
    """Extract mentions of one kind with their offsets and context, or null if there are none."""
    pattern, check = _RECOGNIZERS[kind]

    def build_mentions(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        mentions = transform(
            prefix_sums(segment_lengths),
            lambda end, i: struct(
                lit(kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )
        return F.filter(mentions, lambda mention: check(mention["value"]))

    return bind(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(
            exists(values, check),
            bind(split(text, pattern), lambda gaps: build_mentions(values, gaps)),
        ),
    )


def _drop_seed_overlaps(mentions: DataFrame) -> DataFrame:
    """Drop candidates that overlap a seed in the same document, and lowercase the values."""
    is_seed = col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy(*ROW_KEY)
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (prev_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    flagged = mentions.withColumns(
        {"stays": is_seed | ~overlaps, "value": lower("value")}
    )
    return flagged.filter("stays").drop("stays")


def _build_pattern_graph(mentions: DataFrame) -> DataFrame:
    """Build up to four pattern-value edges per mention from the two words on either side."""
    words_before, words_after = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    far_left, left = (try_element_at(words_before, lit(index)) for index in (-2, -1))
    right, far_right = (try_element_at(words_after, lit(index)) for index in (1, 2))
    patterns = array(
        concat(left, lit(" _")),
        concat(far_left, lit(" "), left, lit(" _")),
        concat(left, lit(" _ "), right),
        concat(lit("_ "), right, lit(" "), far_right),
    )
    edges = mentions.select(
        explode(patterns).alias("pattern"), "value", "kind"
    ).dropna()
    is_seed = F.max(col("kind") != DISCOVERED_KIND)
    return edges.groupBy("pattern", "value").agg(
        is_seed.cast("double").alias("confidence")
    )


def _wilson_lower_bound(p_hat: Column, count: Column) -> Column:
    z2_over_n = _Z_95**2 / count
    return (
        p_hat + z2_over_n / 2 - sqrt(z2_over_n * p_hat * (1 - p_hat) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)


def _collect_spans(mentions: DataFrame, pii_values: DataFrame) -> DataFrame:
    """Collect each document's seeds and mentions of known PII values into a sorted span array."""
    is_seed = col("kind") != DISCOVERED_KIND
    pii_lookup = (
        mentions.groupBy("value")
        .agg(observed_salts("id_hash"))
        .join(pii_values, "value")
    )
    rank = array_position(lit(list(_RECOGNIZERS)), col("kind")).alias("rank")
    confidence = when(is_seed, 1.0).otherwise(col("confidence")).alias("confidence")
    spans = sort_array(collect_list(struct(rank, "kind", "start", "end", confidence)))
    return (
        salted_join_aggregate(mentions, pii_lookup, ["value"], "id_hash", "left")
        .filter(is_seed | col("confidence").isNotNull())
        .groupBy(*ROW_KEY)
        .agg(transform(spans, lambda span: span.dropFields("rank")).alias("spans"))
    )
