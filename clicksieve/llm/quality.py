"""Apply quality rules as a short-circuit cascade, using only DataFrame expressions.

Each rule is profiled on a sample to measure its runtime and the documents it rejects. Rules are
then ordered by rejections per second, and evaluation stops at the first rule that rejects a
document. The order affects only the cost, never which documents are kept.
"""

import functools
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clicksieve.functions.arrays import bind
from clicksieve.llm.columns import WORD_PATTERN, text_or_empty, extract_words
from clicksieve.llm.sampling import bounded_sample
from clicksieve.sources.scratch import cached

SAMPLE_ROWS = 1000
_MIN_RULE_SECONDS = 0.005


class Rule(NamedTuple):
    """A named rejection predicate over :func:`text_metrics`. A null result counts as a pass."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


class RuleProfile(NamedTuple):
    """A rule's runtime on a sample and the ids of the sampled rows it rejected."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 2 * m["n_repeat_words"] > m["n_words"]
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule(
        "repeated_lines",
        lambda m: (m["n_dup_lines"] >= 3) & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    ),
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 12 * m["n_words"]),
    ),
    Rule("few_letters", lambda m: 2 * m["n_non_letters"] > m["word_chars"]),
    Rule("shouting", lambda m: 5 * m["n_capitals"] > 2 * m["word_chars"]),
)


def text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Build the metric expressions for a text. Each is evaluated only if a rule or report uses it.

    ``n_words`` counts tokens separated by ASCII whitespace, and ``word_chars`` their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by any word trigram that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _length_without(text, "[^#*$%&|<>]+"),
        "n_non_letters": _length_without(text, r"[a-z\x20\x09-\x0D\p{L}\p{M}]+"),
        "n_capitals": _length_without(text, r"\P{Lu}+"),
        "n_lines": size(lines),
        "n_dup_lines": bind(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = ("n_words",),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the metrics in ``report``, ``rejected_by`` and ``kept`` for each row.

    ``rejected_by`` is the first failing rule in the profiled order, so it may differ between runs
    for a text that fails several rules. Null text is treated as empty and long text is never
    truncated. Rows are evaluated independently, so duplicate rows and null ids are preserved.
    Other columns are ignored, and empty input returns no rows.
    """
    cascade = plan_cascade(docs, rules, sample_rows)
    text = text_or_empty()

    def assess(words: Column) -> Column:
        metric_exprs = text_metrics(text, words)

        def add_rejected_by(report_metrics: Column) -> Column:
            metrics = metric_exprs | {name: report_metrics[name] for name in report}
            return report_metrics.withField(
                "rejected_by", first_rejection(cascade, metrics)
            )

        return bind(
            struct(*(metric_exprs[name].alias(name) for name in report)),
            add_rejected_by,
        )

    assessed = docs.select("doc_id", inline(array(bind(extract_words(text), assess))))
    return assessed.withColumn("kept", col("rejected_by").isNull())


def filter_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged and without a shuffle."""
    cascade = plan_cascade(docs, rules, sample_rows)
    text = text_or_empty()
    rejected_by = bind(
        extract_words(text),
        lambda words: first_rejection(cascade, text_metrics(text, words)),
    )
    return docs.filter(rejected_by.isNull())


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> list[Rule]:
    """Order the rules to minimise cost, based on profiling at most ``sample_rows`` documents."""
    sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", sample_rows)
    return order_rules(profile_rules(sample, rules))


def profile_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[RuleProfile]:
    """Profile each rule separately on a bounded sample, subtracting the runtime of a no-op job."""
    tokenized = sample.select(
        monotonically_increasing_id().alias("number"),
        text_or_empty().alias("text"),
        extract_words(text_or_empty()).alias("words"),
    )
    metrics = text_metrics(col("text"), col("words"))

    def profile_predicate(predicate: Column) -> tuple[float, frozenset[int]]:
        query = tokenized.select("number", predicate)
        start_time = time.perf_counter()
        results = query.collect()
        return time.perf_counter() - start_time, frozenset(
            row_id for row_id, is_rejected in results if is_rejected
        )

    with cached(tokenized):
        tokenized.count()
        runs = [profile_predicate(rule.rejects(metrics)) for rule in rules]
        baseline_seconds, _ = profile_predicate(lit(False))
    return [
        RuleProfile(rule, max(seconds - baseline_seconds, _MIN_RULE_SECONDS), rejected)
        for rule, (seconds, rejected) in zip(rules, runs, strict=True)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Greedily order rules by additional rejections per second, breaking ties by lowest runtime.

    Only rows that pass the earlier rules are counted, so a rule is ranked lower when a cheaper one
    rejects the same documents.
    """
    remaining, rejected_ids, ordered_rules = list(profiles), frozenset(), []
    while remaining:
        best = max(
            remaining,
            key=lambda p: (len(p.rejected - rejected_ids) / p.seconds, -p.seconds),
        )
        remaining.remove(best)
        rejected_ids |= best.rejected
        ordered_rules.append(best.rule)
    return ordered_rules


def first_rejection(cascade: Sequence[Rule], metrics: Mapping[str, Column]) -> Column:
    """Return the name of the first failing rule, or null. Later rules are not evaluated."""
    return functools.reduce(
        lambda acc, rule: when(rule.rejects(metrics), rule.name).otherwise(acc),
        reversed(cascade),
        lit(None).cast("string"),
    )


def _length_without(text: Column, pattern: str) -> Column:
    return length(regexp_replace(text, pattern, ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent.

    All trigrams are first sorted as longs that pack a hash and a position. Only those with
    matching hashes are sorted again as strings, which is much slower but makes the count exact.
    """

    def get_trigram(pos: Column) -> Column:
        return concat_ws(" ", F.slice(words, pos, 3))

    packed_hashes = transform(
        sequence(lit(1), size(words) - 2),
        lambda pos: shiftleft(xxhash64(get_trigram(pos)), 32).bitwiseOR(pos),
    )
    candidate_positions = transform(
        _find_duplicates_by_key(packed_hashes, lambda packed: shiftright(packed, 32)),
        lambda packed: packed.bitwiseAND(2**32 - 1).cast("int"),
    )
    candidates = transform(
        candidate_positions,
        lambda pos: struct(get_trigram(pos).alias("phrase"), pos.alias("at")),
    )
    duplicate_positions = _find_duplicates_by_key(
        candidates, lambda trigram: trigram["phrase"]
    )["at"]
    covered_positions = flatten(
        transform(duplicate_positions, lambda pos: array(pos, pos + 1, pos + 2))
    )
    return size(array_distinct(covered_positions))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. The items must naturally sort by that key."""
    return bind(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        ),
    )
