import re
from collections import Counter

from pyspark.sql.functions import lit, raise_error

from clicksieve.llm import quality, queries
from clicksieve.llm.quality import Rule, RuleProfile
from tests.llm import corpus
from tests.llm.corpus import WORD, documents, random_text

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def test_metrics_match_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\n\nx\n \n \nx \nx",
    ]
    texts += ["😀 é b\x0bc\x0cd\re <#>", random_text(60_000, 1) + " p q r s p q r"]
    assessed_df = quality.assess_quality(documents(spark, texts), report=METRICS)
    assert not corpus.uses_python_udf(assessed_df)
    for row in assessed_df.collect():
        assert [row[name] for name in METRICS] == reference_metrics(texts[row.doc_id])
        assert row.kept == (row.doc_id == len(texts) - 1)


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = random_text(80, 2)
    text_by_rule = {
        "too_short": random_text(49, 3),
        "repeated_phrases": " ".join([random_text(20, 4)] * 4),
        "symbols": clean_text.replace(" ", "# "),
        "repeated_lines": "".join(
            f"{random_text(12, seed)}\nmore\n" for seed in range(8)
        ),
        "word_length": " ".join(word * 5 for word in clean_text.split()),
        "few_letters": " ".join(str(number**3) for number in range(100, 180)),
        "shouting": clean_text.upper(),
        None: random_text(50, 5),
    }
    rows = (
        quality.assess_quality(documents(spark, text_by_rule.values()))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected_by for row in rows] == list(text_by_rule)


def test_rules_are_ordered_by_new_rejections_per_second():
    def make_profile(name, seconds, rejected_ids):
        return RuleProfile(Rule(name, None), seconds, frozenset(rejected_ids))

    profiles = [
        make_profile("idle", 3, []),
        make_profile("slow", 10, range(10, 30)),
        make_profile("shadowed", 2, range(9)),
        make_profile("sharp", 1, range(10)),
    ]
    order = [rule.name for rule in quality.order_rules(profiles)]
    assert order == ["sharp", "slow", "shadowed", "idle"]


def test_cascade_starts_with_rule_that_rejects_the_sample(spark):
    docs = documents(spark, [random_text(60, seed).upper() for seed in range(20)])
    assert quality.plan_cascade(docs, quality.RULES, 10)[0].name == "shouting"


def test_cascade_short_circuits_after_first_rejection(spark):
    cascade = [
        Rule("all", lambda m: lit(True)),
        Rule("never", lambda m: raise_error("no") > 0),
    ]
    assert (
        spark.range(1).select(quality.first_rejection(cascade, {})).first()[0] == "all"
    )


def test_filter_preserves_passing_rows_and_columns(spark):
    rows = [
        (1, random_text(60, 1)),
        (1, random_text(60, 1)),
        (None, random_text(70, 2)),
        (2, None),
        (3, "short"),
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))
    assert quality.filter_quality(docs).collect() == docs.collect()[:3]
    assert quality.filter_quality(docs.limit(0)).collect() == []


def test_report_matches_reference_metrics_and_labels(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"] for row in corpus.read_rows(medium_data, "documents")
    }
    labels = {
        row["doc_id"]: row["quality"] for row in corpus.read_rows(medium_data, "labels")
    }
    rows = queries.quality_report(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [row[name] for name in METRICS] == reference_metrics(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (
            not row.base_failed and bool(labels.get(row.doc_id, row.kept))
        )
