import random
import re

import numpy as np
import pytest

from clicksieve.llm import queries
from clicksieve.llm.cgk import find_closest_passage, sample_embedding_scheme
from clicksieve.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tests.llm import corpus
from tests.llm.corpus import random_text

ITEM_SCHEMA = "item_id long, text string"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_symbol != right_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(text, n_edits, rng):
    tokens = text.split()
    for pos in sorted(rng.sample(range(len(tokens)), n_edits), reverse=True):
        tokens[pos : pos + 1] = rng.choice([[], [f"n{pos}"], [f"n{pos}", tokens[pos]]])
    return " ".join(tokens)


def test_closest_passage_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(100):
        pattern, symbols = rng.integers(3, size=6), rng.integers(3, size=10)
        distance, start, end = find_closest_passage(pattern, symbols)
        passages = [symbols[a:b].tolist() for a in range(11) for b in range(a, 11)]
        assert distance == min(
            edit_distance(pattern.tolist(), passage) for passage in passages
        )
        assert distance == edit_distance(pattern.tolist(), symbols[start:end].tolist())


def test_signature_collision_rate_decreases_with_edit_distance():
    rng = np.random.default_rng(2)
    original = rng.integers(1, 2**64, size=60, dtype=np.uint64)
    variants = [
        np.delete(original, indices)[:40] for indices in ([], [], [20], range(3, 40, 6))
    ]
    starts = np.arange(5) * 40
    symbols = np.concatenate([*variants, original[::-1]])
    signatures = sample_embedding_scheme(40, 200, rng).signatures(
        symbols, starts, starts + 40
    )
    identical, one_edit, several_edits, unrelated = (
        signatures[:, 1:] == signatures[:, :1]
    ).mean(axis=0)
    assert identical == 1 > one_edit > several_edits > unrelated == 0


@pytest.mark.parametrize("block_bytes", [10**6, 40_000])
def test_finds_only_copies_within_edit_tolerance(spark, block_bytes):
    rng = random.Random(3)
    items = [
        random_text(rng.choice([8, 15, 24, 26, 60, 900]), seed) for seed in range(40)
    ]
    positives = [
        apply_random_edits(item, len(item.split()) // 5, rng) for item in items * 10
    ]
    negatives = [
        corpus.replace_words(item, len(item.split()) // 5 + 1, 1) for item in items
    ]
    texts = [
        f"{random_text(n % 9, 1000 + n)} {passage} {random_text(n % 7, 2000 + n)}"
        for n, passage in enumerate(positives + negatives)
    ]
    benchmark = corpus.table(spark, enumerate(items), ITEM_SCHEMA)
    leaks = find_leaks(
        corpus.documents(spark, texts),
        benchmark,
        LeakSearchConfig(block_bytes=block_bytes),
    )
    actual = {(row.doc_id, row.item_id) for row in leaks.collect()}
    assert actual <= {(doc_id, doc_id % 40) for doc_id in range(400)}
    assert len(actual) >= 0.98 * 400


@pytest.mark.parametrize(
    "shape", ["deleted", "inserted", "replaced", "head", "tail", "scattered"]
)
def test_leaks_match_brute_force_for_each_edit_pattern(spark, shape):
    rng = random.Random(4)
    items = [corpus.words(size, size) for size in (6, 10, 15, 24, 35, 55, 68, 140)]
    texts = []
    # Synthetic edited copies: ten of each item at the edit tolerance, and two beyond it.
    for i, item in enumerate(items * 12):
        n_edits = len(item) // 5 + (i >= 80)
        pos = rng.randrange(1, len(item) - n_edits)
        new_words = [f"n{n}" for n in range(n_edits)]
        prefix = corpus.words(20, 1000 + i)
        suffix = corpus.words(20, 2000 + i)
        variants = {
            "deleted": prefix + item[:pos] + item[pos + n_edits :] + suffix,
            "inserted": prefix + item[:pos] + new_words + item[pos:] + suffix,
            "replaced": prefix
            + item[:pos]
            + new_words
            + item[pos + n_edits :]
            + suffix,
            "head": item[n_edits:] + suffix,
            "tail": prefix + item[:-n_edits],
            "scattered": apply_random_edits(" ".join(item), n_edits, rng).split(),
        }
        texts.append(variants[shape])
    expected = {
        (doc_id, item_id, n_edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (n_edits := find_closest_passage(np.array(item), np.array(text))[0])
        <= len(item) // 5
    }
    benchmark = corpus.table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    leaks = find_leaks(corpus.documents(spark, map(" ".join, texts)), benchmark)
    actual = {row[:3] for row in leaks.collect()}
    assert len(expected) >= 80
    assert actual == expected, f"found {len(actual)} of {len(expected)}"


def test_finds_short_items_and_items_without_spaces(spark):
    # The questions and their surrounding text are synthetic.
    chinese = (
        "一列火车从甲地开往乙地，每小时行驶八十公里，三小时后到达，两地相距多少公里？"
    )
    thai = "รถไฟขบวนนี้ใช้เวลาเดินทางนานเท่าไร"
    short_item = "Which enzyme phosphorylates cytoplasmic glucose"
    greeting = "สวัสดีครับ"
    texts = [
        f"请看题目{chinese}答案如下",
        f"请看题目{chinese.replace('火车', '汽车').replace('行驶', '走')}",
        f"คำถาม{thai}ตอบ",
        f"Quiz: {short_item.upper()}?",
        short_item.replace("enzyme", "protein"),
        f"yes {greeting} 一列火车",
    ]
    benchmark = corpus.table(
        spark, enumerate([chinese, thai, short_item, greeting, "yes"]), ITEM_SCHEMA
    )
    assert set(find_leaks(corpus.documents(spark, texts), benchmark).collect()) == {
        (0, 0, 0, 4, 3 + len(chinese)),
        (1, 0, 3, 4, 2 + len(chinese)),
        (2, 1, 0, 5, 5 + len(thai)),
        (3, 2, 0, 6, 6 + len(short_item)),
    }


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = random_text(20, 1)
    prefix = f"😀 {random_text(80_000, 2)}\n"
    reformatted_item = item.upper().replace(" ", ",\n ")
    rows = [(1, prefix + reformatted_item), (2, item), (2, item), (None, item)]
    rows += [(3, None), (4, ""), (None, "yes it is"), (5, item[:60]), (6, item[60:])]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows)).coalesce(1)
    benchmark = corpus.table(
        spark, [(8, item), (7, item), (1, None), (2, ""), (3, "yes")], ITEM_SCHEMA
    )

    assert set(find_leaks(docs, benchmark).collect()) == {
        (1, 7, 0, len(prefix), len(prefix + reformatted_item)),
        (2, 7, 0, 0, len(item)),
        (None, 7, 0, 0, len(item)),
    }
    assert drop_contaminated(docs, benchmark).collect() == docs.collect()[4:]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert find_leaks(docs.limit(0), benchmark).collect() == []


def test_report_flags_documents_containing_benchmark_items(spark, medium_data):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = [normalize_text(row) for row in corpus.read_rows(medium_data, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in corpus.read_rows(medium_data, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.contamination_report(spark, medium_data).collect()
    assert len(rows) == len(texts) and exact_match_ids
    assert {row.doc_id for row in rows if row.fewest_edits == 0} == exact_match_ids
    assert sum(row.contaminated for row in rows) <= 1.2 * len(exact_match_ids)
