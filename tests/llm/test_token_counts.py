import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicksieve.llm import queries
from clicksieve.llm.token_counts import (
    DEFAULT_VOCABULARY,
    count_tokens,
    load_merges,
    token_counts,
)
from tests.llm import corpus

PIECES = [
    *"''stmdS1٣!é😀中\x00",
    "re",
    "ve",
    "ll",
    "aa",
    "the",
    "<|endoftext|>",
    "<|endof",
]
PIECES += [*"   \n\t\x1c\x85  ​"]


@pytest.fixture(scope="module")
def merges():
    return load_merges()


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map("".join) | st.text(), min_size=1))
def test_token_counts_match_reference_tokenizer(merges, library, texts):
    assert token_counts(texts, merges).tolist() == [library(text) for text in texts]


def test_token_counts_match_reference_across_unicode_scripts(merges, library):
    code_points = [cp for cp in range(0, 0x34000, 37) if not 0xD800 <= cp < 0xE000]
    texts = ["a{0}'s 1{0}1  {0}".format(chr(cp)) for cp in code_points]
    assert token_counts(texts, merges).tolist() == [library(text) for text in texts]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_merges(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_handles_edge_case_rows(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "twice"),
        (3, "twice"),
        (4, "a" * 50_001),
    ]
    rows += [
        (5, corpus.random_text(5000, 1).replace(" ", "")),
        (6, " " * 999 + "=" * 1001),
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))
    expected = [
        (doc_id, len((text or "").encode()), library(text)) for doc_id, text in rows
    ]
    assert Counter(map(tuple, count_tokens(docs).collect())) == Counter(expected)
    assert count_tokens(docs.limit(0)).collect() == []


def test_report_matches_reference_tokenizer(spark, medium_data, library):
    texts = {
        row["doc_id"]: row["text"] for row in corpus.read_rows(medium_data, "documents")
    }
    rows = queries.token_report(spark, medium_data).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        n: library(t) for n, t in texts.items()
    }
    assert all(row.over_limit == (row.n_tokens > 1024) for row in rows)
