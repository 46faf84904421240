import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clicksieve.llm import queries
from clicksieve.llm.components import connected_components
from clicksieve.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from clicksieve.llm.set_sketch import (
    JointLikelihood,
    ParityBound,
    merge,
    parity,
    sketch,
)
from clicksieve.llm.shingles import SimilarityConfig
from clicksieve.sources.scratch import workspace
from tests.llm import corpus
from tests.llm.corpus import random_text, replace_words

ELEMENTS = np.random.default_rng(1).integers(2**64, size=4000, dtype=np.uint64)


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def reference_duplicate_clusters(texts, shingle_size, threshold_pct):
    inverted_index = defaultdict(list)
    sizes = {}
    edges = []
    for doc_id, text in texts.items():
        words = corpus.WORD.findall((text or "").encode().lower().decode())
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        shingles = {tuple(words[start : start + shingle_size]) for start in starts}
        sizes[doc_id] = len(shingles)
        for other_id, overlap in Counter(
            o for shingle in shingles for o in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + sizes[other_id] - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    roots = reference_connected_components(texts, edges)
    return sorted((n, sizes[n], root, n == root) for n, root in roots.items())


def build_sketch(elements, n_registers=2000):
    return sketch(elements, np.array([0]), n_registers)


def test_merged_sketches_equal_sketch_of_union():
    merged = merge(build_sketch(ELEMENTS[:300]), build_sketch(ELEMENTS[200:900]))
    assert (merged == build_sketch(ELEMENTS[:900])).all()


@pytest.mark.parametrize(
    "start, end", [(0, 1000), (80, 1080), (500, 3000), (0, 400), (1000, 2000)]
)
def test_maximum_likelihood_estimate_approximates_jaccard(start, end):
    left, right = ELEMENTS[:1000], ELEMENTS[start:end]
    jaccard = len(np.intersect1d(left, right)) / len(np.union1d(left, right))
    sizes = np.array([[len(left)], [len(right)]])
    estimate = JointLikelihood(
        build_sketch(left), build_sketch(right), *sizes
    ).estimate()
    assert estimate == pytest.approx(jaccard, abs=0.025)


def test_parity_bound_never_exceeds_symmetric_difference():
    ends = np.array([3, 250, 260, 500, 520, 1000, 1030, 4000])
    left, right = np.triu_indices(len(ends), 1)
    bound = ParityBound([parity(ELEMENTS[:end]) for end in ends]).differing(left, right)
    true_diff = ends[right] - ends[left]
    assert (bound <= true_diff).all() and (
        bound[true_diff <= 30] >= 0.8 * true_diff[true_diff <= 30]
    ).all()


def test_finds_connected_components_across_partitions(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*zip(chain, chain[1:], strict=False), *((n, 999) for n in range(100, 300))]
    edges += [(400, 401), (401, 400), (402, 402)]
    with workspace(spark) as store:
        components_df = connected_components(
            corpus.table(spark, edges, "a long, b long"), store, 60
        )
        roots = reference_connected_components(
            {node for edge in edges for node in edge}, edges
        )
        assert sorted(components_df.collect()) == sorted(
            x for x in roots.items() if x[0] != x[1]
        )


def test_large_clusters_chains_and_edge_cases_match_brute_force(spark):
    base = random_text(150, 1)
    passage = random_text(100, 2)
    texts = [replace_words(base, 1 + seed % 6, seed) for seed in range(150)] + [
        random_text(90, 3)
    ] * 200
    texts += [f"{passage} {random_text(6 + seed % 9, seed + 50)}" for seed in range(60)]
    chain_words = corpus.words(400, 4)
    texts += [" ".join(chain_words[start : start + 102]) for start in range(0, 290, 8)]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE ",
        "one two",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    texts += [
        random_text(22, 5),
        random_text(19, 5),
        random_text(22, 6),
        random_text(18, 6),
    ]
    texts += [random_text(30_000, 7), replace_words(random_text(30_000, 7), 500, 1)]
    random.Random(2).shuffle(texts)
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    clusters_df = find_near_duplicates(docs, SimilarityConfig(3, 85), block_rows=8)
    assert sorted(clusters_df.collect()) == reference_duplicate_clusters(
        dict(enumerate(texts)), 3, 85
    )


def test_keeps_one_row_per_cluster(spark):
    text = random_text(200, 1)
    rows = [(1, text), (None, text), (4, None), (5, None), (6, random_text(200, 2))]
    rows += [
        (6, random_text(200, 3)),
        (1, text),
        (2, text),
        (3, replace_words(text, 2, 1)),
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(docs.collect()[:6])


def test_sample_data_clusters_match_brute_force(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"] for row in corpus.read_rows(medium_data, "documents")
    }
    clusters_df = queries.near_duplicate_classes(spark, medium_data)
    assert sorted(clusters_df.collect()) == reference_duplicate_clusters(texts, 3, 85)
