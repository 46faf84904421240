from collections import Counter

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import random_text

COLUMNS = "doc_id long, text string, source string"
BENCHMARK_ITEM = random_text(25, 1000)


def create_data_dir(spark, path, rows):
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows, COLUMNS))
    docs.write.parquet(f"{path}/documents.parquet")
    benchmark = corpus.table(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (n, random_text(100, n + 2), "large" if n < 90 else None) for n in range(100)
    ]
    rejected_texts = [
        None,
        "",
        random_text(100, 500).upper(),
        clean_rows[95][1],
        f"{random_text(80, 501)} {BENCHMARK_ITEM}",
    ]
    rejected_texts.append(corpus.replace_words(clean_rows[96][1], 1, 1))
    rows = [
        *clean_rows,
        clean_rows[97],
        *((200 + n, text, None) for n, text in enumerate(rejected_texts)),
    ]
    result = corpus_pipeline.run(spark, create_data_dir(spark, tmp_path, rows))
    output_rows = result.collect()

    assert result.columns == [
        "doc_id",
        "text",
        "source",
        *corpus.CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    assert {row[:3] for row in output_rows} < set(clean_rows)
    assert {row.doc_id for row in output_rows} >= set(range(90, 100))
    assert Counter(row.source for row in output_rows) == {"large": 79, None: 21}
    assert len({(row.shard, row.slot) for row in output_rows}) == 100


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, create_data_dir(spark, tmp_path, [])).collect() == []
    )
