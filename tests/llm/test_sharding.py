import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from clicksieve.llm import queries
from clicksieve.llm.sharding import assign_shards, assign_least_loaded, write_shards
from tests.llm import corpus


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def loads(rows):
    load_by_shard = Counter()
    for row in rows:
        load_by_shard[row.shard] += row.size
    return sorted(load_by_shard.values())


def test_assigns_each_size_to_least_loaded_shard():
    assert assign_least_loaded([7, 5, 4, 3, 3], [0, 0]) == [0, 1, 1, 0, 1]
    assert assign_least_loaded([2, 2, 2], [3, 0, 0], turn=2) == [2, 1, 2]


def test_balances_remaining_shards_when_one_group_is_skewed(spark):
    rng = random.Random(1)
    rows = [(doc_id, "crowded", 50) for doc_id in range(3000)]
    rows += [
        (doc_id, f"g{doc_id // 2}", rng.randint(1, 100)) for doc_id in range(3000, 9000)
    ]
    docs = corpus.table(spark, rows, "doc_id long, name string, size long")
    options = {"group": col("name"), "size": col("size"), "groups_per_slice": 400}
    sharded_rows = assign_shards(docs, 8, **options).collect()

    assert_contiguous_slots(sharded_rows)
    assert len({(row.name, row.shard) for row in sharded_rows}) == 3001
    *other_loads, skewed_load = loads(sharded_rows)
    assert (
        skewed_load == 150_000
        and len(other_loads) == 7
        and other_loads[-1] - other_loads[0] < 100
    )
    assert sorted(assign_shards(docs.repartition(5), 8, **options).collect()) == sorted(
        sharded_rows
    )


@pytest.mark.parametrize("shards", [16, 100])
def test_multi_slice_loads_match_global_greedy_schedule(spark, shards):
    rng = random.Random(2)
    sizes = [rng.randint(0, 200) for _ in range(35_000)] + [77] * 5000
    sizes += [rng.randint(2000, 4000) for _ in range(200)]
    docs = corpus.table(spark, enumerate(sizes), "doc_id long, size long")
    options = {"group": col("doc_id"), "size": col("size"), "groups_per_slice": 200}
    sharded_rows = assign_shards(docs, shards, **options).collect()

    expected = [0] * shards
    for size in sorted(sizes, reverse=True):
        expected[expected.index(min(expected))] += size
    actual = loads(sharded_rows)
    assert actual == sorted(expected), f"loads from {actual[0]} to {actual[-1]}"
    assert len(sharded_rows) == len(sizes)
    assert_contiguous_slots(sharded_rows)


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, None),
        (3, ""),
        (None, None),
        (4, "b" * 10**6),
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))
    sharded_df = assign_shards(docs.withColumn("Shard", lit("old")), 3)
    sharded_rows = sharded_df.collect()
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert Counter(row[:-2] for row in sharded_rows) == Counter(
        map(tuple, docs.collect())
    )
    assert sorted(Counter(row.shard for row in sharded_rows).values()) == [1, 3, 3]
    assert assign_shards(docs.limit(0)).collect() == []

    write_shards(sharded_df.select("shard", "slot"), str(tmp_path / "shards"))
    for shard, count in Counter(row.shard for row in sharded_rows).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_manifest_is_balanced_and_colocates_identical_texts(spark, medium_data):
    input_rows = corpus.read_rows(medium_data, "documents")
    texts = {row["doc_id"]: row["text"].encode() for row in input_rows}
    rows = queries.shard_manifest(spark, medium_data).collect()
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert len(loads(rows)) == 16 and loads(rows)[-1] < 1.005 * loads(rows)[0]
    assert_contiguous_slots(rows)
