"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of rows that must stay together are sorted by descending size, and each is assigned to the
least-loaded shard. The sorted groups are split into bounded slices that are scheduled in
parallel. Each slice's initial shard loads are derived from the histogram of group sizes, so the
shards are as balanced as with a single global schedule.
"""

import heapq
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from clicksieve.llm.columns import fingerprint, pack_row, text_or_empty, unpack_row
from clicksieve.operators.joins import join_lookup
from clicksieve.sources.scratch import materialize, workspace

GROUPS_PER_SLICE = 50_000

# A group's rows are numbered per salt bucket, so no single task gets all of a skewed group.
_SALT_BUCKETS = 1024
_SCHEDULE_SCHEMA = (
    "slice long, key binary, pieces array<struct<piece: long, rows: long, before: long>>, "
    "rows long, shard int, start long"
)


def stored_size(text: Column) -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the trailing separator."""
    return octet_length(text).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    *,
    group: Column | None = None,
    size: Column | None = None,
    groups_per_slice: int = GROUPS_PER_SLICE,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    All rows and columns are preserved, except that existing ``shard`` or ``slot`` columns are
    replaced. Duplicate rows get separate slots, and ``doc_id`` may be null. Ties between groups
    are broken by hash, so the result doesn't depend on partitioning. A group larger than the
    average shard is never split; the remaining groups are balanced across the other shards.

    Args:
        group: Rows with equal values share a shard; null is treated as empty. Defaults to the text.
        size: A row's load; null is treated as 0. Defaults to its :func:`stored_size`.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    group = col("text") if group is None else group
    size = stored_size(text_or_empty()) if size is None else size
    packed_df = pack_row(
        docs,
        key=fingerprint(coalesce(group.cast("string"), lit(""))),
        piece=pmod(xxhash64("doc_id"), lit(_SALT_BUCKETS)),
        size=coalesce(size.cast("long"), lit(0)),
    )
    with workspace(docs.sparkSession) as store:
        schedule_df = _schedule_groups(
            store(_aggregate_groups(packed_df)), shards, groups_per_slice
        )
        offsets_df = materialize(_compute_slot_offsets(store(schedule_df)))

    row_number = F.row_number().over(
        Window.partitionBy("key", "piece").orderBy("row.doc_id")
    )
    assigned_df = packed_df.join(offsets_df, ["key", "piece"])
    return unpack_row(
        assigned_df, shard=col("shard"), slot=col("first_slot") + row_number - 1
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def assign_least_loaded(
    sizes: Iterable[int], loads: Sequence[float], turn: int = 0
) -> list[int]:
    """Assign each size to the least-loaded shard, breaking ties cyclically from shard ``turn``."""
    heap = [
        (load, (shard - turn) % len(loads), shard) for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    assignments = []
    for size in sizes:
        load, tie_breaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tie_breaker, shard))
        assignments.append(shard)
    return assignments


def _aggregate_groups(packed_df: DataFrame) -> DataFrame:
    """Compute each group's size and row count, and the row offset of each of its salt buckets."""
    buckets_df = packed_df.groupBy("key", "piece").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    row_offset = F.sum("rows").over(Window.partitionBy("key").orderBy("piece")) - col(
        "rows"
    )
    return (
        buckets_df.withColumn("before", row_offset)
        .groupBy("key")
        .agg(
            F.sum("size").alias("size"),
            F.sum("rows").alias("rows"),
            collect_list(struct("piece", "rows", "before")).alias("pieces"),
        )
    )


def _schedule_groups(
    groups_df: DataFrame, shards: int, groups_per_slice: int
) -> DataFrame:
    """Assign each group a shard and a start offset among its slice's rows in that shard."""
    groups_with_run_df = _assign_runs(groups_df, groups_per_slice)
    # Safe to collect: there are fewer than sqrt(2 * total size) distinct sizes.
    runs = groups_with_run_df.groupBy("size", "run").count().toArrow()
    runs = runs.sort_by([("size", "descending"), ("run", "ascending")])
    slice_ids, initial_loads = _plan_slices(runs, shards, groups_per_slice)

    def schedule_slice(key: tuple, table: pa.Table) -> pa.Table:
        slice_id = key[0].as_py()
        table = table.sort_by([("size", "descending"), ("key", "ascending")])
        sizes = table["size"].to_numpy()
        row_counts = table["rows"].to_numpy()
        assignments = assign_least_loaded(
            sizes.tolist(), initial_loads[slice_id].tolist(), slice_id
        )
        rows_per_shard, start_offsets = [0] * shards, []
        for shard, row_count in zip(assignments, row_counts.tolist(), strict=True):
            start_offsets.append(rows_per_shard[shard])
            rows_per_shard[shard] += row_count
        return (
            table.select(["slice", "key", "pieces", "rows"])
            .append_column("shard", pa.array(assignments, pa.int32()))
            .append_column("start", pa.array(start_offsets, pa.int64()))
        )

    slices = runs.select(["size", "run"]).append_column("slice", pa.array(slice_ids))
    lookup_df = groups_df.sparkSession.createDataFrame(slices)
    by_slice = join_lookup(
        groups_with_run_df, lookup_df, ["size", "run"], "inner"
    ).groupBy("slice")
    return by_slice.applyInArrow(schedule_slice, _SCHEDULE_SCHEMA)


def _assign_runs(groups_df: DataFrame, groups_per_slice: int) -> DataFrame:
    """Add ``run``, a hash bucket that splits up same-size groups when they exceed one slice."""
    num_runs = ceil(F.count("*") / groups_per_slice)
    skewed_sizes_df = (
        groups_df.groupBy("size").agg(num_runs.alias("runs")).filter("runs > 1")
    )
    run = pmod(xxhash64("key"), coalesce("runs", lit(1)))
    return (
        groups_df.join(broadcast(skewed_sizes_df), "size", "left")
        .withColumn("run", run)
        .drop("runs")
    )


def _plan_slices(
    runs: pa.Table, shards: int, groups_per_slice: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the slice id of each sorted run and the initial shard loads of each slice."""
    loads = np.zeros(shards, np.int64)
    groups_in_slice = 0
    slice_ids = np.empty(len(runs), np.int64)
    initial_loads = [loads]
    sizes = runs["size"].to_numpy()
    counts = runs["count"].to_numpy()
    for i, (size, count) in enumerate(zip(sizes, counts, strict=True)):
        if groups_in_slice and groups_in_slice + count > groups_per_slice:
            initial_loads.append(loads)
            groups_in_slice = 0
        slice_ids[i] = len(initial_loads) - 1
        loads = _advance_shard_loads(loads, size, count, slice_ids[i])
        groups_in_slice += count
    return slice_ids, initial_loads


def _advance_shard_loads(
    loads: np.ndarray, size: int, count: int, turn: int
) -> np.ndarray:
    """Compute the loads after :func:`assign_least_loaded` assigns ``count`` groups of equal size.

    Uses a closed form: shards fill up to a common level, measured in multiples of ``size``. Fewer
    groups remain than there are shards at that level, so the least-loaded shards get one each.
    """
    indices = np.arange(len(loads))
    assigned_counts = np.zeros_like(loads)
    tie_breaker = (indices - turn) % len(loads)
    if size <= 0:
        assigned_counts[np.lexsort((tie_breaker, loads))[0]] = count
    else:
        levels = loads // size
        target_level = ((count + np.sort(levels).cumsum()) // (indices + 1)).min()
        assigned_counts += np.maximum(target_level - levels, 0)
        assigned_counts[
            np.lexsort((tie_breaker, loads + assigned_counts * size))[
                : count - assigned_counts.sum()
            ]
        ] += 1
    return loads + assigned_counts * size


def _compute_slot_offsets(schedule_df: DataFrame) -> DataFrame:
    """Compute each salt bucket's first slot, concatenating the slices in order within a shard."""
    slice_counts_df = schedule_df.groupBy("shard", "slice").agg(
        F.sum("rows").alias("rows")
    )
    running_total = F.sum("rows").over(Window.partitionBy("shard").orderBy("slice"))
    offsets_df = slice_counts_df.select(
        "shard", "slice", (running_total - col("rows")).alias("offset")
    )
    buckets_df = schedule_df.join(offsets_df, ["shard", "slice"]).select(
        "key", "shard", "offset", "start", inline("pieces")
    )
    first_slot = col("offset") + col("start") + col("before")
    return buckets_df.select("key", "piece", "shard", first_slot.alias("first_slot"))
