"""Near-duplicate detection using SetSketch LSH, a likelihood filter and exact set verification.

Exact duplicates are collapsed first, and the remaining texts are bucketed by register band.
Buckets are never expanded into all their pairs:

1. Each document is compared with the most central member of each of its buckets. This connects a
   cluster of near duplicates in time linear in its size.
2. Heavily overlapping buckets are merged. Those that still contain multiple components are split
   into tiles of bounded size, within which tasks compare sketches across components. Each
   document's nearest candidates are verified, and this repeats with an increasing candidate limit
   for documents that still have candidates left.

Only documents that share a bucket but remain unlinked take quadratic time, in the sketch filter.
"""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clicksieve.llm import shingles
from clicksieve.llm.columns import fingerprint, pack_row, text_or_empty, unpack_row
from clicksieve.llm.components import connected_components
from clicksieve.llm.shingles import SimilarityConfig
from clicksieve.llm.skew import salted_join_aggregate, observed_salts
from clicksieve.operators.joins import join_lookup
from clicksieve.sources.scratch import Store, materialize, workspace

BLOCK_ROWS = 512

_INITIAL_CANDIDATE_LIMIT = 8
_CANDIDATE_LIMIT_GROWTH = 8


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Texts are split on ASCII whitespace with A-Z lowercased, and compared by their sets of distinct
    shingles. ``component_id`` is the smallest id in the connected component, and that document is
    kept. Null or wordless texts are never linked. Rows with a null id are not linked either, and
    are kept with a null component. Rows with the same id are all returned and share that id's
    links. Other columns are ignored, and empty input returns no rows.

    Args:
        block_rows: Approximate number of documents on each side of a tile.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    sketch_texts = functools.partial(shingles.sketch_texts, similarity=similarity)
    is_linkable = col("id").isNotNull() & (col("size") > 0)
    with workspace(docs.sparkSession) as store:
        fingerprinted = texts.withColumn("fingerprint", fingerprint(col("text")))
        sketches = store(fingerprinted.mapInArrow(sketch_texts, shingles.SKETCH_SCHEMA))
        members = store(_find_shared_buckets(sketches.filter(is_linkable)))
        components = _BucketMatcher(
            members, sketches, texts, similarity, store
        ).components(block_rows)

        by_fingerprint = sketches.filter(is_linkable).groupBy("fingerprint")
        fingerprint_components = (
            by_fingerprint.agg(F.min("id").alias("id"), observed_salts("id"))
            .join(components, "id", "left")
            .select(
                "fingerprint", "pieces", coalesce("component", "id").alias("component")
            )
        )
        rows = sketches.select("id", "size", "fingerprint")
        component = when(is_linkable, col("component")).otherwise(col("id"))
        return materialize(
            salted_join_aggregate(
                rows, fingerprint_components, ["fingerprint"], "id", "left"
            ).select(
                col("id").alias("doc_id"),
                col("size").alias("n_shingles"),
                component.alias("component_id"),
                component.eqNullSafe(col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows whose id :func:`find_near_duplicates` keeps, deduplicated by id and text."""
    results_by_id = (
        find_near_duplicates(docs, similarity).dropna(subset="doc_id").groupBy("doc_id")
    )
    id_stats = results_by_id.agg(bool_or("kept").alias("kept"), count("*").alias("n"))
    affected_ids = materialize(id_stats.filter("NOT kept OR n > 1").drop("n"))
    rows = pack_row(docs, doc_id=col("doc_id").cast("long"), text_hash=xxhash64("text"))
    deduplicated = join_lookup(
        rows, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    if not (duplicate_ids := affected_ids.filter("kept").select("doc_id")).isEmpty():
        duplicate_rows = join_lookup(rows, duplicate_ids, ["doc_id"], "left_semi")
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates(["doc_id", "text_hash"])
        )
    return unpack_row(deduplicated)


class _BucketMatcher:
    """Links near duplicates within shared buckets, reading only the members' sketches and texts."""

    def __init__(
        self,
        members: DataFrame,
        sketches: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        store: Store,
    ) -> None:
        self._members = members
        self._similarity = similarity
        self._store = store
        self._centrality = store(
            members.groupBy("id").agg(F.sum("crowd").alias("centrality"))
        )
        self._sketches, self._texts = (
            store(join_lookup(df, self._centrality, ["id"], "left_semi").distinct())
            for df in (sketches.drop("buckets"), texts)
        )

    def components(self, block_rows: int) -> DataFrame:
        """Return the :func:`connected_components` of all verified edges."""
        members = self._store(self._with_hubs())
        hub_candidates = self._propose(
            _pairs_to_tiles(members.filter("id != partner")), _INITIAL_CANDIDATE_LIMIT
        )
        components = connected_components(self._verify(hub_candidates), self._store)
        members = self._store(_merge_buckets(members))
        candidate_limit = _INITIAL_CANDIDATE_LIMIT
        while True:
            assignments = _assign_tiles(members, components, block_rows)
            candidates = self._store(
                _select_nearest_candidates(
                    self._propose(assignments, candidate_limit + 1), candidate_limit + 1
                )
            )
            max_rank = candidates.agg(F.max("place")).first()[0] or 0
            if max_rank:
                edges = self._verify(candidates).union(components)
                components = connected_components(edges, self._store)
            if max_rank <= candidate_limit:
                return components
            # A pair can only have been skipped if both documents exceeded the candidate limit.
            over_limit = candidates.filter(col("place") > candidate_limit)
            members = self._store(members.join(over_limit, "id", "left_semi"))
            candidate_limit *= _CANDIDATE_LIMIT_GROWTH

    def _with_hubs(self) -> DataFrame:
        """Add each bucket's hub as ``partner``.

        The hub is the member with the largest total bucket size, which is often the original.
        """
        with_centrality = self._members.join(self._centrality, "id")
        hub = min_by("id", struct(-col("centrality"), "id")).alias("partner")
        hubs = with_centrality.groupBy("bucket").agg(hub, observed_salts("id"))
        return salted_join_aggregate(self._members, hubs, ["bucket"], "id")

    def _propose(self, assignments: DataFrame, most: int) -> DataFrame:
        propose_pairs = functools.partial(
            shingles.propose_pairs, similarity=self._similarity, most=most
        )
        tiles = self._gather(assignments, self._sketches.drop("fingerprint"))
        return tiles.mapInArrow(propose_pairs, shingles.CANDIDATE_PAIR_SCHEMA)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        verify_pairs = functools.partial(
            shingles.verify_pairs, similarity=self._similarity
        )
        return self._gather(_pairs_to_tiles(pairs), self._texts).mapInArrow(
            verify_pairs, shingles.EDGE_SCHEMA
        )

    def _gather(self, assignments: DataFrame, doc_data: DataFrame) -> DataFrame:
        """Join tile assignments to ``doc_data`` on id and collect them into one row per tile."""
        assignments = self._store(assignments)
        salts_by_id = self._store(assignments.groupBy("id").agg(observed_salts("tile")))
        enriched = salted_join_aggregate(
            assignments, join_lookup(doc_data, salts_by_id, ["id"]), ["id"], "tile"
        )
        member_struct = struct(*enriched.drop("tile").columns)
        return enriched.groupBy("tile").agg(collect_list(member_struct).alias("seats"))


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``id`` and ``crowd`` (bucket size) for buckets with multiple distinct texts."""
    representatives = sketches.groupBy("fingerprint").agg(
        F.min("id").alias("id"), first("buckets").alias("buckets")
    )
    members = representatives.select("id", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(
        count("*").alias("crowd"), observed_salts("id")
    )
    return salted_join_aggregate(
        members, bucket_sizes.filter("crowd > 1"), ["bucket"], "id"
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets that share a hub, unless that would increase the total number of pairs.

    Near duplicates collide in most bands and would otherwise be compared once per band.
    """
    hub_stats = members.groupBy("partner").agg(
        count_distinct("id").alias("together"),
        F.sum(col("crowd").cast("double")).alias("pairs"),
        observed_salts("id"),
    )
    mergeable_hubs = hub_stats.filter("pow(together, 2) <= pairs")
    bucket = when(isnull("together"), col("bucket")).otherwise(xxhash64("partner"))
    with_hub_stats = salted_join_aggregate(
        members, mergeable_hubs, ["partner"], "id", "left"
    )
    return with_hub_stats.select(bucket.alias("bucket"), "id").distinct()


def _pairs_to_tiles(pairs: DataFrame) -> DataFrame:
    """Assign each distinct pair to its own two-document tile."""
    distinct_pairs = pairs.select(
        sort_array(array("id", "partner")).alias("ends")
    ).distinct()
    assignments = distinct_pairs.select(
        xxhash64("ends").alias("tile"), explode("ends").alias("id")
    )
    return assignments.withColumns({"side": col("id"), "component": col("id")})


def _assign_tiles(
    members: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Assign each bucket's members to tiles so that every cross-component pair shares a tile.

    A bucket's largest component is its core. Core and non-core members are hashed into separate
    blocks, and each tile pairs a non-core block with itself, another non-core block or a core block.
    """
    labelled = members.join(components, "id", "left").select(
        "bucket", "id", coalesce("component", "id").alias("component")
    )
    component_sizes = labelled.groupBy("bucket", "component").agg(
        count("*").alias("share"), observed_salts("id")
    )
    cores = component_sizes.groupBy("bucket").agg(
        F.max(struct("share", "component")).alias("core"),
        bit_or("pieces").alias("pieces"),
        F.sum("share").alias("crowd"),
    )
    unresolved_members = salted_join_aggregate(
        labelled, cores.filter("crowd > core.share"), ["bucket"], "id"
    )

    core_blocks = ceil(col("core.share") / block_rows)
    non_core_blocks = ceil((col("crowd") - col("core.share")) / block_rows)
    in_core = col("component") == col("core.component")

    def when_in_core(core_value: Column, non_core_value: Column) -> Column:
        return when(in_core, core_value).otherwise(non_core_value)

    member_hash = xxhash64("id", "bucket")
    block = when_in_core(
        non_core_blocks + pmod(member_hash, core_blocks),
        pmod(member_hash, non_core_blocks),
    )
    paired_blocks = sequence(
        lit(0), when_in_core(non_core_blocks, non_core_blocks + core_blocks) - 1
    )
    exploded = unresolved_members.withColumn("block", block).withColumn(
        "other", explode(paired_blocks)
    )
    return exploded.select(
        xxhash64("bucket", least("block", "other"), greatest("block", "other")).alias(
            "tile"
        ),
        "id",
        expr("CASE WHEN block = other THEN id ELSE block END").alias("side"),
        "component",
    )


def _select_nearest_candidates(candidates: DataFrame, most: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "partner"))
    return candidates.distinct().withColumn("place", rank).filter(col("place") <= most)
