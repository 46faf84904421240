"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clicksieve import build_session
from clicksieve.llm.decontamination import drop_contaminated
from clicksieve.llm.mixing import mix_sources
from clicksieve.llm.near_dedup import drop_near_duplicates
from clicksieve.llm.quality import filter_quality
from clicksieve.llm.queries import SHARDS, read_table
from clicksieve.llm.sharding import assign_shards, write_shards
from clicksieve.llm.shingles import SimilarityConfig
from clicksieve.sources.scratch import materialize, workspace


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return filter_quality(docs)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy."""
    return mix_sources(docs, describe=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. All copies of a text go to the same shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_dedup", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output.

    The first stage drops null and empty texts, and the second drops duplicate rows. Extra columns
    pass through unchanged, except any named ``shard`` or ``slot``. Empty input gives empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
