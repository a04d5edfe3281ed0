"""Build training shards from raw documents: quality filtering, near-deduplication, decontamination, mixing, sharding.

Each stage writes Parquet to the cluster's shared folder and the next reads it back, so losing an executor recomputes
at most one stage. Every stage treats null text as empty, processes full texts, passes extra columns through, and
returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from civicdesk.llm.decontamination import drop_contaminated
from civicdesk.llm.quality import filter_by_quality
from civicdesk.llm.queries import (
    read_table,
    assign_shuffled_shards,
    train_quality_model,
    build_weighted_mix,
)
from civicdesk.llm.sharding import write_shards
from civicdesk.llm.simhash import drop_near_duplicates
from civicdesk.session import build_session
from civicdesk.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in ``sf_dir``. Without usable labels, keep all rows.

    Only the text is scored, so duplicate rows and rows with a null id are treated like any other.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows, including duplicates, whose text contains a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times, preserving its id, to match the source weights.

    A null source counts as a separate source, texts without words are dropped, and duplicate rows are sampled identically.
    """
    return build_weighted_mix(docs).copies()


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates and null ids, overwriting existing values."""
    return assign_shuffled_shards(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the result."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training shards."
    )
    parser.add_argument(
        "data",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("shards", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(
        run(build_session("corpus-pipeline"), arguments.data), arguments.shards
    )
