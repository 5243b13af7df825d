"""From raw documents to balanced shards of training text.

Each stage takes what the stage before it kept: documents that fail the quality
rules go, one document of each group of near duplicates stays, documents with
benchmark passages go, sources are mixed to their target weights, and the mix is
dealt into shards of near-equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.decontamination import without_benchmark
from txrisk.llm.mixing import mix_sources
from txrisk.llm.quality_rules import good_documents
from txrisk.llm.queries import N_SHARDS, cycled_weight
from txrisk.llm.sharding import assign_shards
from txrisk.llm.simhash import one_per_group
from txrisk.llm.text import word_count
from txrisk.sources.staging import Staging, temporary_tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, up to three times."""
    mixed = mix_sources(docs, word_count(F.col("text")), cycled_weight(F.col("source_rank")))
    taken = mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return assign_shards(docs, N_SHARDS, F.coalesce(F.octet_length("text"), F.lit(0)) + 1, F.col("doc_id"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder. Each stage's result
    is stored before the next one reads it, and then what it was made from is
    deleted, so that only the last result stays."""
    results = Staging(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        with temporary_tables():
            kept = results.table(stage(spark, docs, sf_dir))
        if i:
            results.drop(docs)
        docs = kept
    return docs
