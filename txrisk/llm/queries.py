"""The corpus operations applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import (
    decontamination,
    language_model,
    line_dedup,
    mixing,
    pii,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from txrisk.llm.text import word_count
from txrisk.sources.staging import Staging

N_SHARDS = 16


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans as
    ``kind:start:end``, and a digest of the spans that need no context."""
    base = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(_documents(spark, sf_dir).select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("personal_data")
    digest = F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin(*base))), 256)
    return found.select("doc_id", *map(count, base), digest.alias("base_sha256"), joined(spans).alias("spans"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes, in order of
    ``doc_id``; a document takes its UTF-8 bytes and one separator."""
    text = F.coalesce("text", F.lit(""))
    sized = _documents(spark, sf_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(sized, N_SHARDS, F.col("size"), F.col("doc_id")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def cycled_weight(source_rank: Column) -> Column:
    """Sources weigh 5, 2, 1, 5, 2, 1 and so on, in order of their names."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (source_rank % 3 + 1).cast("int"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size
    and target."""
    docs = _documents(spark, sf_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = Staging(spark, "mix-sizes").table(docs)
    mixed = mixing.mix_sources(sized, F.col("size"), cycled_weight(F.col("source_rank")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    return simhash.near_duplicate_groups(_documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "fingerprint", "component_id"
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's lines, how many of them are dropped as repeated, and
    a digest of the text that stays."""
    cleaned = line_dedup.drop_repeated_lines(_documents(spark, sf_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    docs = _documents(spark, sf_dir).select("doc_id", quality_rules.quality(F.col("text")).alias("quality"))
    return docs.select("doc_id", "quality.*")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that stand in an earlier document too, as stretches of bytes."""
    found = substring_dedup.repeated_passages(_documents(spark, sf_dir).select("doc_id", "text"))
    return found.select("doc_id", "start", "end", "first_doc_id")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of low quality and toxicity and the
    verdicts, by classifiers trained on the labelled documents."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    # a bounded number of rows, so their texts are picked out where they are
    chosen = Staging(spark, "labelled").table(toxicity.choose_labelled(labels))
    chain = toxicity.fit_chain(docs.join(F.broadcast(chosen), "doc_id"), ["low_quality", "toxic"])
    return chain.score(docs).drop("text")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and how
    many of its words are equal."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.contaminated(_documents(spark, sf_dir), benchmark).drop("text_hash")


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability by a language model and by single
    words, both learned from six of seven documents; the rest is held out."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.value.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
