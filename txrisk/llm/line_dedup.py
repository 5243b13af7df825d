"""Dropping lines that repeat across documents.

The lines seen so far are kept as sorted runs on levels, like a log-structured
merge tree: every batch of documents adds one run, and when a level is full its
runs are merged into one run of the next level. A batch first anti-joins the
runs, so lines already known to repeat are not stored again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from txrisk.llm.text import ASCII_SPACES, as_rows, fields, lower_ascii
from txrisk.sources.staging import Staging

KEY = ["key1", "key2"]


class LineRuns:
    """Line keys with the number of documents that hold them (``n_docs``) and
    the largest document id among those (``last_doc``).

    ``n_docs`` is exact up to ``min_docs``; beyond it says only that the line
    repeats. A key may stand in several runs until they are merged.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 3, runs_per_level: int = 4):
        self._staging = Staging(spark, "line-runs")
        self._min_docs = min_docs
        self._runs_per_level = runs_per_level
        self._levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, key1, key2), one row per document and key."""
        batch = lines.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if self._levels:
            known = reduce(DataFrame.unionByName, self._runs()).filter(F.col("n_docs") >= self._min_docs)
            known = known.select(*[F.col(k).alias(f"known_{k}") for k in KEY], F.col("last_doc").alias("known_last"))
            same_key = [F.col(k) == F.col(f"known_{k}") for k in KEY]
            nothing_new = F.col("last_doc").isNull() | (F.col("last_doc") <= F.col("known_last"))
            batch = batch.join(known, [*same_key, nothing_new], "left_anti")
        self._store(batch, level=0)

    def repeated(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, with ``last_doc``."""
        return self._merged(self._runs()).filter(F.col("n_docs") >= self._min_docs).select(*KEY, "last_doc")

    def _runs(self) -> list[DataFrame]:
        return [run for level in self._levels for run in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        together = reduce(DataFrame.unionByName, runs)
        return together.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self._levels):
            self._levels.append([])
        self._levels[level].append(self._staging.table(run.sortWithinPartitions(*KEY)))
        if len(self._levels[level]) == self._runs_per_level:
            full, self._levels[level] = self._levels[level], []
            self._store(self._merged(full), level + 1)
            for old in full:
                self._staging.drop(old)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_length: int = 20, batches: int = 4, runs_per_level: int = 4
) -> DataFrame:
    """Remove lines that at least ``min_docs`` documents hold, except in the
    document with the largest ``doc_id`` of those.

    Returns ``docs`` with the remaining text, ``n_lines`` (before) and
    ``n_dropped``; existing columns of these names are replaced. Lines with
    fewer than ``min_length`` characters always stay. A line repeated within
    one document counts once, and all its copies stay or go together. Rows
    with the same id and text are one document; a null id comes before all
    others. A null text is one empty line, and comes back as an empty text.

    Documents go through the runs in ``batches`` of falling ``doc_id``, so a
    line that repeats is settled early and later batches don't store it again.
    Ids that aren't numbers are dealt into batches by a hash.
    Texts are moved once, to meet the positions of their dropped lines.
    """
    staging = Staging(docs.sparkSession, "line-dedup")
    if isinstance(docs.schema["doc_id"].dataType, NumericType):
        cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)]).alias("c")).first()["c"]
        batch = sum((F.when(F.col("doc_id") <= c, 1).otherwise(0) for c in cuts or []), F.lit(0))
    else:
        batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    text_hash = F.xxhash64("text")
    lines = (
        docs.select("doc_id", text_hash.alias("text_hash"), F.posexplode_outer(line_keys(F.col("text"), min_length)))
        .filter("col is not null")
        .groupBy("doc_id", "text_hash", "col.key1", "col.key2")
        .agg(F.collect_set("pos").alias("positions"))
    )
    lines = staging.table(lines.withColumn("batch", batch))

    runs = LineRuns(docs.sparkSession, min_docs, runs_per_level)
    for i in range(batches):
        runs.add(lines.filter(F.col("batch") == i))
    # joined as stored tables, so adaptive execution can split a very frequent line
    repeated = staging.table(runs.repeated())
    found = lines.join(repeated, KEY).filter(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    dropped = found.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.flatten(F.collect_list("positions")).alias("dropped")
    )

    same_doc = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("hash"))
    split = F.split(F.coalesce("row.text", F.lit("")), "\n", -1)
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(places, "dropped"), lambda i: F.col("lines")[i])
    joined = as_rows(docs).join(staging.table(dropped), same_doc, "left").withColumn("lines", split)
    changed = F.col("dropped").isNotNull()
    added = {
        "text": F.array_join(F.when(changed, kept).otherwise(F.col("lines")), "\n"),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.when(changed, F.size("dropped")).otherwise(0).cast("long"),
    }
    results = F.struct(*[v.alias(k) for k, v in added.items()]).alias("results")
    return joined.select("row", results).select(*fields(docs, added), "results.*")


def line_keys(text: Column, min_length: int) -> Column:
    """For each line a key of two hashes, 128 bits together, or null where the
    line has fewer than ``min_length`` characters. Spaces at the ends and the
    case of A-Z don't count."""

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(ASCII_SPACES))
        hashes = F.struct(F.xxhash64(bare).alias("key1"), F.xxhash64(F.lit(1), bare).alias("key2"))
        return F.when(F.char_length(bare) >= min_length, hashes)

    return F.transform(F.split(lower_ascii(text), "\n", -1), key)
