"""Finding benchmark passages in training documents by spaced-seed hashing.

A seed is a window of words in which a mask leaves out some positions, so it
still matches when those words were substituted. Windows of all documents meet
the windows of the benchmark on their seeds; around every hit the two texts are
laid side by side and their equal words counted.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.text import as_rows, lower_ascii, words
from txrisk.sources.staging import Staging

#: A passage counts if of so many words in a row this share is equal.
WINDOW, MIN_EQUAL = 20, 0.8
#: Positions compared, by the least number of words of an item. However the allowed
#: substitutions fall in that many words, at least one mask fits somewhere.
MASKS = {
    20: ("1101111", "1100010111", "11110001001"),
    15: ("1101111", "1111011", "11000010111"),
    10: ("110111", "1101011", "1100111"),
    8: ("1011111", "1110111", "1111101"),
}
#: Items with fewer words count only if all their words are equal.
SHORT_ITEM = min(MASKS)
#: Benchmark seeds (32 bytes each) that are broadcast at once, with their items'
#: words (8 bytes each). A larger benchmark takes several passes over the documents.
SEEDS_PER_PASS = 500_000


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose words agree.

    Returns (doc_id, text_hash, item_id, first_word, equal_words, item_words):
    the best alignment per pair, with the word of the document at which the
    item would begin (negative if only a later part is there). A pair counts
    if in some stretch of ``WINDOW`` words, or the whole item if it is shorter,
    at least ``MIN_EQUAL`` of the words are equal. The case of A-Z is ignored.

    Items of fewer than ``SHORT_ITEM`` words are found where all their words
    stand, which may be a common phrase. Items without words are never found.
    Items with equal texts are reported once, under the smallest id, which is
    null if none has one. ``text_hash`` tells apart documents that share an id.
    """
    staging = Staging(docs.sparkSession, "decontamination")
    items = benchmark.groupBy(_word_hashes("text").alias("item")).agg(F.min("item_id").alias("item_id"))
    width = F.least(F.lit(WINDOW), F.size("item"))
    least = F.when(F.size("item") < SHORT_ITEM, width).otherwise(F.ceil(MIN_EQUAL * width - 1e-9)).cast("int")
    # the entry of MASKS for the item, or its number of words if there is none
    entry = F.coalesce(*[F.when(F.size("item") >= n, n) for n in sorted(MASKS, reverse=True)], F.size("item"))
    items = items.filter(F.size("item") > 0).select(F.xxhash64("item").alias("item_key"), "*", entry.alias("entry"))
    items = staging.table(items.withColumn("least_equal", least))
    masks = {r.entry: MASKS.get(r.entry, ("1" * r.entry,)) for r in items.select("entry").distinct().collect()}
    # a benchmark without words still needs a mask to search with
    masks = masks or {WINDOW: MASKS[WINDOW]}
    sized = items.withColumn("item_words", F.size("item"))
    item_seeds = [_seeds(sized.filter(F.col("entry") == n), ["item_key", "item_words"], "item", m) for n, m in masks.items()]
    item_seeds = reduce(DataFrame.unionByName, item_seeds)
    item_seeds = staging.table(item_seeds.withColumnRenamed("at", "item_at"))
    passes = -(-item_seeds.count() // SEEDS_PER_PASS) or 1
    in_pass = F.pmod("item_key", F.lit(passes))

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _word_hashes("text").alias("words"))
    doc_seeds = _seeds(hashed, ["doc_id", "text_hash", "words"], "words", sorted({m for own in masks.values() for m in own}))
    # the part of the document's words that lies beside the item's. Cut out as soon as a
    # seed is found, since all hits of a document are in memory at once
    first_word = F.col("at") - F.col("item_at")
    before = F.greatest(-first_word, F.lit(0))
    beside = F.slice("words", first_word + before + 1, F.col("item_words") - before)
    skipped = F.greatest(-F.col("first_word"), F.lit(0))
    equal = F.zip_with(
        "beside", F.slice("item", skipped + 1, F.size("item")), lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int")
    )
    aligned = []
    for number in range(passes):
        hits = doc_seeds.join(F.broadcast(item_seeds.filter(in_pass == number)), "seed")
        hits = hits.select("doc_id", "text_hash", "item_key", "item_words", first_word.alias("first_word"), beside.alias("beside"))
        hits = hits.join(F.broadcast(items.filter(in_pass == number)), "item_key")
        hits = hits.select(
            "doc_id", "text_hash", "item_key", "item_id", "least_equal", "first_word", "item_words", equal.alias("equal")
        )
        aligned.append(staging.table(hits.filter(_total(F.col("equal")) >= F.col("least_equal")).distinct()))
    aligned = reduce(DataFrame.unionByName, aligned)

    width = F.least(F.lit(WINDOW), F.col("item_words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("equal") - width + 1, F.lit(1)))
    verified = aligned.filter(F.array_max(F.transform(starts, lambda i: _total(F.slice("equal", i, width)))) >= F.col("least_equal"))
    best = F.max(F.struct(_total(F.col("equal")).alias("equal_words"), "first_word", "item_words"))
    return (
        verified.groupBy("doc_id", "text_hash", "item_key", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "text_hash", "item_id", "best.first_word", "best.equal_words", "best.item_words")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_words: int = SHORT_ITEM) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged. Items of fewer
    than ``min_words`` words may be common phrases and remove nothing."""
    found = contaminated(docs, benchmark).filter(F.col("item_words") >= min_words)
    found = Staging(docs.sparkSession, "contaminated").table(found.select("doc_id", "text_hash").distinct())
    same_doc = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return as_rows(docs).join(found, same_doc, "left_anti").select("row.*")


def _word_hashes(text: str) -> Column:
    return F.transform(words(lower_ascii(F.col(text))), lambda w: F.xxhash64(w))


def _seeds(table: DataFrame, ids: list[str], hashes: str, masks: Iterable[str]) -> DataFrame:
    """(ids, at, seed) for every window of words and every mask.

    One row per window first and seeds from those, because Spark compiles
    expressions on rows but interprets those within arrays. The outer forms
    keep it from computing the arrays once more to see whether they are empty.
    """
    span = min(map(len, masks))
    windows = F.when(F.size(hashes) >= span, F.sequence(F.lit(0), F.size(hashes) - span))
    placed = table.select(*{*ids, hashes}, F.explode_outer(windows).alias("at")).filter("at is not null")

    def seed(mask: str) -> Column:
        picked = [F.get(hashes, F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"]
        return F.when(F.col("at") + len(mask) <= F.size(hashes), F.xxhash64(F.lit(mask), *picked))

    seeds = F.array(*map(seed, masks))
    return placed.select(*ids, "at", F.explode_outer(seeds).alias("seed")).filter("seed is not null")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)
