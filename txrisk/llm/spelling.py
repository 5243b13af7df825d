"""Grouping spelling variants of words by dense prefix-suffix tiling.

Two different words are one edit apart exactly when their common prefix and
common suffix together reach the longer length minus one. So both have the same
characters before and after a gap in which the edit lies. Words are dealt into
tiles that agree outside a gap, and within a tile all pairs are compared at
once, as matrices of the code points in the gap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.text import lower_ascii
from txrisk.sources.staging import Staging

#: A word is cut into this many gaps, one of which holds the edit.
GAPS = 3
#: Words of a tile that are laid out in one matrix. Larger tiles are cut into
#: blocks, and every two blocks are compared in a group of their own.
BLOCK_WORDS = 256
#: A code point that no text holds.
PAD = "\U0010ffff"


def letter_runs(text: Column) -> Column:
    """The longest runs of Latin letters in ``text``, A-Z lower-cased; none for
    a null text."""
    runs = F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[^a-zÀ-ÿ]+")
    return F.filter(runs, lambda r: r != "")


def spelling_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> DataFrame:
    """Point every word at the more frequent word it is most likely a variant of.

    ``occurrences`` has one row per use of a ``word``; other columns don't
    matter. Words of at least ``min_length`` characters that occur at least
    ``min_count`` times are compared. Returns (word, form, root, n, n_near,
    form_n): ``n`` uses, ``n_near`` words one inserted, deleted or replaced
    character away, and as ``form`` the most frequent of those (ties: the first
    by code point) if it is ``dominance`` times as frequent. ``root`` is where
    forms lead in the end, the word itself if it has none. Null words are left
    out. An empty table gives an empty result.
    """
    staging = Staging(occurrences.sparkSession, "spelling")
    counted = occurrences.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = staging.table(counted.filter(F.col("n") >= min_count))
    near = near_words(words).withColumnRenamed("word", "near_of")
    dominant = F.col("near.n") >= F.col("n") * dominance
    found = staging.table(
        words.join(near, F.col("word") == F.col("near_of"), "left").select(
            "word",
            F.when(dominant, F.col("near.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(dominant, F.col("near.n")).alias("form_n"),
        )
    )
    roots = _roots(staging, found.select("word", "form").filter("form is not null"))
    return found.join(roots.withColumnRenamed("word", "variant"), F.col("word") == F.col("variant"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near) for the words of (word, n) that have others one
    edit away: how many, and the most frequent one as a struct (n, word)."""
    tiled = _tiled(words)
    sizes = tiled.groupBy("tile").agg(F.count("*").alias("size")).filter(F.col("size") > BLOCK_WORDS)
    sizes = Staging(words.sparkSession, "large-tiles").table(sizes.withColumnRenamed("tile", "large"))
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / BLOCK_WORDS).cast("int")
    placed = (
        tiled.join(sizes, F.col("tile") == F.col("large"), "left")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    # the first by count, then by code point, comes first
    entry = F.struct((-F.col("n")).alias("rank"), "word", "block", "left", "right")
    pairs = placed.groupBy("tile", "width", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    pairs = pairs.agg(F.collect_list(entry).alias("words")).filter(F.size("words") > 1)
    pairs = pairs.select("width", (F.col("a") != F.col("b")).alias("crossed"), F.sort_array("words").alias("words"))
    found = pairs.mapInArrow(_compare, "word string, n_near long, near_n long, near_word string")
    first = F.min(F.struct((-F.col("near_n")).alias("rank"), "near_word")).alias("first")
    best = F.struct((-F.col("first.rank")).alias("n"), F.col("first.near_word").alias("word"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first).select("word", "n_near", best.alias("near"))


def _tiled(words: DataFrame) -> DataFrame:
    """Every word in all its tiles, as the longer or the shorter of a pair.

    ``left`` holds the ``width`` characters after the part that all words of
    the tile begin with, ``right`` those before the part that they end with.
    """
    length = F.char_length("word")
    tiles = []
    for longer in (0, 1):
        for gap in range(GAPS):
            longest = length + longer
            start = F.floor(longest * gap / GAPS).cast("int")
            end = F.floor(longest * (gap + 1) / GAPS).cast("int")
            width = end - start
            before = start - longer
            right = F.substring("word", F.greatest(before, F.lit(0)) + 1, width + F.least(before, F.lit(0)))
            key = F.xxhash64(F.lit(gap), longest, F.left("word", start), F.right("word", longest - end))
            tiles.append(
                F.struct(
                    key.alias("tile"),
                    width.alias("width"),
                    F.rpad(F.substring("word", start + 1, width), width, F.lit(PAD)).alias("left"),
                    F.lpad(right, width, F.lit(PAD)).alias("right"),
                )
            )
    return words.select("word", "n", F.inline(F.array(*tiles))).filter("width > 0")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word its near words within its tile: how many, and the first."""
    for batch in batches:
        lists = batch.column("words")
        entries = lists.flatten()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        widths = batch.column("width").to_numpy()
        blocks = entries.field("block").to_numpy()
        crossed = batch.column("crossed").to_numpy(zero_copy_only=False)
        left, right = _code_points(entries.field("left")), _code_points(entries.field("right"))
        of, counts, first, done, read = [], [], [], 0, 0
        for size, width, cross in zip(sizes.tolist(), widths.tolist(), crossed.tolist()):
            a, b = left[read : read + size * width], right[read : read + size * width]
            near = _one_edit_apart(a.reshape(size, width), b.reshape(size, width))
            if cross:
                own = blocks[done : done + size]
                near &= own[:, None] != own
            n = near.sum(1)
            if some := np.flatnonzero(n).tolist():
                of += [done + i for i in some]
                counts += n[some].tolist()
                first += (near[some].argmax(1) + done).tolist()
            done, read = done + size, read + size * width
        word, nearest = entries.field("word"), np.array(first, np.int64)
        ranks = entries.field("rank").to_numpy()[nearest]
        yield pa.RecordBatch.from_arrays(
            [word.take(pa.array(of, pa.int64())), pa.array(counts, pa.int64()), pa.array(-ranks), word.take(pa.array(nearest))],
            ["word", "n_near", "near_n", "near_word"],
        )


def _code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)


def _one_edit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For all pairs of rows, whether common prefix and suffix cover the gap
    but for one character. A pair that is equal over the whole of ``left``
    first differs in a later gap, and is left to that one."""
    n, width = left.shape
    prefix, suffix = np.zeros((n, n), np.int32), np.zeros((n, n), np.int32)
    same_left, same_right = np.ones((n, n), bool), np.ones((n, n), bool)
    for i in range(width):
        same_left &= left[:, i, None] == left[:, i]
        prefix += same_left
        same_right &= right[:, width - 1 - i, None] == right[:, width - 1 - i]
        suffix += same_right
    return (prefix + suffix >= width - 1) & ~same_left


def _roots(staging: Staging, forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form). Every round doubles the steps made; a
    form is many times as frequent as its word, so chains are short."""
    reached = staging.table(forms.select("word", F.col("form").alias("root")))
    while True:
        steps = reached.select(F.col("word").alias("at"), F.col("root").alias("further"))
        moved = staging.table(
            reached.join(steps, F.col("root") == F.col("at"), "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("at").isNotNull().alias("moved")
            )
        )
        reached = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return reached
