"""Finding passages that repeat, by content-defined chunking.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash of
the last bytes has a certain form. Text inserted earlier shifts the chunks but
doesn't change them, so equal passages give equal chunks wherever they stand.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.text import as_rows, fields
from txrisk.operators.joins import lookup_join
from txrisk.sources.staging import Staging

GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, np.uint32)
#: The hash covers this many bytes: each step shifts it by one of 32 bits.
GEAR_WINDOW = 32
#: Copies of a passage are cut alike from a few chunks after its beginning on, so
#: its beginning is looked for in this many chunks before the first equal one, and
#: in ``FURTHER`` times as many whenever all of those are equal.
CHUNKS_BEFORE = 10
FURTHER = 16
#: Bytes of the longest word that is kept whole at the ends of a passage.
LONGEST_WORD = 64


@dataclass(frozen=True)
class Chunking:
    """Chunks have ``min_bytes`` to ``max_bytes``; beyond the minimum they end
    after ``2 ** end_bits`` more bytes on average."""

    min_bytes: int = 16
    max_bytes: int = 1024
    end_bits: int = 5


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For every byte the gear hash of the bytes up to it. The hash of a
    window is made from those of its halves, so no byte is looped over."""
    hashes, width = GEAR[data], 1
    while width < GEAR_WINDOW:
        longer = hashes.copy()
        longer[width:] += hashes[:-width] << np.uint32(width)
        hashes, width = longer, width * 2
    return hashes


def chunk_ends(text: bytes, chunking: Chunking) -> list[int]:
    """Where the chunks of a text end; never within a character."""
    data = np.frombuffer(text, np.uint8)
    whole = np.ones(len(data), bool)
    whole[:-1] = (data[1:] & 0xC0) != 0x80
    upper = gear_hashes(data) >> np.uint32(32 - chunking.end_bits)
    ends, last = [], 0
    for end in (np.flatnonzero((upper == 0) & whole) + 1).tolist() + [len(data)]:
        while end - last > chunking.max_bytes:
            cut = last + chunking.max_bytes
            while not whole[cut - 1]:
                cut -= 1
            ends.append(cut)
            last = cut
        if end - last >= chunking.min_bytes or end == len(data) > last:
            ends.append(end)
            last = end
    return ends


def repeated_passages(docs: DataFrame, min_bytes: int = 128, chunking: Chunking = Chunking()) -> DataFrame:
    """Passages of at least ``min_bytes`` that stand earlier too.

    Returns (doc_id, text_hash, start, end, first_doc_id) with offsets in the
    UTF-8 bytes of the text, end exclusive. The first place of a chunk, by
    ``doc_id`` (null last) and then offset, is no repeat. Every other chunk is
    extended byte by byte while the text around it equals that around its first
    place, and the minimum holds for the whole of it. Neighbouring repeated
    chunks that come to the minimum together count as well, wherever their
    first places are. Passages that touch are reported as one, without words
    cut at its ends; ``first_doc_id`` is the document that holds the first
    place of its beginning. Identical rows are reported once. Null and empty
    texts have no chunks.

    A passage in which no whole chunk lies is not found. With the chunks given
    here that is rare from 250 bytes on, but not close to the minimum.
    """
    staging = Staging(docs.sparkSession, "substring-dedup")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    @F.pandas_udf("start array<int>, end array<int>, digest array<long>, before array<tinyint>, after array<tinyint>")
    def chunks(texts: pd.Series) -> pd.DataFrame:
        def of_text(text: str | None) -> tuple[np.ndarray, ...]:
            data = (text or "").encode("utf-8", "surrogatepass")
            ends = chunk_ends(data, chunking) if data else []
            spans = list(zip([0, *ends], ends))
            digests = np.fromiter((xxhash.xxh64_intdigest(data[a:b]) for a, b in spans), np.uint64, len(spans))
            # of a long enough passage, one side has at least half of what the chunk lacks
            sides = [(a, b, max(0, min_bytes - b + a + 1) // 2) for a, b in spans]
            before = [xxhash.xxh32_intdigest(data[max(0, a - n) : a]) & 255 for a, b, n in sides]
            after = [xxhash.xxh32_intdigest(data[b : b + n]) & 255 for a, b, n in sides]
            starts, ends = (np.array([s[i] for s in spans], np.int32) for i in (0, 1))
            return starts, ends, digests.view(np.int64), *(np.array(x, np.uint8).view(np.int8) for x in (before, after))

        return pd.DataFrame([of_text(t) for t in texts], columns=["start", "end", "digest", "before", "after"])

    @F.pandas_udf("array<struct<first_start:int,first_end:int,reach:int,before:binary,after:binary,from_start:boolean>>")
    def surroundings(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def of_text(text: str, wanted: np.ndarray) -> list[tuple]:
            data = text.encode("utf-8", "surrogatepass")
            cuts = [0, *chunk_ends(data, chunking)]
            number = {cut: i for i, cut in enumerate(cuts)}
            out = []
            for start, end, reach in ((s["first_start"], s["first_end"], s["reach"]) for s in wanted):
                begin = cuts[max(0, number[start] - reach)]
                after = data[end : cuts[min(number[end] + 1, len(cuts) - 1)]]
                out.append((start, end, reach, data[begin:start], after, begin == 0))
            return out

        return pd.Series([of_text(t, s) for t, s in zip(texts, spans)])

    @F.pandas_udf(f"array<struct<start:int,end:int,first_doc_id:{id_type},unfinished:array<int>>>")
    def extended(texts: pd.Series, hits: pd.Series) -> pd.Series:
        def of_text(text: str, found: np.ndarray) -> list[tuple]:
            data, passages, may_begin_earlier = text.encode("utf-8", "surrogatepass"), [], {}
            for h in found:
                equal = _equal_bytes(data[max(0, h["start"] - len(h["before"])) : h["start"]][::-1], h["before"][::-1])
                start = h["start"] - equal
                end = h["end"] + _equal_bytes(data[h["end"] : h["end"] + len(h["after"])], h["after"])
                goes_on = start > 0 and equal == len(h["before"]) and not h["from_start"]
                if goes_on:
                    may_begin_earlier.setdefault(start, []).append(h["start"])
                if goes_on or h["in_long_run"] or end - start >= min_bytes:
                    passages.append((start, end, h["first_doc_id"]))
            merged: list[tuple] = []
            for start, end, first in sorted(passages, key=lambda p: (p[0], -p[1])):
                if merged and start <= merged[-1][1]:
                    merged[-1] = (merged[-1][0], max(end, merged[-1][1]), merged[-1][2])
                else:
                    merged.append((start, end, first))
            # within a longer passage it doesn't matter where a part of it begins
            unfinished = [hit for start, _, _ in merged for hit in may_begin_earlier.get(start, [])]
            return [(*_whole_words(data, start, end), first, unfinished) for start, end, first in merged]

        return pd.Series([of_text(t, h) for t, h in zip(texts, hits)])

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    chunked = texts.select("doc_id", "text_hash", chunks("text").alias("c"))
    zipped = F.arrays_zip("c.start", "c.end", "c.digest", "c.before", "c.after")
    placed = chunked.select("doc_id", "text_hash", F.inline_outer(zipped))
    placed = staging.table(placed.filter("digest is not null"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "start", "before", "after")
    first = placed.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    first = staging.table(first.select("digest", "first"))
    again = placed.join(first, "digest").filter(place != F.col("first"))

    may_reach = (F.col("before") == F.col("first.before")) | (F.col("after") == F.col("first.after"))
    hit = F.struct(
        "start", "end", F.col("first.doc_id").alias("first_doc_id"), F.col("first.text_hash").alias("first_hash"),
        F.col("first.start").alias("first_start"), may_reach.alias("may_reach"),
    )
    # a set, since the same row may be there several times
    hits = again.groupBy("doc_id", "text_hash").agg(F.collect_set(hit).alias("hits")).select("doc_id", "text_hash", F.inline("hits"))
    in_text = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    adjoins = F.coalesce(F.col("start") == F.lag("end").over(in_text), F.lit(False))
    source = F.struct("first_doc_id", "first_hash", (F.col("start") - F.col("first_start")).alias("shift"))
    hits = hits.withColumn("source", source).withColumn("adjoins", adjoins)
    goes_on = F.col("adjoins") & F.col("source").eqNullSafe(F.lag("source").over(in_text))
    hits = hits.withColumn("run", F.sum(F.when(F.col("adjoins"), 0).otherwise(1)).over(in_text))
    hits = hits.withColumn("stretch", F.sum(F.when(goes_on, 0).otherwise(1)).over(in_text))
    stretches = hits.groupBy("doc_id", "text_hash", "run", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.first("first_doc_id").alias("first_doc_id"),
        F.first("first_hash").alias("first_hash"), F.min("first_start").alias("first_start"), F.max("may_reach").alias("may_reach"),
    )
    in_run = Window.partitionBy("doc_id", "text_hash", "run")
    run_bytes = F.max("end").over(in_run) - F.min("start").over(in_run)
    stretches = stretches.withColumn("in_long_run", run_bytes >= min_bytes).filter("in_long_run or may_reach")
    first_end = (F.col("first_start") + F.col("end") - F.col("start")).alias("first_end")
    stretches = staging.table(stretches.drop("run", "stretch", "may_reach").select("*", first_end))

    same_doc = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))

    def to_their_ends(stretches: DataFrame, texts: DataFrame) -> DataFrame:
        at_first = ["first_hash", "first_start", "first_end", "reach"]
        wanted = stretches.groupBy("first_doc_id", "first_hash").agg(F.collect_set(F.struct(*at_first[1:])).alias("spans"))
        is_first = F.col("doc_id").eqNullSafe(F.col("first_doc_id")) & (F.col("text_hash") == F.col("first_hash"))
        around = texts.join(wanted, is_first).select("first_hash", F.inline(surroundings("text", "spans")))
        around = staging.table(around.dropDuplicates(at_first))
        hit = F.struct("start", "end", "first_doc_id", "in_long_run", "before", "after", "from_start")
        found = stretches.join(around, at_first).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        found = found.agg(F.collect_list(hit).alias("hits"))
        passages = texts.join(found, same_doc).select("doc_id", "text_hash", F.inline(extended("text", "hits")))
        return staging.table(passages.distinct())

    reach, finished = CHUNKS_BEFORE, []
    stretches = stretches.withColumn("reach", F.lit(reach))
    while True:
        passages = to_their_ends(stretches, texts)
        finished.append(passages.where(F.size("unfinished") == 0).drop("unfinished"))
        unfinished = passages.where(F.size("unfinished") > 0)
        if unfinished.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        # such texts are looked at again, as passages that touch become one
        reach *= FURTHER
        again = unfinished.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "unfinished").distinct()
        further = F.when(F.array_contains("unfinished", F.col("start")), reach).otherwise(F.col("reach"))
        stretches = staging.table(stretches.join(again, same_doc).withColumn("reach", further).drop(*again.columns))
        needed = stretches.select(F.explode(F.array("text_hash", "first_hash")).alias("text_hash")).distinct()
        texts = staging.table(lookup_join(texts, staging.table(needed), "text_hash", "left_semi"))


def _equal_bytes(a: bytes, b: bytes) -> int:
    """How many bytes are equal from the beginning on."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def _whole_words(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without a word cut at either end. Where a run of more than
    ``LONGEST_WORD`` bytes is cut, only its characters stay whole."""
    a, b = start, end
    if a > 0 and not data[a - 1 : a].isspace():
        while a < end and a - start <= LONGEST_WORD and not data[a : a + 1].isspace():
            a += 1
    while a < end and data[a : a + 1].isspace():
        a += 1
    if b < len(data) and not data[b : b + 1].isspace():
        while b > start and end - b <= LONGEST_WORD and not data[b - 1 : b].isspace():
            b -= 1
    if a - start > LONGEST_WORD or a >= b:
        a = start
    if end - b > LONGEST_WORD or a >= b:
        b = end
    while a < b and data[a] & 0xC0 == 0x80:
        a += 1
    while a < b < len(data) and data[b] & 0xC0 == 0x80:
        b -= 1
    return a, b


def drop_repeated_passages(docs: DataFrame, min_bytes: int = 128, chunking: Chunking = Chunking()) -> DataFrame:
    """``docs`` with the repeated passages cut out of their texts."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def of_text(text: str, cuts: np.ndarray) -> str:
            data, out, at = text.encode("utf-8", "surrogatepass"), [], 0
            for span in sorted(cuts, key=lambda s: s["start"]):
                out.append(data[at : span["start"]])
                at = span["end"]
            return b"".join([*out, data[at:]]).decode("utf-8", "surrogatepass")

        return pd.Series([t if s is None else of_text(t, s) for t, s in zip(texts, spans)])

    found = repeated_passages(docs, min_bytes, chunking)
    spans = found.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    same_doc = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    text = cut("row.text", "spans").alias("text")
    return as_rows(docs).join(spans, same_doc, "left").select(*fields(docs, ["text"]), text).select(*docs.columns)
