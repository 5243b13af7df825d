"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. To find all pairs within a few bits, fingerprints
are cut into two segments: two fingerprints at distance d agree in one segment
up to d / 2 bits. So a table of segment values is looked up with every value in
a small Hamming ball around each segment, and the hits' complete distance is
checked.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.text import as_rows, fields
from txrisk.operators.components import connected_components
from txrisk.sources.staging import Staging

SEED = 42
SEGMENT_BITS = 32
#: Shingles whose bits are counted at once, which bounds memory on long texts.
BLOCK = 1 << 14
_UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned number.

    Words are split at ASCII whitespace and A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; one without words (or null) gets 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_UPPER_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[len(words) - n :].tolist())
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for done in range(0, n, BLOCK):
        size = min(BLOCK, n - done)
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in islice(spans, size)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a (signed) long."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of_batch(text)


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints at most ``max_distance``
    bits apart, each pair once. ``prints`` has one column, ``fingerprint``.

    A ball around a segment is looked up from one side only: of two values
    that differ in k bits, the one with fewer of these bits set (or, if there
    are equally many, either one) reaches the other by flips that set at least
    half of the bits.
    """
    distinct = prints.select("fingerprint").distinct()
    radius = max_distance // 2
    mask = (1 << SEGMENT_BITS) - 1

    def segment(i: int) -> Column:
        value = F.shiftrightunsigned("fingerprint", SEGMENT_BITS * i).bitwiseAND(F.lit(mask))
        return F.struct(F.lit(i).alias("segment"), value.alias("value"))

    segments = F.array(segment(0), segment(1))
    table = distinct.select("fingerprint", F.inline(segments))
    ball = [0] + [
        sum(1 << b for b in bits) for k in range(1, radius + 1) for bits in combinations(range(SEGMENT_BITS), k)
    ]
    flips = F.explode(F.array(*[F.lit(f).cast("long") for f in ball]))
    probes = table.select(F.col("fingerprint").alias("other"), "segment", "value", flips.alias("flip"))
    set_bits = F.bit_count(F.col("flip").bitwiseAND(F.bitwise_not("value"))) * 2
    probes = probes.filter(set_bits >= F.bit_count("flip")).select(
        "other", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value")
    )
    differing = F.col("fingerprint").bitwiseXOR(F.col("other"))
    first_segment = F.bit_count(differing.bitwiseAND(F.lit(mask)))
    # probes are many times the rows that Spark expects, so never a broadcast
    hits = table.join(probes.hint("merge"), ["segment", "value"]).filter(
        (F.col("fingerprint") != F.col("other"))
        & (F.bit_count(differing) <= max_distance)
        # pairs that are close in both segments are taken from the first
        & ((F.col("segment") == 0) | (first_segment > radius))
    )
    return hits.select(F.least("fingerprint", "other").alias("a"), F.greatest("fingerprint", "other").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The columns of ``docs`` but ``text``, and ``fingerprint`` (16 lowercase
    hex digits) and ``component_id``, for every row.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; a component is everything reachable over links, and
    is named after its smallest ``doc_id``. Equal fingerprints are one node of
    the graph, so large groups of copies cost no links. Null ids take part but
    name a component only if it has no other (its id is then null). Existing
    columns of the added names are replaced.
    """
    staging = Staging(docs.sparkSession, "simhash")
    replaced = ("text", "fingerprint", "component_id")
    kept = [docs[f"`{c}`"] for c in docs.columns if c.lower() not in replaced]
    prints = fingerprints(F.col("text"), shingle_words).alias("print")
    marked = staging.table(docs.select(F.struct(*kept).alias("row"), F.col("doc_id").alias("id"), prints))
    groups = _groups(staging, marked, max_distance)
    # about as many groups as documents, so never a broadcast
    return marked.join(groups.hint("merge"), F.col("print") == F.col("of")).select(
        *fields(docs, replaced), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents with only one kept of each component of near duplicates:
    the one with the smallest ``doc_id`` (null last), or any single one of the
    rows that share it. The texts are moved once, to meet the kept rows."""
    staging = Staging(docs.sparkSession, "simhash-keep")
    number = F.monotonically_increasing_id().alias("number")
    prints = fingerprints(F.col("text"), shingle_words).alias("print")
    marked = staging.table(as_rows(docs, number, F.col("doc_id").alias("id"), prints))
    groups = _groups(staging, marked, max_distance)
    placed = marked.select("number", "id", "print").join(groups, F.col("print") == F.col("of"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "number")).alias("first")
    keep = staging.table(placed.groupBy("node").agg(first).select("first.number"))
    # about as many rows as documents, so never a broadcast
    return marked.join(keep.hint("merge"), "number", "left_semi").select("row.*")


def _groups(staging: Staging, marked: DataFrame, max_distance: int) -> DataFrame:
    """For every fingerprint (``of``) in ``marked``: the smallest fingerprint
    of its component (``node``) and the component's smallest document."""
    smallest = staging.table(marked.groupBy("print").agg(F.min("id").alias("first_id")))
    pairs = close_pairs(smallest.select(F.col("print").alias("fingerprint")), max_distance)
    linked = connected_components(pairs).withColumnRenamed("node", "linked")
    placed = smallest.join(linked, F.col("print") == F.col("linked"), "left").select(
        F.col("print").alias("of"), F.coalesce("component", "print").alias("node"), "first_id"
    )
    names = placed.groupBy(F.col("node").alias("named")).agg(F.min("first_id").alias("component_id"))
    return staging.table(placed.join(names, F.col("node") == F.col("named")).select("of", "node", "component_id"))
