"""Scoring texts with a bigram model in a log-frequency Bloom filter.

The filter doesn't store counts. A pair of words seen n times is entered under
the levels 1 to log2(n) + 1, and a worker that wants its count asks for one
level after another until the filter says no. The filter takes a few bytes per
pair, wrong answers are rare, and they only ever raise a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.sources.staging import Staging

#: A text ends with this token, which also stands before the next text's first word.
END = np.uint64(xxhash.xxh64_intdigest(b""))
#: Stands for every word outside the vocabulary.
RARE = np.uint64(xxhash.xxh64_intdigest(b"\nrare"))
#: Bytes of text whose words are in memory at once.
PIECE_BYTES = 1 << 21
#: Bits that an entry sets, all in one 64-bit word of the filter.
ENTRY_BITS = 6


@dataclass(frozen=True)
class ModelSettings:
    """Each worker holds the exact counts of the words that make up at least one
    in ``vocabulary`` tokens, so at most of that many (16 bytes each); the pairs
    take all rarer words for one. ``part_bytes`` bounds
    the part of the filter that is broadcast at once; a filter of several parts
    takes a pass over the texts for each. ``segments`` are built in a task each,
    so raise it with the corpus. ``prior`` is how many words seen after another
    weigh as much as the words' overall frequencies."""

    vocabulary: int = 2_000_000
    part_bytes: int = 128 << 20
    segments: int = 1 << 10
    bits_per_entry: int = 12
    prior: float = 200.0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, by ascending hash, and totals of the corpus."""

    hashes: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_words: int

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts of words, and whether they are in the vocabulary."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.counts[at], 0), known


@dataclass(frozen=True)
class FilterPart:
    """Segments ``first`` and following; ``starts`` has their places in ``bits``."""

    first: int
    starts: np.ndarray
    bits: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` has the exact count ``n`` of every word's
    hash ``word``, and ``filter`` the segments of the filter."""

    settings: ModelSettings
    counts: DataFrame
    least_count: int
    vocabulary: Broadcast
    filter: DataFrame
    parts: list[tuple[int, int]]

    def score(self, docs: DataFrame) -> DataFrame:
        """The columns of ``docs`` but ``text``, and ``n_tokens``, ``n_known``
        (tokens seen in training), ``base_score`` and ``score``.

        Tokens are the words and one end of text; a null text has only the end.
        ``base_score`` is the log10 probability by exact word counts with one
        added, ``score`` the one by the model. Existing columns of the added
        names are replaced. Rows and their columns aren't moved for the score;
        the counts of words outside the vocabulary are joined to them.
        """
        spark = docs.sparkSession
        staging = Staging(spark, "text-scores")
        added = ("text", "n_tokens", "n_known", "base_score", "score")
        kept = F.struct(F.lit(0), *[docs[f"`{c}`"] for c in docs.columns if c.lower() not in added]).alias("row")
        text = F.coalesce("text", F.lit("")).alias("text")
        scored = docs.select(kept, text, F.monotonically_increasing_id().alias("id"))
        for i, part in enumerate(self.parts):
            held = spark.sparkContext.broadcast(self._load(*part))
            if i == 0:
                measured = scored.select("row", "id", F.md5("text").alias("of"), _scorer(self, held, True)("text").alias("s"))
                total = staging.table(measured)
            else:
                # equal texts have equal scores
                more = docs.select(text).select(F.md5("text").alias("same"), _scorer(self, held, False)("text").alias("more"))
                more = staging.table(more.groupBy("same").agg(F.max("more.score").alias("more")))
                total = staging.table(
                    total.join(more, F.col("of") == F.col("same")).select(
                        "row", "id", "of", F.col("s").withField("score", F.col("s.score") + F.col("more")).alias("s")
                    )
                )
            held.unpersist()

        rare = total.select("id", F.explode_outer("s.rare").alias("word")).filter("word is not null")
        rare = rare.join(self.counts.filter(F.col("n") < self.least_count), "word").groupBy(F.col("id").alias("in"))
        rare = staging.table(rare.agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")))
        size = self.vocabulary.value.n_tokens + self.vocabulary.value.n_words + 1
        base = F.col("s.log_counts") + F.coalesce("log_rare", F.lit(0.0)) - F.col("s.n_tokens") * F.log10(F.lit(float(size)))
        columns = [c for c in docs.columns if c.lower() not in added]
        return total.join(rare, F.col("id") == F.col("in"), "left").select(
            *[F.col("row").getField(c).alias(c) for c in columns],
            "s.n_tokens",
            (F.col("s.n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            base.alias("base_score"),
            (F.col("s.score") + F.coalesce("log_rare", F.lit(0.0))).alias("score"),
        )

    def _load(self, first: int, last: int) -> FilterPart:
        rows = self.filter.filter(F.col("segment").between(first, last)).toArrow().sort_by("segment")
        segments = [np.frombuffer(b, np.uint64) for b in rows.column("bits").to_pylist()]
        sizes = np.zeros(last - first + 2, np.int64)
        sizes[rows.column("segment").to_numpy() - first + 1] = [len(s) for s in segments]
        return FilterPart(first, np.cumsum(sizes), np.concatenate([*segments, np.zeros(0, np.uint64)]))


def fit(docs: DataFrame, settings: ModelSettings = ModelSettings()) -> LanguageModel:
    """Learn from all whole texts of ``docs`` (null: empty). Words are split at
    ASCII whitespace, and A-Z are lower-cased. Other columns don't matter."""
    spark = docs.sparkSession
    staging = Staging(spark, "language-model")
    texts = docs.select("text")
    counts = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = staging.table(counts)
    vocabulary, least_count = _most_frequent(counts, settings.vocabulary)
    held = spark.sparkContext.broadcast(vocabulary)
    pairs = texts.mapInArrow(_pair_counter(held, settings.segments), "segment int, pairs binary, counts binary")
    segments = pairs.groupBy("segment").applyInPandas(_segment_builder(settings), "segment int, n_bytes long, bits binary")
    stored = staging.table(segments)
    parts, first, size = [], 0, 0
    for row in stored.select("segment", "n_bytes").orderBy("segment").collect():
        if size and size + row["n_bytes"] > settings.part_bytes:
            parts.append((first, row["segment"] - 1))
            first, size = row["segment"], 0
        size += row["n_bytes"]
    parts.append((first, settings.segments - 1))
    return LanguageModel(settings, counts, least_count, held, stored, parts)


def _most_frequent(counts: DataFrame, one_in: int) -> tuple[Vocabulary, int]:
    """The words that make up at least one in so many tokens, and the least
    count of such a word."""
    n_words, n_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    least = max(1, -(-n_tokens // one_in))
    top = counts.filter(F.col("n") >= least).toArrow()
    hashes = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], top.column("n").to_numpy()[order], n_tokens, n_words), least


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of a batch of texts: the hashes of its different tokens,
    the tokens as places in these, and where each text begins. The end of text
    comes first among the hashes."""
    texts = pc.fill_null(texts, "")
    through = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    done = 0
    while done < len(texts):
        before = through[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(through, before + PIECE_BYTES, "right")))
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(done, stop - done)))
        words = split.flatten()
        filled = pc.greater(pc.binary_length(words), 0)
        owner = np.repeat(np.arange(stop - done), split.value_lengths().to_numpy(zero_copy_only=False))
        n_words = np.bincount(owner[filled.to_numpy(zero_copy_only=False)], minlength=stop - done)
        encoded = words.filter(filled).dictionary_encode()
        different = encoded.dictionary.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, [b"", *different]), np.uint64, len(different) + 1)
        ends = np.cumsum(n_words + 1) - 1
        is_word = np.ones(len(encoded) + stop - done, bool)
        is_word[ends] = False
        tokens = np.zeros(len(is_word), np.int32)
        tokens[is_word] = encoded.indices.to_numpy(zero_copy_only=False) + 1
        yield hashes, tokens, ends - n_words
        done = stop


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for hashes, tokens, _ in _tokens(batch.column(0)):
            n = np.bincount(tokens, minlength=len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["word", "n"])


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pairs(hashes: np.ndarray, known: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A hash of every token together with the one before it."""
    modelled = np.where(known, hashes, RARE)
    before = np.concatenate([[0], tokens[:-1]])
    return _mixed(_mixed(modelled)[before] + modelled[tokens])


def _places(pairs: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The segment of each pair, and 32 more bits that tell it apart there."""
    segment = ((pairs >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    return segment.astype(np.int64), pairs.astype(np.uint32)


def _pair_counter(vocabulary: Broadcast, segments: int):
    """Counts the pairs of each piece of text and packs them by segment."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, tokens, _ in _tokens(batch.column(0)):
                known = vocabulary.value.lookup(hashes)[1]
                segment, pair = _places(_pairs(hashes, known, tokens), segments)
                found, n = np.unique(segment.astype(np.uint64) << np.uint64(32) | pair, return_counts=True)
                cuts = np.searchsorted(found >> np.uint64(32), np.arange(segments + 1, dtype=np.uint64))
                packed, n = found.astype(np.uint32), n.astype(np.uint32)
                filled = np.flatnonzero(np.diff(cuts))
                blobs = [[a[cuts[s] : cuts[s + 1]].tobytes() for s in filled] for a in (packed, n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int32()), *(pa.array(b, pa.binary()) for b in blobs)], ["segment", "pairs", "counts"]
                )

    return count


def _entry(segment: np.ndarray | int, pairs: np.ndarray, level: int, n_words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The word of the segment in which a pair is entered at a level, and the bits."""
    key = _mixed(pairs.astype(np.uint64) + (np.asarray(segment, np.uint64) << np.uint64(32)) + np.uint64(level << 56))
    at = ((key & np.uint64(0xFFFFFFFF)) * np.asarray(n_words, np.uint64)) >> np.uint64(32)
    bits = np.zeros(len(key), np.uint64)
    for i in range(ENTRY_BITS):
        bits |= np.uint64(1) << ((key >> np.uint64(28 + 6 * i)) & np.uint64(63))
    return at.astype(np.int64), bits


def _segment_builder(settings: ModelSettings):
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs = np.frombuffer(b"".join(rows["pairs"]), np.uint32)
        pairs, at = np.unique(pairs, return_inverse=True)
        counts = np.bincount(at, weights=np.frombuffer(b"".join(rows["counts"]), np.uint32))
        levels = np.floor(np.log2(counts) + 1e-9).astype(np.int64) + 1
        n_words = -(-int(levels.sum()) * settings.bits_per_entry // 64)
        words = np.zeros(n_words, np.uint64)
        for level in range(1, int(levels.max()) + 1):
            places, bits = _entry(key[0], pairs[levels >= level], level, n_words)
            np.bitwise_or.at(words, places, bits)
        return pd.DataFrame({"segment": [key[0]], "n_bytes": [words.nbytes], "bits": [words.tobytes()]})

    return build


def _counts_of(part: FilterPart, segment: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The count of each pair, as the middle of its highest level."""
    start = part.starts[segment - part.first]
    n_words = part.starts[segment - part.first + 1] - start
    levels = np.zeros(len(pairs), np.int64)
    asked = np.flatnonzero(n_words)
    while len(asked):
        level = int(levels[asked[0]]) + 1
        at, bits = _entry(segment[asked], pairs[asked], level, n_words[asked])
        asked = asked[part.bits[start[asked] + at] & bits == bits]
        levels[asked] = level
    middles = np.sqrt(2.0 ** np.arange(-1, 64) * (2.0 ** np.arange(0, 65) - 1))
    return middles[levels]


def _scorer(model: LanguageModel, held: Broadcast, with_base: bool):
    """Scores texts by the pairs that lie in one part of the filter; with the
    first part also what the vocabulary says of ``base_score``."""
    vocabulary, settings = model.vocabulary, model.settings

    @F.arrow_udf("n_tokens long, n_known long, log_counts double, score double, rare array<long>")
    def score(texts: pa.Array) -> pa.Array:
        words: Vocabulary = vocabulary.value
        part: FilterPart = held.value
        rare_tokens = words.n_tokens - int(words.counts.sum())
        # one more for all unseen words
        rare_words = words.n_words - len(words.hashes) + 1
        size = words.n_tokens + words.n_words + 1
        pieces: list[list[np.ndarray]] = []
        for hashes, tokens, starts in _tokens(texts):
            counts, known = words.lookup(hashes)
            uses = np.where(known, counts, rare_tokens)
            share = np.where(known, counts + 1, rare_tokens + rare_words) / size
            segment, pair = _places(_pairs(hashes, known, tokens), settings.segments)
            here = np.flatnonzero((segment >= part.first) & (segment < part.first + len(part.starts) - 1))
            token, before = tokens[here], np.concatenate([[0], tokens[:-1]])[here]
            together = np.minimum(_counts_of(part, segment[here], pair[here]), np.minimum(uses[token], uses[before]))
            p = (together + settings.prior * share[token]) / (uses[before] + settings.prior)
            logs = np.zeros(len(tokens))
            # a rare word's own share among them comes from its exact count, later
            logs[here] = np.log10(p / np.where(known, 1, rare_tokens + rare_words)[token])
            n_tokens = np.diff(np.append(starts, len(tokens)))
            unknown = ~known[tokens]
            n_rare = np.add.reduceat(unknown, starts, dtype=np.int64)
            pieces.append(
                [
                    n_tokens, n_tokens - n_rare, np.add.reduceat(np.log10(counts + 1)[tokens], starts),
                    np.add.reduceat(logs, starts), n_rare, hashes[tokens[unknown]].view(np.int64),
                ]
            )
        n_tokens, n_known, log_counts, scores, n_rare, rare = map(np.concatenate, zip(*pieces))
        if not with_base:
            n_rare, rare = np.zeros_like(n_rare), rare[:0]
        offsets = np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(rare))
        fields = [pa.array(a) for a in (n_tokens, n_known, log_counts, scores)]
        return pa.StructArray.from_arrays([*fields, lists], ["n_tokens", "n_known", "log_counts", "score", "rare"])

    return score
