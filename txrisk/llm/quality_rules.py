"""Quality rules: word statistics and compression bands.

Text that repeats itself compresses far below the usual ratio, and encoded or
random text hardly compresses at all. Ratios depend on length, so each length
class has its own band; chunks of fixed size are checked too, which finds a
repetitive or random stretch inside a long document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
ASCII_SPACES = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Band:
    """Allowed compressed size per byte for texts of at least ``min_bytes``."""

    min_bytes: int
    lowest: float
    highest: float


@dataclass(frozen=True)
class QualityLimits:
    min_words: int = 10
    window_words: int = 5
    max_repeated_percent: int = 20
    level: int = 3
    chunk_bytes: int = 4096
    #: Share of a document's chunks that may lie outside the band.
    max_bad_chunks: float = 0.1
    #: By rising length. Prose of a few kilobytes comes to 0.35 to 0.6, texts of 400
    #: bytes to 0.74 and shorter ones to 0.81; base64 comes to 0.76 and more, to 0.79
    #: below 1 KB and 0.87 below 400 bytes. Below the first one ratios say too little.
    bands: tuple[Band, ...] = (
        Band(256, 0.25, 0.84), Band(400, 0.25, 0.77), Band(1024, 0.20, 0.75), Band(4096, 0.15, 0.70)
    )


RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, chunk_ratio_min double, chunk_ratio_max double, base_failed boolean, kept boolean"
)


def repeated_words(words: list[bytes], window: int) -> int:
    """Number of words that lie in a run of ``window`` words found at least
    twice in the text. Runs are numbered exactly, by doubling their length."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    runs, length = ids, 1
    while length < window:
        step = min(length, window - length)
        # overlapping halves still fix the whole run
        left, right = runs[: len(runs) - step], runs[step:]
        _, runs = np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)
        length += step
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[again] += 1
    edges[again + window] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str | None, limits: QualityLimits, compressor: zstandard.ZstdCompressor) -> tuple:
    """The fields of ``RESULT`` for one text; a null text has no words."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    word_chars = len(text) - sum(map(text.count, ASCII_SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = repeated_words(words, limits.window_words)
    failed = len(words) < limits.min_words or 100 * repeated > limits.max_repeated_percent * len(words)

    ratio = len(compressor.compress(data)) / len(data) if data else None
    size = limits.chunk_bytes
    chunks = [len(compressor.compress(data[i : i + size])) / size for i in range(0, len(data) - size + 1, size)]
    kept = not failed and _in_band(ratio, len(data), limits)
    if chunks:
        # the last bytes too, as a full chunk that ends with the text
        tail = [len(compressor.compress(data[-size:])) / size] if len(data) % size else []
        bad = sum(not _in_band(c, size, limits) for c in chunks + tail)
        kept = kept and bad <= limits.max_bad_chunks * len(chunks + tail)
    return (
        len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated,
        ratio, min(chunks, default=None), max(chunks, default=None), failed, kept,
    )


def _in_band(ratio: float | None, n_bytes: int, limits: QualityLimits) -> bool:
    band = next((b for b in reversed(limits.bands) if n_bytes >= b.min_bytes), None)
    return band is None or band.lowest <= ratio <= band.highest


def quality(text: Column, limits: QualityLimits = QualityLimits()) -> Column:
    """A struct of the measures and the verdict ``kept`` for each text."""

    @F.pandas_udf(RESULT)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=limits.level)
        names = [field.split()[0] for field in RESULT.split(", ")]
        return pd.DataFrame([measure(t, limits, compressor) for t in texts], columns=names)

    return of_batch(text)


def good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass the rules, unchanged. A null or empty text has
    too few words and goes."""
    return docs.filter(quality(F.col("text"), limits)["kept"])
