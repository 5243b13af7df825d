"""Text expressions shared by the corpus operations."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than the six ASCII whitespace ones.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACES = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words; zero for a null text."""
    return F.size(words(text)).cast("long")


def as_rows(docs: DataFrame, *more: Column) -> DataFrame:
    """Each row of ``docs`` as one struct, ``row``, so that its columns can't
    clash with others; and the columns ``more``, made from those of ``docs``."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), *more)


def fields(docs: DataFrame, replaced: Iterable[str] = ()) -> list[Column]:
    """The columns of ``docs`` out of ``row``, but those that are replaced."""
    gone = {name.lower() for name in replaced}
    return [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in gone]
