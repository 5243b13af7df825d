"""Registered codes that an unknown code most likely stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.cleaning import standardize_code
from txrisk.sources.staging import Staging


def suggest_codes(unknown: DataFrame, registered: DataFrame) -> DataFrame:
    """Pairs of an unknown value and a registered code one typo apart.

    ``unknown`` has (kind, value, row_count), ``registered`` (kind, code). The
    value is trimmed and upper-cased first; the code is taken as written. A typo
    is one character inserted, deleted or replaced, or two neighbours swapped.
    Returns (kind, value, registered_code, edits, row_count), ``edits`` 0 or 1;
    a value that equals a code gets no codes with a typo. Values that are empty
    after trimming have no suggestions, and all codes that fit are given.

    Both sides are indexed by themselves with any one character left out. Two
    strings one typo apart have such a form in common, and where the character
    was left out tells whether it is a typo, so strings are never compared in
    pairs. Values longer than any code by two characters or more are left out
    before that.
    """
    staging = Staging(unknown.sparkSession, "code-suggestions")
    codes = staging.table(registered.where("code is not null").select("kind", "code").distinct())
    longest = codes.agg(F.max(F.char_length("code"))).first()[0] or 0
    values = unknown.select("kind", "value", "row_count", standardize_code(F.col("value")).alias("text"))
    values = staging.table(values.where(F.char_length("text") <= longest + 1))

    asked = _one_left_out(values.select("kind", "value", "text"), "text", "v").drop("text")
    known = _one_left_out(codes, "code", "c").withColumnRenamed("kind", "code_kind")
    same_place = F.col("v_at") == F.col("c_at")
    swapped = (F.abs(F.col("v_at") - F.col("c_at")) == 1) & (F.col("v_left_out") == F.col("c_left_out"))
    whole = (F.col("v_at") == 0) | (F.col("c_at") == 0)
    pairs = asked.join(known, (F.col("kind") == F.col("code_kind")) & (F.col("v_rest") == F.col("c_rest")))
    pairs = pairs.where(whole | same_place | swapped)
    edits = F.min(F.when((F.col("v_at") == 0) & (F.col("c_at") == 0), 0).otherwise(1)).alias("edits")
    pairs = staging.table(pairs.groupBy("kind", "value", "code").agg(edits))
    exact = pairs.where("edits = 0").select(F.col("kind").alias("k"), F.col("value").alias("v"))
    found = pairs.join(exact, (F.col("kind") == F.col("k")) & (F.col("value") == F.col("v")), "left")
    counts = values.select(F.col("kind").alias("of_kind"), F.col("value").alias("of"), "row_count")
    return (
        found.where(F.col("v").isNull() | (F.col("edits") == 0))
        .join(counts, (F.col("kind") == F.col("of_kind")) & (F.col("value") == F.col("of")))
        .select("kind", "value", F.col("code").alias("registered_code"), "edits", "row_count")
    )


def _one_left_out(rows: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows with ``_rest``, the text as it is or without one character;
    ``_at``, 0 or that character's place; and ``_left_out``, the character."""
    text = F.col(column)

    def without(at: Column) -> Column:
        rest = F.when(at == 0, text).otherwise(F.concat(F.left(text, at - 1), F.substring(text, at + 1, F.char_length(text))))
        character = F.when(at > 0, F.substring(text, at, F.lit(1)))
        return F.struct(rest.alias(f"{prefix}_rest"), at.alias(f"{prefix}_at"), character.alias(f"{prefix}_left_out"))

    return rows.select("*", F.inline(F.transform(F.sequence(F.lit(0), F.char_length(text)), without)))
