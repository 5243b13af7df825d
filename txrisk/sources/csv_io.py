"""Lossless CSV export and import of transaction tables, and import of CSV
files that other programs wrote."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.parsing import parse_label, parse_timestamp
from txrisk.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

# A null is written as an empty unquoted field and an empty string as "".
# The reader maps the empty unquoted field to a marker no text column holds
# (a lone NUL character) and that marker to null, so the two stay apart.
_WRITE_NULL = ""
_READ_NULL = "\u0000"

# Options shared by writer and reader: microsecond timestamps, RFC 4180
# quoting (quotes doubled), no trimming.
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a CSV folder in time order (timestamp ascending, nulls
    last, then id). The global sort range-partitions the rows, so file
    ``part-00000`` holds the earliest rows and every file is sorted."""
    ordered = df.orderBy(F.asc_nulls_last("timestamp"), F.asc_nulls_last("transaction_id"))
    ordered.write.mode(mode).options(**CSV_OPTIONS).option("nullValue", _WRITE_NULL).option("emptyValue", '""').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema=TRANSACTION_SCHEMA) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with the declared
    schema. Multi-line parsing keeps values with embedded line breaks.

    ``schema=None`` infers column types from the text instead (an extra pass
    over the files; inferred timestamps follow the session's timestamp type),
    which suits a first look at an unknown file, not production loads."""
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", "").option("multiLine", "true")
    if schema is None:
        return reader.option("inferSchema", "true").option("nullValue", "").csv(path)
    return reader.schema(schema).option("nullValue", _READ_NULL).option("mode", "FAILFAST").csv(path)


def read_outside_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read transactions CSV files with a header that another program wrote.

    Fields are read as text by their names in each file's own header, so files
    may order their columns differently, and then typed: times
    with a space or ``T`` before the hour, with or without a fraction, labels
    as ``true`` or ``false``. Empty fields, and times, amounts and labels in
    other forms, become null. Text stays as it is.

    Set ``multi_line`` if text may hold line breaks. Each file is then read by
    one task; otherwise large files are split.
    """
    reader = spark.read.options(header=True, quote='"', escape='"', encoding="UTF-8", multiLine=multi_line)
    reader = reader.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    text = reduce(DataFrame.unionByName, [reader.csv(p).select(*TRANSACTION_COLUMNS) for p in _by_header(spark, path)])
    typed = {
        "timestamp": parse_timestamp(F.col("timestamp")),
        "amount": F.col("amount").try_cast("double"),
        "is_flagged": parse_label(F.col("is_flagged")),
    }
    return text.select(*[typed.get(c, F.nullif(F.col(c), F.lit(""))).alias(c) for c in TRANSACTION_COLUMNS])


def _by_header(spark: SparkSession, path: str) -> list[str | list[str]]:
    """The files below ``path`` in groups with the same first line; ``path``
    itself if all have the same. Spark takes column positions from one file
    only, so each group is read by itself."""
    lines = spark.read.text(path).select(
        "value", F.monotonically_increasing_id().alias("line"), "_metadata.file_path", "_metadata.file_block_start"
    )
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    groups = first.groupBy(F.rtrim("header", F.lit("\r"))).agg(F.collect_list("file_path").alias("files")).collect()
    return [path] if len(groups) < 2 else [[unquote(f) for f in g["files"]] for g in groups]
