"""Filtering crawled pages by domain lists that change over time.

Dated list entries become intervals in which they hold. Every capture is judged
by the entries that were active when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.sources.staging import Staging


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null
    if there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(domain, blocked, valid_from, valid_to) from dated entries of (domain,
    blocked, listed_on).

    An entry holds from its day until the domain's next entry; the last one
    has no end (null). Of several entries of one day, a blocking one wins.
    Entries without a domain or day are ignored, and a null ``blocked`` lifts
    the block.
    """
    domain = F.nullif(F.trim(F.lower("domain"), F.lit(". ")), F.lit(""))
    daily = (
        entries.select(domain.alias("domain"), "listed_on", F.coalesce("blocked", F.lit(False)).alias("blocked"))
        .dropna()
        .groupBy("domain", F.col("listed_on").alias("valid_from"))
        .agg(F.max("blocked").alias("blocked"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return daily.select("domain", "blocked", "valid_from", following.alias("valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked``, ``matched_domain`` and ``listed_since`` to captures
    with ``url`` and ``fetched_on``.

    The entry for the longest domain that is the host or contains it, and was
    active on the day of the fetch, decides. Without one, without a host or
    without a day the capture isn't blocked. Existing columns of the added
    names are replaced.

    Each host and day is judged once, however many captures it has, and the
    verdicts are joined back, so one busy host costs no more than any other
    before the last join. That joins two stored or scanned tables, which
    adaptive execution can split.
    """
    staging = Staging(captures.sparkSession, "url-filter")
    active = staging.table(validity_intervals(entries))
    added = ["blocked", "matched_domain", "listed_since"]
    row = F.struct(*[captures[f"`{c}`"] for c in captures.columns if c.lower() not in added])
    hosted = captures.select(row.alias("row"), url_host(F.col("url")).alias("host"), F.col("fetched_on").alias("day"))

    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    asked = hosted.select("host", "day").dropna().distinct().select("host", "day", F.explode(parents).alias("domain"))
    in_force = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    decisive = F.max(F.struct(F.length("domain"), "domain", "blocked", "valid_from")).alias("d")
    verdicts = asked.join(active, "domain").filter(in_force).groupBy("host", "day").agg(decisive)
    verdicts = staging.table(
        verdicts.select("host", "day", "d.blocked", F.col("d.domain").alias("matched_domain"), F.col("d.valid_from").alias("listed_since"))
    )
    return hosted.join(verdicts, ["host", "day"], "left").select(
        "row.*", F.coalesce("blocked", F.lit(False)).alias("blocked"), "matched_domain", "listed_since"
    )
