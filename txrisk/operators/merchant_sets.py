"""Merchants that the same accounts pay."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.sources.staging import Staging


def merchants_paid_together(txns: DataFrame, least_percent: int = 5) -> DataFrame:
    """Sets of two or more merchants that at least ``least_percent`` of all
    paying accounts have each paid, at any time.

    Returns (merchant_codes, account_count, account_share, lift). ``lift``
    compares the share with the one expected if accounts chose merchants
    independently. Repeated payments count once, and rows without an account or
    merchant don't count. No payments give no sets.

    Merchants below the limit can't be part of a set and go first. At most
    100 / ``least_percent`` times the mean number of merchants an account pays
    are left, so an account's list stays short even if it has paid everyone.
    """
    staging = Staging(txns.sparkSession, "merchant-sets")
    paid = txns.where((F.col("transaction_type") == "PAYMENT") & F.col("account_number").isNotNull() & F.col("merchant_code").isNotNull())
    paid = staging.table(paid.select("account_number", "merchant_code").distinct())
    n_accounts = paid.select("account_number").distinct().count()
    enough = F.col("account_count") * 100 >= n_accounts * least_percent
    common = paid.groupBy("merchant_code").agg(F.count("*").alias("account_count")).where(enough)
    common = staging.table(common.select(F.col("merchant_code").alias("code"), (F.col("account_count") / n_accounts).alias("share")))
    baskets = paid.join(common, F.col("merchant_code") == F.col("code")).groupBy("account_number").agg(F.collect_set("code").alias("items"))
    baskets = staging.table(baskets.where(F.size("items") > 1).select("items"))
    # the library takes a share of the baskets; a little less keeps sets just at the limit
    support = min(1.0, max(0.0, (n_accounts * least_percent / 100 - 0.5) / max(baskets.count(), 1)))
    found = FPGrowth(minSupport=support).fit(baskets).freqItemsets
    sets = found.select(F.sort_array("items").alias("merchant_codes"), F.col("freq").alias("account_count"))
    sets = staging.table(sets.where((F.size("merchant_codes") > 1) & enough))
    chance = (
        sets.select("merchant_codes", F.explode("merchant_codes").alias("one")).join(common, F.col("one") == F.col("code"))
        .groupBy(F.col("merchant_codes").alias("codes")).agg(F.product("share").alias("chance"))
    )
    share = F.col("account_count") / n_accounts
    return sets.join(chance, F.col("merchant_codes") == F.col("codes")).select(
        "merchant_codes", "account_count", share.alias("account_share"), (share / F.col("chance")).alias("lift")
    )
