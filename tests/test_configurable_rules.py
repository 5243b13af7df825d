"""Scoring with non-default rule settings against a plain-Python scorer."""

import bisect
import datetime as dt
from collections import defaultdict

import pytest

from txrisk.operators.scoring import score
from txrisk.settings import RuleSet
from txrisk.sources.tables import transactions

RULES = RuleSet(
    amount_limits={"WITHDRAWAL": 1000.0, "DEPOSIT": 4000.0},
    odd_hours=(1, 6),
    merchant_marker="GROCERY",
    merchant_match="contains",
    rapid_min_count=2,
    rapid_window_seconds=1800,
    weight_large=10,
    weight_odd=20,
    weight_suspicious=30,
    weight_rapid=40,
    high_cutoff=60,
    medium_cutoff=25,
)


def clean(tx_type, value, applies):
    if tx_type is None:
        return value
    if tx_type != applies:
        return "N/A"
    return "UNKNOWN" if value is None else value


def brute_force(rows, rules):
    window = dt.timedelta(seconds=rules.rapid_window_seconds)
    times = defaultdict(list)
    nulls = defaultdict(int)
    for r in rows:
        if r["timestamp"] is None:
            nulls[r["account_number"]] += 1
        else:
            times[r["account_number"]].append(r["timestamp"])
    for v in times.values():
        v.sort()
    out = []
    for r in rows:
        ts, acct = r["timestamp"], r["account_number"]
        if ts is None:
            count = nulls[acct]
        else:
            v = times[acct]
            count = bisect.bisect_right(v, ts) - bisect.bisect_left(v, ts - window)
        merchant = clean(r["transaction_type"], r["merchant_code"], "PAYMENT")
        limit = rules.amount_limits.get(r["transaction_type"])
        large = limit is not None and r["amount"] is not None and r["amount"] > limit
        odd = ts is not None and rules.odd_hours[0] <= ts.hour < rules.odd_hours[1]
        if merchant is None:
            susp = False
        elif rules.merchant_match == "prefix":
            susp = merchant.startswith(rules.merchant_marker)
        else:
            susp = rules.merchant_marker in merchant
        fast = count >= rules.rapid_min_count
        points = large * rules.weight_large + odd * rules.weight_odd + susp * rules.weight_suspicious + fast * rules.weight_rapid
        level = "HIGH" if points >= rules.high_cutoff else "MEDIUM" if points >= rules.medium_cutoff else "LOW"
        out.append((r["transaction_id"], ts, acct, large, odd, susp, fast, points, level))
    return sorted(out, key=repr)


@pytest.mark.parametrize("rules", [RuleSet(), RULES], ids=["defaults", "custom"])
def test_scoring_equals_plain_python(spark, odd_dir, rules):
    txns = transactions(spark, odd_dir)
    got = sorted(
        (
            (r["transaction_id"], r["timestamp"], r["account_number"], r["large_amount_flag"], r["odd_hours_flag"],
             r["suspicious_merchant_flag"], r["rapid_tx_flag"], r["risk_score"], r["risk_level"])
            for r in score(txns, rules).collect()
        ),
        key=repr,
    )
    assert got == brute_force(txns.collect(), rules)


def test_rule_settings_are_checked():
    with pytest.raises(ValueError):
        RuleSet(merchant_match="suffix")
    with pytest.raises(ValueError):
        RuleSet(medium_cutoff=70, high_cutoff=50)
    with pytest.raises(ValueError):
        RuleSet(odd_hours=(5, 2))
