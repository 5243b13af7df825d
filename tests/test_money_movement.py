"""Chains, pass-through, influence, merchant sets, misspelt codes, spending
shifts and amount summaries against plain scans of small made-up tables."""

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from txrisk.operators import merchant_sets, misspellings, money_flow, spending
from txrisk.schema import TRANSACTION_SCHEMA

START = datetime.datetime(2024, 3, 9, 22, 0)  # the clocks change on the next day
DAY, TICK = datetime.timedelta(days=1), datetime.timedelta(microseconds=1)


def transfer(i, time, sender, recipient, amount, kind="TRANSFER"):
    return (f"t{i}", time, sender, kind, amount, None, recipient, False)


def table(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


@pytest.fixture(scope="module")
def transfers():
    pick = random.Random(4)
    rows = []
    for i in range(500):
        time = START + datetime.timedelta(minutes=15 * pick.randrange(1000)) + TICK * pick.randrange(2)
        amount = pick.choice([100.0, 90.0, 81.0, 99.99, 90.00000000000001, 95.5, 72.9, 0.0, -5.0, None])
        rows.append(transfer(i % 480, pick.choice([time] * 9 + [None]), pick.choice([*"ABCD", None]), pick.choice([*"ABCDE", None]), amount))
    # a long chain, with steps of exactly a day and amounts of exactly nine tenths
    amounts = list(itertools.accumulate(range(6), lambda a, _: 0.9 * a, initial=1000.0))
    rows += [transfer(f"c{i}", START + i * DAY, f"X{i}", f"X{i + 1}", a) for i, a in enumerate(amounts)]
    rows += [transfer("late", START + 7 * DAY + TICK, "X7", "X8", amounts[-1]), transfer("old", START + 30 * DAY, "X8", "X9", 1.0), transfer("p", START, "X1", "X2", 900.0, "PAYMENT")]
    return rows + rows[:9]


def valid(row):
    return row[3] == "TRANSFER" and row[1] and row[2] and row[6] and row[2] != row[6]


def test_money_chains(spark, transfers):
    rows = sorted((r for r in transfers if valid(r) and r[4] is not None and r[4] > 0), key=lambda r: r[1])
    after = defaultdict(list)
    for (i, a), (j, b) in itertools.permutations(enumerate(rows), 2):
        if b[2] == a[6] and a[1] < b[1] <= a[1] + DAY and 0.9 * a[4] <= b[4] <= a[4]:
            after[i].append(j)
    behind, ahead = [0] * len(rows), [0] * len(rows)
    for i in reversed(range(len(rows))):
        behind[i] = max((behind[j] + 1 for j in after[i]), default=0)
    for i in range(len(rows)):
        for j in after[i]:
            ahead[j] = max(ahead[j], ahead[i] + 1)
    want = Counter((r[0], r[1], r[2], r[6], r[4], a, b, a + b + 1) for r, a, b in zip(rows, ahead, behind) if a + b)
    got = money_flow.money_chains(table(spark, transfers)).collect()
    assert Counter(map(tuple, got)) == want
    assert max(r.chain_length for r in got if r.transaction_id == "tc0") == 7
    assert "tlate" not in {r.transaction_id for r in got}


def test_no_chains(spark, transfers):
    assert money_flow.money_chains(table(spark, transfers[:1])).count() == 0
    assert money_flow.money_chains(table(spark, [])).count() == 0


def test_pass_through(spark, transfers):
    rows = [r for r in transfers if valid(r)]
    want = Counter()
    for r in rows:
        past = [p for p in rows if p[6] == r[2] and p[1] < r[1]]
        last = [p for p in past if p[1] == max(q[1] for q in past)]
        best = min(last, key=lambda p: (p[0], p[4] is None, -(p[4] or 0), p[2]), default=None)
        found = (best[0], best[1], best[2], best[4], (r[1] - best[1]).total_seconds()) if best else (None,) * 5
        want[(r[0], r[1], r[2], r[6], r[4], *found)] += 1
    got = money_flow.pass_through_transfers(table(spark, transfers)).collect()
    assert Counter(map(tuple, got)) == want
    assert any(r.incoming_timestamp and r.timestamp - r.incoming_timestamp > 2 * DAY for r in got)


def test_influence_solves_its_equation(spark, transfers):
    rows = [r for r in transfers if r[3] == "TRANSFER" and r[2] and r[6] and r[2] != r[6]]
    sent, received = Counter(r[2] for r in rows), Counter(r[6] for r in rows)
    accounts = {*sent, *received}
    exact = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(300):
        idle = sum(v for a, v in exact.items() if not sent[a])
        new = dict.fromkeys(accounts, (0.15 + 0.85 * idle) / len(accounts))
        for r in rows:
            new[r[6]] += 0.85 * exact[r[2]] / sent[r[2]]
        exact = new
    got = {r.account_number: tuple(r)[1:] for r in money_flow.account_influence(table(spark, transfers)).collect()}
    assert {a: v[:2] for a, v in got.items()} == {a: (sent[a], received[a]) for a in accounts}
    assert {a: v[2] for a, v in got.items()} == pytest.approx(exact, rel=1e-3)
    assert sum(v[2] for v in got.values()) == pytest.approx(1)
    assert money_flow.account_influence(table(spark, [])).count() == 0


def test_influence_of_a_well_mixed_network_takes_few_rounds(spark, monkeypatch):
    pick = random.Random(6)
    rows = [transfer(i, START, f"a{i % 40}", f"a{pick.randrange(40)}", 1.0) for i in range(1600)]
    stored = []
    write = money_flow.Staging.table
    monkeypatch.setattr(money_flow.Staging, "table", lambda self, df: stored.append(df.columns) or write(self, df))
    assert money_flow.account_influence(table(spark, rows)).count() == 40
    # the first flow and one for every eight rounds
    assert stored.count(["to", "flow"]) <= 4


def test_merchants_paid_together(spark):
    pick = random.Random(8)
    rows = []
    for account in range(100):
        codes = [m for m, often in zip("ABCDEF", (0.9, 0.6, 0.5, 0.2, 0.05, 0.01)) if pick.random() < often]
        rows += [(f"t{len(rows)}", START, f"a{account}", "PAYMENT", 1.0, m, None, False) for m in [*codes, "only" + str(account), *codes[:1]]]
    rows += [("x", START, "a1", "TRANSFER", 1.0, "F", None, False), ("y", START, None, "PAYMENT", 1.0, "A", None, False)]
    baskets = defaultdict(set)
    for r in rows[:-2]:
        baskets[r[2]].add(r[5])
    count = lambda codes: sum(codes <= b for b in baskets.values())
    want = {}
    for size in range(2, 7):
        for codes in itertools.combinations("ABCDEF", size):
            if (n := count(set(codes))) >= 5:
                want[codes] = (n, n / 100, n / 100 / math.prod(count({c}) / 100 for c in codes))
    got = {tuple(r[0]): tuple(r)[1:] for r in merchant_sets.merchants_paid_together(table(spark, rows)).collect()}
    assert set(got) == set(want) and any(len(c) > 2 for c in want)
    assert all(got[c] == pytest.approx(want[c]) for c in want)
    assert merchant_sets.merchants_paid_together(table(spark, [])).count() == 0


def one_typo(a, b):
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    shorter, longer = sorted((a, b), key=len)
    one_out = {longer[:i] + longer[i + 1 :] for i in range(len(longer))}
    same_length = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a != b and (b in swaps or same_length or shorter in one_out)


def test_misspelt_codes(spark):
    pick = random.Random(6)
    codes = list({"".join(pick.choices("AB1\U0001f600", k=pick.randrange(1, 6))) for _ in range(60)})
    values = list({"".join(pick.choices("AB1\U0001f600", k=pick.randrange(1, 7))) for _ in range(60)}) + [" ab1 ", "ab1", "  ", "A" * 500]
    unknown = spark.createDataFrame([("m", v, i) for i, v in enumerate(values)] + [("a", "AB1", 5)], "kind string, value string, row_count long")
    known = spark.createDataFrame([("m", c) for c in codes] + [("m", None)], "kind string, code string")
    want = set()
    for i, v in enumerate(values):
        text = v.strip().upper()
        near = [(c, int(c != text)) for c in codes if text and (c == text or one_typo(text, c))]
        want |= {("m", v, c, e, i) for c, e in near if e == min(e for _, e in near)}
    assert Counter(map(tuple, misspellings.suggest_codes(unknown, known).collect())) == Counter(want)
    assert misspellings.suggest_codes(unknown, known.limit(0)).count() == 0


def test_spending_shifts(spark):
    pick = random.Random(3)
    rows = []
    for account in range(30):
        for _ in range(pick.randrange(1, 12)):
            time = START + DAY * pick.randrange(20 if account % 2 else 4)
            rows.append((f"t{len(rows)}", time, f"a{account}", pick.choice(["PAYMENT", "TRANSFER", "WITHDRAWAL", "DEPOSIT"]), float(pick.randrange(-1, 9)), None, None, None))
    rows += [("s", START + DAY * i, "steady", "PAYMENT", 4.0, None, None, None) for i in range(5)]
    rows += [("n", None, "steady", "PAYMENT", 4.0, None, None, None), ("n", START, None, "PAYMENT", 4.0, None, None, None), ("n", START, "steady", "PAYMENT", None, None, None, None)]
    spent = defaultdict(Counter)
    for r in rows:
        if r[1] and r[2] and r[4] is not None and r[3] != "DEPOSIT":
            spent[r[2]][r[1].date()] += r[4]
    want = {}
    for account, days in spent.items():
        first = min(days)
        x = [days[first + DAY * i] for i in range((max(days) - first).days + 1)]
        if len(set(x)) == 1:
            continue
        m = sum(x) / len(x)
        s = math.sqrt(sum((v - m) ** 2 for v in x) / len(x))
        sums = [abs(v - m * (i + 1)) for i, v in enumerate(itertools.accumulate(x))]
        at = next(i for i, v in enumerate(sums) if v >= max(sums) - 1e-9) + 1
        want[account] = (first + DAY * at, sum(x[:at]) / at, sum(x[at:]) / (len(x) - at), max(sums) / s / math.sqrt(len(x)))
    got = {r[0]: tuple(r)[1:] for r in spending.spending_shifts(table(spark, rows)).collect()}
    assert set(got) == set(want) and "steady" not in got
    for account, (day, *figures) in want.items():
        assert list(got[account][1:]) == pytest.approx(figures) and got[account][0] == day, account


def test_amount_quantiles_of_any_range(spark):
    pick = random.Random(9)
    rows = []
    for day, n in enumerate([1, 2, 3, 6, 0, 11, 13, 60, 900, 5000]):
        rows += [(f"t{i}", START + DAY * day, "a", pick.choice(["P", "P", None]), float(int(pick.expovariate(0.01))), None, None, None) for i in range(n)]
    summaries = spending.daily_amount_summaries(table(spark, rows))
    first = START.date()
    ranges = [(first + DAY * a, first + DAY * b) for a in range(10) for b in range(a, 10)]
    got = spending.amount_quantiles(summaries, spark.createDataFrame(ranges + ranges[:3], "from_date date, to_date date")).collect()
    groups = {(a, b, t): sorted(r[4] for r in rows if a <= r[1].date() <= b and r[3] == t) for a, b in ranges for t in ("P", None)}
    assert Counter((r[0], r[1], r[2]) for r in got) == Counter(k for k, v in groups.items() if v)
    for r in got:
        amounts = groups[r[0], r[1], r[2]]
        assert r.amount_count == len(amounts)
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            nearest = abs(ranks[0] - share * len(amounts)) <= 0.5 or abs(ranks[-1] - share * len(amounts)) <= 0.5
            inside = ranks[0] <= (share + 0.01) * len(amounts) and ranks[-1] >= (share - 0.01) * len(amounts)
            assert ranks and (inside or nearest), (r, share)
