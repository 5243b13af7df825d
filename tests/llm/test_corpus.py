"""Corpus operations against plain Python over small, odd tables. All texts are
made up for the tests, addresses and numbers included."""

import base64
import datetime
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from txrisk.llm import (
    decontamination,
    line_dedup,
    mixing,
    pii,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from txrisk.operators.components import connected_components
from txrisk.sources.staging import stage

SCHEMA = "doc_id long, text string, source string"


def prose(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Unique ids; nulls, empty and long texts, copies and near copies."""
    rng = random.Random(7)
    base = [prose(rng, 120) + "\n" + prose(rng, 30) for _ in range(12)]
    shared = "A line that many documents share, word for word"
    texts = base + base[:5] + [t + " more" for t in base[:4]] + [None, "", " \n\t ", "one", "ONE", "é" * 30, "x" * 50_000]
    texts += [f"{prose(rng, 8)}\n{shared}\n  {shared.upper()}\r\nend" for _ in range(4)] + ["é Ä " * 3000]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_repeated_lines(docs):
    df, rows = docs
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(df).collect()}
    assert got == plain.repeated_lines([r[:2] for r in rows])
    assert sum(n for _, n, _ in got.values()) > 0


def test_lines_arriving_in_any_order_and_merged_runs(spark):
    runs = line_dedup.LineRuns(spark, min_docs=3, runs_per_level=2)
    for batch in ([(5, 1, 1), (5, 2, 2)], [(9, 1, 1)], [(1, 1, 1), (1, 3, 3)], [(12, 1, 1), (3, 2, 2)], [(2, 1, 1)]):
        runs.add(spark.createDataFrame(batch, "doc_id long, key1 long, key2 long"))
    assert [tuple(r) for r in runs.repeated().collect()] == [(1, 1, 12)]


def test_near_duplicate_groups(docs):
    df, rows = docs
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(df).collect()}
    assert got == plain.near_duplicate_groups([r[:2] for r in rows])
    kept = [r.doc_id for r in simhash.one_per_group(df).collect()]
    assert sorted(kept) == sorted({c for _, c in got.values()})


def test_all_close_fingerprints_are_found(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for bits in (1, 2, 3, 3, 4):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = {p - (p >> 63 << 64): p for p in prints}
    found = simhash.close_pairs(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 3).collect()
    want = {(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 3}
    assert Counter((r.a, r.b) for r in found) == Counter(want)


def test_lookups_of_fingerprints_are_never_broadcast(spark):
    # stored, so that Spark estimates the many lookups by the few bytes of the file
    prints = stage(spark.range(500).select(F.xxhash64("id").alias("fingerprint")))
    pairs = simhash.close_pairs(prints, 3)
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_documents_are_never_broadcast(docs):
    grouped = simhash.near_duplicate_groups(docs[0])
    grouped.collect()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:])) + [(100, 101), (102, 101), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{n: 0 for n in order}, 100: 100, 101: 100, 102: 100}


def test_quality_measures(docs):
    df, rows = docs
    phrase = "the same five words again "
    extra = [phrase * 2, phrase * 40, "a b c d e", "a b c d e a b c d e f", "# $ %\n\n \n# $ %"]
    texts = [r[1] for r in rows] + extra
    table = df.sparkSession.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: tuple(r.q)[:5] for r in table.select("i", quality_rules.quality(F.col("text")).alias("q")).collect()}
    assert got == {i: plain.quality(t) for i, t in enumerate(texts)}


def test_compression_bands(spark):
    rng = random.Random(5)
    normal = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(1500))
    noise = " ".join(base64.b64encode(rng.randbytes(60)).decode() for _ in range(90))
    # no five words repeat, but the letters hardly change
    dull = " ".join("a" * (i + 1) for i in range(300))
    table = spark.createDataFrame([(1, normal), (2, noise), (3, dull), (4, None)], "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.good_documents(table).collect()] == [1]


def letters_of_prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n))[:n]


def encoded(rng, n):
    letters = base64.b64encode(rng.randbytes(n)).decode()
    return " ".join(letters[i : i + 20] for i in range(0, n, 20))[:n]


def test_long_texts_with_an_encoded_part_are_rejected(spark):
    # made-up texts
    rng = random.Random(8)
    texts = [letters_of_prose(rng, 40_000), letters_of_prose(rng, 8191)]
    texts += [letters_of_prose(rng, 20_000) + encoded(rng, 20_000), letters_of_prose(rng, 4096) + encoded(rng, 4095)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in quality_rules.good_documents(table).collect()) == [0, 1]


def test_short_encoded_texts_are_rejected(spark):
    # made-up texts
    rng = random.Random(8)
    texts = [letters_of_prose(rng, 600), *(encoded(rng, n) for n in range(256, 1024, 8))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.good_documents(table).collect()] == [0]


def test_personal_data(spark):
    texts = [
        None,
        "",
        "é a.b@c.de_x@y.com, x@y; 1.2.3.4.5.6.7.8 300.1.1.1 10.0.0.255",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 2 +49 (30) 1234-5678 +1 23",
        "card 4111 1111 1111 1111\n+1.1.1.1 +44 20 7946 0958 +44+44 20 7946 0958",
        "1" * 3000 + " " + "a" * 3000 + "@b " + "9 " * 2000 + "a@b" + ".c" * 2000,
    ]
    rng = random.Random(11)
    texts += ["".join(rng.choices("0123456789 .-+@ab\n", k=400)) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("personal_data", F.lit(1))
    found = {r.doc_id: r.personal_data for r in pii.find_personal_data(df).collect()}
    for i, text in enumerate(texts):
        base = [tuple(s)[:4] for s in found[i] if s.kind in plain.PII]
        assert base == plain.personal_data(text), text


def test_checksums_and_context_decide(spark):
    texts = ["GB82 WEST 1234 5698 7654 32.", "GB83 WEST 1234 5698 7654 32.", "id 078-05-1120", "my SSN is 078-05-1120"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [[s.kind for s in r[1]] for r in pii.find_personal_data(df).collect()] == [["iban"], [], [], ["national_id"]]


def test_context_reaches_past_other_matches_and_ibans_end_by_country(spark):
    # made-up numbers
    want = {
        "SSN 078-05-1120, 078-05-1121": ["078-05-1120", "078-05-1121"],
        "078-05-1120 and also 078-05-1121 SSN": ["078-05-1121"],
        "078-05-1120 078-05-1121 SSN": ["078-05-1120", "078-05-1121"],
        "AT61 1904 3002 3457 3201 EUR": ["AT61 1904 3002 3457 3201"],
        "ES9121000418450200051332 BIC": ["ES9121000418450200051332"],
    }
    df = spark.createDataFrame([(t,) for t in want], "text string")
    found = {r.text: [r.text[s.start : s.end] for s in r.personal_data] for r in pii.find_personal_data(df).collect()}
    assert found == want


@pytest.mark.parametrize("n_shards", [1, 4])
def test_shards(docs, n_shards):
    df, rows = docs
    sized = df.unionByName(df.limit(0)).withColumn("shard", F.lit("old"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    got = sharding.assign_shards(sized, n_shards, size, F.col("doc_id")).orderBy("shard", "slot").collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 1
    assert all(s == list(range(len(s))) for s in slots.values())
    largest = max(len((r[1] or "").encode()) + 1 for r in rows)
    assert all(abs(sizes[s] - sum(sizes.values()) / n_shards) <= largest for s in range(n_shards))


def test_one_repeated_row_is_cut_between_shards(spark):
    same = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.lit("x").alias("text"))
    got = sharding.assign_shards(same, 4, F.lit(1), F.col("doc_id")).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in got) == [100] * 4


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, None if i % 5 == 4 else "abcd"[min(i % 11, 3)], rng.randint(0, 30)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weight = F.element_at(F.array(F.lit(50), F.lit(2), F.lit(1)), (F.col("source_rank") % 3 + 1).cast("int"))
    got = mixing.mix_sources(df, F.col("size"), weight).collect()
    assert len(got) == 3000 and {r.copies for r in got} <= {0, 1, 2, 3}
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = plain.targets(sizes, {s: (50, 2, 1)[i % 3] for i, s in enumerate(names)})
    assert {r.source: round(r.target, 6) for r in got} == {s: round(t, 6) for s, t in want.items()}
    assert all(abs(taken[s] - want[s]) <= 30 for s in names) and sum(taken.values()) <= sum(sizes.values())
    again = mixing.mix_sources(df.repartition(5), F.col("size"), weight).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}


def test_benchmark_passages(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (16, 40, 70)]
    swapped = items[1].split()
    swapped[4::5] = ["other"] * len(swapped[4::5])
    half = items[2].split()[35:]
    texts = [
        prose(rng, 300), f"{prose(rng, 50)} {items[0].upper()} {prose(rng, 9)}", " ".join(swapped), " ".join(half),
        " ".join(items[2].split()[:9]) + prose(rng, 60), None, "", "w1",
    ]
    docs = spark.createDataFrame([(i if i else None, t, "s") for i, t in enumerate(texts)], SCHEMA)
    benchmark = [*enumerate(items), (7, items[0]), (8, None), (9, "too short")]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.equal_words) for r in found) == [(1, 0, 16), (2, 1, 32), (3, 2, 35)]
    # an item of few words may be any phrase
    docs = docs.unionByName(spark.createDataFrame([(50, "this is too short", "s")], SCHEMA))
    assert decontamination.contaminated(docs, benchmark).filter("doc_id = 50").first().item_id == 9
    texts.append("this is too short")
    clean = decontamination.without_benchmark(docs, benchmark)
    assert Counter(r.text for r in clean.collect()) == Counter(t for i, t in enumerate(texts) if i not in (1, 2, 3))


def test_every_allowed_substitution_in_short_items_is_found(spark):
    items = {n: [f"i{n}w{i}" for i in range(n)] for n in range(1, 21)}
    texts = []
    for n, item in items.items():
        changes = n // 5 if n >= 8 else 0
        for places in itertools.combinations(range(n), changes):
            texts.append((n, " ".join(["before", *("x" if i in places else w for i, w in enumerate(item)), "after"])))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    # items without an id are found too
    benchmark = [(None if n in (9, 12) else n, " ".join(item)) for n, item in items.items()]
    found = decontamination.contaminated(docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_words) for r in found} == {(i, n) for i, (n, _) in enumerate(texts)}
    assert len(found) == len(texts) and {r.item_words for r in found if r.item_id is None} == {9, 12}


def test_repeated_passages(spark):
    rng = random.Random(9)
    passage = prose(rng, 60).replace("w1", "é")
    texts = [f"{prose(rng, 70)} {passage} {prose(rng, 40)}" for _ in range(3)] + [prose(rng, 200), None, "", "a" * 9000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    found = substring_dedup.repeated_passages(docs).filter("doc_id < 6").collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(1, 0), (2, 0)}
    for r in found:
        assert texts[r.doc_id].encode()[r.start : r.end].decode() in passage + " "
    cleaned = {r.doc_id: r.text for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert [cleaned[i] for i in (0, 3, 4, 5)] == [texts[i] for i in (0, 3, 4, 5)]
    assert all(len(cleaned[i]) < len(texts[i]) - 128 for i in (1, 2))


def test_short_repeated_passages_are_found_to_their_ends(spark):
    rng = random.Random(12)
    passages = [prose(rng, n) for n in (51, 55, 60) for _ in range(60)]
    texts = [f"{prose(rng, 40)} <{i}> {p} <{i}> {prose(rng, 40)}" for i, p in enumerate(passages)]
    texts += [f"{prose(rng, 33)} ({i}) {p} ({i}) {prose(rng, 20)}" for i, p in enumerate(passages)]
    found = substring_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = sorted((r.doc_id, texts[r.doc_id].encode()[r.start : r.end].decode().strip(), r.first_doc_id) for r in found)
    want = [(len(passages) + i, p, i) for i, p in enumerate(passages)]
    # in a rare passage no whole chunk lies
    assert set(got) <= set(want) and len(got) == len(set(got)) >= 0.99 * len(want)


def test_passages_are_followed_back_to_their_beginning(spark):
    rng = random.Random(12)
    # with so few places to cut at, copies are cut alike only after hundreds of chunks
    chunking = substring_dedup.Chunking(min_bytes=16, max_bytes=32, end_bits=12)
    passage, other = prose(rng, 6000), prose(rng, 3000)
    texts = [f"{prose(rng, 41)} {passage} {prose(rng, 40)}", f"{prose(rng, 30)} {passage} {prose(rng, 9)} {other}", other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = substring_dedup.repeated_passages(docs, chunking=chunking).collect()
    got = sorted((r.doc_id, texts[r.doc_id][r.start : r.end].strip(), r.first_doc_id) for r in found)
    assert got == [(1, passage, 0), (2, other, 1)]


def test_passages_of_a_repeated_row(spark):
    rng = random.Random(13)
    passage = prose(rng, 100)
    rows = [(1, f"{prose(rng, 40)} {passage}"), *[(2, f"{passage} {prose(rng, 40)}")] * 3]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, rows[1][1][r.start : r.end].strip(), r.first_doc_id) for r in found] == [(2, passage, 1)]


def test_url_lists_hold_from_their_day(spark):
    day = datetime.date
    entries = [
        ("bad.org", True, day(2024, 1, 10)), ("bad.org", False, day(2024, 2, 1)), ("bad.org", True, day(2024, 2, 1)),
        ("bad.org", False, day(2024, 3, 1)), ("Ok.bad.org.", False, day(2024, 1, 10)), (None, True, day(2024, 1, 1)), ("x.org", True, None),
    ]
    urls = {
        "http://bad.org/x": (False, True, True, False),
        "HTTPS://u:p@www.BAD.org:80?q": (False, True, True, False),
        "https://a.ok.bad.org./": (False, False, False, False),
        "https://notbad.org/bad.org": (False,) * 4,
        "http://a@ok.org@bad.org/": (False, True, True, False),
        "bad.org": (False,) * 4,
        None: (False,) * 4,
    }
    days = [day(2024, 1, 9), day(2024, 1, 10), day(2024, 2, 1), day(2024, 3, 1)]
    captures = [(u, d, "old") for u in urls for d in [*days, None]]
    got = url_filter.judge_captures(
        spark.createDataFrame(captures, "url string, fetched_on date, blocked string"),
        spark.createDataFrame(entries, "domain string, blocked boolean, listed_on date"),
    ).collect()
    verdict = {(r.url, r.fetched_on): r.blocked for r in got}
    assert len(got) == len(captures) and not any(verdict[u, None] for u in urls)
    assert {u: tuple(verdict[u, d] for d in days) for u in urls} == urls


def test_toxicity_chain_on_held_out_documents(spark):
    rng = random.Random(6)

    def row(i):
        insult, threat = rng.random() < 0.3, False
        words = prose(rng, 60, 600).split()
        if insult:
            words[rng.randrange(60)] = rng.choice(["Fool!", "idiot,", "clown"])
            threat = rng.random() < 0.5
            if threat:
                words[rng.randrange(60)] = "beware"
        return i, " ".join(words), int("beware" in words), int(bool({"Fool!", "idiot,", "clown"} & set(words)))

    rows = spark.createDataFrame([row(i) for i in range(1500)], "doc_id long, text string, threat int, insult int")
    chain = toxicity.fit_chain(rows.filter("doc_id < 1000"), ["insult", "threat"])
    held = rows.filter("doc_id >= 1000").unionByName(spark.createDataFrame([(None, None, 0, 0)], rows.schema))
    scored = chain.score(held).collect()
    for category in ("insult", "threat"):
        right = sum(r[f"is_{category}"] == bool(r[category]) for r in scored)
        assert right / len(scored) > 0.95


def test_empty_tables(spark, docs):
    none = docs[0].limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        line_dedup.drop_repeated_lines(none), simhash.near_duplicate_groups(none), simhash.one_per_group(none),
        sharding.assign_shards(none, 3, F.lit(1), F.col("doc_id")), mixing.mix_sources(none, F.lit(1), F.lit(1)),
        substring_dedup.repeated_passages(none), decontamination.contaminated(none, benchmark),
        pii.find_personal_data(none), quality_rules.good_documents(none),
    ):
        assert result.count() == 0
    assert decontamination.without_benchmark(docs[0], benchmark).count() == docs[0].count()


def test_substitutions_in_any_window_of_a_long_item_are_found(spark):
    item = [f"w{i}" for i in range(45)]
    rng = random.Random(3)
    # 20 words of the item at any place, four of them changed, in each of 2000 ways
    texts = []
    for _ in range(2000):
        start, changed = rng.randrange(26), rng.sample(range(20), 4)
        texts.append(" ".join("x" if i in changed else w for i, w in enumerate(item[start : start + 20])))
    docs = spark.createDataFrame([(i, f"a b {t} c d") for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted(r.doc_id for r in found) == list(range(2000)) and {r.equal_words for r in found} == {16}


def test_memory_for_a_long_text_with_many_passages(spark):
    # each of the 20,000 places where a seed fits needs the words beside it, not the whole text
    item = " ".join(f"i{i}" for i in range(30))
    text = " ".join(f"{item} {' '.join(f'w{n}x{i}' for i in range(170))}" for n in range(300))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in found] == [(1, 7, 299 * 200, 30)]


def test_many_matches_in_one_text(spark):
    # made-up addresses; the spans reach over several blocks
    rng = random.Random(1)
    text = "é ".join(rng.choice(["a@b.c", "x.y@z.org", "1.2.3.4", "1.2.3.999", "+44 20 7946 0958"]) for _ in range(2000))
    found = pii.find_personal_data(spark.createDataFrame([(text,)], "text string")).first().personal_data
    assert [tuple(s)[:4] for s in found if s.kind in plain.PII] == plain.personal_data(text)


def test_extra_columns_come_through(spark, docs):
    df = docs[0].filter("doc_id < 20")
    names = ["id", "hash", "lines", "dropped", "_row", "_id", "number", "of", "node", "print", "row", "spans", "first_id"]
    more = df.select("*", *[F.lit(n).alias(n) for n in names], F.lit("old").alias("Fingerprint"))
    benchmark = spark.createDataFrame([(1, " ".join(docs[1][3][1].split()[:30]))], "item_id long, text string")
    results = [
        line_dedup.drop_repeated_lines(more), simhash.near_duplicate_groups(more), simhash.one_per_group(more),
        substring_dedup.drop_repeated_passages(more), decontamination.without_benchmark(more, benchmark),
        sharding.assign_shards(more, 3, F.lit(1), F.col("doc_id")), pii.find_personal_data(more),
        mixing.mix_sources(more, F.lit(1), F.lit(1)), quality_rules.good_documents(more),
    ]
    for result in results:
        rows = result.select("doc_id", *names).collect()
        assert rows and all(list(r)[1:] == names for r in rows)
    prints = {r.fingerprint for r in results[1].select("fingerprint").collect()}
    assert "old" not in prints and len(prints) > 5


def test_repeated_lines_with_text_ids_and_lenient_settings(spark, docs):
    df, rows = docs
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        named = df.withColumn("doc_id", F.format_string("%03d", "doc_id"))
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(named).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == plain.repeated_lines([(f"{r[0]:03d}", r[1]) for r in rows])


def test_toxicity_chain_with_few_or_no_labels(spark):
    rows = [(i, f"{'bad' if i % 3 == 0 else 'good'} word{i % 7}", int(i % 3 == 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    few = toxicity.ChainSettings(max_labelled=90)
    chains = [toxicity.fit_chain(df, ["toxic"], few) for df in (labelled, labelled.repartition(7))]
    a, b = ({r.doc_id: r.p_toxic for r in c.score(labelled).collect()} for c in chains)
    assert a == pytest.approx(b) and len(set(a.values())) > 1
    assert toxicity.choose_labelled(labelled, few).count() == 90
    none = toxicity.fit_chain(labelled.limit(0), ["toxic"])
    assert {(round(r.p_toxic, 9), r.is_toxic) for r in none.score(labelled).collect()} == {(0.0, False)}
