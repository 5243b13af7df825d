"""The corpus queries over a small folder of made-up tables against plain
Python, and the pipeline from end to end."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tests.llm import plain
from txrisk.llm import queries


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(21)

    def prose(n):
        return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n))

    texts = [prose(rng.randrange(60, 400)) + "\n" + prose(12) for _ in range(60)]
    item = prose(30)
    texts += texts[:6] + [f"{texts[7]} and more", f"{prose(80)} {item} {prose(40)}", None, "", "short", "no " * 300]
    texts += [f"{prose(50)}\nThe same line in many documents\nmail a{i}@b.org or 10.0.0.{i}" for i in range(5)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, rng.choice(["web", "web", "books", None])) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: tuple(r)[1:] for r in rows}


def test_repeated_lines(spark, corpus):
    folder, rows = corpus
    want = {d: (n, dropped, plain.sha256(kept)) for d, (n, dropped, kept) in plain.repeated_lines([r[:2] for r in rows]).items()}
    assert by_id(queries.repeated_lines(spark, folder)) == want


def test_near_duplicates(spark, corpus):
    folder, rows = corpus
    assert by_id(queries.near_duplicates(spark, folder)) == plain.near_duplicate_groups([r[:2] for r in rows])


def test_personal_data(spark, corpus):
    folder, rows = corpus
    got = by_id(queries.personal_data(spark, folder))
    for doc_id, text, _ in rows:
        spans = plain.personal_data(text)
        counts = Counter(s[3] for s in spans)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert got[doc_id] == (*(counts[k] for k in plain.PII), plain.sha256(joined), joined)


def test_quality(spark, corpus):
    folder, rows = corpus
    got = by_id(queries.document_quality(spark, folder))
    for doc_id, text, _ in rows:
        measures = plain.quality(text)
        failed = measures[0] < 10 or 100 * measures[4] > 20 * measures[0]
        assert got[doc_id][:5] == measures and got[doc_id][8] == failed and not (failed and got[doc_id][9])


def test_shards(spark, corpus):
    folder, rows = corpus
    got = by_id(queries.balanced_shards(spark, folder))
    shards = defaultdict(list)
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        size, checksum, law, shard, slot, grown = got[doc_id]
        assert (size, checksum, law, grown) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        shards[shard].append((slot, size))
    assert set(shards) <= set(range(16)) and all(sorted(s for s, _ in v) == list(range(len(v))) for v in shards.values())


def test_mix(spark, corpus):
    folder, rows = corpus
    got = by_id(queries.source_mix(spark, folder))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(plain.WORD.findall(text or ""))
    targets = plain.targets(sizes, {"books": 5, "web": 2, None: 1})
    for doc_id, text, source in rows:
        size, source_size, target, taken = got[doc_id]
        assert (size, source_size) == (len(plain.WORD.findall(text or "")), sizes[source])
        assert target == pytest.approx(targets[source]) and taken in [size * n for n in range(4)]


def test_likelihood(spark, corpus):
    folder, rows = corpus
    got = by_id(queries.text_likelihood(spark, folder))
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d, _, _ in rows}
    training = [t for d, t, _ in rows if not held[d]]
    total = sum(len(plain.WORD.findall(t or "")) + 1 for t in training)
    for doc_id, text, _ in rows:
        n_tokens, n_known, base = plain.word_likelihood(training, text)
        assert got[doc_id][:4] == (held[doc_id], n_tokens, n_known, total)
        assert got[doc_id][4] == pytest.approx(base) and got[doc_id][5] <= 0


def test_pipeline(spark, corpus):
    folder, rows = corpus
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "source", "shard", "slot"]
    texts = {r.doc_id: r.text for r in result.collect()}
    original = {d: t for d, t, _ in rows}
    assert all(original[d] == t for d, t in texts.items())
    # copies, the near copy, the benchmark passage and unfit texts are gone
    assert texts.keys().isdisjoint(range(60, 72)) and len(texts) > 20
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0, name
