"""Language model, conversation trie and spelling variants against plain
Python. All texts and turns are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from txrisk.llm import conversation_trie, language_model, spelling

TEXTS = "doc_id long, text string, score string"


def phrases(rng, n):
    """Words that mostly follow one another in a fixed order."""
    words = [rng.randrange(300)]
    while len(words) < n:
        words.append((words[-1] * 7 + 3) % 300 if rng.random() < 0.8 else rng.randrange(300))
    return " ".join(f"w{w}" for w in words)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    texts = [phrases(rng, rng.randrange(1, 200)) for _ in range(300)]
    texts += [None, "", " \n", "Ä É", "A\x0bb\x1cc", "W1 " * 30_000, *(f"once{i}" for i in range(50))]
    return texts, spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], TEXTS)


@pytest.mark.parametrize(
    "settings",
    [
        language_model.ModelSettings(),
        # few words in the vocabulary, and a filter of many parts
        language_model.ModelSettings(vocabulary=250, part_bytes=2000, segments=16),
    ],
)
def test_word_likelihood_is_exact(corpus, settings):
    texts, df = corpus
    model = language_model.fit(df.filter("doc_id % 3 > 0"), settings)
    assert len(model.parts) == 1 or settings.part_bytes == 2000
    training = [t for i, t in enumerate(texts) if i % 3]
    rows = model.score(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_tokens, n_known, base = plain.word_likelihood(training, texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (n_tokens, n_known)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0


def test_parts_of_the_filter_add_up(corpus):
    _, df = corpus
    scores = []
    for part_bytes in (1 << 20, 3000):
        model = language_model.fit(df, language_model.ModelSettings(part_bytes=part_bytes, segments=16))
        scores.append((len(model.parts), {r.doc_id: r.score for r in model.score(df).collect()}))
    assert scores[0][0] == 1 < scores[1][0]
    assert scores[0][1] == pytest.approx(scores[1][1])


def test_order_of_words_is_learned(spark, corpus):
    _, df = corpus
    model = language_model.fit(df)
    rng = random.Random(5)
    fresh = [phrases(rng, 100) for _ in range(40)]
    mixed = [" ".join(rng.sample(t.split(), 100)) for t in fresh]
    rows = model.score(spark.createDataFrame(list(enumerate(fresh + mixed)), "doc_id long, text string")).collect()
    score = {r.doc_id: r.score for r in rows}
    assert all(score[i] > score[i + 40] + 10 for i in range(40))
    assert all(r.score > r.base_score for r in rows if r.doc_id < 40)


def test_filter_counts_are_powers_of_two():
    settings = language_model.ModelSettings(segments=1, bits_per_entry=24)
    build = language_model._segment_builder(settings)
    import pandas as pd

    pairs = np.arange(1, 4001, dtype=np.uint32)
    rows = pd.DataFrame({"segment": [0], "pairs": [pairs.tobytes()], "counts": [(pairs % 40 + 1).astype(np.uint32).tobytes()]})
    bits = np.frombuffer(build((0,), rows)["bits"][0], np.uint64)
    part = language_model.FilterPart(0, np.array([0, len(bits)]), bits)
    asked = np.arange(1, 8001, dtype=np.uint32)
    got = language_model._counts_of(part, np.zeros(8000, np.int64), asked)
    true = asked % 40 + 1
    assert np.all(got[:4000] >= true[:4000] / 1.5)
    assert np.mean(np.abs(np.log2(got[:4000] / true[:4000])) <= 0.6) > 0.98
    assert np.mean(got[4000:] > 0) < 0.02


def test_language_model_without_texts(spark, corpus):
    _, df = corpus
    model = language_model.fit(df.limit(0))
    rows = model.score(df.filter("doc_id < 3")).collect()
    assert len(rows) == 3 and all(r.n_known == 0 and r.base_score == 0 == r.score for r in rows)
    assert language_model.fit(df).score(df.limit(0)).count() == 0


def test_conversation_trie(spark, monkeypatch):
    # shards of four conversations, so that nodes lie in many of them
    monkeypatch.setattr(conversation_trie, "SHARD_BITS", 2)
    rng = random.Random(1)
    talks = {i * 3: [(rng.choice("ua"), rng.choice(["a b", "c", ""])) for _ in range(rng.randrange(5))] for i in range(120)}
    talks |= {1000 + i: [("u", "same first turn"), ("a", f"{i}")] for i in range(40)}
    talks[2000] = [("u", f"turn {i}") for i in range(1500)]
    rows = [(c, i if i else None, r or None, t or None, 0) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "u", "belongs to no conversation", 0))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    trie = conversation_trie.build_trie(turns, ids)
    ends = {}
    for r in trie.ends.orderBy("shard").collect():
        ends[bytes(r.node)] = ends.get(bytes(r.node), ()) + tuple(r.conv_ids)
    nodes = trie.nodes.collect()
    got = Counter((*tuple(r)[1:], ends.get(bytes(r.node), ())) for r in nodes)
    short = {c: t for c, t in talks.items() if c != 2000}
    want = plain.conversation_nodes(short)
    alone = [r for r in got if r[0] == 2000]
    assert len(alone) == 1500 and {r[1] for r in alone} == set(range(1, 1501)) and all(r[2:6] == (0 if r[1] == 1 else 2000, 1, int(r[1] < 1500), 1) for r in alone)
    root = next(r for r in want if r[1] == 0)
    want = (want - {root}) | {(0, 0, None, len(talks), root[4] + 1, root[5] + 1, root[6], root[7])}
    assert {r for r in got if r[0] != 2000} == want and max(got.values()) == 1
    digests = {bytes(r.node): r.ends_sha256 for r in conversation_trie.end_digests(trie.ends).collect()}
    assert digests == {n: plain.sha256(",".join(map(str, e))) for n, e in ends.items()}


def test_trie_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.build_trie(turns).nodes.count() == 0


def test_spelling_variants(spark, monkeypatch):
    # tiles of more than three words are cut into blocks
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 3)
    rng = random.Random(2)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randrange(3, 9)))
        words += [word] * rng.choice([1, 2, 2, 30, 400])
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(word))
            words += [word[:i] + rng.choice(["", "a", word[i] * 2]) + word[i + 1 :]] * rng.choice([1, 2, 3, 25])
    words += ["a" * n for n in range(1, 12) for _ in range(n)] + ["\U0001f600bcd"] * 2 + ["\U0001f601bcd"] * 40
    table = spark.createDataFrame([(w, 1) for w in words] + [(None, 1)], "word string, n int")
    for least in (1, 4, 7):
        got = Counter(tuple(r) for r in spelling.spelling_variants(table, least).collect())
        assert got == Counter(plain.spelling_variants(words, least))
        assert any(r[1] != r[2] and r[1] for r in got) or least > 1
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_letter_runs(spark):
    texts = ["Où est-il? ÉTÉ 3x×ÿ", None, "", "12"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: r.w for r in df.select("i", spelling.letter_runs(F.col("text")).alias("w")).collect()}
    assert got == {0: ["où", "est", "il", "ÉtÉ", "x×ÿ"], 1: [], 2: [], 3: []}
