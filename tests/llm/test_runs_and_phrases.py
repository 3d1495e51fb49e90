"""Shards, repeated stretches and phrases against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa

from cambio.llm import periodic_runs, phrases, queries, sharding
from tests.llm.test_duplicates import odd_texts, table


def check_shards(rows, texts, shards):
    """Every row is there once with its size and sum, counts differ by one at most and slots have no gaps."""
    plain = [(t or "").encode() for _, t in texts]
    want = Counter((i, len(t) + 16, crc32(t)) for (i, _), t in zip(texts, plain))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_equal_whatever_the_rows(spark):
    """Also with a third of all rows being copies, rows without an id and fewer rows than shards."""
    texts = odd_texts()
    hot = [(7, "the same text")] * 40 + [(None, None)] * 3 + texts
    for rows in (texts, hot, texts[:3], []):
        check_shards(sharding.shard_documents(table(spark, rows), 7, points=32).collect(), rows, 7)


def test_another_shard_moves_few_rows(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    before, after = (sharding.shard_documents(docs, n).selectExpr("doc_id", f"shard AS s{n}") for n in (40, 41))
    moved = before.join(after, "doc_id").filter("s40 <> s41").count()
    assert 20_000 // 41 <= moved < 20_000 * 0.08


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(6, 4 * q):
                found.setdefault((start, length), q)
            i += i == start
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repeating_text(rng):
    words = []
    for _ in range(rng.randrange(7)):
        unit = rng.choices("abÉd"[:rng.choice([2, 4])], k=rng.choice([1, 1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 33]))
        words += (unit * 9)[:rng.randrange(1, 9 * len(unit))]
    return rng.choice(["", " ", "\n"]) + rng.choice([" ", " \t", "\r\n"]).join(words) + rng.choice(["", " "])


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = list(enumerate([None, "", " ", "a", "a " * 30_000, "a b c " * 5_000 + "a", *(repeating_text(rng) for _ in range(300))]))
    rows = {r.doc_id: r for r in periodic_runs.find_periodic_runs(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in texts:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words) if i > 5 else [tuple(r) for r in rows[i].runs]
        assert [tuple(r) for r in rows[i].runs] == want and rows[i].collapsed == plain_collapsed(words, want)
    assert [tuple(r) for i in (4, 5) for r in rows[i].runs] == [(0, 30_000, 1), (0, 15_001, 3)]


def test_repeated_stretches_name_the_strongest(spark):
    docs = table(spark, [(1, "x x x x x x a b a b a b a b a b a b a b"), (2, "none here"), (3, "p q p q p q p q p o o o o o o o")])
    rows = {r.doc_id: r[1:6] for r in queries.repeated_stretches(docs).collect()}
    assert rows == {1: (2, 6, 14, 2, 7000), 2: (0, None, None, None, None), 3: (2, 9, 7, 1, 7000)}
    assert queries.repeated_stretches(docs.limit(0)).count() == 0


def plain_phrases(rows, least, top):
    met, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                met[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in met.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, a in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= often[q[i:i + k]]}
        best = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    """Frequent words in several languages, one named like a word, with repeated and empty texts."""
    rng = random.Random(9)
    words = [*"abcdefgh", "Éa", "éa", "en", "de", "New", "York", "x-y"]
    weights = [30, 20, 10, 9, 8, 7, 6, 5, 3, 3, 2, 2, 2, 2, 1]
    rows = [(None, None), ("en", ""), ("en", " .,; "), ("en", "a " * 3_000)]
    for _ in range(400):
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n", " . "]) for w in rng.choices(words, weights, k=rng.randrange(80)))
        rows.append((rng.choice(["en", "en", "de", None]), text + "in New York City" * rng.randrange(2)))
    docs = spark.createDataFrame([(i % 5, t, l, "x") for i, (l, t) in enumerate(rows)], "id int, text string, lang string, word string")
    for least, top, shards in ((20, 2000, 4), (5, 50, 3)):
        got = phrases.mine_phrases(docs.repartition(3), least=least, top=top, shards=shards)
        assert sorted(map(tuple, got.collect())) == plain_phrases(rows, least, top)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_phrase_ids_agree_with_spark(spark):
    pairs = [(5, 9), (-7, 1 << 62), (0, -1)]
    part, word = (np.array(c, np.int64).view(np.uint64) for c in zip(*pairs))
    want = [r[0] for r in spark.createDataFrame(pairs, "a long, b long").selectExpr("xxhash64(a, b)").collect()]
    assert phrases._phrase_ids(part, word).view(np.int64).tolist() == want


def test_bitmaps_of_few_bits_change_nothing(spark):
    """Phrases that share bits are counted needlessly, but counts stay exact."""
    rng = random.Random(2)
    rows = [("en", " ".join(rng.choices("abcdefghijklmnop", k=60))) for _ in range(60)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.mine_phrases(docs, least=12, bits=15).collect())) == plain_phrases(rows, 12, 2000)


def test_long_phrases_are_counted_in_every_shard(spark):
    """Also if another phrase has set the bit of a long one before all that is inside it was met often enough."""
    rng = random.Random(4)
    lines = [" ".join(f"w{rng.randrange(400)}" for _ in range(9)) for _ in range(900)]
    rows = [("en", ". ".join(rng.choices(lines, k=40))) for _ in range(1_500)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = phrases.mine_phrases(docs.repartition(4), least=50, top=10_000, bits=15)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, 50, 10_000)


def test_counts_are_shuffled_without_the_words(spark):
    """A scan sends one id and one count for each phrase; only frequent phrases are spelled out."""
    line = np.array([5, 6, 7, 0, 5, 6, 0], np.uint64)
    every, none = np.full(1 << 12, 255, np.uint8), np.zeros(1 << 12, np.uint8)
    rows = pa.RecordBatch.from_pydict({"ids": pa.array([line.view(np.int64).tolist()], pa.list_(pa.int64()))})
    counts = pa.Table.from_batches(phrases._scan(every, none, 3)(iter([rows])))
    assert counts.column_names == ["size", "id", "n"] and sorted(counts["n"].to_pylist()) == [1, 1, 2]
    made = pa.Table.from_batches(phrases._scan(every, none, 2, (every, every))(iter([rows])))
    assert sorted(zip(made["part"].to_pylist(), made["word"].to_pylist())) == [(5, 6), (6, 7)]


def test_frequent_phrases_are_looked_up_once(spark):
    """However many lengths they have: what follows reads files, so the corpus isn't scanned again for each length."""
    corpus = spark.createDataFrame([(i % 2, [5, 6, 7 + i, 0]) for i in range(40)], "shard int, ids array<bigint>")
    words = spark.createDataFrame([(5,), (6,)] + [(7 + i,) for i in range(40)], "id bigint")
    found = phrases._frequent_phrases(words, corpus, 1, 3, 2, 15)
    assert "Arrow" not in found._jdf.queryExecution().toString()
    pairs = sorted((r.part, r.word, r.n) for r in found.filter("size = 2").collect())
    assert pairs == [(5, 6, 40)] + [(6, 7 + i, 1) for i in range(40)]
    assert found.filter("size = 3").count() == 40
