"""Exact and near duplicates against brute force, with odd rows."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cambio.llm import exact_copies, near_copies
from cambio.llm.components import connected_components
from cambio.llm.stored import new_path

SCHEMA = "doc_id long, text string, keep_id string, node long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(spark, texts):
    """Rows with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts], SCHEMA)


def odd_texts():
    """Made-up word sequences: copies, near copies, short, empty, null and very long texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (3, 4, 5, 6, 40, 90, 200, 9000)]
    out = [None, "", " \n\t", "É", "é", "A b", "a B", *base, *base]
    for text in base[4:7]:
        for edits in [*range(12)] * 3:
            parts = text.split()
            for _ in range(edits):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            out.append("  ".join(parts).upper() if edits % 2 else "\n".join(parts))
    rng.shuffle(out)
    return list(enumerate(out, 1))


def test_exact_copies(spark):
    texts = odd_texts()
    rows = exact_copies.find_exact_copies(table(spark, texts), exact_copies.new_index(spark)).collect()
    groups = {}
    for i, t in texts:
        groups.setdefault(lower(t), []).append(i)
    want = {(i, max(g), len(g), i == max(g), sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in rows} == want and len(rows) == len(texts)


def test_later_loads_keep_the_first_row(spark):
    index = exact_copies.new_index(spark)
    first, second = table(spark, [(1, "a"), (2, "b")]), table(spark, [(3, "A"), (4, "c"), (2, "b")])
    assert {r.doc_id for r in exact_copies.drop_exact_copies(first, index).collect()} == {1, 2}
    again = exact_copies.DigestIndex(spark, spark.sql(f"DESCRIBE FORMATTED {index.name}").filter(
        "col_name = 'Location'").first()[1], int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert {r.doc_id: r.keep_id for r in exact_copies.find_exact_copies(second, again).collect()} == {3: 1, 4: 4, 2: 2}
    assert index.entries().count() == 3


def test_an_index_keeps_its_number_of_buckets(spark):
    path = new_path(spark, "four")
    index = exact_copies.DigestIndex(spark, path, 4)
    assert exact_copies.find_exact_copies(table(spark, []), index).count() == 0
    with pytest.raises(ValueError, match="has 4 buckets, not 8"):
        exact_copies.DigestIndex(spark, path, 8)


def test_repeated_rows_and_missing_ids_stay_once(spark):
    docs = table(spark, [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (None, "a"), (5, None)])
    kept = exact_copies.drop_exact_copies(docs, exact_copies.new_index(spark))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "b"), (1, "a"), (5, "")]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets = {i: shingles(t) for i, t in texts}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return {(i, len(sets[i]), part[i]) for i in sets}


def test_near_copies(spark, monkeypatch):
    texts = odd_texts()
    want = components(texts)
    docs = table(spark, texts)
    found = near_copies.find_near_copies(docs)
    assert {tuple(r) for r in found.collect()} == want
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _, part in want if i == part)
    monkeypatch.setattr(near_copies, "TILE_ROWS", 5)
    monkeypatch.setattr(near_copies, "STAR_ROWS", 3)
    monkeypatch.setattr(near_copies, "WHOLE_ROWS", 2)
    assert {tuple(r) for r in near_copies.find_near_copies(docs).collect()} == want


def test_work_grows_with_a_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE_ROWS", 20)
    monkeypatch.setattr(near_copies, "STAR_ROWS", 50)
    rows = []
    for n in (300, 600):
        # one made-up text with one word changed in each copy
        texts = [(i, " ".join(f"x{i}" if k == i % 97 else f"w{k}" for k in range(100))) for i in range(n)]
        sets = near_copies.describe_sets(table(spark, texts))
        sizes = sets.select(F.col("doc_id").alias("node"), "n_shingles")
        around = near_copies.neighbourhoods(sets)
        parts = connected_components(near_copies.near_copy_links(sets))
        assert parts.filter("component = 0").count() == n
        assert near_copies.tile_rows(around, sizes, parts).count() == 0
        rows.append(near_copies.star_rows(around, sizes).count())
    assert rows[1] < 2.5 * rows[0]


def test_a_group_is_not_sent_again_for_each_neighbour(spark, monkeypatch):
    sent = []

    def counted(step):
        def run(*args):
            rows = step(*args)
            sent.append(rows.count())
            return rows
        return run

    monkeypatch.setattr(near_copies, "star_rows", counted(near_copies.star_rows))
    monkeypatch.setattr(near_copies, "tile_rows", counted(near_copies.tile_rows))
    # one made-up text with two words changed in each copy, and texts that share only half of it
    texts = [(i, " ".join(f"x{i}" if k in (i % 97, i % 89) else f"w{k}" for k in range(100))) for i in range(300)]
    texts += [(i, " ".join(f"w{k}" if k < 60 else f"y{i}-{k}" for k in range(100))) for i in range(300, 330)]
    found = {r.doc_id: r.component_id for r in near_copies.find_near_copies(table(spark, texts)).collect()}
    assert found == {i: 0 if i < 300 else i for i in range(330)}
    assert sum(sent) < 10 * len(texts)


def test_near_copies_without_rows_or_ids(spark):
    assert near_copies.find_near_copies(table(spark, [])).count() == 0
    rows = near_copies.find_near_copies(table(spark, [(None, "a b c"), (3, "a b c"), (2, "A b c")])).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(None, None), (3, 2), (2, 2)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (90, 90)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 90, 90: 90}
