"""Quality, mixtures and packing: held-out accuracy, reached targets and best padding."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cambio.llm import mixing, packing, quality, queries
from tests.conftest import data_dir


def test_quality_on_held_out_documents(spark):
    path = data_dir("sf0.1")
    rows = queries.document_quality(spark, path).filter("held_out").join(queries.read(spark, path, "labels"), "doc_id").collect()
    assert len(rows) > 1000
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "x " * 50_000, 0), (2, "a\n", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5] * 4
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == 4
    assert quality.keep_good(docs.limit(0), model).count() == 0


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9


def test_mixture_reaches_its_targets(spark):
    path = data_dir("sf0.1")
    rates = queries.mixture_rates(spark, path).join(queries.read(spark, path, "documents").select("doc_id", "lang"), "doc_id")
    tokens = {r.lang: r.t for r in rates.groupBy("lang").agg(F.sum(F.expr("rate * n_words")).alias("t")).collect()}
    for language, share in [("en", 0.4), ("de", 0.2), ("fr", 0.2), ("es", 0.2)]:
        assert tokens[language] / sum(tokens.values()) == pytest.approx(share, abs=0.02)
    assert rates.filter("rate < 0").count() == 0


def test_other_languages_keep_their_share(spark):
    # made-up words, different in each language; two languages have no target
    sizes = {"en": 200, "de": 100, "fr": 50, "es": 50, "it": 60, "pl": 40}
    rows = [(i * 10 + k, " ".join(f"{lang}{(i * 7 + j) % 50}" for j in range(30)), lang)
            for k, lang in enumerate(sizes) for i in range(sizes[lang])]
    docs = spark.createDataFrame([*rows, (9999, "en1 en2", None)], "doc_id long, text string, lang string")
    model = queries.language_model(docs, docs.select("doc_id"))
    described = mixing.describe_domains(docs, model)
    rates = mixing.document_rates(described, mixing.fit_rates(described, model, queries.LANGUAGE_TARGETS))
    found = {(r.lang, r.domain) for r in rates.join(docs.filter("lang IS NOT NULL"), "doc_id").collect()}
    assert found == {(lang, lang if lang in queries.LANGUAGE_TARGETS else "other") for lang in sizes}
    tokens = {r.domain: r.t for r in rates.groupBy("domain").agg(F.sum(F.expr("rate * n_words")).alias("t")).collect()}
    shares = {d: t / sum(tokens.values()) for d, t in tokens.items()}
    assert shares == pytest.approx({"other": 0.2, "en": 0.32, "de": 0.16, "fr": 0.16, "es": 0.16}, abs=0.01)


def test_mixture_of_odd_rows(spark):
    # made-up words; the rare domain has one document among many
    rows = [(i, "one two three", "en", 1.0) for i in range(30)] + [(90, "eins zwei drei", "de", 1.0), (91, None, "fr", 1.0), (None, "", None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, rate double")
    model = mixing.fit_domains(docs, ["en", "de"])
    mixture = mixing.fit_rates(mixing.describe_domains(docs, model), model, {"en": 0.5, "de": 0.5}, least=1.0)
    out = mixing.mixed(docs, mixture)
    counts = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert out.columns == docs.columns and set(counts) == {r[0] for r in rows} and counts[90] > 20
    none = docs.limit(0)
    assert mixing.fit_rates(mixing.describe_domains(none, model), model, {"en": 1, "de": 1}).errors == []


def padding(lengths, bounds):
    return sum(min(b for b in bounds if b >= n) - n for n in lengths)


def test_bounds_leave_the_least_padding():
    lengths = [1, 1, 2, 5, 6, 6, 9, 14, 15, 30]
    values, counts = np.unique(lengths, return_counts=True)
    for k in range(1, 5):
        best = min(padding(lengths, [*c, 30]) for c in combinations(values[:-1].tolist(), k - 1))
        found = packing.best_bounds(values, counts, values * counts, k)
        assert len(found) <= k and padding(lengths, found) == best


def test_batches(spark):
    lengths = [0, None, 3, 3, 3, 7, 8, 100, 5000, 70_001, *range(1, 60)]
    docs = spark.createDataFrame([(i % 60, n, "x") for i, n in enumerate(lengths)], "doc_id long, n long, batch string")
    rows = packing.pack(docs, F.col("n"), buckets=5, token_budget=200).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == sorted((i % 60, n or 0) for i, n in enumerate(lengths))
    batches = {}
    for r in rows:
        assert r.padded_to >= r.n_tokens
        batches.setdefault((r.padded_to, r.batch), []).append(r.place)
    assert len({b for b, _ in batches}) <= 5
    for (bound, batch), places in batches.items():
        fits = max(1, 200 // max(bound, 1))
        assert sorted(places) == list(range(len(places))) and len(places) <= fits
        assert len(places) == fits or (bound, batch + 1) not in batches
    assert packing.pack(docs.limit(0), F.col("n")).count() == 0
