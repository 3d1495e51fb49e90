"""From raw documents to packed training batches, in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before kept; ``run`` writes each result and starts the next stage from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm import exact_copies, mixing, near_copies, packing, quality, queries
from cambio.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs, queries.learnable_labels(spark, sf_dir)))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document for each text."""
    return exact_copies.drop_exact_copies(docs, exact_copies.new_index(spark))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of rare languages until the target shares are met; no document is lost."""
    model = queries.language_model(docs, queries.read(spark, sf_dir, "labels"))
    described = mixing.describe_domains(docs, model)
    return mixing.mixed(docs, mixing.fit_rates(described, model, queries.LANGUAGE_TARGETS, least=1.0))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a length bucket and a token-budget batch."""
    return packing.pack(docs, packing.count_pieces(F.col("text")))


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", without_exact_copies),
    ("near duplicates", without_near_copies),
    ("language mixture", mixed_languages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
