"""The operators of this subpackage over whole tables of a folder.

Each function takes ``(spark, folder)`` and returns a DataFrame with a row for
each row of its table, unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm import (exact_copies, licences, main_text, mixing, near_copies, packing, periodic_runs, personal_data, phrases,
                        quality, secrets, sharding, vector_search)
from cambio.llm.sampling import hashed_sample

OTHER = "other"
#: Shares of the tokens that each language should have in a mixture; all other languages together keep theirs.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2, OTHER: None}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no classifier learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def learnable_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "labels").filter(~held_out(F.col("doc_id")))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length buckets and token-budget batches for all documents."""
    return packing.pack(read(spark, folder, "documents"), packing.count_pieces(F.col("text")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each distinct text."""
    return exact_copies.find_exact_copies(read(spark, folder, "documents"), exact_copies.new_index(spark))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.75."""
    return near_copies.find_near_copies(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for all documents, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    model = quality.fit_quality(docs, learnable_labels(spark, folder))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> mixing.DomainModel:
    """A classifier of languages, learned from about ``sample_rows`` documents that the labelled table covers.

    The sample is small enough to be sent to the documents, so no text is shuffled.
    Languages without a target of their own make up one more domain; documents
    without a language teach nothing.
    """
    known = hashed_sample(labels.select("doc_id").filter("doc_id IS NOT NULL").distinct(), sample_rows, "doc_id")
    lang = F.col("lang")
    domain = F.when(lang.isin(list(LANGUAGE_TARGETS)), lang).when(lang.isNotNull(), OTHER).alias("domain")
    labelled = docs.select("doc_id", domain, "text").join(F.broadcast(known), "doc_id", "left_semi")
    return mixing.fit_domains(labelled, list(LANGUAGE_TARGETS))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should appear for languages to reach their target shares."""
    docs = read(spark, folder, "documents")
    model = language_model(docs, read(spark, folder, "labels"))
    described = mixing.describe_domains(docs, model)
    return mixing.document_rates(described, mixing.fit_rates(described, model, LANGUAGE_TARGETS))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    pages = read(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.fit_weights(pages))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth vector: ten rows for each of those."""
    vectors = read(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return secrets.scan_secrets(read(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in all documents."""
    return licences.find_licences(read(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data.find_personal_data(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in forty shards whose row counts differ by one at most."""
    return sharding.shard_documents(read(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The repeated stretches of all texts: how many, the one with the most periods, and digests of all and of the text without them."""
    found = periodic_runs.find_periodic_runs(docs).withColumn("best", periodic_runs.strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that stick together most in each language."""
    return phrases.mine_phrases(read(spark, folder, "documents"))
