"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.llm import (
    decontamination,
    filter_audit,
    languages,
    licences,
    lm_scores,
    near_duplicates,
    packing,
    page_text,
    repeats,
    secret_scan,
    whitening,
)
from tickfeatures.sources.tables import read_table


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those found by form."""
    spans = F.col("spans")
    found = read_table(spark, base_dir, "documents").select("doc_id", secret_scan.secret_spans("text").alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
        count("random").alias("n_random"),
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, whole or with up to a fifth of their words edited."""
    return decontamination.benchmark_leaks(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 13 words and more that an earlier document has."""
    return repeats.remove_repeats(read_table(spark, base_dir, "documents"), with_text=False)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document under a trigram model of all documents."""
    return lm_scores.document_scores(read_table(spark, base_dir, "documents"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = page_text.extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document: their number, where they stand, and which licences."""
    docs = read_table(spark, base_dir, "documents")
    marks = docs.select("doc_id", licences.licence_marks("text", licences.order_notices(docs)).alias("m")).select(
        "doc_id", "m.*"
    )
    starts, base = F.col("places.start"), F.col("places.label")
    return marks.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("blocks.label"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents, by CRC-32 of the id, is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near duplicates and number of linked documents, for every document."""
    return near_duplicates.similar_documents(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048, one row per piece."""
    return packing.pack_documents(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, on a grid of 1/64."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"), steps=64, origin=1_000_000)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order in which they can run."""
    return filter_audit.audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
