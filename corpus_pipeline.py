"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and decides on all of them:

1. ``language``: texts without a language go; a missing label is filled in.  If no
   document is labelled, there is nothing to learn from, and only texts without letters go.
2. ``near_duplicates``: of each class of near duplicates the first document stays.
3. ``decontamination``: documents that hold a benchmark item go.
4. ``secrets``: secrets in the text are replaced by a mark; every document stays.
5. ``packing``: the tokens of all remaining documents are packed into sequences.

The stages hand over Parquet tables in the session's shared checkpoint folder,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.llm import decontamination, languages, near_duplicates, packing, secret_scan
from tickfeatures.operators.decode import once
from tickfeatures.operators.joins import small_side
from tickfeatures.session import materialize, run_folder
from tickfeatures.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text has a language; ``lang`` is the predicted one where it was missing."""
    model = languages.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = once(docs, _found=languages.identify("text", model)["lang"])
    return (
        found.where(F.col("_found") != languages.UNDETERMINED)
        .withColumn("lang", F.coalesce("lang", "_found"))
        .select(docs.columns)
    )


def keep_first_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the least id of every class of near duplicates, once even if its row is repeated."""
    firsts = materialize(
        near_duplicates.similar_documents(docs).where("doc_id = class_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    )
    # Only repeated rows are shuffled with their texts.
    single = docs.join(firsts.where("rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(small_side(firsts.where("rows > 1")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated).select(docs.columns)


def remove_leaked_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets replaced in the text and its length counted anew."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_first_of_similar),
    ("decontamination", remove_leaked_benchmarks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
