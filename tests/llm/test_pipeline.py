"""The stages from raw documents to packed sequences, chained."""

import collections
import random

import corpus_pipeline


def run(spark, folder, rows):
    """The number of packed pieces by document, for ``(doc_id, text, lang)`` rows."""
    docs = [(i, text, lang, "web", len(text or "")) for i, text, lang in rows]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "an item that no document holds at all")], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return collections.Counter(r.doc_id for r in corpus_pipeline.run(spark, str(folder)).collect())


def text_of(seed):
    return " ".join(random.Random(seed).choices(["one", "two", "три", "four", "five", "six", "seven"], k=40))


def test_documents_without_any_label_stay(spark, tmp_path):
    rows = [(1, text_of(1), None), (2, text_of(2), None), (3, "12 !", None), (4, None, None), (5, "天空", None)]
    assert run(spark, tmp_path, rows) == {1: 1, 2: 1, 5: 1}


def test_repeated_rows_are_packed_once(spark, tmp_path):
    rows = [(1, text_of(1), "en"), (1, text_of(1), "en"), (2, text_of(1), "en"), (3, text_of(3), "en")]
    assert run(spark, tmp_path, rows) == {1: 1, 3: 1}


def test_the_language_model_reads_every_text_once(spark):
    rows = [(i, text_of(i), "en", "web", 0) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    plan = corpus_pipeline.keep_known_languages(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_leaks_go_and_secrets_are_masked(spark, tmp_path):
    item = "an item that no document holds at all"
    # Made up: the password is no real one.
    rows = [(1, f"{text_of(1)} {item} {text_of(2)}", "en"), (2, text_of(3) + " password: hunter2hunter2", "en")]
    assert run(spark, tmp_path, rows) == {2: 1}
    assert run(spark, tmp_path / "empty", []) == {}
