"""The corpus pipeline: what each stage keeps."""

import os

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tally.llm.jobs import labelled_domains
from tally.llm.mixing import mix_domains

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard int"


def test_stages_on_odd_rows(spark, small):
    # Made up: a null text, no letters, copies, a repeated row, a missing id, a secret.
    text = "the quick brown fox jumps over the lazy dog and runs away from here"
    rows = [
        (1, None, "en", "a", None, 0),
        (2, "123 ...", "en", "a", 7, 0),
        (3, text, "en", "a", 67, 0),
        (4, text.upper(), None, "a", 67, 0),
        (3, text, "en", "a", 67, 0),
        (None, text, "en", "a", 67, 0),
        (5, 'another text with token = "q8w7e6r5t4" in it', "en", "a", 45, 0),
    ]
    docs = spark.createDataFrame(rows, COLUMNS)
    known = pipeline.known_language(spark, docs, small)
    assert known.columns == docs.columns and {r["doc_id"] for r in known.collect()} == {3, 4, 5, None}
    assert {r["lang"] for r in known.collect()} == {"en"}
    single = pipeline.one_of_each_group(spark, known, small)
    assert single.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in single.collect()) == [0, 3, 5]
    clean = pipeline.without_secrets(spark, single, small)
    assert {r["doc_id"]: r["text"] for r in clean.collect()}[5] == 'another text with [SECRET]" in it'
    assert all(r["n_chars"] == len(r["text"]) for r in clean.collect())
    assert pipeline.mixed_domains(spark, clean, small).columns == docs.columns
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), small).count() == 0


def test_documents_that_share_an_id_but_not_a_text_stay(spark, small):
    words = [f"word{i}" for i in range(40)]
    rows = [(1, " ".join(words[:20])), (1, " ".join(words[20:])), (1, " ".join(words[:20]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["text"] for r in pipeline.one_of_each_group(spark, docs, small).collect()) == sorted({t for _, t in rows})


def test_good_documents_survive(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = {r["doc_id"] for r in pipeline.mixed_domains(spark, docs, folder).select("doc_id").collect()}
    good = {i for i, judged in labels.items() if judged == (1, 0)}
    toxic = {i for i, judged in labels.items() if judged[1] == 1}
    assert len(good & kept) >= 0.99 * len(good) and not toxic & kept
    packed = pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} < {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_toxic_documents_without_a_label_go(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labelled = labelled_domains(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = mix_domains(docs, labelled.filter(~held_out), pipeline.TARGETS, keep=["good"], most=1.0, leave_out="toxic")
    judged = labelled.filter(held_out).join(found.select("doc_id", "left_out"), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    groups = judged.cube((F.col("domain") == "toxic").alias("toxic"), (F.col("lang") == "en").alias("english"))
    stay = {(r[0], r[1]): r[2] for r in groups.agg(F.avg((~F.col("left_out")).cast("int"))).collect()}
    assert max(stay[True, True], stay[True, False]) < 0.15
    assert stay[False, None] > 0.98 and min(stay[False, True], stay[False, False]) > 0.97


def test_mixing_with_a_column_named_unwanted_or_told(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("unwanted", F.lit(1)).withColumn("told", F.lit("x"))
    mixed = pipeline.mixed_domains(spark, docs, small)
    assert mixed.columns == docs.columns and 0 < mixed.count() <= docs.count()
