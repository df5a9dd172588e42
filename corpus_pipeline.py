"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder), where ``folder`` holds the tables
that came with the documents, and returns the documents that the next one
works on; the last returns where each piece of them lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import only_first_rows, read_documents, settled, small_batches
from tally.llm.jobs import labelled_domains, packed_documents
from tally.llm.language import UNDETERMINED, language_of, learn_profiles
from tally.llm.mixing import mix_domains
from tally.llm.secrets import masked
from tally.llm.simhash import near_duplicates

#: Token shares of the text to train on, of which none is toxic.
TARGETS = {"good": 0.88, "plain": 0.12}


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language like one of those labelled, and label those without one.

    Texts that are null, have no letter or share no frequent n-gram with any
    language go.
    """
    small_batches(spark)
    found = docs.select(F.struct("*").alias("doc"), language_of(F.col("text"), learn_profiles(docs)).alias("found"))
    kept = found.filter((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") > 0))
    lang = F.coalesce("doc.lang", "found.lang").alias("lang")
    return kept.select(*(lang if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    A repeated row stays once.  Rows without an id cannot be told apart from
    others, and all stay.
    """
    small_batches(spark)
    groups = near_duplicates(docs, shingle_words=3, radius=3)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = only_first_rows(docs, "doc_id", "text").join(first, docs["doc_id"] == F.col("_first"), "left_semi")
    return kept.unionByName(docs.filter("doc_id IS NULL"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask every secret in the texts; other texts stay as they are."""
    small_batches(spark)
    clean = docs.withColumn("text", masked(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic text and thin out poor text to its target share; good documents all stay, once each.

    What goes is decided on a narrow table of documents and written down, so
    that texts are only shuffled if that list is too large to broadcast.
    """
    mix = mix_domains(docs, labelled_domains(spark, folder), TARGETS, keep=["good"], most=1.0, leave_out="toxic")
    out = settled(mix.filter("copies = 0").select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text")).distinct(), "out")
    goes = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_text"))
    return docs.join(out, goes, "left_anti")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    small_batches(spark)
    return packed_documents(docs)


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each_group),
    ("secret_scan", without_secrets),
    ("domain_mix", mixed_domains),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next begins."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
