"""Named jobs of the training-data operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import read_documents
from tally.llm.language import identify_languages, learn_profiles
from tally.llm.lexical import rank_documents
from tally.llm.mixing import mix_domains
from tally.llm.neighbours import nearest_neighbours
from tally.llm.packing import cut_documents, pack
from tally.llm.personal import LIKELY, PATTERNS, find_personal_data
from tally.llm.secrets import find_secrets
from tally.llm.sharding import shard_documents
from tally.llm.simhash import near_duplicates
from tally.llm.tokens import token_count
from tally.sources import read_table

#: Token shares of the domains that the labels tell apart.
DOMAIN_TARGETS = {"good": 0.86, "plain": 0.12, "toxic": 0.02}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one.

    ``held_out`` marks the third from which nothing is learned, so that
    accuracy can be measured on it.
    """
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = learn_profiles(docs.filter(~held_out))
    return identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _span_report(found: DataFrame, patterns: list[str], further: str) -> DataFrame:
    """Numbers of spans by kind, a checksum of those with fixed ``patterns``, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, [*patterns, further]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != further)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, and how many of each kind."""
    return _span_report(find_secrets(read_documents(spark, folder)), ["assign", "access", "hex"], "named")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind."""
    return _span_report(find_personal_data(read_table(spark, folder, "documents")), list(PATTERNS), LIKELY)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 512."""
    docs = read_documents(spark, folder)
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json", tokenizers)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > 512)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    shards = shard_documents(read_documents(spark, folder), shards=16)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Every piece of ``docs`` with its place in sequences of 2048 tokens, and a checksum of its ids."""
    pieces = cut_documents(docs, tokenizer_file("word_bpe_49k.json", tokenizers), capacity=2048)
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(summed, order=["doc_id", "piece", "ids_crc32"], capacity=2048)


def document_packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(read_documents(spark, folder), tokenizers)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = near_duplicates(read_documents(spark, folder), shingle_words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, domain) of the documents that people have judged."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    return read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that good, plain and toxic text reach their target shares."""
    docs = read_documents(spark, folder)
    return mix_domains(docs, labelled_domains(spark, folder), DOMAIN_TARGETS, keep=["good"])


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to see what training text gives away."""
    return rank_documents(read_documents(spark, folder), read_table(spark, folder, "benchmark"), k=20)


BENCHMARK_MATCHES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id
), sizes AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM counts, sizes GROUP BY term, docs
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id,
           CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms)))) AS BIGINT) AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), sizes
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
