"""Web archives, nearest neighbours and domain mixing."""

import gzip
import hashlib
import io
import os
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm.mixing import mix_domains
from tally.llm.neighbours import chi_square_quantile, nearest_neighbours
from tally.llm.revisits import with_revisits
from tally.llm.warc import read_archives, read_records, record_bytes, write_archives

SCHEMA = "id long, record_id string, target_uri string, payload binary, payload_digest string"


def test_archives_round_trip(spark, workdir):
    long = b"\r\n\r\nWARC/1.1\r\n" * 200
    rows = [(i, f"urn:x:{i}", f"http://h/{i}", body, "clash") for i, body in enumerate([b"", None, b"small", b"small", long, long, long, b"\0\xff"])]
    records = with_revisits(spark.createDataFrame(rows, SCHEMA).repartition(3), order="id")
    folder = os.path.join(workdir, "with space")
    write_archives(records, folder)
    back = {r["record_id"]: r for r in read_archives(spark, folder).collect()}
    assert len(back) == len(rows)
    for i, name, uri, body, _ in rows:
        r = back[name]
        assert r["target_uri"] == uri and r["payload_bytes"] == len(body or b"")
        assert r["payload_digest"] == hashlib.sha1(body or b"").hexdigest()
        again = i in (4, 5)
        assert (r["record_type"], r["refers_to"]) == (("revisit", "urn:x:6") if again else ("response", None))
        assert r["payload"] == (None if again else bytearray(body or b""))


def test_header_filters_reach_the_reader(spark, workdir):
    rows = [(i, f"urn:x:{i}", f"http://h{i % 3}/", b"x" * 2000, "") for i in range(9)]
    write_archives(with_revisits(spark.createDataFrame(rows, SCHEMA), order="id"), workdir + "/a")
    found = read_archives(spark, workdir + "/a", ["record_id", "record_type", "target_uri"]).filter(
        (F.col("record_type") == "revisit") & F.col("target_uri").startswith("http://h1")
    )
    assert sorted(r["record_id"] for r in found.collect()) == ["urn:x:1", "urn:x:4", "urn:x:7"]
    assert "Filter" not in found._jdf.queryExecution().optimizedPlan().toString().split("RelationV2")[0]


def test_unwanted_payloads_are_not_read():
    class Counting(io.BytesIO):
        taken = 0

        def read(self, n=-1):
            data = super().read(n)
            self.taken += len(data)
            return data

    archive = b"".join(record_bytes({"record_id": f"r{i}", "payload": b"p" * 100_000}) for i in range(5))
    stream = Counting(archive)
    assert [r["payload_bytes"] for r in read_records(stream, payloads=False)] == [100_000] * 5 and stream.taken == 0
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(archive[:-50_000])))
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(b"something else\r\n")))


def test_foreign_archives(spark, workdir):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:1>\r\nX-Folded: a\r\n b\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    with open(f"{workdir}/a.warc", "wb") as f:
        f.write(info)
    with gzip.open(f"{workdir}/b.warc.gz", "wb") as f:
        f.write(info.replace(b"urn:1", b"urn:2"))
    with open(f"{workdir}/_hidden.warc", "wb") as f:
        f.write(b"junk")
    rows = read_archives(spark, workdir).collect()
    assert sorted(r["record_id"] for r in rows) == ["urn:1", "urn:2"]
    assert all(r["payload"] == bytearray(b"abcd") and r["headers"]["x-folded"] == "a b" for r in rows)


def brute(vectors, query, k=10):
    found = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return found[:k]


def test_neighbours_against_brute_force(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    vectors = {i: np.array(v, float) for i, v, *_ in table.collect() if v is not None and np.any(v)}
    queries = table.filter("vec_id % 100 = 0")
    rows = nearest_neighbours(table, queries, leaf_rows=100).collect()
    hits = total = 0
    for q in {r["query_id"] for r in rows}:
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == q)
        wanted = brute(vectors, q)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert all(abs(s - np.sqrt(((vectors[v] - vectors[q]) ** 2).sum())) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & {v for _, v in wanted})
        total += 10
    assert total and hits >= 0.95 * total


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (9, [3.0, 0.0]), (9, [4.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    found = nearest_neighbours(table, table.filter("vec_id IN (0, 3, 4)"), k=10).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 9, 2.0), (0, 4, 9, 3.0)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_chi_square_quantile():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)


DOCS = "doc_id long, text string, lang string, rate string"


def mixed_rows():
    rows = [(i, "calm river stone " * (5 + i % 7), "en", "clash") for i in range(300)]
    rows += [(1000 + i, "noise *** ### " * (5 + i % 5), "en", "clash") for i in range(200)]
    return [*rows, (2000, None, None, None), (2001, "", None, None), (None, "calm river", None, None), (5, "calm river stone " * 10, "en", "x")]


def test_mixing_reaches_the_targets(spark):
    docs = spark.createDataFrame(mixed_rows(), DOCS)
    labelled = spark.createDataFrame([(i, "good") for i in range(40)] + [(1000 + i, "bad") for i in range(40)] + [(50, None), (None, "bad")], "doc_id long, domain string")
    found = mix_domains(docs, labelled, {"good": 0.8, "bad": 0.2}, keep=["good"]).collect()
    assert len(found) == len(mixed_rows())
    expected = [sum(r["tokens"] * r["rate"] * r["posterior"][k] for r in found) for k in (0, 1)]
    assert expected[0] / sum(expected) == pytest.approx(0.8, abs=0.01)
    used = {d: sum(r["tokens"] * r["copies"] for r in found if r["domain"] == d) for d in ("good", "bad")}
    assert used["good"] / sum(used.values()) == pytest.approx(0.8, abs=0.05)
    assert all(r["copies"] >= 1 for r in found if r["domain"] == "good") and all(0 <= r["rate"] <= 4 for r in found)
    plan = mix_domains(docs, labelled, {"good": 0.8, "bad": 0.2})._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_mixing_without_labels_or_documents(spark):
    docs = spark.createDataFrame(mixed_rows(), DOCS)
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert {r["rate"] for r in mix_domains(docs, none, {"a": 1, "b": 1}).collect()} == {1.0}
    assert mix_domains(docs.limit(0), none, {"a": 1}).count() == 0
    with pytest.raises(ValueError):
        mix_domains(docs, none, {"a": -1.0})


def test_mixing_moves_a_domain_with_small_posteriors(spark):
    # Posteriors given as they are: "rare" stays below 0.005 in every document.
    rows = [(i, 100, [1 - p, p]) for i, p in enumerate([0.0004, 0.004] * 50)]
    given = spark.createDataFrame(rows, "id long, tokens long, posterior array<double>").withColumn("text_id", F.col("id")).withColumn("told", F.lit(False))
    with patch("tally.llm.mixing.domain_posteriors", return_value=given):
        found = mix_domains(given, given, {"common": 0.997, "rare": 0.003}).collect()
    tokens = [sum(r["tokens"] * r["rate"] * r["posterior"][k] for r in found) for k in range(2)]
    assert tokens[1] / sum(tokens) == pytest.approx(0.003, rel=0.01)
