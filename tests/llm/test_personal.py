"""Personal data against plain regular expressions, and spans that no pattern covers."""

import random
import re

from pyspark.sql import functions as F

from tally.llm.personal import LIKELY, find_personal_data


def _sums_up(digits):
    return sum(sum(divmod(int(c) * (2 if i % 2 else 1), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _plain(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _sums_up(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (p, counts) in rules.items() for m in re.finditer(p, text or "") if counts(m)]


def test_patterns_equal_plain_expressions_on_odd_texts(spark):
    # Made-up text: random pieces of addresses and numbers, and very long runs.
    chance = random.Random(4)
    pieces = ["a@b.c", "@", ".", "x-y", "_", " ", "é", "𝄞", "+", "1", "255", "0256", "4111 1111-1111 1111", "10.0.0.1", "+49 (30) 55-1", "-", "%", "\n", "(", "9"]
    texts = ["".join(chance.choices(pieces, k=chance.randrange(30))) for _ in range(400)]
    texts += [None, "", "a" * 900, "1" * 900, "a@b" + ".c" * 50_000, "1." * 400, "+1" * 400, "a.b@c.d " * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0), (None, "a@b.c", 0)], "doc_id int, text string, fixed int")
    found = find_personal_data(docs).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        text = "a@b.c" if r["doc_id"] is None else texts[r["doc_id"]]
        assert [tuple(s) for s in r["spans"] if s["kind"] != LIKELY] == _plain(text)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_very_long_runs_take_linear_time(spark):
    runs = ["a" * 100_000, "1" * 100_000, "1." * 60_000, "+1" * 50_000, "a" * 100_000 + "@", "+" * 100_000]
    docs = spark.createDataFrame(list(enumerate(runs)), "doc_id int, text string")
    kinds = {r["doc_id"]: {s["kind"] for s in r["spans"]} for r in find_personal_data(docs).collect()}
    assert kinds == {0: set(), 1: set(), 2: {"ip"}, 3: set(), 4: set(), 5: set()}


def test_numbers_written_otherwise_are_likely(spark):
    # Made-up phone numbers with and without a plus sign, and numbers of orders.
    chance = random.Random(8)
    rows = []
    for i in range(900):
        number = f"({chance.randrange(100, 999)}) 555-{chance.randrange(1000, 9999)}"
        order = f"no_{chance.randrange(10**9, 10**10)}"
        rows.append((i, f"Please call +1 {number} about {order} today" if i % 30 else f"Please call 1 {number} about {order} today"))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"]: [s for s in r["spans"] if s["kind"] == LIKELY] for r in find_personal_data(docs, precision=0.9).collect()}
    assert {i for i, spans in found.items() if spans} == {i for i in found if i % 30 == 0}
    assert all(rows[i][1][s["start"] : s["end"]].startswith("1 (") for i, spans in found.items() for s in spans)


def test_trees_learn_from_every_proposal(spark, monkeypatch):
    from tally.llm import personal

    # Made-up phone numbers, more than 50,000 of them.
    text = F.concat_ws(" or ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("call +1 555-"), 1000 + i)))
    seen = []
    monkeypatch.setattr(personal, "_choice", lambda examples, precision: seen.append(examples.agg(F.sum("n"), F.count("*")).first()))
    personal.find_personal_data(spark.range(1000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert seen[0][0] == 60_000 and seen[0][1] < 10


def test_the_search_runs_without_python_workers(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    plan = find_personal_data(docs.withColumn("text", F.col("text")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
