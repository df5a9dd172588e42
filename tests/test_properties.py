"""Properties over generated lines: counts add up and do not depend on partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.operators.words import word_counts
from tally.functions.text import SPACE, WHITESPACE

alphabet = st.sampled_from(list("ab ") + ["\t", "\r", "\n", "\x0b", " ", "​", "É", "é"])
texts = st.lists(st.one_of(st.none(), st.text(alphabet=alphabet, max_size=12)), min_size=1, max_size=30)


def python_counts(values, pattern):
    import re

    counts = {}
    for v in values:
        if v is None:
            continue
        for token in re.split(pattern.replace("\\x0B", "\\x0b"), v):
            counts[token] = counts.get(token, 0) + 1
    return counts


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts, partitions=st.integers(min_value=1, max_value=5))
def test_word_counts_match_a_brute_force_count(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "value STRING").repartition(partitions)
    for pattern in (WHITESPACE, SPACE):
        got = dict(word_counts(df, "value", pattern).collect())
        assert got == python_counts(values, pattern)


counts = st.dictionaries(st.text(alphabet="abAB,", min_size=0, max_size=3), st.integers(min_value=1, max_value=30), max_size=25)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(table=counts, k=st.integers(min_value=1, max_value=6), min_count=st.integers(min_value=1, max_value=25))
def test_top_terms_match_a_brute_force_ranking(spark, table, k, min_count):
    from tally.operators.words import top_terms

    df = spark.createDataFrame(list(table.items()), "word STRING, n BIGINT")
    got = [(r.word, r.n, r.weight) for r in top_terms(df, k=k, min_count=min_count, min_terms=3).collect()]
    ranked = sorted(((w, n) for w, n in table.items() if n >= min_count), key=lambda wn: (-wn[1], wn[0]))[:k]
    want = [] if len(ranked) < 3 else [(w, n, n / ranked[0][1]) for w, n in ranked]
    assert sorted(got) == sorted(want)


rows = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["a", "A", "a ", ""])), st.one_of(st.none(), st.integers(0, 3))),
    max_size=40,
)
