from tally.functions.text import split_space, split_whitespace
from tally.operators.words import at_least, top_terms, without_stopwords, word_counts


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


def test_whitespace_split_keeps_edge_tokens(spark):
    values = ["", "a  b ", " a\tb", "a b", "a\x0bb", "a\r", "x​y﻿z", None]
    got = [r[0] for r in lines(spark, values).select(split_whitespace("value")).collect()]
    assert got == [[""], ["a", "b", ""], ["", "a", "b"], ["a b"], ["a", "b"], ["a", ""], ["x​y﻿z"], None]


def test_space_split_splits_every_space(spark):
    values = ["", "a  b ", " a\tb", "a b", "tab\tand\rcr"]
    got = [r[0] for r in lines(spark, values).select(split_space("value")).collect()]
    assert got == [[""], ["a", "", "b", ""], ["", "a\tb"], ["a b"], ["tab\tand\rcr"]]
    for value, tokens in zip(values, got):
        assert " ".join(tokens) == value


def test_word_counts_count_empty_tokens_and_keep_case(spark):
    df = lines(spark, ["Spark spark", "", " spark", None])
    got = dict(word_counts(df).collect())
    assert got == {"Spark": 1, "spark": 2, "": 2}
    assert sum(got.values()) == 5


def test_stopwords_ignore_case_only_in_the_lookup(spark):
    words = spark.createDataFrame([(w,) for w in ["The", "THE", "the,", "", "Spark", "O.", "o."]], "word STRING")
    stop = spark.createDataFrame([(w,) for w in ["the", "", "O."]], "word STRING")
    kept = sorted(r[0] for r in without_stopwords(words, stop).collect())
    assert kept == ["Spark", "the,"]
    assert sorted(r[0] for r in without_stopwords(words, ["THE"]).collect()) == ["", "O.", "Spark", "o.", "the,"]


def test_threshold_keeps_twenty_not_nineteen(spark):
    df = lines(spark, ["a"] * 19 + ["b"] * 20 + ["c"] * 21)
    got = dict(at_least(word_counts(df), 20).collect())
    assert got == {"b": 20, "c": 21}


def counts(spark, pairs):
    return spark.createDataFrame(pairs, "word STRING, n BIGINT")


def test_top_terms_needs_three_words(spark):
    assert top_terms(counts(spark, [("a", 30), ("b", 25)])).count() == 0
    got = top_terms(counts(spark, [("a", 40), ("b", 20), ("c", 30), ("d", 19)])).collect()
    assert [(r.word, r.n, r.weight) for r in got] == [("a", 40, 1.0), ("c", 30, 0.75), ("b", 20, 0.5)]


def test_top_terms_breaks_ties_across_the_cut_by_word(spark):
    pairs = [("z", 50), ("b", 20), ("a", 20), ("c", 20), ("y", 50)]
    got = top_terms(counts(spark, pairs), k=3).collect()
    assert [r.word for r in got] == ["y", "z", "a"]


def test_top_terms_is_a_top_k_not_a_full_sort(spark):
    df = top_terms(counts(spark, [("a", 40), ("b", 20), ("c", 30)]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_stop_words_filter_runs_before_the_shuffle(spark, small):
    from tally.plans.text import non_stop_word_counts

    plan = non_stop_word_counts(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    agg = plan.index("Aggregate")
    assert plan.index("Filter", agg) > agg


def test_long_stop_list_is_joined_after_counting(spark, monkeypatch):
    import tally.operators.words as words

    df = lines(spark, ["The cat the dog", "a cat", "THE end"])
    stop = spark.createDataFrame([("the",), ("a",)], "word STRING")
    inline = dict(word_counts(df, stopwords=stop).collect())
    monkeypatch.setattr(words, "INLINE_LIST_LIMIT", 1)
    joined = word_counts(df, stopwords=stop)
    assert dict(joined.collect()) == inline == {"cat": 2, "dog": 1, "end": 1}
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("Aggregate")
