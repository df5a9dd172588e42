"""Each job over the parquet tables, compared with the SQL stated beside it."""

import os

import pytest

from tally.plans import feed, readings, retail, routes, text
from tests.helpers import assert_same, plan_of

CASES = [
    (readings.row_count, readings.ROW_COUNT_SQL),
    (readings.count_by_device, readings.COUNT_BY_DEVICE_SQL),
    (readings.averages_by_label, readings.AVERAGES_BY_LABEL_SQL),
    (readings.acceleration_cube, readings.ACCELERATION_CUBE_SQL),
    (readings.key_frequencies, readings.KEY_FREQUENCIES_SQL),
    (readings.x_plus_one_by_row, readings.X_PLUS_ONE_SQL),
    (readings.x_plus_one_by_batch, readings.X_PLUS_ONE_SQL),
    (readings.large_x, readings.LARGE_X_SQL),
    (readings.flag_large_x, readings.FLAG_LARGE_X_SQL),
    (readings.shifted_readings, readings.SHIFTED_READINGS_SQL),
    (readings.without_counters, readings.WITHOUT_COUNTERS_SQL),
    (readings.labels_by_frequency, readings.LABELS_BY_FREQUENCY_SQL),
    (readings.first_readings, readings.FIRST_READINGS_SQL),
    (readings.index_buckets, readings.INDEX_BUCKETS_SQL),
    (routes.busy_route_travellers, routes.BUSY_ROUTE_TRAVELLERS_SQL),
    (routes.route_count_frequencies, routes.ROUTE_COUNT_FREQUENCIES_SQL),
    (text.frequent_words, text.FREQUENT_WORDS_SQL),
    (text.non_stop_word_counts, text.NON_STOP_WORD_COUNTS_SQL),
    (text.corpus_top_terms, text.CORPUS_TOP_TERMS_SQL),
    (text.whitespace_tokens, text.WHITESPACE_TOKENS_SQL),
    (text.space_tokens, text.SPACE_TOKENS_SQL),
    (retail.description_words, retail.DESCRIPTION_WORDS_SQL),
    (retail.glass_position, retail.GLASS_POSITION_SQL),
    (feed.posts, feed.POSTS_SQL),
    (feed.posts_mentioning_tracked, feed.POSTS_MENTIONING_TRACKED_SQL),
    (feed.distinct_posts, feed.DISTINCT_POSTS_SQL),
    (routes.traveller_totals, routes.TRAVELLER_TOTALS_SQL),
    (retail.invoice_totals, retail.INVOICE_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {folder}")
    assert_same(job(spark, folder), folder, sql)


def test_sorted_labels_come_in_order(spark, small):
    rows = readings.labels_by_frequency(spark, small).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.n >= b.n for a, b in zip(rows, rows[1:]))


def test_filter_and_columns_reach_the_scan(spark, small):
    plan = plan_of(readings.large_x(spark, small))
    assert "PushedFilters: [IsNotNull(x), GreaterThan(x,10.0)]" in plan
    assert "ReadSchema: struct<source_file:string,Device:string,Index:bigint,x:double>" in plan


def test_preview_is_a_top_k(spark, small):
    assert "TakeOrderedAndProject" in plan_of(readings.first_readings(spark, small))


def test_random_column_laws(spark, small):
    a = readings.with_uniform(spark, small)
    rows = a.collect()
    assert len(rows) == readings.readings(spark, small).count()
    assert all(r.r is not None and 0.0 <= r.r < 1.0 for r in rows)
    b = readings.with_uniform(spark, small)
    def key(r):
        return (str(r.Device), r.Index if r.Index is not None else -1, r.r)

    assert sorted(map(key, rows)) == sorted(map(key, b.collect()))


def test_command_line_writes_a_job_result(spark, small, workdir):
    from tally.__main__ import main, resolve

    assert resolve("text.corpus_top_terms") is text.corpus_top_terms
    out = os.path.join(workdir, "top")
    assert main(["routes.busy_route_travellers", small, "--out", out]) == 0
    assert spark.read.parquet(out).collect() == routes.busy_route_travellers(spark, small).collect()


GROUPED = [
    readings.count_by_device,
    readings.key_frequencies,
    readings.acceleration_cube,
    readings.averages_by_label,
    routes.traveller_totals,
    retail.invoice_totals,
    feed.distinct_posts,
    text.frequent_words,
]


@pytest.mark.parametrize("job", GROUPED, ids=[j.__name__ for j in GROUPED])
def test_grouped_jobs_combine_before_the_shuffle(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning")
    assert "partial_" in plan[exchange:]


PRUNED = [
    (readings.key_frequencies, "struct<Device:string,Model:string,User:string,gt:string>"),
    (readings.count_by_device, "struct<Device:string>"),
    (readings.acceleration_cube, "struct<Model:string,User:string,x:double,y:double,z:double>"),
    (feed.posts, "struct<msg_id:bigint,payload:string>"),
    (retail.glass_position, "struct<InvoiceNo:string,StockCode:string,Description:string>"),
    (routes.busy_route_travellers, "struct<count:int>"),
    (text.frequent_words, "struct<value:string>"),
]


@pytest.mark.parametrize("job,schema", PRUNED, ids=[p[0].__name__ for p in PRUNED])
def test_scans_read_only_the_columns_used(spark, small, job, schema):
    assert f"ReadSchema: {schema}" in plan_of(job(spark, small))


def test_route_filter_reaches_the_scan(spark, small):
    assert "PushedFilters: [IsNotNull(count), GreaterThan(count,5000)]" in plan_of(routes.busy_route_travellers(spark, small))
