import os

# Made-up invoice lines for the test.
RETAIL = [
    ("536365", "85123A", "TIN BOX, SMALL", "6", "12/1/2010 8:26", "2.55", "17850", "United Kingdom"),
    ("536366", "22633", 'BAKER\'S "BEST" JAR', "-1", "12/1/2010 8:28", "0.450", None, "Côte d'Ambre"),
    ("C536367", "ship", "  two\nlines ", "2", "12/1/2010 8:34", "0", "10001", "Unspecified"),
    ("536368", "22960", "", "3", "12/1/2010 8:34", "1.0", "", "Marrow Isles, The"),
    ("536368", "22960", "", "3", "12/1/2010 8:34", "1.0", "", "Marrow Isles, The"),
]
COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def test_glass_flags_spread_rows_over_two_partitions(spark, workdir):
    from tally.plans.csv_files import glass_flag_counts

    df = spark.createDataFrame(RETAIL * 3, ", ".join(f"{c} STRING" for c in COLUMNS))
    folder = os.path.join(workdir, "retail")
    df.write.option("header", "true").option("escape", '"').csv(folder)
    result = glass_flag_counts(spark, folder)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning(2)" in plan
    assert dict(result.collect()) == {False: 9, None: 6}


def test_socket_reader_is_a_lazy_line_stream(spark):
    from tally.sources.streams import socket_lines

    lines = socket_lines(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["value"]


def test_cached_route_counts_outlive_their_cache(spark, workdir):
    from tally.plans.csv_files import route_counts_cached, route_counts_uncached

    folder = os.path.join(workdir, "routes")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write('DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count\n"Isles, The",Valdoria,1\nAmbrel,Valdoria,1\nAmbrel,,7\n')
    cached = route_counts_cached(spark, folder)
    assert "InMemory" not in cached._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, cached.collect()), key=str) == sorted(map(tuple, route_counts_uncached(spark, folder).collect()), key=str)
    assert ("count", "1", 2) in [tuple(r) for r in cached.collect()]
