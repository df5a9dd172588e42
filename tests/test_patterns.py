"""Sets of items, orders of activities, changed routes and returning customers."""

from itertools import combinations

from tally.plans import baskets, customers, episodes, routes
from tests.helpers import assert_same


def test_jobs_equal_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    assert_same(routes.route_changes(spark, folder), folder, routes.ROUTE_CHANGES_SQL)
    assert_same(customers.customer_retention(spark, folder), folder, customers.CUSTOMER_RETENTION_SQL)


def test_route_changes_with_null_names_and_counts(spark, workdir):
    # Made-up summaries.
    rows = [
        ("1", "A", None, 3), ("1", "A", None, 4), ("1", "B", "C", None), ("1", "D", "C", 1),
        ("2", "A", None, 7), ("2", "B", "C", 0), ("2", "E ", "C", 1),
        ("3", "E ", "C", 1), ("3", "B", "C", 0), ("3", "A", None, 7),
    ]
    columns = "file_name string, DEST_COUNTRY_NAME string, ORIGIN_COUNTRY_NAME string, count int"
    spark.createDataFrame(rows, columns).write.parquet(f"{workdir}/route_summary.parquet")
    assert {tuple(r) for r in routes.route_changes(spark, workdir).collect()} == {
        ("1", "A", None, "added", None, 7),
        ("1", "B", "C", "added", None, None),
        ("1", "D", "C", "added", None, 1),
        ("2", "B", "C", "changed", None, 0),
        ("2", "D", "C", "removed", 1, None),
        ("2", "E ", "C", "added", None, 1),
    }


def test_item_sets_equal_brute_force(spark, workdir):
    # Made-up invoices: three kinds of baskets, lower-case codes, repeated lines and a cancellation.
    kinds = [["a", "b", "c", "d"], ["A", "b", "x"], ["c", "D", "c"]]
    lines = [(f"{i}", item) for i in range(36) for item in kinds[i % 3][: 4 - i % 2]] + [("C99", "a")]
    spark.createDataFrame(lines, "InvoiceNo string, StockCode string").write.parquet(f"{workdir}/retail_lines.parquet")
    invoices = {i: {item.upper() for j, item in lines if i == j} for i, _ in lines if i != "C99"}
    items = sorted(set().union(*invoices.values()))
    want = {}
    for size in range(1, len(items) + 1):
        for some in combinations(items, size):
            n = sum(set(some) <= held for held in invoices.values())
            if n >= 10:
                want[some] = (n, n / len(invoices))
    found = {tuple(r["items"]): (r["n"], r["share"]) for r in baskets.frequent_item_sets(spark, workdir).collect()}
    assert found == want and max(map(len, want)) == 3


def _follows(order, sequence):
    rest = iter(sequence)
    return all(activity in rest for activity in order)


def test_activity_orders_equal_brute_force(spark, workdir):
    # Made-up days of five wearers.
    days = ["sit walk sit", "walk sit walk sit", "sit walk climb", "climb", "sit sit climb"]
    rows = [(f"d{i}", t, gt) for i, day in enumerate(days) for t, gt in enumerate(day.split())]
    spark.createDataFrame(rows, "Device string, Creation_Time long, gt string").write.parquet(f"{workdir}/readings.parquet")
    sequences = [d.replace("sit sit", "sit").split() for d in days]
    orders = {tuple(s[i] for i in places) for s in sequences for n in range(1, 5) for places in combinations(range(len(s)), n)}
    counts = {o: sum(_follows(o, s) for s in sequences) for o in orders}
    found = {tuple(r["activities"]): r["n"] for r in episodes.common_activity_orders(spark, workdir).collect()}
    assert found == {o: n for o, n in counts.items() if n >= 2}


def test_returning_customers(spark, workdir):
    # Made-up purchases; 2026-02-02 is a Monday.
    rows = [
        ("1", "a", "2/8/2026 23:59"), ("2", "a", "2/9/2026 0:00"), ("3", "a", "2/23/2026 9:05"), ("4", "b", "2/3/2026 9:05"),
        ("C5", "b", "2/9/2026 9:05"), ("6", "b", "2/30/2026 9:05"), ("7", None, "2/3/2026 9:05"), ("8", "c", "2/9/2026 10:00"),
    ]
    spark.createDataFrame(rows, "InvoiceNo string, CustomerID string, InvoiceDate string").write.parquet(f"{workdir}/retail_lines.parquet")
    found = {(str(r[0]), *r[1:]) for r in customers.customer_retention(spark, workdir).collect()}
    assert found == {("2026-02-02", 0, 2, 1.0), ("2026-02-02", 1, 1, 0.5), ("2026-02-02", 3, 1, 0.5), ("2026-02-09", 0, 1, 1.0)}
