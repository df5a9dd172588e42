from tally.operators.columns import drop_ignoring_case

ROWS = [
    ("a", "m1", 1, 1.0),
    ("a", "m1", 1, 1.0),
    ("a", None, 2, 3.0),
    (None, "m2", 3, None),
    ("b", "m2", None, 5.0),
]
SCHEMA = "gt STRING, Model STRING, count INT, x DOUBLE"


def test_drop_ignores_case_and_unknown_names(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert drop_ignoring_case(df, ["MODEL", "Count", "battery"]).columns == ["gt", "x"]
