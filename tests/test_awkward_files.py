"""Malformed JSON that Spark's reader would accept, and folders with awkward names."""

import json
import os

import pytest
from pyspark.sql import functions as F
from tally.plans import csv_files, readings, sensor_files
from tests.helpers import plan_of

# Made-up lines.
MALFORMED = [
    '{"gt":"sit"} trailing',
    '{"gt":"a"}{"gt":"b"}',
    '{"gt":"a"},{"gt":"b"}',
    '{"gt":"a"}]}',
    "{'gt':'single'}",
    '{"x":NaN}',
    '{"x":"NaN"}',
    '{"x":"Infinity"}',
    "[]",
    "null",
    "7",
    '{"gt":5}',
]


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_names_with_spaces_and_equal_names(spark, workdir):
    folder = os.path.join(workdir, "in put")
    write(f"{folder}/d1/part 0+%.json", ['{"gt":"sit","x":1}', "oops"])
    write(f"{folder}/d2/part 0+%.json", ['{"gt":"sit","x":1,"late":2}'])
    found = {tuple(r) for r in sensor_files.corrupt_lines_by_file(spark, folder).collect()}
    assert found == {("d1/part 0+%.json", 2, 1), ("d2/part 0+%.json", 1, 0)}
    assert {r["field"] for r in sensor_files.fields_lost_by_sampling(spark, folder).collect()} == {"late"}
    assert {r["field"] for r in sensor_files.sample_schema_fields(spark, folder).collect()} == {"_corrupt_record", "gt", "x"}
    assert sensor_files.schema_preview(spark, folder).count() == 3


def test_labels_of_another_type_are_corrupt_unless_mixed_in_the_sample(spark, workdir):
    from tally.plans import live

    write(f"{workdir}/in/a.json", [json.dumps({"gt": "sit", "x": x}) for x in (1.5, "2")])
    write(f"{workdir}/in/b.json", ['{"gt":5,"x":1}', '{"gt":"sit","x":true}'])
    found = {tuple(r) for r in live.raw_activity_label_counts(spark, f"{workdir}/in").collect()}
    assert found == {("sit", 3), (None, 1)}


def test_only_whole_numbers_are_inferred_from_csv(spark, workdir):
    write(f"{workdir}/in/a.csv", ["a,b,c,d,e", "1,1.5,2020-01-01,true,99999999999"])
    assert dict(csv_files.routes_csv(spark, f"{workdir}/in").dtypes) == {"a": "int", "b": "string", "c": "string", "d": "string", "e": "bigint"}


def test_only_the_flag_is_spread(spark, workdir):
    write(f"{workdir}/in/a.csv", ["Description,Country", "GLASS JAR,x", "TIN,y"])
    plan = plan_of(csv_files.glass_flag_counts(spark, f"{workdir}/in"))
    below = plan[plan.index("RoundRobinPartitioning") :].splitlines()[1]
    assert "is_glass" in below and "Country" not in below


def test_random_values_do_not_depend_on_the_file_splits(spark, small):
    def values():
        return sorted(map(repr, readings.with_uniform(spark, small).agg(F.sum(F.round("r", 9)), F.max("r")).collect()))

    first = values()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert values() == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
