import os

from pyspark.sql import functions as F
from tally.plans.sensor_files import (
    corrupt_lines_by_file,
    corruption_by_label,
    fields_lost_by_sampling,
    inferred_records,
    sample_schema_fields,
    schema_preview,
)

# Made-up sensor lines for the test; some are deliberately malformed or wrongly typed.
FIRST = [
    '{"Arrival_Time": 1, "Creation_Time": 10, "Device": "d1", "Index": 5, "Model": "m", "User": "a", "gt": "sit", "x": 1.5, "y": 2, "z": 3.0}',
    '',
    '   ',
    '{"Index": 6, "gt": "walk", "x": 2, "note": "extra field"}',
    '{"Index": 7, "gt": "sit", "x": "0.5"}',
    '{"Index": 8, "gt": "null", "x": 1.0',
]
SECOND = [
    '{"Index": 9, "gt": null, "x": 1.0, "Battery": 80}',
    '{"Index": 1.5, "gt": "run", "x": 1.0, "Battery": 79}',
    '{"Index": 10, "x": 4.0, "Battery": 78}  ',
]
SKIPPED = ['{"gt": "ignored"}']


def write_folder(root):
    for name, lines in [("part-0.json", FIRST), ("part-1.json", SECOND), ("_leftover.json", SKIPPED)]:
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    return root


def test_wrong_type_is_flagged_even_when_the_field_is_not_read(spark, workdir):
    folder = write_folder(workdir)
    got = {(r.is_corrupt, r.gt): r.n for r in corruption_by_label(spark, folder).collect()}
    assert got == {(False, "sit"): 1, (False, "walk"): 1, (False, None): 2, (True, None): 3}
    assert sum(got.values()) == 7


def test_corrupt_lines_per_file(spark, workdir):
    folder = write_folder(workdir)
    got = {r.source_file: (r.n_lines, r.n_corrupt) for r in corrupt_lines_by_file(spark, folder).collect()}
    assert got == {"part-0.json": (4, 2), "part-1.json": (3, 1)}


def test_inferred_schema_is_merged_over_files(spark, workdir):
    folder = write_folder(workdir)
    df = inferred_records(spark, folder)
    types = dict(df.dtypes)
    assert types["x"] == "string" and types["Index"] == "double" and types["Battery"] == "bigint"
    assert types["_corrupt_record"] == "string" and "note" in types
    assert df.count() == 7
    assert df.where(F.col("gt") == "ignored").count() == 0


def test_preview_takes_first_records_in_file_order(spark, workdir):
    folder = write_folder(workdir)
    got = schema_preview(spark, folder, rows=5).collect()
    assert [r.Index for r in got] == [5, 6, 7, None, 9]
    assert got[3]._corrupt_record == FIRST[5]
