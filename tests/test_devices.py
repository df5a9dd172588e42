"""Devices compared side by side and on a common time grid."""

import random
from tally.plans import devices
from tests.helpers import assert_same

READINGS = "User string, Device string, Creation_Time long, x double, y double, z double"


def test_jobs_equal_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert_same(devices.readings_beside_other_device(spark, folder), folder, devices.READINGS_BESIDE_OTHER_DEVICE_SQL)
    assert_same(devices.readings_on_time_grid(spark, folder), folder, devices.READINGS_ON_TIME_GRID_SQL)


def _rank(value):
    return (value is None, value is not None and value != value, 0.0 if value is None or value != value else value)
