"""Activity episodes against SQL and on hand-made readings."""

from tally.plans import episodes
from tests.helpers import assert_same

DAY = 86_400_000_000_000


def test_episodes_equal_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert_same(episodes.activity_episodes(spark, folder), folder, episodes.ACTIVITY_EPISODES_SQL)


def test_episodes_span_days_and_ignore_repeats(spark, workdir):
    # Made-up readings.
    rows = [("d", DAY - 5, "Sit"), ("d", DAY - 5, "sit "), ("d", DAY + 5, "sit"), ("d", DAY + 5, "walk"), ("d", 3 * DAY, "sit"), ("d", None, "sit"), (None, 1, "sit"), ("d", 7, None), ("e", 1, "null")]
    spark.createDataFrame(rows, "Device string, Creation_Time long, gt string").write.parquet(f"{workdir}/readings.parquet")
    found = {tuple(r) for r in episodes.activity_episodes(spark, workdir).collect()}
    assert found == {
        ("d", "sit", DAY - 5, DAY + 5, 2),
        ("d", "walk", DAY + 5, DAY + 5, 1),
        ("d", "sit", 3 * DAY, 3 * DAY, 1),
        ("e", "null", 1, 1, 1),
    }
