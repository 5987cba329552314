from earworm.plans import summary
from tests.oracle import assert_same_rows


def test_top_tracks_matches_sql(spark, sf001):
    assert_same_rows(summary.top_tracks(spark, sf001), summary.TOP_TRACKS_SQL, sf001)


def test_top_tracks_plan_is_bounded_top_k(spark, sf001):
    plan = summary.top_tracks(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_track_counts_sum_to_history(spark, sf001):
    from pyspark.sql import functions as F
    counts = summary.track_play_counts(spark, sf001)
    total = counts.agg(F.sum("times_played")).first()[0]
    rows = spark.read.parquet(f"{sf001}/play_history.parquet").count()
    assert total == rows
