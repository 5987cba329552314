"""The first event at or after each row's instant, and exact medians of large groups.

A window over a whole key would put all rows of a popular one into one task. Here rows meet
only inside (key, hour); what an hour cannot answer comes from a table with one row per key
and hour that says when the next event after that hour is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_event(rows: DataFrame, events: DataFrame, key: str, at: str, event_at: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the earliest ``event_at`` of their ``key`` that is not before ``at``, or null.

    Rows with a null ``key`` or ``at`` have none. Repeated events change nothing.
    """
    events = events.where(F.col(key).isNotNull() & F.col(event_at).isNotNull())
    both = (rows.withColumns({"_at": F.col(at), "_event": F.lit(None).cast("timestamp")})
            .unionByName(events.select(key, F.col(event_at).alias("_at"), F.col(event_at).alias("_event")).distinct(), allowMissingColumns=True)
            .withColumn("_hour", F.date_trunc("hour", "_at")))
    # At one instant events come last, so that they follow the rows they answer.
    rest_of_hour = (Window.partitionBy(key, "_hour").orderBy("_at", F.col("_event").isNotNull())
                    .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    later_hours = Window.partitionBy(key).orderBy("_hour").rowsBetween(1, Window.unboundedFollowing)
    hours = both.groupBy(key, "_hour").agg(F.min("_event").alias("_first")).select(
        key, "_hour", F.min("_first").over(later_hours).alias("_later"))
    answered = both.withColumn("_same", F.min("_event").over(rest_of_hour)).where(F.col("_event").isNull())
    return (answered.join(hours, [key, "_hour"], "left")
            .withColumn(out, F.when(F.col("_at").isNotNull(), F.coalesce("_same", "_later")))
            .select(*rows.columns, out))


def medians(rows: DataFrame, key: str, value: str, width: float) -> DataFrame:
    """``key`` and ``median``: the exact median of its non-null values, the mean of the middle two for an even count.

    Values are counted in steps of ``width`` first; only those in the steps that hold the
    middle are then looked at one by one.
    """
    dealt = rows.where(F.col(value).isNotNull()).select(key, value, F.floor(F.col(value) / width).alias("_step"))
    steps = dealt.groupBy(key, "_step").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select(key, "_step", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                         F.sum("_n").over(Window.partitionBy(key)).alias("_total"))
    # Positions of the middle values, from 1.
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = steps.where((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low))
    order = Window.partitionBy(key, "_step").orderBy(value)
    return (dealt.join(middle, [key, "_step"]).withColumn("_at", F.col("_before") + F.row_number().over(order))
            .where(F.col("_at").between(low, high)).groupBy(key).agg(F.avg(value).alias("median")))
