"""Share of people without an event as time passes, with censoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(follow_up: DataFrame, days: str = "days", event: str = "event") -> DataFrame:
    """Kaplan-Meier estimate over people's follow-up times.

    ``follow_up`` has one row per person: whole days until the event or until
    the person is lost (censored), and whether it was the event. Returns, for each
    day with events, day, at_risk (people followed that long at least, those
    censored on the day included), events, and share, the product of
    1 - events / at_risk up to that day. Rows without days are left out.

    People are added up per day first. What is left is one row for each length of
    follow-up, a few ten thousand in a human life, which one task can scan in order.
    """
    daily = follow_up.where(F.col(days).isNotNull()).groupBy(F.col(days).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("people"), F.count_if(F.col(event)).alias("events"))
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = daily.withColumn("at_risk", F.sum("people").over(later)).where("events > 0")
    return at_risk.select("day", "at_risk", "events",
                          F.product(1 - F.col("events") / F.col("at_risk")).over(earlier).alias("share"))
