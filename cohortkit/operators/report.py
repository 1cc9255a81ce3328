"""Demographic comparison tables ("Table 1").

Groups are labelled membership rows (person_id, cohort_name). A group's
total counts its member rows before any person lookup; members join
``person`` for their birth year and fall into age bands. Percentages are
exact shares rounded half up to two decimals. All aggregates here work on
at most one row per band and group, so they are tiny after the first
partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import age_band, age_in_year, band_lower_bound, exact_percent


def label_cohorts(groups: Mapping[str, DataFrame]) -> DataFrame:
    """Stack groups as (person_id, cohort_name); a person in two groups appears in both."""
    parts = [df.select("person_id", F.lit(label).alias("cohort_name"))
             for label, df in groups.items()]
    return reduce(DataFrame.unionByName, parts)


def cohort_totals(members: DataFrame) -> DataFrame:
    """(cohort_name, total_patients): non-NULL member rows per non-empty group."""
    return members.groupBy("cohort_name").agg(F.count("person_id").alias("total_patients"))


def attach_demographics(members: DataFrame, person: DataFrame) -> DataFrame:
    """Members with their birth year; members missing from ``person`` drop out."""
    return (members.join(person.select("person_id", "year_of_birth"), "person_id")
            .select("person_id", "cohort_name", "year_of_birth"))


def age_bands(person: DataFrame, as_of_year: int) -> DataFrame:
    """(person_id, age, age_range) for every person row."""
    age = age_in_year(F.col("year_of_birth"), as_of_year)
    return person.select("person_id", age.alias("age"), age_band(age).alias("age_range"))


def pivot_counts(demographics: DataFrame, columns: Mapping[str, str],
                 as_of_year: int) -> DataFrame:
    """One row per band holding a member: age_range and a count per group.

    ``columns`` maps an output column name to a group label; an empty cell is 0.
    """
    banded = demographics.withColumn(
        "age_range", age_band(age_in_year(F.col("year_of_birth"), as_of_year)))
    counts = [F.count(F.when(F.col("cohort_name") == F.lit(label), F.lit(1))).alias(name)
              for name, label in columns.items()]
    return banded.groupBy("age_range").agg(*counts)


def group_total(members: DataFrame, label: str):
    """The member-row count of one group as a scalar column; NULL for an empty group."""
    total = members.agg(F.count(F.when(F.col("cohort_name") == F.lit(label),
                                       F.col("person_id"))).alias("n"))
    return total.select(F.when(F.col("n") > 0, F.col("n")).alias("n")).scalar()


def attach_totals(counts: DataFrame, members: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """Each band row once, with every group's total (scalar subqueries, no join)."""
    return counts.select("*", *[group_total(members, label).alias(name)
                                for name, label in totals.items()])


def non_empty_groups(members: DataFrame):
    """Number of groups with at least one member row, as a scalar column."""
    return members.where(F.col("person_id").isNotNull()).agg(
        F.count_distinct("cohort_name").alias("k")).scalar()


def percent_of_cohort(with_totals: DataFrame, pairs: Mapping[str, tuple[str, str]],
                      factor=1) -> DataFrame:
    """age_range and, per output column, ``100 * factor * count / total`` as decimal(5,2).

    ``pairs`` maps an output column to its (count column, total column).
    """
    return with_totals.select(
        "age_range", *[exact_percent(F.col(c), F.col(t), factor).alias(name)
                       for name, (c, t) in pairs.items()])


def order_report(report: DataFrame) -> DataFrame:
    """Add ``position``: rank of the band's lower bound among present bands, from 1.

    A report has at most one row per age band (a fixed, small number), so
    ranking it in one partition is bounded, and the report is read once.
    """
    in_order = Window.orderBy(band_lower_bound(F.col("age_range")))
    return report.select(F.dense_rank().over(in_order).cast("int").alias("position"), "*")


def sort_bands(report: DataFrame) -> DataFrame:
    """Rows in band order, youngest first."""
    return report.orderBy(band_lower_bound(F.col("age_range")))
