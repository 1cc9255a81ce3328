"""Comparison reports: the age table and the structured-versus-text comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import age_band, age_in_year, exact_percent
from cohortkit.operators import report as report_ops
from cohortkit.operators.joins import materialize
from cohortkit.spec import STUDY, StudyDefinition

COUNT_COLUMNS = ("full_count", "pattern_count")
TOTAL_COLUMNS = ("full_total", "pattern_total")
PERCENT_COLUMNS = ("full_cohort_pct", "pattern_match_cohort_pct")


def _labels(study: StudyDefinition) -> tuple[str, str]:
    return study.full_label, study.mention_label


def memberships(full: DataFrame, mention: DataFrame, study: StudyDefinition = STUDY) -> DataFrame:
    """Labelled members of both groups, stored once.

    A report reads its members several times (band counts, each group's
    total, the count of non-empty groups); storing them keeps the note
    search behind the mention group from running once per read.
    """
    full_label, mention_label = _labels(study)
    return materialize(report_ops.label_cohorts({full_label: full, mention_label: mention}))


def band_counts(members: DataFrame, person: DataFrame, study: StudyDefinition = STUDY) -> DataFrame:
    demographics = report_ops.attach_demographics(members, person)
    return report_ops.pivot_counts(demographics, dict(zip(COUNT_COLUMNS, _labels(study))),
                                   study.as_of_year)


def band_counts_with_totals(members: DataFrame, person: DataFrame,
                            study: StudyDefinition = STUDY) -> DataFrame:
    counts = band_counts(members, person, study)
    return report_ops.attach_totals(counts, members, dict(zip(TOTAL_COLUMNS, _labels(study))))


def age_table(full: DataFrame, mention: DataFrame, person: DataFrame,
              study: StudyDefinition = STUDY, fanout_compat: bool = False) -> DataFrame:
    """Age-band percentages of two groups: (age_range, full_cohort_pct, pattern_match_cohort_pct).

    Percentages are true shares. ``fanout_compat`` multiplies every count by
    the number of non-empty groups, reproducing the figures of a report
    whose totals were attached by a cross join.
    """
    members = memberships(full, mention, study)
    with_totals = band_counts_with_totals(members, person, study)
    factor = report_ops.non_empty_groups(members) if fanout_compat else 1
    pairs = dict(zip(PERCENT_COLUMNS, zip(COUNT_COLUMNS, TOTAL_COLUMNS)))
    return report_ops.percent_of_cohort(with_totals, pairs, factor)


def compare_sources(groups: dict[str, tuple[DataFrame, str]], person: DataFrame,
                    study: StudyDefinition = STUDY) -> DataFrame:
    """Size, base size and age distribution of each group.

    ``groups`` maps a group name to (members, name of its base group).
    Members are distinct people; people missing from ``person`` count as
    members but fall in no band.
    """
    # Read for sizes and bands: stored once, so each group is computed once.
    people = materialize(reduce(DataFrame.unionByName, [
        df.select("person_id").distinct().withColumn("cohort_name", F.lit(name))
        for name, (df, _) in groups.items()]))
    sizes = people.groupBy("cohort_name").agg(F.count(F.lit(1)).alias("members"))
    base_of = reduce(DataFrame.unionByName, [
        sizes.sparkSession.createDataFrame([(name, base)], "cohort_name string, base string")
        for name, (_, base) in groups.items()])
    bases = (base_of.join(sizes.select(F.col("cohort_name").alias("base"),
                                       F.col("members").alias("base_members")), "base", "left")
             .select("cohort_name",
                     F.coalesce(F.col("base_members"), F.lit(0)).alias("base_members")))
    age = age_in_year(F.col("year_of_birth"), study.as_of_year)
    banded = (people.join(person.select("person_id", "year_of_birth"), "person_id")
              .groupBy("cohort_name", age_band(age).alias("age_range"))
              .agg(F.count(F.lit(1)).alias("band_count")))
    joined = banded.join(F.broadcast(sizes), "cohort_name").join(F.broadcast(bases), "cohort_name")
    return joined.select("cohort_name", "age_range", "members", "base_members", "band_count",
                         exact_percent(F.col("band_count"), F.col("members")).alias("band_pct"))


def source_agreement(cohort: DataFrame, exposed: DataFrame, mentioned: DataFrame) -> DataFrame:
    """Cohort people cross-tabulated by exposed (coded) and mentioned (text)."""
    people = cohort.select("person_id").distinct()
    flagged = (people
               .join(exposed.select("person_id").distinct().withColumn("exposed", F.lit(True)),
                     "person_id", "left")
               .join(mentioned.select("person_id").distinct()
                     .withColumn("mentioned", F.lit(True)), "person_id", "left"))
    return (flagged.select(F.coalesce(F.col("exposed"), F.lit(False)).alias("exposed"),
                           F.coalesce(F.col("mentioned"), F.lit(False)).alias("mentioned"))
            .groupBy("exposed", "mentioned").agg(F.count(F.lit(1)).alias("persons")))


def gender_table(full: DataFrame, mention: DataFrame, person: DataFrame, concept: DataFrame,
                 study: StudyDefinition = STUDY) -> DataFrame:
    """Gender percentages of two groups: (gender, full_cohort_pct, pattern_match_cohort_pct).

    Gender is the upper-cased, trimmed name of the person's gender concept
    ('UNKNOWN' when the concept is missing). Totals count member rows before
    the person lookup, as in the age table.
    """
    members = memberships(full, mention, study)
    names = concept.select(F.col("concept_id").alias("gender_concept_id"),
                           F.upper(F.trim(F.col("concept_name"))).alias("_name"))
    genders = (person.select("person_id", "gender_concept_id")
               .join(names, "gender_concept_id", "left")
               .select("person_id", F.coalesce(F.col("_name"), F.lit("UNKNOWN")).alias("gender")))
    full_label, mention_label = _labels(study)
    counts = (members.join(genders, "person_id").groupBy("gender")
              .agg(F.count(F.when(F.col("cohort_name") == full_label, 1)).alias("full_count"),
                   F.count(F.when(F.col("cohort_name") == mention_label, 1))
                   .alias("pattern_count")))
    with_totals = report_ops.attach_totals(counts, members, dict(zip(TOTAL_COLUMNS,
                                                                     _labels(study))))
    return with_totals.select(
        "gender",
        exact_percent(F.col("full_count"), F.col("full_total")).alias("full_cohort_pct"),
        exact_percent(F.col("pattern_count"), F.col("pattern_total"))
        .alias("pattern_match_cohort_pct"))


def entries_by_year(cohort: DataFrame, exposed: DataFrame, mentioned: DataFrame) -> DataFrame:
    """People entering the cohort per calendar year, with how many are exposed or mentioned."""
    entries = (cohort.groupBy("person_id").agg(F.min("start_date").alias("entry_date"))
               .join(exposed.select("person_id").distinct().withColumn("_exposed", F.lit(1)),
                     "person_id", "left")
               .join(mentioned.select("person_id").distinct().withColumn("_mentioned", F.lit(1)),
                     "person_id", "left"))
    return (entries.groupBy(F.year("entry_date").alias("entry_year"))
            .agg(F.count(F.lit(1)).alias("persons"),
                 F.count("_exposed").alias("exposed"),
                 F.count("_mentioned").alias("mentioned")))
