"""Checks of the records before a study: what is implausible or can't be linked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import bounded_broadcast
from cohortkit.sources.sinks import save_table
from cohortkit.sources.tables import Tables

LATEST_BIRTH_YEAR = 2025


def _checked(column: str) -> Column:
    """A column of the row under check, for conditions on the rows of other tables.

    Its table is named, since those tables can have columns of the same name.
    """
    return F.col(f"checked.{column}").outer()


def _event_checks(tables: Tables, prefix: str, concept: str, start: str, end: str) -> dict[str, Column]:
    """The checks that diagnoses and prescriptions share."""
    person = _checked("person_id")
    day = _checked(start)
    periods = tables.observation_period.select(F.col("person_id").alias("_person"),
                                               F.col("observation_period_start_date").alias("_from"),
                                               F.col("observation_period_end_date").alias("_to"))
    deaths = tables.death.select(F.col("person_id").alias("_person"), F.col("death_date").alias("_died"))
    known = bounded_broadcast(tables.concept.select(F.col("concept_id").alias("_known")))
    return {
        f"{prefix}_reversed": F.col(end) < F.col(start),
        f"{prefix}_unobserved": ~periods.where((F.col("_person") == person) & (F.col("_from") <= day)
                                               & (day <= F.col("_to"))).exists(),
        f"{prefix}_after_death": deaths.where((F.col("_person") == person) & (F.col("_died") < day)).exists(),
        f"{prefix}_unmapped": (F.col(concept) == 0) | ~known.where(F.col("_known") == _checked(concept)).exists(),
    }


def record_checks(tables: Tables) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """By table name: its rows, and for each check the condition under which a row fails."""
    records = tables.person.where("person_source_value is not null").groupBy(
        F.col("person_source_value").alias("_record")).agg(F.count(F.lit(1)).alias("_persons"))
    with_text = tables.note_text.where("note_text is not null").select(F.col("deid_note_key").alias("_key"))
    return {
        "person": (tables.person, {
            "birth_year": F.col("year_of_birth").isNull() | (F.col("year_of_birth") > LATEST_BIRTH_YEAR),
            "shared_record_number": records.where((F.col("_persons") > 1) & (
                F.col("_record") == _checked("person_source_value"))).exists(),
        }),
        "observation_period": (tables.observation_period, {
            "period_reversed": F.col("observation_period_start_date") > F.col("observation_period_end_date"),
        }),
        "condition_occurrence": (tables.condition_occurrence, _event_checks(
            tables, "condition", "condition_concept_id", "condition_start_date", "condition_end_date")),
        "drug_exposure": (tables.drug_exposure, _event_checks(
            tables, "drug", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date")),
        "note_metadata": (tables.note_metadata, {
            "note_unlinked": ~records.where(F.col("_record") == _checked("patientepicid")).exists(),
            "note_without_text": ~with_text.where(F.col("_key") == _checked("deid_note_key")).exists(),
        }),
    }


def quality_report(tables: Tables, folder: str) -> DataFrame:
    """(check_name, rows_checked, rows_failed) for every check, also those that nothing fails.

    Each table is read once for all of its checks. The rows that fail are saved
    as ``<folder>/<table>``, with the name of the check in check_name; a row that
    fails several checks is there once for each.
    """
    reports = []
    for name, (rows, checks) in record_checks(tables).items():
        flagged = rows.alias("checked").select("*", *[F.coalesce(fails, F.lit(False)).alias(f"_{check}")
                                     for check, fails in checks.items()])
        failed = F.array_compact(F.array(*[F.when(F.col(f"_{check}"), F.lit(check)) for check in checks]))
        saved = save_table(flagged.select(*rows.columns, F.explode(failed).alias("check_name")), f"{folder}/{name}")
        counts = saved.groupBy("check_name").agg(F.count(F.lit(1)).alias("rows_failed"))
        asked = rows.agg(F.count(F.lit(1)).alias("rows_checked")).select(
            F.explode(F.array(*[F.lit(check) for check in checks])).alias("check_name"), "rows_checked")
        reports.append(asked.join(counts, "check_name", "left"))
    return reduce(DataFrame.unionByName, reports).select(
        "check_name", "rows_checked", F.coalesce("rows_failed", F.lit(0)).alias("rows_failed"))
