"""Several studies in one pass over the tables.

Every study has its own diagnosis, drugs, keywords and year. Their codesets
are resolved together and rows carry the study's name, so each big table is
read once whatever the number of studies, and a study's rows depend on its
own definition only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import age_band, contains_any
from cohortkit.operators import events as event_ops
from cohortkit.operators.joins import bounded_broadcast, materialize
from cohortkit.operators.ordering import first_per_group
from cohortkit.operators.vocabulary import resolve_concept_sets
from cohortkit.sources.tables import Tables
from cohortkit.spec import StudyDefinition


def _check(studies: Sequence[StudyDefinition]) -> None:
    names = [study.name for study in studies]
    if not names or len(set(names)) < len(names) or not all(re.fullmatch(r"[A-Za-z0-9_]+", n) for n in names):
        raise ValueError(f"studies need different names of letters, digits and underscores: {names}")


def _by_study(studies: Sequence[StudyDefinition], value: Callable[[StudyDefinition], object]) -> Column:
    """The value of the row's study, from a literal map."""
    return F.create_map(*chain.from_iterable(
        (F.lit(study.name), F.lit(value(study))) for study in studies))[F.col("study")]


def study_codesets(tables: Tables, studies: Sequence[StudyDefinition]) -> tuple[DataFrame, DataFrame]:
    """(study, concept_id) of all diagnosis codesets, and of all drug codesets."""
    seeds = {}
    for i, study in enumerate(studies):
        seeds[2 * i] = study.codeset_seeds[study.diagnosis_codeset]
        seeds[2 * i + 1] = study.codeset_seeds[study.drug_codeset]
    codesets = resolve_concept_sets(tables.concept, tables.concept_ancestor, tables.concept_relationship, seeds)
    names = F.array(*[F.lit(study.name) for study in studies])
    named = codesets.select("codeset_id", F.get(names, F.expr("codeset_id div 2").cast("int")).alias("study"),
                            "concept_id")
    return tuple(bounded_broadcast(named.where(f"codeset_id % 2 = {kind}").drop("codeset_id"))
                 for kind in (0, 1))


def study_cohorts(tables: Tables, diagnoses: DataFrame) -> DataFrame:
    """(study, person_id, start_date, end_date): each study's people from their first observed diagnosis."""
    events = event_ops.normalize_events(tables.condition_occurrence).join(diagnoses, "concept_id")
    observed = event_ops.attach_observation_period(events, tables.observation_period)
    first = first_per_group(observed, ["study", "person_id"], event_ops.EVENT_ORDER, ["start_date", "op_end_date"])
    return first.select("study", "person_id", "start_date", F.col("op_end_date").alias("end_date"))


def study_exposures(tables: Tables, drugs: DataFrame) -> DataFrame:
    """Distinct (study, person_id) with a prescription of one of the study's drugs, at any date."""
    exposures = tables.drug_exposure.select("person_id", F.col("drug_concept_id").alias("concept_id"))
    return exposures.join(drugs, "concept_id").select("study", "person_id").distinct()


def study_mentions(tables: Tables, studies: Sequence[StudyDefinition]) -> DataFrame:
    """Distinct (study, person_id) with a linked note naming one of the study's drugs, at any date.

    Each text is searched once for the keywords of all studies. Notes are reduced
    to record numbers before people are attached.
    """
    found = F.array_compact(F.array(*[
        F.when(contains_any(F.col("note_text"), study.keywords), study.name) for study in studies]))
    notes = materialize(tables.note_text.select("deid_note_key", F.explode(found).alias("study")).distinct())
    records = (tables.note_metadata.select("deid_note_key", F.col("patientepicid").alias("person_source_value"))
               .join(bounded_broadcast(notes), "deid_note_key").select("study", "person_source_value").distinct())
    return (tables.person.select("person_id", "person_source_value").join(records, "person_source_value")
            .select("study", "person_id").distinct())


def run_studies(tables: Tables, studies: Sequence[StudyDefinition]) -> tuple[DataFrame, DataFrame]:
    """The cohorts of all studies, stored, and their report by age band.

    The report has one row per study and age band that holds a cohort person:
    study, age_range, cohort_persons, exposed_persons, mentioned_persons. Ages
    are those reached in the study's year; people missing from the person table
    are in no band.
    """
    _check(studies)
    diagnoses, drugs = study_codesets(tables, studies)
    cohorts = materialize(study_cohorts(tables, diagnoses))
    pair = ["study", "person_id"]
    flagged = (cohorts.select(*pair)
               .join(study_exposures(tables, drugs).withColumn("exposed", F.lit(1)), pair, "left")
               .join(study_mentions(tables, studies).withColumn("mentioned", F.lit(1)), pair, "left")
               .join(tables.person.select("person_id", "year_of_birth"), "person_id"))
    age = _by_study(studies, lambda study: study.as_of_year) - F.col("year_of_birth")
    report = flagged.groupBy("study", age_band(age).alias("age_range")).agg(
        F.count(F.lit(1)).alias("cohort_persons"), F.count("exposed").alias("exposed_persons"),
        F.count("mentioned").alias("mentioned_persons"))
    return cohorts, report
