"""Cohort pipelines: concept sets, qualified events, the cohort and its variants.

The cohort is built as one lazy plan:

    vocabulary -> concept sets -> coded events -> observed events
        -> first per person -> inclusion rules -> exit date -> eras

Physical shape: codesets are resolved from the (small) vocabulary and
broadcast after a size check; events and observation periods meet in one
shuffle join on person_id; the first event per person is a partial
aggregate; eras are merged only when a person can have several rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import exact_percent
from cohortkit.operators import cohort as cohort_ops
from cohortkit.operators import events as event_ops
from cohortkit.operators import intervals as interval_ops
from cohortkit.operators import notes as note_ops
from cohortkit.operators import vocabulary as vocab
from cohortkit.operators.joins import materialize
from cohortkit.sources.tables import Tables
from cohortkit.spec import STUDY, CohortSpec, StudyDefinition


def resolve_codesets(tables: Tables, study: StudyDefinition = STUDY) -> DataFrame:
    """(codeset_id, concept_id) for every codeset of the study."""
    return vocab.resolve_concept_sets(tables.concept, tables.concept_ancestor,
                                      tables.concept_relationship, study.codeset_seeds)


def diagnosis_events(tables: Tables, codesets: DataFrame, codeset_id: int) -> DataFrame:
    """Normalized condition events whose concept is in the codeset."""
    events = event_ops.normalize_events(tables.condition_occurrence)
    return event_ops.events_in_codeset(events, codesets, codeset_id)


def observed_events(tables: Tables, codesets: DataFrame, spec: CohortSpec,
                    events: DataFrame | None = None) -> DataFrame:
    """Codeset events paired with each containing observation period, window applied.

    ``events`` are the diagnosis events when the caller already has them.
    """
    if events is None:
        events = diagnosis_events(tables, codesets, spec.diagnosis_codeset)
    observed = event_ops.attach_observation_period(events, tables.observation_period)
    return event_ops.require_observation(observed, spec.prior_days, spec.post_days)


def exposed_people(tables: Tables, codesets: DataFrame, drug_codeset: int) -> DataFrame:
    """Distinct person_id with a drug exposure whose concept is in the drug codeset."""
    members = vocab.codeset_members(codesets, drug_codeset)
    drugs = tables.drug_exposure.select("person_id", F.col("drug_concept_id").alias("concept_id"))
    return drugs.join(members, "concept_id", "left_semi").select("person_id").distinct()


def rule_people(tables: Tables, codesets: DataFrame, people: DataFrame,
                study: StudyDefinition = STUDY,
                only: Sequence[int] | None = None) -> dict[int, DataFrame]:
    """The study's person-level inclusion rules; those in ``only`` if given.

    0: a coded prescription of a study drug, at any date.
    1: a linked note (record number match and a text row), at any date.
    """
    rules = {
        0: lambda: exposed_people(tables, codesets, study.drug_codeset),
        1: lambda: note_ops.people_with_notes(people, tables.person, tables.note_metadata,
                                              tables.note_text),
    }
    # Preparing a rule can start Spark jobs, so only those asked for are.
    return {rule: rules[rule]() for rule in (rules if only is None else only)}


def rule_hits(tables: Tables, codesets: DataFrame, events: DataFrame,
              study: StudyDefinition = STUDY, only: Sequence[int] | None = None) -> DataFrame:
    """(person_id, event_id, inclusion_rule_id) hits for the given qualified events."""
    rules = rule_people(tables, codesets, events.select("person_id"), study, only)
    return cohort_ops.person_rule_hits(events, rules)


def build_cohort(tables: Tables, codesets: DataFrame, spec: CohortSpec = CohortSpec(),
                 study: StudyDefinition = STUDY, events: DataFrame | None = None) -> DataFrame:
    """The cohort: (person_id, start_date, end_date) eras.

    With ``first_event_only`` each person has one row, so nothing can merge
    and the era step is skipped; otherwise every observed event gives a row
    and rows merge into eras with ``era_gap_days``. ``events`` are the
    diagnosis events when the caller already has them.
    """
    observed = observed_events(tables, codesets, spec, events)
    if spec.first_event_only:
        # Only the start and the period are needed downstream (the end date
        # too when rules are applied), so the first-event aggregate carries
        # nothing else and the scan prunes the other columns.
        carry = ("end_date",) if spec.required_rules else ()
        events = (event_ops.first_event_bounds(observed, carry)
                  .withColumn("event_id", F.lit(1).cast("long")))
        if not spec.required_rules:
            events = events.withColumn("end_date", F.lit(None).cast("date"))
    else:
        events = observed.select(*cohort_ops.QUALIFIED_COLUMNS)
    if spec.required_rules and not spec.first_event_only:
        # The rules are about people, so all events of those who meet them stay.
        events = materialize(events)
        rules = rule_people(tables, codesets, events.select("person_id"), study, spec.required_rules)
        for people in rules.values():
            events = events.join(people, "person_id", "left_semi")
    elif spec.required_rules:
        # The events feed both the rule hits and the filter: stored once.
        events = materialize(events)
        hits = rule_hits(tables, codesets, events, study, spec.required_rules)
        events = cohort_ops.apply_inclusion_rules(events, hits, spec.required_rules)
    rows = cohort_ops.cohort_exit(events)
    if spec.first_event_only:
        return rows
    return interval_ops.collapse_eras(interval_ops.proper_intervals(rows), spec.era_gap_days)


def exposed_cohort(cohort: DataFrame, tables: Tables, codesets: DataFrame,
                   study: StudyDefinition = STUDY) -> DataFrame:
    """Cohort rows of people with a coded study-drug prescription at any date."""
    people = exposed_people(tables, codesets, study.drug_codeset)
    return cohort.join(people, "person_id", "left_semi")


def all_events_eras(tables: Tables, codesets: DataFrame, gap_days: int,
                    spec: CohortSpec = CohortSpec()) -> DataFrame:
    """Eras from every observed diagnosis, each lasting to its period's end."""
    observed = observed_events(tables, codesets, spec)
    intervals = observed.select("person_id", "start_date", F.col("op_end_date").alias("end_date"))
    return interval_ops.collapse_eras(intervals, gap_days)


def diagnosis_intervals(tables: Tables, codesets: DataFrame, codeset_id: int) -> DataFrame:
    """Codeset events as intervals, leaving out those that end before they start."""
    events = diagnosis_events(tables, codesets, codeset_id)
    return interval_ops.proper_intervals(events.select("person_id", "start_date", "end_date"))


def drug_eras(tables: Tables, codesets: DataFrame, gap_days: int,
              study: StudyDefinition = STUDY) -> DataFrame:
    """Study-drug exposure eras with the number of exposures in each."""
    members = vocab.codeset_members(codesets, study.drug_codeset)
    exposures = (tables.drug_exposure
                 .select("person_id", F.col("drug_concept_id").alias("concept_id"),
                         F.col("drug_exposure_start_date").alias("start_date"),
                         F.coalesce(F.col("drug_exposure_end_date"),
                                    F.date_add(F.col("drug_exposure_start_date"), 1))
                         .alias("end_date"))
                 .join(members, "concept_id", "left_semi"))
    eras = interval_ops.collapse_eras(interval_ops.proper_intervals(exposures), gap_days,
                                      count_as="exposures")
    return eras.select("person_id", "start_date", "end_date", "exposures")


def observation_period_eras(tables: Tables, gap_days: int = 0) -> DataFrame:
    """Each person's observation periods merged into continuous spans."""
    periods = tables.observation_period.select(
        "person_id", F.col("observation_period_start_date").alias("start_date"),
        F.col("observation_period_end_date").alias("end_date"))
    return interval_ops.collapse_eras(interval_ops.proper_intervals(periods), gap_days)


def _stage(step: int, name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.lit(step).cast("int").alias("step"), F.lit(name).alias("stage"),
                  F.count(F.lit(1)).alias("rows"),
                  F.count_distinct("person_id").alias("persons"))


def cohort_attrition(tables: Tables, codesets: DataFrame, spec: CohortSpec = CohortSpec(),
                     study: StudyDefinition = STUDY) -> DataFrame:
    """Rows and distinct people left after each stage of cohort building.

    The condition table is scanned twice: once for its own counts and once
    for the codeset events, which are stored and feed every later stage.
    The cohort, read by two stages, is stored too.
    """
    events = materialize(diagnosis_events(tables, codesets, spec.diagnosis_codeset))
    observed = observed_events(tables, codesets, spec, events)
    cohort = materialize(build_cohort(tables, codesets, spec, study, events))
    stages = [
        _stage(1, "all_conditions", tables.condition_occurrence.select("person_id")),
        _stage(2, "codeset_events", events),
        _stage(3, "observed_pairs", observed),
        _stage(4, "cohort", cohort),
        _stage(5, "exposed", exposed_cohort(cohort, tables, codesets, study)),
    ]
    return reduce(DataFrame.unionByName, stages)


def codeset_sizes(tables: Tables, codesets: DataFrame,
                  study: StudyDefinition = STUDY) -> DataFrame:
    """Per codeset: distinct concepts, matching event rows and distinct people.

    The diagnosis codeset counts condition rows, the drug codeset drug rows.
    """
    asked = codesets.sparkSession.range(1).select(F.explode(F.array(
        *[F.lit(i).cast("int") for i in sorted(study.codeset_seeds)])).alias("codeset_id"))
    concepts = (asked.join(codesets, "codeset_id", "left").groupBy("codeset_id")
                .agg(F.count_distinct("concept_id").alias("concepts")))
    sources = {
        study.diagnosis_codeset: tables.condition_occurrence.select(
            "person_id", F.col("condition_concept_id").alias("concept_id")),
        study.drug_codeset: tables.drug_exposure.select(
            "person_id", F.col("drug_concept_id").alias("concept_id")),
    }
    matched = [
        rows.join(vocab.codeset_members(codesets, cid), "concept_id", "left_semi")
        .agg(F.lit(cid).cast("int").alias("codeset_id"),
             F.count(F.lit(1)).alias("events"),
             F.count_distinct("person_id").alias("persons"))
        for cid, rows in sources.items()
    ]
    counts = reduce(DataFrame.unionByName, matched)
    return (concepts.join(counts, "codeset_id", "left")
            .select("codeset_id", "concepts",
                    F.coalesce(F.col("events"), F.lit(0)).alias("events"),
                    F.coalesce(F.col("persons"), F.lit(0)).alias("persons")))


def first_exposure_dates(tables: Tables, codesets: DataFrame,
                         study: StudyDefinition = STUDY) -> DataFrame:
    """(person_id, first_exposure_date): each person's earliest study-drug exposure."""
    members = vocab.codeset_members(codesets, study.drug_codeset)
    exposures = tables.drug_exposure.select(
        "person_id", F.col("drug_concept_id").alias("concept_id"), "drug_exposure_start_date")
    return (exposures.join(members, "concept_id", "left_semi")
            .groupBy("person_id")
            .agg(F.min("drug_exposure_start_date").alias("first_exposure_date")))


def window_sensitivity(tables: Tables, codesets: DataFrame,
                       windows: Sequence[tuple[int, int]],
                       spec: CohortSpec = CohortSpec()) -> DataFrame:
    """People who would enter the cohort under each observation window.

    For each (prior_days, post_days) window: the people with at least one
    diagnosis event observed that many days before and after its start
    (the cohort size under that window), and their share of the people with
    any observed diagnosis event. One pass: per person, one flag per window
    (a partial aggregate), then one sum per window.
    Columns: prior_days, post_days, persons, pct_of_observed.
    """
    observed = observed_events(tables, codesets, CohortSpec(
        diagnosis_codeset=spec.diagnosis_codeset))
    flags = [
        F.max((F.date_add(F.col("op_start_date"), prior) <= F.col("start_date"))
              & (F.date_add(F.col("start_date"), post) <= F.col("op_end_date")))
        .cast("int").alias(f"_w{i}")
        for i, (prior, post) in enumerate(windows)
    ]
    per_person = observed.groupBy("person_id").agg(*flags)
    totals = per_person.agg(F.count(F.lit(1)).alias("_observed"),
                            *[F.sum(f"_w{i}").alias(f"_w{i}") for i in range(len(windows))])
    rows = F.array(*[
        F.struct(F.lit(prior).cast("int").alias("prior_days"),
                 F.lit(post).cast("int").alias("post_days"),
                 F.coalesce(F.col(f"_w{i}"), F.lit(0)).cast("long").alias("persons"))
        for i, (prior, post) in enumerate(windows)
    ])
    return (totals.select("_observed", F.inline(rows))
            .select("prior_days", "post_days", "persons",
                    exact_percent(F.col("persons"), F.col("_observed")).alias("pct_of_observed")))
