"""Named jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<table>.parquet``.
Each job returns a DataFrame; jobs that must write (saved cohorts, CSV
extracts, quarantines, versioned tables, stream sinks) do so under the
shared folder named by ``spark.checkpoint.dir`` and return what they wrote,
read back.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import cohort as cohort_ops
from cohortkit.operators import events as event_ops
from cohortkit.operators import intervals as interval_ops
from cohortkit.operators import notes as note_ops
from cohortkit.operators import report as report_ops
from cohortkit.operators import vocabulary as vocab
from cohortkit.operators.joins import materialize
from cohortkit.plans import cohort as cohort_plan
from cohortkit.plans import drugs as drug_plan
from cohortkit.plans import notes as notes_plan
from cohortkit.plans import outcomes as outcome_plan
from cohortkit.plans import quality as quality_plan
from cohortkit.plans import report as report_plan
from cohortkit.plans import studies as study_plan
from cohortkit.session import run_folder, table_folder
from cohortkit.sources import sinks
from cohortkit.sources.catalog import publish_table, register_inputs
from cohortkit.sources.schemas import CODESET_SCHEMA, NOTE_EXTRACT_SCHEMA
from cohortkit.sources.tables import Tables, scan_table as read_declared
from cohortkit.sources.validate import validate_inputs as validate_folder
from cohortkit.sources.versions import upsert_current_versions
from cohortkit.spec import PRESSURE, STUDY, CohortSpec, StudyDefinition
from cohortkit.streaming.mentions import run_mention_stream

# Era merging with a 30-day gap, used by the era jobs.
ERA_GAP_DAYS = 30
# Observation window and required rules of the stricter cohort variant.
WINDOWED_SPEC = CohortSpec(prior_days=180, post_days=30, required_rules=(0, 1))
# Seeds of the seed lookup job: the study seeds, one repeated and one absent id.
SEED_LOOKUP_IDS = (4100424, 1190001, 1190002, 4100424, 999999999)
PREVIEW_ROWS = 200
# Observation windows (days before, days after the event start) compared by
# the window sensitivity report.
SENSITIVITY_WINDOWS = ((0, 0), (30, 0), (90, 0), (180, 0), (365, 0),
                       (0, 30), (30, 30), (90, 30), (180, 30), (365, 30))


# ---------------------------------------------------------------- shared steps

def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _codesets(tables: Tables) -> DataFrame:
    return cohort_plan.resolve_codesets(tables, STUDY)


def _observed(tables: Tables, spec: CohortSpec = CohortSpec()) -> DataFrame:
    return cohort_plan.observed_events(tables, _codesets(tables), spec)


def _qualified(tables: Tables) -> DataFrame:
    return event_ops.primary_events(_observed(tables))


def _stored_qualified(tables: Tables) -> DataFrame:
    """The qualified events, stored once for jobs that also derive rule hits from them."""
    return materialize(_qualified(tables))


def _cohort(tables: Tables) -> DataFrame:
    return cohort_plan.build_cohort(tables, _codesets(tables), CohortSpec(), STUDY)


def _shared_cohort(tables: Tables, codesets: DataFrame | None = None) -> DataFrame:
    """The cohort, stored once for jobs that read it in several branches.

    Materializing cuts the lineage and keeps every branch (groups, samples,
    note searches) from recomputing the event and observation joins.
    """
    codesets = _codesets(tables) if codesets is None else codesets
    return materialize(cohort_plan.build_cohort(tables, codesets, CohortSpec(), STUDY))


def _hits(tables: Tables, events: DataFrame, only: tuple[int, ...] | None = None) -> DataFrame:
    return cohort_plan.rule_hits(tables, _codesets(tables), events, STUDY, only)


def _source_table(spark: SparkSession, name: str, data_dir: str) -> str:
    """The stable location of a table that grows with the deliveries of one data folder."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return table_folder(spark, f"{name}-{source}")


def _members(tables: Tables) -> DataFrame:
    cohort = _shared_cohort(tables)
    return report_plan.memberships(cohort, notes_plan.sampled_mention_cohort(cohort, tables))


def _intervals(tables: Tables) -> DataFrame:
    return cohort_plan.diagnosis_intervals(tables, _codesets(tables), STUDY.diagnosis_codeset)


def _balances(tables: Tables) -> DataFrame:
    bounds = interval_ops.interval_boundaries(_intervals(tables), ERA_GAP_DAYS)
    return interval_ops.interval_balance(bounds)


def _next_boundaries(tables: Tables) -> DataFrame:
    # Read by two branches (boundaries and starts): stored once.
    intervals = materialize(_intervals(tables))
    bounds = interval_ops.interval_boundaries(intervals, ERA_GAP_DAYS)
    balances = interval_ops.interval_balance(bounds, spread=False)
    return interval_ops.next_boundary(intervals, interval_ops.era_boundaries(balances))


# ---------------------------------------------------------------- inputs

def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """condition_occurrence with its declared columns and types."""
    return read_declared(spark, data_dir, "condition_occurrence", with_extras=False)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the nine inputs, writing typed tables and quarantines; report counts."""
    return validate_folder(spark, data_dir, run_folder(spark, "validated"))


def current_note_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every note delivery into the folder's current-version table and return it."""
    deliveries = _tables(spark, data_dir).note_metadata
    return upsert_current_versions(spark, _source_table(spark, "note_versions", data_dir), deliveries)


# ---------------------------------------------------------------- vocabulary

def seed_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study seeds (one repeated, one absent) that exist in the vocabulary, valid or not."""
    tables = _tables(spark, data_dir)
    return vocab.seed_concepts(tables.concept, {0: SEED_LOOKUP_IDS}).select("concept_id")


def valid_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable mapping edges: exact 'Maps to' relationships that are not invalidated."""
    edges = _tables(spark, data_dir).concept_relationship
    return vocab.valid_vocabulary(edges, vocab.MAPS_TO).select(
        "concept_id_1", "concept_id_2", "relationship_id", "valid_start_date",
        "valid_end_date", "invalid_reason")


def _diagnosis_seeds() -> dict[int, tuple[int, ...]]:
    return {STUDY.diagnosis_codeset: STUDY.codeset_seeds[STUDY.diagnosis_codeset]}


def expand_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid descendants of the diagnosis seed at any depth, the seed itself included if valid."""
    tables = _tables(spark, data_dir)
    found = vocab.expand_descendants(tables.concept, tables.concept_ancestor,
                                     _diagnosis_seeds())
    return found.select("concept_id").distinct()


def _diagnosis_parts(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    seeds = _diagnosis_seeds()
    present = vocab.seed_concepts(tables.concept, seeds)
    descendants = vocab.expand_descendants(tables.concept, tables.concept_ancestor, seeds)
    mapped = vocab.expand_mapped(tables.concept_relationship,
                                 vocab.union_concepts(present, descendants))
    return present, descendants, mapped


def expand_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source codes mapping by one valid 'Maps to' edge onto the diagnosis seed or its descendants."""
    _, _, mapped = _diagnosis_parts(_tables(spark, data_dir))
    return mapped.select("concept_id").distinct()


def union_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagnosis concept set: seeds, valid descendants and mapped source codes, once each."""
    parts = _diagnosis_parts(_tables(spark, data_dir))
    return vocab.union_concepts(*parts).select("concept_id")


def stack_codesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each codeset resolved on its own, tagged with its number and stacked."""
    tables = _tables(spark, data_dir)
    sets = {}
    for codeset_id, seed_ids in STUDY.codeset_seeds.items():
        seeds = {codeset_id: seed_ids}
        present = vocab.seed_concepts(tables.concept, seeds)
        descendants = vocab.expand_descendants(tables.concept, tables.concept_ancestor, seeds)
        mapped = vocab.expand_mapped(tables.concept_relationship,
                                     vocab.union_concepts(present, descendants))
        sets[codeset_id] = vocab.union_concepts(present, descendants, mapped)
    return vocab.stack_codesets(sets)


def resolve_concept_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both study codesets (diagnosis 0, drugs 1) resolved together."""
    return _codesets(_tables(spark, data_dir))


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed codeset table, append the resolved codesets, read it back."""
    location = f"{run_folder(spark, 'codesets')}/codesets"
    sinks.append_rows(_codesets(_tables(spark, data_dir)), location, CODESET_SCHEMA)
    return sinks.read_typed(spark, location, CODESET_SCHEMA)


def codeset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts per codeset and the coded rows and people they match."""
    tables = _tables(spark, data_dir)
    return cohort_plan.codeset_sizes(tables, _codesets(tables), STUDY)


# ---------------------------------------------------------------- events

def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis rows in event form; a missing end is the day after the start."""
    return event_ops.normalize_events(_tables(spark, data_dir).condition_occurrence)


def events_in_codeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis events whose concept is in the diagnosis codeset."""
    tables = _tables(spark, data_dir)
    return cohort_plan.diagnosis_events(tables, _codesets(tables), STUDY.diagnosis_codeset)


def attach_observation_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosis event paired with every observation period containing its start."""
    return _observed(_tables(spark, data_dir))


def require_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed events with 180 days of observation before and 30 after their start."""
    return event_ops.require_observation(_observed(_tables(spark, data_dir)),
                                         WINDOWED_SPEC.prior_days, WINDOWED_SPEC.post_days)


def first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first observed diagnosis event, with its source event id."""
    return event_ops.first_event(_observed(_tables(spark, data_dir)))


def number_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed diagnosis event with its position in the person's history."""
    numbered = event_ops.number_events(_observed(_tables(spark, data_dir)))
    return numbered.select("event_id", "person_id", "start_date", "end_date", "op_start_date",
                           "op_end_date", "ordinal")


def primary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The qualified events: each person's first observed diagnosis, numbered 1."""
    return _qualified(_tables(spark, data_dir))


def observation_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size under each observation window, and its share of all observed people."""
    tables = _tables(spark, data_dir)
    return cohort_plan.window_sensitivity(tables, _codesets(tables), SENSITIVITY_WINDOWS)


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and people left after each stage of cohort building."""
    tables = _tables(spark, data_dir)
    return cohort_plan.cohort_attrition(tables, _codesets(tables), CohortSpec(), STUDY)


# ---------------------------------------------------------------- eras

def observation_period_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's overlapping or touching observation periods merged into spans."""
    return cohort_plan.observation_period_eras(_tables(spark, data_dir), gap_days=0)


def drug_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-drug exposures merged into eras with a 30-day gap, with exposure counts."""
    tables = _tables(spark, data_dir)
    return cohort_plan.drug_eras(tables, _codesets(tables), ERA_GAP_DAYS, STUDY)


def interval_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and padded end boundaries of the diagnosis intervals (30-day gap)."""
    return interval_ops.interval_boundaries(_intervals(_tables(spark, data_dir)), ERA_GAP_DAYS)


def interval_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance of open diagnosis intervals per person; zero ends an era."""
    return _balances(_tables(spark, data_dir))


def next_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each diagnosis start, the first era boundary on or after it."""
    return _next_boundaries(_tables(spark, data_dir))


def era_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis eras from their boundaries: earliest start per padded end."""
    return interval_ops.era_bounds(_next_boundaries(_tables(spark, data_dir)), ERA_GAP_DAYS)


def collapse_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis intervals merged into eras with a 30-day gap."""
    return interval_ops.collapse_eras(_intervals(_tables(spark, data_dir)), ERA_GAP_DAYS)


def all_events_era_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eras from every observed diagnosis, each to its period's end, 30-day gap."""
    tables = _tables(spark, data_dir)
    return cohort_plan.all_events_eras(tables, _codesets(tables), ERA_GAP_DAYS)


# ---------------------------------------------------------------- inclusion rules and exits

def attach_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inclusion rules each qualified event meets (prescription, linked note)."""
    tables = _tables(spark, data_dir)
    events = _stored_qualified(tables)
    return cohort_ops.attach_rule_hits(events, _hits(tables, events))


def inclusion_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inclusion rules each qualified event meets, as a bit mask."""
    tables = _tables(spark, data_dir)
    events = _stored_qualified(tables)
    masked = cohort_ops.inclusion_mask(events, _hits(tables, events))
    return masked.select("person_id", "event_id", "inclusion_rule_mask")


def first_included_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prescribed person's first observed diagnosis event."""
    tables = _tables(spark, data_dir)
    observed = materialize(_observed(tables))
    events = event_ops.primary_events(observed)
    masked = cohort_ops.inclusion_mask(events, _hits(tables, events, (0,)))
    return cohort_ops.first_included_event(observed, masked, rule_id=0)


def apply_inclusion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified events of people with both a study-drug prescription and a linked note."""
    tables = _tables(spark, data_dir)
    events = _stored_qualified(tables)
    return cohort_ops.apply_inclusion_rules(events, _hits(tables, events),
                                            WINDOWED_SPEC.required_rules)


def exit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate exit dates of each qualified event, on or after its start."""
    return cohort_ops.exit_candidates(_qualified(_tables(spark, data_dir)))


def earliest_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each qualified event's earliest candidate exit date."""
    candidates = cohort_ops.exit_candidates(_qualified(_tables(spark, data_dir)))
    return cohort_ops.earliest_exit(candidates)


def cohort_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows ending with the observation period of the qualified event."""
    return cohort_ops.cohort_exit(_qualified(_tables(spark, data_dir)))


# ---------------------------------------------------------------- cohorts

def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve both codesets, build the cohort and save it, replacing any earlier run."""
    tables = _tables(spark, data_dir)
    codesets = _codesets(tables)
    cohort = cohort_plan.build_cohort(tables, codesets, CohortSpec(), STUDY)
    return sinks.save_table(cohort, table_folder(spark, "cohort"))


def save_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cohort twice to one table; the second save replaces the first."""
    location = table_folder(spark, "saved_cohort")
    cohort = _shared_cohort(_tables(spark, data_dir))
    sinks.save_table(cohort, location)
    sinks.save_table(cohort, location)
    return sinks.read_table(spark, location)


def cohort_with_rules_and_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort with a 180/30-day observation window and both inclusion rules."""
    tables = _tables(spark, data_dir)
    return cohort_plan.build_cohort(tables, _codesets(tables), WINDOWED_SPEC, STUDY)


def exposed_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort people who also have a coded study-drug prescription, at any date."""
    tables = _tables(spark, data_dir)
    codesets = _codesets(tables)
    cohort = cohort_plan.build_cohort(tables, codesets, CohortSpec(), STUDY)
    return cohort_plan.exposed_cohort(cohort, tables, codesets, STUDY)


def sample_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of 200 cohort people (seeded MD5 rank)."""
    return notes_plan.sample_patients(_cohort(_tables(spark, data_dir)))


# ---------------------------------------------------------------- notes

def link_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All notes and note text of cohort people, linked through the record number."""
    tables = _tables(spark, data_dir)
    return note_ops.link_notes(_cohort(tables), tables.person, tables.note_metadata,
                               tables.note_text)


def notes_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note metadata of cohort people dated within their cohort period."""
    tables = _tables(spark, data_dir)
    dated = note_ops.notes_in_period(_cohort(tables), tables.person, tables.note_metadata)
    return dated.select("person_id", "cohort_start_date", "cohort_end_date", "deid_note_key",
                        "deid_service_date", "note_type")


def cohort_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort people's notes written within their cohort period, with text."""
    tables = _tables(spark, data_dir)
    return notes_plan.cohort_notes(_cohort(tables), tables)


def cohort_notes_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort note extract over current note versions; re-deliveries and text copies count once."""
    tables = _tables(spark, data_dir)
    return notes_plan.current_cohort_notes(_cohort(tables), tables)


def preview_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed first 200 rows of the cohort note extract."""
    tables = _tables(spark, data_dir)
    return notes_plan.preview_notes(notes_plan.cohort_notes(_cohort(tables), tables),
                                    PREVIEW_ROWS)


def sample_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row of 200 notes chosen by the seeded MD5 of their key."""
    tables = _tables(spark, data_dir)
    return notes_plan.sample_notes(notes_plan.cohort_notes(_cohort(tables), tables))


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort note extract as CSV and read it back with its schema.

    The files are packed: a note of a shared record number stands there once for
    each of its people, one after the other, which takes next to no room.
    """
    tables = _tables(spark, data_dir)
    path = f"{run_folder(spark, 'exports')}/cohort_notes"
    sinks.export_csv(notes_plan.cohort_notes(_cohort(tables), tables), path, "gzip")
    return sinks.read_csv(spark, path, NOTE_EXTRACT_SCHEMA)


def match_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note text rows naming a study drug, ignoring letter case."""
    text = _tables(spark, data_dir).note_text
    return note_ops.match_keywords(text, STUDY.keywords).select("deid_note_key", "note_text")


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each study-drug name per note."""
    return note_ops.keyword_hits(_tables(spark, data_dir).note_text, STUDY.keywords)


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort people with at least one linked note that has a text row."""
    tables = _tables(spark, data_dir)
    return note_ops.people_with_notes(_cohort(tables), tables.person, tables.note_metadata,
                                      tables.note_text)


def mention_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled cohort people with a linked note naming a study drug."""
    tables = _tables(spark, data_dir)
    return notes_plan.sampled_mention_cohort(_cohort(tables), tables)


def mention_cohort_unsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort people with a linked note naming a study drug, whole cohort."""
    tables = _tables(spark, data_dir)
    return notes_plan.mention_cohort(_cohort(tables), tables)


def mention_cohort_case_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the unsampled mention cohort, matching names only in lower case."""
    tables = _tables(spark, data_dir)
    return notes_plan.mention_cohort(_cohort(tables), tables, case_sensitive=True)


def cohort_note_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-period notes naming a study drug, with their first service date."""
    tables = _tables(spark, data_dir)
    return notes_plan.cohort_note_mentions(_cohort(tables), tables)


def streaming_note_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream note text through the mention search into a deduplicated table.

    Progress and mentions are kept per data folder: a later run, also after a
    stop, reads only files that have arrived since.
    """
    tables = _tables(spark, data_dir)
    folder = _source_table(spark, "note_mentions_by_record", data_dir)
    cohort = sinks.save_table(_cohort(tables), f"{folder}/cohort")
    return run_mention_stream(spark, data_dir, cohort, tables, folder, STUDY)


# ---------------------------------------------------------------- reports

def label_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full and sampled mention cohorts stacked as labelled memberships."""
    return _members(_tables(spark, data_dir))


def cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows per labelled group: the age table's denominators."""
    return report_ops.cohort_totals(_members(_tables(spark, data_dir)))


def attach_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled members with their birth year."""
    tables = _tables(spark, data_dir)
    return report_ops.attach_demographics(_members(tables), tables.person)


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's age in 2025 and ten-year age band."""
    return report_ops.age_bands(_tables(spark, data_dir).person, STUDY.as_of_year)


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per age band, one count column per group."""
    tables = _tables(spark, data_dir)
    return report_plan.band_counts(_members(tables), tables.person, STUDY)


def attach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band counts with both groups' totals."""
    tables = _tables(spark, data_dir)
    return report_plan.band_counts_with_totals(_members(tables), tables.person, STUDY)


def percent_of_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band counts as exact two-decimal percentages of each group's total."""
    tables = _tables(spark, data_dir)
    cohort = _shared_cohort(tables)
    return report_plan.age_table(cohort, notes_plan.sampled_mention_cohort(cohort, tables),
                                 tables.person, STUDY)


def age_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cohort, draw the sample, tabulate ages and export the table as CSV."""
    tables = _tables(spark, data_dir)
    cohort = sinks.save_table(_cohort(tables), table_folder(spark, "cohort"))
    mention = notes_plan.sampled_mention_cohort(cohort, tables)
    table = report_plan.age_table(cohort, mention, tables.person, STUDY)
    path = f"{run_folder(spark, 'reports')}/age_table"
    sinks.export_csv(report_ops.sort_bands(table).coalesce(1), path)
    # The exported report, read back with its types, is the result.
    return sinks.read_csv(spark, path, table.schema)


def age_table_fanout_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age table with every percentage multiplied by the number of non-empty groups."""
    tables = _tables(spark, data_dir)
    cohort = _shared_cohort(tables)
    return report_plan.age_table(cohort, notes_plan.sampled_mention_cohort(cohort, tables),
                                 tables.person, STUDY, fanout_compat=True)


def age_table_unsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age table against the mention cohort of the whole cohort."""
    tables = _tables(spark, data_dir)
    cohort = _shared_cohort(tables)
    return report_plan.age_table(cohort, notes_plan.mention_cohort(cohort, tables),
                                 tables.person, STUDY)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age table with each band's display position, youngest first."""
    return report_ops.order_report(percent_of_cohort(spark, data_dir))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, base and age mix of the full, exposed, sampled and mention groups."""
    tables = _tables(spark, data_dir)
    codesets = _codesets(tables)
    cohort = _shared_cohort(tables, codesets)
    sample = notes_plan.sample_patients(cohort)
    groups = {
        "full": (cohort, "full"),
        "exposed": (cohort_plan.exposed_cohort(cohort, tables, codesets, STUDY), "full"),
        "sample": (sample, "full"),
        "mention": (notes_plan.mention_cohort(sample, tables, max_people=STUDY.sample_size),
                    "sample"),
    }
    return report_plan.compare_sources(groups, tables.person, STUDY)


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort people cross-tabulated by coded prescription and note mention."""
    tables = _tables(spark, data_dir)
    codesets = _codesets(tables)
    cohort = _shared_cohort(tables, codesets)
    exposed = cohort_plan.exposed_cohort(cohort, tables, codesets, STUDY)
    return report_plan.source_agreement(cohort, exposed, notes_plan.mention_cohort(cohort, tables))


# ---------------------------------------------------------------- further reports

def gender_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender percentages of the full cohort and the sampled mention cohort."""
    tables = _tables(spark, data_dir)
    cohort = _shared_cohort(tables)
    return report_plan.gender_table(cohort, notes_plan.sampled_mention_cohort(cohort, tables),
                                    tables.person, tables.concept, STUDY)


def cohort_entries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort entries per year, with the exposed and text-mentioned among them."""
    tables = _tables(spark, data_dir)
    codesets = _codesets(tables)
    cohort = _shared_cohort(tables, codesets)
    exposed = cohort_plan.exposed_cohort(cohort, tables, codesets, STUDY)
    return report_plan.entries_by_year(cohort, exposed, notes_plan.mention_cohort(cohort, tables))


def first_mention_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from cohort start to the first dated note naming a study drug."""
    tables = _tables(spark, data_dir)
    return notes_plan.first_mention_delay(_shared_cohort(tables), tables)


def note_type_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked, mentioning notes and mentioned people per normalized note type."""
    tables = _tables(spark, data_dir)
    return notes_plan.note_type_mentions(_shared_cohort(tables), tables)


def exposure_mention_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """For cohort people both prescribed and mentioned: which came first, and by how many days."""
    tables = _tables(spark, data_dir)
    codesets = _codesets(tables)
    cohort = _shared_cohort(tables, codesets)
    exposed = cohort_plan.first_exposure_dates(tables, codesets, STUDY)
    mentioned = note_ops.first_mention_dates(cohort, tables.person, tables.note_metadata,
                                             tables.note_text, STUDY.keywords)
    both = (cohort.select("person_id").distinct()
            .join(exposed, "person_id").join(mentioned, "person_id"))
    return both.select(
        "person_id", "first_exposure_date", "first_mention_date",
        F.datediff("first_mention_date", "first_exposure_date").alias("days_exposure_to_mention"))


# ---------------------------------------------------------------- studies and outcomes

def run_studies(spark: SparkSession, data_dir: str,
                studies: Sequence[StudyDefinition] = (STUDY, PRESSURE)) -> DataFrame:
    """Cohort, prescribed and note-mentioned people of several studies, by age band.

    The folder's tables are read by name from a catalog database of its own
    (``cohortkit_`` and a checksum of the folder's path). Each study's cohort is
    published there as ``cohort_<study>``, in place of an earlier run's.
    """
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    database = f"cohortkit_{source}"
    cohorts, report = study_plan.run_studies(register_inputs(spark, data_dir, database), studies)
    for study in studies:
        publish_table(cohorts.where(F.col("study") == study.name).drop("study"),
                      f"{database}.cohort_{study.name}", table_folder(spark, f"cohort_{study.name}-{source}"))
    return report


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A comparison person without the diagnosis for each cohort person; logs how many stay without one."""
    tables = _tables(spark, data_dir)
    codesets = _codesets(tables)
    cohort = _shared_cohort(tables, codesets)
    matched = outcome_plan.matched_controls(cohort, tables, codesets, STUDY)
    report = sinks.save_table(outcome_plan.matching_report(cohort, matched),
                              _source_table(spark, "matching_report", data_dir)).first()
    logging.getLogger(__name__).info("%d of %d cases have no control", report.unmatched_cases, report.cases)
    return matched


def time_to_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of diagnosed people still without a study drug, by days since the diagnosis."""
    tables = _tables(spark, data_dir)
    codesets = _codesets(tables)
    cohort = cohort_plan.build_cohort(tables, codesets, CohortSpec(), STUDY)
    return outcome_plan.time_to_treatment(cohort, tables, codesets, STUDY)


def incidence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """New diagnoses per 1,000 observed person-years, by calendar year, age band and gender."""
    tables = _tables(spark, data_dir)
    return outcome_plan.incidence_rates(tables, _codesets(tables), STUDY)


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort person's chance of a study-drug prescription, with balancing weights."""
    tables = _tables(spark, data_dir)
    codesets = _codesets(tables)
    return outcome_plan.propensity_scores(_shared_cohort(tables, codesets), tables, codesets,
                                          f"{run_folder(spark, 'models')}/propensity", STUDY)


def comorbidity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier diagnoses, at every level of the hierarchy, of prescribed and other cohort people."""
    tables = _tables(spark, data_dir)
    codesets = _codesets(tables)
    exposed = cohort_plan.exposed_people(tables, codesets, STUDY.drug_codeset)
    cohort = cohort_plan.build_cohort(tables, codesets, CohortSpec(), STUDY)
    return outcome_plan.comorbidity_profile(cohort, exposed, tables)


# ---------------------------------------------------------------- drugs and record quality

def note_drug_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with each drug ingredient in notes, prescriptions and both; saves the mentions found."""
    tables = _tables(spark, data_dir)
    mentions = sinks.save_table(drug_plan.note_ingredients(tables),
                                _source_table(spark, "note_ingredients", data_dir))
    return drug_plan.ingredient_sources(mentions, tables)


def mention_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affirmed, speculative and negated study-drug mentions against coded prescriptions."""
    tables = _tables(spark, data_dir)
    codesets = _codesets(tables)
    cohort = _shared_cohort(tables, codesets)
    return drug_plan.mention_reliability(cohort, cohort_plan.exposed_cohort(cohort, tables, codesets, STUDY),
                                         tables, STUDY)


def treatment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which drug ingredient follows which after the diagnosis, for how many people and after how long."""
    tables = _tables(spark, data_dir)
    return drug_plan.treatment_transitions(_cohort(tables), tables)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows checked and failed for each record check; saves the failing rows."""
    return quality_plan.quality_report(_tables(spark, data_dir), _source_table(spark, "failed_checks", data_dir))
