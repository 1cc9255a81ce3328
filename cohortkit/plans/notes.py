"""Note pipelines: cohort note extracts, samples and mention cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import notes as note_ops
from cohortkit.operators import sampling
from cohortkit.sources.tables import Tables
from cohortkit.sources.versions import latest_versions
from cohortkit.spec import STUDY, StudyDefinition

PREVIEW_ORDER = ("deid_note_key", "person_id", "deid_service_date", "note_type", "note_text")


def cohort_notes(cohort: DataFrame, tables: Tables) -> DataFrame:
    """Each cohort person's notes written within their cohort period, with text."""
    return note_ops.cohort_notes(cohort, tables.person, tables.note_metadata, tables.note_text)


def current_cohort_notes(cohort: DataFrame, tables: Tables) -> DataFrame:
    """The cohort note extract over current note versions, each note's text once.

    Metadata re-deliveries collapse to the latest delivery per note key (the
    same choice as the current-version table), and copies of a note's text
    row count once, so a note appears once per cohort row whose period
    contains its current service date. Both reductions are per-key
    aggregates with map-side partial aggregation.
    """
    current = latest_versions(tables.note_metadata)
    return note_ops.cohort_notes(cohort, tables.person, current, tables.note_text,
                                 text_once=True)


def sample_patients(cohort: DataFrame, study: StudyDefinition = STUDY) -> DataFrame:
    """Exactly min(n, rows) cohort rows, ranked by the seeded hash of person_id."""
    return sampling.sample_rows(cohort, "person_id", study.sample_size, study.sample_seed)


def preview_notes(extract: DataFrame, n: int = 200) -> DataFrame:
    """A fixed first ``n`` rows of a note extract."""
    return sampling.preview_rows(extract, PREVIEW_ORDER, n)


def sample_notes(extract: DataFrame, study: StudyDefinition = STUDY) -> DataFrame:
    """Every extract row of ``n`` notes chosen by the seeded hash of their key."""
    return sampling.sample_keys(extract, "deid_note_key", study.sample_size, study.sample_seed)


def mention_cohort(people: DataFrame, tables: Tables, study: StudyDefinition = STUDY,
                   case_sensitive: bool = False, max_people: int | None = None) -> DataFrame:
    """Distinct people among ``people`` with any linked note naming a study drug, any date.

    ``max_people`` is a guaranteed bound on the rows of ``people`` (see
    ``note_ops.mentioned_people``).
    """
    return note_ops.mentioned_people(people, tables.person, tables.note_metadata,
                                     tables.note_text, study.keywords, case_sensitive,
                                     max_people)


def sampled_mention_cohort(cohort: DataFrame, tables: Tables,
                           study: StudyDefinition = STUDY) -> DataFrame:
    """The mention cohort searched only among the sampled people (at most n rows)."""
    return mention_cohort(sample_patients(cohort, study), tables, study,
                          max_people=study.sample_size)


def cohort_note_mentions(cohort: DataFrame, tables: Tables,
                         study: StudyDefinition = STUDY) -> DataFrame:
    """In-period notes that name a study drug, per cohort person."""
    return note_ops.note_mentions_in_period(cohort, tables.person, tables.note_metadata,
                                            tables.note_text, study.keywords)


def first_mention_delay(cohort: DataFrame, tables: Tables,
                        study: StudyDefinition = STUDY) -> DataFrame:
    """Days from each person's cohort start to their first dated note naming a study drug.

    Columns: person_id, cohort_start_date, first_mention_date, days_from_start
    (negative when the first mention precedes the cohort start).
    """
    starts = cohort.groupBy("person_id").agg(F.min("start_date").alias("cohort_start_date"))
    firsts = note_ops.first_mention_dates(starts, tables.person, tables.note_metadata,
                                          tables.note_text, study.keywords)
    return (starts.join(firsts, "person_id")
            .select("person_id", "cohort_start_date", "first_mention_date",
                    F.datediff("first_mention_date", "cohort_start_date").alias("days_from_start")))


def note_type_mentions(cohort: DataFrame, tables: Tables,
                       study: StudyDefinition = STUDY) -> DataFrame:
    """Which kinds of cohort notes name a study drug, and for how many people."""
    return note_ops.note_type_mentions(cohort, tables.person, tables.note_metadata,
                                       tables.note_text, study.keywords)
