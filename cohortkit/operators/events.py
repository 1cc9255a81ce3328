"""Coded events and observation.

An event is a dated occurrence for one person: (event_id, person_id,
concept_id, start_date, end_date, visit_occurrence_id). An event counts
only while its person is observed: the observation period must contain the
event's start, both ends included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import first_per_group, number_within
from cohortkit.operators.vocabulary import codeset_members

EVENT_COLUMNS = ("event_id", "person_id", "concept_id", "start_date", "end_date",
                 "visit_occurrence_id")
OBSERVED_COLUMNS = EVENT_COLUMNS + ("op_start_date", "op_end_date")
# Order that picks a person's first observed event; the period dates break
# ties when overlapping periods pair one event with several periods.
EVENT_ORDER = ("start_date", "event_id", "op_start_date", "op_end_date")


def normalize_events(occurrences: DataFrame, id_col: str = "condition_occurrence_id",
                     concept_col: str = "condition_concept_id",
                     start_col: str = "condition_start_date",
                     end_col: str = "condition_end_date", default_days: int = 1) -> DataFrame:
    """Reshape occurrence rows into events; a missing end is start + ``default_days``."""
    return occurrences.select(
        F.col(id_col).alias("event_id"),
        F.col("person_id"),
        F.col(concept_col).alias("concept_id"),
        F.col(start_col).alias("start_date"),
        F.coalesce(F.col(end_col), F.date_add(F.col(start_col), default_days)).alias("end_date"),
        F.col("visit_occurrence_id"),
    )


def events_in_codeset(events: DataFrame, codesets: DataFrame, codeset_id: int) -> DataFrame:
    """Events whose concept is in one codeset, each event once."""
    members = codeset_members(codesets, codeset_id)
    return events.join(members, "concept_id", "left_semi").select(*events.columns)


def observation_periods(periods: DataFrame) -> DataFrame:
    """(person_id, op_start_date, op_end_date); a period starting after it ends holds nothing."""
    return (periods
            .where(F.col("observation_period_start_date") <= F.col("observation_period_end_date"))
            .select("person_id",
                    F.col("observation_period_start_date").alias("op_start_date"),
                    F.col("observation_period_end_date").alias("op_end_date")))


def attach_observation_period(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Pair each event with every period of its person containing its start.

    An equi-join on person_id with the range as a join filter; events in no
    period drop out.
    """
    ops = observation_periods(periods)
    joined = events.join(ops, "person_id")
    return (joined
            .where((F.col("op_start_date") <= F.col("start_date"))
                   & (F.col("start_date") <= F.col("op_end_date")))
            .select(*events.columns, "op_start_date", "op_end_date"))


def require_observation(observed: DataFrame, prior_days: int = 0, post_days: int = 0) -> DataFrame:
    """Keep rows observed ``prior_days`` before and ``post_days`` after the event start."""
    if prior_days == 0 and post_days == 0:
        return observed
    return observed.where(
        (F.date_add(F.col("op_start_date"), prior_days) <= F.col("start_date"))
        & (F.date_add(F.col("start_date"), post_days) <= F.col("op_end_date")))


def first_event(observed: DataFrame) -> DataFrame:
    """Each person's first observed event by start, event id and period.

    Columns: person_id, source_event_id, start_date, end_date, op_start_date,
    op_end_date, visit_occurrence_id.
    """
    first = first_per_group(observed, ["person_id"], EVENT_ORDER,
                            ["start_date", "event_id", "op_start_date", "op_end_date",
                             "end_date", "visit_occurrence_id"])
    return first.select("person_id", F.col("event_id").alias("source_event_id"), "start_date",
                        "end_date", "op_start_date", "op_end_date", "visit_occurrence_id")


def first_event_bounds(observed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each person's first observed event with only its ordering columns (and ``carry``).

    The lean form of ``first_event`` for pipelines that need only the start
    and the period: the aggregate then carries (and the scan reads) nothing
    more.
    """
    return first_per_group(observed, ["person_id"], EVENT_ORDER,
                           ["start_date", "event_id", "op_start_date", "op_end_date", *carry])


def number_events(observed: DataFrame) -> DataFrame:
    """Every observed row with its ordinal per person by start, event id and period."""
    return number_within(observed, "person_id", list(EVENT_ORDER), "ordinal")


def primary_events(observed: DataFrame) -> DataFrame:
    """Qualified events: each person's first observed event, numbered as event 1."""
    first = first_event(observed)
    return first.select(F.lit(1).cast("long").alias("event_id"), "person_id", "start_date",
                        "end_date", "op_start_date", "op_end_date", "visit_occurrence_id")
