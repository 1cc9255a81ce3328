"""Inclusion rules and cohort exit.

Rule hits are rows (person_id, event_id, inclusion_rule_id). An event's
mask is the OR of ``1 << rule_id`` over the distinct rules it meets (rule
ids 0 to 62); required rules keep events whose mask holds every required
bit. Exit dates come from candidate end dates on or after the event start;
by default a cohort row simply ends with its observation period.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import first_per_group

QUALIFIED_COLUMNS = ("event_id", "person_id", "start_date", "end_date", "op_start_date",
                     "op_end_date")


def person_rule_hits(events: DataFrame, rule_people: Mapping[int, DataFrame]) -> DataFrame:
    """Hits for every event of a person listed under a rule.

    ``rule_people`` maps a rule id to a DataFrame with a person_id column.
    """
    keys = events.select("person_id", "event_id")
    parts = [keys.join(people.select("person_id"), "person_id", "left_semi")
             .withColumn("inclusion_rule_id", F.lit(rule_id).cast("long"))
             for rule_id, people in rule_people.items()]
    return reduce(DataFrame.unionByName, parts)


def attach_rule_hits(events: DataFrame, hits: DataFrame) -> DataFrame:
    """One row per (event, rule met); an event meeting none keeps one NULL row."""
    distinct_hits = hits.select("person_id", "event_id", "inclusion_rule_id").distinct()
    return (events.select("person_id", "event_id")
            .join(distinct_hits, ["person_id", "event_id"], "left")
            .select("person_id", "event_id", "inclusion_rule_id"))


def rule_bit(rule_id) -> F.Column:
    """``1 << rule_id`` as a long (``pow`` would lose bits above 2^53)."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), rule_id.cast("int"))


def inclusion_mask(events: DataFrame, hits: DataFrame) -> DataFrame:
    """Each event with ``inclusion_rule_mask``: the OR of its rules' bits, 0 for none."""
    matched = attach_rule_hits(events, hits)
    masks = (matched.groupBy("person_id", "event_id")
             .agg(F.coalesce(F.bit_or(rule_bit(F.col("inclusion_rule_id"))),
                             F.lit(0).cast("long")).alias("inclusion_rule_mask")))
    return events.join(masks, ["person_id", "event_id"], "left").select(
        *events.columns,
        F.coalesce(F.col("inclusion_rule_mask"), F.lit(0).cast("long")).alias("inclusion_rule_mask"))


def first_included_event(observed: DataFrame, masked: DataFrame, rule_id: int) -> DataFrame:
    """Each person's first observed event, among people whose mask has ``rule_id`` set.

    ``observed`` holds every observed (event, period) row; ``masked`` holds the
    qualified events with their ``inclusion_rule_mask``.
    """
    bit = 1 << rule_id
    included = (masked.where(F.col("inclusion_rule_mask").bitwiseAND(F.lit(bit)) == F.lit(bit))
                .select("person_id").distinct())
    kept = observed.join(included, "person_id", "left_semi")
    order = ["start_date", "event_id", "op_start_date", "op_end_date"]
    first = first_per_group(kept, ["person_id"], order, [*order, "end_date"])
    return first.select("person_id", F.col("event_id").alias("source_event_id"), "start_date",
                        "end_date", "op_start_date", "op_end_date")


def required_mask(rules: Iterable[int]) -> int:
    mask = 0
    for rule in rules:
        if not 0 <= rule <= 62:
            raise ValueError(f"rule ids must be 0..62, got {rule}")
        mask |= 1 << rule
    return mask


def apply_inclusion_rules(events: DataFrame, hits: DataFrame,
                          required_rules: Iterable[int] = ()) -> DataFrame:
    """Events meeting every required rule, then each person's first by start date."""
    needed = required_mask(required_rules)
    masked = inclusion_mask(events, hits)
    kept = masked.where((F.col("inclusion_rule_mask").bitwiseAND(F.lit(needed)))
                        == F.lit(needed))
    order = ["start_date", "event_id", "op_start_date", "op_end_date"]
    first = first_per_group(kept, ["person_id"], order, list(QUALIFIED_COLUMNS))
    return first.select(*QUALIFIED_COLUMNS)


def exit_candidates(events: DataFrame, extra_ends: DataFrame | None = None) -> DataFrame:
    """Distinct (person_id, event_id, start_date, candidate_end) with end >= start.

    Candidates are the event's op_end_date and end_date, plus any
    (person_id, event_id, candidate_end) rows in ``extra_ends``.
    """
    own = events.select("person_id", "event_id", "start_date",
                        F.explode(F.array("op_end_date", "end_date")).alias("candidate_end"))
    if extra_ends is not None:
        starts = events.select("person_id", "event_id", "start_date")
        own = own.unionByName(starts.join(
            extra_ends.select("person_id", "event_id", "candidate_end"),
            ["person_id", "event_id"]))
    return (own.where(F.col("candidate_end") >= F.col("start_date"))
            .select("person_id", "event_id", "start_date", "candidate_end").distinct())


def earliest_exit(candidates: DataFrame) -> DataFrame:
    """Each event's smallest candidate end as end_date."""
    return (candidates.groupBy("person_id", "event_id", "start_date")
            .agg(F.min("candidate_end").alias("end_date"))
            .select("person_id", "event_id", "start_date", "end_date"))


def cohort_exit(events: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Cohort rows (person_id, start_date, end_date).

    By default a row ends with its observation period; with ``candidates``
    it ends at the earliest candidate on or after its start, and events
    without one drop out.
    """
    if candidates is None:
        return events.select("person_id", "start_date", F.col("op_end_date").alias("end_date"))
    ends = earliest_exit(candidates)
    return ends.select("person_id", "start_date", "end_date")
