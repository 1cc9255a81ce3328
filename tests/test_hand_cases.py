"""Small hand-worked cases for boundaries, ties, NULLs and validity rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import cohort as cohort_ops
from cohortkit.operators import intervals as interval_ops
from cohortkit.plans import cohort as cohort_plan
from cohortkit.plans import notes as notes_plan
from cohortkit.plans import report as report_plan
from cohortkit.sources.tables import Tables
from cohortkit.spec import CohortSpec, StudyDefinition

D = dt.date
YEAR_2020 = (D(2020, 1, 1), D(2020, 12, 31))

STUDY = StudyDefinition(codeset_seeds={0: (10,), 1: (50,)},
                        keywords=("alphadrug", "betadrug"), sample_size=3, sample_seed=42)


@pytest.fixture(scope="module")
def tables(spark):
    concept = spark.createDataFrame(
        [(c, None) for c in (10, 11, 13, 21, 22, 23, 24, 51, 99)]
        + [(c, "D") for c in (12, 20, 50)],
        "concept_id bigint, invalid_reason string")
    ancestor = spark.createDataFrame(
        [(10, 10), (10, 11), (10, 12), (10, 13), (11, 13), (50, 51)],
        "ancestor_concept_id bigint, descendant_concept_id bigint")
    relationship = spark.createDataFrame(
        [(20, 11, "Maps to", None), (21, 11, "Maps to", "D"), (22, 11, "Is a", None),
         (23, 12, "Maps to", None), (24, 20, "Maps to", None)],
        "concept_id_1 bigint, concept_id_2 bigint, relationship_id string, invalid_reason string")
    person = spark.createDataFrame(
        [(1, "a", 2016), (2, "b", 2015), (3, "c", 1955), (4, "d", None), (5, "e", 1980),
         (6, None, 2030), (7, "g", 1990)],
        "person_id bigint, person_source_value string, year_of_birth int")
    periods = spark.createDataFrame(
        [(1, *YEAR_2020), (2, D(2020, 1, 1), D(2020, 6, 30)), (2, D(2021, 1, 1), D(2021, 12, 31)),
         (3, *YEAR_2020), (4, *YEAR_2020), (5, *YEAR_2020), (6, *YEAR_2020)],
        "person_id bigint, observation_period_start_date date, observation_period_end_date date")
    drugs = spark.createDataFrame([(1, 51), (3, 99), (4, 50), (5, 50)],
                                  "person_id bigint, drug_concept_id bigint")
    conditions = spark.createDataFrame(
        [(101, 1, 10, D(2019, 12, 31)), (102, 1, 11, D(2020, 3, 1)), (201, 2, 13, D(2020, 6, 30)),
         (202, 2, 10, D(2021, 2, 1)), (301, 3, 20, D(2020, 1, 1)), (302, 3, 10, D(2020, 1, 1)),
         (401, 4, 10, D(2020, 5, 5)), (501, 5, 12, D(2020, 4, 1)), (601, 6, 11, D(2020, 2, 2)),
         (701, 7, 10, D(2020, 4, 1))],
        "condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint, "
        "condition_start_date date").select(
            "*", F.lit(None).cast("date").alias("condition_end_date"),
            F.lit(None).cast("long").alias("visit_occurrence_id"))
    metadata = spark.createDataFrame(
        [("n1", "a", D(2020, 3, 1), "Visit"), ("n2", "a", D(2020, 12, 31), "Visit"),
         ("n3", "b", D(2021, 3, 1), "Visit"), ("n4", "c", D(2020, 4, 1), "Visit"),
         ("n5", "e", D(2020, 4, 1), "Visit"), ("n6", "d", D(2020, 6, 1), "Visit"),
         ("n7", "c", D(2020, 7, 1), "Visit")],
        "deid_note_key string, patientepicid string, deid_service_date date, note_type string")
    text = spark.createDataFrame(
        [("n1", "Started Alphadrug cream"), ("n2", "follow-up"), ("n3", "declined betadrug"),
         ("n4", None), ("n5", "betadrug"), ("n7", "alphadrug/betadrug refill")],
        "deid_note_key string, note_text string")
    return Tables.from_frames(
        spark, concept=concept, concept_ancestor=ancestor, concept_relationship=relationship,
        person=person, observation_period=periods, condition_occurrence=conditions,
        drug_exposure=drugs, note_metadata=metadata, note_text=text)


@pytest.fixture(scope="module")
def codesets(tables):
    return cohort_plan.resolve_codesets(tables, STUDY)


@pytest.fixture(scope="module")
def cohort(tables, codesets):
    return cohort_plan.build_cohort(tables, codesets, CohortSpec(), STUDY)


def _ids(df, column="person_id"):
    return sorted(r[0] for r in df.select(column).collect())


def test_codesets_follow_validity_rules(codesets):
    rows = {(r.codeset_id, r.concept_id) for r in codesets.collect()}
    assert rows == {(0, 10), (0, 11), (0, 13), (0, 20), (1, 50), (1, 51)}


def test_cohort_periods(cohort):
    rows = sorted(tuple(r) for r in cohort.collect())
    assert rows == [
        (1, D(2020, 3, 1), D(2020, 12, 31)),
        (2, D(2020, 6, 30), D(2020, 6, 30)),
        (3, D(2020, 1, 1), D(2020, 12, 31)),
        (4, D(2020, 5, 5), D(2020, 12, 31)),
        (6, D(2020, 2, 2), D(2020, 12, 31)),
    ]


def test_tie_goes_to_lowest_event_id(tables, codesets):
    first = cohort_plan.observed_events(tables, codesets, CohortSpec())
    from cohortkit.operators.events import first_event
    chosen = {r.person_id: r.source_event_id for r in first_event(first).collect()}
    assert chosen[3] == 301


def test_exposed_cohort(tables, codesets, cohort):
    assert _ids(cohort_plan.exposed_cohort(cohort, tables, codesets, STUDY)) == [1, 4]


def test_sample_order_follows_seeded_hash(cohort):
    ids = [1, 2, 3, 4, 6]
    expected = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert expected == [6, 3, 1, 2, 4]
    assert _ids(notes_plan.sample_patients(cohort, STUDY)) == sorted(expected[:3])


def test_cohort_notes_keep_period_ends(tables, cohort):
    keys = _ids(notes_plan.cohort_notes(cohort, tables), "deid_note_key")
    assert keys == ["n1", "n2", "n4", "n7"]


def test_mentions_ignore_dates_and_case(tables, cohort):
    assert _ids(notes_plan.mention_cohort(cohort, tables, STUDY)) == [1, 2, 3]
    assert _ids(notes_plan.mention_cohort(cohort, tables, STUDY, case_sensitive=True)) == [2, 3]


def _table(df):
    return {r.age_range: (r.full_cohort_pct, r.pattern_match_cohort_pct) for r in df.collect()}


def test_age_table_true_and_as_written(tables, cohort):
    mention = notes_plan.mention_cohort(cohort, tables, STUDY)
    true = _table(report_plan.age_table(cohort, mention, tables.person, STUDY))
    assert true == {"0-9": (Decimal("20.00"), Decimal("33.33")),
                    "10-19": (Decimal("20.00"), Decimal("33.33")),
                    "70+": (Decimal("60.00"), Decimal("33.33"))}
    doubled = _table(report_plan.age_table(cohort, mention, tables.person, STUDY,
                                           fanout_compat=True))
    assert doubled == {"0-9": (Decimal("40.00"), Decimal("66.67")),
                       "10-19": (Decimal("40.00"), Decimal("66.67")),
                       "70+": (Decimal("120.00"), Decimal("66.67"))}


def test_age_table_without_mentions(tables, cohort):
    nobody = cohort.where(F.lit(False))
    for compat in (False, True):
        table = _table(report_plan.age_table(cohort, nobody, tables.person, STUDY,
                                             fanout_compat=compat))
        assert table == {"0-9": (Decimal("20.00"), None), "10-19": (Decimal("20.00"), None),
                         "70+": (Decimal("60.00"), None)}


def _jan(day):
    return D(2020, 1, day)


@pytest.mark.parametrize("gap, expected", [
    (0, [(1, 12), (13, 15), (20, 20)]),
    (1, [(1, 15), (20, 20)]),
    (5, [(1, 20)]),
])
def test_collapse_eras_gaps(spark, gap, expected):
    spans = [(1, 10), (1, 10), (2, 3), (5, 6), (10, 12), (13, 15), (20, 20)]
    rows = [(1, _jan(a), _jan(b)) for a, b in spans] + [(2, _jan(5), _jan(6))]
    intervals = spark.createDataFrame(rows, "person_id bigint, start_date date, end_date date")
    eras = interval_ops.collapse_eras(intervals, gap)
    got = sorted((r.person_id, r.start_date.day, r.end_date.day) for r in eras.collect())
    assert got == sorted([(1, a, b) for a, b in expected] + [(2, 5, 6)])
    # The boundary formulation gives the same eras.
    bounds = interval_ops.interval_boundaries(intervals, gap)
    ends = interval_ops.era_boundaries(interval_ops.interval_balance(bounds))
    via_bounds = interval_ops.era_bounds(interval_ops.next_boundary(intervals, ends), gap)
    assert sorted(tuple(r) for r in via_bounds.collect()) == sorted(tuple(r) for r in eras.collect())


@pytest.mark.parametrize("rules, mask", [
    ([], 0), ([0, 2], 5), ([0, 0], 1), ([0, 62], 4611686018427387905),
])
def test_inclusion_masks(spark, rules, mask):
    events = spark.createDataFrame([(1, 1, _jan(1), _jan(2), _jan(1), _jan(31))],
                                   "event_id bigint, person_id bigint, start_date date, "
                                   "end_date date, op_start_date date, op_end_date date")
    hits = spark.createDataFrame([(r, 1, 1) for r in rules],
                                 "inclusion_rule_id bigint, person_id bigint, event_id bigint")
    masked = cohort_ops.inclusion_mask(events, hits).collect()
    assert [r.inclusion_rule_mask for r in masked] == [mask]


def test_required_rules_filter(spark):
    events = spark.createDataFrame(
        [(1, p, _jan(1), _jan(2), _jan(1), _jan(31)) for p in (1, 2, 3)],
        "event_id bigint, person_id bigint, start_date date, end_date date, "
        "op_start_date date, op_end_date date")
    hits = spark.createDataFrame([(0, 1, 1), (1, 1, 1), (0, 2, 1)],
                                 "inclusion_rule_id bigint, person_id bigint, event_id bigint")
    assert _ids(cohort_ops.apply_inclusion_rules(events, hits, (0, 1))) == [1]
    assert _ids(cohort_ops.apply_inclusion_rules(events, hits, (0,))) == [1, 2]
    assert _ids(cohort_ops.apply_inclusion_rules(events, hits, ())) == [1, 2, 3]


@pytest.mark.parametrize("ends, expected", [((9, 15, 31), 15), ((9, 10, 15), 10), ((9,), None)])
def test_earliest_exit(spark, ends, expected):
    events = spark.createDataFrame([(1, 1, _jan(10))],
                                   "person_id bigint, event_id bigint, start_date date")
    extra = spark.createDataFrame([(1, 1, _jan(d)) for d in ends],
                                  "person_id bigint, event_id bigint, candidate_end date")
    candidates = (events.join(extra, ["person_id", "event_id"])
                  .where(F.col("candidate_end") >= F.col("start_date")))
    rows = cohort_ops.earliest_exit(candidates).collect()
    assert [r.end_date.day for r in rows] == ([] if expected is None else [expected])


def test_observation_window_changes_the_cohort(tables, codesets):
    # 60 days before: persons 3 (day 0) and 6 (day 32) drop out.
    spec = CohortSpec(prior_days=60, post_days=0)
    assert _ids(cohort_plan.build_cohort(tables, codesets, spec, STUDY)) == [1, 2, 4]
    # One day after as well: person 2's event is on the last day of its period.
    spec = CohortSpec(prior_days=60, post_days=1)
    assert _ids(cohort_plan.build_cohort(tables, codesets, spec, STUDY)) == [1, 4]


def test_current_version_extract_counts_each_note_once(spark, tables, cohort):
    # Made-up re-deliveries: a later delivery moves n1 out of person a's period,
    # n2 arrives twice unchanged, an older n7 delivery has another date and type,
    # and n7's text row is stored twice.
    at = dt.datetime
    metadata = spark.createDataFrame(
        [("n1", "a", D(2020, 3, 1), "Visit", at(2024, 1, 1)),
         ("n1", "a", D(2021, 3, 1), "Visit", at(2024, 2, 1)),
         ("n2", "a", D(2020, 12, 31), "Visit", at(2024, 1, 1)),
         ("n2", "a", D(2020, 12, 31), "Visit", at(2024, 1, 1)),
         ("n4", "c", D(2020, 4, 1), "Visit", at(2024, 1, 1)),
         ("n7", "c", D(2020, 7, 1), "Visit", at(2024, 1, 1)),
         ("n7", "c", D(2020, 8, 1), "Scan", at(2023, 1, 1))],
        "deid_note_key string, patientepicid string, deid_service_date date, note_type string, "
        "loaded_at timestamp")
    text = tables.note_text.unionByName(tables.note_text.where(F.col("deid_note_key") == "n7"))
    redelivered = Tables.from_frames(spark, person=tables.person, note_metadata=metadata,
                                     note_text=text)
    rows = sorted((r.deid_note_key, r.deid_service_date, r.note_type)
                  for r in notes_plan.current_cohort_notes(cohort, redelivered).collect())
    assert rows == [("n2", D(2020, 12, 31), "Visit"), ("n4", D(2020, 4, 1), "Visit"),
                    ("n7", D(2020, 7, 1), "Visit")]
    # The plain extract keeps every delivery and copy.
    assert notes_plan.cohort_notes(cohort, redelivered).count() == 8


@pytest.mark.parametrize("text_once", [False, True])
def test_text_join_same_rows_broadcast_or_shuffled(spark, tables, text_once):
    from cohortkit.operators.notes import attach_text
    # Made-up linked rows: one key twice, one key without text, one NULL text.
    linked = spark.createDataFrame([(1, "n1"), (2, "n1"), (3, "n4"), (4, "n9")],
                                   "person_id bigint, deid_note_key string")
    text = tables.note_text.unionByName(tables.note_text.where(F.col("deid_note_key") == "n1"))

    def rows(limit):
        joined = attach_text(linked, text, text_once=text_once, max_broadcast_rows=limit)
        return sorted(joined.select("person_id", "deid_note_key", "note_text").collect(),
                      key=lambda r: (r[0], r[1], r[2] or ""))

    broadcast, shuffled = rows(100), rows(0)
    assert broadcast == shuffled
    copies = 1 if text_once else 2
    assert len(broadcast) == 2 * copies + 1


def test_bounded_people_search_matches_the_general_one(tables, cohort):
    general = _ids(notes_plan.mention_cohort(cohort, tables, STUDY))
    bounded = _ids(notes_plan.mention_cohort(cohort, tables, STUDY, max_people=10))
    assert general == bounded == [1, 2, 3]


def test_a_seed_listed_in_two_codesets_resolves_in_both(tables):
    from cohortkit.operators import vocabulary as vocab
    seeds = {0: (10, 50, 10), 1: (50, 404)}
    present = {tuple(r) for r in vocab.seed_concepts(tables.concept, seeds).collect()}
    assert present == {(0, 10), (0, 50), (1, 50)}
    resolved = vocab.resolve_concept_sets(tables.concept, tables.concept_ancestor,
                                          tables.concept_relationship, seeds)
    rows = {(r.codeset_id, r.concept_id) for r in resolved.collect()}
    assert rows == {(0, 10), (0, 11), (0, 13), (0, 20), (0, 50), (0, 51), (1, 50), (1, 51)}
    assert vocab.seed_concepts(tables.concept, {}).count() == 0


def test_all_events_stay_for_people_who_meet_the_rules(spark, tables):
    frames = {name: frame for name, frame in vars(tables).items() if isinstance(frame, DataFrame)}
    frames["drug_exposure"] = spark.createDataFrame([(2, 51)], "person_id bigint, drug_concept_id bigint")
    exposed = Tables.from_frames(spark, **frames)
    codesets = cohort_plan.resolve_codesets(exposed, STUDY)
    spec = CohortSpec(required_rules=(0,), first_event_only=False)
    got = {tuple(r) for r in cohort_plan.build_cohort(exposed, codesets, spec, STUDY).collect()}
    assert got == {(2, D(2020, 6, 30), D(2020, 6, 30)), (2, D(2021, 2, 1), D(2021, 12, 31))}


def test_text_is_cut_to_linked_keys_before_it_moves(spark):
    """Above the broadcast bound, only linked notes' text reaches the exchange."""
    from cohortkit.operators.notes import attach_text

    linked = spark.createDataFrame([(1, "k1"), (2, "k1"), (3, "k2")], "person_id long, deid_note_key string")
    text = spark.createDataFrame([(f"k{i}", f"text {i}") for i in range(50)],
                                 "deid_note_key string, note_text string")
    joined = attach_text(linked, text, max_broadcast_rows=0)
    assert {(r.person_id, r.note_text) for r in joined.collect()} == {
        (1, "text 1"), (2, "text 1"), (3, "text 2")}
    assert "xxhash64" in joined._jdf.queryExecution().optimizedPlan().toString()
