"""Many people and many notes under one record number are never stored as pairs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cohortkit.operators import matching, notes
from cohortkit.streaming import mentions

PEOPLE, NOTES = 60, 50


@pytest.fixture(scope="module")
def tables(spark):
    """cohort, person, metadata, text: one shared number, and one person with an own note."""
    start, end = dt.date(2020, 1, 1), dt.date(2020, 12, 31)
    cohort = [(p, start, end if p % 2 else start) for p in range(PEOPLE + 1)]
    person = [(p, "UNKNOWN") for p in range(PEOPLE)] + [(PEOPLE, "own")]
    filed = [(f"n{i}", "UNKNOWN") for i in range(NOTES)] + [("o1", "own"), ("o2", None)]
    return (spark.createDataFrame(cohort, "person_id long, start_date date, end_date date"),
            spark.createDataFrame(person, "person_id long, person_source_value string"),
            spark.createDataFrame([(k, r, dt.date(2020, 6, 1) if k != "o1" else start, "x") for k, r in filed],
                                  "deid_note_key string, patientepicid string, deid_service_date date, note_type string"),
            spark.createDataFrame([(k, "took alphadrug") for k, _ in filed], "deid_note_key string, note_text string"))


@pytest.fixture
def stored(monkeypatch):
    """Row counts of the tables that the operators store."""
    counts = []

    def watch(module):
        real = module.materialize

        def materialize(df):
            kept = real(df)
            counts.append(kept.count())
            return kept

        monkeypatch.setattr(module, "materialize", materialize)
        return counts

    return watch


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_all_notes_of_shared_numbers(tables, stored, limit):
    cohort, person, metadata, text = tables
    counts = stored(notes)
    people = notes.with_record_number(cohort.select("person_id"), person)
    found = notes.notes_with_people(people, metadata, text, max_broadcast_rows=limit)
    rows = {(r.person_id, r.deid_note_key) for r in found.collect()}
    assert rows == {(p, f"n{i}") for p in range(PEOPLE) for i in range(NOTES)} | {(PEOPLE, "o1")}
    assert notes.link_notes(*tables).count() == len(rows)
    assert max(counts) <= PEOPLE + NOTES + 2


def test_dated_notes_of_shared_numbers(tables, stored):
    counts = stored(notes)
    rows = [(r.person_id, r.deid_note_key) for r in notes.cohort_notes(*tables).collect()]
    assert sorted(rows) == sorted([(p, f"n{i}") for p in range(1, PEOPLE, 2) for i in range(NOTES)] + [(PEOPLE, "o1")])
    assert max(counts) <= PEOPLE + NOTES + 2


def test_streamed_mentions_of_shared_numbers(spark, scratch, tables, stored):
    cohort, person, metadata, text = tables
    counts = stored(mentions)
    text.write.parquet(os.path.join(scratch, "texts"))
    stream = mentions.read_text_stream(spark, os.path.join(scratch, "texts"))
    found = mentions.mention_stream(stream, cohort, person, metadata, ["alphadrug"])
    sink = os.path.join(scratch, "people")
    mentions.start_mention_stream(found, sink, os.path.join(scratch, "progress")).awaitTermination()
    assert sorted(r.person_id for r in mentions.read_mentions(spark, sink).collect()) == list(range(PEOPLE + 1))
    assert max(counts) <= PEOPLE + NOTES + 2


def test_cases_without_candidates_are_not_carried_along(spark, stored):
    counts = stored(matching)
    cases = spark.createDataFrame([(i, dt.date(2020, 1, 1 + i % 28), 1) for i in range(300)],
                                  "case_id long, index_date date, gender long")
    candidates = spark.createDataFrame([(900 + i, dt.date(2019, 1, 1), dt.date(2021, 1, 1), 1) for i in range(3)],
                                       "control_id long, start_date date, end_date date, gender long")
    assert matching.match_controls(cases, candidates, ["gender"]).count() == 3
    assert sum(counts) < 1.5 * counts[0]
