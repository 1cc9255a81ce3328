"""Hot keys: one person (or one block of copies) holding most of the rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cohortkit.operators import intervals as interval_ops
from cohortkit.operators.ordering import number_within, range_chunks

BASE = dt.date(2020, 1, 1)


def test_hot_person_is_split_across_chunks_and_numbered_exactly(spark):
    # Person 1 holds 2,000 of 2,010 rows; the others hold one row each.
    rows = [(1, i % 97, i) for i in range(2000)] + [(p, 0, p) for p in range(2, 12)]
    frame = spark.createDataFrame(rows, "person_id bigint, day int, event_id bigint")
    chunks = range_chunks(frame, ["person_id", "day", "event_id"], chunks=8)
    spread = chunks.where(F.col("person_id") == 1).select("_chunk").distinct().count()
    assert spread > 1
    numbered = number_within(frame, "person_id", ["day", "event_id"], chunks=8)
    got = {(r.person_id, r.event_id): r.ordinal for r in numbered.collect()}
    hot = sorted((d, e) for p, d, e in rows if p == 1)
    assert [got[(1, e)] for _, e in hot] == list(range(1, 2001))
    assert all(got[(p, p)] == 1 for p in range(2, 12))


def test_block_of_copies_is_regenerated_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(interval_ops, "PIECE_ROWS", 3)
    # Ten copies of one interval and one other interval of the same person.
    rows = [(1, BASE, BASE + dt.timedelta(days=2))] * 10 + [(1, BASE + dt.timedelta(days=1),
                                                              BASE + dt.timedelta(days=40))]
    frame = spark.createDataFrame(rows, "person_id bigint, start_date date, end_date date")
    bounds = interval_ops.interval_boundaries(frame, 0)
    balances = interval_ops.interval_balance(bounds)
    got = Counter((r.event_date, r.event_type, r.balance) for r in balances.collect())
    want = Counter()
    for i in range(1, 11):
        want[(BASE, -1, -i)] += 1
    want[(BASE + dt.timedelta(days=1), -1, -11)] += 1
    for i in range(1, 11):
        want[(BASE + dt.timedelta(days=2), 1, -11 + i)] += 1
    want[(BASE + dt.timedelta(days=40), 1, 0)] += 1
    assert got == want
    together = interval_ops.interval_balance(bounds, spread=False)
    assert Counter(together.collect()) == Counter(balances.collect())


def test_balance_without_person_and_with_starts_on_an_end(spark):
    day = [BASE + dt.timedelta(days=i) for i in range(2)]
    frame = spark.createDataFrame([(None, day[0], day[1]), (None, day[1], day[1])],
                                  "person_id bigint, start_date date, end_date date")
    bounds = interval_ops.interval_boundaries(frame, 0)
    for spread in (True, False):
        got = interval_ops.interval_balance(bounds, spread=spread).collect()
        assert sorted(tuple(r)[1:] for r in got) == [
            (day[0], -1, -1), (day[1], -1, -2), (day[1], 1, -1), (day[1], 1, 0)]
        assert {r.person_id for r in got} == {None}


def test_copies_do_not_change_eras_but_are_counted(spark):
    # Day 30 is within 30 days of day 5 but not within 10.
    rows = [(1, BASE, BASE + dt.timedelta(days=5))] * 500 + [
        (1, BASE + dt.timedelta(days=30), BASE + dt.timedelta(days=41))]
    frame = spark.createDataFrame(rows, "person_id bigint, start_date date, end_date date")
    eras = interval_ops.collapse_eras(frame, 30, count_as="n").collect()
    assert sorted((r.start_date, r.end_date, r.n) for r in eras) == [
        (BASE, BASE + dt.timedelta(days=41), 501)]
    eras = interval_ops.collapse_eras(frame, 10, count_as="n").collect()
    assert sorted((r.start_date, r.end_date, r.n) for r in eras) == [
        (BASE, BASE + dt.timedelta(days=5), 500),
        (BASE + dt.timedelta(days=30), BASE + dt.timedelta(days=41), 1)]
