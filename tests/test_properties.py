"""Property tests: the distributed operators equal brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.functions.columns import count_occurrences, exact_percent
from cohortkit.operators import intervals as interval_ops
from cohortkit.operators.ordering import number_within
from cohortkit.operators.sampling import sample_rows

BASE = dt.date(2020, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Up to 40 intervals over a few people; person 1 is often the busy one.
intervals_strategy = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 60), st.integers(0, 12)),
    min_size=0, max_size=40)


def brute_force_eras(rows, gap):
    out = []
    for person in sorted({p for p, _, _ in rows}):
        spans = sorted((s, e) for p, s, e in rows if p == person)
        current = None
        for s, e in spans:
            if current and s <= current[1] + gap:
                current = [current[0], max(current[1], e), current[2] + 1]
            else:
                if current:
                    out.append((person, *current))
                current = [s, e, 1]
        if current:
            out.append((person, *current))
    return sorted(out)


def _frame(spark, rows):
    data = [(p, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n)) for p, s, n in rows]
    return spark.createDataFrame(data, "person_id bigint, start_date date, end_date date")


def _days(d):
    return (d - BASE).days


@SETTINGS
@given(rows=intervals_strategy, gap=st.sampled_from([0, 1, 5, 30]))
def test_collapse_eras_equals_brute_force(spark, rows, gap):
    frame = _frame(spark, rows)
    eras = interval_ops.collapse_eras(frame, gap, count_as="n")
    got = sorted((r.person_id, _days(r.start_date), _days(r.end_date), r.n) for r in eras.collect())
    plain = [(p, s, s + n) for p, s, n in rows]
    assert got == brute_force_eras(plain, gap)
    # Merging the eras again changes nothing.
    again = interval_ops.collapse_eras(eras.select("person_id", "start_date", "end_date"), gap)
    assert sorted(tuple(r) for r in again.collect()) == sorted(
        (r.person_id, r.start_date, r.end_date) for r in eras.collect())


@SETTINGS
@given(rows=intervals_strategy, gap=st.sampled_from([0, 3, 30]))
def test_boundary_formulation_equals_eras(spark, rows, gap):
    frame = _frame(spark, rows)
    bounds = interval_ops.interval_boundaries(frame, gap)
    balances = interval_ops.interval_balance(bounds)
    # Balances: per person a running sum, never positive, ending at zero.
    by_person: dict[int, list] = {}
    for r in balances.collect():
        by_person.setdefault(r.person_id, []).append((r.event_date, r.event_type, r.balance))
    for person, items in by_person.items():
        items.sort()
        assert all(b <= 0 for _, _, b in items)
        assert min(items, key=lambda x: (x[0], x[1], -x[2]))[2] == -1
        assert Counter(b for _, _, b in items) == Counter(
            b for b in _running([t for _, t, _ in sorted(items, key=lambda x: (x[0], x[1]))]))
    ends = interval_ops.era_boundaries(balances)
    via_bounds = interval_ops.era_bounds(interval_ops.next_boundary(frame, ends), gap)
    eras = interval_ops.collapse_eras(frame, gap)
    assert sorted(tuple(r) for r in via_bounds.collect()) == sorted(tuple(r) for r in eras.collect())


def _running(types):
    total, out = 0, []
    for t in types:
        total += t
        out.append(total)
    return out


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3]), st.integers(0, 20),
                               st.integers(0, 1000)), max_size=60),
       chunks=st.sampled_from([1, 2, 3, 7]))
def test_number_within_equals_sorted_positions(spark, rows, chunks):
    frame = spark.createDataFrame(rows, "person_id bigint, day int, event_id bigint")
    numbered = number_within(frame, "person_id", ["day", "event_id"], "ordinal", chunks=chunks)
    got = Counter((r.person_id, r.day, r.event_id, r.ordinal) for r in numbered.collect())
    want = Counter()
    for person in {p for p, _, _ in rows}:
        mine = sorted((d, e) for p, d, e in rows if p == person)
        for i, (d, e) in enumerate(mine, start=1):
            want[(person, d, e, i)] += 1
    assert got == want


def test_sample_is_exact_and_partition_independent(spark):
    people = spark.range(1, 501).withColumnRenamed("id", "person_id")
    expected = sorted(range(1, 501),
                      key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))[:200]
    for parts in (1, 3, 7):
        got = [r.person_id for r in sample_rows(people.repartition(parts), "person_id", 200, 42)
               .collect()]
        assert sorted(got) == sorted(expected)
    assert sample_rows(people.limit(50), "person_id", 200, 42).count() == 50


@settings(max_examples=25, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(count=st.integers(0, 5000), extra=st.integers(0, 5000), factor=st.sampled_from([1, 2]))
def test_exact_percent_rounds_half_up(spark, count, extra, factor):
    total = count + extra
    if total == 0:
        return
    row = spark.range(1).select(exact_percent(F.lit(count), F.lit(total), factor).alias("p")).first()
    want = (Decimal(100 * factor * count) / Decimal(total)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if want < 1000:
        assert row.p == want


def test_keyword_counts_are_non_overlapping(spark):
    # Made-up texts.
    texts = ["aaaa", "zentrolixzentrolix x ZENTROLIX", "non-zentrolix", "", None, "zentroli"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in frame.select(count_occurrences(F.lower("t"), F.lit("zentrolix")).alias("n"))
           .collect()]
    assert got == [0, 3, 1, 0, None, 0]
    got = [r.n for r in frame.select(count_occurrences(F.col("t"), F.lit("aa")).alias("n")).collect()]
    assert got[0] == 2
