"""Sinks and sources: CSV round trips, replaceable tables, typed appends, upserts, validation."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from cohortkit.sources.schemas import DECLARED
from cohortkit.sources.validate import validate_inputs
from cohortkit.sources.versions import upsert_current_versions

# Made-up note texts chosen to break naive CSV handling.
TRICKY_TEXTS = [
    None, "", " ", "   ", "plain", ' leading and trailing ', 'say "hi"', "a,b,c",
    "line one\nline two", "crlf\r\nline", "café naïve µg °C", "back\\slash \\\"", '""',
    "\ttab", "ends with quote\"", "NULL", "null",
]


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, "deid_note_key string, patientepicid string, "
                                       "deid_service_date date, note_type string, loaded_at timestamp")


def test_upsert_keeps_latest_delivery_in_any_order(spark, scratch):
    t = dt.datetime
    early = [("n1", "p1", dt.date(2020, 1, 1), "Visit", t(2020, 1, 2)),
             ("n2", "p2", dt.date(2020, 1, 5), "Visit", t(2020, 1, 6))]
    late = [("n1", "p1", dt.date(2020, 1, 3), "Consult", t(2020, 3, 1)),
            ("n2", "p2", dt.date(2020, 1, 5), "Visit", t(2020, 1, 6)),
            ("n3", None, None, None, t(2020, 3, 1)),
            ("n3", "p3", None, "B", t(2020, 3, 1)),
            ("n3", "p3", None, "A", t(2020, 3, 1))]
    results = []
    for order in ((early, late), (late, early)):
        location = os.path.join(scratch, f"versions_{len(results)}")
        for batch in order:
            table = upsert_current_versions(spark, location, _deliveries(spark, batch))
        results.append(sorted(tuple(r) for r in table.collect()))
    assert results[0] == results[1]
    by_key = {r[0]: r for r in results[0]}
    assert by_key["n1"][3] == "Consult"
    assert by_key["n3"][1] is None  # NULL record number sorts first among ties
    assert len(results[0]) == 3


def test_validate_inputs_quarantines_bad_rows(spark, scratch):
    source = os.path.join(scratch, "source")
    spark.createDataFrame([(1, "a", 1990), (None, "b", 1980), (3, None, None)],
                          "person_id bigint, person_source_value string, year_of_birth int") \
        .write.parquet(os.path.join(source, "person.parquet"))
    spark.createDataFrame([("k1", "x"), ("k2", "12"), (None, "y")],
                          "deid_note_key string, note_text string") \
        .write.parquet(os.path.join(source, "note_text.parquet"))
    # A stored type that does not fit: year_of_birth kept as text.
    spark.createDataFrame([(5, "e", "1970"), (6, "f", "unknown")],
                          "person_id bigint, person_source_value string, year_of_birth string") \
        .write.parquet(os.path.join(source, "person_text.parquet"))
    out = os.path.join(scratch, "validated")
    report = {r.table_name: tuple(r)[1:] for r in
              validate_inputs(spark, source, out, ("person", "note_text")).collect()}
    assert report == {"person": (3, 2, 1), "note_text": (3, 2, 1)}
    accepted = spark.read.parquet(os.path.join(out, "person", "_status=accepted"))
    assert accepted.columns == DECLARED["person"].names
    quarantine = spark.read.parquet(os.path.join(out, "person", "_status=rejected"))
    assert [r._reject_reason for r in quarantine.collect()] == ["null person_id"]

    from cohortkit.sources.validate import classify_rows
    raw = spark.read.parquet(os.path.join(source, "person_text.parquet"))
    statuses = sorted((r.person_id, r._status) for r in classify_rows(raw, DECLARED["person"])
                      .collect())
    assert statuses == [(5, "accepted"), (6, "rejected")]


def test_upsert_never_takes_a_damaged_log_for_a_new_table(spark, scratch):
    """A log that can't be read stops the upsert, and the stored rows stay."""
    import datetime
    from pathlib import Path

    from cohortkit.sources.versions import upsert_current_versions

    day = datetime.datetime(2020, 1, 1)

    def batch(key):
        return spark.createDataFrame(
            [(key, "p", day.date(), "t", day)],
            "deid_note_key string, patientepicid string, deid_service_date date,"
            " note_type string, loaded_at timestamp")

    table = f"{scratch}/versions"
    upsert_current_versions(spark, table, batch("n1"))
    entry = next(Path(table, "_current").glob("part-*"))
    stored = entry.read_bytes()
    entry.write_bytes(b"damaged for the test\n" + stored[21:])
    with pytest.raises(Exception):
        upsert_current_versions(spark, table, batch("n2"))
    entry.write_bytes(stored)
    both = upsert_current_versions(spark, table, batch("n2")).collect()
    assert {r.deid_note_key for r in both} == {"n1", "n2"}
