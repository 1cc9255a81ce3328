"""The mention stream resumes from its checkpoint without losing or repeating people.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from cohortkit.sources.tables import Tables
from cohortkit.spec import StudyDefinition
from cohortkit.streaming.mentions import (mention_stream, read_mentions, read_text_stream,
                                          start_mention_stream)

STUDY = StudyDefinition(keywords=("alphadrug",))


def test_stream_resumes_after_stop(spark, scratch):
    cohort = spark.createDataFrame([(p, dt.date(2020, 1, 1), dt.date(2020, 12, 31))
                                    for p in (1, 2, 3, 4)],
                                   "person_id bigint, start_date date, end_date date")
    person = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "UNKNOWN"), (5, "UNKNOWN")],
                                   "person_id bigint, person_source_value string")
    metadata = spark.createDataFrame(
        [("n1", "a"), ("n2", "b"), ("n3", "c"), ("n4", "UNKNOWN"), ("n5", "zz")],
        "deid_note_key string, patientepicid string")
    tables = Tables.from_frames(spark, person=person, note_metadata=metadata)
    inbox = os.path.join(scratch, "inbox")
    sink = os.path.join(scratch, "mentions")
    checkpoint = os.path.join(scratch, "checkpoint")

    def deliver(name, rows):
        spark.createDataFrame(rows, "deid_note_key string, note_text string") \
            .coalesce(1).write.parquet(os.path.join(inbox, name))

    def run():
        stream = read_text_stream(spark, os.path.join(inbox, "*"))
        mentions = mention_stream(stream, cohort, tables.person, tables.note_metadata,
                                  STUDY.keywords)
        start_mention_stream(mentions, sink, checkpoint).awaitTermination()
        return sorted(r.person_id for r in read_mentions(spark, sink).collect())

    deliver("batch1", [("n1", "took AlphaDrug"), ("n2", "nothing"), ("n1", "took AlphaDrug")])
    assert run() == [1]
    # Later deliveries: a repeat mention of person 1, new mentions of 2 and of
    # the shared record number (person 4 in the cohort; 5 is not), and a note
    # of nobody in the cohort.
    deliver("batch2", [("n1", "alphadrug again"), ("n2", "non-alphadrug"),
                       ("n4", "alphadrug"), ("n5", "alphadrug"), ("n3", None)])
    assert run() == [1, 2, 4]
    # Nothing new: running again adds nothing.
    assert run() == [1, 2, 4]
