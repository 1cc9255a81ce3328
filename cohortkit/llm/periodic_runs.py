"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one ``period``
words before it, long enough to hold the period several times, and not part
of a longer such stretch. Loops of generated text, pasted rows and page
furniture show up as runs; collapsing a text keeps one period of each.

The search is a dynamic program over diagonals. Word i and an equal earlier
word j lie on the diagonal of lag i - j; where word i + 1 equals word j + 1
too, the diagonal's match length grows by one, and when it stops growing the
run it stands for is complete. Nearly all earlier occurrences of a common
word lead nowhere, so the table is kept sparse by context: for periods up to
k words, only the nearest earlier occurrence of the last k words counts.
Inside a run that occurrence is exactly one period back (a nearer one would
make the period shorter), so no run is missed, and each word has one entry
for each doubling of k instead of one for each earlier occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import hash_words, mix, slices

RUNS = "runs array<struct<start:long,length:long,period:long>>"


@dataclass(frozen=True)
class RunRule:
    """A run holds its period ``times`` times at least, and ``words`` words at least."""

    times: int = 4
    words: int = 6


def _nearest_earlier(values: np.ndarray) -> np.ndarray:
    """How far back each value occurred last; 0 where it is new."""
    order = np.argsort(values, kind="stable")
    lags = np.zeros(len(values), dtype=np.int64)
    again = values[order[1:]] == values[order[:-1]]
    lags[order[1:][again]] = (order[1:] - order[:-1])[again]
    return lags


def find_runs(hashes: np.ndarray, first: np.ndarray, rule: RunRule = RunRule()) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period.

    Text t has the words ``hashes[first[t]:first[t + 1]]``; starts count from
    the text's first word.
    """
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(hashes)) - first[:-1][text]
    # Words of different texts never match.
    context = mix(hashes + mix(text.astype(np.uint64)))
    found, k = [np.zeros((0, 4), dtype=np.int64)], 1
    while len(context):
        lags = _nearest_earlier(context)
        lags[place < k - 1] = 0  # the last k words would begin in another text
        # A diagonal goes on while the lag stays the same from word to word.
        ends = np.flatnonzero(np.append((lags[1:] != lags[:-1]) | (text[1:] != text[:-1]), True))
        grown = np.diff(ends, prepend=-1)
        period = lags[ends]
        length = k - 1 + grown + period
        whole = ((period > k // 2) & (period <= k)
                 & (length >= np.maximum(rule.words, rule.times * period)))
        ends, period, length = ends[whole], period[whole], length[whole]
        found.append(np.column_stack([text[ends], place[ends] - length + 1, length, period]))
        # Longer periods need a text of that length in which the last k words repeat.
        repeats = np.bincount(text, weights=lags > 0, minlength=len(sizes)) > 0
        stay = (repeats & (sizes > rule.times * k))[text]
        wider = context.copy()
        wider[k:] = mix(context[k:] + mix(context[:-k]))
        context, text, place = wider[stay], text[stay], place[stay]
        k *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(text: bytes | None, runs: np.ndarray) -> bytes:
    """The words of ``text`` joined by single spaces, one period kept of each run."""
    words = (text or b"").split()
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, np.cumsum(change[:-1]) == 0))


def periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period in words, by start and period. In
    ``collapsed`` a word is left out if any run holds it after the run's first
    period. Words are separated by white space (space and 0x09 to 0x0D) and
    compared as they are. A text that is null or has no words has no runs and
    collapses to an empty one. Rows are independent: repeated or missing ids
    are kept as they are, and other columns of ``docs`` are ignored. Texts are
    never cut; a task holds one slice of a few MB, or one longer text.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            found = hash_words(texts, fold_case=False)
            runs = find_runs(found.hashes, found.first, rule)
            bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
            fields = [pa.array(runs[:, i]) for i in (1, 2, 3)]
            collapsed = [_collapse(text, runs[lo:hi, 1:])
                         for text, lo, hi in zip(texts, bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                     fields, ["start", "length", "period"])),
                 pa.array(collapsed, pa.binary()).view(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {id_type}, {RUNS}, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One row per row of ``periodic_runs``: its number of runs, the longest one, and digests.

    Of runs of equal length the first counts, then the one of the shortest
    period; without runs, its columns are null. ``exponent_milli`` is the
    number of periods in it, in thousandths. The two SHA-256 digests cover all
    runs (a line ``start,length,period`` each) and the collapsed text, so that
    results can be compared without moving texts.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length, period = -F.col("_longest.shorter"), F.col("_longest.period")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_longest.start",
        length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
