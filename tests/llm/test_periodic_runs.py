"""Periodic runs against a search of all lags. All texts here are made up for the tests."""

from __future__ import annotations

import random

from cohortkit.llm.periodic_runs import RunRule, find_runs, periodic_runs, run_report
from cohortkit.llm.words import hash_words

DOCS = "doc_id long, text string, runs int, collapsed int, start int"


def brute_runs(words, times=4, least=6):
    """Every maximal stretch of each period, without those that a shorter period explains."""
    found, n = [], len(words)
    for period in range(1, n // times + 1):
        at = period
        while at < n:
            end = at
            while end < n and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            if end > at and length >= max(least, times * period) and not any(
                    words[start + shorter:end] == words[start:end - shorter] for shorter in range(1, period)):
                found.append((start, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def loops(rng):
    words = []
    for _ in range(rng.randrange(6)):
        base = [rng.choice("abcA") for _ in range(rng.randrange(1, 9))]
        words += (base * rng.randrange(1, 9))[:rng.randrange(1, 60)]
    return words


def test_runs_match_a_search_of_all_lags():
    rng = random.Random(5)
    for times, least in [(4, 6), (3, 1), (5, 12)] * 100:
        texts = [loops(rng) for _ in range(4)]
        found = hash_words([" ".join(t).encode() for t in texts], fold_case=False)
        got = find_runs(found.hashes, found.first, RunRule(times, least))
        want = [(i, *run) for i, t in enumerate(texts) for run in brute_runs(t, times, least)]
        assert [tuple(map(int, run)) for run in got] == want


def test_collapsed_texts_keep_one_period(spark):
    rows = [(1, "so the cat the cat the cat the cat sat"), (2, "no  loop\there"), (3, None), (4, ""),
            (5, "Ha ha Ha ha Ha ha Ha ha"), (5, "x" * 50_000), (None, "la " * 30_000), (7, "é " * 6)]
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in rows], DOCS)
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()))
    assert got == sorted([
        (1, [(1, 8, 2)], "so the cat sat"), (2, [], "no loop here"), (3, [], ""), (4, [], ""),
        (5, [(0, 8, 2)], "Ha ha"), (5, [], "x" * 50_000), (0, [(0, 30_000, 1)], "la"), (7, [(0, 6, 1)], "é")])
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c c d"), (2, "a b")], "doc_id long, text string")
    one, two = sorted(run_report(periodic_runs(docs)).collect())
    assert one[1:6] == (2, 0, 8, 2, 4000)
    assert two[1:6] == (0, None, None, None, None)
    assert None not in two[6:]
