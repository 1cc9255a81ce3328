"""One control for each case, from people alike and observed on the case's date.

Listing every eligible pair is out of the question: a common birth year can
hold a hundred thousand cases and millions of possible controls. Instead time
is cut into spans of 1, 2, 4, ... days. A control's observed time is made up of
few such spans, and a date lies in exactly one span of each size. A case and a
control fit if and only if one of the control's spans holds the case's date, and
then everybody else at that span fits too. So people meet by equality of a
cell (group and span), and within a cell they pair up by their position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import materialize
from cohortkit.operators.ordering import number_within

_YEAR_0 = 719_528  # days from the first day of year 0 to 1970-01-01


def _day(date: str) -> Column:
    return F.unix_date(date) + _YEAR_0


def _cell(groups: Sequence[str], level: Column, span: Column) -> Column:
    return F.concat_ws("/", *[F.col(g).cast("string") for g in groups], level.cast("string"), span.cast("string"))


def _case_cells(cases: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(case_id, index_date, level, cell): one row for each size of span."""
    placed = cases.withColumn("day", _day("index_date")).withColumn("level", F.expr("explode(sequence(0, 21))"))
    return placed.select("case_id", "index_date", "level",
                         _cell(groups, F.col("level"), F.expr("shiftright(day, level)")).alias("cell"))


def _control_cells(candidates: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(control_id, cell): the fewest spans that make up each candidate's period."""
    # Spans of up to 2^21 days reach from year 0 beyond 9999. Of each size, spans low to high - 1 lie inside the period. One of them is needed
    # if the span of twice the size around it doesn't: only the first and the last can be.
    spans = F.expr("""flatten(transform(sequence(0, 21), level -> transform(filter(array(
        named_struct('span', shiftright(first_day + shiftleft(1, level) - 1, level), 'odd', 1),
        named_struct('span', shiftright(next_day, level) - 1, 'odd', 0)),
        s -> s.span % 2 = s.odd and shiftright(first_day + shiftleft(1, level) - 1, level) < shiftright(next_day, level)),
        s -> named_struct('level', level, 'span', s.span))))""")
    placed = (candidates.where("start_date <= end_date")
              .withColumn("first_day", _day("start_date")).withColumn("next_day", _day("end_date") + 1)
              .withColumn("at", F.explode(spans)))
    return placed.select("control_id", _cell(groups, F.col("at.level"), F.col("at.span")).alias("cell")).distinct()


def match_controls(cases: DataFrame, candidates: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(case_id, control_id, index_date): pairs in which each case and each control occurs once.

    ``cases`` has case_id, index_date and the ``groups`` columns, one row per
    case; ``candidates`` has control_id, start_date, end_date (both ends
    included) and the same columns, one row per observed period. A candidate
    fits a case of the same groups whose date lies in one of their periods;
    a missing value fits nothing. The matching is complete: no case is left
    without a control while a fitting candidate is free. Who gets whom follows
    from ids and dates alone, not from the order of rows.

    Each round, every open case turns to its longest span with free candidates.
    Cells are numbered in chunks (see ``number_within``), so a cell with very many
    people spans several tasks. A candidate reached through several of their spans
    goes to one case; the others try again in the next round, until no span
    holds both an open case and a free candidate.
    """
    known = " and ".join(f"{g} is not null" for g in groups)
    waiting = materialize(_case_cells(cases.where(f"{known} and index_date is not null"), groups))
    free = materialize(_control_cells(candidates.where(known), groups)
                       .join(waiting.select("cell").distinct(), "cell", "left_semi"))
    found = []
    while True:
        # Spans without a free candidate never get one again, so they are left out from then on.
        waiting = materialize(waiting.join(free.select("cell").distinct(), "cell", "left_semi"))
        chosen = materialize(
            waiting.groupBy("case_id", "index_date")
            .agg(F.max_by("cell", "level").alias("cell")).withColumn("order", F.xxhash64("case_id")))
        if chosen.isEmpty():
            break
        offered = (free.join(chosen.select("cell").distinct(), "cell", "left_semi")
                   .withColumn("order", F.xxhash64("control_id", "cell")))
        pairs = (number_within(chosen, "cell", ["order", "case_id"], "place").drop("order")
                 .join(number_within(offered, "cell", ["order", "control_id"], "place").drop("order"), ["cell", "place"])
                 .groupBy("control_id").agg(F.min(F.struct("case_id", "index_date")).alias("case")))
        found.append(materialize(pairs.select("case.case_id", "control_id", "case.index_date")))
        waiting = waiting.join(found[-1].select("case_id"), "case_id", "left_anti")
        free = materialize(free.join(found[-1].select("control_id"), "control_id", "left_anti"))
    if not found:
        return chosen.select("case_id", F.col("case_id").alias("control_id"), "index_date")
    matched = found[0]
    for more in found[1:]:
        matched = matched.unionByName(more)
    return matched
