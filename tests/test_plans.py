"""Physical plan checks: no Python evaluation, no pair explosion, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from cohortkit import jobs
from cohortkit.operators import notes as note_ops
from cohortkit.spec import STUDY

PLAN_JOBS = ["build_cohort_plan", "mention_cohort_unsampled", "age_table_unsampled",
             "collapse_eras", "link_notes", "cohort_notes", "drug_eras", "interval_balance",
             "next_boundary", "inclusion_mask", "compare_sources", "keyword_hits"]


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def _job(spark, folder, name):
    if name == "build_cohort_plan":
        tables = jobs._tables(spark, folder)
        return jobs._cohort(tables)
    return getattr(jobs, name)(spark, folder)


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, data_root, name):
    plan = _plan(_job(spark, f"{data_root}/sf0.001", name))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert forbidden not in plan, f"{name}: {forbidden} in plan"


def test_condition_scan_reads_only_needed_columns(spark, data_root):
    tables = jobs._tables(spark, f"{data_root}/sf0.001")
    plan = _plan(jobs._cohort(tables))
    schemas = [line for line in plan.splitlines()
               if line.startswith("ReadSchema") and "condition_start_date" in line]
    assert schemas
    for line in schemas:
        assert "visit_occurrence_id" not in line and "condition_end_date" not in line


def test_codeset_join_is_broadcast(spark, data_root):
    tables = jobs._tables(spark, f"{data_root}/sf0.001")
    plan = _plan(jobs._cohort(tables))
    assert "BroadcastHashJoin" in plan


def test_keyword_filter_runs_at_the_text_scan(spark, data_root):
    # The mention search stores its matching note keys before joining them,
    # so the text scan is in the plan of that step: the keyword test filters
    # the scanned rows, and only the key column reaches the shuffle.
    tables = jobs._tables(spark, f"{data_root}/sf0.001")
    plan = _plan(note_ops.matching_note_keys(tables.note_text, STUDY.keywords))
    lines = plan.splitlines()
    assert any("note_text.parquet" in line for line in lines)
    steps = [line for line in lines if line.startswith("(")]
    names = [line.split(")", 1)[1].strip() for line in steps]
    assert names.index("Filter") < names.index("Exchange")
    assert "Contains" in plan
    exchange_at = lines.index(next(line for line in steps if "Exchange" in line))
    assert "Output [1]: [deid_note_key" in "\n".join(lines[exchange_at - 12:exchange_at])


def test_era_ends_stay_with_their_person(spark, data_root):
    # Balance rows are not dealt out again before the era ends are picked from them.
    plan = _plan(jobs.next_boundary(spark, f"{data_root}/sf0.001"))
    assert "REPARTITION" not in plan and "_piece" in plan


def test_balance_moves_three_columns_per_block(spark, data_root):
    plan = _plan(jobs.interval_balance(spark, f"{data_root}/sf0.001"))
    inputs = [line.split(": ", 1)[1].strip("[]").split(", ") for line in plan.splitlines()
              if line.startswith("Input") and "_change" in line]
    assert ["person_id", "event_date", "_change"] in [[c.split("#")[0] for c in i] for i in inputs]
