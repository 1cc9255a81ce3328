"""Studies by name, matching, survival and propensity on small cases. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from cohortkit.operators.matching import match_controls
from cohortkit.operators.survival import kaplan_meier
from cohortkit.plans import outcomes, studies
from cohortkit.sources.catalog import point_table, publish_table, register_inputs
from cohortkit.sources.tables import Tables
from cohortkit.spec import STUDY, read_studies

D = dt.date
PERIODS = "control_id long, start_date date, end_date date, gender long, born int"


def matching(spark, cases, periods):
    found = match_controls(spark.createDataFrame(cases, "case_id long, index_date date, gender long, born int"),
                           spark.createDataFrame(periods, PERIODS), ["gender", "born"])
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("controls", [6, 40, 200])
def test_matching_is_complete_and_one_to_one(spark, controls):
    rng = random.Random(controls)

    def day(spread=900):
        return D(2019, 12, 20) + dt.timedelta(rng.randrange(spread))

    cases = [(i, day(), rng.choice([1, 2, None]), rng.choice([1980, 1981])) for i in range(50)]
    periods = []
    for i in range(100, 100 + controls):
        group = rng.choice([1, 2, None]), rng.choice([1980, 1981])
        for _ in range(rng.randrange(1, 4)):
            start = day()
            periods.append((i, start, start + dt.timedelta(rng.randrange(-5, 120)), *group))
    got = matching(spark, cases, periods)
    fits = {(c, p, date) for c, date, *one in cases for p, start, end, *other in periods
            if None not in one and one == other and start <= date <= end}
    assert set(got) <= fits
    assert len({c for c, *_ in got}) == len(got) == len({p for _, p, _ in got})
    left = {c for c, *_ in cases} - {c for c, *_ in got}
    free = {p for p, *_ in periods} - {p for _, p, _ in got}
    assert not [(c, p) for c, p, _ in fits if c in left and p in free]
    assert got == matching(spark, cases[::-1], periods[::-1])


def test_periods_of_one_day_and_without_end(spark):
    always, day = (D(1, 1, 1), D(9999, 12, 31)), D(2020, 2, 29)
    assert matching(spark, [(1, day, 1, 1)], [(5, day, day, 1, 1)]) == [(1, 5, day)]
    assert matching(spark, [(1, day, 1, 1)], [(5, *always, 1, 1)]) == [(1, 5, day)]
    assert matching(spark, [(1, day, 1, 1)], [(5, *always, 1, 2)]) == []
    assert matching(spark, [], [(5, *always, 1, 1)]) == []


def test_survival_counts_people_censored_on_the_day(spark):
    rows = [(0, False), (3, True), (3, False), (3, True), (5, False), (8, True), (None, True)]
    got = sorted(tuple(r) for r in kaplan_meier(spark.createDataFrame(rows, "days int, event boolean")).collect())
    assert [r[:3] for r in got] == [(3, 5, 2), (8, 1, 1)]
    assert got[0][3] == pytest.approx(0.6) and got[1][3] == 0


@pytest.fixture(scope="module")
def tables(spark):
    """People 1 to 8 with one diagnosis (10) each; 1, 3, 5 and 8 are prescribed drug 50."""
    start, end = D(2020, 1, 1), D(2021, 12, 31)
    return Tables.from_frames(
        spark,
        concept=spark.createDataFrame([(10, None), (50, None), (60, None), (77, None)], "concept_id long, invalid_reason string"),
        concept_ancestor=spark.createDataFrame([(10, 10), (50, 50)],
                                               "ancestor_concept_id long, descendant_concept_id long"),
        concept_relationship=spark.createDataFrame(
            [], "concept_id_1 long, concept_id_2 long, relationship_id string, invalid_reason string"),
        person=spark.createDataFrame(
            [(i, f"r{i}", None if i == 4 else 1950 + 7 * i, 9101 + i % 2) for i in range(1, 8)] + [(8, None, 2030, 9101)],
            "person_id long, person_source_value string, year_of_birth int, gender_concept_id long"),
        observation_period=spark.createDataFrame(
            [(i, start, end) for i in range(1, 9)],
            "person_id long, observation_period_start_date date, observation_period_end_date date"),
        condition_occurrence=spark.createDataFrame(
            [(i, i, 10, D(2020, 3, i), None, None) for i in range(1, 9)]
            + [(100 + i, i % 8 + 1, 77, D(2020, 1, 2), None, None) for i in range(13)],
            "condition_occurrence_id long, person_id long, condition_concept_id long,"
            " condition_start_date date, condition_end_date date, visit_occurrence_id long"),
        drug_exposure=spark.createDataFrame(
            [(i, 50, D(2020, 4, 1)) for i in (1, 3, 5)] + [(8, 50, D(2020, 1, 1)), (2, 60, D(2020, 1, 1))],
            "person_id long, drug_concept_id long, drug_exposure_start_date date"),
        death=spark.createDataFrame([(2, D(2020, 3, 2)), (3, D(2020, 4, 1)), (4, D(2020, 1, 1)), (5, D(2020, 3, 30))],
                                    "person_id long, death_date date"),
        note_metadata=spark.createDataFrame([("k1", "r1"), ("k2", "r2")], "deid_note_key string, patientepicid string"),
        note_text=spark.createDataFrame([("k1", "ALPHA given"), ("k2", "beta"), ("k2", None)],
                                        "deid_note_key string, note_text string"))


TWO = read_studies("""[
    {"name": "one", "diagnosis": [10], "drugs": [50], "keywords": ["Alpha"], "year": 2020},
    {"name": "two", "diagnosis": [77], "drugs": [60], "keywords": ["beta"], "year": 2025}]""")


def test_each_study_keeps_its_own_definition(tables):
    cohorts, report = studies.run_studies(tables, TWO)
    both = {tuple(r) for r in report.collect()}
    alone = {tuple(r) for study in TWO for r in studies.run_studies(tables, [study])[1].collect()}
    assert both == alone
    assert cohorts.where("study = 'one'").count() == 8
    assert sum(r[2] for r in both if r[0] == "one") == 8
    assert [sum(r[i] for r in both if r[0] == "one") for i in (3, 4)] == [4, 1]
    assert [sum(r[i] for r in both if r[0] == "two") for i in (3, 4)] == [1, 1]


def test_study_definitions_are_checked(tables):
    with pytest.raises(ValueError, match="exactly"):
        read_studies('[{"name": "one"}]')
    with pytest.raises(ValueError, match="different names"):
        studies.run_studies(tables, [TWO[0], TWO[0]])


def test_time_to_treatment(tables):
    cohort, codesets = small_cohort(tables)
    got = sorted(tuple(r) for r in outcomes.time_to_treatment(cohort, tables, codesets, TWO[0]).collect())
    # Person 8 was treated and 4 had died before the diagnosis; 3 is treated on the day of death;
    # 5 dies first. Person 1 is treated after 31 days, person 3 after 29.
    assert [r[:3] for r in got] == [(29, 4, 1), (31, 3, 1)]
    assert got[-1][3] == pytest.approx(0.75 * 2 / 3)


def small_cohort(tables):
    codesets = tables.spark.createDataFrame([(0, 10), (1, 50)], "codeset_id int, concept_id long")
    cohort = tables.condition_occurrence.where("condition_concept_id = 10").selectExpr(
        "person_id", "condition_start_date as start_date", "date'2021-12-31' as end_date")
    return cohort, codesets


def test_propensity_scores_minimize_the_penalized_loss(spark, tables, scratch):
    cohort, codesets = small_cohort(tables)
    path = f"{scratch}/model"
    rows = outcomes.propensity_scores(cohort, tables, codesets, path, TWO[0]).collect()
    assert sum(r.score for r in rows) / len(rows) == pytest.approx(0.5, abs=1e-6)
    for r in rows:
        assert r.weight == pytest.approx(0.5 / (r.score if r.exposed else 1 - r.score))
    born = {i: 1950 + 7 * i for i in range(1, 8)} | {8: 2030}
    born[4] = sum(v for k, v in born.items() if k != 4) / 7
    counts = {i: sum(1 for k in range(13) if k % 8 + 1 == i) for i in born}
    features = {i: (born[i], float(i % 2 == 0), math.log1p(counts[i]), math.log(2) * (i in (2, 8))) for i in born}
    exposed = {r.person_id: r.exposed for r in rows}
    spread = []
    for column in zip(*features.values(), strict=True):
        mean = sum(column) / 8
        spread.append(math.sqrt(sum((x - mean) ** 2 for x in column) / 7))
    model = LogisticRegressionModel.load(path)
    weights = [w * s for w, s in zip(model.coefficients, spread, strict=True)]

    def slope(k):
        """Derivative of the mean loss by one scaled coefficient; the penalty's must cancel it."""
        return sum((r.score - exposed[r.person_id]) * features[r.person_id][k] / spread[k] for r in rows) / 8

    for k, weight in enumerate(weights):
        assert slope(k) + 2 * 0.005 * weight == pytest.approx(0, abs=1e-5)


def test_nothing_to_learn_gives_equal_weights(tables, scratch):
    cohort, codesets = small_cohort(tables)
    some = cohort.where("person_id in (1, 3)")
    rows = outcomes.propensity_scores(some, tables, codesets, f"{scratch}/none", TWO[0]).collect()
    assert {(r.score, r.weight) for r in rows} == {(1.0, 1.0)}


def test_published_tables_are_replaced_by_name(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS published")
    for rows in ([(1,), (2,)], [(3,)]):
        publish_table(spark.createDataFrame(rows, "person_id long"), "published.people", f"{scratch}/people")
    assert [tuple(r) for r in spark.table("published.people").collect()] == [(3,)]
    spark.sql("CREATE OR REPLACE VIEW published.seen AS SELECT 1 AS x")
    with pytest.raises(ValueError, match="not an external table"):
        point_table(spark, "published.seen", scratch)


def test_inputs_are_read_by_name_with_declared_types(spark, data_root):
    tables = register_inputs(spark, f"{data_root}/sf0.001", "named_inputs")
    assert spark.table("named_inputs.person").count() == tables.person.count() > 0
    assert dict(tables.condition_occurrence.dtypes)["condition_start_date"] == "date"
    assert STUDY.name == "depigmentation"
