"""Drug names in notes, the words before mentions, treatment order and record checks. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortkit.operators.mentions import mention_contexts, named_concepts
from cohortkit.plans import drugs, outcomes
from cohortkit.sources.tables import Tables

D = dt.date
TEXT = "deid_note_key string, note_text string"


def test_names_are_found_as_whole_words(spark):
    names = [(1, " Alpha "), (2, "alpha"), (3, "beta acid"), (4, "c+d (x)"), (5, "acid"), (6, None), (7, " "), (8, "é2"),
             (9, "--")]
    texts = [("a", "ALPHA, alphabet"), ("b", "alphabet -- 2alpha alphaé"), ("c", "Beta acid"), ("d", "beta\nacid"),
             ("e", "beta acids"), ("f", "(C+D (X))"), ("g", "c+d x"), ("h", None), ("i", ""), ("j", "É2."),
             ("a", "ALPHA, alphabet"), ("k", "beta acids, not beta acid")]
    got = named_concepts(spark.createDataFrame(texts, TEXT),
                         spark.createDataFrame(names, "concept_id long, concept_name string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", 1), ("a", 2), ("c", 3), ("c", 5), ("d", 5), ("f", 4), ("j", 8), ("k", 3), ("k", 5)]


@pytest.mark.parametrize(("text", "affirmed", "speculative", "negated"), [
    ("Takes Alpha. No alpha", 1, 0, 1),
    ("may take alpha, not ALPHA or beta", 0, 1, 2),
    ("not now, may take alpha", 0, 0, 1),
    ("non-alpha", 0, 0, 1),
    ("nonalpha", 0, 0, 1),
    ("nothing but alpha, knot alphabeta", 3, 0, 0),
    ("Denied pain!\nalpha? Never\ralpha", 2, 0, 0),
    ("alpha not", 1, 0, 0),
    ("énot alpha; if_alpha", 1, 1, 0),
])
def test_words_before_a_mention_set_its_context(spark, text, affirmed, speculative, negated):
    rows = spark.createDataFrame([("k", text), ("k", text), ("none", "no drug"), ("null", None)], TEXT)
    got = [tuple(r) for r in mention_contexts(rows, ["alpha", "Beta"]).collect()]
    assert got == [("k", affirmed, speculative, negated)]


@pytest.fixture(scope="module")
def tables(spark):
    """Ingredients 1 and 2; product 10 holds both, source code 20 maps to ingredient 2, 30 is a class over 1."""
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)
    return Tables.from_frames(
        spark,
        concept=frame([(1, None, "alpha", "Ingredient"), (2, None, "beta", "Ingredient"), (3, "D", "gamma", "Ingredient"),
                       (10, None, "both", "Product"), (20, None, "code", "Source"), (30, None, "class", "Class")],
                      "concept_id long, invalid_reason string, concept_name string, concept_class_id string"),
        concept_ancestor=frame([(1, 1), (2, 2), (3, 3), (1, 10), (2, 10), (10, 10), (30, 1), (30, 30)],
                               "ancestor_concept_id long, descendant_concept_id long"),
        concept_relationship=frame([(20, 2, "Maps to", None), (20, 1, "Maps to", "D"), (20, 1, "Is a", None)],
                                   "concept_id_1 long, concept_id_2 long, relationship_id string, invalid_reason string"),
        person=frame([(1, "r1", 1980), (2, "shared", None), (3, "shared", 2030), (4, None, 1990)],
                     "person_id long, person_source_value string, year_of_birth int"),
        observation_period=frame([(1, D(2020, 1, 1), D(2020, 12, 31)), (2, D(2020, 5, 1), D(2020, 1, 1))],
                                 "person_id long, observation_period_start_date date, observation_period_end_date date"),
        condition_occurrence=frame(
            [(1, 1, 20, D(2020, 1, 1), D(2019, 1, 1)), (2, 2, 1, D(2020, 1, 2), None), (3, 2, 1, D(2020, 1, 3), None),
             (4, 3, 2, D(2020, 6, 1), None), (5, 1, 0, D(2020, 1, 1), None)],
            "condition_occurrence_id long, person_id long, condition_concept_id long, condition_start_date date,"
            " condition_end_date date"),
        drug_exposure=frame(
            [(1, 20, D(2020, 3, 5), None), (1, 10, D(2020, 3, 9), None), (1, 10, D(2020, 3, 9), None),
             (1, 1, D(2021, 1, 1), None), (2, 10, D(2020, 3, 1), None), (2, 3, D(2020, 3, 11), None),
             (4, 99, D(2020, 3, 1), None), (9, 1, D(2020, 3, 1), None)],
            "person_id long, drug_concept_id long, drug_exposure_start_date date, drug_exposure_end_date date"),
        death=frame([(1, D(2020, 3, 9))], "person_id long, death_date date"),
        note_metadata=frame([("a", "r1"), ("a", "r1"), ("b", "shared"), ("c", None), ("d", "other"), ("e", "r1")],
                            "deid_note_key string, patientepicid string"),
        note_text=frame([("a", "Alpha. No beta"), ("b", "may use beta"), ("c", "alpha"), ("d", "alpha"), ("e", None)],
                        TEXT))


@pytest.fixture(scope="module")
def cohort(spark):
    return spark.createDataFrame([(i, D(2020, 3, 1), D(2020, 12, 31)) for i in (1, 2, 3)],
                                 "person_id long, start_date date, end_date date")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingredient_sources(tables):
    # People 2 and 3 share a record number. Exposures of people who are not in person don't count.
    assert rows(drugs.ingredient_sources(drugs.note_ingredients(tables), tables)) == [(1, 1, 2, 1), (2, 3, 2, 2)]


def test_treatment_transitions(tables, cohort):
    # Person 1 starts 2 after 4 days, then 1 after 4 more; person 2 starts 1 and 2 at once, then 3.
    assert rows(drugs.treatment_transitions(cohort, tables)) == [
        (0, 1, 1, 0.0), (0, 2, 2, 2.0), (1, 3, 1, 10.0), (2, 1, 1, 4.0), (2, 3, 1, 10.0)]


def test_mention_reliability(tables, cohort):
    study = drugs.StudyDefinition(keywords=("alpha", "beta"))
    got = {r.context: [str(v) for v in r[1:]] for r in
           drugs.mention_reliability(cohort, cohort.where("person_id < 3"), tables, study).collect()}
    assert got == {"affirmed": ["1", "1", "1", "100.00", "50.00"], "negated": ["1", "1", "1", "100.00", "50.00"],
                   "speculative": ["1", "2", "1", "50.00", "50.00"], "any": ["3", "3", "2", "66.67", "100.00"]}
    nobody = drugs.mention_reliability(cohort.limit(0), cohort.limit(0), tables, study).collect()
    assert {tuple(r[1:]) for r in nobody} == {(0, 0, 0, None, None)} and len(nobody) == 4


def test_comorbidity_profile(tables, cohort):
    got = rows(outcomes.comorbidity_profile(cohort, cohort.where("person_id = 1"), tables))
    # Person 1 has the source code of 2; person 2 has 1 (twice) and so the class above it.
    assert [r[:5] for r in got] == [(1, 0, 1, 0.0, 0.5), (2, 1, 0, 1.0, 0.0), (30, 0, 1, 0.0, 0.5)]
    assert got[0][5] == pytest.approx(-0.5 / 0.125 ** 0.5) and got[1][5] is None
    alone = outcomes.comorbidity_profile(cohort, cohort.limit(0), tables).where("concept_id = 1").first()
    assert (alone.exposed_share, alone.std_diff) == (None, None)
