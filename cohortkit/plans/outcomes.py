"""What happens to diagnosed people: matching, treatment, incidence, propensity and earlier diagnoses."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import age_band
from cohortkit.operators.joins import materialize
from cohortkit.operators.matching import match_controls
from cohortkit.operators.survival import kaplan_meier
from cohortkit.operators.vocabulary import code_ancestors, codeset_members
from cohortkit.plans.cohort import exposed_people, first_exposure_dates, observation_period_eras
from cohortkit.sources.tables import Tables
from cohortkit.spec import STUDY, StudyDefinition

FEMALE = 9101


def _first_diagnoses(tables: Tables, codesets: DataFrame, study: StudyDefinition) -> DataFrame:
    """(person_id, first_date): earliest diagnosis in the codeset, observed or not."""
    members = codeset_members(codesets, study.diagnosis_codeset)
    return (tables.condition_occurrence.select("person_id", F.col("condition_concept_id").alias("concept_id"),
                                               "condition_start_date")
            .join(members, "concept_id", "left_semi")
            .groupBy("person_id").agg(F.min("condition_start_date").alias("first_date")))


def matched_controls(cohort: DataFrame, tables: Tables, codesets: DataFrame,
                     study: StudyDefinition = STUDY) -> DataFrame:
    """(case_person_id, control_person_id, index_date): a control for each cohort person who can have one.

    Controls never had the diagnosis, share gender and birth year with their case
    and are observed on the day the case enters the cohort.
    """
    groups = ["gender_concept_id", "year_of_birth"]
    people = tables.person.select("person_id", *groups)
    cases = materialize(cohort.select("person_id", F.col("start_date").alias("index_date")).join(people, "person_id"))
    # Only people like a case matter, and only periods that hold some case's date.
    alike = (people.join(cases.select(*groups).distinct(), groups, "left_semi")
             .join(_first_diagnoses(tables, codesets, study), "person_id", "left_anti"))
    candidates = alike.join(observation_period_eras(tables), "person_id")
    pairs = match_controls(cases.withColumnRenamed("person_id", "case_id"),
                           candidates.withColumnRenamed("person_id", "control_id"), groups)
    return pairs.select(F.col("case_id").alias("case_person_id"), F.col("control_id").alias("control_person_id"),
                        "index_date")


def matching_report(cohort: DataFrame, matched: DataFrame) -> DataFrame:
    """One row: cases, matched_cases and unmatched_cases."""
    return cohort.select(F.count(F.lit(1)).alias("cases")).join(
        matched.select(F.count(F.lit(1)).alias("matched_cases"))).withColumn(
        "unmatched_cases", F.col("cases") - F.col("matched_cases"))


def time_to_treatment(cohort: DataFrame, tables: Tables, codesets: DataFrame,
                      study: StudyDefinition = STUDY) -> DataFrame:
    """(day, at_risk, treated, untreated_share): cohort people without a study drug over time.

    Follow-up starts with the diagnosis and ends with the first study-drug
    prescription, death or the end of the cohort period, whichever comes first; a
    prescription on the last day counts. People treated or dead before the
    diagnosis are left out.
    """
    deaths = tables.death.groupBy("person_id").agg(F.min("death_date").alias("death_date"))
    people = (cohort.join(first_exposure_dates(tables, codesets, study), "person_id", "left")
              .join(deaths, "person_id", "left")
              .where("not coalesce(first_exposure_date < start_date or death_date < start_date, false)"))
    last = F.least("end_date", "death_date", "first_exposure_date")
    follow_up = people.select(F.datediff(last, "start_date").alias("days"),
                              F.coalesce(F.col("first_exposure_date") == last, F.lit(False)).alias("event"))
    return kaplan_meier(follow_up).select("day", "at_risk", F.col("events").alias("treated"),
                                          F.col("share").alias("untreated_share"))


def incidence_rates(tables: Tables, codesets: DataFrame, study: StudyDefinition = STUDY) -> DataFrame:
    """New diagnoses per 1,000 person-years at risk, by calendar year, age band and gender.

    A person is at risk on each observed day up to the first diagnosis, which is a
    new case if it falls on such a day. Columns: year, age_range, gender_concept_id,
    days_at_risk, new_cases, rate. Missing and negative ages are 'UNKNOWN'.
    """
    spans = (observation_period_eras(tables).join(_first_diagnoses(tables, codesets, study), "person_id", "left")
             .where("first_date is null or start_date <= first_date")
             .withColumn("last", F.least("end_date", "first_date"))
             .withColumn("year", F.explode(F.sequence(F.year("start_date"), F.year("last")))))
    first = F.greatest("start_date", F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least("last", F.make_date("year", F.lit(12), F.lit(31)))
    yearly = spans.select("person_id", "year", (F.datediff(last, first) + 1).alias("days"),
                          F.coalesce(F.col("first_date").between(first, last), F.lit(False)).alias("new_case"))
    people = tables.person.select("person_id", "gender_concept_id", "year_of_birth")
    band = age_band(F.col("year") - F.col("year_of_birth"), unknown_label="UNKNOWN")
    return (yearly.join(people, "person_id").groupBy("year", band.alias("age_range"), "gender_concept_id")
            .agg(F.sum("days").alias("days_at_risk"), F.count_if("new_case").alias("new_cases"))
            .withColumn("rate", 1000 * F.col("new_cases") / (F.col("days_at_risk") / 365.25)))


def _earlier(cohort: DataFrame, events: DataFrame, date: str, name: str) -> DataFrame:
    """(person_id, name): ln(1 + n) for each person's n events before the cohort start, if any."""
    dated = events.select("person_id", F.col(date).alias("_date")).join(
        cohort.select("person_id", "start_date"), "person_id")
    return dated.where("_date < start_date").groupBy("person_id").agg(F.log1p(F.count(F.lit(1))).alias(name))


def propensity_scores(cohort: DataFrame, tables: Tables, codesets: DataFrame, model_path: str,
                      study: StudyDefinition = STUDY, penalty: float = 0.005) -> DataFrame:
    """(person_id, exposed, score, weight): each cohort person's chance of a study-drug prescription.

    A logistic regression on birth year (the mean where missing), being female, and
    the logarithms of the numbers of earlier diagnoses and prescriptions. It
    minimizes the mean log loss plus ``penalty`` times the squared coefficients of
    the scaled features. Weights are the exposed share over the score, or the
    other share over the rest, and make both groups alike. Where all or none are
    exposed there is nothing to learn: the score is that share and weights are 1.
    The fitted model is saved at ``model_path``, which must not exist yet.
    """
    features = ["birth_year", "female", "diagnoses", "prescriptions"]
    exposed = exposed_people(tables, codesets, study.drug_codeset).withColumn("exposed", F.lit(True))
    people = materialize(
        cohort.select("person_id")
        .join(tables.person.select("person_id", "year_of_birth",
                                   (F.col("gender_concept_id") == FEMALE).cast("double").alias("female")),
              "person_id", "left")
        .join(_earlier(cohort, tables.condition_occurrence, "condition_start_date", "diagnoses"), "person_id", "left")
        .join(_earlier(cohort, tables.drug_exposure, "drug_exposure_start_date", "prescriptions"), "person_id", "left")
        .join(exposed, "person_id", "left"))
    share, year = people.agg(F.avg(F.col("exposed").isNotNull().cast("double")), F.avg("year_of_birth")).first()
    people = people.select("person_id", F.coalesce("exposed", F.lit(False)).alias("exposed"),
                           F.coalesce("year_of_birth", F.lit(year or 0.0)).alias("birth_year"),
                           *[F.coalesce(c, F.lit(0.0)).alias(c) for c in features[1:]])
    if share in (None, 0.0, 1.0):
        return people.select("person_id", "exposed", F.lit(share).cast("double").alias("score"),
                             F.lit(1.0).alias("weight"))
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        people.withColumn("label", F.col("exposed").cast("double")))
    # Spark halves the squared coefficients, so the parameter is twice the penalty.
    model: LogisticRegressionModel = LogisticRegression(
        regParam=2 * penalty, elasticNetParam=0.0, standardization=True, maxIter=500, tol=1e-12).fit(vectors)
    model.write().save(model_path)
    score = vector_to_array("probability")[1]
    return model.transform(vectors).select("person_id", "exposed", score.alias("score")).withColumn(
        "weight", F.when(F.col("exposed"), share / F.col("score")).otherwise((1 - share) / (1 - F.col("score"))))


def comorbidity_profile(cohort: DataFrame, exposed: DataFrame, tables: Tables) -> DataFrame:
    """Earlier diagnoses of prescribed and other cohort people, at every level of the hierarchy.

    A person has a condition if a diagnosis before the cohort start is that
    condition, lies below it or maps to one that does. Columns: concept_id,
    exposed_persons, unexposed_persons, exposed_share, unexposed_share and
    std_diff, the difference of the shares in standard deviations (NULL where
    there is none). Shares of an empty group are NULL.
    """
    people = materialize(cohort.select("person_id", "start_date").join(
        exposed.select("person_id", F.lit(True).alias("_exposed")).distinct(), "person_id", "left")
        .select("person_id", "start_date", F.col("_exposed").isNotNull().alias("exposed")))
    taken, other = people.agg(F.count_if("exposed"), F.count_if(~F.col("exposed"))).first()
    # Codes are made distinct per person before and after they spread over the levels above them.
    had = (tables.condition_occurrence.select("person_id", F.col("condition_concept_id").alias("concept_id"),
                                              "condition_start_date")
           .join(people, "person_id").where("condition_start_date < start_date")
           .select("person_id", "exposed", "concept_id").distinct()
           .join(code_ancestors(tables.concept_ancestor, tables.concept_relationship), "concept_id")
           .select("person_id", "exposed", F.col("ancestor_id").alias("concept_id")).distinct())
    counts = had.groupBy("concept_id").agg(F.count_if("exposed").alias("exposed_persons"),
                                           F.count_if(~F.col("exposed")).alias("unexposed_persons"))
    p, q = F.col("exposed_share"), F.col("unexposed_share")
    spread = F.sqrt((p * (1 - p) + q * (1 - q)) / 2)
    return (counts.withColumn("exposed_share", F.col("exposed_persons") / F.lit(taken or None).cast("double"))
            .withColumn("unexposed_share", F.col("unexposed_persons") / F.lit(other or None).cast("double"))
            .withColumn("std_diff", F.when(spread > 0, (p - q) / spread)))
