"""Drugs in notes and prescriptions: who is said to take what, and in which order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import exact_percent
from cohortkit.operators.joins import bounded_broadcast, materialize
from cohortkit.operators.mentions import mention_contexts, named_concepts
from cohortkit.operators.notes import with_record_number
from cohortkit.operators.vocabulary import code_ancestors, valid_vocabulary
from cohortkit.sources.tables import Tables
from cohortkit.spec import STUDY, StudyDefinition

CONTEXTS = ("affirmed", "speculative", "negated")


def ingredients(tables: Tables) -> DataFrame:
    """The concepts that are drug ingredients, valid or not."""
    return tables.concept.where("concept_class_id = 'Ingredient'")


def note_ingredients(tables: Tables) -> DataFrame:
    """(deid_note_key, ingredient_concept_id): the valid ingredients that each note names."""
    found = named_concepts(tables.note_text, valid_vocabulary(ingredients(tables)))
    return found.withColumnRenamed("concept_id", "ingredient_concept_id")


def ingredient_sources(mentions: DataFrame, tables: Tables) -> DataFrame:
    """People with each ingredient in their notes, in their prescriptions, and in both.

    ``mentions`` are the rows of ``note_ingredients``. People are counted per
    record number before notes meet them, so a number that many people share
    adds one row per ingredient, not one per person and note.
    Columns: ingredient_concept_id, noted_persons, coded_persons, both_persons.
    """
    record, ingredient = "person_source_value", "ingredient_concept_id"
    people = tables.person.select("person_id", record)
    noted = materialize(tables.note_metadata.select("deid_note_key", F.col("patientepicid").alias(record))
                        .where(F.col(record).isNotNull())
                        .join(mentions, "deid_note_key").select(record, ingredient).distinct())
    holders = people.groupBy(record).agg(F.count(F.lit(1)).alias("_persons"))
    codes = code_ancestors(tables.concept_ancestor, tables.concept_relationship,
                           valid_vocabulary(ingredients(tables)))
    coded = (tables.drug_exposure.select("person_id", F.col("drug_concept_id").alias("concept_id")).distinct()
             .join(codes, "concept_id").select("person_id", F.col("ancestor_id").alias(ingredient)).distinct()
             .join(people, "person_id").groupBy(record, ingredient).agg(F.count(F.lit(1)).alias("_persons")))
    in_notes = noted.join(holders, record).groupBy(ingredient).agg(F.sum("_persons").alias("noted_persons"))
    in_codes = (coded.join(noted.withColumn("_noted", F.lit(True)), [record, ingredient], "left")
                .groupBy(ingredient).agg(F.sum("_persons").alias("coded_persons"),
                                         F.sum(F.when(F.col("_noted"), F.col("_persons"))).alias("both_persons")))
    return in_notes.join(in_codes, ingredient, "full").select(
        ingredient, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("noted_persons", "coded_persons", "both_persons")])


def mention_reliability(cohort: DataFrame, exposed: DataFrame, tables: Tables,
                        study: StudyDefinition = STUDY) -> DataFrame:
    """How well affirmed, speculative and negated mentions of a study drug agree with prescriptions.

    One row for each of these contexts and one for 'any'. Columns: context,
    mentions, persons, exposed_persons, precision_pct (the share of people with
    such a mention who have a prescription) and recall_pct (the share of people
    with a prescription who have such a mention).
    """
    record = "person_source_value"
    found = materialize(mention_contexts(tables.note_text, study.keywords))
    linked = materialize(with_record_number(cohort.select("person_id").distinct(), tables.person))
    # Each note of a record once, however often it was delivered.
    notes = materialize(tables.note_metadata.select("deid_note_key", F.col("patientepicid").alias(record))
                        .join(bounded_broadcast(found), "deid_note_key").distinct()
                        .join(linked.select(record).distinct(), record, "left_semi"))
    records = notes.groupBy(record).agg(*[F.max(c).alias(c) for c in CONTEXTS])
    people = (cohort.select("person_id").distinct()
              .join(linked.join(records, record).drop(record), "person_id", "left")
              .join(exposed.select("person_id", F.lit(True).alias("_exposed")).distinct(), "person_id", "left"))

    def by_context(rows: DataFrame, *others: str) -> DataFrame:
        """A row's mentions in each context and in any."""
        counts = [F.struct(F.lit(c).alias("context"), F.coalesce(F.col(c), F.lit(0)).alias("n")) for c in CONTEXTS]
        every = F.struct(F.lit("any").alias("context"),
                         sum((F.coalesce(F.col(c), F.lit(0)) for c in CONTEXTS), F.lit(0)).alias("n"))
        return rows.select(*others, F.inline(F.array(*counts, every)))

    once = notes.drop(record).distinct()
    mentions = by_context(once).groupBy("context").agg(F.sum("n").alias("mentions"))
    has, taken = F.col("n") > 0, F.col("_exposed").isNotNull()
    persons = by_context(people, "_exposed").groupBy("context").agg(
        F.count_if(has).alias("persons"), F.count_if(has & taken).alias("exposed_persons"),
        F.count_if(taken).alias("_all_exposed"))
    contexts = cohort.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in (*CONTEXTS, "any")])).alias("context"))
    return (contexts.join(mentions, "context", "left").join(persons, "context", "left")
            .select("context", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("mentions", "persons", "exposed_persons")],
                    exact_percent(F.col("exposed_persons"), F.col("persons")).alias("precision_pct"),
                    exact_percent(F.col("exposed_persons"), F.col("_all_exposed")).alias("recall_pct")))


def treatment_transitions(cohort: DataFrame, tables: Tables) -> DataFrame:
    """Which ingredient follows which after the diagnosis, over all drugs.

    An ingredient starts on the day of its first prescription within the cohort
    period. All that start on one day lead to all that start on the person's
    next such day; the first ones follow the diagnosis, which has the id 0.
    Columns: from_ingredient_id, to_ingredient_id, persons, mean_days.
    """
    codes = code_ancestors(tables.concept_ancestor, tables.concept_relationship, ingredients(tables))
    starts = (tables.drug_exposure.select("person_id", F.col("drug_concept_id").alias("concept_id"),
                                          F.col("drug_exposure_start_date").alias("date"))
              .join(cohort.select("person_id", "start_date", "end_date"), "person_id")
              .where("date between start_date and end_date")
              .join(codes, "concept_id")
              .groupBy("person_id", "ancestor_id")
              .agg(F.min("date").alias("date"), F.min("start_date").alias("start_date")))
    # A person's days hold each ingredient once, so these lists are no longer than the vocabulary's.
    days = starts.groupBy("person_id", "date").agg(F.collect_list("ancestor_id").alias("to"),
                                                   F.min("start_date").alias("start_date"))
    person = Window.partitionBy("person_id").orderBy("date")
    steps = days.select("to", F.coalesce(F.lag("to").over(person), F.array(F.lit(0).cast("long"))).alias("from"),
                        F.datediff("date", F.coalesce(F.lag("date").over(person), "start_date")).alias("days"))
    return (steps.select("to", "days", F.explode("from").alias("from_ingredient_id"))
            .select("from_ingredient_id", F.explode("to").alias("to_ingredient_id"), "days")
            .groupBy("from_ingredient_id", "to_ingredient_id")
            .agg(F.count(F.lit(1)).alias("persons"), F.avg("days").alias("mean_days")))
