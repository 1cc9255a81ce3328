"""Declared schemas of the input tables.

Each input has a *declared* schema: the columns the study depends on, their
types and whether NULL is allowed. Validation rejects rows that break it.
Some jobs also use further columns of the same tables (validity dates,
drug exposure dates, note load times); those are listed as optional extras
and are always nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, STRING, DATE, TIMESTAMP, DOUBLE = (
    T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType(),
    T.DoubleType())


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Columns each input table must provide: (name, type, nullable).
DECLARED: dict[str, T.StructType] = {
    "concept": _struct(
        ("concept_id", LONG, False),
        ("invalid_reason", STRING, True),
    ),
    "concept_ancestor": _struct(
        ("ancestor_concept_id", LONG, False),
        ("descendant_concept_id", LONG, False),
    ),
    "concept_relationship": _struct(
        ("concept_id_1", LONG, False),
        ("concept_id_2", LONG, False),
        ("relationship_id", STRING, False),
        ("invalid_reason", STRING, True),
    ),
    "person": _struct(
        ("person_id", LONG, False),
        ("person_source_value", STRING, True),
        ("year_of_birth", INT, True),
    ),
    "observation_period": _struct(
        ("person_id", LONG, False),
        ("observation_period_start_date", DATE, False),
        ("observation_period_end_date", DATE, False),
    ),
    "condition_occurrence": _struct(
        ("condition_occurrence_id", LONG, False),
        ("person_id", LONG, False),
        ("condition_concept_id", LONG, False),
        ("condition_start_date", DATE, False),
        ("condition_end_date", DATE, True),
        ("visit_occurrence_id", LONG, True),
    ),
    "drug_exposure": _struct(
        ("person_id", LONG, False),
        ("drug_concept_id", LONG, False),
    ),
    "note_metadata": _struct(
        ("deid_note_key", STRING, False),
        ("patientepicid", STRING, False),
        ("deid_service_date", DATE, True),
        ("note_type", STRING, True),
    ),
    "note_text": _struct(
        ("deid_note_key", STRING, False),
        ("note_text", STRING, True),
    ),
}

# Further columns some jobs read when the table has them (always nullable).
EXTRAS: dict[str, T.StructType] = {
    "concept": _struct(
        ("concept_name", STRING, True),
        ("concept_class_id", STRING, True),
        ("domain_id", STRING, True),
        ("vocabulary_id", STRING, True),
        ("standard_concept", STRING, True),
        ("valid_start_date", DATE, True),
        ("valid_end_date", DATE, True),
    ),
    "concept_ancestor": _struct(
        ("min_levels_of_separation", INT, True),
        ("max_levels_of_separation", INT, True),
    ),
    "concept_relationship": _struct(
        ("valid_start_date", DATE, True),
        ("valid_end_date", DATE, True),
    ),
    "person": _struct(("gender_concept_id", LONG, True)),
    "observation_period": _struct(("observation_period_id", LONG, True)),
    "condition_occurrence": _struct(),
    "drug_exposure": _struct(
        ("drug_exposure_id", LONG, True),
        ("drug_exposure_start_date", DATE, True),
        ("drug_exposure_end_date", DATE, True),
        ("days_supply", INT, True),
        ("quantity", DOUBLE, True),
        ("visit_occurrence_id", LONG, True),
    ),
    "note_metadata": _struct(("loaded_at", TIMESTAMP, True)),
    "note_text": _struct(),
}

INPUT_TABLES = tuple(DECLARED)

# Tables that only some analyses read; validation leaves them out.
FURTHER: dict[str, T.StructType] = {
    "death": _struct(
        ("person_id", LONG, False),
        ("death_date", DATE, False),
    ),
}

# Intermediate and output shapes.
CODESET_SCHEMA = _struct(("codeset_id", INT, False), ("concept_id", LONG, False))
COHORT_SCHEMA = _struct(("person_id", LONG, True), ("start_date", DATE, True),
                        ("end_date", DATE, True))
NOTE_EXTRACT_SCHEMA = _struct(
    ("person_id", LONG, True),
    ("person_source_value", STRING, True),
    ("cohort_start_date", DATE, True),
    ("cohort_end_date", DATE, True),
    ("deid_note_key", STRING, True),
    ("note_type", STRING, True),
    ("deid_service_date", DATE, True),
    ("note_text", STRING, True),
)
NOTE_TEXT_SCHEMA = _struct(("deid_note_key", STRING, True), ("note_text", STRING, True))
