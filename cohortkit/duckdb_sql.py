"""Plain-SQL statements of what the jobs return, for checking them in DuckDB.

Each constant is a complete DuckDB query over the input tables registered
as views under their own names. They are written for clarity rather than
speed: windows over whole persons, direct joins and brute-force lookups.
The tests run them beside the Spark jobs and compare the rows.
"""

from __future__ import annotations

# --------------------------------------------------------------- shared steps

_CODESETS = """
seeds AS (
    SELECT * FROM (VALUES (0, 4100424::BIGINT), (1, 1190001::BIGINT), (1, 1190002::BIGINT))
        AS t(codeset_id, concept_id)
),
present AS (
    SELECT DISTINCT codeset_id, concept_id FROM seeds
    WHERE concept_id IN (SELECT concept_id FROM concept)
),
descendants AS (
    SELECT DISTINCT s.codeset_id, ca.descendant_concept_id AS concept_id
    FROM seeds s
    JOIN concept_ancestor ca ON ca.ancestor_concept_id = s.concept_id
    JOIN concept c ON c.concept_id = ca.descendant_concept_id AND c.invalid_reason IS NULL
),
targets AS (SELECT * FROM present UNION SELECT * FROM descendants),
mapped AS (
    SELECT DISTINCT t.codeset_id, cr.concept_id_1 AS concept_id
    FROM targets t
    JOIN concept_relationship cr
      ON cr.concept_id_2 = t.concept_id AND cr.relationship_id = 'Maps to'
     AND cr.invalid_reason IS NULL
),
codesets AS (
    SELECT CAST(codeset_id AS INTEGER) AS codeset_id, CAST(concept_id AS BIGINT) AS concept_id
    FROM (SELECT * FROM targets UNION SELECT * FROM mapped)
)"""

_EVENTS = _CODESETS + """,
events AS (
    SELECT condition_occurrence_id AS event_id, person_id, condition_concept_id AS concept_id,
           condition_start_date AS start_date,
           COALESCE(condition_end_date, condition_start_date + 1) AS end_date,
           visit_occurrence_id
    FROM condition_occurrence
),
dx_events AS (
    SELECT * FROM events
    WHERE concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 0)
),
observed AS (
    SELECT e.*, op.observation_period_start_date AS op_start_date,
           op.observation_period_end_date AS op_end_date
    FROM dx_events e
    JOIN observation_period op
      ON op.person_id = e.person_id
     AND op.observation_period_start_date <= e.start_date
     AND e.start_date <= op.observation_period_end_date
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY person_id
                                 ORDER BY start_date, event_id, op_start_date, op_end_date) AS rn
    FROM observed
),
first_ev AS (SELECT * FROM numbered WHERE rn = 1),
cohort AS (SELECT person_id, start_date, op_end_date AS end_date FROM first_ev)"""

_NOTES = _EVENTS + """,
linked AS (
    SELECT c.person_id, p.person_source_value, m.deid_note_key, m.deid_service_date,
           m.note_type, t.note_text, c.start_date AS cohort_start_date,
           c.end_date AS cohort_end_date
    FROM cohort c
    JOIN person p ON p.person_id = c.person_id
    JOIN note_metadata m ON m.patientepicid = p.person_source_value
    JOIN note_text t ON t.deid_note_key = m.deid_note_key
),
in_period AS (
    SELECT * FROM linked
    WHERE deid_service_date BETWEEN cohort_start_date AND cohort_end_date
),
mentions_all AS (
    SELECT DISTINCT person_id FROM linked
    WHERE contains(lower(note_text), 'zentrolix') OR contains(lower(note_text), 'quorvadine')
),
sampled AS (
    SELECT * FROM cohort ORDER BY md5('42:' || CAST(person_id AS VARCHAR)), person_id LIMIT 200
),
mentions_sampled AS (
    SELECT * FROM mentions_all WHERE person_id IN (SELECT person_id FROM sampled)
)"""

_DRUG_PEOPLE = """,
exposed_people AS (
    SELECT DISTINCT person_id FROM drug_exposure
    WHERE drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 1)
),
noted_people AS (
    SELECT DISTINCT p.person_id FROM person p
    JOIN note_metadata m ON m.patientepicid = p.person_source_value
    JOIN note_text t ON t.deid_note_key = m.deid_note_key
)"""


def _band(age: str) -> str:
    bands = " ".join(f"WHEN {age} BETWEEN {lo} AND {lo + 9} THEN '{lo}-{lo + 9}'"
                     for lo in range(0, 70, 10))
    return f"CASE {bands} ELSE '70+' END"


def _pct(count: str, total: str, factor: str = "1") -> str:
    return (f"CAST(CAST((20000 * {factor} * {count} + {total}) // (2 * {total}) AS DECIMAL(9,0))"
            f" * 0.01 AS DECIMAL(5,2))")


def _age_table(mention_cte: str, fanout: bool = False) -> str:
    factor = "(SELECT count(DISTINCT cohort_name) FROM members)" if fanout else "1"
    return "WITH " + _NOTES + f""",
members AS (
    SELECT person_id, 'Full Cohort' AS cohort_name FROM cohort
    UNION ALL SELECT person_id, 'Pattern Match Cohort' FROM {mention_cte}
),
totals AS (SELECT cohort_name, count(person_id) AS total FROM members GROUP BY cohort_name),
banded AS (
    SELECT m.cohort_name, {_band('2025 - p.year_of_birth')} AS age_range
    FROM members m JOIN person p ON p.person_id = m.person_id
),
counts AS (
    SELECT age_range,
           count(*) FILTER (WHERE cohort_name = 'Full Cohort') AS fc,
           count(*) FILTER (WHERE cohort_name = 'Pattern Match Cohort') AS pc,
           (SELECT total FROM totals WHERE cohort_name = 'Full Cohort') AS ft,
           (SELECT total FROM totals WHERE cohort_name = 'Pattern Match Cohort') AS pt
    FROM banded GROUP BY age_range
)
SELECT age_range, {_pct('fc', 'ft', factor)} AS full_cohort_pct,
       {_pct('pc', 'pt', factor)} AS pattern_match_cohort_pct
FROM counts"""


def _eras(intervals: str, gap: int, with_count: bool = False) -> str:
    count = ", count(*) AS exposures" if with_count else ""
    return f"""
iv AS ({intervals}),
w AS (
    SELECT *, max(end_date) OVER (PARTITION BY person_id ORDER BY start_date, end_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM iv
),
f AS (
    SELECT *, CASE WHEN prev_end IS NULL OR start_date > prev_end + {gap} THEN 1 ELSE 0 END AS brk
    FROM w
),
g AS (
    SELECT *, sum(brk) OVER (PARTITION BY person_id ORDER BY start_date, end_date
                             ROWS UNBOUNDED PRECEDING) AS era
    FROM f
),
eras AS (
    SELECT person_id, min(start_date) AS start_date, max(end_date) AS end_date{count}
    FROM g GROUP BY person_id, era
)"""


_DX_INTERVALS = ("SELECT person_id, start_date, end_date FROM dx_events "
                 "WHERE end_date >= start_date")

_BOUNDARIES = """,
bounds AS (
    SELECT person_id, start_date AS event_date, -1 AS event_type FROM iv
    UNION ALL SELECT person_id, end_date + 30, 1 FROM iv
),
balances AS (
    SELECT person_id, event_date, CAST(event_type AS INTEGER) AS event_type,
           sum(event_type) OVER (PARTITION BY person_id ORDER BY event_date, event_type
                                 ROWS UNBOUNDED PRECEDING) AS balance
    FROM bounds
),
era_ends AS (SELECT DISTINCT person_id, event_date FROM balances WHERE event_type = 1 AND balance = 0),
next_ends AS (
    SELECT s.person_id, s.start_date, min(b.event_date) AS padded_end
    FROM (SELECT DISTINCT person_id, start_date FROM iv) s
    JOIN era_ends b ON b.person_id = s.person_id AND b.event_date >= s.start_date
    GROUP BY s.person_id, s.start_date
)"""

# --------------------------------------------------------------- statements

RESOLVE_CONCEPT_SETS = "WITH " + _CODESETS + "\nSELECT codeset_id, concept_id FROM codesets"

SEED_CONCEPTS = """
SELECT DISTINCT concept_id FROM concept
WHERE concept_id IN (4100424, 1190001, 1190002, 4100424, 999999999)"""

VALID_VOCABULARY = """
SELECT concept_id_1, concept_id_2, relationship_id, valid_start_date, valid_end_date,
       invalid_reason
FROM concept_relationship WHERE relationship_id = 'Maps to' AND invalid_reason IS NULL"""

EXPAND_DESCENDANTS = "WITH " + _CODESETS + "\nSELECT concept_id FROM descendants WHERE codeset_id = 0"

EXPAND_MAPPED = "WITH " + _CODESETS + "\nSELECT concept_id FROM mapped WHERE codeset_id = 0"

UNION_CONCEPTS = ("WITH " + _CODESETS
                  + "\nSELECT concept_id FROM codesets WHERE codeset_id = 0")

CODESET_SIZES = "WITH " + _CODESETS + """
SELECT s.codeset_id, count(DISTINCT s.concept_id) AS concepts,
       CASE s.codeset_id
         WHEN 0 THEN (SELECT count(*) FROM condition_occurrence
                      WHERE condition_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 0))
         ELSE (SELECT count(*) FROM drug_exposure
               WHERE drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 1)) END AS events,
       CASE s.codeset_id
         WHEN 0 THEN (SELECT count(DISTINCT person_id) FROM condition_occurrence
                      WHERE condition_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 0))
         ELSE (SELECT count(DISTINCT person_id) FROM drug_exposure
               WHERE drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 1)) END AS persons
FROM codesets s GROUP BY s.codeset_id"""

SCAN_TABLE = """
SELECT condition_occurrence_id, person_id, condition_concept_id, condition_start_date,
       condition_end_date, visit_occurrence_id FROM condition_occurrence"""

NORMALIZE_EVENTS = "WITH " + _EVENTS + "\nSELECT * FROM events"

EVENTS_IN_CODESET = "WITH " + _EVENTS + "\nSELECT * FROM dx_events"

ATTACH_OBSERVATION_PERIOD = "WITH " + _EVENTS + "\nSELECT * FROM observed"

REQUIRE_OBSERVATION = "WITH " + _EVENTS + """
SELECT * FROM observed WHERE op_start_date + 180 <= start_date AND start_date + 30 <= op_end_date"""

FIRST_EVENT = "WITH " + _EVENTS + """
SELECT person_id, event_id AS source_event_id, start_date, end_date, op_start_date, op_end_date,
       visit_occurrence_id FROM first_ev"""

NUMBER_EVENTS = "WITH " + _EVENTS + """
SELECT event_id, person_id, start_date, end_date, op_start_date, op_end_date, rn AS ordinal
FROM numbered"""

PRIMARY_EVENTS = "WITH " + _EVENTS + """
SELECT CAST(1 AS BIGINT) AS event_id, person_id, start_date, end_date, op_start_date, op_end_date,
       visit_occurrence_id FROM first_ev"""

BUILD_COHORT = "WITH " + _EVENTS + "\nSELECT * FROM cohort"

EXIT_CANDIDATES = "WITH " + _EVENTS + """
SELECT DISTINCT person_id, CAST(1 AS BIGINT) AS event_id, start_date, candidate_end FROM (
    SELECT person_id, start_date, op_end_date AS candidate_end FROM first_ev
    UNION ALL SELECT person_id, start_date, end_date FROM first_ev
) WHERE candidate_end >= start_date"""

EARLIEST_EXIT = "WITH " + _EVENTS + """
SELECT person_id, CAST(1 AS BIGINT) AS event_id, start_date, min(candidate_end) AS end_date FROM (
    SELECT person_id, start_date, op_end_date AS candidate_end FROM first_ev
    UNION ALL SELECT person_id, start_date, end_date FROM first_ev
) WHERE candidate_end >= start_date GROUP BY person_id, start_date"""

ALL_EVENTS_ERA_COHORT = "WITH " + _EVENTS + "," + _eras(
    "SELECT person_id, start_date, op_end_date AS end_date FROM observed", 30) + """
SELECT person_id, start_date, end_date FROM eras"""

COLLAPSE_ERAS = "WITH " + _EVENTS + "," + _eras(_DX_INTERVALS, 30) + """
SELECT person_id, start_date, end_date FROM eras"""

OBSERVATION_PERIOD_ERAS = "WITH " + _eras(
    "SELECT person_id, observation_period_start_date AS start_date, "
    "observation_period_end_date AS end_date FROM observation_period "
    "WHERE observation_period_start_date <= observation_period_end_date", 0) + """
SELECT person_id, start_date, end_date FROM eras"""

DRUG_ERAS = "WITH " + _CODESETS + "," + _eras(
    "SELECT person_id, drug_exposure_start_date AS start_date, "
    "COALESCE(drug_exposure_end_date, drug_exposure_start_date + 1) AS end_date "
    "FROM drug_exposure WHERE drug_concept_id IN "
    "(SELECT concept_id FROM codesets WHERE codeset_id = 1) "
    "AND COALESCE(drug_exposure_end_date, drug_exposure_start_date + 1) >= drug_exposure_start_date",
    30, with_count=True) + """
SELECT person_id, start_date, end_date, exposures FROM eras"""

INTERVAL_BOUNDARIES = ("WITH " + _EVENTS + ",\niv AS (" + _DX_INTERVALS + ")" + _BOUNDARIES
                       + "\nSELECT person_id, event_date, CAST(event_type AS INTEGER) AS event_type"
                       " FROM bounds")

INTERVAL_BALANCE = ("WITH " + _EVENTS + ",\niv AS (" + _DX_INTERVALS + ")" + _BOUNDARIES
                    + "\nSELECT person_id, event_date, event_type, balance FROM balances")

NEXT_BOUNDARY = ("WITH " + _EVENTS + ",\niv AS (" + _DX_INTERVALS + ")" + _BOUNDARIES
                 + "\nSELECT person_id, start_date, padded_end FROM next_ends")

ERA_BOUNDS = ("WITH " + _EVENTS + ",\niv AS (" + _DX_INTERVALS + ")" + _BOUNDARIES + """
SELECT person_id, min(start_date) AS start_date, padded_end - 30 AS end_date
FROM next_ends GROUP BY person_id, padded_end""")

_RULES = "WITH " + _EVENTS + _DRUG_PEOPLE + """,
hits AS (
    SELECT person_id, CAST(0 AS BIGINT) AS rule_id FROM first_ev
    WHERE person_id IN (SELECT person_id FROM exposed_people)
    UNION ALL
    SELECT person_id, CAST(1 AS BIGINT) FROM first_ev
    WHERE person_id IN (SELECT person_id FROM noted_people)
),
masks AS (
    SELECT f.person_id, COALESCE(sum(CAST(1 AS BIGINT) << CAST(h.rule_id AS INTEGER)), 0) AS mask
    FROM first_ev f LEFT JOIN hits h ON h.person_id = f.person_id GROUP BY f.person_id
)"""

ATTACH_RULE_HITS = _RULES + """
SELECT f.person_id, CAST(1 AS BIGINT) AS event_id, h.rule_id AS inclusion_rule_id
FROM first_ev f LEFT JOIN hits h ON h.person_id = f.person_id"""

INCLUSION_MASK = _RULES + """
SELECT person_id, CAST(1 AS BIGINT) AS event_id, CAST(mask AS BIGINT) AS inclusion_rule_mask
FROM masks"""

FIRST_INCLUDED_EVENT = _RULES + """
SELECT person_id, event_id AS source_event_id, start_date, end_date, op_start_date, op_end_date
FROM first_ev WHERE person_id IN (SELECT person_id FROM masks WHERE mask & 1 = 1)"""

APPLY_INCLUSION_RULES = _RULES + """
SELECT CAST(1 AS BIGINT) AS event_id, person_id, start_date, end_date, op_start_date, op_end_date
FROM first_ev WHERE person_id IN (SELECT person_id FROM masks WHERE mask & 3 = 3)"""

COHORT_WITH_RULES_AND_WINDOW = "WITH " + _EVENTS + _DRUG_PEOPLE + """,
windowed AS (
    SELECT *, row_number() OVER (PARTITION BY person_id
                                 ORDER BY start_date, event_id, op_start_date, op_end_date) AS wn
    FROM observed
    WHERE op_start_date + 180 <= start_date AND start_date + 30 <= op_end_date
)
SELECT person_id, start_date, op_end_date AS end_date FROM windowed
WHERE wn = 1 AND person_id IN (SELECT person_id FROM exposed_people)
  AND person_id IN (SELECT person_id FROM noted_people)"""

EXPOSED_COHORT = "WITH " + _EVENTS + _DRUG_PEOPLE + """
SELECT * FROM cohort WHERE person_id IN (SELECT person_id FROM exposed_people)"""

COHORT_ATTRITION = "WITH " + _EVENTS + _DRUG_PEOPLE + """
SELECT 1 AS step, 'all_conditions' AS stage, count(*) AS rows, count(DISTINCT person_id) AS persons
FROM condition_occurrence
UNION ALL SELECT 2, 'codeset_events', count(*), count(DISTINCT person_id) FROM dx_events
UNION ALL SELECT 3, 'observed_pairs', count(*), count(DISTINCT person_id) FROM observed
UNION ALL SELECT 4, 'cohort', count(*), count(DISTINCT person_id) FROM cohort
UNION ALL SELECT 5, 'exposed', count(*), count(DISTINCT person_id) FROM cohort
          WHERE person_id IN (SELECT person_id FROM exposed_people)"""

OBSERVATION_WINDOW_SENSITIVITY = "WITH " + _EVENTS + f""",
windows AS (
    SELECT * FROM (VALUES (0, 0), (30, 0), (90, 0), (180, 0), (365, 0),
                          (0, 30), (30, 30), (90, 30), (180, 30), (365, 30))
        AS t(prior_days, post_days)
),
total AS (SELECT count(DISTINCT person_id) AS n FROM observed),
counted AS (
    SELECT w.prior_days, w.post_days,
           (SELECT count(DISTINCT o.person_id) FROM observed o
            WHERE o.op_start_date + w.prior_days <= o.start_date
              AND o.start_date + w.post_days <= o.op_end_date) AS persons
    FROM windows w
)
SELECT CAST(prior_days AS INTEGER), CAST(post_days AS INTEGER), CAST(persons AS BIGINT),
       CASE WHEN n > 0 THEN {_pct('persons', 'n')} END
FROM counted, total"""

SAMPLE_PATIENTS = "WITH " + _NOTES + "\nSELECT * FROM sampled"

LINK_NOTES = "WITH " + _NOTES + """
SELECT person_id, person_source_value, deid_note_key, deid_service_date, note_type, note_text
FROM linked"""

NOTES_IN_PERIOD = "WITH " + _EVENTS + """
SELECT c.person_id, c.start_date AS cohort_start_date, c.end_date AS cohort_end_date,
       m.deid_note_key, m.deid_service_date, m.note_type
FROM cohort c
JOIN person p ON p.person_id = c.person_id
JOIN note_metadata m ON m.patientepicid = p.person_source_value
WHERE m.deid_service_date BETWEEN c.start_date AND c.end_date"""

COHORT_NOTES = "WITH " + _NOTES + """
SELECT person_id, person_source_value, cohort_start_date, cohort_end_date, deid_note_key,
       note_type, deid_service_date, note_text
FROM in_period"""

PREVIEW_NOTES = COHORT_NOTES + """
ORDER BY deid_note_key NULLS FIRST, person_id NULLS FIRST, deid_service_date NULLS FIRST,
         note_type NULLS FIRST, note_text NULLS FIRST
LIMIT 200"""

SAMPLE_NOTES = "WITH " + _NOTES + """,
chosen AS (
    SELECT deid_note_key FROM (SELECT DISTINCT deid_note_key FROM in_period)
    ORDER BY md5('42:' || deid_note_key), deid_note_key LIMIT 200
)
SELECT person_id, person_source_value, cohort_start_date, cohort_end_date, deid_note_key,
       note_type, deid_service_date, note_text
FROM in_period WHERE deid_note_key IN (SELECT deid_note_key FROM chosen)"""

DISTINCT_IDS = "WITH " + _NOTES + "\nSELECT DISTINCT person_id FROM linked"

MENTION_COHORT = "WITH " + _NOTES + "\nSELECT person_id FROM mentions_sampled"

MENTION_COHORT_UNSAMPLED = "WITH " + _NOTES + "\nSELECT person_id FROM mentions_all"

MENTION_COHORT_CASE_SENSITIVE = "WITH " + _NOTES + """
SELECT DISTINCT person_id FROM linked
WHERE contains(note_text, 'zentrolix') OR contains(note_text, 'quorvadine')"""

MATCH_KEYWORDS = """
SELECT deid_note_key, note_text FROM note_text
WHERE contains(lower(note_text), 'zentrolix') OR contains(lower(note_text), 'quorvadine')"""

KEYWORD_HITS = """
SELECT deid_note_key, keyword, max(len(string_split(lower(note_text), keyword)) - 1) AS occurrences
FROM note_text, (VALUES ('zentrolix'), ('quorvadine')) AS k(keyword)
WHERE contains(lower(note_text), keyword)
GROUP BY deid_note_key, keyword"""

COHORT_NOTE_MENTIONS = "WITH " + _NOTES + """
SELECT person_id, deid_note_key, min(deid_service_date) AS first_service_date FROM in_period
WHERE contains(lower(note_text), 'zentrolix') OR contains(lower(note_text), 'quorvadine')
GROUP BY person_id, deid_note_key"""

_MEMBERS = "WITH " + _NOTES + """,
members AS (
    SELECT person_id, 'Full Cohort' AS cohort_name FROM cohort
    UNION ALL SELECT person_id, 'Pattern Match Cohort' FROM mentions_sampled
)"""

LABEL_COHORTS = _MEMBERS + "\nSELECT person_id, cohort_name FROM members"

COHORT_TOTALS = _MEMBERS + """
SELECT cohort_name, count(person_id) AS total_patients FROM members GROUP BY cohort_name"""

ATTACH_DEMOGRAPHICS = _MEMBERS + """
SELECT m.person_id, m.cohort_name, p.year_of_birth FROM members m JOIN person p USING (person_id)"""

AGE_BAND = f"""
SELECT person_id, CAST(2025 - year_of_birth AS INTEGER) AS age,
       {_band('2025 - year_of_birth')} AS age_range
FROM person"""

_COUNTS = _MEMBERS + f""",
banded AS (
    SELECT m.cohort_name, {_band('2025 - p.year_of_birth')} AS age_range
    FROM members m JOIN person p ON p.person_id = m.person_id
)"""

PIVOT_COUNTS = _COUNTS + """
SELECT age_range, count(*) FILTER (WHERE cohort_name = 'Full Cohort') AS full_count,
       count(*) FILTER (WHERE cohort_name = 'Pattern Match Cohort') AS pattern_count
FROM banded GROUP BY age_range"""

ATTACH_TOTALS = _COUNTS + """
SELECT age_range, count(*) FILTER (WHERE cohort_name = 'Full Cohort') AS full_count,
       count(*) FILTER (WHERE cohort_name = 'Pattern Match Cohort') AS pattern_count,
       (SELECT nullif(count(person_id), 0) FROM members WHERE cohort_name = 'Full Cohort') AS full_total,
       (SELECT nullif(count(person_id), 0) FROM members
        WHERE cohort_name = 'Pattern Match Cohort') AS pattern_total
FROM banded GROUP BY age_range"""

AGE_TABLE = _age_table("mentions_sampled")

PERCENT_OF_COHORT = AGE_TABLE

AGE_TABLE_FANOUT_COMPAT = _age_table("mentions_sampled", fanout=True)

AGE_TABLE_UNSAMPLED = _age_table("mentions_all")

ORDER_REPORT = f"""
WITH report AS ({AGE_TABLE})
SELECT CAST(row_number() OVER (ORDER BY CAST(regexp_extract(age_range, '^(\\d+)', 1) AS INTEGER))
            AS INTEGER) AS position, age_range, full_cohort_pct, pattern_match_cohort_pct
FROM report"""

COMPARE_SOURCES = "WITH " + _NOTES + _DRUG_PEOPLE + f""",
groups AS (
    SELECT DISTINCT person_id, 'full' AS cohort_name, 'full' AS base FROM cohort
    UNION ALL SELECT DISTINCT person_id, 'exposed', 'full' FROM cohort
              WHERE person_id IN (SELECT person_id FROM exposed_people)
    UNION ALL SELECT DISTINCT person_id, 'sample', 'full' FROM sampled
    UNION ALL SELECT DISTINCT person_id, 'mention', 'sample' FROM mentions_sampled
),
sizes AS (SELECT cohort_name, any_value(base) AS base, count(*) AS members
          FROM groups GROUP BY cohort_name),
banded AS (
    SELECT g.cohort_name, {_band('2025 - p.year_of_birth')} AS age_range, count(*) AS band_count
    FROM groups g JOIN person p ON p.person_id = g.person_id GROUP BY 1, 2
)
SELECT b.cohort_name, b.age_range, s.members, bs.members AS base_members, b.band_count,
       {_pct('b.band_count', 's.members')} AS band_pct
FROM banded b JOIN sizes s ON s.cohort_name = b.cohort_name
JOIN sizes bs ON bs.cohort_name = s.base"""

SOURCE_AGREEMENT = "WITH " + _NOTES + _DRUG_PEOPLE + """
SELECT person_id IN (SELECT person_id FROM exposed_people) AS exposed,
       person_id IN (SELECT person_id FROM mentions_all) AS mentioned,
       count(*) AS persons
FROM (SELECT DISTINCT person_id FROM cohort) GROUP BY 1, 2"""

CURRENT_NOTE_VERSIONS = """
SELECT deid_note_key, patientepicid, deid_service_date, note_type, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY deid_note_key
                                 ORDER BY loaded_at DESC, patientepicid NULLS FIRST,
                                          deid_service_date NULLS FIRST, note_type NULLS FIRST) AS rn
    FROM note_metadata
) WHERE rn = 1"""

COHORT_NOTES_CURRENT_VERSIONS = "WITH " + _EVENTS + """,
current_meta AS (""" + CURRENT_NOTE_VERSIONS + """
),
text_once AS (
    SELECT deid_note_key, min(note_text) AS note_text FROM note_text GROUP BY deid_note_key
)
SELECT c.person_id, p.person_source_value, c.start_date AS cohort_start_date,
       c.end_date AS cohort_end_date, m.deid_note_key, m.note_type, m.deid_service_date,
       t.note_text
FROM cohort c
JOIN person p ON p.person_id = c.person_id
JOIN current_meta m ON m.patientepicid = p.person_source_value
JOIN text_once t ON t.deid_note_key = m.deid_note_key
WHERE m.deid_service_date BETWEEN c.start_date AND c.end_date"""

VALIDATE_INPUTS = """
SELECT 'concept' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE concept_id IS NOT NULL) AS rows_accepted,
       count(*) FILTER (WHERE concept_id IS NULL) AS rows_rejected FROM concept
UNION ALL SELECT 'concept_ancestor', count(*),
       count(*) FILTER (WHERE ancestor_concept_id IS NOT NULL AND descendant_concept_id IS NOT NULL),
       count(*) FILTER (WHERE ancestor_concept_id IS NULL OR descendant_concept_id IS NULL)
       FROM concept_ancestor
UNION ALL SELECT 'concept_relationship', count(*),
       count(*) FILTER (WHERE concept_id_1 IS NOT NULL AND concept_id_2 IS NOT NULL
                        AND relationship_id IS NOT NULL),
       count(*) FILTER (WHERE concept_id_1 IS NULL OR concept_id_2 IS NULL OR relationship_id IS NULL)
       FROM concept_relationship
UNION ALL SELECT 'person', count(*), count(*) FILTER (WHERE person_id IS NOT NULL),
       count(*) FILTER (WHERE person_id IS NULL) FROM person
UNION ALL SELECT 'observation_period', count(*),
       count(*) FILTER (WHERE person_id IS NOT NULL AND observation_period_start_date IS NOT NULL
                        AND observation_period_end_date IS NOT NULL),
       count(*) FILTER (WHERE person_id IS NULL OR observation_period_start_date IS NULL
                        OR observation_period_end_date IS NULL) FROM observation_period
UNION ALL SELECT 'condition_occurrence', count(*),
       count(*) FILTER (WHERE condition_occurrence_id IS NOT NULL AND person_id IS NOT NULL
                        AND condition_concept_id IS NOT NULL AND condition_start_date IS NOT NULL),
       count(*) FILTER (WHERE condition_occurrence_id IS NULL OR person_id IS NULL
                        OR condition_concept_id IS NULL OR condition_start_date IS NULL)
       FROM condition_occurrence
UNION ALL SELECT 'drug_exposure', count(*),
       count(*) FILTER (WHERE person_id IS NOT NULL AND drug_concept_id IS NOT NULL),
       count(*) FILTER (WHERE person_id IS NULL OR drug_concept_id IS NULL) FROM drug_exposure
UNION ALL SELECT 'note_metadata', count(*),
       count(*) FILTER (WHERE deid_note_key IS NOT NULL AND patientepicid IS NOT NULL),
       count(*) FILTER (WHERE deid_note_key IS NULL OR patientepicid IS NULL) FROM note_metadata
UNION ALL SELECT 'note_text', count(*), count(*) FILTER (WHERE deid_note_key IS NOT NULL),
       count(*) FILTER (WHERE deid_note_key IS NULL) FROM note_text"""

READ_NOTES_CSV = "SELECT deid_note_key, note_text FROM note_text"

GENDER_TABLE = _MEMBERS + f""",
genders AS (
    SELECT p.person_id, COALESCE(upper(trim(c.concept_name)), 'UNKNOWN') AS gender
    FROM person p LEFT JOIN concept c ON c.concept_id = p.gender_concept_id
),
counts AS (
    SELECT g.gender,
           count(*) FILTER (WHERE m.cohort_name = 'Full Cohort') AS fc,
           count(*) FILTER (WHERE m.cohort_name = 'Pattern Match Cohort') AS pc,
           (SELECT nullif(count(person_id), 0) FROM members WHERE cohort_name = 'Full Cohort') AS ft,
           (SELECT nullif(count(person_id), 0) FROM members
            WHERE cohort_name = 'Pattern Match Cohort') AS pt
    FROM members m JOIN genders g ON g.person_id = m.person_id GROUP BY g.gender
)
SELECT gender, {_pct('fc', 'ft')} AS full_cohort_pct, {_pct('pc', 'pt')} AS pattern_match_cohort_pct
FROM counts"""

COHORT_ENTRIES_BY_YEAR = "WITH " + _NOTES + _DRUG_PEOPLE + """
SELECT CAST(year(min_start) AS INTEGER) AS entry_year, count(*) AS persons,
       count(*) FILTER (WHERE person_id IN (SELECT person_id FROM exposed_people)) AS exposed,
       count(*) FILTER (WHERE person_id IN (SELECT person_id FROM mentions_all)) AS mentioned
FROM (SELECT person_id, min(start_date) AS min_start FROM cohort GROUP BY person_id)
GROUP BY 1"""

FIRST_MENTION_DELAY = "WITH " + _NOTES + """
SELECT c.person_id, c.start_date AS cohort_start_date, min(l.deid_service_date) AS first_mention_date,
       CAST(date_diff('day', c.start_date, min(l.deid_service_date)) AS INTEGER) AS days_from_start
FROM cohort c JOIN linked l ON l.person_id = c.person_id
WHERE l.deid_service_date IS NOT NULL
  AND (contains(lower(l.note_text), 'zentrolix') OR contains(lower(l.note_text), 'quorvadine'))
GROUP BY c.person_id, c.start_date"""


NOTE_TYPE_MENTIONS = "WITH " + _EVENTS + """,
records AS (
    SELECT DISTINCT p.person_id, p.person_source_value
    FROM cohort c JOIN person p ON p.person_id = c.person_id
),
typed AS (
    SELECT DISTINCT m.deid_note_key, m.patientepicid,
           CASE WHEN m.note_type IS NULL OR trim(m.note_type) = '' THEN 'unknown'
                ELSE lower(trim(m.note_type)) END AS note_type
    FROM note_metadata m
    WHERE m.deid_note_key IN (SELECT deid_note_key FROM note_text)
      AND m.patientepicid IN (SELECT person_source_value FROM records)
),
mentioning AS (
    SELECT DISTINCT deid_note_key FROM note_text
    WHERE contains(lower(note_text), 'zentrolix') OR contains(lower(note_text), 'quorvadine')
)
SELECT t.note_type, count(DISTINCT t.deid_note_key) AS notes,
       count(DISTINCT t.deid_note_key) FILTER (WHERE t.deid_note_key IN
           (SELECT deid_note_key FROM mentioning)) AS mentioning_notes,
       count(DISTINCT r.person_id) AS persons
FROM typed t
LEFT JOIN records r ON r.person_source_value = t.patientepicid
     AND t.deid_note_key IN (SELECT deid_note_key FROM mentioning)
GROUP BY t.note_type"""

EXPOSURE_MENTION_ORDER = "WITH " + _NOTES + """,
first_exposure AS (
    SELECT person_id, min(drug_exposure_start_date) AS first_exposure_date FROM drug_exposure
    WHERE drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 1)
    GROUP BY person_id
),
first_mention AS (
    SELECT person_id, min(deid_service_date) AS first_mention_date FROM linked
    WHERE deid_service_date IS NOT NULL
      AND (contains(lower(note_text), 'zentrolix') OR contains(lower(note_text), 'quorvadine'))
    GROUP BY person_id
)
SELECT e.person_id, e.first_exposure_date, m.first_mention_date,
       CAST(date_diff('day', e.first_exposure_date, m.first_mention_date) AS INTEGER)
           AS days_exposure_to_mention
FROM first_exposure e JOIN first_mention m ON m.person_id = e.person_id
WHERE e.person_id IN (SELECT person_id FROM cohort)"""


TIME_TO_TREATMENT = "WITH " + _EVENTS + """,
first_drug AS (
    SELECT person_id, min(drug_exposure_start_date) AS treated_on FROM drug_exposure
    WHERE drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 1)
    GROUP BY person_id
),
follow_up AS (
    SELECT least(end_date, death_date, treated_on) - start_date AS days,
           coalesce(treated_on = least(end_date, death_date, treated_on), false) AS treated
    FROM cohort LEFT JOIN first_drug USING (person_id) LEFT JOIN death USING (person_id)
    WHERE coalesce(treated_on >= start_date, true) AND coalesce(death_date >= start_date, true)
),
daily AS (
    SELECT d.days AS day, (SELECT count(*) FROM follow_up f WHERE f.days >= d.days) AS at_risk,
           count(*) AS treated
    FROM follow_up d WHERE treated GROUP BY d.days
)
SELECT day, at_risk, treated,
       (SELECT product(1 - e.treated / e.at_risk) FROM daily e WHERE e.day <= d.day) AS untreated_share
FROM daily d"""

INCIDENCE_RATES = "WITH " + _EVENTS + f""",
first_dx AS (SELECT person_id, min(start_date) AS diagnosed FROM dx_events GROUP BY person_id),
days AS (
    SELECT DISTINCT person_id, CAST(unnest(generate_series(
        observation_period_start_date, observation_period_end_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM observation_period
),
at_risk AS (
    SELECT year(day) AS year, year(day) - year_of_birth AS age, gender_concept_id, day = diagnosed AS new_case
    FROM days JOIN person USING (person_id) LEFT JOIN first_dx USING (person_id)
    WHERE diagnosed IS NULL OR day <= diagnosed
)
SELECT year, CASE WHEN age IS NULL OR age < 0 THEN 'UNKNOWN' ELSE {_band('age')} END AS age_range,
       gender_concept_id, count(*) AS days_at_risk, count(*) FILTER (new_case) AS new_cases,
       1000 * count(*) FILTER (new_case) / (count(*) / 365.25) AS rate
FROM at_risk GROUP BY ALL"""


def _study_report(name: str, diagnoses: str, drugs: str, keywords: str, year: int) -> str:
    steps = _NOTES + _DRUG_PEOPLE
    steps = steps.replace("(VALUES (0, 4100424::BIGINT), (1, 1190001::BIGINT), (1, 1190002::BIGINT))",
                          f"(VALUES {diagnoses}, {drugs})")
    steps = steps.replace("contains(lower(note_text), 'zentrolix') OR contains(lower(note_text), 'quorvadine')",
                          keywords)
    return f"""SELECT * FROM (WITH {steps}
SELECT '{name}' AS study, {_band(f'{year} - year_of_birth')} AS age_range, count(*) AS cohort_persons,
       count(*) FILTER (person_id IN (SELECT * FROM exposed_people)) AS exposed_persons,
       count(*) FILTER (person_id IN (SELECT * FROM mentions_all)) AS mentioned_persons
FROM cohort JOIN person USING (person_id) GROUP BY ALL)"""


RUN_STUDIES = _study_report(
    "depigmentation", "(0, 4100424::BIGINT)", "(1, 1190001::BIGINT), (1, 1190002::BIGINT)",
    "contains(lower(note_text), 'zentrolix') OR contains(lower(note_text), 'quorvadine')", 2025,
) + "\nUNION ALL\n" + _study_report(
    "pressure", "(0, 4101177::BIGINT)", "(1, 1190001::BIGINT)", "contains(lower(note_text), 'zentrolix')", 2020)


_CODE_ANCESTORS = """
code_ancestors AS (
    SELECT descendant_concept_id AS code, ancestor_concept_id AS ancestor FROM concept_ancestor
    UNION
    SELECT concept_id_1, ancestor_concept_id
    FROM concept_relationship r JOIN concept_ancestor ON descendant_concept_id = concept_id_2
    WHERE relationship_id = 'Maps to' AND r.invalid_reason IS NULL
)"""

COMORBIDITY_PROFILE = "WITH " + _EVENTS + _DRUG_PEOPLE + "," + _CODE_ANCESTORS + """,
members AS (SELECT *, person_id IN (SELECT * FROM exposed_people) AS exposed FROM cohort),
counts AS (
    SELECT ancestor AS concept_id, count(DISTINCT person_id) FILTER (exposed) AS exposed_persons,
           count(DISTINCT person_id) FILTER (NOT exposed) AS unexposed_persons
    FROM condition_occurrence JOIN members USING (person_id) JOIN code_ancestors ON code = condition_concept_id
    WHERE condition_start_date < start_date GROUP BY ancestor
),
shares AS (
    SELECT *, exposed_persons / nullif((SELECT count(*) FROM members WHERE exposed), 0) AS p,
           unexposed_persons / nullif((SELECT count(*) FROM members WHERE NOT exposed), 0) AS q
    FROM counts
)
SELECT *, (p - q) / nullif(sqrt((p * (1 - p) + q * (1 - q)) / 2), 0) AS std_diff FROM shares"""

NOTE_DRUG_CONCEPTS = "WITH " + _CODE_ANCESTORS + r""",
ingredients AS (
    SELECT concept_id, lower(trim(concept_name)) AS name FROM concept
    WHERE concept_class_id = 'Ingredient' AND invalid_reason IS NULL
),
candidates AS MATERIALIZED (
    SELECT deid_note_key, concept_id, name, lower(note_text) AS text
    FROM note_text JOIN ingredients ON contains(lower(note_text), name)
),
noted AS (
    SELECT DISTINCT person_id, concept_id
    FROM candidates JOIN note_metadata USING (deid_note_key) JOIN person ON person_source_value = patientepicid
    WHERE regexp_matches(text, '(^|[^\p{L}\p{Nd}])' || regexp_escape(name) || '($|[^\p{L}\p{Nd}])')
),
coded AS (
    SELECT DISTINCT person_id, ancestor AS concept_id
    FROM drug_exposure JOIN code_ancestors ON code = drug_concept_id JOIN person USING (person_id)
    WHERE ancestor IN (SELECT concept_id FROM ingredients)
)
SELECT concept_id AS ingredient_concept_id, count(n.person_id) AS noted_persons,
       count(c.person_id) AS coded_persons, count(n.person_id + c.person_id) AS both_persons
FROM noted n FULL JOIN coded c USING (person_id, concept_id) GROUP BY concept_id"""

MENTION_RELIABILITY = "WITH " + _NOTES + _DRUG_PEOPLE + r""",
cut AS (
    SELECT DISTINCT deid_note_key, drug, lower(note_text) AS text,
           list_transform(string_split(lower(note_text), drug), lambda part: len(part)) AS gaps
    FROM note_text, (VALUES ('zentrolix'), ('quorvadine')) AS drugs(drug)
),
before AS (
    SELECT deid_note_key, drug, i, regexp_extract(
        substr(text, 1, CAST(list_sum(gaps[1:i]) AS BIGINT) + (i - 1) * len(drug)), '[^.!?\r\n]*$') AS words
    FROM cut, LATERAL (SELECT unnest(range(1, len(gaps))) AS i)
),
mentions AS (
    SELECT deid_note_key, drug, i, CASE
        WHEN regexp_matches(words, '(^|\P{L})(no|not|non|never|without|denies|denied|declined)($|\P{L})')
        THEN 'negated'
        WHEN regexp_matches(words, '(^|\P{L})(discussed|consider|considering|may|might|if)($|\P{L})')
        THEN 'speculative' ELSE 'affirmed' END AS context
    FROM before
),
found AS (
    SELECT unnest([context, 'any']) AS context, deid_note_key, drug, i, person_id
    FROM mentions JOIN note_metadata USING (deid_note_key) JOIN person ON person_source_value = patientepicid
    WHERE person_id IN (SELECT person_id FROM cohort)
),
counts AS (
    SELECT context, count(DISTINCT (deid_note_key, drug, i)) FILTER (person_id IS NOT NULL) AS mentions,
           count(DISTINCT person_id) AS persons,
           count(DISTINCT person_id) FILTER (person_id IN (SELECT * FROM exposed_people)) AS exposed,
           (SELECT count(*) FROM cohort WHERE person_id IN (SELECT * FROM exposed_people)) AS every
    FROM (VALUES ('affirmed'), ('speculative'), ('negated'), ('any')) AS c(context) LEFT JOIN found USING (context)
    GROUP BY context
)
SELECT context, mentions, persons, exposed, """ + f"""{_pct('exposed', 'nullif(persons, 0)')} AS precision_pct,
       {_pct('exposed', 'nullif(every, 0)')} AS recall_pct
FROM counts"""

TREATMENT_TRANSITIONS = "WITH " + _EVENTS + "," + _CODE_ANCESTORS + """,
starts AS (
    SELECT person_id, ancestor AS ingredient, min(drug_exposure_start_date) AS day
    FROM drug_exposure JOIN cohort USING (person_id) JOIN code_ancestors ON code = drug_concept_id
    WHERE drug_exposure_start_date BETWEEN start_date AND end_date
      AND ancestor IN (SELECT concept_id FROM concept WHERE concept_class_id = 'Ingredient')
    GROUP BY ALL
),
steps AS (
    SELECT a.ingredient AS from_id, b.ingredient AS to_id, b.day - a.day AS days
    FROM starts a JOIN starts b ON b.person_id = a.person_id AND b.day = (
        SELECT min(day) FROM starts c WHERE c.person_id = a.person_id AND c.day > a.day)
    UNION ALL
    SELECT 0, ingredient, day - start_date FROM starts s JOIN cohort USING (person_id)
    WHERE day = (SELECT min(day) FROM starts c WHERE c.person_id = s.person_id)
)
SELECT from_id, to_id, count(*) AS persons, avg(days) AS mean_days FROM steps GROUP BY ALL"""


def _event_quality(table: str, prefix: str, concept: str, start: str, end: str) -> str:
    def check(name: str, failing: str) -> str:
        return f"SELECT '{prefix}_{name}', count(*), count(*) FILTER ({failing}) FROM {table} e"
    return "\nUNION ALL\n".join([
        check("reversed", f"{end} < {start}"),
        check("unobserved", f"""NOT EXISTS (FROM observation_period o WHERE o.person_id = e.person_id
            AND {start} BETWEEN observation_period_start_date AND observation_period_end_date)"""),
        check("unmapped", f"{concept} = 0 OR {concept} NOT IN (SELECT concept_id FROM concept)"),
        check("after_death", f"EXISTS (FROM death d WHERE d.person_id = e.person_id AND death_date < {start})")])


QUALITY_REPORT = """
SELECT 'birth_year' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (year_of_birth IS NULL OR year_of_birth > 2025) AS rows_failed FROM person
UNION ALL
SELECT 'shared_record_number', count(*), count(*) FILTER (same > 1 AND person_source_value IS NOT NULL)
FROM (SELECT *, count(*) OVER (PARTITION BY person_source_value) AS same FROM person)
UNION ALL
SELECT 'period_reversed', count(*), count(*) FILTER (observation_period_start_date > observation_period_end_date)
FROM observation_period
UNION ALL
SELECT 'note_unlinked', count(*), count(*) FILTER (
    NOT EXISTS (FROM person WHERE person_source_value = patientepicid)) FROM note_metadata
UNION ALL
SELECT 'note_without_text', count(*), count(*) FILTER (
    NOT EXISTS (FROM note_text t WHERE t.deid_note_key = m.deid_note_key AND note_text IS NOT NULL))
FROM note_metadata m
UNION ALL
""" + _event_quality("condition_occurrence", "condition", "condition_concept_id", "condition_start_date",
                     "condition_end_date") + "\nUNION ALL\n" + _event_quality(
    "drug_exposure", "drug", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date")


def statements() -> dict[str, str]:
    """Job name -> DuckDB statement of its result."""
    return {
        "resolve_concept_sets": RESOLVE_CONCEPT_SETS,
        "stack_codesets": RESOLVE_CONCEPT_SETS,
        "append_rows": RESOLVE_CONCEPT_SETS,
        "seed_concepts": SEED_CONCEPTS,
        "valid_vocabulary": VALID_VOCABULARY,
        "expand_descendants": EXPAND_DESCENDANTS,
        "expand_mapped": EXPAND_MAPPED,
        "union_concepts": UNION_CONCEPTS,
        "codeset_sizes": CODESET_SIZES,
        "scan_table": SCAN_TABLE,
        "normalize_events": NORMALIZE_EVENTS,
        "events_in_codeset": EVENTS_IN_CODESET,
        "attach_observation_period": ATTACH_OBSERVATION_PERIOD,
        "require_observation": REQUIRE_OBSERVATION,
        "first_event": FIRST_EVENT,
        "number_events": NUMBER_EVENTS,
        "primary_events": PRIMARY_EVENTS,
        "build_cohort": BUILD_COHORT,
        "save_cohort": BUILD_COHORT,
        "cohort_exit": BUILD_COHORT,
        "exit_candidates": EXIT_CANDIDATES,
        "earliest_exit": EARLIEST_EXIT,
        "all_events_era_cohort": ALL_EVENTS_ERA_COHORT,
        "collapse_eras": COLLAPSE_ERAS,
        "era_bounds": ERA_BOUNDS,
        "observation_period_eras": OBSERVATION_PERIOD_ERAS,
        "drug_eras": DRUG_ERAS,
        "interval_boundaries": INTERVAL_BOUNDARIES,
        "interval_balance": INTERVAL_BALANCE,
        "next_boundary": NEXT_BOUNDARY,
        "attach_rule_hits": ATTACH_RULE_HITS,
        "inclusion_mask": INCLUSION_MASK,
        "first_included_event": FIRST_INCLUDED_EVENT,
        "apply_inclusion_rules": APPLY_INCLUSION_RULES,
        "cohort_with_rules_and_window": COHORT_WITH_RULES_AND_WINDOW,
        "exposed_cohort": EXPOSED_COHORT,
        "cohort_attrition": COHORT_ATTRITION,
        "observation_window_sensitivity": OBSERVATION_WINDOW_SENSITIVITY,
        "sample_patients": SAMPLE_PATIENTS,
        "link_notes": LINK_NOTES,
        "notes_in_period": NOTES_IN_PERIOD,
        "cohort_notes": COHORT_NOTES,
        "export_csv": COHORT_NOTES,
        "preview_notes": PREVIEW_NOTES,
        "sample_notes": SAMPLE_NOTES,
        "distinct_ids": DISTINCT_IDS,
        "mention_cohort": MENTION_COHORT,
        "mention_cohort_unsampled": MENTION_COHORT_UNSAMPLED,
        "streaming_note_mentions": MENTION_COHORT_UNSAMPLED,
        "mention_cohort_case_sensitive": MENTION_COHORT_CASE_SENSITIVE,
        "match_keywords": MATCH_KEYWORDS,
        "keyword_hits": KEYWORD_HITS,
        "cohort_note_mentions": COHORT_NOTE_MENTIONS,
        "label_cohorts": LABEL_COHORTS,
        "cohort_totals": COHORT_TOTALS,
        "attach_demographics": ATTACH_DEMOGRAPHICS,
        "age_band": AGE_BAND,
        "pivot_counts": PIVOT_COUNTS,
        "attach_totals": ATTACH_TOTALS,
        "percent_of_cohort": PERCENT_OF_COHORT,
        "age_table": AGE_TABLE,
        "age_table_fanout_compat": AGE_TABLE_FANOUT_COMPAT,
        "age_table_unsampled": AGE_TABLE_UNSAMPLED,
        "order_report": ORDER_REPORT,
        "compare_sources": COMPARE_SOURCES,
        "source_agreement": SOURCE_AGREEMENT,
        "current_note_versions": CURRENT_NOTE_VERSIONS,
        "cohort_notes_current_versions": COHORT_NOTES_CURRENT_VERSIONS,
        "validate_inputs": VALIDATE_INPUTS,
        "read_notes_csv": READ_NOTES_CSV,
        "gender_table": GENDER_TABLE,
        "cohort_entries_by_year": COHORT_ENTRIES_BY_YEAR,
        "first_mention_delay": FIRST_MENTION_DELAY,
        "note_type_mentions": NOTE_TYPE_MENTIONS,
        "exposure_mention_order": EXPOSURE_MENTION_ORDER,
        "run_studies": RUN_STUDIES,
        "time_to_treatment": TIME_TO_TREATMENT,
        "incidence_rates": INCIDENCE_RATES,
        "comorbidity_profile": COMORBIDITY_PROFILE,
        "note_drug_concepts": NOTE_DRUG_CONCEPTS,
        "mention_reliability": MENTION_RELIABILITY,
        "treatment_transitions": TREATMENT_TRANSITIONS,
        "quality_report": QUALITY_REPORT,
    }
