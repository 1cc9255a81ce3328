"""cohortkit: patient cohort analytics on OMOP-style health records with PySpark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``sources``   - read the input tables with declared schemas, validate them,
                  and write or read tables, CSV extracts and versioned outputs.
* ``functions`` - column expressions (age bands, keyword tests, exact
                  percentages, reproducible sample keys).
* ``operators`` - relational building blocks: vocabulary expansion, event
                  selection, observation windows, era merging, inclusion
                  rules, sampling, note linking and report shaping.
* ``plans``     - the study pipelines composed from the operators: concept
                  sets, the cohort, note extracts, mention cohorts and the
                  demographic comparison tables.
* ``streaming`` - incremental upkeep of the mention cohort as note text
                  arrives.
* ``jobs``      - one entry point per named job, taking ``(spark, data_dir)``.

Every function only extends a lazy logical plan; actions happen in sinks
and in the jobs that write tables.
"""

from cohortkit.spec import CohortSpec, StudyDefinition, STUDY

__all__ = ["CohortSpec", "StudyDefinition", "STUDY"]
