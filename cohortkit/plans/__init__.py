"""Study pipelines composed from the operators."""

from cohortkit.plans import cohort, notes, report

__all__ = ["cohort", "notes", "report"]
