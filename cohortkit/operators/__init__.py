"""Relational building blocks, each a function from DataFrames to a DataFrame."""

from cohortkit.operators import (cohort, events, intervals, joins, notes, ordering, report,
                                 sampling, vocabulary)

__all__ = ["cohort", "events", "intervals", "joins", "notes", "ordering", "report",
           "sampling", "vocabulary"]
