"""Column expressions: age bands, keyword tests, sample keys, exact percentages."""

from cohortkit.functions.columns import (age_band, age_in_year, band_labels, band_lower_bound,
                                         contains_any, count_occurrences, exact_percent,
                                         sample_key)

__all__ = ["age_band", "age_in_year", "band_labels", "band_lower_bound", "contains_any",
           "count_occurrences", "exact_percent", "sample_key"]
