"""Study parameters.

A study is described by its concept-set seeds, the observation window an
event needs, the inclusion rules a person must meet, the era gap and the
note keywords. The defaults below are the study this library was built for:
acquired dermal depigmentation as the diagnosis and two topical drugs as
the treatment of interest.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class CohortSpec:
    """How qualified events become cohort rows.

    prior_days / post_days: observation required before and after the event
        start (both tests use the event's start date).
    required_rules: inclusion rule ids a person must meet (empty = none).
    era_gap_days: intervals closer than this many days merge into one era.
    first_event_only: take each person's first qualified event (True) or
        every observed event (False).
    """

    diagnosis_codeset: int = 0
    prior_days: int = 0
    post_days: int = 0
    required_rules: tuple[int, ...] = ()
    era_gap_days: int = 0
    first_event_only: bool = True


@dataclass(frozen=True)
class StudyDefinition:
    """Seeds, keywords and report settings of one study."""

    # Letters, digits and underscores: part of the names of the study's tables.
    name: str = "depigmentation"

    # Concept-set seeds by codeset id: 0 is the study diagnosis
    # ("Acquired dermal depigmentation"), 1 the two study drug ingredients
    # ("zentrolix", "quorvadine").
    codeset_seeds: dict[int, tuple[int, ...]] = field(
        default_factory=lambda: {0: (4100424,), 1: (1190001, 1190002)}
    )
    diagnosis_codeset: int = 0
    drug_codeset: int = 1
    # Drug names searched for in note text, lower case.
    keywords: tuple[str, ...] = ("zentrolix", "quorvadine")
    sample_size: int = 200
    sample_seed: int = 42
    # Ages are computed against this fixed year; the clock is never read.
    as_of_year: int = 2025
    full_label: str = "Full Cohort"
    mention_label: str = "Pattern Match Cohort"


STUDY = StudyDefinition()

# A second study beside the default one: a common diagnosis and one drug, as of 2020.
PRESSURE = StudyDefinition(name="pressure", codeset_seeds={0: (4101177,), 1: (1190001,)},
                           keywords=("zentrolix",), as_of_year=2020)


def read_studies(text: str) -> Sequence[StudyDefinition]:
    """Study definitions from JSON: a list of objects, one for each study.

    Each has ``name``, ``diagnosis`` and ``drugs`` (lists of concept ids),
    ``keywords`` (a list of drug names) and ``year``, against which ages are
    computed. Anything missing or unknown is an error.
    """
    studies = []
    for given in json.loads(text):
        wanted = {"name", "diagnosis", "drugs", "keywords", "year"}
        if set(given) != wanted:
            raise ValueError(f"a study needs exactly {sorted(wanted)}; got {sorted(given)}")
        studies.append(StudyDefinition(
            name=given["name"], codeset_seeds={0: tuple(given["diagnosis"]), 1: tuple(given["drugs"])},
            keywords=tuple(word.lower() for word in given["keywords"]), as_of_year=int(given["year"])))
    return studies
