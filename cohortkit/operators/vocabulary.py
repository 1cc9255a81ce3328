"""Concept sets from a vocabulary.

A concept set starts from seed concept ids and grows in two ways: through
the hierarchy (``concept_ancestor`` holds the transitive closure, so one
join reaches every depth) and through mappings (source codes whose valid
'Maps to' edge points at a member, one hop only). Seeds are literal ids
per codeset, applied as filters at the scan.

Validity rules, kept as the study defines them:
* seeds are kept when they exist in ``concept``, whether valid or not;
* descendants must be valid concepts (NULL ``invalid_reason``);
* mapped codes need a valid edge, but need not exist in ``concept``.

All functions carry a ``codeset_id`` column so that several sets resolve in
one plan. The vocabulary does not grow with the number of patients, and
seeds are literal parameters, so these joins stay small.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import bounded_broadcast, materialize

MAPS_TO = "Maps to"
# Seed concept ids by codeset id.
SeedMap = Mapping[int, Iterable[int]]


def seed_match(df: DataFrame, column: str, seeds_by_id: SeedMap) -> DataFrame:
    """Rows of ``df`` whose ``column`` is a seed, once per codeset listing it.

    The seeds are literal study parameters, so the test is an ``isin``
    filter that reaches the Parquet scan (row groups without a seed are
    skipped), and each kept row is tagged with its codeset ids from a
    literal map. No seed table is built or broadcast.
    """
    codesets_of: dict[int, set[int]] = {}
    for codeset_id, ids in seeds_by_id.items():
        for seed in ids:
            codesets_of.setdefault(int(seed), set()).add(int(codeset_id))
    if not codesets_of:
        return df.where(F.lit(False)).withColumn("codeset_id", F.lit(None).cast("int"))
    lookup = F.create_map(*chain.from_iterable(
        (F.lit(seed).cast("long"), F.array(*[F.lit(c).cast("int") for c in sorted(sets)]))
        for seed, sets in sorted(codesets_of.items())))
    return (df.where(F.col(column).isin(sorted(codesets_of)))
            .withColumn("codeset_id", F.explode(lookup[F.col(column).cast("long")])))


def seed_concepts(concept: DataFrame, seeds_by_id: SeedMap) -> DataFrame:
    """Distinct (codeset_id, concept_id) seeds that exist in ``concept``, valid or not."""
    return (seed_match(concept.select("concept_id"), "concept_id", seeds_by_id)
            .select("codeset_id", "concept_id").distinct())


def valid_vocabulary(df: DataFrame, relationship: str | None = None) -> DataFrame:
    """Rows with NULL ``invalid_reason`` and, for edges, one exact relationship type."""
    kept = df.where(F.col("invalid_reason").isNull())
    if relationship is not None:
        kept = kept.where(F.col("relationship_id") == F.lit(relationship))
    return kept


def _descendants(concept: DataFrame, ancestor: DataFrame, seeds_by_id: SeedMap) -> DataFrame:
    """(codeset_id, concept_id) valid descendants of the seeds, repeats kept."""
    reached = seed_match(ancestor.select("ancestor_concept_id", "descendant_concept_id"),
                         "ancestor_concept_id", seeds_by_id)
    valid = valid_vocabulary(concept).select("concept_id")
    return (reached.select("codeset_id", F.col("descendant_concept_id").alias("concept_id"))
            .join(valid, "concept_id", "left_semi").select("codeset_id", "concept_id"))


def expand_descendants(concept: DataFrame, ancestor: DataFrame, seeds_by_id: SeedMap) -> DataFrame:
    """Valid descendants of the seeds at any depth, the seeds' own self pairs included."""
    return _descendants(concept, ancestor, seeds_by_id).distinct()


def expand_mapped(relationship: DataFrame, targets: DataFrame) -> DataFrame:
    """Source codes with a valid 'Maps to' edge onto a target, one hop."""
    edges = valid_vocabulary(relationship, MAPS_TO).select("concept_id_1", "concept_id_2")
    # Both sides are vocabulary-sized: a plain join (which adaptive execution
    # may turn into a broadcast once it sees the target set's real size).
    onto = targets.select("codeset_id", F.col("concept_id").alias("concept_id_2")).distinct()
    return (edges.join(onto, "concept_id_2")
            .select("codeset_id", F.col("concept_id_1").alias("concept_id"))
            .distinct())


def union_concepts(*sets: DataFrame) -> DataFrame:
    """Distinct union of (codeset_id, concept_id) sets."""
    return reduce(DataFrame.unionByName,
                  [s.select("codeset_id", "concept_id") for s in sets]).distinct()


def stack_codesets(sets_by_id: Mapping[int, DataFrame]) -> DataFrame:
    """Tag single-column concept sets with their codeset number and stack them."""
    tagged = [df.select(F.lit(cid).cast("int").alias("codeset_id"),
                        F.col("concept_id").cast("long"))
              for cid, df in sets_by_id.items()]
    return reduce(DataFrame.unionByName, tagged).distinct()


def resolve_concept_sets(concept: DataFrame, ancestor: DataFrame, relationship: DataFrame,
                         seeds_by_id: SeedMap) -> DataFrame:
    """(codeset_id, concept_id): seeds, their valid descendants, codes mapping to either.

    All codesets resolve in one plan. The three parts are stacked with
    repeats and made distinct once at the end; the result is materialized,
    so every later size check and join reads the small stored copy.
    """
    pairs = ["codeset_id", "concept_id"]
    present = seed_match(concept.select("concept_id"), "concept_id", seeds_by_id).select(*pairs)
    targets = present.unionByName(_descendants(concept, ancestor, seeds_by_id))
    edges = valid_vocabulary(relationship, MAPS_TO).select("concept_id_1", "concept_id_2")
    mapped = (edges.join(targets.withColumnRenamed("concept_id", "concept_id_2"), "concept_id_2")
              .select("codeset_id", F.col("concept_id_1").alias("concept_id")))
    return materialize(targets.unionByName(mapped).distinct())


def codeset_members(codesets: DataFrame, codeset_id: int) -> DataFrame:
    """The concept ids of one resolved codeset, size-checked for broadcasting."""
    members = codesets.where(F.col("codeset_id") == F.lit(codeset_id)).select("concept_id")
    return bounded_broadcast(members)


def code_ancestors(ancestor: DataFrame, relationship: DataFrame,
                   among: DataFrame | None = None) -> DataFrame:
    """(concept_id, ancestor_id): what each code stands for, at every level of the hierarchy.

    A code's ancestors are its own, itself included, and those of the concepts
    it maps to by one valid edge. ``among`` (concept_id) keeps only those
    ancestors. The result is stored and size-checked for broadcasting.
    """
    closure = ancestor.select(F.col("descendant_concept_id").alias("concept_id"),
                              F.col("ancestor_concept_id").alias("ancestor_id"))
    if among is not None:
        closure = closure.join(among.select(F.col("concept_id").alias("ancestor_id")), "ancestor_id", "left_semi")
    edges = valid_vocabulary(relationship, MAPS_TO).select(F.col("concept_id_1").alias("_code"),
                                                           F.col("concept_id_2").alias("concept_id"))
    mapped = edges.join(closure, "concept_id").select(F.col("_code").alias("concept_id"), "ancestor_id")
    return bounded_broadcast(materialize(closure.select("concept_id", "ancestor_id").unionByName(mapped).distinct()))
