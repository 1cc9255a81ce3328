"""Reading the input tables.

Inputs are Parquet datasets named ``<folder>/<table>.parquet`` (a file or a
folder of files). ``scan_table`` selects the declared columns, matching
names without regard to letter case, and casts them to the declared types,
so the rest of the library sees one fixed schema whatever the storage
types. Column pruning and filters still reach the Parquet scan, because the
selection and casts are ordinary projections.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.schemas import DECLARED, EXTRAS, FURTHER


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _resolve_columns(raw: DataFrame, wanted: T.StructType, required: bool) -> list[Column]:
    by_lower = {c.lower(): c for c in raw.columns}
    out = []
    for field in wanted.fields:
        stored = by_lower.get(field.name.lower())
        if stored is None:
            if required:
                raise ValueError(f"input lacks declared column {field.name!r}; has {raw.columns}")
            continue
        column = F.col(f"`{stored}`")
        if raw.schema[stored].dataType != field.dataType:
            column = column.cast(field.dataType)
        out.append(column.alias(field.name))
    return out


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table as it is, all columns."""
    return spark.read.parquet(table_path(folder, name))


def declared_columns(raw: DataFrame, name: str, with_extras: bool = True) -> DataFrame:
    """The stored table ``name`` with its declared columns and types, all rows kept.

    Optional extra columns are added when the stored table has them.
    """
    columns = _resolve_columns(raw, DECLARED.get(name) or FURTHER[name], required=True)
    if with_extras and name in EXTRAS:
        columns += _resolve_columns(raw, EXTRAS[name], required=False)
    return raw.select(*columns)


def scan_table(spark: SparkSession, folder: str, name: str,
               with_extras: bool = True) -> DataFrame:
    """Read one input table of a folder, see ``declared_columns``."""
    return declared_columns(read_raw(spark, folder, name), name, with_extras)


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _scan(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.folder, name)

    @cached_property
    def concept(self) -> DataFrame:
        return self._scan("concept")

    @cached_property
    def concept_ancestor(self) -> DataFrame:
        return self._scan("concept_ancestor")

    @cached_property
    def concept_relationship(self) -> DataFrame:
        return self._scan("concept_relationship")

    @cached_property
    def person(self) -> DataFrame:
        return self._scan("person")

    @cached_property
    def observation_period(self) -> DataFrame:
        return self._scan("observation_period")

    @cached_property
    def condition_occurrence(self) -> DataFrame:
        return self._scan("condition_occurrence")

    @cached_property
    def drug_exposure(self) -> DataFrame:
        return self._scan("drug_exposure")

    @cached_property
    def note_metadata(self) -> DataFrame:
        return self._scan("note_metadata")

    @cached_property
    def note_text(self) -> DataFrame:
        return self._scan("note_text")

    @cached_property
    def death(self) -> DataFrame:
        return self._scan("death")

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Tables backed by given DataFrames (for tests and callers with a catalog)."""
        tables = cls(spark, "")
        for name, frame in frames.items():
            tables.__dict__[name] = frame
        return tables
