"""Input and result tables by name, in the session's catalog.

Tables are external: the catalog holds their names and locations, the files
stay where they are. Publishing a result again points its name at the new
files in one catalog change, so other tools see the old rows or the new ones,
never none or both, and no file is removed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.schemas import INPUT_TABLES
from cohortkit.sources.sinks import current_version, save_table
from cohortkit.sources.tables import Tables, declared_columns, table_path


class CatalogTables(Tables):
    """The input tables of a catalog database, with their declared columns and types."""

    def _scan(self, name: str) -> DataFrame:
        return declared_columns(self.spark.table(f"{self.folder}.{name}"), name)


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the external table ``name`` (database.table) mean the Parquet files at ``path``.

    A name that already stands for another kind of table or a view is an error.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def register_inputs(spark: SparkSession, folder: str, database: str,
                    names: Iterable[str] = INPUT_TABLES) -> CatalogTables:
    """Name the input tables of a data folder in ``database``, which is made if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        point_table(spark, f"{database}.{name}", table_path(folder, name))
    return CatalogTables(spark, database)


def publish_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Save ``df`` as the current version at ``location`` and let ``name`` mean it."""
    spark = df.sparkSession
    saved = save_table(df, location)
    point_table(spark, name, f"{location}/{current_version(spark, location)}")
    return saved
