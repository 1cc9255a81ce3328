"""Join helpers.

Broadcasting is only safe for a side whose size is known. ``bounded_broadcast``
counts the rows of a small, already materialized table (a resolved codeset)
and broadcasts it only below the bound; above it the caller gets the plain
DataFrame and Spark plans a shuffle join. ``materialize`` stores such a
table once in the shared checkpoint folder, so the count and every join read
the stored rows instead of recomputing the plan that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import shared_dir

# Rows of a (concept id, codeset id) style table are ~16 bytes; a million of
# them is far below the default broadcast size limit.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` itself."""
    rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    An eager checkpoint computes the rows in the same job that writes them,
    so nothing is cached in executor memory; later reads come from the
    reliable copy, which also survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
