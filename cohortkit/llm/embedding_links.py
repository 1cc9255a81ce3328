"""Near-duplicate embeddings by cosine, found with rotated one-bit codes.

Each vector is scaled to length one and turned by random rotations; the
signs of the result are its code. Two uses are made of it:

* **Buckets.** A few groups of sign bits serve as bucket keys, so only
  vectors that agree on one whole group meet. The number of bits follows the
  number of rows, the number of groups follows from the recall asked for: a
  pair just at the threshold meets at least once with that probability, a
  closer pair more surely.
* **Estimates.** The inner product of one vector's code with another rotated
  vector, divided by the stored factor <code, vector>, is an unbiased estimate
  of their cosine. Its error has a known bound, and only pairs whose upper
  bound reaches the threshold are computed exactly, in double precision.

Equal vectors are one class from the start. Tasks return each vector's
number of links and its local component, never a list of pairs. A bucket
with more than ``block`` vectors is cut into blocks that are compared two by
two in separate tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import components
from cohortkit.operators.joins import materialize


@dataclass(frozen=True)
class CosineLinks:
    """Settings: the cosine from which vectors link, and how they are searched."""

    cosine: float = 0.98
    recall: float = 0.9999
    # Vectors a bucket should hold on average, and at most in one comparison.
    bucket: int = 4096
    block: int = 2048
    # Width of the estimate's error bound in standard deviations.
    deviations: float = 5.0
    seed: int = 7


def rotations(dims: int, bits: int, seed: int) -> np.ndarray:
    """Stacked random rotations of ``dims`` dimensions with at least ``bits`` rows."""
    rng = np.random.default_rng([seed, dims])
    turns = []
    for _ in range(max(1, -(-bits // dims))):
        q, r = np.linalg.qr(rng.standard_normal((dims, dims)))
        turns.append(q * np.sign(np.diag(r)))
    return np.concatenate(turns)


def estimates(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cosine estimates between the rows of ``turned`` (unit vectors after one rotation).

    Also returns each code's factor and the spread of its error for a pair of
    orthogonal vectors.
    """
    dims = turned.shape[1]
    code = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(dims)
    factor = (code * turned).sum(axis=1)
    spread = np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor
    return (code @ turned.T) / factor[:, None], factor, spread


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _linked_pairs(x: np.ndarray, block: np.ndarray, crossed: bool,
                  links: CosineLinks) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``x`` (unit vectors) whose cosine reaches the threshold."""
    dims = x.shape[1]
    estimate, _, spread = estimates(x @ rotations(dims, dims, links.seed).T)
    width = min(1.0, links.deviations / np.sqrt(max(1, dims - 1)))
    slack = np.sqrt(1 - links.cosine ** 2) * spread * width + 1e-9
    possible = np.triu(estimate >= links.cosine - slack[:, None], 1)
    if crossed:
        possible &= block[:, None] != block[None, :]
    i, j = np.nonzero(possible)
    exact = np.concatenate([np.einsum("ij,ij->i", x[i[k:k + 65536]], x[j[k:k + 65536]])
                            for k in range(0, max(1, len(i)), 65536)])
    return i[exact >= links.cosine], j[exact >= links.cosine]


def _local_components(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def link_embeddings(vectors: DataFrame, links: CosineLinks = CosineLinks()) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Takes vec_id, embedding and label; other columns are ignored. Vectors
    are compared when their labels are equal and not null and they have
    equally many components. A vector that is null, empty or zero, or holds a null
    or non-finite component, links with nothing and stays. ``n_links`` counts
    other rows; ``kept`` marks the row whose id is the smallest of its component.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    sound = F.expr("label is not null and vec_id is not null and size(embedding) > 0"
                   " and forall(embedding, x -> x is not null and not isnan(x)"
                   " and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    same = ["label", "one", "two"]
    rows = rows.withColumns({"one": F.xxhash64("embedding"), "two": F.xxhash64(F.lit(1), "embedding")})
    classes = materialize(rows.where("sound").groupBy(*same).agg(
        F.min("vec_id").alias("lowest"), F.count(F.lit(1)).alias("copies"),
        F.first("embedding").alias("embedding")))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(1, largest) / links.bucket))))
    agree = (1 - np.arccos(links.cosine) / np.pi) ** bits
    tables = 1 if agree == 1 else int(np.ceil(np.log(1 - links.recall) / np.log(1 - agree)))

    def entries(batches):
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column("embedding")))
            for dims in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dims))
                turned = _unit(_matrix(part.column("embedding"))) @ rotations(
                    int(dims), tables * bits, links.seed + 1).T
                signs = (turned[:, :tables * bits] >= 0).reshape(part.num_rows, tables, bits)
                keys = (signs << np.arange(bits)).sum(axis=2).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in ("lowest", "label", "copies", "embedding")],
                     pa.array(list(keys), pa.list_(pa.int64()))],
                    ["lowest", "label", "copies", "embedding", "keys"])

    kind = {f.name: f.dataType.simpleString() for f in classes.schema}
    keyed = classes.select("lowest", "label", "copies", "embedding").mapInArrow(
        entries, f"lowest {id_type}, label {kind['label']}, copies long,"
                 f" embedding {kind['embedding']}, keys array<long>")
    keyed = materialize(keyed.select("*", F.posexplode("keys").alias("turn", "key"),
                                     F.size("embedding").alias("dims")))
    bucket = ["label", "dims", "turn", "key"]
    large = (keyed.groupBy(*bucket).count().where(F.col("count") > links.block)
             .withColumn("blocks", F.ceil(F.col("count") / links.block).cast("int")).drop("count"))
    cells = (keyed.join(large, bucket, "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.expr("pmod(xxhash64(lowest), blocks)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def compare(key, group):
        turn, low, high = (key[i].as_py() for i in (2, 4, 5))
        x = _unit(_matrix(group["embedding"]))
        i, j = _linked_pairs(x, np.asarray(group["block"]), low != high, links)
        ids, copies = np.asarray(group["lowest"]), np.asarray(group["copies"])
        keys = _matrix(group["keys"]).astype(np.int64)[:, :turn]
        new = ~(keys[i] == keys[j]).any(axis=1)  # counted in the first bucket that holds both
        n = np.zeros(len(x), dtype=np.int64)
        np.add.at(n, i[new], copies[j[new]])
        np.add.at(n, j[new], copies[i[new]])
        lowest = ids.copy()
        local = _local_components(len(x), i, j)
        np.minimum.at(lowest, local, ids)
        found = (n > 0) | (lowest[local] != ids)
        return pa.table({"lowest": group["lowest"].filter(pa.array(found)),
                         "linked": pa.array(n[found], pa.int64()),
                         "component": pa.array(lowest[local][found], group["lowest"].type)})

    found = materialize(cells.select("lowest", "copies", "embedding", "keys", "block", *bucket,
                                     "low", "high")
                        .groupBy(*bucket, "low", "high").applyInArrow(
                            compare, f"lowest {id_type}, linked long, component {id_type}"))
    named = components(found, "lowest", "component").withColumnRenamed("node", "lowest")
    totals = found.groupBy("lowest").agg(F.sum("linked").alias("linked"))
    about = (classes.drop("embedding").join(totals, "lowest", "left").join(named, "lowest", "left")
             .select(*same, F.lit(True).alias("sound"),
                     (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "lowest").alias("component")))
    out = rows.drop("embedding").join(about, [*same, "sound"], "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
