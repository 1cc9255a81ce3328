"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The join is exact. Two texts link when their sets of distinct n-word
shingles have a Jaccard similarity of at least the threshold, and every
document gets the smallest id it reaches through links.

How pairs are found without comparing all texts:

1. All shingles of all texts are counted. Counting gives two bit tables of
   fixed size: shingles that occur in more than one text, and frequent ones.
   Each text orders its shingles by class - single, repeated, frequent - and
   then by hash. Any fixed order keeps a prefix join exact; this one puts
   shingles that can't match anything first, so most texts index nothing.
2. If the first shingle that two similar texts share is not frequent, it
   lies in the prefixes of both, and one index entry finds the pair. If it is
   frequent, so are all others they share: then the prefix is extended until
   it holds more shared shingles than there are shingle groups, two of them
   must fall into one group, and pairs of shingles of a group are indexed.
3. Texts with equal sets are one class from then on. Under each index key
   all members are compared with the key's head; the components found so
   far then leave only members of different components to compare, which is
   done in full. A large group of near copies so costs one comparison per
   member instead of one per pair.
4. A candidate pair is dropped early when its sets must differ in more
   shingles than those of similar texts could. That is a proof, not an
   estimate: shingles found in no other text are counted, and each bit in
   which the parity signatures of the others differ stands for at least one
   more that only one of the texts has. In long texts nearly all bits of these
   short signatures are taken, so pairs that pass meet signatures that grow with
   the set, still much smaller than it. All other pairs compare their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import components
from cohortkit.llm.words import hash_words, mix, slices, windows
from cohortkit.operators.joins import bounded_broadcast, materialize
from cohortkit.session import default_partitions


@dataclass(frozen=True)
class ShingleJoin:
    """Settings of the join; none of them but the first two changes a result."""

    words: int = 5
    percent: int = 75
    # A shingle in more texts than this is frequent and is indexed in pairs.
    frequent: int = 256
    # Places (as a power of 2) in the broadcast tables of repeated and of frequent shingles:
    # 32 MB and 8 MB whatever the input's size.
    table_bits: int = 28
    frequent_bits: int = 26


def shingle_sets(texts: list[bytes | None], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    found = hash_words(texts)
    runs = windows(found.hashes, n)
    for lo, hi in zip(found.first[:-1], found.first[1:], strict=True):
        if hi - lo >= n:
            yield np.unique(runs[lo:hi - n + 1])
        else:
            yield windows(found.hashes[lo:hi], max(1, hi - lo))


#: Columns that hold a set's parity signature: bit i tells whether an odd number of its
#: repeated shingles fall on i, so signatures differ only through shingles that the sets don't
#: share. Single ones are left out: they are counted instead, and would cancel each other here.
PARITY = [f"parity{i}" for i in range(8)]


def _parity(one: np.ndarray, size: int = 512) -> np.ndarray:
    """Parity signature of ``size`` bits, a power of 2."""
    bits = np.bincount((mix(one) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


def _differing(one: np.ndarray, two: np.ndarray) -> int:
    """Bits in which two signatures differ; the longer one is folded to the other's size."""
    while len(one) != len(two):
        one, two = sorted((one, two), key=len)
        two = two[:len(two) // 2] ^ two[len(two) // 2:]
    # Of a negative number numpy counts the bits of its absolute value.
    return int(np.bitwise_count((one ^ two).view(np.uint64)).sum())


# ---- counting -------------------------------------------------------------

#: Leading bits of a hash that are counted. With 32, texts of some GB would hold so many
#: shingles that most of them share these bits with another one and look repeated.
COUNTED_BITS = 36


def _pack(values: np.ndarray) -> bytes:
    """Sorted values of up to 40 bits as gaps, byte plane by byte plane, which compresses well."""
    gaps = np.diff(values, prepend=np.uint64(0))
    return gaps.view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(5, -1)
    gaps = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    gaps[:, :5] = planes.T
    return np.cumsum(gaps.view(np.uint64).ravel(), dtype=np.uint64)


def _closed(table: np.ndarray) -> bytes:
    """A bit table, compressed: most of them are nearly empty, and the driver holds several copies."""
    return pa.compress(table, codec="zstd", asbytes=True)


def _opened(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, codec="zstd"), np.uint8)


def _count_shingles(docs: DataFrame, join: ShingleJoin) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables over the leading bits of a shingle's hash: in several texts, frequent."""
    parts_bits = min(16, int(np.ceil(np.log2(2 * default_partitions(docs.sparkSession)))))
    n, kinds = join.words, [(1, join.table_bits), (join.frequent, join.frequent_bits)]

    def pieces(batches):
        held, size = [], 0

        def cut():
            values = np.sort(np.concatenate(held))
            owner = np.arange(1 << parts_bits, dtype=np.uint64) << np.uint64(COUNTED_BITS - parts_bits)
            at = [*np.searchsorted(values, owner), len(values)]
            rows = [(p, _pack(values[i:j])) for p, (i, j) in
                    enumerate(zip(at[:-1], at[1:], strict=True)) if j > i]
            return pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in rows], pa.int32()), pa.array([b for _, b in rows])],
                ["part", "packed"])

        for _, texts in slices(batches):
            for one in shingle_sets(texts, n):
                held.append(one >> np.uint64(64 - COUNTED_BITS))
                size += len(one)
            if size > 1 << 21:
                yield cut()
                held, size = [], 0
        if size:
            yield cut()

    def tables(key, group):
        values = np.sort(np.concatenate([_unpack(x) for x in group["packed"].to_pylist()]))
        new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        counts = np.diff(np.append(new, len(values)))
        out = []
        for least, table_bits in kinds:
            slot = values[new[counts > least]] >> np.uint64(COUNTED_BITS - table_bits)
            bits = np.zeros(1 << (table_bits - parts_bits), dtype=bool)
            bits[slot & np.uint64(len(bits) - 1)] = True
            out.append(_closed(np.packbits(bits, bitorder="little")))
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()),
                         "repeated": [out[0]], "frequent": [out[1]]})

    found = (docs.select("text").mapInArrow(pieces, "part int, packed binary").groupBy("part")
             .applyInArrow(tables, "part int, repeated binary, frequent binary"))
    whole = [np.zeros((1 << parts_bits, (1 << (bits - parts_bits)) // 8), dtype=np.uint8) for _, bits in kinds]
    for part, *packed in found.collect():
        for table, bits in zip(whole, packed, strict=True):
            table[part] = _opened(bits, table.shape[1])
    return whole[0].ravel(), whole[1].ravel()


def _holds(table: np.ndarray, hashes: np.ndarray, table_bits: int) -> np.ndarray:
    """1 for each hash whose place in the bit table is set, else 0."""
    slot = hashes >> np.uint64(64 - table_bits)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1


# ---- index keys -----------------------------------------------------------

def _index_keys(ordered: np.ndarray, kind: np.ndarray, join: ShingleJoin) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of one set, given in the common order with the class of each shingle.

    Beside each key stands how many of the set's shingles come before all that it
    can share with another set if this is the first key they have in common.
    """
    n = len(ordered)
    free = n - -(-join.percent * n // 100)  # shingles that a similar text may lack
    place = np.flatnonzero(kind[:free + 1] == 1)
    rare = ordered[place]
    if n == 0 or kind[-1] < 2 or not (kind[:min(n, free + 2 + n // 4)] == 2).any():
        return rare, place
    keys = []
    ratio = 100 / join.percent
    band = int(np.log(n) / np.log(ratio))
    for level in (band, band + 1):  # the larger text's band; the other's is the same or one less
        groups = max(1, int(ratio ** level / 8))
        reach = free + groups + 1
        often = ordered[:reach][kind[:reach] == 2]
        group = mix(often) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        often, group = often[order], group[order]
        for step in range(1, len(often)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            keys.append(mix(often[:-step][same] * np.uint64(3) + mix(
                often[step:][same] + np.uint64(level))))
    combined = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]))
    return (np.concatenate([rare, combined]),
            np.concatenate([place, np.full(len(combined), np.count_nonzero(kind == 0))]))


def _indexed(docs: DataFrame, join: ShingleJoin) -> DataFrame:
    """Per document: set size, fingerprint of the set, index keys, and the set where it has keys."""
    tables = docs.sparkSession.sparkContext.broadcast([_closed(table) for table in _count_shingles(docs, join)])
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches):
        repeated, frequent = (_opened(table, (1 << bits) // 8) for table, bits in
                              zip(tables.value, (join.table_bits, join.frequent_bits), strict=True))
        for part, texts in slices(batches):
            sizes, single, left, right, keys, places, packed, parity, wide = [[] for _ in range(9)]
            for one in shingle_sets(texts, join.words):
                kind = _holds(repeated, one, join.table_bits)
                kind = kind + (kind & _holds(frequent, one, join.frequent_bits))
                order = np.argsort(kind, kind="stable")
                own, place = _index_keys(one[order], kind[order], join)
                sizes.append(len(one))
                single.append(np.count_nonzero(kind == 0))
                left.append(int(mix(one).sum(dtype=np.uint64).view(np.int64)))
                right.append(int(mix(one ^ np.uint64(0x5555555555555555))
                                 .sum(dtype=np.uint64).view(np.int64)))
                keys.append(own.view(np.int64))
                places.append(place)
                packed.append(one.tobytes() if len(own) else None)
                parity.append(_parity(one[kind > 0]))
                wide.append(_parity(one[kind > 0], max(512, 2 << len(one).bit_length())).tobytes()
                            if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(single, pa.int64()),
                 pa.array(left, pa.int64()), pa.array(right, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(places, pa.list_(pa.int64())), pa.array(packed, pa.binary()),
                 pa.array(wide, pa.binary()), *[pa.array(column, pa.int64()) for column in np.array(parity).T]],
                ["doc_id", "n_shingles", "n_single", "left", "right", "keys", "places", "packed", "wide", *PARITY])

    return materialize(docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {id_type}, n_shingles long, n_single long, left long, right long,"
              " keys array<long>, places array<long>, packed binary, wide binary, " + ", ".join(f"{c} long" for c in PARITY)))


# ---- comparison -----------------------------------------------------------

def _near_sizes(percent: int) -> str:
    """Condition that sizes are close and enough shingles are left from the first shared key's place on."""
    return (f"100 * least(n_shingles, o_n_shingles) >= {percent} * greatest(n_shingles, o_n_shingles)"
            f" and {100 + percent} * least(n_shingles - place, o_n_shingles - o_place)"
            f" >= {percent} * (n_shingles + o_n_shingles)")


def _near_parities(percent: int) -> str:
    """Condition that single shingles and differing parities are no more than the sets may differ in."""
    differing = " + ".join(f"bit_count({c} ^ o_{c})" for c in PARITY)
    return f"(n_single + o_n_single + {differing}) * {100 + percent} <= {100 - percent} * (n_shingles + o_n_shingles)"


def _other(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with ``o_`` before its column names, but for ``names``."""
    return df.select(*[F.col(c) if c in names else F.col(c).alias(f"o_{c}") for c in df.columns])


def _similar(pairs: DataFrame, sets: DataFrame, everything: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets reach the similarity.

    Full sets are by far the largest rows, so only those of pairs whose signatures
    are close leave the place where they are stored. Up to some millions, they are
    picked by hashes.
    """
    id_type = pairs.schema["a"].dataType.simpleString()

    def close(batches):
        for batch in batches:
            bits = [_differing(*(np.frombuffer(v.as_buffer(), np.int64) for v in both)) for both in
                    zip(batch.column("wide"), batch.column("o_wide"), strict=True)]
            least = np.array(bits, np.int64) + np.asarray(batch.column("single"))
            keep = least * (100 + percent) <= (100 - percent) * np.asarray(batch.column("size"))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    profiles = sets.select("doc_id", "n_shingles", "n_single", "wide")
    pairs = materialize(
        pairs.join(profiles.withColumnRenamed("doc_id", "a"), "a")
        .join(_other(profiles).withColumnRenamed("o_doc_id", "b"), "b")
        .select("a", "b", "wide", "o_wide", (F.col("n_single") + F.col("o_n_single")).alias("single"),
                (F.col("n_shingles") + F.col("o_n_shingles")).alias("size"))
        .mapInArrow(close, f"a {id_type}, b {id_type}"))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    one_set = F.xxhash64("doc_id", "left", "right", "n_shingles")
    wanted = materialize(sets.join(ids, "doc_id", "left_semi").select(one_set.alias("_set")).distinct())
    full = (everything.where("packed is not null").withColumn("_set", one_set)
            .join(bounded_broadcast(wanted, 4_000_000), "_set", "left_semi"))
    one = full.select(F.col("doc_id").alias("a"), F.col("packed").alias("x"))
    two = full.select(F.col("doc_id").alias("b"), F.col("packed").alias("y"))
    return (pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y")
            .mapInArrow(compare, f"a {id_type}, b {id_type}"))


def _with_heads(sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of a key's head and another set with the key that may be similar."""
    # One shuffle of narrow rows serves both the choice of heads and the join with them.
    entries = sets.select("doc_id", "n_shingles", F.expr("inline(transform(keys, (key, i) -> named_struct('key', key, 'place', places[i])))")
                          ).repartition("key")
    # The head has the fewest shingles of its own: the text that others were copied from.
    heads = entries.groupBy("key").agg(F.min(F.struct("place", "n_shingles", "doc_id")).alias("head"))
    near = (entries.join(_other(heads.select("key", "head.*"), "key"), "key")
            .where(f"doc_id <> o_doc_id and {_near_sizes(percent)}").select("doc_id", "o_doc_id").distinct())
    profiles = sets.select("doc_id", "n_shingles", "n_single", *PARITY)
    return (near.join(profiles, "doc_id").join(_other(profiles), "o_doc_id").where(_near_parities(percent))
            .select(F.col("o_doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())


def _across_components(sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of different components with a common key that may be similar.

    All sets have their keys in one order, so a key is not the first that two sets
    share if one of the few before it is shared too; that leaves about one of the
    hundreds of keys that two copies have in common.
    """
    keys = sets.select("component", F.explode("keys").alias("key"))
    several = materialize(keys.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last"))
                          .where("first <> last").select("key"))
    entries = sets.select("doc_id", "component", "n_shingles", "n_single", *PARITY, F.expr(
        """inline(transform(keys, (key, i) -> named_struct('key', key, 'place', places[i],
        'earlier', slice(keys, greatest(i - 3, 1), least(i, 4)))))"""))
    entries = materialize(entries.join(bounded_broadcast(several, 4_000_000), "key", "left_semi"))
    condition = F.expr("own_key = key and component < o_component and not arrays_overlap(earlier, o_earlier)"
                       f" and {_near_sizes(percent)} and {_near_parities(percent)}")
    return (entries.withColumnRenamed("key", "own_key").join(_other(entries, "key"), condition)
            .select(F.col("o_doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())


def _links(sets: DataFrame, everything: DataFrame, join: ShingleJoin) -> DataFrame:
    """Links (a, b) that connect all similar sets; not every link within a component."""
    links = materialize(_similar(_with_heads(sets, join.percent), sets, everything, join.percent))
    named = components(links).withColumnRenamed("node", "doc_id")
    sets = materialize(sets.join(named, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    rest = _similar(_across_components(sets, join.percent), sets, everything, join.percent)
    return links.unionByName(materialize(rest))


def near_duplicates(docs: DataFrame, join: ShingleJoin = ShingleJoin()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    A null text, or one without words, has no shingles and is linked with
    nothing; so is a row without an id, whose component is null. Rows that
    share an id count as one document: all of them get one component. Other
    columns of ``docs`` are ignored.
    """
    everything = _indexed(docs, join)
    same = ["left", "right", "n_shingles"]
    classes = (everything.where("n_shingles > 0 and doc_id is not null")
               .groupBy(*same).agg(F.min("doc_id").alias("lowest")))
    classes = materialize(classes)
    sets = materialize(everything.where("packed is not null").drop("packed").join(
        classes.select(F.col("lowest").alias("doc_id"), *same), ["doc_id", *same], "left_semi"))
    copies = everything.where("n_shingles > 0 and doc_id is not null").join(classes, same)
    links = _links(sets, everything, join)
    named = components(links.unionByName(copies.where("doc_id <> lowest").select(
        F.col("doc_id").alias("a"), F.col("lowest").alias("b"))))
    return (everything.select("doc_id", "n_shingles")
            .join(named.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id")))
