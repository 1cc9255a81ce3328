"""Token ids of whole corpora in compact files, in the order of document ids.

A file is Parquet, so any store Spark can reach holds it. Each row holds whole
documents: their ids and lengths, the token ids that occur from the most to
the least frequent, and blocks of range-coded ranks in that list, with a
CRC-32 for every 8192 ids. ``part`` and ``before`` tell the row's place: the
number of its part, and of the ids ahead of it in that part.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortkit.llm.id_coder import decode_ids, encode_ids
from cohortkit.llm.words import slices

#: A row of a file is full once it holds so many ids; the last document may add to that.
ROW_IDS = 1 << 21
#: So many ids share a checksum.
CHECKED_IDS = 8192
#: A task's encoder forgets its pieces of text once it knows more.
KNOWN_PIECES = 1 << 20

_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SPACE, _LINE, _VISIBLE, _MARK, _LETTER = 1, 2, 3, 4, 5
# Of single bytes; 0xC3 begins the letters from À to ÿ.
_KINDS = bytes(_SPACE if c == " " else _LINE if c == "\n" else _MARK if c in "!\"#$%&)*,.:;?"
               else _LETTER if c.isascii() and c.isalpha() else _VISIBLE if "!" <= c <= "~" or c == "\xc3" else 0
               for c in map(chr, range(256)))


def _gather(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[first[i]:first[i] + sizes[i]]`` for all i, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Token ids of short pieces of text; each piece is encoded once while it is known.

    Broadcast, it reaches each Python worker once, which then keeps the pieces
    it knows from task to task.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()
        # Byte-level tokenizers take a word of letters whole. Their model needs only the bytes'
        # names for it, which is several times faster than an encoding with all its details.
        split = tokenizer.pre_tokenizer
        self._names = None
        if (isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
                and tokenizer.normalizer is None
                and not any(_WORD.fullmatch(t.content) for t in tokenizer.get_added_tokens_decoder().values())):
            self._names = {ord(c): split.pre_tokenize_str(c)[0][0] for c in map(chr, range(256)) if _WORD.fullmatch(c)}
            self._names[ord(" ")] = split.pre_tokenize_str(" a")[0][0][:-1]

    def __reduce__(self) -> tuple:
        return _encoder, (self._tokenizer.to_str(),)

    def _forget(self) -> None:
        self._numbers, self._ids, self._sizes = {}, np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _encode(self, pieces: list[str]) -> Iterator[list[int]]:
        """The ids of each piece; ``pieces`` is put in their order, words of letters first."""
        words, others = [], []
        for piece in pieces:
            (words if self._names and _WORD.fullmatch(piece) else others).append(piece)
        pieces[:] = words + others
        if words:
            tokenize = self._tokenizer.model.tokenize
            for name in "\n".join(words).translate(self._names).split("\n"):
                yield [token.id for token in tokenize(name)]
        # A few at a time: an encoding takes much more memory than its ids.
        for lo in range(0, len(others), 8192):
            for found in self._tokenizer.encode_batch_fast(others[lo:lo + 8192], add_special_tokens=False):
                yield found.ids

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, where those of each piece begin among them, and how many it has."""
        if len(self._numbers) > KNOWN_PIECES:
            self._forget()
        fresh = [piece for piece in pieces if piece not in self._numbers]
        if fresh:
            ids, sizes = array("i"), array("i")
            for found in self._encode(fresh):
                ids.extend(found)
                sizes.append(len(found))
            self._numbers.update(zip(fresh, range(len(self._numbers), len(self._numbers) + len(fresh)), strict=True))
            self._ids = np.append(self._ids, np.array(ids, np.int32))
            self._sizes = np.append(self._sizes, np.array(sizes, np.int32))
        which = np.fromiter(map(self._numbers.__getitem__, pieces), np.int64, len(pieces))
        return self._ids, (np.cumsum(self._sizes) - self._sizes)[which], self._sizes[which]


def _encoder(tokenizer: str) -> Encoder:
    return Encoder(Tokenizer.from_str(tokenizer))


def encode_texts(tokenizer: Tokenizer | Encoder, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after the other, and how many each text has.

    Texts are cut before a single space and after a single line break between
    visible characters, and between a letter and a mark such as a comma; each
    distinct piece is encoded once. Only ASCII and the letters from À to ÿ
    count. Tokenizers that split texts into words before they merge never merge
    across such a place.
    """
    encoder = tokenizer if isinstance(tokenizer, Encoder) else Encoder(tokenizer)
    joined = b"".join(text or b"" for text in texts)
    lengths = np.fromiter((len(text or b"") for text in texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    data, kinds = np.frombuffer(joined, np.uint8), np.frombuffer(bytearray(joined.translate(_KINDS)), np.uint8)
    latin = np.flatnonzero(data == 0xC3) + 1
    kinds[latin] = np.where(data[latin] & 0xDF == 0x97, _VISIBLE, _LETTER)  # × and ÷ are no letters
    visible, cuts = kinds >= _VISIBLE, np.zeros(len(kinds), bool)
    cuts[1:] = (kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)
    cuts[1:-1] |= (kinds[1:-1] == _SPACE) & visible[:-2] & visible[2:]
    cuts[2:] |= (kinds[1:-1] == _LINE) & visible[:-2] & (kinds[2:] == _LETTER)
    cuts[begins[lengths > 0]] = True
    starts = np.flatnonzero(cuts)
    offsets = np.append(starts, len(joined)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(joined)).dictionary_encode()
    flat, first, sizes = encoder.encode(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
    which = pieces.indices.to_numpy()
    ids = _gather(flat, first[which], sizes[which])
    ends = np.concatenate([[0], np.cumsum(sizes[which])])
    place = np.searchsorted(starts, np.append(begins, len(joined)))
    return ids, np.diff(ends[place])


def _checksums(ids: np.ndarray) -> list[int]:
    stored = ids.astype("<u4")
    return [zlib.crc32(stored[lo:lo + CHECKED_IDS]) for lo in range(0, len(ids), CHECKED_IDS)]


def write_ids(docs: DataFrame, tokenizer: str, path: str, end: int = 0) -> None:
    """Write the token ids of every row of ``docs`` (doc_id, text) to new files at ``path``.

    ``tokenizer`` is the path of a tokenizer's JSON file, read where the
    session runs. Each document ends with the id ``end``; a null or empty text
    has no other. Documents stand in ascending order of doc_id, missing ids
    first; rows that share an id are in the order of their texts' hashes. Other
    columns are ignored. An existing ``path`` is an error.
    """
    model = docs.sparkSession.sparkContext.broadcast(_encoder(Path(tokenizer).read_text(encoding="utf-8")))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
        encoder, part, before = model.value, TaskContext.get().partitionId(), 0
        names, held, sizes = [], [], []

        def row() -> pa.RecordBatch:
            ids, counts = np.concatenate(held), np.concatenate(sizes)
            seen = np.bincount(ids)
            order = np.argsort(-seen, kind="stable")[:np.count_nonzero(seen)]
            rank = np.zeros(len(seen), np.int64)
            rank[order] = np.arange(len(order))
            docs = pa.chunked_array(names).combine_chunks()
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()),
                "ids": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                "sizes": pa.array([counts], pa.list_(pa.int64())),
                "by_frequency": pa.array([order.astype("<u4").tobytes()], pa.binary()),
                "blocks": pa.array([encode_ids(rank[ids])], pa.list_(pa.binary())),
                "checksums": pa.array([_checksums(ids)], pa.list_(pa.int64()))})

        for piece, texts in slices(batches, size=1 << 22):
            ids, counts = encode_texts(encoder, texts)
            ends = np.cumsum(counts)
            names.append(piece.column("doc_id"))
            held.append(np.insert(ids, ends, end))
            sizes.append(counts + 1)
            if sum(map(len, held)) >= ROW_IDS:
                yield row()
                before += sum(map(len, held))
                names, held, sizes = [], [], []
        if held:
            yield row()

    (docs.select("doc_id", "text").withColumn("_text", F.xxhash64("text"))
     .repartitionByRange("doc_id", "_text").sortWithinPartitions("doc_id", "_text")
     .select("doc_id", "text")
     .mapInArrow(rows, f"part int, before long, ids long, doc_ids array<{id_type}>, sizes array<long>,"
                       " by_frequency binary, blocks array<binary>, checksums array<long>")
     .write.parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) for every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit integers, lowest byte first. A damaged block is an error.
    """
    files = spark.read.parquet(path)
    # One row for each task that wrote: small enough for one task and a broadcast.
    ahead = files.groupBy("part").agg(F.sum("ids").alias("ids")).select("part", F.coalesce(F.sum("ids").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    placed = files.join(F.broadcast(ahead), "part").withColumn("before", F.col("ahead") + F.col("before"))
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                order = np.frombuffer(row["by_frequency"].as_buffer(), "<u4")
                ids = order[decode_ids(row["blocks"].as_py(), row["ids"].as_py())]
                if _checksums(ids) != row["checksums"].as_py():
                    raise ValueError(f"damaged block of token ids in part {row['part']}")
                sizes = row["sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                offsets = np.append(0, 4 * ends).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(row["before"].as_py() + ends - sizes),
                     pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [
                         None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])],
                    ["doc_id", "start", "ids"])

    return placed.select("before", "ids", "doc_ids", "sizes", "by_frequency", "blocks", "checksums",
                         "part").mapInArrow(rows, f"doc_id {id_type}, start long, ids binary")
