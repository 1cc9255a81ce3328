"""Benchmark questions hidden in documents, even with other numbers or names.

Texts become templates: numbers, names and units are replaced by typed
placeholders. Windows of template words from the benchmark meet the same
windows in documents by an equi-join on their hashes. The replaced values must
then be consistent: where the question repeats a value, so must the document.
Windows of the words as they are, in lower case, meet in the same join: what
counts as a name depends on the text around it, and windows of mostly numbers
say too little as templates, but a literal copy is one all the same.
A document that holds enough of a question's windows, either way, is
contaminated by it.

A bit table of fixed size, filled from the benchmark's windows, is broadcast
first: windows of documents that can't match are dropped where they arise, and
only the few that may go through the join.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import NOT_ALPHANUMERIC, Words, hash_words, mix, slices, windows
from cohortkit.operators.joins import materialize

#: Units of measure and currency that count as placeholders right after a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr hour hours day days week weeks"
         " month months year years minutes seconds meters metres miles kilometers kilometres feet"
         " inches pounds grams kilograms liters litres dollars cents euros percent degrees")
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_UNITS = hash_words([UNITS.encode()], NOT_ALPHANUMERIC).hashes
_SPACE_OR_QUOTE = np.isin(np.arange(256), list(b" \t\"'([{*_#>-"))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:;\n\r|"))


@dataclass(frozen=True)
class Decontamination:
    """Settings: words in a window, and the share of a question's windows that a leak holds."""

    window: int = 8
    coverage: float = 0.5
    # Bits of the broadcast table; 2 MB whatever the size of the benchmark.
    table_bits: int = 24


def template(words: Words) -> np.ndarray:
    """Type of each word: 0 for a plain word, else the kind of its placeholder.

    Words that begin with a digit are numbers. A capitalised word within a
    sentence is a name, unless its second letter is a capital too.
    """
    if not len(words.hashes):
        return np.zeros(0, dtype=np.uint64)
    raw, at = words.raw, words.starts
    lead, second = raw[at], raw[np.minimum(at + 1, len(raw) - 1)]
    kind = np.where((lead >= 48) & (lead <= 57), NUMBER, np.uint64(0))
    upper = (lead >= 65) & (lead <= 90) & ~((second >= 65) & (second <= 90))
    # Looks past blanks and quotes for the sign before the word.
    before = at - 1
    for _ in range(3):
        before = np.where((before >= 0) & _SPACE_OR_QUOTE[raw[before]], before - 1, before)
    opens = (before < 0) | _SENTENCE_END[raw[before]]
    kind[upper & ~opens] = NAME
    # A word that is a name elsewhere in its text is one at the start of a sentence, too.
    own = mix(words.hashes ^ mix(words.text_of_word().astype(np.uint64)))
    kind[upper & np.isin(own, own[kind == NAME])] = NAME
    after_number = np.concatenate([[False], kind[:-1] == NUMBER])
    kind[after_number & np.isin(words.hashes, _UNITS)] = UNIT
    return kind


def _windows(part: pa.RecordBatch, texts: list[bytes | None], name: str, lengths: list[int],
             keep, whole: int = 0) -> pa.RecordBatch:
    """Arrow columns (``name``, position, of, window, size, values) of literal and template windows.

    ``keep`` picks windows by hash; ``of`` is the number of windows in the
    text, and ``values`` are hashes of the replaced words, none in a literal
    window. Every window is given literally, and also as a template if some of
    its words, but not most, are placeholders. With ``whole`` set, a text
    gives windows of that many words only, or one of its own length if it is shorter.
    """
    words = hash_words(texts, NOT_ALPHANUMERIC)
    kind, text, sizes = template(words), words.text_of_word(), np.diff(words.first)
    tokens = np.where(kind > 0, mix(kind), words.hashes)
    replaced = np.concatenate([[0], np.cumsum(kind > 0)])
    rows, values = [np.zeros((5, 0), np.int64)], []
    for n, literal in itertools.product(lengths, (True, False)):
        found = mix(windows(words.hashes if literal else tokens, n) + np.uint64(n))
        at = np.flatnonzero(keep(found))
        own, held = text[at], replaced[at + n] - replaced[at]
        good = (own == text[at + n - 1]) & (literal | ((held > 0) & (2 * held <= n)))
        if whole:
            good &= np.minimum(sizes[own], whole) == n
        at, own = at[good], own[good]
        rows.append(np.stack([own, at - words.first[own], np.maximum(1, sizes[own] - n + 1),
                              found[at].view(np.int64), np.full(len(at), n)]))
        values += [[] if literal else words.hashes[i:i + n][kind[i:i + n] > 0].view(np.int64) for i in at]
    own, position, of, window, size = np.concatenate(rows, axis=1)
    return pa.RecordBatch.from_arrays(
        [part.column(name).take(pa.array(own)), pa.array(position), pa.array(of), pa.array(window),
         pa.array(size), pa.array(values, pa.list_(pa.int64()))],
        [name, "position", "of", "window", "size", "values"])


def find_leaks(docs: DataFrame, benchmark: DataFrame,
               settings: Decontamination = Decontamination()) -> DataFrame:
    """(doc_id, item_id, coverage, changed) for each document that holds a benchmark text.

    Takes doc_id and text, item_id and text. ``coverage`` is the share of the
    item's windows found, literally or as templates, ``changed`` tells whether
    some number, name or unit differs. An item shorter than a window must occur whole; null and empty
    texts, and items of fewer than three words, match nothing.
    """
    shift = np.uint64(64 - settings.table_bits)
    kind = {"doc_id": docs.schema["doc_id"].dataType.simpleString(),
            "item_id": benchmark.schema["item_id"].dataType.simpleString()}

    def of_items(batches):
        for part, texts in slices(batches):
            yield _windows(part, texts, "item_id", range(3, settings.window + 1),
                           lambda found: np.ones(len(found), bool), settings.window)

    columns = "position long, of long, window long, size long, values array<long>"
    items = materialize(benchmark.select("item_id", "text").mapInArrow(
        of_items, f"item_id {kind['item_id']}, {columns}"))
    lengths = sorted(row[0] for row in items.select("size").distinct().collect())
    places = items.select(F.shiftrightunsigned("window", int(shift)).cast("int").alias("place")).distinct()
    table = np.zeros(1 << settings.table_bits, dtype=bool)
    table[places.toPandas().place.to_numpy(dtype=np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(table, bitorder="little"))

    def of_docs(batches):
        bits = np.unpackbits(shared.value, bitorder="little").astype(bool)
        for part, texts in slices(batches):
            yield _windows(part, texts, "doc_id", lengths, lambda found: bits[found >> shift])

    found = docs.select("doc_id", "text").mapInArrow(
        of_docs, f"doc_id {kind['doc_id']}, {columns}")
    found = found.select("doc_id", "window", F.col("position").alias("at"), F.col("values").alias("held"))
    # One alignment of a question with a document: no more rows than the question has windows.
    literal = F.size("values") == 0
    aligned = (found.join(items, "window").groupBy("doc_id", "item_id", "of", (F.col("at") - F.col("position")))
               .agg(F.collect_set(F.when(literal, F.col("position"))).alias("same"),
                    F.collect_set(F.when(~literal, F.col("position"))).alias("alike"),
                    F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("values", "held")))).alias("slots")))
    consistent = F.size("slots") == F.size(F.array_distinct(F.col("slots.values")))
    differs = F.exists("slots", lambda s: s["values"] != s["held"])

    def marked(positions, changed):
        return F.transform(positions, lambda p: F.struct(p.alias("position"), changed.alias("changed")))

    # Inconsistent values rule out the templates of an alignment, not its literal windows.
    return (aligned.select("doc_id", "item_id", "of", F.inline(F.concat(
                marked("same", F.lit(False)),
                marked(F.when(consistent, F.col("alike")).otherwise(F.array().cast("array<long>")), differs))))
            .groupBy("doc_id", "item_id", "of", "position").agg(F.min("changed").alias("changed"))
            .groupBy("doc_id", "item_id").agg((F.count(F.lit(1)) / F.max("of")).alias("coverage"),
                                              F.max("changed").alias("changed"))
            .where(F.col("coverage") >= settings.coverage))


def remove_leaks(docs: DataFrame, benchmark: DataFrame,
                 settings: Decontamination = Decontamination()) -> DataFrame:
    """``docs`` without the rows whose text ``find_leaks`` reports.

    Rows are known by their texts, so ids may be missing or shared; rows with a
    null text stay.
    """
    name = F.md5(F.col("text").cast("binary"))
    leaked = find_leaks(docs.select(name.alias("doc_id"), "text"), benchmark, settings)
    return docs.join(leaked.select(F.col("doc_id").alias("_leaked")).distinct(), name == F.col("_leaked"), "left_anti")
