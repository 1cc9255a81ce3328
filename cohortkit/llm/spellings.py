"""Spelling variants: words one edit apart, and the common form each one stands for.

Comparing all words of a vocabulary with each other is out of the question,
and so is listing every word one edit away from each: an alphabet of fifty
letters gives hundreds of them, nearly all not in use. So letters are first
hashed to a few symbols. Words one edit apart reduce to symbol strings that
are equal or one edit apart, and a short alphabet keeps the full one-edit
neighbourhood of a reduced word small. The neighbourhoods are joined with the
reduced vocabulary, and the few pairs of words behind each match are verified
letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log2
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import mix
from cohortkit.operators.joins import bounded_broadcast, materialize

#: A-Z, a-z and the accented letters of Western European languages.
LETTERS = "A-Za-zÀ-ÿ"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class SpellingRule:
    """Which words count, and how much more common than a word its form must be."""

    letters: int = 7
    occurrences: int = 2
    # A form occurs at least so many times as often as the words that stand for it; 2 or more.
    ratio: int = 10


def count_words(docs: DataFrame, rule: SpellingRule = SpellingRule()) -> DataFrame:
    """(word, n): words of ``docs`` (text) that are long and frequent enough.

    A word is a whole run of letters; only A-Z are lower-cased.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{rule.letters},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("run"))
            .groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= rule.occurrences))


def _reduced(words: pa.Array, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their rows and the matrix of their letters' symbols."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    codes = mix(letters) % np.uint64(symbols)
    lengths = np.asarray(pc.utf8_length(words), dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, codes[starts[rows][:, None] + np.arange(length)]


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _BASE, np.uint64)]))


def _values(codes: np.ndarray) -> np.ndarray:
    """The share of each symbol in its string's hash, a polynomial in the symbol's place."""
    return mix(codes + np.uint64(1)) * _powers(codes.shape[1])[:-1]


def _neighbourhood(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Hashes of each string (one a row) and of all strings one edit away, repeats included."""
    length, up = codes.shape[1], _powers(codes.shape[1] + 1)
    values = _values(codes)
    zero = np.zeros((len(codes), 1), np.uint64)
    before = np.concatenate([zero, np.cumsum(values, axis=1)], axis=1)
    whole = before[:, -1:]
    shorter = before[:, :-1] + (whole - before[:, 1:]) * np.uint64(_INVERSE)
    found = [whole, shorter]
    for symbol in mix(np.arange(1, symbols + 1, dtype=np.uint64)):
        found.append(whole - values + symbol * up[:length])
        found.append(before + symbol * up[:length + 1] + (whole - before) * np.uint64(_BASE))
    return np.concatenate(found, axis=1)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): for each word all others exactly one edit away, with their counts.

    An edit inserts, deletes or replaces one code point. ``vocabulary`` holds
    each word once, as (word, n), and is read several times. The alphabet
    grows slowly with the vocabulary, so that a reduced word keeps standing
    for few words; it has no influence on the result.
    """
    symbols = max(4, round(vocabulary.count() ** 0.125))

    def reduce_words(batches):
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.uint64)
            for rows, codes in _reduced(batch.column("word"), symbols):
                keys[rows] = _values(codes).sum(axis=1, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(keys.view(np.int64))], ["word", "n", "reduced"])

    def edit(batches):
        for batch in batches:
            for rows, codes in _reduced(batch.column("word"), symbols):
                for lo in range(0, len(rows), 4096):
                    near = np.sort(_neighbourhood(codes[lo:lo + 4096], symbols), axis=1)
                    new = np.ones(near.shape, bool)
                    new[:, 1:] = near[:, 1:] != near[:, :-1]
                    own = np.repeat(rows[lo:lo + 4096], new.sum(axis=1))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("reduced").take(pa.array(own)),
                         pa.array(near[new].view(np.int64))], ["reduced", "edited"])

    words = materialize(vocabulary.select("word", "n")
                        .mapInArrow(reduce_words, "word string, n long, reduced long"))
    strings = materialize(words.groupBy("reduced").agg(F.min("word").alias("word")))
    known = strings.select(F.col("reduced").alias("edited"))
    # Only hashes of reduced words are broadcast, 8 bytes each, after a check of their number.
    pairs = (strings.mapInArrow(edit, "reduced long, edited long")
             .join(bounded_broadcast(known, 4_000_000), "edited", "left_semi"))
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                          F.col("reduced").alias("other"))
    return (words.join(pairs, "reduced").join(
        others, (F.col("edited") == F.col("other")) & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "near", "near_n"))


def spelling_variants(docs: DataFrame, rule: SpellingRule = SpellingRule()) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` (text) that counts.

    ``n_near`` is the number of words one edit away. The most frequent of them
    (of several, the first in code-point order) is the word's form if it is
    ``ratio`` times as frequent at least; otherwise form and form_n are null.
    Following forms from the word leads to its root, which is the word itself
    where it has no form. Null and empty texts hold no words, every row of a
    repeated text counts, and other columns of ``docs`` are ignored.
    """
    vocabulary = materialize(count_words(docs, rule))
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    common = -F.col("best.less") >= rule.ratio * F.col("n")
    judged = materialize(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    steps = judged.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the one before, which bounds the way to the
    # root; a round of jumps doubles the part of it that is covered.
    most = judged.agg(F.max("n")).first()[0] or 1
    way = max(1.0, log(most, rule.ratio))
    for _ in range(ceil(log2(way))):
        steps = materialize(steps.alias("a").join(steps.alias("b"), F.col("a.root") == F.col("b.word"), "left")
                            .select("a.word", F.coalesce("b.root", "a.root").alias("root")))
    return judged.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
