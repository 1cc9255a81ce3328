"""Languages of texts and of the words in them, by a linear-chain CRF.

A text may switch language between any two words. The model scores each word
for each language by its pieces - two and four bytes, those at its edges count
as affixes - and by the word itself, and each step between words by a learned
transition. Forward-backward then gives every word its chance of each
language in view of the whole text, and their mean is the text's.

Training texts carry one label each. To learn transitions, they are cut into
pieces and strung together in random order, which makes text that switches.

Texts are worked on in blocks of words side by side: one pass finds what each
block does to any incoming state, a short pass carries states from block to
block, and a last one fills in the words. The result equals the plain
recursion over the whole text, however long it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.samples import labelled_sample
from cohortkit.llm.words import LOWER, Words, hash_words, slices

_codes = np.arange(256)
#: Separators between words: every ASCII character that is not a letter.
NOT_LETTER = ~(((_codes >= 65) & (_codes <= 90)) | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128))
#: What a text without any letter is labelled.
UNDETERMINED = "und"
_BLOCK = 32
_PIECES = (2, 4)


@dataclass(frozen=True)
class LanguageTraining:
    """Settings; training reads at most 2 x ``rows`` texts of each language."""

    rows: int = 300
    bits: int = 17
    passes: int = 3
    rate: float = 0.3
    sequence: int = 40
    batch: int = 1500


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: np.ndarray       # (features, languages)
    transitions: np.ndarray  # log weights, from row to column
    bits: int


def _features(words: Words, bits: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature: its index at each byte, and each word's first and last byte."""
    data = np.where(NOT_LETTER[words.raw], 32, LOWER[words.raw]).astype(np.uint32)
    data = np.concatenate([[32], data, [32] * 4]).astype(np.uint32)  # a space before the first word
    out = []
    for n in _PIECES:
        code = data[:-4].copy()
        for i in range(1, n):
            code |= data[i:len(data) - 4 + i] << np.uint32(8 * i)
        place = ((code * np.uint32(2654435761) + np.uint32(n * 40503)) * np.uint32(2246822519)
                 ) >> np.uint32(32 - bits)
        # The word with one separator on each side; at least one piece.
        out.append((place.astype(np.int64), words.starts, np.maximum(words.starts + 1, words.ends + 3 - n)))
    n = np.arange(len(words.hashes))
    return [*out, ((words.hashes >> np.uint64(64 - bits)).astype(np.int64), n, n + 1)]


def _emissions(words: Words, model: LanguageModel) -> np.ndarray:
    """Scores of all words. Each distinct word is scored once, in a text of its own."""
    _, one, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, sizes = words.starts[one], words.ends[one] - words.starts[one]
    ends = np.cumsum(sizes + 1)
    source = np.repeat(starts - (ends - sizes - 1), sizes + 1) + np.arange(ends[-1] if len(ends) else 0)
    raw = words.raw[source]
    raw[ends - 1] = 32
    listed = Words(words.hashes[one], np.array([0, len(one)]), ends - 1 - sizes, ends - 1, raw)
    total = np.zeros((len(one), len(model.languages)))
    for place, first, last in _features(listed, model.bits):
        sums = np.zeros((len(place) + 1, total.shape[1]))
        np.cumsum(model.pieces[place], axis=0, out=sums[1:])
        total += sums[last] - sums[first]
    return total[which]


def posteriors(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[
        np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over several texts at once.

    ``scores`` (words, languages) are log weights, text i owns the words from
    ``first[i]`` to ``first[i + 1]``. Returns each word's chance of each
    language, and the states before and after it for transition counts.
    """
    k, step = scores.shape[1], np.exp(transitions - transitions.max())
    counts = np.diff(first)
    blocks = -(-counts // _BLOCK)
    block_first = np.concatenate([[0], np.cumsum(blocks)])
    # Full blocks come first, so those with a word at place t are always the leading ones.
    filled = np.full(block_first[-1], _BLOCK)
    some = blocks > 0
    filled[block_first[1:][some] - 1] = (counts - (blocks - 1) * _BLOCK)[some]
    order = np.argsort(-filled, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    live = np.searchsorted(-filled[order], -np.arange(_BLOCK), side="left")
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(scores)) - first[text]
    row, column = place[block_first[text] + within // _BLOCK], within % _BLOCK
    weight = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    e = np.zeros((_BLOCK, len(order), k))
    e[column, row] = weight

    def scaled(x, axes):
        return x / x.sum(axis=axes, keepdims=True)

    ahead, behind = np.full((len(order), k), 1 / k), np.full((len(order), k), 1 / k)
    if blocks.max(initial=0) > 1:
        through = np.broadcast_to(np.eye(k), (len(order), k, k)).copy()
        for t, n in enumerate(live):
            through[:n] = (through[:n].reshape(-1, k) @ step).reshape(n, k, k) * e[t, :n, None, :]
            if t % 8 == 7:  # often enough to stay far from the smallest number
                through = scaled(through, (1, 2))
        long = np.argsort(-blocks, kind="stable")
        for t in range(1, int(blocks.max())):
            texts = long[:np.searchsorted(-blocks[long], -t, side="left")]
            at, last = block_first[texts] + t, place[block_first[texts] + t - 1]
            ahead[place[at]] = scaled(np.einsum("bi,bij->bj", ahead[last], through[last]), 1)
            at = block_first[texts + 1] - 1 - t
            last = place[at + 1]
            behind[place[at]] = scaled(np.einsum("bij,bj->bi", through[last], behind[last]), 1)
    before, after = np.empty_like(e), np.empty_like(e)
    for t, n in enumerate(live):
        before[t, :n] = ahead[:n]
        ahead[:n] = (ahead[:n] @ step) * e[t, :n]
        if t % 8 == 7:
            ahead = scaled(ahead, 1)
    for t in range(_BLOCK - 1, -1, -1):
        n = live[t]
        after[t, :n] = behind[:n]
        behind[:n] = (behind[:n] * e[t, :n]) @ step.T
        if t % 8 == 0:
            behind = scaled(behind, 1)
    before, after = before[column, row], after[column, row]
    return scaled((before @ step) * weight * after, 1), before, weight * after


def fit_language_model(texts: list[bytes], labels: list[str],
                       training: LanguageTraining = LanguageTraining()) -> LanguageModel:
    """Fit the CRF by gradient steps with a rate per weight (AdaGrad)."""
    languages = sorted(set(labels))
    k, rng = len(languages), np.random.default_rng(2)
    model = LanguageModel(languages, np.zeros((1 << training.bits, k)), np.zeros((k, k)), training.bits)
    pieces = []
    for text, label in zip(texts, labels, strict=True):
        raw = np.frombuffer(text, np.uint8)
        words = np.where(NOT_LETTER[raw], 32, raw).astype(np.uint8).tobytes().split()
        at = 0
        while at < len(words):
            to = at + int(rng.integers(4, 25))
            pieces.append((b" ".join(words[at:to]), to - at if to <= len(words) else len(words) - at,
                           languages.index(label)))
            at = to
    squares, moves = np.full((1 << training.bits, k), 1e-2), np.full((k, k), 1e-2)
    for _ in range(training.passes):
        order = rng.permutation(len(pieces))
        for at in range(0, len(order), training.batch):
            own = [pieces[i] for i in order[at:at + training.batch]]
            words = hash_words([b" ".join(p[0] for p in own)], NOT_LETTER)
            truth = np.eye(k)[np.repeat([p[2] for p in own], [p[1] for p in own])]
            cuts = np.append(np.arange(0, len(truth), training.sequence), len(truth))
            chance, before, after = posteriors(_emissions(words, model), cuts, model.transitions)
            residual = truth - chance
            for place, first, last in _features(words, training.bits):
                sizes = last - first
                own = np.repeat(np.arange(len(sizes)), sizes)  # the word of each piece
                at_byte = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
                place = place[at_byte]
                slope = np.stack([np.bincount(place, residual[own, j], 1 << training.bits)
                                  for j in range(k)], 1)
                squares += slope ** 2
                model.pieces += training.rate * slope / np.sqrt(squares)
            inner = np.setdiff1d(np.arange(len(truth)), cuts)
            joint = before[inner][:, :, None] * np.exp(model.transitions) * after[inner][:, None, :]
            joint /= joint.sum(axis=(1, 2), keepdims=True)
            slope = truth[inner - 1].T @ truth[inner] - joint.sum(axis=0)
            moves += slope ** 2
            model.transitions += training.rate * slope / np.sqrt(moves)
    return model


def train_languages(docs: DataFrame, training: LanguageTraining = LanguageTraining()) -> LanguageModel:
    """Fit a model to ``docs`` (doc_id, text, lang); null languages teach nothing."""
    sample, shares = labelled_sample(
        docs.where("text is not null"), docs.select("doc_id", F.col("lang").alias("label")), training.rows)
    if not shares:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)), training.bits)

    def fit(batches):
        rows = sorted((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)),
                      key=lambda r: (r[0], r[1], r[2]))
        model = fit_language_model([r[2].encode() for r in rows], [r[1] for r in rows], training)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.languages]), pa.array([model.pieces.astype(np.float32).tobytes()]),
             pa.array([model.transitions.tobytes()])], ["languages", "pieces", "transitions"])

    one = (sample.select(F.xxhash64("doc_id").alias("place"), "label", "text").repartition(1)
           .mapInArrow(fit, "languages array<string>, pieces binary, transitions binary").first())
    k = len(one.languages)
    return LanguageModel(list(one.languages), np.frombuffer(one.pieces, np.float32).reshape(-1, k),
                         np.frombuffer(one.transitions).reshape(k, k), training.bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score and lang_runs of each whole text.

    ``lang_pred`` has the largest mean chance over all words, ``score`` is that
    mean, and ``lang_runs`` lists (lang, words) for runs of words whose likeliest
    language is the same. A null text, one without a letter, and every text
    if the model has learned no language get ``und``, 0 and no runs. Columns of
    those names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lang_runs", "_letters")
    passed = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)
    runs_type = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))

    def label(batches):
        m = shared.value
        for part, texts in slices(batches, size=1 << 21):
            known = part.column("_letters").to_pylist()
            texts = [t if ok and m.languages else None for t, ok in zip(texts, known, strict=True)]
            words = hash_words(texts, NOT_LETTER)
            names, scores, runs = [], [], []
            if len(words.hashes):
                chance, _, _ = posteriors(_emissions(words, m), words.first, m.transitions)
                sums = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0)])
                best = chance.argmax(axis=1)
                cuts = np.union1d(np.flatnonzero(np.diff(best)) + 1, words.first)
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                if a == b:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    runs.append([])
                    continue
                mean = (sums[b] - sums[a]) / (b - a)
                names.append(m.languages[int(mean.argmax())])
                scores.append(float(min(1.0, mean.max())))
                own = cuts[np.searchsorted(cuts, a):np.searchsorted(cuts, b) + 1]
                runs.append([{"lang": m.languages[best[i]], "words": int(j - i)}
                             for i, j in zip(own[:-1], own[1:], strict=True)])
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c) for c in passed], pa.array(names), pa.array(scores),
                 pa.array(runs, runs_type)], [*passed, "lang_pred", "score", "lang_runs"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_letters", letters).mapInArrow(
        label, f"{kinds}, lang_pred string, score double, lang_runs array<struct<lang:string,words:int>>")
