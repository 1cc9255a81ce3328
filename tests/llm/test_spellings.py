"""Spelling variants against a comparison of all words. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cohortkit.llm.spellings import SpellingRule, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def brute_variants(texts, rule):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= rule.letters and n >= rule.occurrences}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= rule.ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("rule", [SpellingRule(), SpellingRule(letters=3, occurrences=1, ratio=2)])
def test_variants_match_a_comparison_of_all_words(spark, rule):
    rng, texts = random.Random(2), [None, "", "123 -- !", "É" * 9, "x" * 20_000]
    for _ in range(16):
        word = "".join(rng.choice("abcdeÉé") for _ in range(rng.randrange(3, 13)))
        for copies in (400, 40, 4, 2, 2):
            texts.append(f"{word}, {word.upper()}\n" * copies)
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(["", "a", "b"]) + word[place + rng.randrange(2):]
    docs = spark.createDataFrame([(i, t, 1, "n") for i, t in enumerate(texts)],
                                 "word int, text string, n int, form string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs, rule).collect()}
    want = brute_variants(texts, rule)
    assert got == want
    assert any(v[0] and v[0] != v[1] for v in want.values())


def test_no_texts_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
