"""Operators on documents against brute force, exact counts and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import decontamination, language, mixing, shards, shingle_join, toxicity
from cohortkit.llm.components import components
from cohortkit.llm.words import NOT_ALPHANUMERIC, hash_words

DOCS = "doc_id long, text string, lang string, source string, score double"
ODD = [(901, None), (902, ""), (903, " \t\n"), (904, "one"), (905, "one"), (906, "!!! ... 123"),
       (907, "x" * 50_000), (908, "word " * 3_000)]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(n)]


@pytest.fixture(scope="module")
def copies() -> list[tuple[int, str | None]]:
    """Groups of edited copies, a passage that many texts share, and odd rows."""
    rng, rows, passage = random.Random(1), list(ODD), words(99, 30)
    for group in range(12):
        base = words(group, rng.randrange(6, 120))
        for _ in range(rng.randrange(1, 9)):
            text = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 15)):
                text[rng.randrange(len(text))] = "edited"
            rows.append((len(rows), " ".join(text).upper() if rng.random() < 0.3 else " ".join(text)))
    for i in range(25):
        rows.append((len(rows), " ".join(passage + words(500 + i, rng.randrange(0, 25)))))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", 1.0) for i, t in rows], DOCS)


def brute_components(rows, percent=75):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("frequent", [2, 256])
def test_near_duplicates_match_brute_force(spark, copies, frequent):
    join = shingle_join.ShingleJoin(frequent=frequent)
    got = shingle_join.near_duplicates(frame(spark, copies), join).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(copies)
    assert len(got) == len(copies)


def test_different_shingles_do_not_look_repeated(spark):
    """Of 600,000 shingles, dozens share their leading 32 bits with another one."""
    text = " ".join(map(str, range(600_000)))
    repeated, frequent = shingle_join._count_shingles(frame(spark, [(1, text)]), shingle_join.ShingleJoin())
    assert np.unpackbits(repeated).sum() < 15 and not frequent.any()


def test_only_pairs_close_to_the_similarity_compare_full_sets(spark, monkeypatch):
    """Copies of one text, each with some new words, and texts that lack a bit more than the similarity allows."""
    def altered(places, names):  # made up for the test
        words = [f"w{i}" for i in range(600)]
        for i, name in zip(places, names, strict=True):
            words[i] = f"{name}x{i}"
        return " ".join(words)

    near = [(i, altered([i, 300 + i], [f"near{i}"] * 2)) for i in range(40)]
    # Two of these texts share some of their new words, which so are not single.
    far = [(100 + i, altered(range(i // 2, 594, 27), [f"far{i}"] * 15 + [f"both{i // 2}"] * 7)) for i in range(20)]
    compared, similar = [], shingle_join._across_components
    monkeypatch.setattr(shingle_join, "_across_components",
                        lambda *args: compared.append(similar(*args)) or compared[-1])
    got = shingle_join.near_duplicates(frame(spark, near + far)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(near + far)
    assert compared[0].count() < 40


def test_signatures_never_differ_in_more_bits_than_sets_in_shingles():
    every = np.random.default_rng(5).integers(0, 1 << 63, 3000, dtype=np.uint64)
    for left_out in range(1, 200):
        one, two = shingle_join._parity(every, 8192), shingle_join._parity(every[left_out:], 1024)
        assert left_out % 2 <= shingle_join._differing(one, two) <= left_out
        assert shingle_join._differing(one, two) == shingle_join._differing(two, one)


def test_near_duplicates_of_no_documents(spark):
    assert shingle_join.near_duplicates(frame(spark, [])).count() == 0


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(70, 60), (5, None)], "a long, b long")
    got = {r.node: r.component for r in components(chain).collect()}
    assert got == {i: 0 for i in range(41)} | {60: 60, 70: 60}


def test_words_hash_like_their_bytes():
    found = hash_words([b"The cat, THE dog", None, b"the"], NOT_ALPHANUMERIC)
    assert found.first.tolist() == [0, 4, 4, 5]
    assert found.hashes[0] == found.hashes[2] == found.hashes[4] != found.hashes[1]


def test_shards_are_exact_and_repeatable(spark):
    rows = spark.range(1003).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit("clash"))
    first = shards.shard_rows(rows, 7).orderBy("doc_id").collect()
    assert first == shards.shard_rows(rows.repartition(5), 7).orderBy("doc_id").collect()
    sizes = [sorted(r.slot for r in first if r.shard == s) for s in range(7)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert {len(s) for s in sizes} == {143, 144}
    assert shards.shard_rows(rows.limit(0), 7).count() == 0


def test_rows_of_a_shared_identity_are_all_dealt(spark):
    rows = spark.createDataFrame([(None,)] * 5 + [(1,)] * 30, "doc_id long")
    got = shards.shard_rows(rows, 4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in got) == [8, 9, 9, 9]


def test_hypergeometric_counts_have_the_right_mean():
    rng = random.Random(4)
    drawn = [shards.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(drawn) - 6) < 0.15 and abs(np.var(drawn) - 20 * .3 * .7 * 80 / 99) < 0.3
    matrix = shards.communication_matrix(rng, [5, 0, 7], [6, 6, 0])
    assert [sum(r) for r in matrix] == [5, 0, 7] and [sum(c) for c in zip(*matrix, strict=True)] == [6, 6, 0]


def test_mix_reaches_capped_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 9)), "en", s, 0.0) for i, s in
            enumerate(["a"] * 900 + ["b"] * 30 + ["c"] * 500 + [None] * 80)] + [(9999, None, "en", "a", 0.0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.draw_copies(docs).toPandas().merge(docs.select("doc_id", "source").toPandas())
    assert len(got) == len(rows) and got.copies.max() <= 3
    by = got.assign(taken=got["size"] * got.copies).groupby("source", dropna=False).agg(
        {"size": "sum", "target": "first", "taken": "sum"})
    assert by.target["b"] == 3 * by["size"]["b"]
    assert abs(by.target.sum() - by["size"].sum()) < 1e-6
    assert ((by.taken - by.target).abs() <= 12).all()
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == got.copies.sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_more_offsets_do_not_enlarge_the_plan_of_a_mix(spark):
    docs = spark.createDataFrame([(i, "some words", "ab"[i % 2]) for i in range(9)], "doc_id long, text string, source string")

    def size(offsets):
        drawn = mixing.draw_copies(docs, mix=mixing.Mix(offsets=offsets))
        return len(drawn._jdf.queryExecution().optimizedPlan().toString())

    assert size(20) < 1.2 * size(2)


def test_leaks_with_other_values_are_found(spark):
    items = spark.createDataFrame([
        (1, "Anna has 5 apples and gives 3 to Tom so how many apples does Anna still have with 5 pears"),
        (2, "seven plain words that are short here"), (3, None), (4, "two words")], "item_id long, text string")
    docs = frame(spark, [
        (1, "Before. Mary has 17 apples and gives 4 to Bob so how many apples does Mary still have with"
            " 17 pears and more"),
        (2, "Before. Mary has 17 apples and gives 4 to Bob so how many apples does Mary still have with"
            " 18 pears and more"),
        (3, "yes: seven plain words that are short here, no"), (4, "seven plain words that are not here"),
        *ODD])
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) <= {(1, 1), (2, 1), (3, 2)} and found[1, 1].changed and not found[3, 2].changed
    assert (2, 1) not in found
    kept = decontamination.remove_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len({d for d, _ in found})


def test_literal_copies_are_found_behind_dialogue_and_in_lower_case(spark):
    question = ("The baker sells bread to the people of a small town every morning. He bakes forty loaves before"
                " the sun is up. How many loaves are left when half of them are sold by noon?")
    named = "Yesterday Anna met Tom and Lena near Paris while Omar and Ruth went on to Rome with Ben and Ida"
    items = spark.createDataFrame([(1, question), (2, named)], "item_id long, text string")
    docs = frame(spark, [(1, 'She said, "The door is open." And then, "He left, How odd." \n' + question),
                         (2, "before that " + named.lower() + " and so on")])
    found = {(r.doc_id, r.item_id): (r.coverage, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 1): (1.0, False), (2, 2): (1.0, False)}


def test_literal_copies_of_arithmetic_are_found(spark):
    sums = spark.createDataFrame([(1, "What is 3 + 4 * 12 - 5 + 81 / 9 - 2 * 7 + 6 - 30 + 11?")],
                                 "item_id long, text string")
    docs = frame(spark, [(1, "Try this: what is 3 + 4 * 12 - 5 + 81 / 9 - 2 * 7 + 6 - 30 + 11? Good luck"),
                         (2, "Try this: what is 8 + 1 * 13 - 6 + 80 / 5 - 3 * 9 + 4 - 31 + 12? Good luck")])
    found = [(r.doc_id, r.coverage, r.changed) for r in decontamination.find_leaks(docs, sums).collect()]
    assert found == [(1, 1.0, False)]


def test_forward_backward_in_blocks_equals_the_recursion():
    rng = np.random.default_rng(0)
    scores, moves, first = rng.normal(size=(150, 3)), rng.normal(size=(3, 3)), np.array([0, 1, 1, 40, 150])
    got, _, _ = language.posteriors(scores, first, moves)
    for a, b in zip(first[:-1], first[1:], strict=True):
        state, forward, back = np.ones(3) / 3, [], np.ones(3)
        for i in range(a, b):
            state = (state @ np.exp(moves)) * np.exp(scores[i])
            forward.append(state)
        for i in range(b - 1, a - 1, -1):
            both = forward[i - a] * back
            assert np.allclose(both / both.sum(), got[i])
            back = np.exp(moves) @ (np.exp(scores[i]) * back)


def held_out(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages_of_held_out_and_switched_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    model = language.train_languages(docs.where(fold != 2))
    got = language.identify_languages(docs, model).toPandas()
    test = got[[held_out(i, 4) == 2 for i in got.doc_id]]
    assert (test.lang == test.lang_pred).mean() > 0.9
    one, two = (docs.where(f"lang = '{x}' and n_chars > 500").first().text[:400] for x in ("de", "es"))
    odd = language.identify_languages(frame(spark, [(1, one + "\n" + two), *ODD]), model)
    rows = {r.doc_id: r for r in odd.collect()}
    assert {r.lang for r in rows[1].lang_runs} >= {"de", "es"}
    assert [rows[i].lang_pred for i in (901, 902, 903, 906)] == ["und"] * 4
    untaught = language.train_languages(docs.limit(0))
    assert language.identify_languages(docs.limit(3), untaught).first().lang_pred == "und"


def test_text_features_count_once_per_text():
    texts = [b"one two one two one two", None, b"", b"ONE two", b"one", b"one two"]
    found, first = toxicity.text_features(texts, 22)
    of = [found[a:b].tolist() for a, b in itertools.pairwise(first)]
    # Two words, two pairs of neighbours and two pairs around one word.
    assert [len(x) for x in of] == [6, 0, 0, 3, 1, 3]
    assert all(x == sorted(set(x)) for x in of)
    assert of[3] == of[5] and set(of[4]) < set(of[3]) < set(of[0])
    nothing, first = toxicity.text_features([None, b"", b" !"], 22)
    assert len(nothing) == 0 and first.tolist() == [0, 0, 0, 0]


def test_toxicity_of_held_out_texts(spark):
    rng, rows, labels = random.Random(3), list(ODD), []
    for i in range(600):
        text = words(i, 30)
        if i % 4 == 0:
            text[rng.randrange(30)] = "nastyword"
        rows.append((i, " ".join(text)))
        if i < 450:
            labels.append((i, int(i % 4 == 0)))
    docs = frame(spark, rows)
    model = toxicity.train_toxicity(docs, spark.createDataFrame([*labels, (None, 1), (3, None)],
                                                                "doc_id long, label int"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(450, 600))
    assert len(model.features) < 500
    empty = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert {r.score for r in toxicity.score_toxicity(docs.limit(2), empty).collect()} == {0.5}


def test_equal_rows_share_the_copies_drawn(spark):
    rows = [(1, "ten words " * 5, "a", i, 0) for i in range(1000)] + [(i, "w " * 10, "b", 0, 0) for i in range(1000)]
    rows += [(None, "left as it is", "c", 7, 7)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies int, each int")
    weights = spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int")
    mixed = Counter(r.source for r in mixing.mix_sources(docs, weights).collect())
    # 20,000 words go 1 to 3 to the two sources of 10,000 each; a source without a weight stays.
    assert mixed["c"] == 50
    assert abs(mixed["a"] - 500) <= 1 and abs(mixed["b"] - 1500) <= 1
    assert mixing.mix_sources(docs, weights).columns == docs.columns


def test_leaks_go_whatever_their_ids(spark):
    question = " ".join(words(7, 40))
    rows = [(None, question), (None, "clean text"), (5, question), (5, "another clean text"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    kept = decontamination.remove_leaks(docs, items)
    assert sorted(str(r.text) for r in kept.collect()) == ["None", "another clean text", "clean text"]
