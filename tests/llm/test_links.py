"""Operators on vectors, URLs, messages, and the pipeline. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortkit.llm import embedding_links, jobs, quotations, url_rules
from tests.compare import diff, duck_bag, spark_bag


def brute_links(rows, cosine):
    links, parent = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    unit = {}
    for i, v, _ in rows:
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            unit[i] = np.array(v) / np.linalg.norm(v)
    for i, v, one in rows:
        for j, w, two in rows:
            if i < j and one == two and one is not None and i in unit and j in unit and len(v) == len(w):
                if unit[i] @ unit[j] >= cosine:
                    links[i] += 1
                    links[j] += 1
                    low, high = sorted((root(i), root(j)))
                    parent[high] = low
    return {i: (links[i], root(i), root(i) == i) for i, _, _ in rows}


@pytest.mark.parametrize("block", [20, 4096])
def test_embedding_links_match_brute_force(spark, block):
    rng, rows = np.random.default_rng(5), []
    for _ in range(12):
        base = rng.standard_normal(16)
        for _ in range(int(rng.integers(1, 9))):
            noisy = base + rng.choice([0, 0.05, 0.2]) * rng.standard_normal(16)
            rows.append((len(rows), (noisy * rng.choice([1, 2])).tolist(), int(rng.integers(0, 2))))
    rows += [(500, None, 0), (501, [], 0), (502, [0.0] * 16, 0), (503, [None] + [1.0] * 15, 0),
             (504, [float("nan")] + [1.0] * 15, 0), (505, [1.0] * 16, None), (506, [1.0] * 16, None),
             (507, [1.0, 0.0], 0), (508, [2.0, 0.0], 0), (509, [2.0, 0.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_links.link_embeddings(frame, embedding_links.CosineLinks(block=block)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute_links(rows, 0.98)
    assert embedding_links.link_embeddings(frame.limit(0)).count() == 0


def test_estimates_are_unbiased():
    rng = np.random.default_rng(1)
    pair = rng.standard_normal((2, 32))
    pair /= np.linalg.norm(pair, axis=1, keepdims=True)
    drawn = [embedding_links.estimates(pair @ embedding_links.rotations(32, 32, s).T)[0][0, 1]
             for s in range(600)]
    assert abs(np.mean(drawn) - pair[0] @ pair[1]) < 0.03


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_url_verdicts_match_sql(spark, data_root, scale):
    import duckdb
    from importlib.resources import files

    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{data_root}/{scale}/pages.parquet'")
    want = duck_bag(con, (files("cohortkit.llm") / "url_verdicts.sql").read_text())
    got = spark_bag(jobs.url_verdicts(spark, f"{data_root}/{scale}"))
    assert got == want, diff(got, want)


def test_odd_urls(spark):
    urls = [None, "", "no scheme/x", "http://EXAMPLE.org/es/1", "http://example.org", "a://b://c/fr/",
            "http://x.com/fr/?q=/de/", "http://notexample.org/es/", "http://com/de/#a", "http://x.com/fr/"]
    pages = spark.createDataFrame([(u, "mine") for u in urls + urls[-1:]], "url string, rule string")
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules).collect()
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert len(got) == len(urls) + 1
    assert found[None] == found[""] == found["no scheme/x"] == ("", "", None, "allow")
    assert found["http://EXAMPLE.org/es/1"] == ("example.org", "/es/1", "example.org/es/", "block")
    assert found["http://example.org"] == ("example.org", "", None, "allow")
    assert found["http://notexample.org/es/"][2:] == ("org/", "allow")
    assert found["http://com/de/#a"] == ("com", "/de/", "com/de/", "block")
    assert url_rules.judge_urls(pages, rules.limit(0)).where("rule is null").count() == len(got)


def test_quotations_rebuild_the_thread(spark):
    rows = [(1, 0, "a", "Hello there\nHow are you?"), (1, 1, "b", "> Hello there\n> How are you?\nFine"),
            (1, 2, "a", ">> Hello there\n> Fine\nGood"), (1, 3, "c", "> how  are you?\nMe too"),
            (1, 4, "c", "> who said this\nUnknown"), (2, 0, "a", None), (2, None, "b", "x"), (2, 1, "a", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn): r for r in quotations.link_quotations(frame).collect()}
    assert len(got) == len(rows)
    assert [got[1, t].reply_to for t in range(5)] == [None, 0, 1, 0, None]
    assert [got[1, t].depth for t in range(5)] == [0, 1, 2, 1, 0]
    assert [got[1, t].position for t in range(5)] == [1, 2, 3, 4, 5]
    assert [got[1, t].text for t in range(1, 5)] == ["Fine", "Good", "Me too", "Unknown"]
    assert got[2, 0].text is None and got[2, None].text == "x"
    assert quotations.link_quotations(frame.limit(0)).count() == 0


def test_repeated_lines_do_not_mislead_the_thread(spark):
    """Greetings, signatures and short answers recur; the messages are made up for the test."""
    def mail(said):
        return f"Hi all,\n{said}\nBest wishes\nAnna"

    def quoted(text):
        return "\n".join("> " + line for line in text.split("\n"))

    rows = [(0, mail("The first plan")), (1, mail("The second plan")), (2, mail("The third plan")),
            (3, quoted(mail("The second plan")) + "\nI like it"), (4, "thanks"), (5, "More news"), (6, "thanks"),
            (7, "> thanks\nNo problem"), (8, "> The second plan\n> Best wishes\nSame here"),
            (9, quoted(mail("The second plan")) + "\n> cut off here\nAn edited quotation")]
    frame = spark.createDataFrame([(c, t, "a", text) for c in (1, 2) for t, text in rows],
                                  "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn): r.reply_to for r in quotations.link_quotations(frame).collect()}
    want = {3: 1, 7: 6, 8: 1, 9: 1}
    assert got == {(c, t): want.get(t) for c in (1, 2) for t, _ in rows}


def test_sources_are_found_across_chunks(spark):
    """One line that is said and quoted all the time fills several chunks."""
    rows = [(1, t, "a", "yes" if t % 2 == 0 else "> yes\nno") for t in range(400)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.turn: r.reply_to for r in quotations.link_quotations(frame).collect()}
    assert got == {t: t - 1 if t % 2 else None for t in range(400)}


DOCS = "doc_id long, text string, lang string"


def test_missing_languages_are_filled_in(spark):
    english, german = "the house and the garden are near the river", "das Haus und der Garten sind nah am Fluss"
    rows = [(i, *pair) for i, pair in enumerate([(english, "en"), (german, "de")] * 40)]
    rows += [(100, english, None), (101, german, None), (102, "12 + 3", "en"), (103, None, "en")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r.lang for r in corpus_pipeline.keep_identified(spark, docs, "").collect()}
    assert (got[100], got[101]) == ("en", "de") and not {102, 103} & set(got)
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_identified(spark, unknown, "").count() == len(rows) - 2


def test_one_row_of_each_text_stays_whatever_its_id(spark, scratch):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in ("a", "b", "c", "d"))
    rows = [(1, one), (1, one), (1, one), (None, two), (None, two), (5, three), (7, three), (7, four), (None, one)]
    spark.createDataFrame([(*r, "en") for r in rows], DOCS).repartition(3).write.parquet(f"{scratch}/docs")
    got = corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(f"{scratch}/docs"), "").collect()
    assert sorted((r.text, r.doc_id) for r in got) == [(one, 1), (two, None), (three, 5), (four, 7)]


def test_texts_without_ids_are_sharded_the_same_in_every_run(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "en") for i in range(200)], DOCS)
    one, two = (sorted((r.text, r.shard, r.slot) for r in corpus_pipeline.shuffle_into_shards(spark, d, "").collect())
                for d in (docs, docs.orderBy(F.reverse("text"))))
    assert one == two


def test_pipeline_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "shard", "slot"]
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    leaked = {r.doc_id for r in jobs.benchmark_leaks(spark, folder).collect()}
    copies = {r.doc_id for r in jobs.near_duplicate_documents(spark, folder)
              .where("doc_id <> component_id").collect()}
    assert ids and not ids & leaked and not ids & copies
