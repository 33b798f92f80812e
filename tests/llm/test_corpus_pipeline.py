"""The way from documents to token ids, on small made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline
from shopseg.llm.mixing import mixing_order


def test_token_ids_keep_their_place_in_the_mix(spark, tmp_path):
    rows = [(i, f"document number {i}", "en", "large" if i % 5 else "small", 20) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(4)
    stages = dict(corpus_pipeline.STAGES)
    stages["source mix"](spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    found = stages["segmentation"](spark, spark.read.parquet(f"{tmp_path}/mixed"), "").where("sample = 0")
    expected = [r.doc_id for r in mixing_order(docs).orderBy("slot", "place").collect()]
    assert [r.doc_id for r in found.orderBy("slot", "place").collect()] == expected


def test_different_texts_with_one_id_both_stay(spark):
    texts = {n: " ".join(f"{n}{i * i % 97}" for i in range(80)) for n in ("river", "stone")}
    rows = [(5, texts["river"]), (5, texts["stone"]), (7, texts["river"]), (9, texts["stone"]), (5, texts["river"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = dict(corpus_pipeline.STAGES)["near-duplicates"](spark, docs, "").collect()
    assert sorted(map(tuple, found)) == sorted(rows[:2])


NAMES = "doc_id long, text string, lang string, source string, n_chars int, _hash int, _spans string, _name int, _order string, document int, `key` int, starts int, ends int"


def invented_documents():
    chance = random.Random(6)
    words = lambda n: " ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 9))) for _ in range(n))
    texts = {i: words(60) for i in range(60)}
    texts |= {60: texts[7], 62: words(30) + " password=made4Tests " + words(30), 63: None, 64: "", 65: words(40_000)}
    texts[66] = texts[65] + " end"
    return [(i, t, "en" if i % 9 else None, "abc"[i % 3] if i % 7 else None, len(t or "")) for i, t in texts.items()] + [(None, words(50), "en", "a", 9)]


def test_all_stages_with_nulls_copies_and_columns_of_any_name(spark, tmp_path):
    rows = [(*r, i, "mine", i, None, i, i, i, i) for i, r in enumerate(invented_documents())]
    rows.append(rows[3])
    docs = spark.createDataFrame(rows, NAMES)
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        assert docs.columns[: len(rows[0])] == [c.split()[0].strip("`") for c in NAMES.split(", ")]
    found = {r.doc_id: r for r in docs.collect()}
    assert docs.count() == len(found)
    assert set(found) == {None, *range(60), 62, 65}
    assert "made4Tests" not in found[62].text and "[secret]" in found[62].text and found[62].n_chars == len(found[62].text)
    assert all((r._spans, r._order, r._hash) == ("mine", None, r.starts) for r in found.values())
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in ids.where("round_trip").collect()} == set(found)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
