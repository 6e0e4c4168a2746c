"""Each stage of the corpus pipeline, on small made-up documents with repeated rows and clashing column names."""

import os
import random

import pytest

import corpus_pipeline as pipeline
from dichot.sources.tables import read_table

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, score string, row string, n_words int, `odd.name` int"
FINNISH = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto."


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, len(t or ""), "s", "r", 5, 1) for i, t, lang in rows], SCHEMA).repartition(3)


def prose(seed, n):
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(500)], k=n))


@pytest.fixture(scope="module")
def real(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.001"), "documents").where("lang is not null and length(text) > 300")
    return [(r["doc_id"], r["text"], r["lang"]) for r in docs.collect()]


def carried(docs):
    """The columns that no stage may touch."""
    return {tuple(r)[4:] for r in docs.collect()} == {("s", "r", 5, 1)}


def test_only_texts_in_no_known_language_go(spark, real):
    letters = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz  ", k=400))
    odd = [(10**6, FINNISH, "en"), (10**6 + 1, letters, None), (10**6 + 2, None, "en"), (10**6 + 3, " 12", None), (10**6 + 4, real[0][1], None)]
    docs = table(spark, real + odd + real[:1])
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and carried(kept)
    found = sorted((r["doc_id"], r["lang"]) for r in kept.collect())
    assert found == sorted([(i, lang) for i, _, lang in real + real[:1]] + [(10**6 + 4, real[0][2])])


def test_common_lines_go(spark):
    docs = table(spark, [(i, f"Shared line\nown {i}", "en") for i in range(12)] + [(20, None, "en")])
    kept = pipeline.drop_common_lines(spark, docs, "")
    assert kept.columns == docs.columns and carried(kept)
    assert {r["doc_id"]: r["text"] for r in kept.where("doc_id < 20").collect()} == {i: f"own {i}" for i in range(12)}
    assert kept.where("n_chars != length(text)").count() == 0


def test_one_of_each_group_stays(spark):
    first, other = prose(1, 200), prose(2, 200)
    rows = [(1, first, "en"), (1, first, "en"), (5, first + " more", "en"), (5, other, "en"), (9, other, "en"), (7, prose(3, 50), "en"), (None, prose(4, 50), "en")]
    docs = table(spark, rows)
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and carried(kept)
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == 4 and {t.removesuffix(" more") for t in texts} == {first, other, prose(3, 50), prose(4, 50)}


def test_repeated_passages_go(spark):
    shared = prose(5, 40)
    docs = table(spark, [(1, f"{prose(6, 60)} {shared}", "en"), (2, f"{shared} {prose(7, 60)}", "en"), (3, prose(8, 60), "en")])
    kept = pipeline.remove_repeats(spark, docs, "")
    assert kept.columns == docs.columns and carried(kept)
    assert {r["doc_id"]: len(r["text"].split()) for r in kept.collect()} == {1: 60, 2: 60, 3: 60}


def test_stages_run_one_after_another_and_on_no_documents(spark, real):
    for rows in (real + real[:3], []):
        docs = table(spark, rows)
        for _, stage in pipeline.STAGES:
            docs = stage(spark, docs, "")
        assert {r["doc_id"] for r in docs.select("doc_id").distinct().collect()} <= {r[0] for r in rows}
        assert docs.isEmpty() == (not rows)
