"""The corpus pipeline over a small made-up corpus with odd rows, and its stages over nothing."""

from __future__ import annotations

import pytest
from corpus_pipeline import STAGES, drop_toxic, mix_sources, run
from made import documents, odd_texts, words
from panelkit.llm.source_mixing import mixed_sources


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    # "blarg" is made up for the test and stands for an insult.
    texts = [" ".join([*words(i, 40), "blarg"] if i % 5 == 0 else words(i, 40)) for i in range(200)]
    texts += [texts[1], texts[2] + " more", *odd_texts()]
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_decisions_of_all_stages_take_effect(spark, folder):
    tokens = run(spark, folder).toPandas()
    kept = set(tokens.doc_id)
    assert not kept & set(range(0, 200, 5)), "toxic documents go"
    assert {i for i in range(200) if i % 5} <= kept, "clean documents stay"
    assert len(kept & {200, *range(202, 205)}) == 1, "of the texts without words left, one stays"
    assert tokens.doc_id.duplicated().any(), "small sources are repeated"


def test_stages_keep_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        out = stage(spark, docs.limit(0), folder)
        assert out.count() == 0
        assert name == STAGES[-1][0] or out.columns == docs.columns


def test_toxic_rows_go_whatever_their_id(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id in (1, 5)")
    same = docs.selectExpr("if(doc_id = 5, null, doc_id) doc_id", *docs.columns[1:]).unionByName(docs.selectExpr("7L doc_id", *docs.columns[1:]))
    # The model is learnt from all documents, the rows to judge follow them.
    every = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id != 7").unionByName(same)
    kept = [r["doc_id"] for r in drop_toxic(spark, every, folder).collect()]
    assert None not in kept and kept.count(7) == 1 and kept.count(1) == 2


def test_mixture_is_in_order_of_epochs_and_blocks(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    block = {(r["doc_id"], r["epoch"]): r["block"] for r in mixed_sources(docs).collect()}
    places, seen = [], {}
    for r in mix_sources(spark, docs, folder).collect():
        epoch = seen[r["doc_id"]] = seen.get(r["doc_id"], 0) + 1
        places.append((epoch, block[r["doc_id"], epoch]))
    assert places == sorted(places) and len(places) == len(block)
