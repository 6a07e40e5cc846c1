"""The corpus pipeline on documents with odd rows and columns named like internal ones."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import rows
from tests.llm.conftest import prose
from vintagecard.llm.text import saved

CLASHING = ["_id", "_key", "_own_hash", "own", "doc", "a.b"]


def test_stages_keep_clean_documents_with_their_columns(spark, odd_rows, tmp_path):
    clean = [(100 + i, prose(200 + i, 120)) for i in range(40)]  # made-up texts
    copies = [(300 + i, clean[i][1].upper().replace("É", "é")) for i in range(5)]
    near = [(400 + i, clean[10 + i][1] + " ka") for i in range(5)]
    texts = [(r[0], r[1]) for r in odd_rows] + clean + copies + near
    table = [(i, t, "en", None if k % 9 == 0 else "web", len(t or ""), *[f"{c} of {k}" for c in CLASHING]) for k, (i, t) in enumerate(texts)]
    names = ", ".join(f"`{c}` string" for c in CLASHING)
    docs = spark.createDataFrame(table, f"doc_id long, text string, lang string, source string, n_chars long, {names}")
    # Made-up labels: one document in ten is toxic by its label alone.
    labels = spark.createDataFrame([(100 + i, 1, int(i % 10 == 0)) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    given = {tuple(r) for r in table}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = saved(stage(spark, docs, str(tmp_path)), "stage")
        if name != "best-fit packing":
            assert docs.columns == before.columns and {tuple(r) for r in docs.collect()} <= given
    assert before.count() == before.select("doc_id", "text").distinct().count()
    left = {r["doc_id"] for r in rows(before)}
    assert not left & {4, 5, 6}  # texts without words go
    for a, b in [(c[0], 100 + i) for i, c in enumerate(copies)] + [(n[0], 110 + i) for i, n in enumerate(near)]:
        assert len(left & {a, b}) == 1  # one of each group of copies stays
    assert {i for i, _ in clean[5:10] + clean[15:]} <= left
    assert {r["doc_id"] for r in rows(docs)} == left and os.path.isdir(tmp_path / "labels.parquet")
