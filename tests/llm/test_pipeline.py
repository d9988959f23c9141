"""The whole preparation pipeline on rows that are easy to trip over."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import ODD_ROWS, prose


def _run(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 2)) for i in range(100, 120)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_of_odd_and_repeated_rows(spark, table, tmp_path):
    base = prose(1, 200)
    rows = [*ODD_ROWS, (50, base), (51, base.upper()), (52, base + " more"), (60, prose(2, 200))]
    docs = table(rows)
    found = _run(spark, docs, tmp_path)
    assert found.columns == [*(c for c in docs.columns if c != "text"), "ids", "n_tokens", "restored"]
    kept = found.collect()
    assert all(r.restored for r in kept)
    # With a single source the mix takes every document once.
    ids = [r.doc_id for r in kept]
    assert len(ids) == len(set(ids)) and {6, 7, 8, 60} <= set(ids)
    assert len({50, 51, 52} & set(ids)) == 1


def test_pipeline_of_an_empty_table(spark, table, tmp_path):
    assert _run(spark, table(ODD_ROWS).limit(0), tmp_path).count() == 0
