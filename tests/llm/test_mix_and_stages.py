"""Equal documents in the source mix, and pipeline stages on rows whose columns clash with inner names. Rows are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starforge.llm import source_mix


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_documents_of_equal_size(spark, seed):
    docs = spark.createDataFrame([(i, "a", "four words of text") for i in range(2048)] + [(5000, "b", "x")], "doc_id bigint, source string, text string")
    rows = source_mix.mix_sources(docs, seed=seed, weights=(1,), share=0.5).where("source_size > 1").collect()
    assert len(rows) == 2048 and {r["copies"] for r in rows} == {0, 1}
    assert abs(sum(r["copies"] * r["size"] for r in rows) - rows[0]["target"]) <= 4


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix])
def test_stages_keep_all_columns(spark, stage):
    text = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(20)]
    rows = [(i, t, "en", "s", *(f"{c}{i}" for c in "abcdef")) for i, t in enumerate(text)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, _key string, _unit string, key string, unit string, row string, copies string")
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    kept = {tuple(r) for r in found.collect()}
    assert kept and kept <= set(rows)
    if stage is corpus_pipeline.drop_near_duplicates:
        assert len(kept) == 20
