"""The corpus pipeline, stage by stage: each works on what the one before it kept."""

from __future__ import annotations

import re

import corpus_pipeline
from lakehold.llm.common import saved


def test_stages_drop_and_change_what_they_should(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = spark.read.parquet(f"{folder}/documents.parquet")
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    docs, kept = first, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder))
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        if name != "tokens":
            assert docs.columns == first.columns
    texts = {r.doc_id: r.text for r in first.collect()}
    assert set(texts) > set(kept["quality"]) > set(kept["near_duplicates"]) >= set(kept["decontamination"])
    judged = [(i in kept["quality"]) == bool(good) for i, good in quality.items() if i in texts]
    assert sum(judged) > 0.9 * len(judged)
    assert {texts[i] for i in kept["quality"]} == set(kept["near_duplicates"].values()) | {
        texts[i] for i in kept["quality"].keys() - kept["near_duplicates"].keys()}
    assert len(set(kept["near_duplicates"].values())) == len(kept["near_duplicates"])
    words = lambda text: " ".join(re.findall(r"\w+", text.lower()))
    left = [words(text) for text in kept["decontamination"].values()]
    assert not any(words(item) in text for item in items for text in left)
    assert kept["secrets"].keys() == kept["decontamination"].keys()
    assert not any(re.search("AKIA[A-Z0-9]{14,}", text) for text in kept["secrets"].values())
    assert kept["tokens"] == kept["secrets"]
    assert all(r.n_tokens == len(r.token_ids) for r in docs.collect())
