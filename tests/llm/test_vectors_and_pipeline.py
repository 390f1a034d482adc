"""Near-duplicate vectors against brute force, and the whole corpus pipeline on a small table."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

import corpus_pipeline
from pricelake.llm import near_vectors


def brute_force(vectors, threshold):
    usable = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for v in vectors]
    links, component = [0] * len(vectors), list(range(len(vectors)))
    for a in range(len(vectors)):
        for b in range(a):
            if usable[a] and usable[b] and len(vectors[a]) == len(vectors[b]):
                x, y = np.array(vectors[a], float), np.array(vectors[b], float)
                if x @ y / math.sqrt((x @ x) * (y @ y)) >= threshold:
                    links[a] += 1
                    links[b] += 1
                    low, high = sorted((component[a], component[b]))
                    component = [low if c == high else c for c in component]
    return links, component


@pytest.mark.parametrize("block", [4096, 20])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", 16)
    random = np.random.Generator(np.random.PCG64(2))
    centres = random.normal(size=(12, 8))
    vectors = [(centres[i % 12] * (1 + i % 3) + random.normal(size=8) * 0.12).tolist() for i in range(150)]
    vectors += [vectors[0], vectors[0], [0.0] * 8, None, [], [None] + [1.0] * 7, [float("nan")] * 8, [1.0, 0.0], [2.0, 0.0], [-0.0, 1.0]]
    links, component = brute_force(vectors, 0.95)
    rows = near_vectors.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert {row.vec_id: (row.n_links, row.component_id, row.kept) for row in rows} == {
        i: (links[i], component[i], component[i] == i) for i in range(len(vectors))
    }


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert sorted(docs.columns) == sorted(documents.columns)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).select("doc_id").distinct().count() == counts[-1]
