"""Learning a two-class score from labelled rows and applying it to all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.llm import boosted_trees

#: Bound on the labelled rows that a classifier is fitted on; a hash of the id picks them.
TRAINING_ROWS = 20_000


def training_labels(labels: DataFrame, label_col: str, learn: Column, id_col: str = "doc_id",
                    most: int = TRAINING_ROWS) -> DataFrame:
    """At most ``most`` rows of ``doc_id`` and ``label`` among those that ``learn`` allows.

    Of repeated labels for an id the largest counts; null ids and labels are left out.
    """
    return (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
            .dropna().groupBy("doc_id").agg(F.max("label").alias("label")).where(learn)
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def score_features(features: DataFrame, known: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``score`` for rows of ``doc_id`` and ``features`` (``width`` doubles).

    Boosted trees learn from ``known``, whose size is bounded, and score every
    row. Without labels of both kinds, all rows get the mean label.
    """
    sample = features.join(F.broadcast(known), "doc_id").select("features", "label").toPandas()
    rows = np.stack(sample["features"]) if len(sample) else np.zeros((0, width))
    model = boosted_trees.fit(rows, sample["label"].to_numpy(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, width)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(values))],
                                             names=["doc_id", "score"])
    return features.mapInArrow(run, "doc_id long, score double")
