"""Document quality from histogram gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import bucket_of, per_batch, read_table, saved, texts_of
from lakehold.llm.labelled import score_features, training_labels

#: A document counts as good from this score on.
GOOD = 0.7

_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
          "space": b" \t\r", "line_end": b"\n", "stop": b".,;:", "loud": b"!?", "bar": b"|", "markup": b"<>{}[]/\\=_",
          "symbol": b"#$%&*@^~+"}
_MEMBERS = np.array([[byte in kind for byte in range(256)] for kind in _KINDS.values()], np.float64)
STATISTICS = [*_KINDS, "non_ascii", "length", "words", "word_length", "distinct_words", "top_word",
              "distinct_lines", "line_length", "longest_word"]


def text_statistics(text: str) -> list[float]:
    """The values named by STATISTICS: shares of byte kinds, then measures of words and lines."""
    data = text.encode("utf-8", "replace")
    size = max(1, len(data))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.lower().split(), data.split(b"\n")
    distinct, n = Counter(words), max(1, len(words))
    top = max(distinct.values(), default=0) / n
    return [*(_MEMBERS @ counts / size), counts[128:].sum() / size, np.log1p(len(data)), np.log1p(len(words)),
            sum(map(len, words)) / n, len(distinct) / n ** 0.8, top, len(set(lines)) / len(lines),
            np.log1p(size / len(lines)), np.log1p(max(map(len, distinct), default=0))]


def _statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = [np.array(text_statistics(text)) for text in batch.column("text").to_pylist()]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                      names=["doc_id", "features"])


def score_quality(documents: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; higher: label 1 likelier) for each document.

    ``learn`` tells, from ``doc_id``, whose labels may be used. Null and empty
    texts get a score like any other; an empty table gives an empty result.
    """
    features = saved(texts_of(documents, id_col, text_col)
                     .mapInArrow(per_batch(_statistics), "doc_id long, features array<double>"))
    return score_features(features, training_labels(labels, label_col, learn, id_col), len(STATISTICS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of one id in four are held out."""
    held_out = bucket_of("doc_id", 4) == 2
    scores = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
