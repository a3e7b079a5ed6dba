"""Toxicity by compression distance.

Two zstandard dictionaries are made: one trained on ordinary text, and one that
puts toxic text before the same content. A window that resembles toxic text
compresses shorter with the second. Windows are single words in UTF-16, where a
literal is dear and a match cheap, so that even a short word tells. How many of
a document's windows gain how much decides its score; boosted trees calibrate
those thresholds on labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import bucket_of, per_batch, read_table, saved, texts_of, words_of
from lakehold.llm.labelled import score_features, training_labels

#: Bytes of ordinary text in both dictionaries.
ORDINARY_BYTES = 4096
#: Labelled ordinary documents whose whole texts train the ordinary dictionary.
ORDINARY_TEXTS = 500
#: Characters of the shortest and the longest beginning that stands for the inflected forms of a word.
STEM_LENGTHS = (4, 9)
#: Least log-likelihood ratio of a telling beginning, and its least part of the best one's ratio. What
#: tells less than that mostly comes from copies with small changes, of which each repeats all its words.
LEAST_RATIO, LEAST_PART = 15, 0.05
#: A document counts as toxic from this score on.
TOXIC = 0.7
#: Bytes gained by a window, at each of which windows are counted.
GAINS = (3, 5, 7, 9, 11, 13)
#: Distinct windows that a task remembers before it starts anew; this bounds memory only.
KEPT_WINDOWS = 500_000


def _settings(size: int) -> zstandard.ZstdCompressionParameters:
    """Settings with which a window can refer to all of a dictionary of ``size`` bytes."""
    log = max(14, size.bit_length())
    # Two links for each byte and a deep search, or else the longest match among similar words is missed.
    return zstandard.ZstdCompressionParameters(
        window_log=log, hash_log=log, chain_log=log + 1, search_log=8, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_checksum=False, write_dict_id=False)


def _wide(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""]).decode("utf-8", "ignore").encode("utf-16-le")


class Distance:
    """Bytes that a window saves with the toxic dictionary rather than the ordinary one."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]) -> None:
        shorter = _wide(ordinary)
        self.ordinary, self.toxic = (self._compressor(text) for text in (shorter, _wide(toxic) + shorter))
        self.seen: dict[bytes, int] = {}

    @staticmethod
    def _compressor(text: bytes):
        dictionary = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = _settings(len(text))
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress

    def gains(self, words: list[bytes]) -> np.ndarray:
        for word in set(words).difference(self.seen):
            window = _wide([word])
            self.seen[word] = len(self.ordinary(window)) - len(self.toxic(window))
        return np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))

    def features(self, text: str) -> list[float]:
        if len(self.seen) > KEPT_WINDOWS:
            self.seen = {}
        gains = self.gains(words_of(text))
        above = [float((gains >= gain).sum()) for gain in GAINS]
        share = [count / max(1, len(gains)) for count in above]
        return [*above, *share, float(gains.max(initial=0)), float(np.log1p(len(gains)))]


def _beginnings(word: str) -> list[str]:
    """The whole word, marked by a space, and its beginnings."""
    least, most = STEM_LENGTHS
    return [word + " ", *(word[:length] for length in range(least, min(most, len(word)) + 1))]


def telling_words(labelled: DataFrame) -> list[bytes]:
    """Words that mark toxic text, the most telling ones last, from distinct rows of ``text`` and ``label``.

    Beginnings of words are judged by how many more toxic than ordinary documents
    hold them than chance allows, by the log-likelihood ratio. So the inflected forms
    of a word tell together, though each may be rare. Every word of a toxic
    document that has a telling beginning is returned; the labelled rows, and with
    them these words, are bounded in number.
    """
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            parts = {part for word in set(words_of(text)) for part in _beginnings(word.decode())}
            counts[label > 0].update(parts | {""})  # the empty part counts documents
        parts = list({*counts[0], *counts[1]})
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.string()), *(pa.array([c[p] for p in parts], pa.int64()) for c in counts)],
            names=["part", "ordinary", "toxic"])

    counts = saved(labelled.mapInArrow(per_batch(rows), "part string, ordinary long, toxic long")
                   .groupBy("part").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    total = counts.where("part = ''").first()
    if not (total and total.toxic and total.ordinary):
        return []
    share = total.toxic / (total.toxic + total.ordinary)
    term = lambda n, expected: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / expected)).otherwise(0.0)
    every = F.col("toxic") + F.col("ordinary")
    ratio = 2 * (term("toxic", every * share) + term("ordinary", every * (1 - share)))
    ratios = counts.where((F.length("part") > 0) & (F.col("toxic") > every * share)).select("part", ratio.alias("ratio"))
    best = ratios.agg(F.coalesce(F.max("ratio"), F.lit(0.0))).first()[0]
    telling = ratios.where(F.col("ratio") > max(LEAST_RATIO, LEAST_PART * best))
    least, most = STEM_LENGTHS
    word = F.rtrim("part")
    stems = F.transform(F.sequence(F.lit(least), F.lit(most)), lambda length: F.substring(word, F.lit(1), length))
    found = (counts.where("toxic > 0 and part like '_% '").select(
        word.alias("word"), F.explode(F.array_distinct(F.concat(F.array("part"), F.filter(stems, lambda s: F.length(s) >= least)))).alias("part"))
        .join(telling, "part").groupBy("word").agg(F.max("ratio").alias("ratio")).orderBy("ratio", "word"))
    return [row.word.encode() for row in found.collect()]


def train_dictionaries(labelled: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Words for the toxic and the ordinary dictionary from rows of ``text`` and ``label``.

    The ordinary dictionary is trained on whole ordinary texts.
    """
    toxic = telling_words(labelled)
    texts = [b" ".join(words_of(row.text)) for row in labelled.where("label = 0").orderBy(F.xxhash64("text"))
             .limit(ORDINARY_TEXTS).collect()]
    pieces = [text[i:i + 200] for text in texts for i in range(0, len(text), 200)]
    try:
        trained = zstandard.train_dictionary(2 * ORDINARY_BYTES, pieces).as_bytes()[-ORDINARY_BYTES:]
    except zstandard.ZstdError:  # too little text to train on
        trained = b" ".join(pieces)[:ORDINARY_BYTES]
    return toxic, words_of(trained.decode("utf-8", "ignore"))[1:]


def score_toxicity(documents: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; higher: toxic likelier) for each document.

    ``learn`` tells, from ``doc_id``, whose labels may be used. Null and empty
    texts have no windows and get the score of such texts; an empty table gives
    an empty result.
    """
    texts = texts_of(documents, id_col, text_col)
    known = saved(training_labels(labels, label_col, learn, id_col))
    trained = train_dictionaries(saved(texts.join(F.broadcast(known), "doc_id").select("text", "label").distinct()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = Distance(*trained)

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [distance.features(text) for text in batch.column("text").to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))],
                                              names=["doc_id", "features"])
        return per_batch(rows)(batches)

    features = saved(texts.mapInArrow(run, "doc_id long, features array<double>"))
    return score_features(features, known, 2 * len(GAINS) + 2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of one id in three are held out."""
    held_out = bucket_of("doc_id", 3) == 1
    scores = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))
