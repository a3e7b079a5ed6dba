"""Tell the language of texts by how well each language's model would compress them.

Each language has a tree of byte contexts up to ``ORDER`` bytes long, learned by
prediction by partial matching: a byte seen after a context is coded from its
count there; for any other, an escape is coded first and the next shorter context
is asked, down to a uniform code. The counts don't change while texts are scored,
so the exact code length of every byte after every context is known beforehand.
Scoring a text means looking these lengths up and adding them; the language with
the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.llm.common import bucket_of, per_batch, read_table

#: Bytes of the longest context.
ORDER = 3
#: Bound on the texts that a language is learned from; a hash of the id picks them.
TEXTS = 1000
#: Bound on the code lengths held: contexts times bytes times languages. The contexts seen most often stay.
LENGTHS = 1 << 23
#: Code lengths are whole numbers of this part of a bit, so sums are exact.
PART = 1 << 12

UNKNOWN = "und"

_PAD = b" " * ORDER
_PIECE = 1 << 20


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes with A-Z lower-cased, ``ORDER`` spaces around each, and where each starts."""
    data = [text.encode("utf-8", "replace").lower() for text in texts]
    starts = np.cumsum([ORDER, *(len(x) + ORDER for x in data)])
    return np.frombuffer(_PAD + b"".join(x + _PAD for x in data), np.uint8), starts


def count_grams(texts: DataFrame) -> DataFrame:
    """``lang``, ``gram`` (a byte after ``ORDER`` bytes, as a number) and its count ``n``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            data, starts = _joined(batch.column("text").filter(pa.array(langs == lang)).to_pylist())
            inside = np.ones(len(data), bool)
            for i in range(ORDER):
                inside[starts - ORDER + i] = False
            gram = np.zeros(len(data) - ORDER, np.int64)
            for i in range(ORDER + 1):
                gram = gram << 8 | data[i:len(data) - ORDER + i]
            keys, counts = np.unique(gram[inside[ORDER:]], return_counts=True)
            found.append(pd.DataFrame({"lang": lang, "gram": keys, "n": counts}))
        return pa.RecordBatch.from_pandas(pd.concat(found), preserve_index=False)
    counts = texts.select("lang", "text").mapInArrow(per_batch(run), "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class ContextTrees:
    """Code lengths of every byte after every context, for all languages side by side."""

    def __init__(self, grams: pd.DataFrame):
        self.langs = sorted(set(grams["lang"]))
        gram = grams["gram"].to_numpy(np.int64)
        lang = np.searchsorted(self.langs, grams["lang"].to_numpy(object)) if self.langs else np.zeros(0, np.int64)
        count = grams["n"].to_numpy(np.int64)
        seen = np.unique(np.concatenate([gram >> 8 * i & 255 for i in range(ORDER + 1)] + [np.array([32])]))
        self.code = np.zeros(256, np.int64)  # bytes never seen share code 0
        self.code[seen] = np.arange(1, len(seen) + 1)
        size, most = len(seen) + 1, LENGTHS // ((len(seen) + 1) * max(1, len(self.langs)))
        self.size = size
        shape = (size, max(1, len(self.langs)))
        codes = [self.code[gram >> 8 * i & 255] for i in range(ORDER + 1)]  # the byte itself, then those before it
        lengths = [np.full((1, *shape), 8.0)]  # of the uniform code
        self.node = np.zeros(1, np.int64)  # the number of each context, by the codes of its bytes
        first = 0
        for order in range(ORDER + 1):
            context = sum((codes[i + 1] * size ** i for i in range(order)), np.zeros(len(gram), np.int64))
            names, place = np.unique(context, return_inverse=True)
            often = np.argsort(-np.bincount(place, count, len(names)), kind="stable")[:max(1, most // (ORDER + 1))]
            names, kept = names[np.sort(often)], np.isin(place, often)
            place = np.searchsorted(names, context[kept])
            table = np.zeros((len(names), *shape))
            np.add.at(table, (place, codes[0][kept], lang[kept]), count[kept])
            every, kinds = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
            shorter = self.node[names % len(self.node)]
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(every > 0, -np.log2(kinds / (every + kinds)), 0)
                found = np.where(table > 0, -np.log2(table / (every + kinds)), escape + np.concatenate(lengths)[shorter])
            first += len(lengths[-1])
            lengths.append(found)
            # A context that isn't in the tree is answered by its shorter one.
            self.node = np.tile(self.node, size if order else 1)
            self.node[names] = first + np.arange(len(names))
        self.lengths = np.rint(np.concatenate(lengths) * PART).astype(np.int32).reshape(-1, shape[1])
        self.node = self.node.astype(np.int32)

    def of(self, texts: list[str]) -> np.ndarray:
        """Code length of each text by each language, in parts of a bit."""
        data, starts = _joined(texts)
        code = self.code[data]
        total = np.zeros((len(texts), self.lengths.shape[1]), np.int64)
        gaps = (starts[1:, None] - ORDER + np.arange(ORDER)).ravel()
        for at in range(ORDER, len(data), _PIECE):
            end = min(len(data), at + _PIECE)
            context = sum(code[at - i - 1:end - i - 1] * self.size ** i for i in range(ORDER))
            length = self.lengths[self.node[context] * self.size + code[at:end]]
            length[gaps[np.searchsorted(gaps, at):np.searchsorted(gaps, end)] - at] = 0
            first, last = np.searchsorted(starts[:-1], at, "right") - 1, np.searchsorted(starts[:-1], end)
            total[first:last] += np.add.reduceat(length, np.maximum(starts[first:last] - at, 0), axis=0, dtype=np.int64)
        return total


def learn(documents: DataFrame, allowed: Column) -> ContextTrees:
    """Context trees from at most ``TEXTS`` whole texts of each language among ``allowed`` rows.

    Takes ``doc_id``, ``text`` and ``lang``; rows without one of them teach nothing.
    """
    rows = documents.where(allowed & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (rows.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= TEXTS)
              .select("doc_id", F.col("lang").cast("string").alias("lang")).distinct())
    texts = rows.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).join(
        F.broadcast(picked), ["doc_id", "lang"])
    return ContextTrees(count_grams(texts).toPandas().sort_values(["lang", "gram"]))


def identify(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``doc_id`` and ``text``.

    The score is the language's probability if all were equally likely before.
    Equal code lengths go to the language first in the alphabet. Texts that are
    null or have no letter are ``und`` with score 0, and so is everything if
    nothing was learned. Repeated rows are judged each; other columns are ignored.
    """
    given = trees.langs and documents.sparkSession.sparkContext.broadcast(trees)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        spoken = [i for i, text in enumerate(texts) if given and any(map(str.isalpha, text))]
        if spoken:
            bits = given.value.of([texts[i] for i in spoken]) / PART
            scores[spoken] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            for i, best in zip(spoken, bits.argmin(1)):
                langs[i] = given.value.langs[best]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)],
                                          names=["doc_id", "lang_pred", "score"])
    return documents.select("doc_id", "text").mapInArrow(
        per_batch(run, 1 << 23), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(bucket_of("doc_id", 4) == 2, F.lit(False))
    return identify(documents, learn(documents, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
