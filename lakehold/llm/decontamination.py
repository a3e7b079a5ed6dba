"""Benchmark items inside training documents, also edited or paraphrased ones.

Every item is sought by its word n-grams, the seeds. Where a document holds one,
the passage around it is aligned with the item by the Smith-Waterman algorithm on
words, which bears replaced, dropped and added words. Whether a document holds an
item thus depends on these two texts alone. Items too short for a seed are sought
as they are. Characters of scripts without spaces are words of their own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import per_batch, read_table, texts_of, words_of

SEED_WORDS = 3
#: Alignment score, as a share of the item's own, from which a document is contaminated.
CONTAMINATED = 0.5
#: Cost of a replaced, dropped or added word; an equal word gives 1.
EDIT = 0.5
#: Items go to the executors in blocks of about this much text; more items make more blocks.
BLOCK_BYTES = 16_000_000

#: Thai, Lao, Tibetan, Burmese and Khmer letters, kana, and Chinese characters.
_UNSPACED = re.compile("[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")


def _words(text: str) -> list[bytes]:
    return words_of(text if text.isascii() or not _UNSPACED.search(text) else _UNSPACED.sub(r" \g<0> ", text))


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word-id arrays, and the passage place where it ends."""
    place = np.arange(len(passage) + 1) * EDIT
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        step = np.zeros(len(row))
        step[1:] = np.maximum(row[:-1] + np.where(passage == word, 1.0, -EDIT), row[1:] - EDIT)
        row = np.maximum.accumulate(np.maximum(step, 0) + place) - place
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end


class Items:
    """A block of items as word ids, with an index from n-grams to places in items."""

    def __init__(self, rows: list[tuple[int, list[bytes]]]) -> None:
        self.names = [name for name, _ in rows]
        self.vocabulary: dict[bytes, int] = {}
        self.words = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words], np.int64)
                      for _, words in rows]
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, words in enumerate(self.words):
            if len(words) < SEED_WORDS:
                self.short[len(words)][int(self.grams(words, len(words))[0])].append(item)
        self.short = {size: dict(owners) for size, owners in self.short.items()}
        grams = [self.grams(words) for words in self.words]
        self.seeds, inverse = np.unique(np.concatenate(grams), return_inverse=True)
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for seed, place in zip(inverse.tolist(), ((i, j) for i, own in enumerate(grams) for j in range(len(own)))):
            self.places[seed].append(place)

    def grams(self, words: np.ndarray, size: int = SEED_WORDS) -> np.ndarray:
        """A number for each n-gram; below 0 if it holds a word that no item has."""
        count = max(0, len(words) - size + 1)
        out, known = np.zeros(count, np.int64), np.ones(count, bool)
        for i in range(size):
            out = out * len(self.vocabulary) + words[i:i + count]
            known &= words[i:i + count] >= 0
        return np.where(known, out, -1)

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word ids of a text, and the places and numbers of the seeds in it."""
        own = _words(text)
        words = np.fromiter((self.vocabulary.get(w, -1) for w in own), np.int64, len(own))
        grams = self.grams(words) if len(self.seeds) else np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.seeds, grams), max(0, len(self.seeds) - 1))
        found = np.flatnonzero(self.seeds[at] == grams)
        return words, found, at[found]


def _passages(starts: set[int], size: int) -> Iterator[tuple[int, int]]:
    """Ranges of words that hold every contaminating alignment of an item of ``size`` words.

    ``starts`` are the places where the item would begin, by its seeds. As each
    added word costs EDIT, such an alignment adds at most ``size`` words.
    """
    low = high = None
    for start in sorted(starts):
        if high is not None and start - size > high:
            yield low, high
            low = None
        low, high = max(0, start - size) if low is None else low, start + 2 * size
    yield low, high


def _may_match(item: np.ndarray, passage: np.ndarray) -> bool:
    """False if no part of the passage has enough of the item's words for a contaminating alignment."""
    shared = np.concatenate([[0], np.cumsum(np.isin(passage, item))])
    span = min(2 * len(item), len(passage))
    return (shared[span:] - shared[:len(shared) - span]).max() >= CONTAMINATED * len(item)


def _matches(items: Items, text: str, align) -> Iterator[tuple[int, float, int]]:
    """(item, score, last word) for each item that a text holds."""
    words, found, seeds = items.find(text)
    for size, owners in items.short.items():
        grams = items.grams(words, size)
        present, first = np.unique(grams[np.isin(grams, list(owners))], return_index=True)
        places = np.flatnonzero(np.isin(grams, list(owners)))[first]
        yield from ((item, 1.0, int(place) + size) for gram, place in zip(present.tolist(), places) for item in owners[gram])
    starts: dict[int, set[int]] = defaultdict(set)
    for at, seed in zip(found.tolist(), seeds.tolist()):
        for item, place in items.places.get(seed, ()):
            starts[item].add(at - place)
    for item, offsets in starts.items():
        size, best = len(items.words[item]), (0.0, 0)
        for low, high in _passages(offsets, size):
            passage = words[low:high]
            if _may_match(items.words[item], passage):
                score, end = align(item, passage.tobytes())
                best = max(best, (score / size, low + end))
        if best[0] >= CONTAMINATED:
            yield item, *best


def contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``last_word`` for each document and item it holds.

    ``score`` is the best alignment as a share of a full match, ``last_word``
    counts the words up to its end. Clean documents have no row, nor have null
    and empty texts. Of an edited copy, SEED_WORDS words in a row must be left;
    items of fewer words are found only unchanged, items without words not at all. Rows that repeat an id count as one;
    empty tables give an empty result.
    """
    spark = documents.sparkSession
    texts = texts_of(documents, id_col, text_col)
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = spark.createDataFrame([], "doc_id long, item_id long, score double, last_word long")
    for block in range(blocks):
        rows = [(row.item_id, words) for row in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
                if (words := _words(row.text))]
        if rows:
            found = found.union(_search(texts, Items(rows)))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"),
                                                  F.max_by("last_word", "score").alias("last_word"))


def _search(texts: DataFrame, items: Items) -> DataFrame:
    every = texts.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = every.value
        align = lru_cache(100_000)(lambda item, passage: alignment(block.words[item], np.frombuffer(passage, np.int64)))

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = [(doc, block.names[item], score, end)
                   for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                   for item, score, end in _matches(block, text, align)]
            columns = list(zip(*out)) or [[], [], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                names=["doc_id", "item_id", "score", "last_word"])
        return per_batch(rows)(batches)

    return texts.mapInArrow(run, "doc_id long, item_id long, score double, last_word long")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of ``benchmark``, with the items and alignment scores."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
