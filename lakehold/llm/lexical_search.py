"""Rank documents for many queries at once, adding up what the queries share only once.

A document's score for a query is the sum of its terms' scores, so queries that
have terms in common have sums in common:

1. Terms that occur in the same queries form a set. Queries are lists of such
   sets, most widely shared first, and lists with the same beginning share it.
   This gives a graph whose nodes are partial sums and whose edges add a set.
2. Spark counts the queries' terms in every document once, and from these
   counts in how many documents each term occurs.
3. Every node is computed once per document, from its set and the node before
   it; the last node of a query is the query's score. Tasks pass on only their
   best documents of each query.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.llm.common import read_table, saved, texts_of, words_of

#: Queries that are handled in one reading of the documents; this bounds what tasks hold.
QUERIES = 1000
#: Partial sums held at a time: nodes times documents.
CELLS = 1 << 22

_NO_ID = 2 ** 63 - 1


class SharedTerms:
    """The graph of partial sums for some queries, each given as its list of terms."""

    def __init__(self, queries: list[list[bytes]]):
        self.queries = len(queries)
        held = defaultdict(list)  # the n-th occurrence of a term in a query is a term of its own
        for number, words in enumerate(queries):
            for word, times in Counter(words).items():
                for occurrence in range(times):
                    held[word, occurrence].append(number)
        sets = defaultdict(list)
        for (word, _), numbers in held.items():
            sets[tuple(numbers)].append(word)
        self.terms = {word: i for i, word in enumerate(sorted({word for word, _ in held}))}
        shared = sorted(sets, key=lambda numbers: (-len(numbers), numbers))
        self.sets = len(shared)
        pairs = sorted((self.terms[word], i) for i, numbers in enumerate(shared) for word in sets[numbers])
        self.set_of = np.array([i for _, i in pairs], np.int64)
        self.first_set = np.searchsorted([term for term, _ in pairs], np.arange(len(self.terms) + 1))
        self.nodes: list[tuple[int, int]] = []  # the node before (-1: none) and the set to add
        self.last = np.full(len(queries), -1)
        known: dict[tuple[int, int], int] = {}
        for i, numbers in enumerate(shared):
            for number in numbers:
                step = (int(self.last[number]), i)
                if step not in known:
                    known[step] = len(self.nodes)
                    self.nodes.append(step)
                self.last[number] = known[step]

    def scores(self, row: np.ndarray, term: np.ndarray, score: np.ndarray, rows: int) -> np.ndarray:
        """Scores of each query (with terms) for ``rows`` documents, from the scores of terms in rows."""
        times = self.first_set[term + 1] - self.first_set[term]
        at = np.repeat(self.first_set[term] - np.cumsum(times) + times, times) + np.arange(times.sum())
        sets = np.zeros((self.sets, rows), np.int64)
        np.add.at(sets, (self.set_of[at], np.repeat(row, times)), np.repeat(score, times))
        sums = np.zeros((len(self.nodes) + 1, rows), np.int64)  # the last stays 0, for queries without terms
        for node, (before, added) in enumerate(self.nodes):
            np.add(sums[before], sets[added], out=sums[node])
        return sums[self.last]


def _counted(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` in terms, and how often each of ``terms`` occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, found, times = [], [0], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                counts = Counter(map(terms.get, words))
                counts.pop(None, None)
                lengths.append(len(words))
                found += counts.keys()
                times += counts.values()
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists],
                                             names=["doc_id", "length", "terms", "times"])
    return docs.mapInArrow(run, "doc_id long, length long, terms array<int>, times array<int>")


def _statistics(counts: DataFrame, terms: int) -> np.ndarray:
    """Documents that hold each term; then the documents with terms, and the length of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms + 2, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            total[:terms] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
            total[terms:] += np.count_nonzero(length), length.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms + 2)), pa.array(total)], names=["term", "n"])
    total = np.zeros(terms + 2, np.int64)
    for term, n in counts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return total


def _best_of_tasks(counts: DataFrame, shared: SharedTerms, total: np.ndarray, best: int) -> DataFrame:
    """Each task's ``best`` documents of each query: ``query``, ``doc_id`` and ``score``."""
    documents, all_terms = map(int, total[-2:])
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in total[:-2]], np.int64)
    step = max(1, CELLS // (len(shared.nodes) + shared.sets + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = doc = score = np.zeros(0, np.int64)
        least = np.ones(shared.queries, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                size = 75 + 25 * part.column("length").to_numpy() * documents // max(1, all_terms)
                row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                term, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                value = weight[term] * (10 ** 9 * times // (1000 * times + 12 * size[row]))
                scores = shared.scores(row, term, value, part.num_rows)
                new, rows = np.nonzero(scores >= least[:, None])
                query = np.concatenate([query, new])
                doc = np.concatenate([doc, part.column("doc_id").to_numpy()[rows]])
                score = np.concatenate([score, scores[new, rows]])
                order = np.lexsort((doc, -score, query))
                first = np.searchsorted(query[order], np.arange(shared.queries))
                place = np.arange(len(order)) - first[query[order]]
                full = query[order][place == best - 1]
                least[full] = score[order][place == best - 1]
                order = order[place < best]
                query, doc, score = query[order], doc[order], score[order]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, doc, score)], names=["query", "doc_id", "score"])
    return counts.mapInArrow(run, "query long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, best: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id") -> DataFrame:
    """The ``best`` documents of each item: the item's id, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased. A term counts by its rarity, by how often the document holds it
    and by the document's length, all in whole numbers; repeats of a term in an
    item count again. Documents that score 0 aren't returned, and equal scores
    go by ``doc_id``, missing ones last.

    Repeated items count once; rows that share an id but not their text make one
    item of all their terms. Items and documents without text or terms find
    nothing and aren't found. Repeated documents are found as often as they
    occur. Items are handled ``QUERIES`` at a time, each time with one reading of
    the documents.
    """
    spark = documents.sparkSession
    docs = texts_of(documents, id_col, text_col).select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text")
    texts = items.groupBy(F.col(item_col).alias(item_col)).agg(
        F.concat_ws(" ", F.sort_array(F.collect_set(text_col))).alias("text"))
    kind = texts.schema[item_col].dataType.simpleString()
    found = [spark.createDataFrame([], f"`{item_col}` {kind}, rank int, doc_id long, score long")]
    for block in batched(texts.toLocalIterator(), QUERIES):
        shared = SharedTerms([words_of(text) for _, text in block])
        counts = saved(_counted(docs, shared.terms))
        ranked = _best_of_tasks(counts, shared, _statistics(counts, len(shared.terms)), best)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query long, `{item_col}` {kind}")
        found.append(ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
                     .join(F.broadcast(ids), "query")
                     .select(item_col, "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
    return reduce(DataFrame.unionByName, found[1:] or found)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents of each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
