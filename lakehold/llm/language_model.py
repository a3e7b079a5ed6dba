"""Language-model scores of documents from online logistic context mixing.

Frequent words, and the fact that a rare one follows, are predicted from the words
before them (see ``word_contexts``). Which rare word it is depends on the word
alone: by its count and, with bit predictors that are mixed as well, by its
spelling (see ``context_mixing``). The part of tokens seen only once tells how far
to trust the spelling. So every rare word is scored once, in a table of words that
documents are joined to, while frequent ones are scored wherever they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import bucket_of, per_batch, read_table, saved
from lakehold.llm.context_mixing import Mixer, count_bits
from lakehold.llm.word_contexts import score_words_in_context

#: Stands for the end of a text; no word holds a line end.
END = b"\n"
#: Words that make up at least this part of all tokens are predicted in context and looked up in a
#: broadcast table rather than joined. There are at most 1 / FREQUENT of them, in practice far fewer.
FREQUENT = 1e-6
#: Words that one task learns from; each task sends a table of fixed size.
WORDS_PER_TASK = 500_000


def tokens_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, with A-Z lower-cased, each text's followed by its end; and how many each text has."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # A last space leaves an empty word after it, as an empty text is one; that is the end.
    split = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, pc.if_else(pc.equal(texts, ""), "", " "), ""))
    words = pc.list_flatten(split)
    return pc.if_else(pc.equal(words, ""), END.decode(), words).cast(pa.binary()), pc.list_value_length(split).to_numpy()


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` in the texts with ``learn``; words of other texts only have count 0."""
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        learn = batch.column("learn")
        learned = pc.value_counts(tokens_of(batch.column("text").filter(learn))[0])
        others = pc.unique(tokens_of(batch.column("text").filter(pc.invert(learn)))[0])
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([learned.field("values"), others]),
             pa.concat_arrays([learned.field("counts"), pa.array(np.zeros(len(others), np.int64))])], names=["word", "count"])
    return texts.mapInArrow(per_batch(rows), "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _whole(batches: Iterator[pa.RecordBatch]) -> tuple[list[bytes], np.ndarray]:
    words, counts = [], [np.zeros(0)]
    for batch in batches:
        words += batch.column("word").to_pylist()
        counts.append(batch.column("count").to_numpy())
    return words, np.concatenate(counts)


def train(counts: DataFrame) -> Mixer:
    """Bit predictors and their mixer from all words of ``counts``; tasks learn apart, then their weights are averaged."""
    context = counts.sparkSession.sparkContext
    known = counts.where("count > 0").coalesce(1 + counts.count() // WORDS_PER_TASK)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for order, row in enumerate(count_bits(*_whole(batches))):
            yield pa.RecordBatch.from_arrays([pa.array([order]), pa.array([row.tobytes()])], names=["part", "data"])

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in parts:
            for order, data in zip(batch.column("part").to_pylist(), batch.column("data").to_pylist()):
                row = np.frombuffer(data, np.float32)
                total = row if total is None else total + row
        yield pa.RecordBatch.from_arrays([pa.array([order]), pa.array([total.tobytes()])], names=["part", "data"])

    kind = "part long, data binary"
    summed = known.mapInArrow(tables, kind).groupBy("part").applyInArrow(add, kind).orderBy("part").collect()
    mixer = Mixer(np.stack([np.frombuffer(row.data, np.float32) for row in summed]))
    shared = context.broadcast(mixer.table)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, own = _whole(batches)
        part = Mixer(shared.value)
        part.learn(words, own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([float(own.sum())]), pa.array([part.weights.ravel()]), pa.array([part.seen.ravel()])],
            names=["tokens", "weights", "seen"])

    learned = known.mapInArrow(learn, "tokens double, weights array<double>, seen array<double>").toPandas()
    if learned["tokens"].sum():
        mixer.weights = np.average(np.stack(learned["weights"]), 0, learned["tokens"]).reshape(mixer.weights.shape)
        mixer.seen = np.stack(learned["seen"]).sum(0).reshape(mixer.seen.shape)
    return mixer


def score_words(counts: DataFrame, total: int, distinct: int, once: int) -> DataFrame:
    """``word, count, base, model``: log10 probabilities by smoothed counts and by the model."""
    shared = counts.sparkSession.sparkContext.broadcast(train(counts))
    spelled = min(1.0, (once + 1) / (total + 1))

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = batch.column("count").to_numpy().astype(np.float64)
        spelling = shared.value.score(batch.column("word").to_pylist()) + np.log10(spelled)
        with np.errstate(divide="ignore"):
            model = np.logaddexp2(np.log2((1 - spelled) * own / max(1, total)), spelling / np.log10(2)) * np.log10(2)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(model)], names=["word", "count", "model"])

    base = F.log10((F.col("count") + 0.1) / (total + 0.1 * (distinct + 1)))
    return counts.mapInArrow(per_batch(rows), "word binary, count long, model double").withColumn("base", base)


def score_texts(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` for each document.

    The model learns from the texts for which ``learn``, from ``doc_id``, is
    true; such a text is left out of the counts that predict its frequent words.
    Scores are log10 probabilities of whole texts. Null and empty texts consist
    of their end, which counts as a byte. Repeated rows are scored each; an empty table gives an
    empty result.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).select(
        "doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = saved(count_words(texts))
    seen = counts.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total"), F.count("*").alias("distinct"),
                                         F.count_if(F.col("count") == 1).alias("once")).first()
    words = saved(score_words(counts, *seen))
    common = words.where((F.col("count") > 1) & (F.col("count") >= FREQUENT * seen.total)).toPandas()
    # Rare words share a symbol, the last one; what the frequent ones leave of the word model is theirs.
    symbols = np.append(common["count"].to_numpy(np.int64), max(1, seen.total - int(common["count"].sum())))
    rest = np.log10(max(1e-9, 1 - np.power(10.0, common["model"].to_numpy(np.float64)).sum()))
    shared = documents.sparkSession.sparkContext.broadcast(
        (pa.array(map(bytes, common["word"]), pa.binary()), common["base"].to_numpy(np.float64)))

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        (frequent, base), texts = shared.value, batch.num_rows
        tokens, sizes = tokens_of(batch.column("text"))
        at = pc.fill_null(pc.index_in(tokens, frequent), len(frequent)).to_numpy()
        text, found = np.repeat(np.arange(texts), sizes), at < len(frequent)
        known = np.bincount(text[found], minlength=texts)
        # Each rare word once for every text that holds it, in the order of the texts.
        others = pc.dictionary_encode(tokens.filter(pa.array(~found)))
        pairs, times = np.unique(text[~found] * max(1, len(others.dictionary)) + others.indices.to_numpy(), return_counts=True)
        holder, word = np.divmod(pairs, max(1, len(others.dictionary)))
        ends = pa.array(np.searchsorted(holder, np.arange(texts + 1)), pa.int32())
        bounds = np.append(0, 4 * np.cumsum(sizes)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("learn"), pa.array(sizes, pa.int64()), pa.array(known),
             pa.array(np.bincount(text[found], base[at[found]], texts)), pa.array(-rest * (sizes - known)),
             pa.array(pc.binary_length(batch.column("text")).to_numpy() + 1, pa.int64()),
             pa.ListArray.from_arrays(ends, others.dictionary.take(pa.array(word))), pa.ListArray.from_arrays(ends, pa.array(times)),
             pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer(bounds), pa.py_buffer(at.astype(np.int32))])],
            names=["doc_id", "learn", "n_tokens", "n_known", "base", "model", "bytes", "rare", "times", "words"])

    parts = saved(texts.mapInArrow(per_batch(rows, 1 << 23), "doc_id long, learn boolean, n_tokens long, n_known long, base double, "
                                   "model double, bytes long, rare array<binary>, times array<long>, words binary").withColumn("row", F.monotonically_increasing_id()))
    others = (parts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r"))
              .select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("times")).join(words, "word")
              .groupBy("row").agg(F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("r_known"),
                                  F.sum(F.col("times") * F.col("base")).alias("r_base"),
                                  F.sum(F.col("times") * F.col("model")).alias("r_model")))
    whole = lambda name: F.col(name) + F.coalesce(f"r_{name.removeprefix('n_')}", F.lit(0))
    score = whole("model") + F.col("in_context")
    return (parts.drop("rare", "times", "words").join(others, "row", "left")
            .join(score_words_in_context(parts, symbols, seen.total), "row").select(
        "doc_id", "n_tokens", whole("n_known").alias("n_known"), F.lit(seen.total).cast("long").alias("train_tokens"),
        whole("base").alias("base_score"), score.alias("score"), (-score * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one id in ten is held out from training."""
    held_out = bucket_of("doc_id", 10) == 0
    scores = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
