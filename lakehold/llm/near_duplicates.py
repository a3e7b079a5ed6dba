"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; linked documents form components.

1. Documents with equal shingle sets form one class, represented by its
   smallest id, so exact copies never meet each other again.
2. Each representative gets a signature of ``SYMBOLS`` 16-bit MinHash symbols,
   split into chunks of ``CHUNK``. By the pigeonhole principle, two signatures
   that differ in at most ``2 * chunks - 1`` symbols have a chunk with at most
   one differing symbol. Leaving out each symbol of each chunk in turn
   enumerates that error, so every such pair shares an index key.
3. Within a key, members are compared with a hub rather than with each other.
   Members that stay in different components are then compared in blocks, so
   that no pair goes untested because of a hub.
4. Pairs whose one-bit sketches are close are confirmed on their full shingle
   sets. Components are found by star contraction on Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import per_batch, read_table, saved, texts_of

SYMBOLS = 32
CHUNK = 4
SKETCH_BITS = 256
#: One-bit sketches of sets with similarity J differ in SKETCH_BITS * (1 - J) / 2 bits on
#: average; so many standard deviations more are allowed before a pair is set aside.
SLACK = 5.5
#: Documents per block when members of different components are compared.
BLOCK = 128
#: Parts into which the copies of one text are dealt when they get their component.
COPY_PARTS = 16

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 31, SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, SKETCH_BITS, dtype=np.uint64).astype(np.uint32)


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles of ``text``.

    Words are maximal runs of anything but ASCII white space, with A-Z
    lower-cased. A text of fewer words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def _minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of SKETCH_BITS permutations over a set of hashes."""
    keys = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)
    least = np.full(SKETCH_BITS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(keys), 1024):
        block = keys[None, at:at + 1024] * _FACTORS[:, None]
        block += _OFFSETS[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    least ^= least >> np.uint32(16)
    least *= np.uint32(0x85EBCA6B)
    return least ^ (least >> np.uint32(13))


_SIGNED = ("doc_id long, n_shingles long, set_id binary, symbols array<int>, "
           "bits0 long, bits1 long, bits2 long, bits3 long")


def _signatures(size: int):
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, sets, minima = [], [], np.zeros((batch.num_rows, SKETCH_BITS), np.uint32)
        for i, text in enumerate(batch.column("text").to_pylist()):
            hashes = shingle_hashes(text, size)
            counts.append(len(hashes))
            sets.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
            if len(hashes):
                minima[i] = _minima(hashes)
        bits = np.packbits((minima >> np.uint32(20)) & np.uint32(1), axis=1).view("<i8")
        symbols = (minima[:, :SYMBOLS] & np.uint32(0xFFFF)).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()),
            pa.ListArray.from_arrays(np.arange(0, symbols.size + 1, SYMBOLS, dtype=np.int32),
                                     pa.array(symbols.ravel())),
            *(pa.array(np.ascontiguousarray(bits[:, k])) for k in range(4)),
        ], names=["doc_id", "n_shingles", "set_id", "symbols", "bits0", "bits1", "bits2", "bits3"])
    return per_batch(rows)


def _sets(size: int):
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_hashes(text, size).view(np.int64)
                for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
            names=["doc_id", "shingles"])
    return per_batch(rows)


def index_keys() -> Column:
    """Keys of a signature: each chunk with each of its symbols left out in turn."""
    return F.array(*(
        F.xxhash64(F.lit(chunk * CHUNK + out),
                   *(F.col("symbols")[chunk * CHUNK + i] for i in range(CHUNK) if i != out))
        for chunk in range(SYMBOLS // CHUNK) for out in range(CHUNK)))


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links`` (columns ``a`` and ``b``).

    Alternates two star contractions until nothing changes: neighbours larger
    than a node move to the node's smallest neighbour, then so do the smaller
    ones. Only minima are gathered per node, so a node may have any number of links.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())

    stars = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(stars)
    while before[0]:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        stars = saved(small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                      .union(least.select("a", F.col("least").alias("b"))).distinct())
        after = state(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 2, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    document that has it. Null and blank texts have no shingles and are linked
    with nothing. Rows that share an id and a text get the same result. A row without an
    id joins the component of an exact copy that has one; otherwise it is linked with nothing,
    has no ``component_id`` and is kept. Further columns of the input are ignored.
    An empty table gives an empty result.
    """
    texts = texts_of(documents, id_col, text_col)
    signed = saved(texts.mapInArrow(_signatures(shingle_words), _SIGNED))
    # One aggregate with a partial step in every task, so that copies are reduced before they meet.
    kept = ("doc_id", "n_shingles", "symbols", "bits0", "bits1", "bits2", "bits3")
    classes = saved(signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min_by(F.struct(*kept), "doc_id").alias("first")))
    first = classes.where("first IS NOT NULL").select("first.*")
    keyed = first.select("doc_id", F.explode(index_keys()).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = saved(keyed.join(shared, "key").join(
        first.select("doc_id", F.col("n_shingles").alias("size"), "bits0", "bits1", "bits2", "bits3"), "doc_id"))

    wanted = members.select("doc_id").distinct()
    sets = saved(texts.join(wanted, "doc_id", "left_semi")
                 .mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
        two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
        both = F.size(F.array_intersect("set_a", "set_b"))
        return (pairs.distinct().join(one, "a").join(two, "b")
                .where(both >= threshold * (F.size("set_a") + F.size("set_b") - both) - 1e-9)
                .select("a", "b"))

    links = None
    for turn in range(2):
        mixed = _mixed(members, components(links) if links else None)
        found = confirmed(_compare(mixed, _hubs(mixed, turn), threshold))
        links = saved(links.union(found) if links else found)

    mixed = _mixed(members, components(links))
    main = (mixed.groupBy("key", "label").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.max(F.struct("n", "label")).alias("m")).select("key", F.col("m.label").alias("main")))
    mixed = saved(mixed.join(main, "key"))
    strays = saved(_near(mixed.where("label <> main"), mixed, threshold))
    found = _links_between(sets, strays, _near(mixed, strays, threshold), threshold)
    links = saved(links.union(found))

    # Texts without copies or links are components of their own. The others are joined in parts, so that
    # the copies of one text are spread over several tasks.
    part = F.array(*map(F.lit, range(COPY_PARTS)))
    answers = (classes.select("set_id", "copies", F.col("first.doc_id").alias("doc_id"))
               .join(components(links), "doc_id", "left").where("copies > 1 OR component_id IS NOT NULL")
               .select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"), F.explode(part).alias("part")))
    joined = signed.select("doc_id", "n_shingles", "set_id", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).cast("int").alias(
        "part")).join(answers, ["set_id", "part"], "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _hubs(members: DataFrame, turn: int) -> DataFrame:
    """One member for each key, another one each turn."""
    order = F.struct(F.xxhash64(F.lit(turn), "doc_id"), "doc_id")
    best = members.groupBy("key").agg(F.min(order).alias("hub")).select("key", F.col("hub.doc_id").alias("doc_id"))
    return members.join(best, ["key", "doc_id"])


def _mixed(members: DataFrame, found: DataFrame | None) -> DataFrame:
    """Members with their component as ``label``, for the keys that still hold several components."""
    if found is None:
        return members.withColumn("label", F.col("doc_id"))
    labelled = members.join(found.withColumnRenamed("component_id", "label"), "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id"))
    mixed = labelled.groupBy("key").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo <> hi")
    return labelled.join(mixed.select("key"), "key")


def _may_link(threshold: float) -> Column:
    """Whether a member and a hub (columns with ``h_``) share a key, not a label, and have close sketches."""
    share = (1 - threshold) / 2
    most = SKETCH_BITS * share + SLACK * (SKETCH_BITS * share * (1 - share)) ** 0.5
    apart = sum((F.bit_count(F.col(f"bits{k}").bitwiseXOR(F.col(f"h_bits{k}"))) for k in range(4)), F.lit(0))
    return ((F.col("key") == F.col("h_key")) & (F.col("label") != F.col("h_label")) & (apart <= int(most))
            & (F.least("size", "h_size") >= threshold * F.greatest("size", "h_size") - 1e-9))


def _as_hubs(members: DataFrame) -> DataFrame:
    return members.select([F.col(name).alias(f"h_{name}") for name in members.columns])


def _compare(members: DataFrame, hubs: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a < b) of a member and a hub that may be linked."""
    return (members.join(_as_hubs(hubs), _may_link(threshold))
            .select(F.least("doc_id", "h_doc_id").alias("a"), F.greatest("doc_id", "h_doc_id").alias("b")))


def _near(members: DataFrame, others: DataFrame, threshold: float) -> DataFrame:
    """Members that may be linked with any of ``others``."""
    return members.join(_as_hubs(others), _may_link(threshold), "left_semi")


def _blocks(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Shingle sets of members, gathered per ``main`` in blocks of about BLOCK documents."""
    own = members.select("main", "doc_id", "label").distinct()
    parts = own.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    docs = (own.join(parts, "main").join(sets, "doc_id")
            .groupBy("main", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
            .agg(F.collect_list(F.struct("label", "shingles")).alias("docs")))
    return docs.select("main", F.col("docs.label").alias("labels"),
                       F.transform("docs", lambda x: F.size(x["shingles"])).alias("sizes"),
                       F.flatten("docs.shingles").alias("shingles"))


def _links_between(sets: DataFrame, strays: DataFrame, others: DataFrame, threshold: float) -> DataFrame:
    """Links (a < b) between the components of strays and of other members with the same ``main``.

    Blocks are compared by matrix products over the shingles that they share, so
    that only links leave the comparison, however many copies a block holds.
    """
    left, right = _blocks(sets, strays), _blocks(sets, others)
    names = ("labels", "sizes", "shingles")
    pairs = left.join(right.select("main", *(F.col(n).alias(f"h_{n}") for n in names)), "main").drop("main")

    def presence(shared: np.ndarray, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(shared, shingles), len(shared) - 1)
        hit = shared[at] == shingles
        out = np.zeros((len(sizes), len(shared)), np.float32)
        out[np.repeat(np.arange(len(sizes)), sizes)[hit], at[hit]] = 1
        return out

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        links = []
        for i in range(batch.num_rows):
            labels, sizes, own, h_labels, h_sizes, h_own = (
                column[i].values.to_numpy() for column in batch.columns)
            shared = np.intersect1d(own, h_own)
            both = np.zeros((len(labels), len(h_labels)))
            for at in range(0, len(shared), 8192):
                part = shared[at:at + 8192]
                both += presence(part, own, sizes) @ presence(part, h_own, h_sizes).T
            alike = both >= threshold * (sizes[:, None] + h_sizes - both) - 1e-9
            one, two = np.nonzero(alike & (labels[:, None] != h_labels))
            links.append(np.unique(np.sort(np.stack([labels[one], h_labels[two]]), axis=0), axis=1))
        found = np.concatenate([np.zeros((2, 0), np.int64), *links], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    return pairs.mapInArrow(per_batch(rows), "a long, b long").distinct()


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents``: two-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, folder, "documents"))
