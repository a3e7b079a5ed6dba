"""Removal of passages that an earlier document holds, by bucket refinement.

Every string of LENGTH bytes must be matched with equal strings of all other
documents. As in suffix sorting by bucket-pointer refinement, positions first go
into buckets by a q-gram, and only buckets that still tell nothing are split
further by what stands at later offsets:

1. Each string is represented by one of its q-grams, the one with the smallest
   hash, so neighbouring strings share it. Buckets of q-grams that one document
   alone holds are settled.
2. The others are refined by the whole stretch of text that the q-gram
   represents. A stretch that an earlier document has, too, is covered.
3. What is left in a bucket, mostly the edges of passages, is refined string by
   string.

Bucket identifiers are 64-bit hashes of the text. Each level passes on only what
it did not settle. Texts are kept in blocks of documents, and a bucket answers
each block with one row, so rows do not grow with documents times buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import per_batch, read_table, texts_of

LENGTH = 50
GRAM = 24
#: Text for which one bucket of keys is planned.
BYTES_PER_BUCKET = 1 << 24
#: Text for which one block of documents is planned.
BYTES_PER_BLOCK = 1 << 22

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD, 0xD6E8FEB86659FD93)]


def _hashes(data: np.ndarray, at: np.ndarray | slice, offsets: tuple[int, ...]) -> np.ndarray:
    """A hash of the 8-byte words that stand at ``offsets`` from each position."""
    words = np.ndarray((max(0, len(data) - 7),), "<u8", data, 0, (1,))
    out = np.uint64(0)
    for i, offset in enumerate(offsets):
        word = words[at.start + offset:at.stop + offset] if isinstance(at, slice) else words[at + offset]
        out = (out ^ word) * _ODD[i % 4]
        out ^= out >> np.uint64(31)
    return out


class Stretches:
    """A text's runs of strings that have the same representative q-gram."""

    def __init__(self, text: str | bytes) -> None:
        text = text.encode("utf-8", "replace") if isinstance(text, str) else zstandard.decompress(text)
        self.data = np.frombuffer(text, np.uint8)
        self.count = max(0, len(self.data) - LENGTH + 1)
        self.first, self.end = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.grams = np.zeros(0, np.uint64)
        if self.count:
            n, window = len(self.data) - GRAM + 1, LENGTH - GRAM + 1
            grams = _hashes(self.data, slice(0, n), tuple(range(0, GRAM, 8)))
            least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
            for step in (1, 2, 4, 8, window - 16):
                least = np.minimum(least[:-step], least[step:])
            chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            self.first = np.append(0, np.flatnonzero(chosen[1:] != chosen[:-1]) + 1)
            self.end = np.append(self.first[1:], self.count)
            self.grams = grams[chosen[self.first]] & _SHORT_BITS

    def strings(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the strings that start at ``at``."""
        return _hashes(self.data, at, (0, 8, 16, 24, 32, 40, LENGTH - 8))

    def whole(self, which: np.ndarray) -> np.ndarray:
        """Hashes of whole stretches; their first and last strings cover them, as a q-gram represents few strings."""
        first, last = self.first[which], self.end[which] - 1
        size = (last - first).astype(np.uint64)
        return (self.strings(first) * _ODD[0] ^ self.strings(last)) * _ODD[1] + size


def _block_of(docs: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each document."""
    return ((docs.astype(np.uint64) * _ODD[0] >> np.uint64(32)) % np.uint64(blocks)).astype(np.int32)


def _compress(blocks: int):
    """Documents with their block, and their texts as compressed UTF-8, since they are shuffled."""
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        pack = zstandard.ZstdCompressor(level=3).compress
        texts = [pack(text.encode("utf-8", "replace")) for text in batch.column("text").to_pylist()]
        block = _block_of(batch.column("doc_id").fill_null(0).to_numpy(), blocks)
        return pa.RecordBatch.from_arrays([pa.array(block), batch.column("doc_id"), pa.array(texts, pa.binary())],
                                          names=["block", "doc_id", "text"])
    return rows


def _in(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _starts(stretches: Stretches, which: np.ndarray) -> np.ndarray:
    """Starts of all strings in some stretches."""
    sizes = stretches.end[which] - stretches.first[which]
    return np.repeat(stretches.first[which] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


_KEYS = "bucket int, docs array<long>, sizes array<int>, keys binary, more binary"
_FOUND = "block int, docs array<long>, n_covered array<int>, n_open array<int>, covered binary, open binary"
#: Bytes sent of a q-gram's hash, of a longer string's hash, and of a mark. A q-gram only leads to
#: candidates, so fewer bytes do.
SHORT, FULL, MARK = 6, 8, 1
_SHORT_BITS = np.uint64((1 << 8 * SHORT) - 1)


def _packed(numbers: np.ndarray, width: int) -> bytes:
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _numbers(data: bytes | None, width: int = FULL) -> np.ndarray:
    part = np.frombuffer(data or b"", np.uint8).reshape(-1, width)
    out = np.zeros((len(part), 8), np.uint8)
    out[:, :width] = part
    return out.view("<u8").ravel().astype(np.uint64, copy=False)


#: For each level, the bytes of a key and of what goes along with it.
_WIDTHS = {1: (SHORT, MARK), 2: (SHORT, FULL), 3: (FULL, MARK)}


def _emit(buckets: int, level: int, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Keys of some documents, dealt out to buckets; ``more`` goes along with each key."""
    docs = np.array([doc for doc, _, _ in found], np.int64)
    owner = np.repeat(np.arange(len(found)), [len(keys) for _, keys, _ in found])
    keys, more = (np.concatenate([np.zeros(0, np.uint64), *(row[i] for row in found)]) for i in (1, 2))
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    owner, keys, more, bucket = owner[order], keys[order], more[order] if len(more) else more, bucket[order]
    rows = []
    for b, start, end in zip(*(x.tolist() for x in np.unique(bucket, return_index=True)),
                             np.append(np.flatnonzero(np.diff(bucket)) + 1, len(bucket)).tolist()):
        own, sizes = np.unique(owner[start:end], return_counts=True)
        rows.append((b, docs[own], sizes.astype(np.int32), 
                     _packed(keys[start:end], _WIDTHS[level][0]), _packed(more[start:end], _WIDTHS[level][1])))
    kinds = (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                      names=["bucket", "docs", "sizes", "keys", "more"])


def _least(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest document for each key, at every place of the key."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    group = np.cumsum(new) - 1
    low, high = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    starts = np.flatnonzero(new)
    low[order] = np.minimum.reduceat(docs[order], starts)[group]
    high[order] = np.maximum.reduceat(docs[order], starts)[group]
    return low, high


def _reducer(level: int, blocks: int):
    """Settles one bucket of keys; gives, per block of documents, the hashes that are covered and those still open."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, sizes, keys, more = [], [], [], []
        for batch in batches:
            docs.append(batch.column("docs").flatten().to_numpy())
            sizes.append(batch.column("sizes").flatten().to_numpy())
            keys += [_numbers(data, _WIDTHS[level][0]) for data in batch.column("keys").to_pylist()]
            more += [_numbers(data, _WIDTHS[level][1]) for data in batch.column("more").to_pylist()]
        docs = np.repeat(np.concatenate(docs), np.concatenate(sizes))
        keys, more = np.concatenate(keys), np.concatenate(more)
        low, high = _least(keys, docs)
        if level == 1:
            covered, open_, names = np.zeros(len(keys), bool), low != high, keys
        elif level == 2:
            first, _ = _least(more, docs)
            covered = docs > first
            left = np.where(~covered & (docs > low), np.int64(0), np.int64(1))  # an edge that needs a closer look
            open_ = ~covered & (_least(keys, left)[0] == 0)
            names = more
        else:  # stretches of level 2 pass through, covered ones with more = 1 and open ones with more = 2
            covered, open_, names = ((docs > low) & (more == 0)) | (more == 1), more == 2, keys
        used = np.flatnonzero(covered | open_)
        block = _block_of(docs[used], blocks)
        order = np.lexsort((docs[used], block))
        used, block = used[order], block[order]
        width = SHORT if level == 1 else FULL
        rows = []
        for part in np.split(np.arange(len(used)), np.flatnonzero(np.diff(block)) + 1) if len(used) else []:
            at = used[part]
            own, owner = np.unique(docs[at], return_inverse=True)
            rows.append((int(block[part[0]]), own,
                         *(np.bincount(owner[which[at]], minlength=len(own)).astype(np.int32) for which in (covered, open_)),
                         *(_packed(names[at[which[at]]], width) for which in (covered, open_))))
        kinds = (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                                         names=["block", "docs", "n_covered", "n_open", "covered", "open"])
    return settle


def _per_document(found: pa.Table, name: str, width: int) -> dict[int, np.ndarray]:
    """The hashes of column ``name`` for each document of a block."""
    if not found.num_rows:
        return {}
    docs, sizes = (np.concatenate([x.values.to_numpy() for x in found.column(c)]) for c in ("docs", f"n_{name}"))
    owner = np.repeat(docs, sizes)
    order = np.argsort(owner, kind="stable")
    hashes = np.concatenate([_numbers(data, width) for data in found.column(name).to_pylist()])[order]
    own, first = np.unique(owner[order], return_index=True)
    return dict(zip(own.tolist(), np.split(hashes, first[1:])))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (binary) and ``spans`` (array of start and end) for each document.

    A byte goes if a string of LENGTH bytes over it also starts in a document
    with a smaller id. Texts count as UTF-8; null and short ones stay as they
    are. Rows that share an id count as one document, each with its own result; rows
    without an id stay as they are and cover nothing. An empty table gives an empty result.
    """
    texts = texts_of(documents, id_col, text_col)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, blocks = 1 + size // BYTES_PER_BUCKET, 1 + size // BYTES_PER_BLOCK
    dealt = (texts.mapInArrow(per_batch(_compress(blocks)), "block int, doc_id long, text binary")
             .repartition(max(buckets, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "block"))
    none = np.zeros(0, np.uint64)

    def settled(keys: DataFrame, level: int) -> DataFrame:
        return keys.groupBy("bucket").applyInArrow(_reducer(level, blocks), _FOUND)

    def with_texts(found: DataFrame, width: int, rows, schema: str) -> DataFrame:
        """``rows`` of each block's documents: lists of ids, texts, and covered and open hashes."""
        def block(own: pa.Table, answers: pa.Table) -> pa.Table:
            covered, open_ = (_per_document(answers, name, width) for name in ("covered", "open"))
            docs = own.column("doc_id").to_pylist()
            return pa.Table.from_batches([rows(docs, own.column("text").to_pylist(), [covered.get(doc, none) for doc in docs],
                                               [open_.get(doc, none) for doc in docs])])
        return dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(block, schema)

    def keys_of(level: int, choose):
        def rows(docs: list, texts: list, covered: list, open_: list) -> pa.RecordBatch:
            return _emit(buckets, level, [(doc, *choose(Stretches(text), *own)) for doc, text, *own
                                          in zip(docs, texts, covered, open_) if doc is not None])
        return rows

    def first_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        nothing = [none] * batch.num_rows
        return keys_of(1, grams)(*(batch.column(name).to_pylist() for name in ("doc_id", "text")), nothing, nothing)

    def grams(text: Stretches, covered, open_) -> tuple[np.ndarray, np.ndarray]:
        found = np.unique(text.grams)
        return found, found[:0]

    def stretches(text: Stretches, covered, open_) -> tuple[np.ndarray, np.ndarray]:
        which = np.flatnonzero(_in(text.grams, open_))
        whole, one = np.unique(text.whole(which), return_index=True)
        return text.grams[which][one], whole

    def strings(text: Stretches, covered, open_) -> tuple[np.ndarray, np.ndarray]:
        which = np.arange(len(text.first))
        found = np.unique(text.strings(_starts(text, which[_in(text.whole(which), open_)]))) if len(open_) else open_
        return np.concatenate([found, covered, open_]), np.repeat(
            np.arange(3, dtype=np.uint64), [len(found), len(covered), len(open_)])

    def removed(docs: list, texts: list, *hashes: list) -> pa.RecordBatch:
        sizes, kept, spans = [], [], []
        for value, covered, open_ in zip(texts, *hashes):
            text = Stretches(value)
            sizes.append(len(text.data))
            edges = np.zeros(len(text.data) + 1, np.int64)
            if len(covered) and text.count:
                which = np.arange(len(text.first))
                whole = text.whole(which)
                starts = _starts(text, which[_in(whole, open_)])
                starts = np.append(starts[_in(text.strings(starts), covered)], _starts(text, which[_in(whole, covered)]))
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + LENGTH, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept.append(text.data[~gone].tobytes())
            spans.append(np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).astype(np.int64))
        return pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.int64()))],
            names=["doc_id", "n_bytes", "kept", "spans"])

    first = settled(texts.mapInArrow(per_batch(first_keys, 1 << 23), _KEYS), 1)
    second = settled(with_texts(first, SHORT, keys_of(2, stretches), _KEYS), 2)
    third = settled(with_texts(second, FULL, keys_of(3, strings), _KEYS), 3)
    return with_texts(third, FULL, removed, "doc_id long, n_bytes long, kept binary, spans array<long>")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as counts and a digest, without passages of earlier documents."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
