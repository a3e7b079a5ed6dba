"""Byte-level BPE encoding and decoding by corpus-level merge replay.

A block of documents is split into pieces, and each distinct piece is encoded
once. All new pieces of a block are merged together: an inverted index leads
from each mergeable token pair, named by the rank of the token that it makes,
to its positions in the pieces. Ranks are taken in order, and a merge touches
only the positions of its pair and their two neighbours. Blocks are
independent, so the work spreads over any number of tasks without a shuffle.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import per_batch, read_table, texts_of

#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Distinct pieces that a task keeps encoded before it starts anew; this bounds memory only.
KEPT_PIECES = 400_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 token and its rank on each line."""
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines))}


_NONE = np.int64(1 << 40)


class Merges:
    """The ranks of a vocabulary, with its mergeable pairs as sorted arrays."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.width = max(ranks.values(), default=0) + 2
        pairs = [(ranks[token[:i]] * self.width + ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.pairs, self.made = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()
        self.bytes = np.array([ranks.get(bytes([i]), 0) for i in range(256)], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that adjacent tokens would make, _NONE where there is none."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.made[at], _NONE)

    def one_by_one(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the lowest pair merges first, the leftmost among equals."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], _NONE), i) for i in range(len(parts) - 1))
            if rank == _NONE:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]


def replay_merges(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the pieces, and how many each piece has.

    The result is as if each piece were merged alone, lowest rank first and
    leftmost first among equals. All places of a rank merge at once. Where that
    makes a pair of a still lower rank, which should have gone first, the piece
    is merged again by itself.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    n = int(sizes.sum())
    ends = np.cumsum(sizes)
    token = np.append(merges.bytes[np.frombuffer(b"".join(pieces), np.uint8)], merges.width - 1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    full = sizes > 0
    after[ends[full] - 1] = n
    before[(ends - sizes)[full]] = n
    odd: list[np.ndarray] = []
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(ranks: np.ndarray, places: np.ndarray) -> None:
        known = ranks < _NONE
        ranks, places = ranks[known], places[known]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, start, end in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if rank in index:
                index[rank].append(places[start:end])
            else:
                index[rank] = [places[start:end]]
                heapq.heappush(queue, rank)

    add(merges.rank(token[:n], token[after[:n]]), np.arange(n))
    while queue:
        rank = heapq.heappop(queue)
        found = index.pop(rank)
        i = found[0] if len(found) == 1 else np.concatenate(found)
        i = i[token[i] >= 0]
        i = i[merges.rank(token[i], token[after[i]]) == rank]
        if len(found) > 1:
            i = np.unique(i)
        if not len(i):
            continue
        if len(i) > 1:  # of places that overlap in a run, every second one merges
            follows = np.append(False, after[i[:-1]] == i[1:])
            if follows.any():
                k = np.arange(len(i))
                i = i[(k - np.maximum.accumulate(np.where(follows, 0, k))) % 2 == 0]
        j = after[i]
        right = after[j]
        right_token = token[right]
        token[i], token[j] = rank, -1
        after[i] = right
        inner = right < n
        before[right[inner]] = i[inner]
        left = before[i]
        on_right, on_left = merges.rank(token[i], right_token), merges.rank(token[left], token[i])
        low = np.minimum(on_right, on_left) < rank
        if low.any():
            odd.append(i[low])
        still = token[right] == right_token  # else the right neighbour merged too, and sees this one on its left
        add(np.append(on_right[still], on_left), np.append(i[still], left))
    token = token[:n]
    counts = np.add.reduceat(np.append(token >= 0, False), np.minimum(ends - sizes, n), dtype=np.int64) * full if len(
        pieces) else sizes
    ids = token[token >= 0]
    if odd:
        again = np.unique(np.searchsorted(ends, np.concatenate(odd), side="right"))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for k in again.tolist():
            parts[k] = np.array(merges.one_by_one(pieces[k]), np.int64)
            counts[k] = len(parts[k])
        ids = np.concatenate(parts)
    return ids.astype(np.int32), counts


class _Encoder:
    """Encodes blocks of texts; keeps the pieces that it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.merges, self.split = Merges(ranks), regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def learn(self, pieces: list[str]) -> None:
        ids, lengths = replay_merges([piece.encode("utf-8", "replace") for piece in pieces], self.merges)
        self.number.update(zip(pieces, range(len(self.number), len(self.number) + len(pieces))))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if len(self.number) > KEPT_PIECES:
            self.forget()
        pieces = [self.split(text) for text in batch.column("text").to_pylist()]
        new = set().union(*pieces).difference(self.number)
        if new:
            self.learn(sorted(new))
        values, ends = [], [0]
        for own in pieces:
            numbers = np.fromiter(map(self.number.__getitem__, own), np.int64, len(own))
            first, count = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
            total = int(count.sum())
            shift = np.repeat(first - (np.cumsum(count) - count), count)
            values.append(self.ids[shift + np.arange(total)])
            ends.append(ends[-1] + total)
        flat = np.concatenate(values) if values else np.empty(0, np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(np.array(ends, np.int32), pa.array(flat))],
            names=["doc_id", "token_ids"])


def encode(documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
           text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) for each document; no special tokens.

    Null and empty texts have no tokens. Rows are neither joined nor grouped, so
    repeated ids stay repeated and an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return per_batch(_Encoder(shared.value, pattern), 1 << 23)(batches)

    return texts_of(documents, id_col, text_col).mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that ``token_ids`` stand for.

    A null list decodes to no bytes; an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [b"".join(map(tokens.__getitem__, ids or ())) for ids in batch.column("token_ids").to_pylist()]
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                              names=[*batch.schema.names, "decoded"])
        return per_batch(rows, 1 << 23)(batches)

    fields = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded bytes.

    ``tokenizer_dir`` holds the vocabulary files; the environment variable
    ``TOKENIZER_DIR`` stands in for it.
    """
    ranks = read_ranks(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    decoded = decode(encode(read_table(spark, folder, "documents"), ranks), ranks)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
