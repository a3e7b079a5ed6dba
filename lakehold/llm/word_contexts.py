"""Words predicted from the words before them, by mixing bit predictors in the logistic domain.

Frequent words have a Huffman code, so a word is a few bits. Each bit is
predicted by its overall odds and by its counts after the last word and after
the last two. The predictions are combined with weights that are gated by how
often both contexts were seen; weights are learned online, and an adaptive map
corrects the result by how such predictions came out.

Counts of contexts grow with the corpus, so they are never in one place. Every
word is sent to the part of the table that its last word belongs to, where its
contexts are counted and its bits predicted; the documents get back sums. Last
words that make up much of the corpus are dealt out over several parts, each
with enough of them to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.common import per_batch

#: Words per part of the table.
PART_WORDS = 1_000_000
#: Words whose bits are handled at a time, to stay in a processor's cache.
STEP = 8192
PRIOR = np.float32(0.2)
#: Levels of trust in a context, by powers of 2 of how often it was seen; the gates are pairs of them.
TRUST = 8
#: Steps of the adaptive map over log odds from -12 to 12.
STEPS = 48

_MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC2B2AE3D27D4EB4F], np.uint64)


class WordCode:
    """Huffman code of symbols 0, 1, ... that occur ``counts`` times: for each, the tree's nodes on its way and the turns."""

    def __init__(self, counts: np.ndarray) -> None:
        size = len(counts)
        order = np.argsort(counts, kind="stable")
        weight, parent, side = [*np.maximum(1, counts[order]).tolist()], [0] * (2 * size - 1), [0] * (2 * size - 1)
        leaf, inner, ones = 0, size, []
        for new in range(size, 2 * size - 1):
            total = 0
            for turn in (0, 1):
                if leaf < size and (inner >= new or weight[leaf] <= weight[inner]):
                    child, leaf = leaf, leaf + 1
                else:
                    child, inner = inner, inner + 1
                parent[child], side[child], total = new, turn, total + weight[child]
            weight.append(total)
            ones.append(weight[child])
        ones, every = np.array(ones, np.float64), np.array(weight[size:], np.float64)
        self.odds = np.log(ones / np.maximum(every - ones, 1)).astype(np.float32)
        parent, side, at, own = np.array(parent), np.array(side, np.uint8), np.arange(size), np.arange(size)
        ways = []
        while len(at := at[own >= 0]) and size > 1:
            ways.append((order[own], parent[at] - size, side[at]))
            at, own = parent[at], np.where(parent[at] == 2 * size - 2, -1, own)
            at, own = at[own >= 0], own[own >= 0]
        symbol, node, turn = (np.concatenate([w[i] for w in ways] or [np.zeros(0, np.int64)]) for i in range(3))
        by_symbol = np.argsort(symbol, kind="stable")
        self.node, self.turn = node[by_symbol].astype(np.uint64), turn[by_symbol].astype(np.uint8)
        self.length = np.bincount(symbol, minlength=size)
        self.start = np.cumsum(self.length) - self.length

    def bits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each bit of ``words``: the number of its word, its node and its value."""
        length = self.length[words]
        word = np.repeat(np.arange(len(words)), length)
        at = np.arange(len(word)) + np.repeat(self.start[words] - np.cumsum(length) + length, length)
        return word, self.node[at], self.turn[at]


class Parts:
    """Parts of about equal size that words are dealt to by the word before them, of which each occurs ``counts`` times.

    A word that makes up more than half a part is cut into slices; no part gets more than one and a half times its share.
    """

    def __init__(self, counts: np.ndarray, parts: int) -> None:
        total = max(1, int(counts.sum()))
        self.slices = np.maximum(1, np.ceil(2 * parts * counts / total)).astype(np.uint32)
        self.first = (np.cumsum(self.slices) - self.slices).astype(np.uint32)
        sizes = np.repeat(counts / self.slices, self.slices)
        middles = np.cumsum(sizes) - sizes / 2
        self.part = np.minimum(middles * parts / total, parts - 1).astype(np.min_scalar_type(parts))

    def of(self, last: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """The part for each word after ``last``; the hash of its text chooses the slice."""
        return self.part[self.first[last] + texts % self.slices[last]]


class _Part:
    """Counts of one part of the table, and the mixer that learns on them."""

    def __init__(self, code: WordCode, bits: int) -> None:
        self.code, self.shift = code, np.uint64(64 - max(10, int(bits).bit_length()))
        self.counts = np.zeros((2, 2 << (64 - int(self.shift))), np.float32)
        self.weights = np.tile(np.array([[0.3], [0.4], [0.4]], np.float32), TRUST * TRUST)
        self.bend = np.full(self.weights.shape, 100.0)
        self.seen = np.zeros((2, TRUST * TRUST * STEPS), np.float32)

    def _slots(self, contexts: np.ndarray, word: np.ndarray, node: np.ndarray) -> Iterator[np.ndarray]:
        mixed = node * _MIX[0]
        for context in contexts:
            yield (((context[word] ^ mixed) * _MIX[2]) >> self.shift).astype(np.int64)

    def count(self, words: np.ndarray, contexts: np.ndarray) -> None:
        word, node, turn = self.code.bits(words)
        for counts, slot in zip(self.counts, self._slots(contexts, word, node)):
            np.add.at(counts, 2 * slot + turn, np.float32(1))

    def score(self, words: np.ndarray, contexts: np.ndarray, learn: np.ndarray) -> np.ndarray:
        """log2 probability of each word; those to ``learn`` from are left out of their own counts."""
        word, node, turn = self.code.bits(words)
        own, one = learn[word].astype(np.float32), turn.astype(np.float32)
        own_ones = own * one
        inputs, gate = [self.code.odds[node.astype(np.int64)]], 0
        for counts, slot in zip(self.counts, self._slots(contexts, word, node)):
            # Both counts of a slot lie side by side and are fetched as one number.
            both = counts.view(np.uint64)[slot].view(np.float32)
            zeros, ones = both[::2] - (own - own_ones), both[1::2] - own_ones
            inputs.append(np.log((ones + PRIOR) / (zeros + PRIOR)))
            # The exponent of a number is its logarithm, rounded down.
            trust = ((zeros + ones + np.float32(1)).view(np.int32) >> 23) - 127
            gate = gate * TRUST + np.minimum(trust, TRUST - 1)
        gate = gate.astype(np.int64)
        odds = np.clip(sum(weight[gate] * value for weight, value in zip(self.weights, inputs)), -12, 12)
        chance = 1 / (1 + np.exp(-odds))
        cell = gate * STEPS + np.minimum(((odds + np.float32(12)) * np.float32(STEPS / 24)).astype(np.int64), STEPS - 1)
        refined = (chance + (self.seen[1][cell] + 20 * chance) / (self.seen[0][cell] + 20)) / 2
        bits = np.log2(np.where(turn == 1, refined, 1 - refined))
        error, bend = own_ones - own * chance, own * chance * (1 - chance)
        for weight, bends, value in zip(self.weights, self.bend, inputs):
            bends += np.bincount(gate, bend * value * value, TRUST * TRUST)
            weight += 0.5 * np.bincount(gate, error * value, TRUST * TRUST) / bends
        self.seen[0] += np.bincount(cell, own, self.seen.shape[1])
        self.seen[1] += np.bincount(cell, own_ones, self.seen.shape[1])
        return np.bincount(word, bits, len(words))


def _hashed(values: np.ndarray, number: int) -> np.ndarray:
    mixed = (values.astype(np.uint64) + np.uint64(1)) * _MIX[number]
    return mixed ^ (mixed >> np.uint64(31))


def _packed(columns: np.ndarray) -> bytes:
    """Four rows of 32-bit numbers, the last one ascending, with like bytes side by side so that they compress well."""
    columns = np.concatenate([columns[:3], np.diff(columns[3:], prepend=np.int32(0))])
    return np.ascontiguousarray(columns).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    columns = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).reshape(4, -1)
    np.cumsum(columns[3], out=columns[3])
    return columns


def score_words_in_context(texts: DataFrame, counts: np.ndarray, total: int) -> DataFrame:
    """``row`` and ``in_context``: log10 probability of each text's words, each after those before it.

    Takes ``row`` (distinct; runs of consecutive numbers travel together),
    ``learn``, and ``words``: the text's words as packed 32-bit symbols, which
    occur ``counts`` times among ``total`` words.
    """
    context, size = texts.sparkSession.sparkContext, len(counts)
    code = context.broadcast(WordCode(counts))
    # Words travel numbered by how frequent they are, since small numbers compress well. The last number starts a text.
    symbols = np.append(np.argsort(-counts, kind="stable"), size).astype(np.int32)
    numbers = np.argsort(symbols).astype(np.int32)
    shared = context.broadcast((symbols, numbers, Parts(np.append(counts, texts.count())[symbols], total // PART_WORDS + 1)))

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, numbers, parts = shared.value
        rows, out = batch.column("row").to_numpy(), []
        ends = [0, *(np.flatnonzero(np.diff(rows) != 1) + 1), len(rows)]
        for low, high in zip(ends, ends[1:]):
            run = batch.slice(low, high - low)
            texts = run.column("words").to_pylist()
            lengths = np.array([len(words) // 4 for words in texts])
            starts = np.cumsum(lengths) - lengths
            word = numbers[np.frombuffer(b"".join(texts), np.int32)]
            last, before = np.full((2, len(word)), size, np.int32)
            last[1:], before[2:] = word[:-1], word[:-2]
            last[starts] = before[starts] = size
            before[starts[lengths > 1] + 1] = size
            number = np.arange(len(texts))
            part = parts.of(last, np.repeat(_hashed(number + rows[low], 1).astype(np.uint32), lengths))
            order, to = np.argsort(part, kind="stable"), np.cumsum(np.bincount(part))
            text = np.repeat((2 * number + run.column("learn").to_numpy(zero_copy_only=False)).astype(np.int32), lengths)
            pack = zstandard.ZstdCompressor(level=1).compress
            for p, (a, b) in enumerate(zip([0, *to], to)):
                if a < b:  # one part at a time, so that the batch isn't held twice
                    at = order[a:b]
                    out.append((p, int(rows[low]), len(texts), pack(_packed(np.stack([c[at] for c in (before, last, word, text)])))))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 4, kinds)],
                                          names=["part", "first", "texts", "data"])

    def predict(rows: pa.Table) -> pa.Table:
        symbols, unpack = shared.value[0], zstandard.ZstdDecompressor().decompress
        blocks = [_unpacked(unpack(data.as_py())) for data in rows.column("data")]
        sizes = [block.shape[1] for block in blocks]
        before, last, word, text = np.concatenate(blocks, axis=1)
        del blocks
        steps = [slice(at, at + STEP) for at in range(0, len(word), STEP)]

        def step(at: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            after = _hashed(symbols[last[at]], 1)
            return symbols[word[at]], np.stack([after, after ^ _hashed(symbols[before[at]], 3)])

        taught = np.flatnonzero(text % 2).astype(np.int32)
        # Different words and contexts are far fewer than bits, of which every word has some.
        part = _Part(code.value, 4 * len(taught))
        for at in steps:
            part.count(*step(taught[at]))
        bits = np.concatenate([part.score(*step(at), text[at] % 2 == 1) for at in steps])
        sums, at = [], 0
        for own, texts in zip(sizes, rows.column("texts").to_pylist()):
            sums.append(np.bincount(text[at:at + own] // 2, bits[at:at + own], texts).astype(np.float32).tobytes())
            at += own
        return pa.table({"first": rows.column("first"), "sums": pa.array(sums, pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(sums, np.float32).astype(np.float64) for sums in rows.column("sums").to_pylist())
        return pa.table({"row": rows.column("first")[0].as_py() + np.arange(len(total)), "in_context": total * np.log10(2)})

    return (texts.select("row", "learn", "words").mapInArrow(per_batch(deal, 1 << 24), "part long, first long, texts int, data binary")
            .groupBy("part").applyInArrow(predict, "first long, sums binary")
            .groupBy("first").applyInArrow(add, "row long, in_context double"))
