"""Bit predictors mixed in the logistic domain, for spelling words byte by byte.

Each bit of a byte is predicted from several contexts: the last 1 to 8 bytes of
the word, hashed into a table of bit counts. The predictions are combined with
weights that are gated by the longest context seen before and by how often it
was seen. They are learned online, batch by batch, with each token left out of its
own counts. An adaptive map then corrects the mixed prediction by how such
predictions came out. Everything is an array operation over many words at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ORDERS = (1, 2, 3, 5, 8)
SLOTS = 1 << 19
#: Weight sets: how often the longest known context was seen, in powers of 4, times its place in ORDERS.
TRUST = 8
GATES = TRUST * (len(ORDERS) + 1)
#: Steps of the adaptive map over the mixed prediction's log odds from -12 to 12.
STEPS = 48
PRIOR = 0.3
#: Bytes handled at a time: many when whole tables are summed, else as fit a processor's cache.
LARGE, SMALL = 1 << 17, 1 << 13

_NODE_SHIFTS = np.arange(8, 0, -1, dtype=np.uint8)


@dataclass
class Batch:
    """The bits of some spelled words, all arrays having a row per byte and a column per bit."""

    slots: list[np.ndarray]  # for each order
    bits: np.ndarray
    starts: np.ndarray  # first byte of each word


def batches(words: list[bytes], size: int) -> Iterator[tuple[slice, Batch]]:
    """Words with their end marks, about ``size`` bytes at a time."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    at = 0
    while at < len(words):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + size)))
        data = np.frombuffer(b" ".join([*words[at:to], b""]), np.uint8)
        starts = np.cumsum(sizes[at:to]) - sizes[at:to]
        place = np.arange(len(data)) - np.repeat(starts, sizes[at:to])
        before = np.zeros(len(data), np.uint64)
        for i in range(1, 9):
            shifted = np.zeros(len(data), np.uint64)
            shifted[i:] = data[:-i]
            before |= np.where(place >= i, shifted, 0).astype(np.uint64) << np.uint64(8 * i - 8)
        bits = np.unpackbits(data[:, None], axis=1)
        nodes = ((data[:, None].astype(np.uint16) | 256) >> _NODE_SHIFTS).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        slots = []
        for order in ORDERS:
            known = before & np.uint64((1 << 8 * order) - 1)
            known = (known ^ (known >> np.uint64(29)) ^ np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = ((known ^ (known >> np.uint64(32)))[:, None] + nodes) * np.uint64(0xFF51AFD7ED558CCD)
            slots.append((mixed >> np.uint64(64 - 19)).astype(np.int64))
        yield slice(at, to), Batch(slots, bits, starts)
        at = to


def count_bits(words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """How often, over all tokens, each slot of each order saw a 0 and a 1."""
    table = np.zeros((len(ORDERS), 2 * SLOTS))
    for part, batch in batches(words, LARGE):
        sizes = np.diff(np.append(batch.starts, len(batch.bits)))
        weight = np.repeat(counts[part], 8 * sizes).astype(np.float64)
        for order, slots in enumerate(batch.slots):
            table[order] += np.bincount((2 * slots + batch.bits).ravel(), weight, 2 * SLOTS)
    return table.astype(np.float32)


class Mixer:
    """Mixes the predictions of a table of bit counts."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = np.ascontiguousarray(table, np.float32).reshape(len(ORDERS), SLOTS, 2)
        self.weights = np.zeros((GATES, len(ORDERS) + 1))
        for known in range(1, len(ORDERS) + 1):  # at first, the longest known context decides
            self.weights[TRUST * known:TRUST * (known + 1), known - 1] = 0.8
            self.weights[TRUST * known:TRUST * (known + 1), max(0, known - 2)] += 0.2
        self.seen = np.zeros((2, GATES * STEPS))
        self.bend = np.full(self.weights.shape, 1000.0)
        self.tables: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {}

    def _looked_up(self, leave_out: bool) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each order, the log odds and the weight set of every slot and bit; there are far fewer than bits to predict."""
        if leave_out not in self.tables:
            own = np.eye(2, dtype=np.float32) if leave_out else np.zeros((1, 2), np.float32)
            self.tables[leave_out] = []
            for order, counts in enumerate(self.table):
                zeros, ones = np.moveaxis(np.maximum(counts[:, None] - own, np.float32(0)), -1, 0)
                total = zeros + ones
                # The exponent of a number is its logarithm, rounded down.
                power = (np.maximum(total, np.float32(1)).view(np.int32) >> 23) - 127
                gate = np.where(total > 0, np.minimum(power >> 1, TRUST - 1) + TRUST * (order + 1), 0).astype(np.uint8)
                odds = np.log((ones + np.float32(PRIOR)) / (zeros + np.float32(PRIOR)))
                self.tables[leave_out].append((odds.ravel(), gate.ravel()))
        return self.tables[leave_out]

    def _inputs(self, batch: Batch, leave_out: bool) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of a 1 by each context, then a constant; and the weight set of each bit."""
        size = batch.bits.size
        inputs, gates = np.ones((len(ORDERS) + 1, size), np.float32), np.zeros(size, np.uint8)
        for order, (slots, (odds, gate)) in enumerate(zip(batch.slots, self._looked_up(leave_out))):
            at = (2 * slots + batch.bits if leave_out else slots).ravel()
            inputs[order] = np.take(odds, at)
            np.maximum(gates, np.take(gate, at), out=gates)
        return inputs, gates.astype(np.int64)

    def _mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        weights, odds = self.weights.astype(np.float32), np.zeros(len(gates), np.float32)
        for k, values in enumerate(inputs):
            odds += np.take(np.ascontiguousarray(weights[:, k]), gates) * values
        return np.clip(odds, -12, 12)

    @staticmethod
    def _cell(odds: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return gates * STEPS + np.minimum(((odds + 12) * (STEPS / 24)).astype(np.int64), STEPS - 1)

    def learn(self, words: list[bytes], counts: np.ndarray, rate: float = 0.5) -> None:
        """Adjust weights and the adaptive map on words that occur ``counts`` times."""
        for part, batch in batches(words, SMALL):
            sizes = np.diff(np.append(batch.starts, len(batch.bits)))
            weight = np.repeat(counts[part], 8 * sizes).astype(np.float64)
            inputs, gates = self._inputs(batch, True)
            odds = self._mix(inputs, gates)
            chance = 1 / (1 + np.exp(-odds))
            bits = batch.bits.ravel()
            error, bend = weight * (bits - chance), weight * chance * (1 - chance)
            for k, values in enumerate(inputs):
                self.bend[:, k] += np.bincount(gates, bend * values ** 2, GATES)
                self.weights[:, k] += rate * np.bincount(gates, error * values, GATES) / self.bend[:, k]
            np.clip(self.weights, -1, 3, out=self.weights)
            cells = self._cell(odds, gates)
            self.seen[0] += np.bincount(cells, weight, GATES * STEPS)
            self.seen[1] += np.bincount(cells, weight * bits, GATES * STEPS)

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word with its end."""
        out = np.zeros(len(words))
        for part, batch in batches(words, SMALL):
            inputs, gates = self._inputs(batch, False)
            odds = self._mix(inputs, gates)
            chance = 1 / (1 + np.exp(-odds))
            total, ones = self.seen[:, self._cell(odds, gates)]
            chance = (chance + (ones + 20 * chance) / (total + 20)) / 2
            right = np.where(batch.bits.ravel() == 1, chance, 1 - chance)
            out[part] = np.add.reduceat(np.log10(right).reshape(-1, 8).sum(1), batch.starts)
        return out
