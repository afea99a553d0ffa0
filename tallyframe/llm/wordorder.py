"""Word order: how well the words of a text follow from each other, by an interpolated Kneser-Ney model.

Spark counts every pair of neighbouring words of every text, so the model grows with the
corpus and is never held in one place. Words are hashed to slots, and pairs to groups. Sorted
arrays of hashed pairs travel to their group, which counts them and returns code lengths; the
texts themselves stay where they are. Only the statistics of single words, one number of
each kind per slot, are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.textbytes import BLANKS, chunks, member_table, mix, prefix_hash, rows_of, span_hash, spans, text_bytes

# Words of all languages share 2 ** SLOT_BITS slots; pairs are told apart by both slots.
SLOT_BITS = 21
SLOTS = 1 << SLOT_BITS

# Pairs are counted in 2 ** GROUP_BITS groups; what is left of a pair's hash fits 32 bits.
GROUP_BITS = 10
LEFT_BITS = 2 * SLOT_BITS - GROUP_BITS

# Bytes of text whose pairs travel together, and texts whose sums a task holds before it sends them on.
BLOCK_BYTES = 8 << 20
HELD_TEXTS = 4_000_000

# Slots per row when the tasks' word statistics are added up.
PART_BITS = 15

_PAIR_MASK = np.uint64((1 << 2 * SLOT_BITS) - 1)
_SPREAD = 0x9E3779B97F4A7C15 % (1 << 2 * SLOT_BITS)  # odd, so it has an inverse
_GATHER = pow(_SPREAD, -1, 1 << 2 * SLOT_BITS)
_VISIBLE = ~member_table(BLANKS)
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


@dataclass(frozen=True)
class WordModel:
    """Statistics per word slot: occurrences as a context, the share left to unseen words, and the word's own share.

    ``cuts`` holds the discounts of pairs seen never, once, twice and more often.
    """

    total: np.ndarray
    leave: np.ndarray
    below: np.ndarray
    cuts: np.ndarray

    def bits(self, before: np.ndarray, word: np.ndarray, seen: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Code length of ``word`` after ``before``, a pair seen ``seen`` times, ``own`` of them in the text itself.

        A text's own pairs don't speak for it. Otherwise any order of rare words would look natural.
        """
        others = seen - own
        context = self.total[before] - own
        direct = (others - self.cuts[np.minimum(others, 3).astype(np.int64)]) / np.maximum(context, 1)
        return -np.log2(np.where(context > 0, direct + self.leave[before] * self.below[word], self.below[word]))


def _pack(values: np.ndarray) -> bytes:
    """Differences of 32-bit values, bytes of equal weight side by side, compressed."""
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def word_pairs(data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both slots of every word and the one before it, and the text it is in.

    ``seeds`` tells the languages apart. Before a text's first word stands a slot for beginnings.
    """
    starts, ends = spans(_VISIBLE[data], bounds)
    first = rows_of(starts, bounds)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    shift = np.uint64(64 - SLOT_BITS)
    words = mix(span_hash(prefix_hash(_FOLDED[data]), starts, ends) ^ seeds[owner]) >> shift
    before = np.roll(words, 1)
    begun = np.diff(first) > 0
    before[first[:-1][begun]] = mix(seeds[begun]) >> shift
    return before << np.uint64(SLOT_BITS) | words, owner


PAIRS = "bucket int, block long, texts int, keys binary, owners binary, n binary, digests binary"


def _send_pairs(by_text: bool):
    """A task that sends the pairs of its texts to their groups, counted per text or per block of texts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            digests = batch.column("digest").to_numpy()
            for first, end, part, edges in chunks(data, bounds, BLOCK_BYTES):
                found = []
                for start, stop, piece, inner in chunks(part, edges):
                    pairs, owner = word_pairs(piece, inner, seeds[first + start : first + stop])
                    spread = pairs * np.uint64(_SPREAD) & _PAIR_MASK
                    place = (owner + start).astype(np.uint64) if by_text else np.uint64(0)
                    low = spread & np.uint64((1 << LEFT_BITS) - 1)
                    found.append(spread >> np.uint64(LEFT_BITS) << np.uint64(64 - GROUP_BITS) | place << np.uint64(32) | low)
                entries, n = np.unique(np.concatenate(found), return_counts=True)
                group = (entries >> np.uint64(64 - GROUP_BITS)).astype(np.int64)
                owners = (entries >> np.uint64(32)).astype(np.uint32) & np.uint32((1 << 32 - GROUP_BITS) - 1)
                cut = np.searchsorted(group, np.arange((1 << GROUP_BITS) + 1))
                rows = [
                    (k, block, end - first, _pack(entries[a:b].astype(np.uint32)), _pack(owners[a:b]), _pack(n[a:b].astype(np.uint32)), None)
                    for k, (a, b) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist()))
                    if b > a
                ]
                if by_text:
                    rows.append((block % (1 << GROUP_BITS), block, end - first, None, None, None, digests[first:end].tobytes()))
                if rows:
                    kinds = (pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 4)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=[c.split()[0] for c in PAIRS.split(", ")])
                block += 1

    return send


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """The rows of each value of the first column, by which they are sorted."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for key, members in groupby(rows, key=lambda row: row[0].as_py()):
        yield key, [row[1:] for row in members]


def _slots(bucket: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = (np.uint64(bucket << LEFT_BITS) | keys.astype(np.uint64)) * np.uint64(_GATHER) & _PAIR_MASK
    return (pairs >> np.uint64(SLOT_BITS)).astype(np.int64), (pairs & np.uint64(SLOTS - 1)).astype(np.int64)


def _tally_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slot: occurrences as a context, successors seen once, twice and more often, and different words before it.

    Behind the slots stand the numbers of pairs seen one to four times.
    """
    tallies = np.zeros((5, SLOTS + 4), np.float32)
    for bucket, rows in _grouped(batches):
        keys, inverse = np.unique(np.concatenate([_unpack(r[0]) for r in rows]), return_inverse=True)
        seen = np.bincount(inverse, np.concatenate([_unpack(r[1]) for r in rows]))
        before, word = _slots(bucket, keys)
        np.add.at(tallies[0], before, seen.astype(np.float32))
        for k in (1, 2, 3):
            np.add.at(tallies[k], before[np.minimum(seen, 3) == k], np.float32(1))
        np.add.at(tallies[4], word, np.float32(1))
        tallies[0, SLOTS:] += [(seen == k).sum() for k in (1, 2, 3, 4)]
    used = np.flatnonzero(tallies.any(axis=0))
    for part in np.unique(used >> PART_BITS).tolist():
        at = used[used >> PART_BITS == part]
        values = np.ascontiguousarray(tallies[:, at]).view(np.uint32).ravel()
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([_pack(at.astype(np.uint32))]), pa.array([_pack(values)])], names=["part", "slots", "tallies"])


def _add_tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, rows in _grouped(batches):
        whole = np.zeros((5, 1 << PART_BITS))
        for slots, tallies in rows:
            whole[:, _unpack(slots) & np.uint32((1 << PART_BITS) - 1)] += _unpack(tallies).view(np.float32).reshape(5, -1)
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([whole.astype(np.float32).tobytes()])], names=["part", "tallies"])


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made inside remove their shuffle files as they end, not when the driver next frees memory."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def fit_word_model(texts: DataFrame) -> WordModel:
    """Word statistics of all texts; what reaches the driver is bounded by the number of slots."""
    with _shuffles_removed(texts.sparkSession):
        pairs = texts.mapInArrow(_send_pairs(by_text=False), PAIRS).select("bucket", "keys", "n")
        tallies = pairs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_tally_words, "part int, slots binary, tallies binary")
        added = tallies.repartition("part").sortWithinPartitions("part").mapInArrow(_add_tallies, "part int, tallies binary").collect()
    whole = np.zeros((5, SLOTS + (1 << PART_BITS)), np.float32)
    for part, values in added:
        whole[:, part << PART_BITS : part + 1 << PART_BITS] = np.frombuffer(values, np.float32).reshape(5, -1)
    kinds = np.maximum(whole[0, SLOTS : SLOTS + 4].astype(float), 1)
    total, *successors, preceding = whole[:, :SLOTS]
    y = kinds[0] / (kinds[0] + 2 * kinds[1])
    cuts = np.array([0.0, *[min(k, max(0.1, k - (k + 1) * y * kinds[k] / kinds[k - 1])) for k in (1, 2, 3)]])
    removed = sum(cut * n for cut, n in zip(cuts[1:], successors))
    share = preceding / max(preceding.sum(dtype=float), 1)
    return WordModel(total, (removed / np.maximum(total, 1)).astype(np.float32), share.astype(np.float32), cuts)


def word_order(docs: DataFrame) -> DataFrame:
    """``digest`` and ``word_bits``, the code length of all its words together, of every different text with words.

    ``docs`` has ``language``, ``text`` and ``digest``, a hash of both, and is read twice, so it
    should come from a table. Null texts and texts without words have no row. A copy of a text in
    another row counts as a text of its own.
    """
    texts = docs.select("digest", F.xxhash64("language").alias("seed"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(fit_word_model(texts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
            packed = [s.astype(np.float32).tobytes() for s in sums.values()]
            return pa.record_batch([pa.array(list(sums), pa.int64()), pa.array(packed, pa.binary()), pa.nulls(len(sums), pa.binary())], names=["block", "sums", "digests"])

        model, held = shared.value, {}
        for bucket, rows in _grouped(batches):
            for block, _, _, _, _, digests in rows:
                if digests.is_valid:
                    yield pa.record_batch([pa.array([block.as_py()]), pa.nulls(1, pa.binary()), pa.array([digests.as_py()])], names=["block", "sums", "digests"])
            rows = [r for r in rows if r[2].is_valid]
            if not rows:
                continue
            parts, n = [_unpack(r[2]) for r in rows], np.concatenate([_unpack(r[4]) for r in rows]).astype(float)
            keys, inverse = np.unique(np.concatenate(parts), return_inverse=True)
            before, word = _slots(bucket, keys)
            bits = n * model.bits(before[inverse], word[inverse], np.bincount(inverse, n)[inverse], n)
            ends = np.cumsum([len(p) for p in parts])
            for (block, texts, _, owners, _, _), cost in zip(rows, np.split(bits, ends[:-1])):
                cost = np.bincount(_unpack(owners), cost, texts.as_py())
                held[block.as_py()] = held.get(block.as_py(), 0) + cost
            if sum(map(len, held.values())) > HELD_TEXTS:
                yield sent(held)
                held = {}
        if held:
            yield sent(held)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        digests = np.frombuffer(rows["digests"].dropna().iloc[0], np.int64)
        sums = sum((np.frombuffer(s, np.float32).astype(float) for s in rows["sums"].dropna()), np.zeros(len(digests)))
        return pd.DataFrame({"digest": digests, "word_bits": sums})[sums > 0]

    pairs = texts.mapInArrow(_send_pairs(by_text=True), PAIRS).repartition("bucket").sortWithinPartitions("bucket")
    sums = pairs.mapInArrow(score, "block long, sums binary, digests binary")
    return sums.groupBy("block").applyInPandas(add, "digest long, word_bits double").groupBy("digest").agg(F.min("word_bits").alias("word_bits"))
