"""Groups of spelling variants: words that differ by one letter, led by their most frequent form.

A word becomes a vector of letter counts. One edit moves that vector by a squared distance of two
at most, so that matrix products over blocks of words, which give all distances of two blocks at
once, leave few pairs to compare letter by letter. A block holds the words of one length that also
have equally many letters of each of ``CLASSES`` classes; an edit leads to a neighbouring block or
to none, and only neighbours are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.textbytes import mix
from tallyframe.operators.joins import sized_broadcast
from tallyframe.session import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"

# Words with fewer letters or occurrences are left out.
LEAST_LETTERS = 6
LEAST_COUNT = 5

# A form is at least this many times as frequent as its variant.
FORM_RATIO = 5

CLASSES = 5

# Words of a block that one task holds, and of its neighbours that it compares at once.
HELD_WORDS = 2048

# Letters of candidate pairs compared at once.
_COMPARED = 4_000_000
_BINS = 32
# A block's number is the sum of these over its words' letters, so that an edit adds or subtracts some.
_WEIGHTS = mix(np.arange(1, CLASSES + 1, dtype=np.uint64))
_HOST, _SAME, _SHORTER = 0, 1, 2


def letter_runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``run`` for every maximal run of at least ``least`` letters in ``text``.

    Only A to Z are lower-cased. Letters are those from A to Z and from U+00C0 to U+00FF. A null or
    empty text has no runs.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{least},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("run")).withColumn("run", F.translate("run", upper, upper.lower()))


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points in a row, and the ``n + 1`` offsets of the words in them."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    return points, np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy())])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sends every word to its own block as host, and to the blocks that one edit can lead to.

    Of the two directions of an edit only one is sent: insertions, and replacements by a letter of
    a later class. So every pair of words meets once.
    """
    for batch in batches:
        words = batch.column("word")
        points, edges = _code_points(words)
        owner = np.repeat(np.arange(len(words)), np.diff(edges))
        counts = np.bincount(owner * CLASSES + points % CLASSES, minlength=len(words) * CLASSES).reshape(-1, CLASSES)
        block, size = (counts.astype(np.uint64) * _WEIGHTS).sum(axis=1, dtype=np.uint64), np.diff(edges)
        every = np.arange(len(words))
        sent = [(every, block, size, _HOST)]
        for k in range(CLASSES):
            sent.append((every, block + _WEIGHTS[k], size + 1, _SHORTER))
            rows = np.flatnonzero(counts[:, k])
            sent += [(rows, block[rows] - _WEIGHTS[k] + _WEIGHTS[later], size[rows], _SAME) for later in range(k + 1, CLASSES)]
        for rows, block, size, role in sent:
            part = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.view(np.int64)), pa.array(size), pa.array(np.full(len(rows), role)), part.column("word"), part.column("n")],
                names=["block", "size", "role", "word", "n"],
            )


def one_edit(longer: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which rows of two letter matrices differ by one edit; ``other`` is as wide or one letter shorter."""
    size = other.shape[1]
    if size == longer.shape[1]:
        return (longer != other).sum(axis=1) == 1
    before = np.logical_and.accumulate(longer[:, :size] == other, axis=1).sum(axis=1)
    after = np.logical_and.accumulate((longer[:, 1:] == other)[:, ::-1], axis=1).sum(axis=1)
    return before + after >= size


class _Words:
    """Some words of equal length with their letters and letter counts."""

    def __init__(self, words: pa.Array, n: np.ndarray, size: int, letters: np.ndarray | None = None):
        self.words, self.n, self.size = words, n, size
        self.letters = _code_points(words)[0].reshape(len(n), size) if letters is None else letters
        bins = np.repeat(np.arange(len(n)), size) * _BINS + self.letters.ravel() % _BINS
        self.counts = np.bincount(bins, minlength=len(n) * _BINS).reshape(-1, _BINS).astype(np.float32)
        self.half = (self.counts * self.counts).sum(axis=1, keepdims=True) / 2

    def near(self, other: _Words, itself: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one word here and one in ``other`` that are one edit apart."""
        ones = np.ones_like(self.half), np.ones_like(other.half)
        # Half the squared distance, negated: the product of the counts less half of each square.
        distance = np.hstack([self.counts, -self.half, ones[0]]) @ np.hstack([other.counts, ones[1], -other.half]).T
        left, right = np.nonzero(distance > -1.25)
        if itself:
            left, right = left[left < right], right[left < right]
        step = max(1, _COMPARED // self.size)
        found = [one_edit(self.letters[left[k : k + step]], other.letters[right[k : k + step]]) for k in range(0, len(left), step)]
        kept = np.concatenate([np.zeros(0, bool), *found])
        return left[kept], right[kept]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads blocks with their hosts first and compares every later word with the hosts held."""
    current, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("block", "part", "size", "role")], axis=1)
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        words, n = batch.column("word"), batch.column("n").to_numpy()
        for start, end in zip(starts, np.append(starts[1:], len(keys))):
            block, role = tuple(keys[start][:3]), keys[start][3]
            if block != current:
                current, held = block, []
            if role != _HOST and not held:
                continue
            for first in range(start, end, HELD_WORDS):
                last = min(end, first + HELD_WORDS)
                size = int(keys[start][2]) - (role == _SHORTER)
                piece = _Words(words.slice(first, last - first), n[first:last], size)
                matches = [(hosts, *hosts.near(piece)) for hosts in held]
                if role == _HOST:
                    matches.append((piece, *piece.near(piece, itself=True)))
                    held.append(piece)
                for hosts, left, right in matches:
                    if len(left):
                        yield pa.RecordBatch.from_arrays(
                            [hosts.words.take(pa.array(left)), pa.array(hosts.n[left]), piece.words.take(pa.array(right)), pa.array(piece.n[right])],
                            names=["left", "left_n", "right", "right_n"],
                        )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different ``word``s that are one inserted, deleted or replaced letter apart.

    ``words`` has distinct, non-null ``word``s with a count ``n``. Returns ``left``, ``left_n``,
    ``right`` and ``right_n``, each pair once. Blocks of more than ``HELD_WORDS`` words are dealt
    out over several tasks.
    """
    sent = words.select("word", F.col("n").cast("long").alias("n")).mapInArrow(_blocks, "block long, size long, role long, word string, n long")
    large = sent.where(F.col("role") == _HOST).groupBy("block").count().where(F.col("count") > HELD_WORDS)
    large = cut_lineage(large.select("block", F.ceil(F.col("count") / HELD_WORDS).alias("parts")))
    dealt = sent.join(sized_broadcast(large), "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    # A host also visits the earlier parts of its own block.
    dealt = dealt.withColumn("own", own).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("role") == _HOST, F.col("own")).otherwise(F.col("parts") - 1))))
    dealt = dealt.withColumn("role", F.when((F.col("role") == _HOST) & (F.col("part") < F.col("own")), _SAME).otherwise(F.col("role")).cast("long"))
    ordered = dealt.select("block", "part", "size", "role", "word", "n").repartition("block", "part").sortWithinPartitions("block", "part", "size", "role")
    return ordered.mapInArrow(_pairs, "left string, left_n long, right string, right_n long")


def last_forms(links: DataFrame) -> DataFrame:
    """For every ``word`` the ``root`` that following ``form`` from word to word ends at.

    Each round doubles the distance covered, and the counts grow by ``FORM_RATIO`` with every
    link, so that a few rounds are enough for any table.
    """
    roots = cut_lineage(links.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = cut_lineage(roots.join(sized_broadcast(onward), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = followed.drop("moved")
        if followed.where("moved").isEmpty():
            return roots


def spelling_forms(words: DataFrame) -> DataFrame:
    """The vocabulary of ``words`` with every word's most frequent near word and the root of its group.

    ``words`` has one row per occurrence of a ``word``; nulls, words of fewer than
    ``LEAST_LETTERS`` letters and words that occur fewer than ``LEAST_COUNT`` times are left out.
    Returns ``word``, ``form`` (the near word with the largest count, the first in code-point order
    among equals; null unless it is ``FORM_RATIO`` times as frequent), ``root`` (the word that the
    forms lead to), ``n``, ``n_near`` and ``form_n``.
    """
    counted = words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = cut_lineage(counted.where(F.col("n") >= LEAST_COUNT))
    both = F.array(
        F.struct(F.col("left").alias("word"), F.struct((-F.col("right_n")).alias("less"), F.col("right").alias("form")).alias("best")),
        F.struct(F.col("right").alias("word"), F.struct((-F.col("left_n")).alias("less"), F.col("left").alias("form")).alias("best")),
    )
    near = near_words(counted).select(F.inline(both)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("best").alias("best"))
    led = -F.col("best.less") >= FORM_RATIO * F.col("n")
    formed = counted.join(near, "word", "left").select(
        "word",
        F.when(led, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(led, -F.col("best.less")).alias("form_n"),
    )
    formed = cut_lineage(formed)
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
