"""Quality rules: text statistics and n-gram perplexity within language-specific bands.

Two modified Kneser-Ney models are counted by Spark over every document. That of character
classes has a band with two ends: far above it are symbol soup, codes and foreign text, far
below it repetition. That of neighbouring words has an upper end only, beyond which lie words
in random order. A lower end would reject texts because others copy them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.textbytes import BLANKS, chunks, member_table, prefix_hash, shingles, span_hash, spans, text_bytes
from tallyframe.llm.wordorder import word_order
from tallyframe.session import cut_lineage, table

# Symbols that mark markup, tables and code when they pile up.
SYMBOLS = b"#*$%&|<>"

# A text fails the base rules with fewer words, or a higher share of words in repeated windows.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# Characters per n-gram, and bits per character class: at most 2 ** 24 n-grams per language.
ORDER = 4
CLASS_BITS = 6

# Name of the model that is counted over all languages together.
ALL = "*"

# N-grams per block; each block is coded by its language's model or by that of all languages.
BLOCK = 256

# Language models that a task holds laid out at a time (2 ** 25 bytes each).
HELD_MODELS = 6

# Half-width of a band: this many quartile ranges, and this many more bits for a text of one n-gram.
BAND_RANGES = 3.0
SHORT_TEXT_BITS = 5.0

# The same for a text of one word and its bits per word.
SHORT_TEXT_WORD_BITS = 16.0


def _character_classes() -> np.ndarray:
    """Letters regardless of case, digits as one, and groups of the other byte values."""
    classes = np.zeros(256, dtype=np.uint32)
    for letter in range(26):
        classes[[65 + letter, 97 + letter]] = 1 + letter
    classes[48:58] = 27
    for number, group in enumerate((b" \t\r\v\f", b"\n", b".", b",", b";:", b"!?", b"'\"`", b"()[]{}", b"-_/", SYMBOLS)):
        classes[list(group)] = 28 + number
    classes[128:] = 48 + (np.arange(128, 256) & 15)
    return classes


_CLASS = _character_classes()
_VISIBLE = ~member_table(BLANKS)


@dataclass(frozen=True)
class LanguageModel:
    """One language's n-grams: sorted keys with the bits of their last class, and the shorter orders.

    ``shorter`` holds the bits of every (``ORDER`` - 1)-gram, ``leave`` the bits that backing
    off from a context costs.
    """

    keys: np.ndarray
    bits: np.ndarray
    shorter: np.ndarray
    leave: np.ndarray

    def direct(self) -> np.ndarray:
        """Bits of every possible n-gram, laid out for quick reading."""
        width = 1 << CLASS_BITS
        full = (self.leave[:, None] + np.tile(self.shorter.reshape(-1, width), (width, 1))).astype(np.float16).ravel()
        full[self.keys] = self.bits
        return full


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Interpolated modified Kneser-Ney model from counted ``ORDER``-grams."""
    width = 1 << CLASS_BITS
    tallies = [np.zeros(width**ORDER, dtype=np.float32)]
    tallies[0][keys] = counts
    for _ in range(ORDER - 1):
        tallies.append((tallies[-1].reshape(width, -1) > 0).sum(axis=0).astype(np.float32))
    below = np.full(width, 1.0 / width)
    for tally in reversed(tallies):
        kinds = [float((tally == k).sum()) or 1.0 for k in (1, 2, 3, 4)]
        y = kinds[0] / (kinds[0] + 2 * kinds[1])
        cuts = np.array([0.0, *[min(k, max(0.1, k - (k + 1) * y * kinds[k] / kinds[k - 1])) for k in (1, 2, 3)]], dtype=np.float32)
        by_context = tally.reshape(-1, width)
        total = by_context.sum(axis=1)
        removed = cuts[np.minimum(by_context, 3).astype(np.int8)]
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(total > 0, removed.sum(axis=1) / total, 1.0)
            own = np.where(total[:, None] > 0, (by_context - removed) / total[:, None], 0.0)
        lower, below = below, None
        own += leave[:, None] * np.tile(lower.reshape(-1, width), (max(1, len(leave) * width // len(lower)), 1))[: len(leave)]
        below = own.ravel()
    keys = np.sort(keys)
    return LanguageModel(
        keys.astype(np.uint32), -np.log2(below[keys]).astype(np.float32), -np.log2(lower).astype(np.float32), -np.log2(leave).astype(np.float32)
    )


def _keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, and whether it lies within one text."""
    classes = _CLASS[data]
    keys = classes.copy()
    for k in range(1, ORDER):
        keys[k:] |= classes[:-k] << np.uint32(CLASS_BITS * k)
    whole = np.ones(len(data), dtype=bool)
    first = bounds[:-1][np.diff(bounds) > 0]
    for k in range(ORDER - 1):
        at = first + k
        whole[at[at < len(data)]] = False
    return keys, whole


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        for name in rows["language"].unique().to_pylist():
            data, bounds = text_bytes(rows.filter(pa.compute.equal(rows["language"], name))["text"])
            tally = np.zeros(0, np.int64)
            found = [np.zeros(0, np.uint32)]
            for _, _, part, edges in chunks(data, bounds):
                keys, whole = _keys(part, edges)
                found.append(keys[whole])
            ordered = np.sort(np.concatenate(found))
            at = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] ^ np.uint32(1)))
            tally = np.diff(np.append(at, len(ordered)))
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(ordered[at].astype(np.int32)), pa.array(tally)], names=["language", "gram", "n"])


def _fit_language(rows: pd.DataFrame) -> pd.DataFrame:
    order = np.argsort(rows["gram"].to_numpy())
    model = kneser_ney(rows["gram"].to_numpy()[order], rows["n"].to_numpy()[order])
    packed = [a.tobytes() for a in (model.keys, model.bits, model.shorter, model.leave)]
    return pd.DataFrame([[rows["language"].iloc[0], *packed]], columns=["language", "keys", "bits", "shorter", "leave"])


def fit_language_models(docs: DataFrame) -> dict[str, LanguageModel]:
    """A model per value of ``language``, and one of all together, from the n-grams of all texts.

    Tasks send counts, not texts. A language has at most ``2 ** (CLASS_BITS * ORDER)``
    different n-grams whatever the size of the corpus, which bounds the work of the task that
    turns its counts into a model as well as what is shipped back to the tasks.
    """
    counts = docs.select("language", "text").mapInArrow(_count_grams, "language string, gram int, n long")
    counts = cut_lineage(counts.groupBy("language", "gram").agg(F.sum("n").alias("n")))
    counts = counts.unionByName(counts.groupBy("gram").agg(F.sum("n").alias("n")).withColumn("language", F.lit(ALL)))
    models = counts.groupBy("language").applyInPandas(_fit_language, "language string, keys binary, bits binary, shorter binary, leave binary")
    kinds = {"keys": np.uint32, "bits": np.float32, "shorter": np.float32, "leave": np.float32}
    return {r["language"]: LanguageModel(**{k: np.frombuffer(r[k], dtype=t) for k, t in kinds.items()}) for r in models.toLocalIterator()}


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of words, characters in words, symbols, repeated lines and repeated words per text."""
    rows = len(bounds) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    visible = _VISIBLE[data]
    starts, ends = spans(visible, bounds)
    running = prefix_hash(data)
    first = np.searchsorted(starts, bounds)
    words = np.diff(first)

    # Lines that hold a word, against the lines of the same text.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(bounds[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)])
    shown = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[shown], line_ends[shown]
    owner = np.searchsorted(bounds, line_starts, side="right") - 1
    lines = np.zeros(len(owner), dtype=[("text", np.int64), ("hash", np.uint64)])
    lines["text"], lines["hash"] = owner, span_hash(running, line_starts, line_ends)
    distinct = np.bincount(np.unique(lines)["text"], minlength=rows)

    # Words that lie in a window that the same text holds more than once.
    window, offsets = shingles(span_hash(running, starts, ends), first, WINDOW_WORDS)
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    full = words[owner] >= WINDOW_WORDS
    begin = (first[:-1][owner] + np.arange(len(window)) - offsets[:-1][owner])[full]
    window = window[full] ^ (owner[full].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    again = np.zeros(len(window), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    cover[begin[again]] += 1
    np.subtract.at(cover, begin[again] + WINDOW_WORDS, 1)
    repeated = np.diff(np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])[first])
    return {
        "n_words": words,
        "word_chars": per_text(visible & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(member_table(SYMBOLS)[data]),
        "n_dup_lines": np.bincount(owner_of(line_starts, bounds), minlength=rows) - distinct,
        "n_repeat_words": repeated,
    }


def owner_of(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The text that each byte position lies in."""
    return np.searchsorted(bounds, positions, side="right") - 1


def code_lengths(data: np.ndarray, bounds: np.ndarray, own: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits and n-grams of each text; every block counts under the model that codes it shorter.

    Passages in another language are thus not taken for noise.
    """
    if not len(data):
        return np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1, np.int64)
    keys, whole = _keys(data, bounds)
    first = np.union1d(bounds[:-1][np.diff(bounds) > 0], np.arange(0, len(data), BLOCK))
    costs = [np.add.reduceat(np.where(whole, table[keys], np.float16(0)), first, dtype=np.float64) for table in (own, shared)]
    cost = np.minimum(*costs)
    texts = owner_of(first, bounds)
    rows = len(bounds) - 1
    return np.bincount(texts, cost, rows), np.diff(np.concatenate([[0], np.cumsum(whole)])[bounds])


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_texts(docs: DataFrame, models: dict[str, LanguageModel]) -> DataFrame:
    """Adds the text statistics, ``n_grams`` and ``bits`` (mean code length per class) to documents.

    ``docs`` has ``language`` and ``text``; the text is dropped. ``bits`` is null for a text
    shorter than one n-gram.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    names = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        laid_out = lru_cache(maxsize=HELD_MODELS)(lambda name: models[name].direct())
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            found: dict[str, list[np.ndarray]] = {k: [] for k in STATISTICS}
            for _, _, part, edges in chunks(data, bounds, 1 << 20):
                for name, values in text_statistics(part, edges).items():
                    found[name].append(values)
            cost, grams = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            languages = batch.column("language").dictionary_encode()
            for code, name in enumerate(languages.dictionary.to_pylist()):
                rows = np.flatnonzero(languages.indices.to_numpy() == code)
                own, edges = text_bytes(batch.column("text").take(pa.array(rows)))
                for first, end, part, inner in chunks(own, edges, 1 << 20):
                    cost[rows[first:end]], grams[rows[first:end]] = code_lengths(part, inner, laid_out(name), laid_out(ALL))
            columns = {k: np.concatenate(v) if v else np.zeros(0) for k, v in found.items()} | {"n_grams": grams}
            bits = pa.array(cost / np.maximum(grams, 1), mask=grams == 0)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], *[pa.array(columns[k].astype(np.int64)) for k in (*STATISTICS, "n_grams")], bits],
                names=[*names, *STATISTICS, "n_grams", "bits"],
            )

    schema = docs.select(*names).schema
    for name in (*STATISTICS, "n_grams"):
        schema = schema.add(name, "long")
    return docs.select(*names, "text").mapInArrow(measure, schema.add("bits", "double"))


def base_failed() -> Column:
    """True for texts with too few words or too many words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Text statistics, perplexities, base rules and verdict per document.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Rows without a language form a group of
    their own. A language's bands are centred on the median code length of its different texts
    that pass the base rules, so that copies don't narrow them; they are wider for short texts,
    whose mean code length varies more. A null text counts as empty, and a text too short to
    have a perplexity is judged by the base rules alone. Repeated rows are judged alike; other
    columns are left out.
    """
    named = docs.select("doc_id", F.coalesce(F.col("lang"), F.lit("")).alias("language"), "text")
    named = named.withColumn("digest", F.xxhash64("language", "text"))
    measured = measure_texts(named, fit_language_models(named)).withColumn("base_failed", base_failed())
    measured = measured.join(word_order(named), "digest", "left").withColumn("word_bits", F.col("word_bits") / F.col("n_words"))
    measured = cut_lineage(measured)
    different = measured.where(~F.col("base_failed")).groupBy("language", "digest").agg(F.min("bits").alias("bits"), F.min("word_bits").alias("word_bits"))
    quartiles = different.groupBy("language").agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(f"{c}_q") for c in ("bits", "word_bits")])
    judged = measured.join(F.broadcast(quartiles), "language", "left")

    def placed(bits: str, short: float, size: str) -> tuple[Column, Column]:
        """Distance from the middle of the band, and the band's half-width."""
        q = F.col(f"{bits}_q")
        return F.col(bits) - q[1], BAND_RANGES * (q[2] - q[0]) + short / F.sqrt(size)

    distance, width = placed("bits", SHORT_TEXT_BITS, "n_grams")
    word_distance, word_width = placed("word_bits", SHORT_TEXT_WORD_BITS, "n_words")
    inside = F.coalesce(F.abs(distance) <= width, F.lit(True)) & F.coalesce(word_distance <= word_width, F.lit(True))
    perplexities = [F.pow(F.lit(2.0), F.col(bits)).alias(name) for bits, name in (("bits", "perplexity"), ("word_bits", "word_perplexity"))]
    return judged.select("doc_id", *STATISTICS, "base_failed", (~F.col("base_failed") & inside).alias("kept"), *perplexities)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge_quality(table(spark, tables_dir, "documents"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "perplexity", "word_perplexity")
