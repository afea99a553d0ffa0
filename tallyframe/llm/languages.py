"""Language identification by prediction by partial matching (PPM).

Every language has a variable-order context tree over bytes. A text's code length under a
tree is the number of bits an ideal coder would need with that language's frozen
statistics; the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.folds import held_out
from tallyframe.llm.textbytes import chunks, text_bytes
from tallyframe.session import table

UNDETERMINED = "und"

# Bytes of context that a prediction can use.
CONTEXT_BYTES = 3

# Different labelled texts per language that the trees are fitted on, about.
FIT_TEXTS_PER_LANGUAGE = 4000


@dataclass(frozen=True)
class ContextTrees:
    """Context trees of all languages, merged into one tree with a column per language.

    Node 0 means "not in the tree" and node 1 is the empty context. ``children`` leads from a
    node and a symbol to the node of the longer byte string. ``bits`` holds, per node and
    language, the code length of the string's last byte after the bytes before it, escapes
    included; ``escape`` holds what leaving the string as a context costs.
    """

    languages: tuple[str, ...]
    symbols: np.ndarray
    children: np.ndarray
    bits: np.ndarray
    escape: np.ndarray

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits for every text (rows) under every language (columns)."""
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        if not len(data):
            return out
        symbols = self.symbols[data]
        width = self.children.shape[1]
        flat = self.children.ravel()
        first = bounds[:-1][np.diff(bounds) > 0]
        levels = [np.ones(len(data), dtype=np.int32)]
        levels.append(flat[width + symbols])
        for _ in range(CONTEXT_BYTES):
            longer = np.zeros(len(data), dtype=np.int32)
            longer[1:] = flat[levels[-1][:-1].astype(np.int64) * width + symbols[1:]]
            longer[first] = 0
            levels.append(longer)
        cost = self.bits[levels[-1]]
        # Where the longest string is not in the tree, leave contexts until one predicts the byte.
        open_at = np.flatnonzero(levels[-1] == 0)
        paid = np.zeros((len(open_at), len(self.languages)), dtype=np.float32)
        for level in range(len(levels) - 2, -1, -1):
            before = np.where(np.isin(open_at, first, assume_unique=True), 0, levels[level][open_at - 1]) if level else np.ones(len(open_at), np.int32)
            paid += self.escape[before]
            found = levels[level][open_at] > 0 if level else np.ones(len(open_at), bool)
            done = open_at[found]
            cost[done] = paid[found] + (self.bits[levels[level][done]] if level else np.float32(8.0))
            open_at, paid = open_at[~found], paid[~found]
        filled = np.diff(bounds) > 0
        out[filled] = np.add.reduceat(cost, first, axis=0, dtype=np.float64)
        return out


def build_trees(grams: np.ndarray, language: np.ndarray, counts: np.ndarray, languages: tuple[str, ...]) -> ContextTrees:
    """Trees from counted byte strings of ``CONTEXT_BYTES + 1`` bytes (packed big-endian)."""
    order, width = CONTEXT_BYTES + 1, len(languages)
    seen = np.unique(np.concatenate([(grams >> (8 * k)) & 0xFF for k in range(order)])) if len(grams) else np.zeros(0, np.int64)
    symbols = np.zeros(256, dtype=np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    strings, tallies, starts = [np.zeros(1, np.int64)], [np.zeros((1, width))], [1]
    for length in range(1, order + 1):
        suffix = grams & ((1 << (8 * length)) - 1)
        prefix = grams >> (8 * (order - length))
        names = np.unique(np.concatenate([suffix, prefix]))
        tally = np.zeros((len(names), width))
        np.add.at(tally, (np.searchsorted(names, suffix), language), counts)
        starts.append(starts[-1] + len(strings[-1]))
        strings.append(names)
        tallies.append(tally)
    total = starts[-1] + len(strings[-1])
    bits, escape = np.zeros((total, width), np.float32), np.zeros((total, width), np.float32)
    inner = starts[order]
    children = np.zeros((inner, len(seen) + 1), dtype=np.int32)
    for length in range(1, order + 1):
        names, tally = strings[length], tallies[length]
        parent = np.searchsorted(strings[length - 1], names >> 8)
        mass, kinds = np.zeros((len(strings[length - 1]), width)), np.zeros((len(strings[length - 1]), width))
        np.add.at(mass, parent, tally)
        np.add.at(kinds, parent, tally > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(mass > 0, -np.log2(kinds / (mass + kinds)), 0.0)
            hit = -np.log2(tally / (mass + kinds)[parent])
        escape[starts[length - 1] : starts[length - 1] + len(leave)] = leave
        if length == 1:
            shorter = np.full((len(names), width), 8.0)
        else:
            shorter = bits[starts[length - 1] + np.searchsorted(strings[length - 1], names & ((1 << (8 * (length - 1))) - 1))]
        here = starts[length] + np.arange(len(names))
        bits[here] = np.where(tally > 0, hit, leave[parent] + shorter)
        children[starts[length - 1] + parent, symbols[names & 0xFF]] = here
    return ContextTrees(languages, symbols, children, bits, escape)


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = CONTEXT_BYTES + 1
    for batch in batches:
        table_ = pa.Table.from_batches([batch])
        for name in table_["lang"].unique().to_pylist():
            data, bounds = text_bytes(table_.filter(pa.compute.equal(table_["lang"], name))["text"])
            for _, _, part, edges in chunks(data, bounds):
                if len(part) < order:
                    continue
                packed = np.zeros(len(part) - order + 1, dtype=np.int64)
                for k in range(order):
                    packed = (packed << 8) | part[k : k + len(packed)]
                whole = np.ones(len(packed), dtype=bool)
                for k in range(1, order):
                    cut = edges[1:-1] - k
                    whole[cut[(cut >= 0) & (cut < len(packed))]] = False
                grams, counts = np.unique(packed[whole], return_counts=True)
                yield pa.record_batch([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])


def fit_language_trees(labelled: DataFrame, texts_per_language: int = FIT_TEXTS_PER_LANGUAGE) -> ContextTrees:
    """Context trees from the ``text`` and ``lang`` columns of labelled documents.

    About ``texts_per_language`` different texts of every language are used, chosen by a hash
    of the text, so that the trees stay small whatever the size of the corpus. Rows without a
    text or a language are left out. The byte strings are counted by Spark; only their counts,
    bounded by the chosen texts, reach the driver.
    """
    known = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return build_trees(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), ())
    spread = 1 << 30
    shares = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, int(spread * min(1.0, texts_per_language / n)))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(spread)) < shares[F.col("lang")]).dropDuplicates(["lang", "text"])
    counted = chosen.mapInArrow(_count_strings, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    languages = tuple(sorted(sizes))
    place = {name: k for k, name in enumerate(languages)}
    codes = rows["lang"].combine_chunks().dictionary_encode() if rows.num_rows else None
    if codes is None:
        return build_trees(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), languages)
    codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    language = np.array([place[name] for name in codes.dictionary.to_pylist()])[codes.indices.to_numpy()]
    return build_trees(rows["gram"].to_numpy(), language, rows["n"].to_numpy().astype(float), languages)


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to documents with a ``text`` column.

    Whole texts are coded. ``score`` is the share of the winning language when code lengths
    are read as probabilities. A null text, one without any letter, and every text when no
    language was learned get ``und`` and score 0. Existing columns of those names are replaced,
    and ``text`` itself is left out; all other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score", "text", "__letters")]
    names = [f.name for f in kept]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            if model.languages:
                costs = np.concatenate([model.code_lengths(part, edges) for _, _, part, edges in chunks(data, bounds, 1 << 20)] or [np.zeros((0, len(model.languages)))])
                best = costs.argmin(axis=1)
                score = 1.0 / np.exp2(np.maximum(costs.min(axis=1, keepdims=True) - costs, -1000.0)).sum(axis=1)
            else:
                best, score = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
            letters = batch.column("__letters").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            labels = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(labels, pa.string()), pa.array(np.where(letters, score, 0.0))],
                names=[*names, "lang_pred", "score"],
            )

    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("__letters")
    return docs.select(*names, "text", letters).mapInArrow(judge, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; trees are learned outside the held-out third."""
    docs = table(spark, tables_dir, "documents")
    trees = fit_language_trees(docs.where(~held_out("doc_id")))
    judged = identify_languages(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), trees)
    return judged.select("doc_id", "held_out", "lang_pred", "score")
