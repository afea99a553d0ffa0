"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders all shingles, and a document's sketch holds its smallest hashes.
Documents that share a run of retained values meet in an inverted list; the sketches of two
documents estimate how much of their union they share; and pairs that could be alike are
confirmed on their full shingle sets. Connected documents form a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.textbytes import BLANKS, chunks, lean, member_table, mix, prefix_hash, shingles, span_hash, spans, text_bytes
from tallyframe.operators.graph import connected_components
from tallyframe.operators.joins import sized_broadcast
from tallyframe.session import cut_lineage, table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Hashes that a sketch retains, and those whose runs are filed in inverted lists.
SKETCH = 64
LISTED = 40

# Neighbouring retained values that make a list's key. Two sets that share four fifths of more
# than five elements share such a run: always if sketches hold them whole, else all but surely.
# Smaller sets are filed by single values too.
RUN = 3
SMALL_SET = 8

# Standard errors that an estimate may lie below the wanted similarity.
ESTIMATE_WIDTH = 4.5

# Bits of a parity sketch. Larger sets are thinned until about as many hashes are left.
PARITY_BITS = 1024

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VISIBLE = ~member_table(BLANKS)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text in ascending order, and the ``n + 1`` offsets."""
    lowered = _LOWER[data]
    starts, ends = spans(_VISIBLE[data], bounds)
    found, offsets = shingles(span_hash(prefix_hash(lowered), starts, ends), np.searchsorted(starts, bounds), words)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(offsets))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def parity_level(sizes: np.ndarray) -> np.ndarray:
    """How often a set of each size is halved before its parity is taken."""
    return np.ceil(np.log2(np.maximum(sizes / PARITY_BITS, 1.0))).astype(np.int64)


def parity_sketches(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For every set two rows of bits, for its own level and the next one.

    A bit tells whether an odd number of the set's hashes fall on it. Elements that two sets
    share cancel out when their bits are compared, so only the difference counts.
    """
    sizes = np.diff(at)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    level = parity_level(sizes)[owner]
    rows = []
    for step in (0, 1):
        thinned = (hashes >> np.uint64(10)) & ((np.uint64(1) << (level + step).astype(np.uint64)) - np.uint64(1)) == 0
        place = owner[thinned] * PARITY_BITS + (hashes[thinned] & np.uint64(PARITY_BITS - 1)).astype(np.int64)
        odd = np.bincount(place, minlength=len(sizes) * PARITY_BITS).astype(np.uint8) & 1
        rows.append(np.packbits(odd.reshape(len(sizes), PARITY_BITS), axis=1))
    return np.concatenate(rows, axis=1)


def sketch_documents(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set, its ``sketch`` and ``parity``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for first, end, part, edges in chunks(data, bounds):
                hashes, at = shingle_sets(part, edges, words)
                sizes = np.diff(at)
                total = np.concatenate([[0], np.cumsum(hashes, dtype=np.uint64)])[at]
                other = np.concatenate([[0], np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])[at]
                prints = np.stack([np.diff(total), np.diff(other)], axis=1)
                kept = np.minimum(sizes, SKETCH)
                raw = hashes[np.repeat(at[:-1], kept) + np.arange(kept.sum()) - np.repeat(np.cumsum(kept) - kept, kept)]
                edges_ = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32) * 8
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.array(sizes),
                        pa.array([row.tobytes() for row in prints], pa.binary()),
                        pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(edges_), pa.py_buffer(raw)]),
                        pa.array([row.tobytes() for row in parity_sketches(hashes, at)], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "fingerprint", "sketch", "parity"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lean(work), "doc_id long, n_shingles long, fingerprint binary, sketch binary, parity binary")


def _list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for name, size, sketch in zip(batch.column("id").to_pylist(), batch.column("n").to_pylist(), batch.column("sketch").to_pylist()):
            values = np.frombuffer(sketch, dtype=np.uint64)[:LISTED]
            if size >= SMALL_SET - 2:
                run = values[: len(values) - RUN + 1].copy()
                for k in range(1, RUN):
                    run = mix(run * np.uint64(3) + values[k : len(values) - RUN + 1 + k])
                keys.append(run)
                ids.append(np.full(len(run), name))
            if size <= SMALL_SET:
                keys.append(values)
                ids.append(np.full(len(values), name))
        if ids:
            yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], names=["key", "id"])


def could_be_alike(left: list[bytes], right: list[bytes], n_left: np.ndarray, n_right: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sketches allow pairs to reach the wanted similarity.

    The smallest values of both sketches together are a sketch of the union; the share of them
    that both hold estimates the similarity. Sets that the sketches hold whole are exact.
    """
    width = 2 * SKETCH
    both = np.full((len(left), width), np.iinfo(np.uint64).max, dtype=np.uint64)
    for row, (a, b) in enumerate(zip(left, right)):
        both[row, : len(a) // 8] = np.frombuffer(a, dtype=np.uint64)
        both[row, SKETCH : SKETCH + len(b) // 8] = np.frombuffer(b, dtype=np.uint64)
    both.sort(axis=1)
    filled = both != np.iinfo(np.uint64).max
    shared = np.zeros_like(filled)
    shared[:, 1:] = (both[:, 1:] == both[:, :-1]) & filled[:, 1:]
    distinct = np.cumsum(filled & ~shared, axis=1)
    inside = distinct <= SKETCH
    seen = np.minimum(distinct[:, -1], SKETCH)
    estimate = (shared & inside).sum(axis=1) / np.maximum(seen, 1)
    wanted = percent / 100
    slack = ESTIMATE_WIDTH * np.sqrt(wanted * (1 - wanted) / np.maximum(seen, 1))
    sizes_fit = 100 * np.minimum(n_left, n_right) >= percent * np.maximum(n_left, n_right)
    return sizes_fit & (estimate >= wanted - slack)


def confirm_pairs(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets share at least ``percent`` % of their union.

    Sketches are compared first; only the texts of pairs that pass travel. ``sketches`` has
    ``id``, ``n`` and ``sketch``, ``texts`` has ``id`` and ``text``.
    """

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = could_be_alike(
                *[batch.column(c).to_pylist() for c in ("a_sketch", "b_sketch")], *[batch.column(c).to_numpy() for c in ("a_n", "b_n")], percent
            )
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (text_bytes(batch.column(c)) for c in ("a_text", "b_text"))
            alike = np.zeros(batch.num_rows, dtype=bool)
            for first, end, part, edges in chunks(*left):
                a, a_at = shingle_sets(part, edges, words)
                b, b_at = shingle_sets(right[0][right[1][first] : right[1][end]], right[1][first : end + 1] - right[1][first], words)
                row = np.concatenate([np.repeat(np.arange(end - first), np.diff(at)) for at in (a_at, b_at)])
                both = np.concatenate([a, b])
                order = np.lexsort((both, row))
                same = (both[order][1:] == both[order][:-1]) & (row[order][1:] == row[order][:-1])
                shared = np.bincount(row[order][1:][same], minlength=end - first)
                alike[first:end] = 100 * shared >= percent * (np.diff(a_at) + np.diff(b_at) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    side = lambda df, name: df.select(*[F.col(c).alias(f"{name}_{c}" if c != "id" else name) for c in df.columns])
    met = pairs.join(side(sketches, "a"), "a").join(side(sketches, "b"), "b").select("a", "b", "a_sketch", "b_sketch", "a_n", "b_n")
    near = cut_lineage(met.mapInArrow(lean(estimate), "a long, b long"))
    texts = texts.join(sized_broadcast(near.select(F.explode(F.array("a", "b")).alias("id")).distinct()), "id")
    read = near.join(side(texts, "b"), "b").join(side(texts, "a"), "a").select("a", "b", "a_text", "b_text")
    return read.mapInArrow(lean(compare), "a long, b long")


# Members of one inverted list that a task compares at a time.
LIST_PART = 3_000

# A pair is reported by the first list that holds both; so many of a member's lists are looked at.
FIRST_LISTS = 16

# Pairs whose lists are compared at once.
_PAIRS_HELD = 1 << 16


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of a sorted partition, each whole, whatever the batches it arrives in."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held:
            last = held[-1].slice(held[-1].num_rows - 1)
            if any(last[k][0] != rows[k][0] for k in keys):
                yield pa.concat_tables(held)
                held = []
        change = np.zeros(rows.num_rows, dtype=bool)
        for k in keys:
            column = rows[k].to_numpy()
            change[1:] |= column[1:] != column[:-1]
        edges = [0, *np.flatnonzero(change).tolist(), rows.num_rows]
        for begin, end in zip(edges[:-2], edges[1:-1]):
            held.append(rows.slice(begin, end - begin))
            yield pa.concat_tables(held)
            held = []
        held.append(rows.slice(edges[-2]))
    if held:
        yield pa.concat_tables(held)


def _open_pairs(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Members of one list that are not connected yet and differ little enough by their parity sketches."""
    ids, component, sizes, part = (rows[c].to_numpy() for c in ("id", "component", "n", "part"))
    bits = np.unpackbits(np.frombuffer(b"".join(rows["parity"].to_pylist()), dtype=np.uint8)).reshape(len(ids), 2, PARITY_BITS)
    first, second = rows["i"][0].as_py(), rows["j"][0].as_py()
    levels = parity_level(sizes)
    held = rows["lists"].combine_chunks()
    counts = np.diff(held.offsets.to_numpy())
    lists = np.tile(np.arange(len(ids))[:, None] - (1 << 62), (1, FIRST_LISTS))
    lists[np.arange(FIRST_LISTS) < counts[:, None]] = held.flatten().to_numpy()
    lists = np.where(lists < rows["key"][0].as_py(), lists, np.arange(len(ids))[:, None] - (1 << 62))
    found_a, found_b = [ids[:0]], [ids[:0]]
    for level in np.unique(levels):
        # A pair is compared on the level of its larger set.
        use = np.flatnonzero((levels == level) | (levels == level - 1))
        signs = np.where(bits[use, level - levels[use]], np.float32(-1), np.float32(1))
        n, own, at, top = sizes[use], component[use], part[use], levels[use] == level
        for low in range(0, len(use), 512):
            here = slice(low, low + 512)
            agree = signs[here] @ signs.T / PARITY_BITS
            total = (n[here, None] + n[None, :]) / 2.0**level
            allowed = total * (100 - percent) / (100 + percent)
            # Agreement falls as exp(-2 d / bits) with the difference d; the spread adds thinning.
            expected = np.exp(-2 * allowed / PARITY_BITS)
            noise = np.maximum(1 - expected**2 * (1 + 4 * allowed / PARITY_BITS), 0) / PARITY_BITS
            if level:
                noise = noise + allowed * (2 * expected / PARITY_BITS) ** 2
            near = agree >= expected - ESTIMATE_WIDTH * np.sqrt(noise) - 4.0 / PARITY_BITS
            near &= (own[here, None] != own[None, :]) & (top[here, None] | top[None, :])
            near &= 100 * np.minimum(n[here, None], n[None, :]) >= percent * np.maximum(n[here, None], n[None, :])
            near &= (at[here, None] == first) & (at[None, :] == second)
            rows, columns = np.nonzero(near)
            for begin in range(0, len(rows), _PAIRS_HELD):
                a, b = use[rows[begin : begin + _PAIRS_HELD] + low], use[columns[begin : begin + _PAIRS_HELD]]
                new = np.ones(len(a), dtype=bool)
                for shift in range(FIRST_LISTS):
                    new &= (lists[a] != np.roll(lists, shift, axis=1)[b]).all(axis=1)
                found_a.append(ids[a[new]])
                found_b.append(ids[b[new]])
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    return np.minimum(a, b), np.maximum(a, b)


def _graph(edges: DataFrame) -> DataFrame:
    """Component of every document in ``edges`` (``a``, ``b``): ``id`` and ``component``."""
    edges = cut_lineage(edges)  # read twice below
    links = edges.select(F.col("b").alias("item"), F.col("a").alias("via")).union(edges.select(F.col("a").alias("item"), F.col("a").alias("via")))
    return connected_components(links).select(F.col("item").alias("id"), "component")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for documents with ``doc_id`` and ``text``.

    Texts are lower-cased (A-Z) and cut into words at white space. Documents whose sets of
    ``words``-word shingles share at least ``percent`` % of their union are linked; the smallest
    id that links lead to names the component, and its document is the one to keep. A text with
    fewer words is one shingle; one without words, or a null text, is linked with nothing.
    Rows that repeat a ``doc_id`` share its component; a null ``doc_id`` is kept and has none.

    Equal sets are merged first. Each inverted list then links its members to its smallest one,
    which connects groups of copies without listing their pairs. Only members that are still
    apart are compared with each other, by parity sketches and in parts of bounded size.
    """
    sketched = cut_lineage(sketch_documents(docs, words))
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("n_shingles", "fingerprint").agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch"), F.first("parity").alias("parity"))
    classes = cut_lineage(classes.withColumnRenamed("n_shingles", "n"))
    sketches = classes.select("id", "n", "sketch")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    keys = sketches.mapInArrow(lean(_list_keys), "key long, id long")
    heads = keys.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last").drop("last")
    members = cut_lineage(keys.join(heads, "key"))
    spokes = members.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    joined = cut_lineage(_graph(confirm_pairs(spokes, sketches, texts, words, percent)))

    placed = members.join(joined, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    lists = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"))
    lists = lists.where("low < high").select("key", F.ceil(F.col("size") / LIST_PART).cast("int").alias("parts"))
    apart = placed.join(lists, "key").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    filed = apart.groupBy("id").agg(F.slice(F.array_sort(F.collect_set("key")), 1, FIRST_LISTS).alias("lists"))
    apart = apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    apart = apart.select("key", "id", "component", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    apart = apart.join(classes.select("id", "n", "parity").join(filed, "id"), "id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches, ["key", "i", "j"]):
            a, b = _open_pairs(group, percent)
            if len(a):
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    rest = cut_lineage(apart.mapInArrow(lean(compare), "a long, b long").distinct())
    # Those links connect components, which are far fewer than documents; most have none.
    found = confirm_pairs(rest, sketches, texts, words, percent)
    for end in ("a", "b"):
        own = joined.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component"))
        found = found.join(own, end, "left").withColumn(f"{end}_component", F.coalesce(f"{end}_component", end))
    merged = _graph(found.select(F.col("a_component").alias("a"), F.col("b_component").alias("b")))
    merged = merged.select(F.col("id").alias("component"), F.col("component").alias("merged"))

    named = classes.select(F.col("n").alias("n_shingles"), "fingerprint", "id").join(joined, "id", "left")
    named = named.withColumn("component", F.coalesce("component", "id")).join(merged, "component", "left")
    named = named.select("n_shingles", "fingerprint", F.coalesce("merged", "component").alias("component"))
    result = sketched.drop("sketch", "parity").join(named, ["n_shingles", "fingerprint"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    result = result.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document by four-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=4)
