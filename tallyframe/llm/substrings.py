"""Removal of long byte strings that already occur earlier in the corpus.

Windows of ``WINDOW`` bytes are compared by their hashes. Each has an anchor, the position with
the smallest hash of ``GRAM`` bytes. Neighbouring windows with one anchor form a run, and a run
travels as a small tuple that Spark sorts on disk by the hashes of its anchor and its bytes.
Equal neighbours in that order settle whole runs. What this leaves open, runs that share an
anchor but differ around it, is settled window by window from their bytes in a second sort;
runs of a frequent anchor are split into windows there, so that many tasks share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyframe.llm.textbytes import chunks, lean, mix, prefix_hash, span_hash, spans, text_bytes
from tallyframe.operators.joins import sized_broadcast
from tallyframe.session import cut_lineage, table

# Length of the strings that are looked for, and of the part that anchors them.
WINDOW = 100
GRAM = 32

# Open runs of one anchor that a task compares by their bytes; those of more frequent anchors
# are dealt out window by window.
HELD_RUNS = 10_000
# Bytes of open runs, or of texts whose repeats are removed, that a task handles at once.
_SENT_BYTES = 1 << 21

# A place packs a window's start, 16 bits of its text's checksum, and the number of windows.
_CHECK, _COUNT = 8, 0xFF
_START = 24
_NO_ID = -(1 << 63)

_SPANS = ArrayType(StructType().add("start", "long").add("length", "long"))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: anchor key, content hash, text, start, windows."""
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none.astype(np.int32), none, none, none, none
    running = prefix_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    bits = np.uint64(max(22, int(len(data)).bit_length()))
    grams = span_hash(running, at, at + GRAM)
    # The leftmost of equal hashes is the anchor, so that a window's bytes alone decide it.
    anchor = sliding_minimum((grams >> bits << bits) | at.astype(np.uint64), WINDOW - GRAM + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    windows = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
    begin = np.repeat(bounds[:-1], windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    anchor = anchor[begin]
    new = np.ones(len(begin), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (begin[1:] != begin[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(begin)))
    start = begin[first]
    text = np.searchsorted(bounds, start, side="right") - 1
    content = span_hash(running, start, start + count + WINDOW - 1)
    key = (grams[anchor[first].astype(np.int64)] >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return key, content.view(np.int64), text, start - bounds[text], count


def _earliest(content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of equal contents, in the given order, and a mark on those that come later.

    Rows that repeat a document bring its contents again; those do not come later.
    """
    order = np.lexsort((place, doc, content))
    new = np.ones(len(order), dtype=bool)
    new[1:] = content[order][1:] != content[order][:-1]
    first = order[new][np.cumsum(new) - 1]
    later = np.zeros(len(order), dtype=bool)
    later[order] = (doc[order] != doc[first]) | (place[order] != place[first])
    return np.sort(order[new]), later


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One tuple per run; of equal runs in a batch only the earliest can be the first of all."""
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        ids, checks = batch.column("doc").to_numpy(), batch.column("check").to_numpy()
        found = [[], [], [], []]
        for first, _, part, edges in chunks(data, bounds):
            key, content, text, start, count = anchored_runs(part, edges)
            text = text + first
            for column, values in zip(found, (key, content, ids[text], (start << _START) | (checks[text] << _CHECK) | count)):
                column.append(values)
        if not found[0]:
            continue
        key, content, doc, place = map(np.concatenate, found)
        _, later = _earliest(content, doc, place)
        # Settled runs only pass through; any partition will do for them.
        key = np.where(later, mix(place.astype(np.uint64) ^ doc.astype(np.uint64)).astype(np.uint32).view(np.int32), key)
        content = np.where(later, 0, np.where(content == 0, 1, content))
        yield pa.record_batch([pa.array(key), pa.array(content), pa.array(doc), pa.array(place)], names=["key", "content", "doc", "place"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads tuples in the order key, content, doc, place and keeps what matters for removal.

    Out come the runs with an equal one before them (``open`` false) and the first ones of their
    content whose anchor has other contents too (``open`` true).
    """
    last_key = last_content = last_doc = last_place = waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, content, doc, place = (batch.column(c).to_numpy() for c in ("key", "content", "doc", "place"))
        settled = content == 0
        before = [np.concatenate([[0 if v is None else v], c[:-1]]) for v, c in ((last_key, key), (last_content, content), (last_doc, doc), (last_place, place))]
        same_key = key == before[0]
        if last_key is None:
            same_key[0] = False
        # Settled tuples sort among others of their key without belonging to them.
        new_content = ~settled & ~(same_key & (content == before[1]))
        itself = same_key & (content == before[1]) & (doc == before[2]) & (place == before[3])
        repeat = settled | (~new_content & ~itself)
        firsts = np.flatnonzero(new_content)
        opened = np.zeros(len(key), dtype=bool)
        if len(firsts):
            near = key[firsts][1:] == key[firsts][:-1]
            opened[firsts[1:][near]] = True
            opened[firsts[:-1][near]] = True
            if waiting is not None and waiting[0] == key[firsts[0]]:
                opened[firsts[0]] = True
                if not waiting[3]:
                    yield pa.record_batch([pa.array([v], t) for v, t in zip((*waiting[:3], True), (pa.int32(), pa.int64(), pa.int64(), pa.bool_()))], names=["key", "doc", "place", "open"])
            end = firsts[-1]
            waiting = (key[end], doc[end], place[end], bool(opened[end]))
        kept = repeat | opened
        yield pa.record_batch([pa.array(c[kept]) for c in (key, doc, place, opened)], names=["key", "doc", "place", "open"])
        last_key, last_content, last_doc, last_place = key[-1], content[-1], doc[-1], place[-1]


def _window_hashes(data: np.ndarray, edges: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Hashes of the ``count`` windows of every run, whose bytes lie between its ``edges``."""
    hashes = [np.zeros(0, np.uint64)]
    for first, end, part, inner in chunks(data, edges):
        counts = count[first:end]
        begin = np.repeat(inner[:-1], counts) + _offsets(counts)
        hashes.append(span_hash(prefix_hash(part), begin, begin + WINDOW))
    return np.concatenate(hashes)


def _offsets(count: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on for the windows of every run."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def _flagged(seen: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring windows of a run that are ``seen``, as the run's number and their place."""
    count = place & _COUNT
    run, offset = np.repeat(np.arange(len(place)), count), _offsets(count)
    edge = np.diff(np.concatenate([[False], seen, [False]]).astype(np.int8))
    cut = np.zeros(len(seen) + 1, dtype=bool)
    cut[np.cumsum(count)[:-1]] = True
    begin = np.flatnonzero((edge == 1)[:-1] | (cut[:-1] & seen))
    end = np.flatnonzero((edge == -1)[1:] | (cut[1:] & seen)) + 1
    run = run[begin]
    return run, (((place[run] >> _START) + offset[begin]) << _START) | (place[run] & (0xFFFF << _CHECK)) | (end - begin)


def _in_parts(rows: np.ndarray, place: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` in parts whose runs have about ``_SENT_BYTES`` bytes together."""
    size = np.cumsum((place[rows] & _COUNT) + WINDOW - 1)
    cuts = np.searchsorted(size, np.arange(_SENT_BYTES, size[-1] if len(size) else 0, _SENT_BYTES))
    return (part for part in np.split(rows, cuts) if len(part))


def _open_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every open run, or its single windows if its anchor is frequent.

    A window's key is its hash, and its bytes are empty. Of equal windows only the earliest can
    be the first of all; the others are settled here and pass through with null bytes.
    """
    names = ["key", "doc", "place", "bytes"]
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        lists = batch.column("runs")
        owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        runs = lists.flatten()
        key, place, frequent = (runs.field(c).to_numpy(zero_copy_only=False) for c in ("key", "place", "frequent"))
        fits = batch.column("__check").to_numpy()[owner] == (place >> _CHECK) & 0xFFFF
        doc = batch.column("__doc").to_numpy()[owner]

        def packed(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            start = bounds[owner[rows]] + (place[rows] >> _START)
            size = (place[rows] & _COUNT) + WINDOW - 1
            edges = np.concatenate([[0], np.cumsum(size)])
            return data[np.repeat(start - edges[:-1], size) + np.arange(edges[-1])], edges

        for rows in _in_parts(np.flatnonzero(fits & ~frequent), place):
            own, edges = packed(rows)
            blob = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(own)])
            yield pa.record_batch([pa.array(key[rows].astype(np.int64)), pa.array(doc[rows]), pa.array(place[rows]), blob], names=names)

        for rows in _in_parts(np.flatnonzero(fits & frequent), place):
            count = place[rows] & _COUNT
            window = _window_hashes(*packed(rows), count).view(np.int64)
            docs = np.repeat(doc[rows], count)
            places = np.repeat(place[rows] & ~np.int64(_COUNT), count) + (_offsets(count) << _START) + 1
            sent, later = _earliest(window, docs, places)
            yield pa.record_batch([pa.array(window[sent]), pa.array(docs[sent]), pa.array(places[sent]), pa.array([b""] * len(sent), pa.binary())], names=names)
            run, found = _flagged(later, place[rows])
            spread = mix(found.astype(np.uint64) ^ doc[rows][run].astype(np.uint64)).view(np.int64)
            yield pa.record_batch([pa.array(spread), pa.array(doc[rows][run]), pa.array(found), pa.nulls(len(run), pa.binary())], names=names)


def _induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads open runs in the order key, doc, place and finds the windows that came before."""
    held_key, held, last_run = None, np.zeros(0, np.uint64), None
    for batch in batches:
        settled = batch.column("bytes").is_null()
        yield batch.filter(settled).select(["doc", "place"])
        batch = batch.filter(pc.invert(settled))
        if not batch.num_rows:
            continue
        key, doc, place = (batch.column(c).to_numpy() for c in ("key", "doc", "place"))
        # Rows that repeat a document bring its runs again; those did not come before.
        other = np.ones(len(key), dtype=bool)
        other[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (place[1:] != place[:-1])
        other[0] = (key[0], doc[0], place[0]) != last_run
        last_run = (key[-1], doc[-1], place[-1])
        if not other.any():
            continue
        batch = batch.filter(pa.array(other))
        key, doc, place = key[other], doc[other], place[other]
        blob = batch.column("bytes")
        edges = np.frombuffer(blob.buffers()[1], dtype=np.int32)[blob.offset : blob.offset + len(blob) + 1].astype(np.int64)
        data = np.frombuffer(blob.buffers()[2], dtype=np.uint8)[edges[0] : edges[-1]] if edges[-1] else np.zeros(0, np.uint8)
        edges = edges - edges[0]
        count = place & _COUNT
        run = np.repeat(np.arange(len(key)), count)
        single = np.diff(edges) == 0
        window = key[run].astype(np.uint64)
        window[~single[run]] = _window_hashes(data, edges, np.where(single, 0, count))
        mixed = window ^ mix(key[run].astype(np.uint64))
        order = np.argsort(mixed, kind="stable")
        seen = np.zeros(len(window), dtype=bool)
        seen[order[1:]] = mixed[order][1:] == mixed[order][:-1]
        if held_key is not None and key[0] == held_key:
            own = np.flatnonzero(key[run] == held_key)
            seen[own] |= np.isin(window[own], held)
        else:
            held = np.zeros(0, np.uint64)
        last = key[run] == key[-1]
        held = np.unique(np.concatenate([held if held_key == key[-1] else held[:0], window[last]]))
        held_key = key[-1]
        run, found = _flagged(seen, place)
        yield pa.record_batch([pa.array(doc[run]), pa.array(found)], names=["doc", "place"])


def _covered(data: np.ndarray, begin: np.ndarray, end: np.ndarray, whole_characters: bool) -> np.ndarray:
    """Marks the bytes between any ``begin`` and ``end``, of ``whole_characters`` all or none."""
    edges = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
    gone = np.cumsum(edges[:-1]) > 0
    if whole_characters and gone.any():
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        gone = np.repeat(np.minimum.reduceat(gone, heads), np.diff(np.append(heads, len(data))))
    return gone


def remove_repeats(docs: DataFrame, whole_characters: bool = True) -> DataFrame:
    """Documents without the bytes of any ``WINDOW``-byte string that starts earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``. Earlier means in a document of smaller id, or further
    ahead in the same one; strings are judged on the input and never cross documents. Returns
    the columns other than ``text`` with ``n_bytes``, ``spans`` (start and length of the removed
    runs) and ``kept``, the other bytes joined, in place of any columns of those names.
    ``whole_characters`` keeps characters that are only partly covered, so that ``kept`` is valid UTF-8. A null text is empty; a null id comes before all others; rows that
    repeat an id and a text count as one document and are treated alike.
    """
    others = [c for c in docs.columns if c not in ("text", "n_bytes", "spans", "kept")]
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("__doc")
    check = F.pmod(F.xxhash64("text"), F.lit(1 << 16))
    # Both joins below take the texts with the same columns, so that Spark shuffles them only once.
    whole = docs.select(*[F.col(c).alias(f"__{k}") for k, c in enumerate(others)], "text", doc, check.alias("__check"))
    tuples = docs.select(doc.alias("doc"), check.alias("check"), "text").mapInArrow(lean(_tuples), "key int, content long, doc long, place long")
    ordered = tuples.repartition("key").sortWithinPartitions("key", "content", "doc", "place")
    settled = cut_lineage(ordered.mapInArrow(lean(_settle), "key int, doc long, place long, open boolean"))

    runs = settled.where("open")
    frequent = cut_lineage(runs.groupBy("key").count().where(F.col("count") > HELD_RUNS).select("key", F.lit(True).alias("frequent")))
    runs = runs.join(sized_broadcast(frequent), "key", "left").withColumn("frequent", F.col("frequent").isNotNull())
    runs = runs.groupBy("doc").agg(F.collect_list(F.struct("key", "place", "frequent")).alias("runs"))
    opened = whole.join(runs, F.col("__doc") == F.col("doc")).mapInArrow(lean(_open_bytes), "key long, doc long, place long, bytes binary")
    induced = opened.repartition("key").sortWithinPartitions("key", "doc", "place").mapInArrow(lean(_induce), "doc long, place long")

    ranges = settled.where("not open").select("doc", "place").unionByName(induced).groupBy("doc").agg(F.collect_list("place").alias("places"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            lists = batch.column("__places")
            at = lists.offsets.to_numpy()
            held = lists.values.to_numpy(zero_copy_only=False).astype(np.int64)
            checks = batch.column("__check").to_numpy()
            for first, end, part, edges in chunks(data, bounds, _SENT_BYTES):
                places = held[at[first] : at[end]]
                owner = np.repeat(np.arange(end - first), np.diff(at[first : end + 1]))
                fits = checks[first:end][owner] == (places >> _CHECK) & 0xFFFF
                begin = edges[owner[fits]] + (places[fits] >> _START)
                gone = _covered(part, begin, begin + (places[fits] & _COUNT) + WINDOW - 1, whole_characters)
                begin, stop = spans(gone, edges)
                text = np.searchsorted(edges, begin, side="right") - 1
                removed = pa.StructArray.from_arrays([pa.array(begin - edges[text]), pa.array(stop - begin)], ["start", "length"])
                removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, edges).astype(np.int32)), removed)
                left = np.concatenate([[0], np.cumsum(~gone)])[edges].astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer(left), pa.py_buffer(part[~gone])])
                rest = [batch.column(k).slice(first, end - first) for k in range(len(others))]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(np.diff(edges)), removed, kept], names=[*others, "n_bytes", "spans", "kept"])

    ranges = ranges.select(F.col("doc").alias("__ranged"), F.col("places").alias("__found"))
    found = whole.join(ranges, F.col("__doc") == F.col("__ranged"), "left").drop("__doc", "__ranged")
    found = found.withColumn("__places", F.coalesce("__found", F.array().cast("array<long>"))).drop("__found")
    schema = docs.select(*others).schema.add("n_bytes", "long").add("spans", _SPANS).add("kept", "binary")
    return found.mapInArrow(lean(remove), schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document, and a digest of the bytes that remain."""
    cleaned = remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), whole_characters=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
