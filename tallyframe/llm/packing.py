"""Packing tokenized documents into training sequences by power-of-two pieces.

Every document is cut into pieces whose lengths are the powers of two that add up to its
length. A piece is a training sequence of its own: no sequence crosses documents, none needs
padding, and sequences of equal length form the buckets that batches are drawn from.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm.textbytes import BLANKS, chunks, lean, member_table, mix, prefix_hash, span_hash, spans, text_bytes
from tallyframe.session import table

# Id that closes every document.
END_ID = 1

MAX_LENGTH = 2048


# Different words whose ids a process keeps.
KEPT_WORDS = 400_000

_BLANK = member_table(BLANKS)
_LETTER = member_table(bytes(range(65, 91)) + bytes(range(97, 123)))
_DIGIT = member_table(bytes(range(48, 58)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def token_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the parts that are encoded on their own, and which are ordinary.

    An ordinary part is a run of letters, a digit or a run of other characters, as the tokenizer
    splits them itself. Words with an apostrophe, a vertical bar or characters beyond Latin-1
    letters stay whole, as do those that could hold a special token.
    """
    blank = _BLANK[data]
    accented = np.zeros(len(data), dtype=bool)
    pair = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    accented[:-1] |= pair
    accented[1:] |= pair
    letter = _LETTER[data] | accented
    digit = _DIGIT[data]
    starts, ends = spans(~blank, bounds)
    odd = ((data >= 0x80) & ~accented) | (data == 39) | (data == 124)
    odd_count = np.concatenate([[0], np.cumsum(odd)])
    whole = odd_count[ends] > odd_count[starts]
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts[whole]] = 1
    inside[ends[whole]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    split = np.zeros(len(data), dtype=bool)
    split[1:] = ((letter[1:] != letter[:-1]) | digit[1:] | digit[:-1]) & ~inside[1:] & ~blank[1:] & ~blank[:-1]
    split[starts] = True
    begin = np.flatnonzero(split)
    last = np.searchsorted(starts, begin, side="right") - 1
    end = np.minimum(np.append(begin[1:], len(data)), ends[last])
    return begin, end, ~whole[last]


class WordTokenizer:
    """Token ids of many texts at once, for a tokenizer that lower-cases and never joins words.

    Each different word is encoded once and its ids are copied to every place where it stands.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.closes_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.closes_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids: list[np.ndarray] = [np.zeros(0, np.uint32)]
        self.sizes: list[np.ndarray] = [np.zeros(0, np.int64)]

    def encode_words(self, words: list[str], ordinary: bool) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids, and how many each has.

        Ordinary words are encoded many at a time; the last id of each is marked as such.
        """
        texts = [" ".join(words[k : k + 500]) for k in range(0, len(words), 500)] if ordinary else words
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), dtype=np.uint32)
        if not ordinary:
            return ids, np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        sizes = np.diff(np.flatnonzero(self.closes_word[ids]), prepend=-1)
        return (ids, sizes) if len(sizes) == len(words) else self.encode_words(words, False)

    def encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text closed by ``end_id``, and the ``n + 1`` offsets of the texts in them."""
        if len(self.places) > KEPT_WORDS:
            self.forget()
        begin, end, ordinary = token_words(data, bounds)
        lowered = _LOWER[data]
        hashes = span_hash(prefix_hash(lowered), begin, end)
        if not ordinary.all():
            odd = np.flatnonzero(~ordinary)
            hashes[odd] = mix(span_hash(prefix_hash(data), begin[odd], end[odd]))
        coded = pa.array(hashes).dictionary_encode()
        place = coded.indices.to_numpy()
        different = coded.dictionary.to_numpy().tolist()
        known = self.places
        new = [k for k, value in enumerate(different) if value not in known]
        if new:
            sample = np.zeros(len(different), dtype=np.int64)
            sample[place[::-1]] = np.arange(len(place) - 1, -1, -1)
            at = sample[new]
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(begin[at].tolist(), end[at].tolist())]
            for kind in (True, False):
                chosen = ordinary[at] == kind
                ids, sizes = self.encode_words([word for word, own in zip(words, chosen.tolist()) if own], kind)
                self.ids.append(ids)
                self.sizes.append(sizes)
            new = [new[k] for k in np.argsort(~ordinary[at], kind="stable")]
            known.update(zip([different[k] for k in new], range(len(known), len(known) + len(new))))
        self.sizes, self.ids = [np.concatenate(self.sizes)], [np.concatenate(self.ids)]
        flat, sizes = np.append(self.ids[0], np.uint32(end_id)), np.append(self.sizes[0], 1)
        first = np.cumsum(sizes) - sizes
        word = np.fromiter((known[value] for value in different), dtype=np.int64, count=len(different))
        text_words = np.searchsorted(begin, bounds)
        order = np.insert(word[place], text_words[1:], len(sizes) - 1)
        lengths = sizes[order]
        out = np.concatenate([[0], np.cumsum(lengths)])
        ids = flat[np.repeat(first[order] - out[:-1], lengths) + np.arange(out[-1])]
        return ids, out[text_words + np.arange(len(text_words))]


class SharedTokenizer:
    """A broadcast definition, from which a process makes one tokenizer, so that tasks share the words it has seen.

    Spark drops a broadcast value from a process once a task runs there that doesn't use it, and
    the tokenizer goes with it.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition

    @cached_property
    def tokenizer(self) -> WordTokenizer:
        return WordTokenizer(self.definition)


def power_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, start and length of each text's pieces, longest pieces first."""
    full = lengths // longest
    owner = [np.repeat(np.arange(len(lengths)), full)]
    start = [(np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)) * longest]
    size = [np.full(int(full.sum()), longest)]
    piece = longest >> 1
    while piece:
        has = np.flatnonzero(lengths & piece)
        owner.append(has)
        start.append(lengths[has] // (2 * piece) * (2 * piece))
        size.append(np.full(len(has), piece))
        piece >>= 1
    owner_, start_, size_ = map(np.concatenate, (owner, start, size))
    order = np.lexsort((start_, owner_))
    return owner_[order], start_[order], size_[order]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, max_length: int = MAX_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """One row per training sequence, from documents with ``doc_id`` and ``text``.

    ``token_ids`` holds the sequence's ids as little-endian unsigned 32-bit numbers,
    ``start`` the number of the document's ids before it, ``length`` its own number of ids and
    ``doc_tokens`` the document's, with the closing ``end_id``. ``length`` is a power of two, at
    most ``max_length`` (itself a power of two), and names the sequence's bucket.
    ``sequence_id`` is unique and stays the same for the same input files; ``offset`` is 0, as a
    sequence holds one piece. A null or empty text is a document of one id; repeated rows are
    packed each for itself; a null ``doc_id`` is kept; other columns are left out.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(SharedTokenizer(file.read()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = shared.value.tokenizer
        for batch in batches:
            for first, _, part, inner in chunks(*text_bytes(batch.column("text"))):
                ids, offsets = tokenizer.encode(part, inner, end_id)
                lengths = np.diff(offsets)
                owner, start, size = power_pieces(lengths, max_length)
                edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int32) * 4
                packed = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(owner + first)), pa.array(start), pa.array(size), pa.array(lengths[owner]), packed],
                    names=["doc_id", "start", "length", "doc_tokens", "token_ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(lean(cut), f"doc_id {kind}, start long, length long, doc_tokens long, token_ids binary")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place and a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
