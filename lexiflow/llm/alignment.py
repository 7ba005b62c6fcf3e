"""Which tokens of two tokenizers cover the same text.

Both tokenizers run over the whole text. Where tokens of both end together and
the next ones start with a space, the text is cut into windows: short runs of
ids that repeat across the corpus, so each distinct window is aligned once and
remembered by its ids. Links between ids are then counted over all documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.storage import most_frequent, stored
from lexiflow.llm.token_files import default_tokenizer, piece_starts
from lexiflow.llm.words import small_batches, text_bytes
from lexiflow.session import read_table, ship_package

HOT_PAIRS = 1 << 19
_REMEMBERED = 1 << 26  # bytes that a task spends on known pieces, and on known windows


@dataclass
class Tokenizer:
    """Encodes texts that start with a space, and knows the bytes of its tokens."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]

    def __post_init__(self):
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in self.tokens])
        self.table = pa.array(self.tokens, pa.large_binary())


def byte_level(tokenizer_json: str) -> Tokenizer:
    """A byte-level tokenizer. Its vocabulary writes bytes as characters: those
    of Latin-1 that can be seen stand for themselves, the others follow from U+0100."""
    from tokenizers import Tokenizer as Encoder

    encoder = Encoder.from_str(tokenizer_json)
    encoder.encode_special_tokens = True
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    value = {chr(b): b for b in seen} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    names = {i: t for t, i in encoder.get_vocab(with_added_tokens=True).items()}
    tokens = [bytes(value.get(c, 0x3F) for c in names.get(i, "?")) for i in range(max(names) + 1)]
    return Tokenizer(lambda texts: [e.ids for e in encoder.encode_batch_fast(texts, add_special_tokens=False)], tokens)


def piece_level(model: bytes) -> Tokenizer:
    """A piece tokenizer that itself puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_proto=model)

    def token(i: int) -> bytes:
        piece = encoder.id_to_piece(i)
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece) if encoder.is_byte(i) else None
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    space = [encoder.piece_to_id("▁")]  # an empty text gets no space

    def encode(texts: list[str]) -> list[list[int]]:
        return [ids or space for ids in encoder.encode([t[1:] for t in texts], num_threads=1)]

    return Tokenizer(encode, [token(i) for i in range(encoder.get_piece_size())])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given ranges in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _joined(table: pa.Array, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given entries in a row, and the offsets of the entries."""
    taken = table.take(pa.array(places))
    _, offsets, data = taken.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)[: len(places) + 1] if len(places) else np.zeros(1, np.int64)


def _spelled(tokenizer: Tokenizer, ids: np.ndarray, ends: np.ndarray, whole: list[bytes]) -> np.ndarray:
    """Which pieces have tokens that give back their bytes."""
    sizes = np.fromiter(map(len, whole), np.int64, len(whole))
    right = np.diff(np.append(0, np.cumsum(tokenizer.sizes[ids]))[ends]) == sizes
    own = np.frombuffer(b"".join(whole), np.uint8)[np.repeat(right, sizes)]
    found, offsets = _joined(tokenizer.table, ids[np.repeat(right, np.diff(ends))])
    wrong = np.flatnonzero(found[: offsets[-1]] != own)
    right[np.flatnonzero(right)[np.searchsorted(np.cumsum(sizes[right]), wrong, "right")]] = False
    return right


class PairEncoder:
    """Encodes texts with two tokenizers, piece by piece.

    Neither joins other characters with a space after them, so texts are cut
    there and each distinct piece is encoded once, while it is remembered."""

    def __init__(self, first: Tokenizer, second: Tokenizer):
        self.tokenizers = (first, second)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.held, self.right = 0, np.zeros(0, bool)
        self.ids = [np.zeros(0, np.int32)] * 2
        self.ends = [np.zeros(1, np.int64)] * 2

    def _learn(self, new: list[str]) -> None:
        whole = [p.encode() for p in new]
        right = np.ones(len(new), bool)
        for k, tokenizer in enumerate(self.tokenizers):
            found = tokenizer.encode(new)
            ends = np.append(0, np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))
            ids = np.fromiter(chain.from_iterable(found), np.int32, ends[-1])
            right &= _spelled(tokenizer, ids, ends, whole)
            self.ends[k] = np.append(self.ends[k], self.ends[k][-1] + ends[1:])
            self.ids[k] = np.append(self.ids[k], ids)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.held += sum(map(len, whole)) + 150 * len(new)
        self.right = np.append(self.right, right)

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all texts in a row, and the n + 1
        offsets of the texts in them. A null or empty text, or one whose tokens
        don't give back its bytes, has none."""
        full = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(pc.binary_join_element_wise(" ", texts.fill_null(""), ""))
        cuts = piece_starts(data, offsets)
        cuts = cuts[np.isin(cuts, offsets) | (data[np.minimum(cuts, len(data) - 1)] == 0x20)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        if self.held > _REMEMBERED:
            self.clear()
        distinct = pieces.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.known]
        if new:
            self._learn(new)
        entry = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        bounds = np.searchsorted(cuts, offsets)
        usable = full & np.logical_and.reduceat(self.right[entry], bounds[:-1])
        entry = np.where(np.repeat(usable, np.diff(bounds)), entry, -1)
        out = []
        for ids, ends in zip(self.ids, self.ends, strict=True):
            sizes = np.where(entry < 0, 0, ends[entry + 1] - ends[entry])
            out.append((ids[_ranges(ends[entry], sizes)], np.concatenate([[0], np.cumsum(sizes)])[bounds]))
        return out


@dataclass
class Aligned:
    """Windows of a batch: the text of each, how many groups of tokens it has,
    the codes that spell its groups, and the pairs of ids that it links."""

    text: np.ndarray
    groups: np.ndarray
    codes: np.ndarray
    code_ends: np.ndarray
    links: np.ndarray
    link_ends: np.ndarray


class Aligner:
    """Aligns token ids window by window and remembers windows by their ids.

    A code stands for an id and the sign after it, so groups are written by
    looking up codes in ``signed``."""

    def __init__(self, first: Tokenizer, second: Tokenizer):
        self.first, self.second = first, second
        most = max(len(first.tokens), len(second.tokens))
        self.signed = pa.array([f"{i}{sign}" for i in range(most) for sign in ",|;"], pa.large_string())
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.held, self.groups = 0, np.zeros(0, np.int64)
        self.codes, self.code_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.links, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def align(self, a: np.ndarray, a_offsets: np.ndarray, b: np.ndarray, b_offsets: np.ndarray) -> Aligned:
        a_ends, b_ends = np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b])
        _, i, j = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        i, j = i + 1, j + 1
        # Windows end where a text ends or where both next tokens start with a space.
        after = lambda ids, at, spaced: spaced[ids[np.minimum(at, len(ids) - 1)]] if len(ids) else np.zeros(0, bool)
        closed = np.isin(i, a_offsets) | (after(a, i, self.first.spaced) & after(b, j, self.second.spaced))
        a_cuts, b_cuts = np.append(0, i[closed]), np.append(0, j[closed])
        n_a, n_b = np.diff(a_cuts), np.diff(b_cuts)
        ends = np.cumsum(1 + n_a + n_b)
        starts = ends - 1 - n_a - n_b
        keys = np.zeros(ends[-1] if len(ends) else 0, np.int32)
        keys[starts] = n_a
        keys[_ranges(starts + 1, n_a)] = a
        keys[_ranges(starts + 1 + n_a, n_b)] = b
        windows = pa.Array.from_buffers(
            pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int64) * 4), pa.py_buffer(keys)]
        ).dictionary_encode()
        if self.held > _REMEMBERED:
            self.clear()
        distinct = windows.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new)
        entry = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[windows.indices.to_numpy()]
        text = np.searchsorted(a_offsets, a_cuts[:-1], "right") - 1
        parts = []
        for values, bounds in ((self.codes, self.code_ends), (self.links, self.ends)):
            sizes = bounds[entry + 1] - bounds[entry]
            parts += [values[_ranges(bounds[entry], sizes)], np.append(0, np.cumsum(sizes))]
        return Aligned(text, self.groups[entry], *parts)

    def _learn(self, new: list[bytes]) -> None:
        sizes = np.fromiter(map(len, new), np.int64, len(new)) // 4
        ids, starts = np.frombuffer(b"".join(new), np.int32), np.cumsum(sizes) - sizes
        n_a = ids[starts].astype(np.int64)
        a, b = ids[_ranges(starts + 1, n_a)], ids[_ranges(starts + 1 + n_a, sizes - 1 - n_a)]
        a_ends, b_ends = np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b])
        # Between two neighbouring ends of any tokens, one token of each side covers the text.
        ends = np.union1d(a_ends, b_ends)
        i, j = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        shared = (a_ends[i] == ends) & (b_ends[j] == ends)
        window = np.searchsorted(np.cumsum(n_a), i, "right")
        last = np.cumsum(np.bincount(window, minlength=len(new)))
        groups = np.bincount(window[shared], minlength=len(new))
        # Each group is written as its first ids, then its second ones.
        a_cuts, b_cuts = np.append(0, i[shared] + 1), np.append(0, j[shared] + 1)
        a_places = np.arange(len(a)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))
        b_places = np.arange(len(b)) + np.repeat(a_cuts[1:], np.diff(b_cuts))
        codes = np.zeros(len(a) + len(b), np.int32)
        codes[a_places], codes[b_places] = 3 * a, 3 * b
        codes[a_places[a_cuts[1:] - 1]] += 1
        codes[b_places[b_cuts[1:] - 1]] += 2
        self.codes = np.append(self.codes, codes)
        self.code_ends = np.append(self.code_ends, self.code_ends[-1] + np.cumsum(sizes - 1))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.held += 3 * sum(map(len, new)) + 200 * len(new)
        self.groups = np.append(self.groups, groups)
        self.links = np.append(self.links, a[i].astype(np.int64) << 32 | b[j])
        self.ends = np.append(self.ends, self.ends[-1] + last)


_ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


@lru_cache(maxsize=1)
def _tools(tokenizer_json: str, model: bytes) -> tuple[PairEncoder, Aligner]:
    """What a Python worker keeps from task to task, known pieces and windows included."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    tokenizers = byte_level(tokenizer_json), piece_level(model)
    return PairEncoder(*tokenizers), Aligner(*tokenizers)


def _align_texts(tokenizer_json, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder, aligner), packer = _tools(tokenizer_json.value, model.value), zstandard.ZstdCompressor(level=1)
        row = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, "text"):
            n = batch.num_rows
            (a, a_offsets), (b, b_offsets) = encoder.encode(batch.column("text"))
            found = aligner.align(a, a_offsets, b, b_offsets)
            bounds = np.searchsorted(found.text, np.arange(n + 1))
            link_bounds = found.link_ends[bounds]
            names, name_ends = _joined(aligner.signed, found.codes)
            name_bounds = name_ends[found.code_ends[bounds]].tolist()
            pairs, times = [], []
            for first, last in zip(link_bounds[:-1], link_bounds[1:], strict=True):
                pair, count = np.unique(found.links[first:last], return_counts=True)
                pairs.append(packer.compress(np.diff(pair, prepend=0).tobytes()))
                times.append(packer.compress(count.astype(np.int32).tobytes()))
            groups = np.append(0, np.cumsum(found.groups))
            columns = [
                row + np.arange(n), batch.column("doc_id"), np.diff(a_offsets), np.diff(b_offsets), np.diff(groups[bounds]), np.diff(link_bounds),
                [hashlib.sha256(names[p : q - 1]).hexdigest() if p < q else "" for p, q in zip(name_bounds[:-1], name_bounds[1:], strict=True)], pairs, times,
            ]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [c.split()[0] for c in _ALIGNED.split(", ")])
            row += n

    return run


def _pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct pairs of each row, and how often the text links them."""
    unpacker = zstandard.ZstdDecompressor()
    for pairs, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist(), strict=True):
        yield np.cumsum(np.frombuffer(unpacker.decompress(pairs), np.int64)), np.frombuffer(unpacker.decompress(times), np.int32)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            found = np.concatenate([pair for pair, _ in _pairs(batch.slice(first, 1000))])
            pair, count = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(count)], ["pair", "count"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: how many documents link each pair of ids, and
    whether no other pair with the same first id is linked by more."""
    counts = aligned.select("pairs", "times").mapInArrow(_count_documents, "pair long, count long")
    counts = stored(counts.groupBy("pair").agg(F.sum("count").alias("count")), "pair-counts")
    first = F.shiftright("pair", 32).alias("first")
    most = counts.groupBy(first).agg(F.max("count").alias("most"))  # one row for each token of the first tokenizer
    return counts.withColumn("first", first).join(F.broadcast(most), "first").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


_LINKED = "row long, n_best long, count_sum long, rare array<long>, rare_times array<int>"


def _sum_frequent(hot):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = hot.value
        for batch in batches:
            sums, rare = [], []
            for pair, times in _pairs(batch):
                at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                is_hot = pairs[at] == pair
                at, known = at[is_hot], times[is_hot].astype(np.int64)
                sums.append(((known * best[at]).sum(), (known * counts[at]).sum()))
                rare.append((pair[~is_hot], times[~is_hot]))
            columns = [batch.column("row"), *(pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1))]
            columns += [pa.array([r[0] for r in rare], pa.list_(pa.int64())), pa.array([r[1] for r in rare], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _LINKED.split(", ")])

    return run


def aligned_texts(docs: DataFrame, first_file: str | None = None, second_file: str | None = None, hot_pairs: int = HOT_PAIRS) -> DataFrame:
    """Align the tokens of every whole text of ``docs`` (``doc_id, text``), one row each.

    ``first_file`` is a byte-level tokenizer, ``second_file`` a piece model;
    the text has a space before it for both. ``n_a`` and ``n_b`` count tokens,
    ``n_groups`` the shortest runs of tokens that end together, ``n_links``
    pairs of tokens that overlap. A pair of ids counts as many documents as link
    it: ``count_sum`` adds this over all links, ``n_best`` counts the links
    whose first id has no more frequent partner. ``groups_sha256`` is the
    checksum of the groups. A null or empty text, and one whose tokens don't
    give back its bytes, has no tokens: zeros and an empty checksum. Repeated
    rows count as documents of their own."""
    spark = docs.sparkSession
    ship_package(spark)
    first_file = first_file or default_tokenizer()
    second_file = second_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(first_file, encoding="utf-8") as first, open(second_file, "rb") as second:
        files = spark.sparkContext.broadcast(first.read()), spark.sparkContext.broadcast(second.read())
    aligned = stored(docs.select("doc_id", "text").mapInArrow(_align_texts(*files), _ALIGNED), "aligned-texts")
    counts = stored(pair_counts(aligned), "pair-counts")
    top = most_frequent(counts, "count", hot_pairs).sort_by("pair")
    hot = spark.sparkContext.broadcast([c.to_numpy() for c in top.columns] if len(top) else [np.zeros(1, np.int64)] * 3)
    linked = stored(aligned.select("row", "pairs", "times").mapInArrow(_sum_frequent(hot), _LINKED), "frequent-links")
    rare = linked.select("row", F.inline(F.arrays_zip(F.col("rare").alias("pair"), F.col("rare_times").alias("times")))).join(counts, "pair")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("count")).alias("rare_sum")
    )
    both = lambda own, other: F.col(own) + F.coalesce(other, F.lit(0))
    sums = linked.select("row", "n_best", "count_sum").join(rare, "row", "left")
    sums = sums.select("row", both("n_best", "rare_best").alias("n_best"), both("count_sum", "rare_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_alignment(spark, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in all ``documents``."""
    return aligned_texts(read_table(spark, data_dir, "documents"))
