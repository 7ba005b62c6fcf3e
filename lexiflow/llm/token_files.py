"""Token ids of documents in compressed, independently readable blocks.

``write_tokens`` stores the ids of all documents in ascending order of their
id below one folder: ``blocks`` holds coded blocks of whole documents with the
checkpoints and checksum of each, ``frequencies`` the shared frequency table.
Both are Parquet written by Spark, so lost tasks run again without a trace.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.range_coder import Frequencies, decode, encode
from lexiflow.llm.storage import shared_folder, stored
from lexiflow.llm.words import BLANKS, small_batches, text_bytes
from lexiflow.session import read_table, ship_package

BLOCK_TOKENS = 1 << 18
_WIDE_BLANKS = {bytes(chr(c), "utf-8") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)}


class PieceEncoder:
    """Encodes texts piece by piece with a byte-level BPE tokenizer.

    Such a tokenizer never joins what precedes a run of white space with the
    run, so a text can be cut before each run. Pieces repeat a lot; those that
    return in a later batch are remembered, in about ``most`` bytes. The many
    that occur once take one bit of ``seen`` at most."""

    def __init__(self, tokenizer_json: str, most: int = 1 << 26):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        # A byte-level vocabulary writes each byte as one character.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids, self.sizes_known = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.seen = np.zeros(1 << 23, bool)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for i in range(0, len(texts), 256):  # an encoding takes far more room than its ids
            found += [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts[i : i + 256], add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.int32), *found]), np.fromiter(map(len, found), np.int64, len(found))

    def _in_rows(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces that start with a space and end with none, and how
        many each has. A row of them is cheaper to encode than each alone; the
        bytes of the tokens tell where a piece ends."""
        ids, _ = self._each(["".join(pieces[i : i + 64]) for i in range(0, len(pieces), 64)])
        token_ends = np.cumsum(self.sizes[ids])
        piece_ends = np.cumsum([len(p.encode()) for p in pieces], dtype=np.int64)
        last = np.searchsorted(token_ends, piece_ends)
        if len(pieces) and (last[-1] != len(ids) - 1 or not np.array_equal(token_ends[last], piece_ends)):
            return self._each(pieces)  # a token without a size of its own, such as one for unknown bytes
        return ids, np.diff(last, prepend=-1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and the n + 1 offsets of the texts in them."""
        data, offsets = text_bytes(texts)
        if len(data) == 0:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cuts = piece_starts(data, offsets)
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        if self.held > self.most:
            self.clear()
        entry = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(entry < 0)
        in_row = np.fromiter((p[0] == " " and not p[-1].isspace() for p in distinct[new]), bool, len(new))
        new = np.concatenate([new[in_row], new[~in_row]])
        rows, single = np.split(distinct[new], [in_row.sum()])
        ids, sizes = zip(self._in_rows(rows.tolist()), self._each(single.tolist()), strict=True)
        entry[new] = len(self.known) + np.arange(len(new))
        all_ids, all_sizes = np.concatenate([self.ids, *ids]), np.concatenate([self.sizes_known, *sizes])
        self._remember(distinct[new], np.concatenate(ids), np.concatenate(sizes))
        entry = entry[pieces.indices.to_numpy()]
        starts, sizes = (np.cumsum(all_sizes) - all_sizes)[entry], all_sizes[entry]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = all_ids[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(cuts, offsets)]

    def _remember(self, pieces: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep the ids of those pieces that an earlier batch had as well."""
        place = np.fromiter(map(hash, pieces), np.int64, len(pieces)) & (len(self.seen) - 1)
        again = self.seen[place]
        self.seen[place] = True
        kept = pieces[again].tolist()
        self.known.update(zip(kept, range(len(self.known), len(self.known) + len(kept)), strict=True))
        self.ids = np.concatenate([self.ids, ids[np.repeat(again, sizes)]])
        self.sizes_known = np.concatenate([self.sizes_known, sizes[again]])
        self.held += sum(map(len, kept)) + 200 * len(kept)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of texts and starts of white space after other characters."""
    blank = BLANKS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = blank[1:] & ~blank[:-1]
    wide = np.flatnonzero(cut[1:-1] & (data[:-1] >= 128)) + 1
    # Few texts have white space outside ASCII; only its possible last bytes are looked up.
    wide = wide[np.isin(data[wide - 1], [0x80, *range(0x81, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])]
    last = [np.where(wide >= k, data[wide - k], 0).astype(np.int64) for k in (1, 2, 3)]
    two, three = last[1] << 8 | last[0], last[2] << 16 | last[1] << 8 | last[0]
    codes = [int.from_bytes(b, "big") for b in _WIDE_BLANKS]
    cut[wide[np.isin(two, codes) | np.isin(three, codes)]] = False
    cut[offsets] = True
    return np.flatnonzero(cut).astype(np.int64)


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of a Python worker, with the pieces it knows from earlier tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return PieceEncoder(tokenizer_json)


def _tokenize(tokenizer_json, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = piece_encoder(tokenizer_json.value), zstandard.ZstdCompressor(level=1)
        for batch in small_batches(batches, "text"):
            ids, offsets = encoder.encode(batch.column("text"))
            packed = [packer.compress(np.append(ids[a:b], end_id).astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(packed, pa.binary())], ["doc_id", "text_key", "ids"])

    return run


def _unpack(packed: pa.Array) -> list[np.ndarray]:
    unpacker = zstandard.ZstdDecompressor()
    return [np.frombuffer(unpacker.decompress(x), "<u4") for x in packed.to_pylist()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece_encoder.cache_clear()  # the worker may have encoded texts before
    total = np.zeros(0, np.int64)
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            found = np.bincount(np.concatenate(_unpack(batch.column("ids").slice(first, 1000))))
            if len(found) > len(total):
                found, total = total, found
            total[: len(found)] += found
    token = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(token, pa.int32()), pa.array(total[token])], ["token", "count"])


_BLOCKS = "part int, block int, start long, doc_ids array<long>, sizes array<long>, words binary, checkpoints binary, checksum long"


def _encode_blocks(shares, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_encoder.cache_clear()
        table = Frequencies(shares.value, bits)
        part, block, start = TaskContext.get().partitionId(), 0, 0
        names, ids, held = [], [], 0

        def coded() -> pa.RecordBatch:
            tokens = np.concatenate(ids)
            words, marks = encode(tokens, table)
            row = [part, block, start, names, [len(x) for x in ids], words, marks, zlib.crc32(tokens.astype("<u4").tobytes())]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], [c.split()[0] for c in _BLOCKS.split(", ")])

        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                for name, tokens in zip(rows.column("doc_id").to_pylist(), _unpack(rows.column("ids")), strict=True):
                    names.append(name)
                    ids.append(tokens)
                    held += len(tokens)
                    if held >= BLOCK_TOKENS:
                        yield coded()
                        block, start, names, ids, held = block + 1, start + held, [], [], 0
        if ids:
            yield coded()

    return run


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 2) -> str:
    """Write the token ids of every whole text of ``docs`` (``doc_id, text``)
    below ``folder``, in ascending order of ``doc_id``, and return ``folder``.

    ``end_id`` closes each document, so a null or empty text has that id
    alone. Null ids come first; documents with equal ids lie side by side. The
    folder must not exist yet."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    ids = stored(texts.mapInArrow(_tokenize(tokenizer_json, end_id), "doc_id long, text_key long, ids binary"), "token-ids")
    counts = ids.select("ids").mapInArrow(_count, "token int, count long").groupBy("token").agg(F.sum("count").alias("count"))
    # One row for each token of the vocabulary.
    found = counts.toPandas()
    dense = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, np.int64)
    dense[found["token"].to_numpy(int)] = found["count"].to_numpy(int)
    table = Frequencies.from_counts(dense)
    shares = [(i, int(n), table.bits) for i, n in enumerate(table.shares)]
    spark.createDataFrame(shares, "token int, share long, bits int").coalesce(1).write.parquet(f"{folder}/frequencies")
    order = ["doc_id", "text_key"]
    shared = spark.sparkContext.broadcast(table.shares)
    blocks = ids.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")
    blocks.mapInArrow(_encode_blocks(shared, table.bits), _BLOCKS).write.parquet(f"{folder}/blocks")
    return folder


def _read_blocks(spark: SparkSession, folder: str, columns: Callable, schema: str) -> DataFrame:
    """Decode all blocks; ``columns(ids of one document)`` gives its values."""
    ship_package(spark)
    rows = spark.read.parquet(f"{folder}/frequencies").orderBy("token").collect()
    shares = spark.sparkContext.broadcast(np.array([r["share"] for r in rows], np.uint64))
    bits = rows[0]["bits"]
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Frequencies(shares.value, bits)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                sizes = np.array(row["sizes"])
                ids = decode(row["words"], row["checkpoints"], int(sizes.sum()), table).astype("<u4")
                if zlib.crc32(ids.tobytes()) != row["checksum"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} does not match its checksum")
                ends = np.cumsum(sizes)
                values = [columns(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                out = [[row["part"]] * len(sizes), row["doc_ids"], (row["start"] + ends - sizes), sizes, values]
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), None]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out, kinds, strict=True)], names)

    blocks = spark.read.parquet(f"{folder}/blocks")
    totals = blocks.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before, starts = 0, []
    for row in totals.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():  # one row per written file
        starts.append((row["part"], before))
        before += row["n"]
    parts = spark.createDataFrame(starts or [(0, 0)], "part int, before long")
    return (
        blocks.mapInArrow(run, schema)
        .join(F.broadcast(parts), "part")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("part", "before")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document below ``folder``;
    ``start`` counts the ids of all documents before it."""
    schema = "part int, doc_id long, start long, n_tokens long, ids array<int>"
    return _read_blocks(spark, folder, lambda ids: ids.astype(np.int32), schema)


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_tokens``, with the CRC-32 of each document's ids, as
    little-endian 32-bit integers, in place of the ids."""
    schema = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"
    return _read_blocks(spark, folder, lambda ids: zlib.crc32(ids.tobytes()), schema)


def tokenized(docs: DataFrame) -> DataFrame:
    """Write the ids of ``docs`` to a new shared folder and return what the
    files hold: ``doc_id, start, n_tokens, ids_crc32``."""
    folder = write_tokens(docs, shared_folder(docs.sparkSession, "tokens"))
    return read_checksums(docs.sparkSession, folder)


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Position, length and checksum of the token ids of all ``documents``, read back from their files."""
    return tokenized(read_table(spark, data_dir, "documents"))
