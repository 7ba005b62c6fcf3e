"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark items become TF-IDF vectors over their own terms, weighted by how
rare a term is in all documents. A distributed randomised SVD gives the latent
space, with a direction for every item, so that no item is blurred by others.
Each document is read in overlapping sections fitted to the items' length.
Sections close enough to an item in that space to hold the passage are
candidates, and a longest common subsequence of words with the item, which
edits and paraphrases leave long, decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.storage import stored
from lexiflow.llm.words import MARKS, small_batches, word_hashes
from lexiflow.session import read_table, ship_package

ROOM, STRIDE = 24, 8
_MATCHES = "array<struct<item_id:long,cosine:double,coverage:double,answer:double>>"


@dataclass
class Items:
    """The benchmark items of one latent space: their words, terms and vectors."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray
    rarity: np.ndarray
    numbers: list[np.ndarray]
    latent: np.ndarray
    items: np.ndarray


def _term_numbers(terms: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The number of each word among ``terms``, or their count if it is none."""
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return np.where(terms[at] == words, at, len(terms))


def _answer(text: str) -> str:
    """The last sentence of an item; it carries the answer."""
    parts = [p for p in re.split(r"(?<=[.!?:])\s+", text.strip()) if p]
    return parts[-1] if parts else ""


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without marks, in lower case in every alphabet."""
    return word_hashes(pc.utf8_lower(texts), MARKS)


def _term_counts(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in small_batches(batches, "text"):
            counts += np.bincount(_term_numbers(terms, _words(batch.column("text"))[0]), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts)), pa.int32()), pa.array(counts)], ["term", "count"])

    return run


def _vectors(rarity: np.ndarray, numbers: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Terms and TF-IDF weights of each list of term numbers, of length 1."""
    out = []
    for number in numbers:
        term, times = np.unique(number, return_counts=True)
        weight = times * rarity[term]
        out.append((term, weight / max(np.linalg.norm(weight), 1e-12)))
    return out


def latent_terms(passages: DataFrame, terms: int, rank: int, passes: int = 2, seed: int = 5) -> np.ndarray:
    """The first right singular vectors of a sparse matrix, one row per term.

    ``passages`` has a matrix row in ``term array<int>, weight
    array<double>``. Each pass multiplies a random basis by the matrix and its
    transpose; tasks send sums over their rows, never the rows."""
    width = min(rank + 8, terms)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((terms, width)))[0]

    def products(basis: np.ndarray, small: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width if small else terms, width))
            for batch in batches:
                for row in batch.to_pylist():
                    term, weight = np.array(row["term"], int), np.array(row["weight"])
                    image = weight @ basis[term]
                    if small:
                        total += np.outer(image, image)
                    else:
                        total[term] += np.outer(weight, image)
            at = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(list(total[at]), pa.list_(pa.float64()))], ["row", "sums"])

        total = np.zeros((width if small else terms, width))
        for row in passages.mapInArrow(run, "row int, sums array<double>").toLocalIterator():
            total[row["row"]] += row["sums"]
        return total

    for _ in range(passes):
        basis = np.linalg.qr(products(basis, False))[0]
    _, turn = np.linalg.eigh(products(basis, True))
    return basis @ turn[:, ::-1][:, :rank]


def _least_scores(items: Items, needed: np.ndarray) -> np.ndarray:
    """The lowest score against each item of a section that holds ``needed`` of
    its words: that of its commonest ones, with some room for rounding."""
    out = np.zeros(len(needed))
    for i, number in enumerate(items.numbers):
        term, times = np.unique(number, return_counts=True)
        norm = np.linalg.norm(times * items.rarity[term])
        out[i] = np.sort(items.rarity[number] ** 2)[: needed[i]].sum() / max(norm, 1e-12)
    return out * (1 - 1e-4)


def _needed(length: int, share: float) -> int:
    """The fewest of ``length`` words that make up ``share`` of them."""
    return max(1, math.ceil(length * share - 1e-9))


def _best_cosine(items: Items, item: int, number: np.ndarray) -> float:
    """The latent cosine of an item and the nearest stretch of its length."""
    size = min(len(items.words[item]), len(number))
    near = np.append(items.latent @ items.items[item], 0.0) * items.rarity
    best = 0.0
    for first in range(len(number) - size + 1):
        term, times = np.unique(number[first : first + size], return_counts=True)
        best = max(best, float(times @ near[term] / max(np.linalg.norm(times * items.rarity[term]), 1e-12)))
    return min(best, 1.0)


def _near_items(items: Items, needed: np.ndarray, least: np.ndarray, number: np.ndarray, offsets: np.ndarray):
    """Pairs of a section of a text and an item that it may hold, as
    (text, start, end, item).

    Sections overlap by the longest stretch that is compared with an item, so
    each such stretch lies in one of them. A section's image is the sum of its
    distinct terms. The latent space holds every item exactly, so no section
    with enough of an item's words scores below ``least``."""
    none = len(items.terms)
    latent = (items.latent * items.rarity[:-1, None]).astype(np.float32)
    step = _stretch(max(map(len, items.words)))
    per_text = np.where(np.diff(offsets) > 0, np.maximum(1, -(-np.diff(offsets) // step) - 1), 0)
    text = np.repeat(np.arange(len(per_text)), per_text)
    start = offsets[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text))
    end = np.minimum(start + 2 * step, offsets[text + 1])
    for first in range(0, len(text), 64):
        part = slice(first, first + 64)
        size = end[part] - start[part]
        section = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(section)) + np.repeat(start[part] - np.cumsum(size) + size, size)
        holds = np.zeros((len(size), none + 1), bool)
        holds[section, number[at]] = True
        section, term = np.nonzero(holds[:, :none])
        if not len(term):
            continue
        used, begins = np.unique(section, return_index=True)
        image = np.add.reduceat(latent[term], begins, axis=0)
        for s, i in zip(*np.nonzero(image @ items.items.T >= least), strict=True):
            s = used[s]
            if holds[s, items.numbers[i]].sum() >= needed[i]:
                yield int(text[first + s]), int(start[first + s]), int(end[first + s]), int(i)


def _stretch(length: int) -> int:
    """Words of a text that are compared at once with an item of ``length`` words."""
    return 2 * length + ROOM


def _matches(items: Items, needed: np.ndarray, least: np.ndarray, sure_coverage: float, words: np.ndarray, offsets: np.ndarray):
    """The items of one latent space in each text."""
    found: dict[int, dict[int, tuple]] = {}
    number = _term_numbers(items.terms, words)
    for text, start, end, i in _near_items(items, needed, least, number, offsets):
        item, answer = items.words[i], items.answers[i]
        if found.get(text, {}).get(i, (0, 0.0))[1] == 1 or common_subsequence(item, words[start:end]) < needed[i]:
            continue
        width = _stretch(len(item))
        for a in range(start, max(start, end - width) + STRIDE, STRIDE):
            region = words[a : min(a + width, end)]
            common = common_subsequence(item, region)
            if common < needed[i]:
                continue
            coverage = common / len(item)
            answered = common_subsequence(answer, region) / max(1, len(answer))
            best = found.get(text, {}).get(i, (0, 0.0, 0.0))
            if (coverage >= sure_coverage or answered >= sure_coverage) and (coverage, answered) > best[1:3]:
                found.setdefault(text, {})[i] = (a, coverage, answered, min(a + width, end))
    return {
        text: {i: (items.ids[i], _best_cosine(items, i, number[a:b]), coverage, answered) for i, (a, coverage, answered, b) in held.items()}
        for text, held in found.items()
    }


def _find(spaces: list[Items], least_coverage: float, sure_coverage: float, columns: list[str]):
    """Add the matches of each text to its row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("coverage", pa.float64()), ("answer", pa.float64())]))
        needed = [np.array([_needed(len(w), least_coverage) for w in items.words]) for items in spaces]
        least = [_least_scores(items, n) for items, n in zip(spaces, needed, strict=True)]
        for batch in small_batches(batches, "text"):
            words, offsets = _words(batch.column("text"))
            rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for items, n, low in zip(spaces, needed, least, strict=True):
                for text, held in _matches(items, n, low, sure_coverage, words, offsets).items():
                    rows[text] += [dict(zip(("item_id", "cosine", "coverage", "answer"), r, strict=True)) for r in held.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(rows, kind)], [*columns, "matches"])

    return run


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str] | None = None,
    rank: int = 256,
    least_coverage: float = 0.6,
    sure_coverage: float = 0.8,
    block: int = 2000,
) -> DataFrame:
    """``docs`` with a column ``matches``: the benchmark items each text holds.

    ``docs`` needs ``text``; ``keep`` names the columns to return, by default
    all, and one named ``matches`` is replaced. ``benchmark`` has ``item_id``
    and ``text``. A match covers ``sure_coverage`` of the item's words in
    order, or ``least_coverage`` of them and ``sure_coverage`` of its last
    sentence. Null or empty texts match nothing; items without words are
    ignored; repeated rows are matched alike. Items are taken ``block`` at a
    time, so that what is sent to tasks is bounded, and at most ``rank`` share
    a latent space, which therefore holds each of them exactly."""
    spark = docs.sparkSession
    ship_package(spark)
    keep = [c for c in (keep or docs.columns) if c != "matches"]
    source = docs.select(*dict.fromkeys([*keep, "text"]))
    usable = benchmark.where(F.length(F.trim("text")) > 0).select("item_id", "text")
    n_blocks = -(-usable.count() // block)
    found = source.withColumn("_found", F.array().cast(_MATCHES))
    for number, held in enumerate(batched(usable.orderBy("item_id", "text").toLocalIterator(), block), 1):
        # The text goes on only while more items are to be looked for.
        columns = source.columns if number < n_blocks else keep
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*columns).schema)
        search = _find(_prepare(source, held, rank), least_coverage, sure_coverage, [*columns, "_found"])
        matched = found.mapInArrow(search, f"{schema}, _found {_MATCHES}, matches {_MATCHES}")
        found = matched.select(*columns, F.concat("_found", "matches").alias("_found"))
    return found.select(*keep, F.col("_found").alias("matches"))


def _prepare(source: DataFrame, rows: tuple, rank: int) -> list[Items]:
    """The latent spaces of one block, each of at most ``rank`` items of similar
    length, with terms weighted by their rarity in all texts."""
    words, offsets = _words(pa.array([r["text"] for r in rows], pa.string()))
    last, ends = _words(pa.array([_answer(r["text"]) for r in rows], pa.string()))
    terms = np.unique(words) if len(words) else np.zeros(1, np.uint64)
    counts = np.zeros(len(terms) + 1)
    found = source.select("text").mapInArrow(_term_counts(terms), "term int, count long")
    for row in found.groupBy("term").agg(F.sum("count").alias("count")).collect():
        counts[row["term"]] = row["count"]
    rarity = np.log((counts.sum() + 2) / (counts + 1))
    full = sorted((i for i in range(len(rows)) if offsets[i + 1] > offsets[i]), key=lambda i: offsets[i + 1] - offsets[i])
    spaces = []
    for part in batched(full, rank):
        held = [words[offsets[i] : offsets[i + 1]] for i in part]
        own = np.unique(np.concatenate(held))
        # Words outside the space are as rare as the benchmark's rarest.
        weight = np.append(rarity[np.searchsorted(terms, own)], rarity[:-1].max())
        numbers = [_term_numbers(own, w) for w in held]
        vectors = _vectors(weight, numbers)
        passages = source.sparkSession.createDataFrame([(t.tolist(), w.tolist()) for t, w in vectors], "term array<int>, weight array<double>")
        latent = latent_terms(stored(passages, "passages"), len(own), min(len(part), len(own)))
        images = np.array([w @ latent[t] for t, w in vectors])
        images = (images / np.maximum(np.linalg.norm(images, axis=1, keepdims=True), 1e-12)).astype(np.float32)
        answers = [last[ends[i] : ends[i + 1]] for i in part]
        spaces.append(Items([rows[i]["item_id"] for i in part], held, answers, own, weight, numbers, latent, images))
    return spaces


def document_benchmark_matches(spark, data_dir: str) -> DataFrame:
    """Each pair of a document and a benchmark item whose passage it holds."""
    found = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that hold a benchmark item; all columns stay."""
    held = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    found = benchmark_matches(docs.withColumnsRenamed(held), benchmark)
    clean = found.where(F.size("matches") == 0).drop("matches")
    return clean.withColumnsRenamed({new: old for old, new in held.items()})
