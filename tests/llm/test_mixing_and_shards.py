import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from lexiflow.llm.mixing import fill_budget, mix_sources, mixed_documents, share_targets
from lexiflow.llm.sharding import document_shards

DOCS = "doc_id long, text string, source string, size string"


def test_small_budgets_leave_no_room():
    rng = random.Random(1)
    for _ in range(200):
        lengths = np.array(sorted(rng.sample(range(1, 15), 3)))
        counts = np.array([rng.randrange(1, 4) for _ in lengths])
        budget = rng.randrange(0, 60)
        taken = fill_budget(lengths, counts, budget)
        left = budget - np.dot(taken, lengths)
        assert (taken <= counts).all() and left >= 0 and (lengths[taken < counts] > left).all()


def test_the_gap_is_closed_exactly():
    """What the proportional part leaves is filled as well as any choice could."""
    rng = random.Random(2)
    for _ in range(200):
        lengths = np.array(sorted(rng.sample(range(5, 40), 3)))
        counts = np.array([rng.randrange(150, 300) for _ in lengths])
        budget = rng.randrange(1, int(np.dot(lengths, counts)) // 100)  # too little for a proportional part
        sums = {0}
        for length in lengths:
            sums |= {s + n * int(length) for s in sums for n in range(budget // int(length) + 1)}
        reached = np.dot(fill_budget(lengths, counts, budget), lengths)
        assert reached <= budget and (reached == max(s for s in sums if s <= budget) or budget > 2 * lengths.max() + 1)
    lengths, counts = np.arange(1, 300), np.full(299, 40)
    for budget in rng.sample(range(10_000, 1_700_000), 20):
        assert np.dot(fill_budget(lengths, counts, budget), lengths) == budget


def test_excess_is_shared_again():
    assert share_targets([10, 100, 100], [5, 2, 1], 210) == [20.0, 190 * 2 / 3, 190 / 3]


def test_sources_come_near_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice("aaaab") if i % 9 else None, "x") for i in range(500)]
    rows += [(None, None, "a", None), (900, "", "b", None), (901, "big " * 3000, "a", None), (0, rows[0][1], rows[0][2], "x")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows) and max(r["copies"] for r in mixed) <= 2
    taken = defaultdict(int)
    for r in mixed:
        taken[r["source_size"], r["target"]] += r["size"] * r["copies"]
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    assert sum(len(r["text"].split()) for r in out.collect()) == sum(taken.values())
    assert mixed_documents(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, scratch_dir):
    texts = [f"copy {i % 60}" if i < 400 else f"only {i}" for i in range(1000)] + [None, ""]
    rows = [(i, t, "s", None) for i, t in enumerate(texts)] + [(None, "é", None, None), (5, texts[5], "s", None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    found = document_shards(spark, scratch_dir).collect()
    assert len(found) == len(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    by_text = defaultdict(Counter)
    for r in found:
        by_text[r["text_crc32"]][r["shard"]] += 1
    copies = [by_text[zlib.crc32(f"copy {i}".encode())] for i in range(60)]
    assert sum(max(c.values()) for c in copies) > 0.8 * sum(sum(c.values()) for c in copies)


def test_no_documents_give_no_shards(spark, scratch_dir):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    assert document_shards(spark, scratch_dir).count() == 0


def test_copies_stay_together_when_every_text_has_one(spark, scratch_dir):
    rows = [(i, "held by a third" if i < 800 else f"pair {i // 2}", "s", None) for i in range(2400)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    shards = defaultdict(set)
    for r in document_shards(spark, scratch_dir).collect():
        shards[r["text_crc32"]].add(r["shard"])
    common = shards.pop(zlib.crc32(b"held by a third"))
    together = sum(len(s) == 1 for s in shards.values())
    assert len(common) <= 9 and together >= 0.95 * 800, (len(common), together)
