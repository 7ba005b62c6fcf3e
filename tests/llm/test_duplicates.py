import random

import pytest

from lexiflow.llm import graph
from lexiflow.llm.near_duplicates import near_duplicates, without_near_duplicates

DOCS = "doc_id long, text string, node string, component string"


def shingle_set(text, width=5):
    for mark in "\t\n\v\f\r":
        text = text.replace(mark, " ")
    words = [w for w in text.lower().split(" ") if w]
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def components(sets, percent):
    """The group of each set under all pairs that share ``percent``."""
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return [root(i) for i in range(len(sets))]


def edited(words, rng, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = ["", None, "   ", "one two", "ONE\ttwo", "three", "long " * 30_000]
    for _ in range(25):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 300))]
        out.append(" ".join(base))
        out += [" ".join(edited(base, rng, n)).upper() for n in (0, 0, 1, 2, 3, 5, 8)]
    return out


def test_groups_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)
    sets = [shingle_set(t or "") for t in texts]
    expected = components(sets, 85)
    rows = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i]["component_id"] for i in range(len(texts))] == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows.values())


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text, "a", None), (4, text, "b", None), (4, text, "b", None), (None, text, None, None), (None, "", None, None), (9, None, None, "c")]
    kept = without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "node", "component"]
    assert sorted((r["doc_id"] or -1, r["node"]) for r in kept.collect()) == [(-1, None), (4, "b"), (9, None)]
    assert without_near_duplicates(kept.limit(0)).count() == 0


def test_long_chains_are_merged_with_few_written_rows(spark, monkeypatch):
    written, write = [], graph.stored

    def counted(df, purpose):
        written.append(write(df, purpose))
        return written[-1]

    monkeypatch.setattr(graph, "stored", counted)
    chain = [(i, i + 1) for i in range(-1000, 1000)]
    star = [(5000 + i, 9000) for i in range(500)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (20000, 20000)], "a long, b long")
    found = {r["node"]: r["component"] for r in graph.connected_components(links).collect()}
    expected = {i: -1000 for i in range(-1000, 1001)} | {i: 5000 for i in [*range(5000, 5500), 9000]}
    assert found == expected
    assert sum(table.count() for table in written) < 8 * len(expected)
    assert graph.connected_components(links.limit(0)).count() == 0
