import random

import numpy as np

from lexiflow.llm.decontamination import benchmark_matches, common_subsequence, without_benchmark_passages
from lexiflow.llm.top_k import embedding_neighbours, top_k

VECTORS = "vec_id long, embedding array<float>, score long"


def test_neighbours_match_brute_force(spark, scratch_dir):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 4], None) for i in range(700)]
    odd = [(700, None, 1), (750, [0.5, None], 1), (800, [float("nan")] * 6, 1), (850, [float("inf")] * 6, 1)]
    spark.createDataFrame(rows + odd, VECTORS).write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = sorted(map(tuple, embedding_neighbours(spark, scratch_dir).collect()))
    matrix = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    expected = []
    for q in range(0, 700, 50):
        scores = matrix @ matrix[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert found == expected


def test_small_blocks_and_few_vectors(spark):
    rows = [(i, [i % 7 - 3, i % 5]) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    small = sorted(map(tuple, top_k(table, table, 3, 7, 9).collect()))
    assert small == sorted(map(tuple, top_k(table, table, 3).collect())) and len(small) == 120
    assert top_k(table.limit(3), table.limit(3)).count() == 6
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_vectors_never_pass_through_the_driver(spark):
    rows = [(i, [i % 7 - 3, i % 5]) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k(table, table, 3, 20, 2)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, top_k(table, table, 3).collect()))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_common_subsequence_matches_the_table_method():
    rng = random.Random(6)
    for _ in range(100):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 15))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(np.array(a), np.array(b)) == table[-1, -1]


def test_benchmark_passages_are_found_and_clean_texts_stay(spark):
    rng = random.Random(7)
    words = [f"word{i}" for i in range(3000)]
    items = [" ".join(rng.choices(words, k=40)) + ". Answer: " + " ".join(rng.choices(words, k=3)) for _ in range(30)]
    fill = lambda: " ".join(rng.choices(words, k=200))
    rows = [(i, fill(), "m", "x") for i in range(60)]
    rows += [(100 + i, f"{fill()} {item.upper()} {fill()}", "m", None) for i, item in enumerate(items)]
    for i, item in enumerate(items):  # every tenth word is another one
        changed = [w if n % 10 else "other" for n, w in enumerate(item.split())]
        rows.append((200 + i, f"{fill()} {' '.join(changed)} {fill()}", None, None))
    rows += [(None, None, None, None), (300, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, matches string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, " ")], "item_id long, text string")
    found = {r["doc_id"]: [m["item_id"] for m in r["matches"]] for r in benchmark_matches(docs, benchmark, ["doc_id"], block=13).collect()}
    assert all(found[100 + i] == [i] and found[200 + i] == [i] for i in range(30))
    clean = without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {*range(60), None, 300}
    assert without_benchmark_passages(docs, benchmark.limit(0)).count() == len(rows)
    assert without_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_every_copy_is_found_among_many_items(spark):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(3000)]
    items = [" ".join(rng.choices(words, k=30)) + "." for _ in range(1100)]
    docs = spark.createDataFrame([(i, f"{' '.join(rng.choices(words, k=50))} {t}") for i, t in enumerate(items)], "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string"), ["doc_id"]).collect()
    assert sum([m["item_id"] for m in r["matches"]] == [r["doc_id"]] for r in found) == 1100


def test_long_items_are_found_with_many_words_replaced(spark):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(3000)]
    fill = lambda n: " ".join(rng.choices(words, k=n))
    rows, items = [], []
    for i in range(100):  # made-up edits: 20 of 55 words are other ones, the last sentence stays
        body, answer = rng.choices(words, k=50), fill(5)
        items.append((i, f"{' '.join(body)}. {answer}"))
        for at in rng.sample(range(50), 20):
            body[at] = f"other{rng.randrange(3000)}"
        rows.append((i, f"{fill(100)} {' '.join(body)}. {answer} {fill(100)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).collect()
    assert sum([m["item_id"] for m in r["matches"]] == [r["doc_id"]] for r in found) == 100
