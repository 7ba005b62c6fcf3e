import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from lexiflow.llm.alignment import HOT_PAIRS, aligned_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
DOCS = "doc_id long, text string, pair string, best int"


def _plain(texts):
    """Groups and links of each text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    out = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        # Offsets are in characters; a token inside a character takes its share of bytes from its name.
        a = [(i, len(first.id_to_token(i))) for i in a.ids]
        b = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in b]
        if not text or b"".join(p for _, p in b) != (" " + text).encode():
            out.append(([], []))
            continue
        groups, links, i, j, x, y = [([], [])], [], 0, 0, a[0][1], len(b[0][1])
        groups[0][0].append(a[0][0])
        groups[0][1].append(b[0][0])
        while True:
            links.append((a[i][0], b[j][0]))
            step_a, step_b = x <= y, y <= x
            if step_a and step_b:
                if i + 1 == len(a):
                    break
                groups.append(([], []))
            if step_a:
                i += 1
                x += a[i][1]
                groups[-1][0].append(a[i][0])
            if step_b:
                j += 1
                y += len(b[j][1])
                groups[-1][1].append(b[j][0])
        out.append((groups, links))
    return out


def test_links_match_a_plain_walk(spark):
    rng = random.Random(4)
    parts = ["the ", "Haus", " straße", "  ", "\n", "\t", " naïve", "漢字", "😀", "ing", " tokenisation", ".", "<s>", "<|endoftext|>", "  ", "　", " 1234", "é", " ", "\x00", "'s"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(120)]
    texts += [None, "", " ", "a ▁b", "word " * 30_000, texts[0], "<s>", "x" * 5000]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], DOCS)
    plain = _plain(texts)
    counts = Counter(pair for _, links in plain for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for hot in (5, HOT_PAIRS):
        found = {r["doc_id"]: r for r in aligned_texts(docs, hot_pairs=hot).collect()}
        assert len(found) == len(texts)
        for i, (groups, links) in enumerate(plain):
            row = found[i]
            name = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
            assert row["groups_sha256"] == (hashlib.sha256(name.encode()).hexdigest() if name else ""), texts[i]
            assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
            assert (row["n_groups"], row["n_links"]) == (len(groups), len(links))
            assert row["n_best"] == sum(counts[p] == best[p[0]] for p in links)
            assert row["count_sum"] == sum(counts[p] for p in links)


def test_no_documents(spark):
    assert aligned_texts(spark.createDataFrame([], DOCS)).count() == 0
