import os
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lexiflow.llm.range_coder import CHECKPOINT_ROWS, LANES, Frequencies, decode, encode
from lexiflow.llm.secret_scan import find_spans, novelty, scan_secrets
from lexiflow.llm.token_files import PieceEncoder, default_tokenizer, read_checksums, read_tokens, write_tokens

DOCS = "doc_id long, text string, ids string, spans string"
# All keys below are made up for the test.
ACCESS_KEY = "AKIA" + "Q7ZP" * 4
RANDOM_KEY = "q8Zr2LxV0bTn5KdWy7HcPm3F"


def test_fixed_patterns_and_offsets():
    text = f"é😀 API_KEY = '{RANDOM_KEY}' and {ACCESS_KEY} token: abc {'0af' * 9}"
    spans = find_spans(text)
    assert [(k, text[a:b]) for a, b, k in spans] == [
        ("assign", f"API_KEY = '{RANDOM_KEY}"), ("access", ACCESS_KEY), ("hex", "0af" * 9)
    ]


def test_fixed_patterns_match_plain_searches(spark):
    rng = random.Random(8)
    parts = ["password", "Token", "api_key", "=", ": ", '"', "'", " ", "AKIA", "A1B2C3D4E5", "0a1b2c3d4e5f", "xyz", "\n", "é", "ſecret", "toKen="]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    word = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile(rf"""({word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for row in scan_secrets(docs).collect():
        text = texts[row["doc_id"]]
        expected = [("assign", m.start(), m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        expected += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(expected) == sorted((s["kind"], s["start"], s["end"]) for s in row["spans"] if s["kind"] != "novel")


def test_random_strings_are_new_and_names_are_not(spark):
    code = "def connect(config):\n    client = Client(config.endpoint, timeout=30)\n    client.login(config.user, "
    assert novelty(RANDOM_KEY, code, ")\n") > 0.75 > novelty("token_endpoint_2024_config", code, ")\n")
    rows = [(1, f"bearer {RANDOM_KEY}", None, None), (2, "credential authorization_token_response", None, None), (None, None, "x", "y"), (3, "", None, None)]
    found = {r["doc_id"]: [s["secret"] for s in r["spans"]] for r in scan_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: [RANDOM_KEY], 2: [], None: [], 3: []}


def test_keys_without_digits_and_before_their_label():
    rng = random.Random(11)
    # Keys made up for the test.
    keys = ["".join(rng.choices(string.ascii_letters, k=20)) for _ in range(100)]
    text = "Please store the following {} in the vault of the team and tell nobody else."
    found = lambda part: [text[a:b] for text in [text.format(part)] for a, b, _ in find_spans(text)]
    assert sum(found(f"token {key}") == [key] for key in keys) >= 95
    assert found(f"{RANDOM_KEY} (the private one)") == [RANDOM_KEY]
    assert found("token HttpServletRequestWrapper") == found("getAuthenticationTokenProvider key") == []


def test_coded_blocks_return_their_tokens():
    rng = np.random.default_rng(9)
    for n in (0, 1, LANES, 3 * CHECKPOINT_ROWS * LANES + 17):
        tokens = np.minimum(rng.geometric(0.01, n), 5000).astype(np.int32)
        table = Frequencies.from_counts(np.bincount(tokens, minlength=5001))
        words, marks = encode(tokens, table)
        np.testing.assert_array_equal(decode(words, marks, n, table), tokens)
        if n > CHECKPOINT_ROWS * LANES:
            np.testing.assert_array_equal(decode(words, marks, n, table, 2), tokens[2 * CHECKPOINT_ROWS * LANES :])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_files_hold_the_ids_of_whole_texts(spark, scratch_dir):
    from tokenizers import Tokenizer

    rng = random.Random(10)
    signs = string.printable + "éßЖ漢字😀  　\u0085  "
    texts = ["".join(rng.choices(signs, k=rng.randrange(200))) for _ in range(300)] + [None, "", "  a  b \n\n c", "word " * 60_000]
    rows = [(i * 3, t, None, "x") for i, t in enumerate(texts)] + [(0, texts[0], None, "x")]
    rng.shuffle(rows)
    folder = write_tokens(spark.createDataFrame(rows, DOCS), f"{scratch_dir}/tokens")
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    found = read_tokens(spark, folder).orderBy("start").collect()
    sums = {r["start"]: r["ids_crc32"] for r in read_checksums(spark, folder).collect()}
    assert [r["doc_id"] for r in found] == sorted(r[0] for r in rows)
    for row in found:
        ids = [*tokenizer.encode(texts[row["doc_id"] // 3] or "", add_special_tokens=False).ids, 2]
        assert row["ids"] == ids and row["start"] == start and row["n_tokens"] == len(ids)
        assert sums[start] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_no_documents_give_empty_files(spark, scratch_dir):
    folder = write_tokens(spark.createDataFrame([], DOCS), f"{scratch_dir}/tokens")
    assert read_tokens(spark, folder).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_only_returning_pieces_are_remembered():
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    for first in range(0, 5000, 1000):
        texts = [f"common word{i} \n also  " for i in range(first, first + 1000)]
        ids, ends = encoder.encode(pa.array(texts))
        expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == expected
    assert {"common", " \n also"} <= set(encoder.known) and len(encoder.known) < 100
