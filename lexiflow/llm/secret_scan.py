"""Secrets in texts: fixed patterns, and incompressible strings near sensitive words.

Keys and tokens are random, so they do not compress; names, words and paths
do. Each candidate before or after a sensitive word is compressed with zstandard after
the text around it and a dictionary of common identifiers. The bytes it adds
to that, set against its length, measure how new it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from lexiflow.llm.words import small_batches
from lexiflow.session import read_table, ship_package

# Long names reach a novelty of 0.88, so what looks like one must add more.
NAME_MARGIN = 0.15
KINDS = ("assign", "access", "hex", "novel")
_FLAGS = re.ASCII | re.IGNORECASE
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _FLAGS)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = re.compile(r"password|passwd|secret|token|key|credential|bearer|auth|private|signature", _FLAGS)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# One pattern that every text with a finding of any kind matches; it runs over
# whole batches, and only texts that it matches are looked at one by one.
POSSIBLE = r"[A-Za-z0-9+/_=-]{16}|(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"

# Words that code and settings repeat; they prime the compressor.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 "
    "access account address application authorization bearer bucket certificate client config connection "
    "content credential database default development endpoint environment example function host identifier "
    "import instance internal localhost message number object option package parameter password placeholder "
    "private production profile project property public region register request response return secret "
    "security server service session setting signature source status storage string system template token "
    "username value version your_api_key_here changeme https://www. .com/ .org/ _id _key _name _url get set is "
).encode()
_DICTIONARY = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def novelty(candidate: str, before: str, after: str = "") -> float:
    """Compressed bytes that ``candidate`` adds to the text around it, per
    character, where the compressor already knows ``IDENTIFIERS``. Known
    words add little; a random string of letters and digits adds 0.75 or more,
    as it is coded letter by letter with the rare letters of the text."""
    packer = zstandard.ZstdCompressor(level=19, dict_data=_DICTIONARY, write_content_size=False)
    size = lambda text: len(packer.compress(text.encode()))
    return (size(f"{before}{candidate}{after}") - size(f"{before}{after}")) / len(candidate)


def _looks_random(text: str) -> bool:
    """Letters, with or without digits, and many distinct characters, as in keys."""
    return any(c.isalpha() for c in text) and len(set(text)) >= 8


def _like_a_name(text: str) -> bool:
    """Letters alone whose case changes seldom, as in long words and joined names."""
    changes = sum(a.isupper() != b.isupper() for a, b in pairwise(text))
    return not any(c.isdigit() for c in text) and changes < 0.3 * len(text)


def find_spans(text: str, least_novelty: float = 0.75, reach: int = 64) -> list[tuple[int, int, str]]:
    """All findings in one text as (start, end, kind), ordered by start and
    then by kind. Offsets count code points.

    ``assign``, ``access`` and ``hex`` are the fixed patterns. ``novel`` is a
    string of 16 characters or more within ``reach`` characters before or after
    a sensitive word that overlaps none of those and whose novelty is at least
    ``least_novelty``, or ``NAME_MARGIN`` more if it could be a name."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    new = []
    words = [m.span() for m in SENSITIVE.finditer(text)]
    if words:
        starts, ends = np.array(words).T
        for m in CANDIDATE.finditer(text):
            before, after = np.searchsorted(ends, m.start(), "right") - 1, np.searchsorted(starts, m.end())
            near = before >= 0 and m.start() - ends[before] <= reach or after < len(starts) and starts[after] - m.end() <= reach
            if not near or not _looks_random(m[0]):
                continue
            if any(a < m.end() and m.start() < b for a, b, _ in found):
                continue
            least = least_novelty + (NAME_MARGIN if _like_a_name(m[0]) else 0)
            if novelty(m[0], text[max(0, m.start() - 512) : m.start()], text[m.end() : m.end() + 512]) >= least:
                new.append((m.start(), m.end(), "novel"))
    return sorted(found + new, key=lambda x: (x[0], KINDS.index(x[2])))


def _scan(least_novelty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text").fill_null("")
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            for i in np.flatnonzero(pc.match_substring_regex(texts, POSSIBLE).to_numpy(zero_copy_only=False)):
                text = texts[int(i)].as_py()
                spans[i] = [
                    {"kind": k, "start": a, "end": b, "secret": text[a:b]} for a, b, k in find_spans(text, least_novelty)
                ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("secret", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return run


def scan_secrets(docs: DataFrame, least_novelty: float = 0.75) -> DataFrame:
    """Secrets in every text of ``docs``: ``doc_id, spans``, one row per input
    row, each span with its kind, start, end and the string itself.

    A null or empty text has no spans; a null ``doc_id`` stays null; repeated
    rows are scanned alike; columns other than ``doc_id`` and ``text`` are
    ignored. Texts of any length are scanned whole."""
    ship_package(docs.sparkSession)
    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long,secret:string>>"
    return docs.select("doc_id", "text").mapInArrow(_scan(least_novelty), schema)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in all ``documents``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the fixed patterns,
    ``base_sha256`` is the SHA-256 of their ``kind:start:end`` list, and
    ``spans`` lists all findings in the same form."""
    from pyspark.sql import functions as F

    found = scan_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda x: x["kind"] != "novel")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS[:3]),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("novel"),
    )
