"""Column expressions for normalising and tokenising review text.

Everything here returns a ``Column`` built from Spark's native string and
higher-order array functions, so the work stays inside the JVM and scales
with the number of rows without shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by normalisation: anything that is not a letter, an
# apostrophe or U+0020, plus every code point above U+FFFF (even letters).
NOT_LETTER_APOSTROPHE_SPACE = r"[^\p{L}' ]|[\x{10000}-\x{10FFFF}]"

# The six characters a whitespace tokeniser splits at: space, tab, LF, VT, FF, CR.
WHITESPACE = r"[ \t\n\x0B\f\r]"

# Runs of at least two ASCII lower-case letters.
ALPHABETIC_RUN = "[a-z]{2,}"


def normalise(text: Column, lower: bool = True) -> Column:
    """Optionally lower-case, then delete every character that is not a
    letter, apostrophe or space. Nothing replaces a deleted character, so
    neighbours fuse (``one-note`` gives ``onenote``)."""
    c = F.lower(text) if lower else text
    return F.regexp_replace(c, NOT_LETTER_APOSTROPHE_SPACE, "")


def split_dropping_trailing(text: Column, separator: str) -> Column:
    """Split at every match of ``separator`` keeping leading and inner empty
    pieces but dropping trailing ones; ``""`` gives ``[""]`` and a string made
    only of separators gives ``[]`` (the rules of Java's ``String.split``)."""
    stripped = F.regexp_replace(text, f"(?:{separator})+$", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator, -1))
    )


def whitespace_tokens(text: Column) -> Column:
    """Lower-case and split at whitespace, as ``ml.feature.Tokenizer`` does."""
    return split_dropping_trailing(F.lower(text), WHITESPACE)


def space_tokens(text: Column) -> Column:
    """Keep case and split at single spaces (U+0020) only."""
    return split_dropping_trailing(text, " ")


def non_empty_space_pieces(text: Column) -> Column:
    """Pieces of ``text`` between single spaces, empty pieces dropped."""
    return F.filter(F.split(text, " ", -1), lambda t: t != "")


def alphabetic_tokens(text: Column) -> Column:
    """Maximal runs of a-z of length two or more in lower-cased text, in order
    with repeats; every other character ends a run."""
    return F.regexp_extract_all(F.lower(text), F.lit(ALPHABETIC_RUN), 0)


def drop_words(tokens: Column, words: Iterable[str]) -> Column:
    """Remove every token equal to one of ``words`` (exact match), keeping
    order and repeats. Catalyst turns the membership test into a hash set."""
    words = sorted(set(words))
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def word_ngrams(tokens: Column, n: int = 2) -> Column:
    """Every run of ``n`` consecutive tokens joined by one space; fewer than
    ``n`` tokens give an empty array."""
    if n < 1:
        raise ValueError("n must be at least 1")

    def runs(t: Column) -> Column:
        count = F.size(t) - (n - 1)
        starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
            F.array().cast("array<int>")
        )
        return F.transform(starts, lambda i: F.array_join(F.slice(t, i + 1, n), " "))

    # As a lambda's argument, ``tokens`` is computed once for a row, not once for each run.
    return F.get(F.transform(F.array(tokens), runs), 0)
