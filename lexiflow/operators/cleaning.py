"""Cleaning a review corpus into space-joined Porter stems.

The order of the stages changes the result, so it is fixed:

1. lower-case (Unicode default rules);
2. delete every character that is not a letter, apostrophe or space;
3. split at single spaces and drop stop-list entries (exact match);
4. re-join and cut into runs of a-z of at least two letters;
5. stem every run;
6. drop stems that are themselves stop-list entries;
7. join with single spaces (a document with nothing left keeps its row).

Every stage is a column expression over the document's own row, so the job
is a single narrow projection: no explode, no shuffle, no join. A stop list
larger than :data:`~lexiflow.sources.stop_list.MAX_INLINE_WORDS` entries is
applied with a position-preserving anti-join instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.porter import stem_tokens
from lexiflow.functions.text import alphabetic_tokens, drop_words, normalise, space_tokens
from lexiflow.sources.stop_list import small_word_list


def remove_listed_by_join(
    df: DataFrame, key: str, tokens_col: str, words: DataFrame, word_col: str = "word"
) -> DataFrame:
    """Remove tokens found in a table-sized word list, keeping order and
    repeats, via explode, a join on the token and regroup by ``key``.

    Tokens holding a large share of all rows (common words) are decided by a
    broadcast join so they never converge on one task. Rows whose tokens all
    go (or that had none) keep an empty array.
    """
    from lexiflow.operators.skew import semi_join_split_hot

    exploded = df.select(key, F.posexplode(tokens_col).alias("_pos", "_tok"))
    listed = words.select(F.col(word_col).alias("_tok"), F.lit(True).alias("_listed")).distinct()
    stats = (
        exploded.groupBy("_tok")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(listed, "_tok", "left")
        .select("_tok", "n", F.col("_listed").isNull().alias("wanted"))
    )
    kept = semi_join_split_hot(exploded, stats, "_tok")
    regrouped = kept.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_kept")
    )
    return (
        df.join(regrouped, key, "left")
        .withColumn(
            tokens_col,
            F.coalesce(F.transform("_kept", lambda s: s["_tok"]), F.array().cast("array<string>")),
        )
        .drop("_kept")
    )


def _remove_stop_words(df: DataFrame, key: str, tokens_col: str, stop_words: DataFrame) -> DataFrame:
    words = small_word_list(stop_words)
    if words is not None:
        return df.withColumn(tokens_col, drop_words(F.col(tokens_col), words))
    return remove_listed_by_join(df, key, tokens_col, stop_words)


def stop_filtered_words(normalised: Column, words: list[str]) -> Column:
    """Stage 3: the normalised text split at single spaces without stop words."""
    return drop_words(space_tokens(normalised), words)


def clean_documents(
    documents: DataFrame, stop_words: DataFrame, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``comments`` (the cleaned, stemmed text) to every document row.

    All other columns are carried through unchanged.
    """
    words = small_word_list(stop_words)
    if words is not None:
        pieces = stop_filtered_words(normalise(F.col(text_col)), words)
        runs = alphabetic_tokens(F.array_join(pieces, " "))
        stems = drop_words(stem_tokens(runs), words)
        return documents.withColumn("comments", F.array_join(stems, " "))
    staged = documents.withColumn("_w", space_tokens(normalise(F.col(text_col))))
    staged = remove_listed_by_join(staged, key, "_w", stop_words)
    staged = staged.withColumn("_w", stem_tokens(alphabetic_tokens(F.array_join("_w", " "))))
    staged = remove_listed_by_join(staged, key, "_w", stop_words)
    return staged.withColumn("comments", F.array_join("_w", " ")).drop("_w")


def comment_stems(comments: Column) -> Column:
    """Stems of cleaned text: pieces between single spaces, none for ''."""
    return F.filter(F.split(comments, " ", -1), lambda t: t != "")
