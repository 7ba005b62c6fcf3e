"""Vocabulary statistics: document frequency, term counts, profiles and
pruning of terms that are too rare or too common.

Term statistics are aggregations keyed by the term. Each one explodes a
per-row array that is already de-duplicated or pre-counted inside the row, so
Spark's map-side partial aggregation collapses frequent terms before the
shuffle; a term that occurs in every document costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.porter import stem
from lexiflow.functions.time import utc_day
from lexiflow.functions.text import alphabetic_tokens, non_empty_space_pieces, normalise
from lexiflow.operators.cleaning import comment_stems
from lexiflow.operators.combine import attach_totals
from lexiflow.operators.skew import semi_join_split_hot


def distinct_terms(documents: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's distinct raw terms: punctuation deleted, case kept,
    split at single spaces, empty pieces dropped, in sorted order. Columns:
    key, terms, n_terms."""
    terms = F.array_sort(F.array_distinct(non_empty_space_pieces(normalise(F.col(text_col), lower=False))))
    return documents.select(key, terms.alias("terms")).withColumn(
        "n_terms", F.size("terms").cast("long")
    )


def document_frequency(term_sets: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Number of rows whose term set holds each term. Columns: term, df."""
    return (
        term_sets.select(F.explode(F.array_distinct(terms_col)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def out_of_band(frequencies: DataFrame, min_df: int = 2, max_df: int = 23000) -> DataFrame:
    """Terms with ``df < min_df`` (side ``rare``) or ``df > max_df``
    (``common``); a term exactly on a bound is kept in band."""
    side = F.when(F.col("df") < min_df, F.lit("rare")).when(F.col("df") > max_df, F.lit("common"))
    return frequencies.select("term", "df", side.alias("side")).where(F.col("side").isNotNull())


def band_report(documents: DataFrame, min_df: int = 2, max_df: int = 23000, text_col: str = "text") -> DataFrame:
    """The vocabulary profile of a tree, counted per line: each text is cut
    at LF, CR or CRLF, each line normalised with case kept, and a term counts
    once per line. One row: n_documents, n_terms, n_out_of_band."""
    lines = documents.select(F.explode(F.split(F.col(text_col), "\r\n|\r|\n", -1)).alias("line"))
    per_line = lines.select(
        F.array_distinct(non_empty_space_pieces(normalise(F.col("line"), lower=False))).alias("terms")
    )
    freq = document_frequency(per_line)
    stats = freq.agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.count(F.when((F.col("df") < min_df) | (F.col("df") > max_df), True)).alias("n_out_of_band"),
    )
    n_docs = documents.agg(F.count(F.lit(1)).alias("n_documents"))
    return attach_totals(n_docs, stats).select("n_documents", "n_terms", "n_out_of_band")


def term_counts(lines: DataFrame, text_col: str = "comments") -> DataFrame:
    """Occurrences (``n``) and holding lines (``n_lines``) of every term,
    terms being the non-empty pieces between single spaces, case kept.

    One explode per line of its tokens tagged as occurrences plus its distinct
    tokens tagged as holders, and one aggregation."""
    pieces = non_empty_space_pieces(F.col(text_col))
    tagged = F.concat(
        F.transform(pieces, lambda t: F.struct(t.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("h"))),
        F.transform(
            F.array_distinct(pieces),
            lambda t: F.struct(t.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("h")),
        ),
    )
    return (
        lines.select(F.inline(tagged))
        .groupBy("term")
        .agg(F.sum("o").cast("long").alias("n"), F.sum("h").cast("long").alias("n_lines"))
    )


def vocabulary_size(lines: DataFrame, text_col: str = "comments") -> DataFrame:
    """One row: n_lines, n_tokens (term occurrences) and n_terms (distinct)."""
    pieces = non_empty_space_pieces(F.col(text_col))
    exploded = lines.select(F.posexplode_outer(pieces).alias("pos", "term"))
    return exploded.agg(
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, True)).alias("n_lines"),
        F.count("term").alias("n_tokens"),
        F.count_distinct("term").alias("n_terms"),
    )


def corpus_profile(cleaned: DataFrame) -> DataFrame:
    """Documents, stem tokens and distinct stems per class folder, plus a
    total row (class_dir null) whose distinct count is that of the union."""
    stems = comment_stems(F.col("comments"))
    docs = cleaned.rollup("class_dir").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.coalesce(F.sum(F.size(stems)), F.lit(0)).cast("long").alias("n_tokens"),
    )
    distinct_per_class = cleaned.select(
        "class_dir", F.explode(F.array_distinct(stems)).alias("stem")
    ).distinct()
    by_class = distinct_per_class.rollup("class_dir").agg(
        F.count_distinct("stem").alias("n_distinct_stems")
    )
    return (
        docs.join(by_class, docs["class_dir"].eqNullSafe(by_class["class_dir"]), "left")
        .select(
            docs["class_dir"],
            "n_documents",
            "n_tokens",
            F.coalesce("n_distinct_stems", F.lit(0)).cast("long").alias("n_distinct_stems"),
        )
    )


def stem_vocabulary(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Every distinct alphabetic token of the corpus once, with its stem and
    number of occurrences. The stemmer runs on distinct terms only."""
    counts = (
        documents.select(F.explode(alphabetic_tokens(F.col(text_col))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
    )
    return counts.select("term", stem(F.col("term")).alias("stem"), "n_occurrences")


def prune_out_of_band(cleaned: DataFrame, min_df: int = 2, max_df: int = 23000, key: str = "doc_id") -> DataFrame:
    """Remove from every document's comments the stems whose document
    frequency is outside ``[min_df, max_df]``; no document is dropped.

    The in-band test needs each stem's frequency, so stems are exploded with
    their position, matched against the in-band stems and regrouped by
    document in their original order. Very common stems are matched by a
    broadcast join so their rows never converge on one task (see
    :func:`~lexiflow.operators.skew.semi_join_split_hot`).
    """
    stems = comment_stems(F.col("comments"))
    tagged = F.concat(
        F.transform(stems, lambda t: F.struct(t.alias("stem"), F.lit(1).alias("o"), F.lit(0).alias("h"))),
        F.transform(F.array_distinct(stems), lambda t: F.struct(t.alias("stem"), F.lit(0).alias("o"), F.lit(1).alias("h"))),
    )
    stats = (
        cleaned.select(F.inline(tagged))
        .groupBy("stem")
        .agg(F.sum("o").alias("n"), F.sum("h").alias("df"))
        .select("stem", "n", F.col("df").between(min_df, max_df).alias("wanted"))
    )
    exploded = cleaned.select(key, F.posexplode(stems).alias("pos", "stem"))
    kept = semi_join_split_hot(exploded, stats, "stem")
    regrouped = kept.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "stem"))).alias("_k"))
    return (
        cleaned.join(regrouped, key, "left")
        .select(
            key,
            F.coalesce(F.array_join(F.transform("_k", lambda s: s["stem"]), " "), F.lit("")).alias("comments"),
            "label",
        )
    )


def document_frequency_of_stems(cleaned: DataFrame) -> DataFrame:
    """Documents holding each stem of cleaned text. Columns: stem, df."""
    return document_frequency(
        cleaned.select(comment_stems(F.col("comments")).alias("terms"))
    ).withColumnRenamed("term", "stem")


def frequent_stems(cleaned: DataFrame, share: float = 0.01) -> DataFrame:
    """Stems held by at least ``share`` of the documents, with their
    document frequency. Counts are exact (an exact count is within any
    stated error); candidates below the threshold are filtered after the
    map-side combined aggregation."""
    n_docs = cleaned.agg(F.count(F.lit(1)).alias("n"))
    freq = document_frequency_of_stems(cleaned)
    return (
        attach_totals(freq, n_docs)
        .where(F.col("df") >= F.lit(share) * F.col("n"))
        .select("stem", F.col("df").alias("df_estimate"))
    )


def approx_vocabulary_size(
    cleaned: DataFrame, prepared: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Distinct stems of the cleaned corpus and distinct terms of the prepared
    corpus estimated with HyperLogLog++ in one aggregation, with exact row
    counts. ``rsd`` is the relative standard deviation of the estimates."""
    review = cleaned.select(F.lit(0).alias("src"), comment_stems(F.col("comments")).alias("t"))
    prep = prepared.select(F.lit(1).alias("src"), non_empty_space_pieces(F.col("comments")).alias("t"))
    # posexplode_outer keeps one row for an empty array, so counting the
    # first position (or the null one) counts the input rows in the same pass.
    exploded = review.unionByName(prep).select("src", F.posexplode_outer("t").alias("pos", "term"))
    joined = exploded.groupBy("src").agg(
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, True)).alias("rows"),
        F.approx_count_distinct("term", rsd).alias("est"),
    )
    return joined.agg(
        F.max(F.when(F.col("src") == 0, F.col("est"))).cast("long").alias("review_terms_estimate"),
        F.max(F.when(F.col("src") == 1, F.col("est"))).cast("long").alias("prepared_terms_estimate"),
        F.max(F.when(F.col("src") == 0, F.col("rows"))).cast("long").alias("n_review_documents"),
        F.max(F.when(F.col("src") == 1, F.col("rows"))).cast("long").alias("n_prepared_lines"),
    )


def stem_by_vocabulary(documents: DataFrame, tokens: str = "tokens", key: str = "doc_id") -> DataFrame:
    """Replace every token of the ``tokens`` arrays by its stem, stemming each
    distinct term once.

    Tokens are exploded with their position, the distinct terms are stemmed
    once, the stems are joined back (frequent terms by broadcast, see
    :func:`~lexiflow.operators.skew.lookup_split_hot`) and each document's
    stems are regrouped in position order. On natural text, where the
    vocabulary is far smaller than the token count, this stems a small
    fraction of the strings that a per-token stemmer would. Documents
    without tokens keep an empty array. Adds ``stems``.
    """
    from lexiflow.operators.skew import lookup_split_hot

    exploded = documents.select(key, F.posexplode(tokens).alias("_pos", "term"))
    counts = exploded.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    stems = counts.select("term", stem(F.col("term")).alias("stem"))
    joined = lookup_split_hot(exploded, stems, "term", counts)
    regrouped = joined.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_pos", "stem"))).alias("_s"))
    return documents.join(regrouped, key, "left").withColumn(
        "stems", F.coalesce(F.transform("_s", lambda s: s["stem"]), F.array().cast("array<string>"))
    ).drop("_s")


def vocabulary_drift(cleaned: DataFrame, time_col: str = "modified_at") -> DataFrame:
    """Per UTC day of ``time_col``: n_documents, n_stems (distinct stems used
    that day), n_new_stems (stems whose first day in the corpus is that day)
    and new_share = n_new_stems / n_stems (0 for a day without stems).

    Stems are first reduced to distinct (stem, day) pairs, so a stem
    contributes at most one row per day to the join with its first day and
    no stem can skew it.
    """
    day = utc_day(F.col(time_col))
    pairs = cleaned.select(day.alias("day"), F.explode(F.array_distinct(comment_stems(F.col("comments")))).alias("stem")).distinct()
    first = pairs.groupBy("stem").agg(F.min("day").alias("first_day"))
    per_day = pairs.join(first, "stem").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_stems"),
        F.count(F.when(F.col("day") == F.col("first_day"), True)).alias("n_new_stems"),
    )
    docs = cleaned.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n_documents"))
    return docs.join(per_day, "day", "left").select(
        "day",
        "n_documents",
        F.coalesce("n_stems", F.lit(0)).alias("n_stems"),
        F.coalesce("n_new_stems", F.lit(0)).alias("n_new_stems"),
        F.when(F.col("n_stems") > 0, F.col("n_new_stems") / F.col("n_stems")).otherwise(F.lit(0.0)).alias("new_share"),
    )
