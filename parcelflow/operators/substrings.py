"""Substring matching against a large table of names, using n-gram equi-joins instead of testing every name.

Each name is indexed by its rarest n-gram, the one shared by the fewest other names. A text can contain the name only
if it contains that n-gram, so joining on a text's n-grams yields a small set of candidates to verify. The texts are
not duplicated for each n-gram: candidates are joined back on the text's hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    exists,
    explode,
    format_string,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

from parcelflow.functions.columns import alias_columns
from parcelflow.operators.skew import join_skewed
from parcelflow.sources.files import materialize

NGRAM_LENGTH = 5


def with_substring_matches(
    df: DataFrame, texts: list[Column], entries: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``, an array of the distinct ``entries`` whose ``name`` occurs in any of a row's ``texts``.

    Matching is exact and case-sensitive. A null text matches nothing, and an empty name matches any non-null text.
    A name shorter than ``NGRAM_LENGTH`` is used as its own n-gram.
    """
    index = materialize(_index_by_rarest_ngram(entries))
    lengths = [
        length for (length,) in index.select(F.length("gram")).distinct().collect()
    ] or [NGRAM_LENGTH]
    ngrams = array_distinct(
        concat(
            *(
                _extract_ngrams(text, lit(length))
                for text in texts
                for length in lengths
            )
        )
    )
    hashed = df.withColumn("_texts_hash", xxhash64(*texts))
    ngram_matches = join_skewed(
        hashed.select("_texts_hash", explode(ngrams).alias("gram")), index, "gram"
    )
    candidates = ngram_matches.groupBy("_texts_hash").agg(
        *alias_columns(_candidates="collect_set(entry)")
    )

    def matches_any_text(entry: Column) -> Column:
        return exists(array(*texts), lambda text: text.contains(entry["name"]))

    matches = F.filter(coalesce("_candidates", array()), matches_any_text)
    return (
        join_skewed(hashed, candidates, "_texts_hash", "left")
        .withColumn(output_column, matches)
        .drop(*candidates.columns)
    )


def _index_by_rarest_ngram(entries: DataFrame) -> DataFrame:
    length = least(F.length("name"), lit(NGRAM_LENGTH))
    starts = sequence(lit(1), F.length("name") - length + 1)
    ngrams = array_distinct(
        transform(starts, lambda start: substr("name", start, length))
    )
    entry_ngrams = entries.where("name IS NOT NULL").select(
        struct("*").alias("entry"), explode(ngrams).alias("gram")
    )
    with_counts = join_skewed(
        entry_ngrams, entry_ngrams.groupBy("gram").count(), "gram"
    )
    return with_counts.groupBy("entry").agg(
        *alias_columns(gram="min(struct(count, xxhash64(gram), gram)).gram")
    )


def _extract_ngrams(text: Column, length: Column) -> Column:
    """Extract overlapping n-grams in linear time with a regex lookahead; ``substr`` would rescan the text for each."""
    return regexp_extract_all(
        coalesce(text, lit("")), format_string("(?s)(?=(.{%d}))", length), 1
    )
