"""Learn a lexicon of abusive words and stems from labelled documents in any language.

A *term* is a word, or a stem followed by ``*``. A term is selected if it is more skewed towards toxic documents than
chance would explain, given the vocabulary size. Duplicates of one toxic document would make all its words look
abusive, so a term's count is capped by its number of distinct neighbouring words on each side.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_prepend,
    arrays_zip,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    struct,
    when,
)

from tidewatt.llm.abuse_grammar import INSULT, SLIGHT
from tidewatt.sources.workspace import Scratch

# Matches letters, combining marks and an inner apostrophe. Behaves the same in Java and the regex package.
LETTERS = r"[\p{L}\p{M}]+(?:'[\p{L}\p{M}]+)?"
STEM_LENGTHS = range(3, 10)

# Priors: the expected number of abusive terms, and the factor by which being abusive raises a term's odds of
# appearing in a toxic document.
_EXPECTED_TERMS, _ODDS_RATIO = 10, 50
# Minimum normalized lift (0 = baseline toxic rate, 1 = always toxic) for a term to be an insult rather than a slight.
_INSULT_LIFT = 0.8
# Words sharing a stem are bursty, so support is capped at 1 for the first document plus this for each additional one.
_MAX_USES_PER_DOCUMENT = 4


def learn_terms(labelled_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Learn each abusive ``term``, its ``word_class`` and log-odds ``evidence`` from ``text`` and ``toxic`` labels."""
    normalized = replace(lower("text"), lit("’"), lit("'"))
    docs = labelled_df.select(
        "doc_id",
        "toxic",
        regexp_extract_all(normalized, lit(LETTERS), 0).alias("words"),
    )
    vocabulary = scratch.store(
        docs.select("toxic", explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(
            count_if("toxic").alias("n_toxic"), count_if(~col("toxic")).alias("n_clean")
        )
    )
    n_words, n_toxic, n_clean = (
        vocabulary.selectExpr("count(*)", "sum(n_toxic)", "sum(n_clean)")
        .fillna(0)
        .first()
    )
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)

    def log_odds(toxic_count: Column, clean_count: Column) -> Column:
        per_document = -math.log(1 + base_rate * (_ODDS_RATIO - 1))
        prior = -math.log(1 + n_words / _EXPECTED_TERMS)
        return (
            prior
            + toxic_count * math.log(_ODDS_RATIO)
            + (toxic_count + clean_count) * per_document
        )

    words = vocabulary.filter(log_odds(col("n_toxic"), col("n_clean")) > 0).selectExpr(
        "word AS term", "n_clean"
    )
    stems = _aggregate_stem_counts(vocabulary).filter(
        log_odds(col("other_toxic"), col("other_clean")) > 0
    )
    candidates = scratch.store(words.unionByName(stems.select("term", "n_clean")))
    word_terms = vocabulary.filter("n_toxic > 0").select(
        "word", explode(_extract_terms(col("word"))).alias("term")
    )
    term_support = _with_support(
        docs.filter("toxic"), scratch.store(word_terms.join(candidates, "term"))
    )

    support = col("support")
    clean_count = col("n_clean")
    lift = (support / (support + clean_count + 1) - base_rate) / (1 - base_rate)
    word_class = (
        when(lift >= _INSULT_LIFT, INSULT).otherwise(SLIGHT).alias("word_class")
    )
    return term_support.select(
        "term", word_class, log_odds(support, clean_count).alias("evidence")
    ).filter("evidence > 0")


def _extract_stems(word: Column) -> Column:
    """Return a word's stems, each with its next letter. Only proper prefixes count, as a bare stem may be harmless."""

    def extract_stem(length: int) -> Column:
        term = concat(word.substr(1, length), lit("*"))
        next_letter = word.substr(length + 1, 1)
        return when(
            F.length(word) > length,
            struct(term.alias("term"), next_letter.alias("next")),
        )

    return array_compact(array(*map(extract_stem, STEM_LENGTHS)))


def _extract_terms(word: Column) -> Column:
    return array_append(_extract_stems(word)["term"], word)


def _aggregate_stem_counts(vocabulary: DataFrame) -> DataFrame:
    """Sum each stem's ``n_clean`` and its counts without the most toxic next letter, which a longer term can cover."""
    branch_counts = (
        vocabulary.select("n_toxic", "n_clean", inline(_extract_stems(col("word"))))
        .groupBy("term", "next")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
    )
    most_toxic = F.max(struct("n_toxic", (-col("n_clean")).alias("less_clean")))
    return branch_counts.groupBy("term").agg(
        F.sum("n_clean").alias("n_clean"),
        (F.sum("n_toxic") - most_toxic["n_toxic"]).alias("other_toxic"),
        (F.sum("n_clean") + most_toxic["less_clean"]).alias("other_clean"),
    )


def _with_support(toxic_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each candidate's ``support``: its count in toxic documents, capped to discount duplicates and bursts."""
    left = array_prepend("words", lit(""))
    right = F.slice(array_append("words", ""), 2, size("words"))
    trigrams = toxic_docs.select(
        "doc_id",
        inline(arrays_zip(left, "words", right)).alias("left", "word", "right"),
    )
    burst_cap = 1 + _MAX_USES_PER_DOCUMENT * (count_distinct("doc_id") - 1)
    counts = [
        count_distinct("doc_id", "word"),
        count_distinct("left"),
        count_distinct("right"),
        burst_cap,
    ]
    return (
        trigrams.join(candidates, "word")
        .groupBy("term", "n_clean")
        .agg(least(*counts).alias("support"))
    )
