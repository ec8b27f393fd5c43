"""Score document quality by weak supervision, weighting each rule's vote by its estimated accuracy.

No rule has a veto. An isolated negative vote is outweighed, while negative votes that co-occur across the corpus
reject a document.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide, when

from tidewatt.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tidewatt.llm.rows import deduplicate_by_key, stepwise, broadcast_if_small
from tidewatt.llm.text_measures import compute_text_stats
from tidewatt.sources.workspace import materialize

log = logging.getLogger(__name__)

# The model is fitted to vote pattern counts, and n rules can produce up to 3^n patterns.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes good if its metric is within ``good`` and bad if it is outside ``tolerable``.

    It abstains otherwise, including when the metric is null. ``figure`` computes the metric from the struct returned
    by :func:`compute_text_stats`.
    """

    name: str
    figure: Callable[[Column], Column]
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, measures: Column) -> Column:
        """Return 1 for good, -1 for bad or 0 to abstain."""
        metric = self.figure(measures)
        return (
            when(metric.between(*self.good), GOOD)
            .when(~metric.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


def ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    """Return a metric function that divides one count by another."""
    return lambda measures: try_divide(measures[numerator], measures[denominator])


def _lexical_diversity(measures: Column) -> Column:
    """Compute Herdan's C, which is much less sensitive to text length than the plain type-token ratio."""
    return try_divide(F.log(measures["n_distinct_words"]), F.log(measures["n_words"]))


RULES = (
    Rule(
        "length",
        lambda measures: measures["n_words"],
        good=(50, inf),
        tolerable=(10, inf),
    ),
    Rule(
        "word_length",
        ratio("word_chars", "n_words"),
        good=(3.5, 7),
        tolerable=(2.5, 10),
    ),
    Rule("symbols", ratio("n_symbols", "n_words"), good=(0, 0.03), tolerable=(0, 0.1)),
    Rule(
        "letters", ratio("n_letters", "word_chars"), good=(0.9, 1), tolerable=(0.75, 1)
    ),
    Rule(
        "letterless_words",
        ratio("n_letterless_words", "n_words"),
        good=(0, 0.1),
        tolerable=(0, 0.2),
    ),
    Rule(
        "capitals", ratio("n_capitals", "n_letters"), good=(0, 0.15), tolerable=(0, 0.4)
    ),
    Rule(
        "sentence_marks",
        ratio("n_stops", "n_words"),
        good=(0.02, 0.25),
        tolerable=(0.005, 0.5),
    ),
    Rule(
        "closed_lines",
        ratio("n_closed_lines", "n_lines"),
        good=(0.6, 1),
        tolerable=(0.12, 1),
    ),
    Rule(
        "repeated_lines",
        ratio("n_dup_lines", "n_lines"),
        good=(0, 0.15),
        tolerable=(0, 0.4),
    ),
    Rule(
        "repeated_words",
        ratio("n_repeat_words", "n_words"),
        good=(0, 0.1),
        tolerable=(0, 0.2),
    ),
    Rule("variety", _lexical_diversity, good=(0.85, 1), tolerable=(0.78, 1)),
)


def score_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return one row per document with its ``doc_id``, text statistics, rule ``votes``, ``quality`` and ``kept`` flag.

    ``quality`` is the posterior probability that the document is good. A document is kept if ``quality`` is at least
    ``min_probability`` and ``base_failed`` is false. ``base_failed`` flags texts with fewer than ten words or more
    than 20% of their words in repeated runs, so null and empty texts are never kept.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text. Other columns are
    ignored. Empty input returns an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    with stepwise(documents.sparkSession) as scratch:
        text_stats = scratch.store(
            texts.select("doc_id", compute_text_stats(col("text")).alias("measures"))
        )
        votes = struct(*(rule.vote(col("measures")).alias(rule.name) for rule in rules))
        doc_votes = text_stats.select("doc_id", "measures.*", votes.alias("votes"))
        quality = estimate_rule_accuracies(doc_votes).posterior(
            [col("votes")[rule.name] for rule in rules]
        )
        base_failed = expr("n_words < 10 OR 5 * n_repeat_words > n_words")
        scored = doc_votes.withColumns({"quality": quality, "base_failed": base_failed})
        return materialize(
            scored.withColumn(
                "kept", ~col("base_failed") & (col("quality") >= min_probability)
            )
        )


def estimate_rule_accuracies(doc_votes: DataFrame) -> LabelModel:
    """Fit a label model to the ``votes`` column of a DataFrame, such as the output of :func:`score_quality`."""
    pattern_counts = {
        tuple(votes): count
        for votes, count in doc_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(doc_votes.schema["votes"].dataType))
    log.log(logging.INFO if model.converged else logging.WARNING, "fitted %s", model)
    return model


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents that :func:`score_quality` marks as ``kept``, with all input columns."""
    rejected = (
        score_quality(documents, rules, min_probability)
        .filter("NOT kept")
        .select("doc_id")
    )
    return deduplicate_by_key(documents, "doc_id", "text").join(
        broadcast_if_small(rejected), "doc_id", "left_anti"
    )
