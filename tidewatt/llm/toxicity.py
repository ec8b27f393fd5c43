"""Score documents for toxicity by matching their clauses against a weighted abuse grammar.

Words are only used as input symbols for the grammar. Labels are used to learn additional abusive terms, the grammar
weights, and the calibration from clause scores to a document probability. Scoring is one pass with no shuffle of text.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import repeat

import pyarrow as pa
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    flatten,
    greatest,
    lit,
    log1p,
    make_valid_utf8,
    shiftrightunsigned,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatt.llm import abuse_grammar as grammar
from tidewatt.llm.abuse_grammar import GrammarWeights
from tidewatt.llm.abuse_lexicon import LETTERS, learn_terms
from tidewatt.llm.abuse_words import (
    LANGUAGES,
    PUNCTUATION,
    Language,
    build_token_classifier,
)
from tidewatt.llm.batches import split_batches_by_bytes
from tidewatt.llm.rows import stepwise, texts_by_id, broadcast_if_small
from tidewatt.llm.transducers import EPSILON, ArcTable

log = logging.getLogger(__name__)

_TOKEN_PATTERN = f"{LETTERS}|[{''.join(PUNCTUATION.values())}]"
_CLAUSES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, "
    "clauses array<struct<start: int, end: int, patterns: array<string>, score: double>>"
)
# Prior strength: each default weight counts as this many labelled attacks.
_PRIOR_ATTACKS = 5
_SCALING_ITERATIONS = 20
_ATTACK_CLASSES = {grammar.INSULT, grammar.SLIGHT, grammar.HARM}


@dataclass(frozen=True)
class ToxicityModel:
    """Word classes of the learned ``terms``, grammar ``weights``, and the ``calibration`` intercept and coefficients.

    The default model uses only the lexicons of its ``languages`` and scores a document by its maximum clause score.
    """

    terms: Mapping[str, str] = field(default_factory=dict)
    weights: GrammarWeights = GrammarWeights()
    calibration: tuple[float, ...] = ()
    languages: Sequence[Language] = LANGUAGES

    def __post_init__(self):
        if (
            unknown_classes := set(self.terms.values())
            .union(*self.languages)
            .difference(grammar.ALPHABET)
        ):
            raise ValueError(
                f"the grammar has no word classes {sorted(unknown_classes)}"
            )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    max_terms: int = 100_000,
    languages: Sequence[Language] = LANGUAGES,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 1 or 0 in ``labels``.

    Duplicate labels resolve to the maximum. At most ``max_labelled`` labels are used, sampled by a hash of the id, and
    the model keeps the top ``max_terms`` terms by evidence. Unless both toxic and clean documents are present, an
    untrained model is returned.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    deduped_labels = labels_by_doc.agg(
        bool_or(col("toxic").cast("int") == 1).alias("toxic")
    )
    with stepwise(documents.sparkSession) as scratch:
        sampled_labels = broadcast_if_small(
            scratch.store(_sample_labels(scratch.store(deduped_labels), max_labelled))
        )
        texts = texts_by_id(documents).withColumn(
            "text", make_valid_utf8(col("text").cast("string"))
        )
        labelled = scratch.store(texts.join(sampled_labels, "doc_id"))
        toxic_rate = labelled.selectExpr("nvl(avg(int(toxic)), 0)").first()[0]
        if not 0 < toxic_rate < 1:
            log.warning(
                "the labels do not show both toxic and clean documents, so the plain grammar is used"
            )
            return ToxicityModel(languages=languages)
        terms = (
            learn_terms(labelled, scratch)
            .orderBy(desc("evidence"), "term")
            .limit(max_terms)
        )
        model = ToxicityModel(
            dict(terms.select("term", "word_class").collect()), languages=languages
        )
        model = replace(
            model,
            weights=_fit_weights(
                toxic_clauses(labelled, model).join(sampled_labels, "doc_id"),
                toxic_rate,
            ),
        )
        matched = toxic_clauses(labelled, model).join(sampled_labels, "doc_id")
        return replace(
            model,
            calibration=_calibrate(
                scratch.store(
                    matched.select("toxic", _summarize_clause_scores().alias("x"))
                )
            ),
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` in [0, 1], ``predicted`` (1 if score >= 0.5) and :func:`toxic_clauses`.

    The score depends only on the text, from which the language is detected. Null and empty texts get the same score as
    any other text with no matching clause.
    """
    matched = toxic_clauses(documents, model).withColumn(
        "x", _summarize_clause_scores()
    )
    score = col("x")[0]
    if model.calibration:
        intercept, *coefs = model.calibration
        score = 1 / (
            1
            + exp(-sum((coef * col("x")[i] for i, coef in enumerate(coefs)), intercept))
        )
    return matched.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "clauses",
    )


def toxic_clauses(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_tokens`` and the ``clauses`` in which the grammar matches an attack.

    Each clause has ``start`` and ``end`` offsets in code points, the matched attack ``patterns``, and a ``score``: the
    probability that at least one of its attacks is abusive. Texts are never truncated, and null is treated as empty.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are
    ignored. Empty input returns an empty result.
    """
    schema = StructType.fromDDL(_CLAUSES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    arcs = grammar.build_abuse_grammar(model.weights)
    classify_tokens = build_token_classifier(model.languages, dict(model.terms))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = regex.compile(_TOKEN_PATTERN)
        for batch in split_batches_by_bytes(batches):
            n_tokens, clauses = [], []
            for raw in batch["text"].to_pylist():
                # Dotted I is the only letter whose length changes when lowercased, so replacing it preserves offsets.
                text = (
                    raw.decode(errors="replace")
                    .replace("’", "'")
                    .replace("İ", "I")
                    .lower()
                )
                tokens = tokenizer.findall(text, concurrent=False)
                token_classes = classify_tokens(set(tokens))
                n_tokens.append(len(tokens))
                if _ATTACK_CLASSES.isdisjoint(token_classes.values()):
                    clauses.append([])
                else:
                    symbols = [
                        *map(token_classes.get, tokens, repeat(grammar.WORD)),
                        grammar.BREAK,
                    ]
                    offsets = map(
                        regex.Match.start,
                        tokenizer.finditer(f"{text}\n", concurrent=False),
                    )
                    clauses.append(list(_match_clauses(symbols, offsets, arcs)))
            yield pa.record_batch([batch["doc_id"], n_tokens, clauses], arrow_schema)

    return texts_by_id(documents).mapInArrow(scan_batches, schema)


def _match_clauses(
    symbols: Iterable[str], offsets: Iterable[int], arcs: ArcTable
) -> Iterator[tuple]:
    state, start, attacks, weight = 0, None, [], 1.0
    for symbol, offset in zip(symbols, offsets, strict=True):
        state, outputs = arcs[state][symbol]
        start = offset if start is None else start
        for output, factor in outputs:
            weight *= factor
            if output != EPSILON:
                attacks.append((output, weight))
                weight = 1.0
        if symbol in grammar.CLAUSE_ENDS:
            if attacks:
                patterns = sorted({attack.removeprefix("!") for attack, _ in attacks})
                yield start, offset, patterns, 1 - math.prod(
                    1 - probability for _, probability in attacks
                )
            start, attacks = None, []


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` labels with the lowest id hashes, pre-filtering to keep the sort small."""
    unit_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    return (
        labels.where(unit_hash * labels.count() <= 2 * sample_size + 100)
        .orderBy(unit_hash, "doc_id")
        .limit(sample_size)
    )


def _fit_weights(matched: DataFrame, toxic_rate: float) -> GrammarWeights:
    """Fit weights by iterative scaling, so each pattern's weight product estimates its toxicity above the base rate."""
    attacks = matched.select(
        "toxic", explode(array_distinct(flatten("clauses.patterns"))).alias("pattern")
    )
    excess_toxic = F.sum((col("toxic").cast("int") - toxic_rate) / (1 - toxic_rate))
    pattern_counts = (
        attacks.groupBy(split("pattern", " "))
        .agg(count("*"), F.round(excess_toxic, 6))
        .collect()
    )
    weights = dict(prior := vars(GrammarWeights()))
    for name in [*prior] * _SCALING_ITERATIONS:
        observed = _PRIOR_ATTACKS * prior[name]
        expected = _PRIOR_ATTACKS
        for parts, n_documents, n_excess_toxic in sorted(
            row for row in pattern_counts if name in row[0]
        ):
            observed += max(n_excess_toxic, 0)
            expected += n_documents * math.prod(
                weights[part] for part in parts if part != name
            )
        weights[name] = min(observed / expected, 1.0)
    return GrammarWeights(**weights)


def _summarize_clause_scores() -> Column:
    """Return an array of the max, log total and log density of a document's clause scores, all 0 if nothing matches."""
    scores = col("clauses.score")
    total_score = aggregate(scores, lit(0.0), lambda acc, score: acc + score)
    max_score = coalesce(array_max(scores), lit(0.0))
    return array(
        max_score,
        log1p(total_score),
        log1p(100 * total_score / greatest("n_tokens", lit(1))),
    )


def _calibrate(summaries: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression with non-negative coefficients, so that more abuse never lowers a score."""
    train_df = summaries.select(
        col("toxic").cast("double").alias("label"),
        array_to_vector("x").alias("features"),
    )
    lower_bounds = Matrices.dense(1, 3, [0, 0, 0])
    model = LogisticRegression(
        regParam=1e-4, maxIter=25, lowerBoundsOnCoefficients=lower_bounds
    ).fit(train_df)
    return model.intercept, *model.coefficients.toArray().tolist()
