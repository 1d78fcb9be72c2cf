"""Document toxicity scoring based on clauses matched by a finite-state grammar.

The grammar (see `grammar`) covers common English insults and threats. Labelled examples are used to
learn additional insults in any language, and to fit a logistic regression on clause weight and text
length. Scores depend only on the text, so scoring requires no shuffle.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sealframe.llm.frames import checkpoint_to_storage, use_small_batches
from sealframe.llm.grammar import WORD_PATTERN, Grammar
from sealframe.operators.tuning import evaluate_once, repartition_if_small
from sealframe.sources.scratch import materialize_and_measure

MAX_EXAMPLES = 20_000
MAX_TERMS = 10_000

_CLAUSES_SCHEMA = (
    "array<struct<line: int, kind: string, words: array<string>, weight: double>>"
)

# A term must reach _MIN_ODDS_RATIO to count as an insult. Its weight grows with the log odds ratio
# and is capped at 1, which it reaches at _HIGH_CONFIDENCE_ODDS_RATIO.
_MIN_ODDS_RATIO = 7
_HIGH_CONFIDENCE_ODDS_RATIO = 100

# Rarer terms can never be significant, so they are excluded from the multiple-testing correction.
_MIN_USES = 5

# A stem is a prefix with one of these lengths, shared by at least _MIN_STEM_WORDS distinct words.
# It is dropped if a single longer term accounts for most of its toxic occurrences.
_STEM_LETTERS = range(3, 9)
_MIN_STEM_WORDS = 3
_MAJORITY_FRACTION = 0.8

# Without training data, a text is toxic above a clause weight of about 0.8, regardless of length.
_DEFAULT_COEFFICIENTS = (-4.0, 7.0, 0.0)
_PRIOR_PRECISION = 0.1
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Learned `insults` with their weights, and the logistic regression `coefficients`."""

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = _DEFAULT_COEFFICIENTS

    def clauses(self, text: Column | str) -> Column:
        """Return all clauses matched in a text, or an empty array if the text is null."""
        grammar = Grammar(self.insults)
        data_type = DataType.fromDDL(_CLAUSES_SCHEMA)
        arrow_type = to_arrow_type(data_type)

        @F.arrow_udf(data_type)
        def toxic_clauses(texts: pa.Array) -> pa.Array:
            return pa.array(
                [list(grammar.clauses(t.as_py() or "")) for t in texts], arrow_type
            )

        return toxic_clauses(F.make_valid_utf8(text))

    def features(self, text: Column | str) -> list[Column]:
        """Return the feature columns: intercept, log clause weight and log text length."""
        weight = F.aggregate(
            self.clauses(text)["weight"], F.lit(0.0), lambda acc, x: acc + x
        )
        return [
            F.lit(1.0),
            F.log1p(weight),
            F.log1p(F.zeroifnull(F.octet_length(text)) / 1000),
        ]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic."""
        logit = sum(
            coef * feature
            for coef, feature in zip(self.coefficients, self.features(text))
        )
        return 1 / (1 + F.exp(-logit))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on the documents whose id has a `toxic` label of 0 or 1.

    At most `max_examples` labelled ids are sampled by hash, and at most `max_terms` insults are
    learned; these limits bound the data that is broadcast and collected. Labels with a null id or
    value are ignored, and ids with conflicting labels are treated as toxic. If an id has multiple
    texts, the lexicographic maximum is used. Return the default model if either class is missing.
    """
    sampled_labels = (
        labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int"))
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    labelled = texts.join(F.broadcast(sampled_labels), "id").groupBy("id", "toxic")
    examples = repartition_if_small(
        checkpoint_to_storage(labelled.agg(F.max("text").alias("text")))
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()

    insults = _learn_insults(examples, max_terms)
    use_small_batches(docs.sparkSession)
    features_df = examples.select("toxic", *ToxicityModel(insults).features("text"))
    training_data = np.array(sorted(features_df.collect()))
    return ToxicityModel(
        insults, _logistic_regression(training_data[:, 1:], training_data[:, 0])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace a `score` column with each row's toxicity, between 0 and 1.

    Each row is scored independently on its full text, so ids, ties and duplicates have no effect.
    Null texts get the same low score as empty ones. Empty input returns an empty result.
    """
    use_small_batches(docs.sparkSession)
    return repartition_if_small(docs).withColumn("score", model.score(text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, preserving all columns."""
    use_small_batches(docs.sparkSession)
    score = model.score(text_column).alias("score")
    scored = repartition_if_small(docs).select(F.struct("*").alias("row"), score)
    return (
        evaluate_once(scored, "score").where(F.col("score") < threshold).select("row.*")
    )


def _learn_insults(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return weights for the words and stems significantly associated with toxic texts."""
    word_counts = checkpoint_to_storage(_count_word_uses(examples))
    total_uses, toxic_uses = word_counts.agg(F.sum("uses"), F.sum("toxic")).first()
    term_counts, num_tests = materialize_and_measure(
        _count_term_uses(word_counts), F.count("*")
    )
    if not num_tests or toxic_uses in (0, total_uses):
        return {}
    base_rate = toxic_uses / total_uses
    odds_ratio = F.expr("toxic / (uses - toxic + 0.5D)") * (1 - base_rate) / base_rate
    # Correct for multiple testing: the top neutral term would score about log(num_tests) by chance.
    llr = _log_likelihood_ratio(F.col("toxic"), F.col("uses"), base_rate)
    top_terms = (
        term_counts.where((odds_ratio >= _MIN_ODDS_RATIO) & (llr > math.log(num_tests)))
        .orderBy(llr.desc(), "term")
        .select(
            "term",
            "toxic",
            F.least(F.log(float(_HIGH_CONFIDENCE_ODDS_RATIO), odds_ratio), F.lit(1.0)),
        )
        .take(max_terms)
    )
    max_child_counts = Counter()
    for term, count, _ in top_terms:
        for stem in {
            f"{term.removesuffix('*')[:length]}*" for length in _STEM_LETTERS
        } - {term}:
            max_child_counts[stem] = max(max_child_counts[stem], count)
    return {
        term: weight
        for term, count, weight in top_terms
        if max_child_counts[term] < _MAJORITY_FRACTION * count
    }


def _count_term_uses(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by `term`, which is either a whole word or a prefix ending in `*`."""
    stem_exprs = (
        f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in _STEM_LETTERS
    )
    return (
        word_counts.withColumn(
            "term", F.expr(f"explode(array(word, {', '.join(stem_exprs)}))")
        )
        .where("term IS NOT NULL")
        .groupBy("term")
        .agg(
            *(F.sum(name).alias(name) for name in ("uses", "toxic")),
            F.count("*").alias("forms"),
        )
        .where(
            f"uses >= {_MIN_USES} AND (forms >= {_MIN_STEM_WORDS} OR NOT endswith(term, '*'))"
        )
    )


def _count_word_uses(examples: DataFrame) -> DataFrame:
    """Count occurrences of each `word` overall (`uses`) and in toxic texts (`toxic`).

    Occurrences are deduplicated per text, then by the following word. This keeps repetition within
    a text and duplicate texts from making a word look toxic.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    bigrams_sql = "zip_with(words, slice(words, 2, size(words)), (word, next) -> (word, hash(next)))"
    return (
        evaluate_once(examples.repartition("id").withColumn("words", words), "words")
        .selectExpr("id", "toxic", f"inline({bigrams_sql}) AS (word, context)")
        .groupBy("id", "toxic", "word")
        .agg(F.min("context").alias("context"))
        .select("word", "context", "toxic")
        .distinct()
        .groupBy("word")
        .agg(F.count("*").alias("uses"), F.sum("toxic").alias("toxic"))
    )


def _log_likelihood_ratio(
    successes: Column, trials: Column, base_rate: float
) -> Column:
    """Return the binomial log-likelihood ratio of the observed success rate against `base_rate`."""
    outcomes = ((successes, base_rate), (trials - successes, 1 - base_rate))
    return sum(
        F.zeroifnull(count * F.ln(count / trials / rate)) for count, rate in outcomes
    )


def _logistic_regression(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit using Newton's method with clipped steps and a Gaussian prior centred on the defaults."""
    prior = coefficients = np.array(_DEFAULT_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        scores = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (scores - labels) + _PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = (features.T * scores * (1 - scores)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)), gradient
        )
        coefficients = coefficients - step / max(1.0, np.linalg.norm(step))
    return tuple(coefficients.tolist())
