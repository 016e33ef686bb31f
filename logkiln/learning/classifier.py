"""A text classifier based on weighted voting: each phrase (word n-gram) votes for labels it co-occurred with.

The model is a sparse table of (`phrase`, `label`, `weight`), and scoring is a join. Unlike MLlib's classifiers, which
keep a dense labels-by-features matrix in one process, it does not limit the number of labels or the vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions.text import digest, template
from logkiln.operators.evaluation import materialize, measure_stored
from logkiln.operators.skew import join_lookup

MAX_PHRASE_WORDS = 3

# A phrase votes for its most frequent label, and for any other label with at least this share of its occurrences.
MIN_SHARE = 0.1

# Integer weights make sums independent of summation order, so identical texts get identical predictions.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class PhraseClassifier:
    """A classifier over phrases of up to three words, with numbers masked. `votes` holds their label weights."""

    votes: DataFrame

    @classmethod
    def train(
        cls, train_df: DataFrame, text_col: str, label_col: str
    ) -> PhraseClassifier:
        """Train a classifier to predict `label_col` from `text_col`."""
        text_counts = train_df.groupBy(
            _normalise_text(text_col), F.col(label_col).alias("label")
        ).count()
        cooccurrences = (
            _explode_phrases(text_counts)
            .groupBy("phrase", "label")
            .agg(F.expr("sum(count) AS together"))
        )
        phrase_window = "OVER (PARTITION BY phrase)"
        phrase_stats = cooccurrences.selectExpr(
            "*",
            f"sum(together) {phrase_window} AS seen",
            f"max(together) {phrase_window} AS most",
        )
        # Square the surprisal of seeing any other label, so one highly predictive phrase outweighs many weak ones.
        weight_expr = (
            f"ceil({_WEIGHT_SCALE} * pow(ln(1 - together / (seen + 1)), 2)) AS weight"
        )
        frequent_pairs = phrase_stats.filter(
            f"together = most OR together >= {MIN_SHARE} * seen"
        )
        return cls(frequent_pairs.selectExpr("phrase", "label", weight_expr))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseClassifier:
        """Load the model saved at `path`."""
        return cls(
            spark.read.schema("phrase bigint, label string, weight bigint").parquet(
                path
            )
        )

    def save(self, path: str) -> None:
        """Write the model to `path`, which must not exist yet."""
        self.votes.write.parquet(path)

    def predict(self, records: DataFrame, text_col: str = "raw_text") -> DataFrame:
        """Return each record's `id` and `prediction`. The prediction is null only if the training set was empty.

        Records that differ only in their numbers are scored once.
        """
        normalised = materialize(
            records.select("id", _normalise_text(text_col))
        ).frame.withColumn("key", digest("wording"))
        distinct_texts = (
            normalised.select("wording").distinct().withColumn("key", digest("wording"))
        )
        phrase_weights = join_lookup(
            _explode_phrases(distinct_texts),
            measure_stored(self.votes),
            ["phrase"],
            ["key"],
        )
        scores = phrase_weights.groupBy("key", "label").agg(
            F.expr("sum(weight) AS score")
        )
        predictions = scores.groupBy("key").agg(
            F.expr("min(struct(-score, label)).label AS prediction")
        )
        return join_lookup(
            normalised, materialize(predictions), ["key"], ["id"], "left"
        ).select("id", "prediction")


def _normalise_text(text_col: str) -> Column:
    """Normalise `text_col` to lowercase, space-separated tokens. `name=value` and hyphenated names stay one token."""
    return F.trim(
        F.lower(F.regexp_replace(template(text_col), r"(?U)[^\w=<*>-]+", " "))
    ).alias("wording")


def _explode_phrases(df: DataFrame) -> DataFrame:
    """Explode `wording` into one row per hashed `phrase`, plus an empty phrase that acts as the class prior."""
    ngram_exprs = [
        f"transform(words, (word, at) -> xxhash64({', '.join(f'get(words, at + {offset})' for offset in range(length))}))"
        for length in range(1, MAX_PHRASE_WORDS + 1)
    ]
    phrases = F.expr(
        f"explode(array_distinct(concat(array(0L), {', '.join(ngram_exprs)})))"
    )
    return (
        df.withColumn("words", F.split("wording", " "))
        .withColumn("phrase", phrases)
        .drop("wording", "words")
    )
