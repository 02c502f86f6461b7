"""Predict ratings from customer and product biases, or from review text."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import isolate_skew_join
from tillhouse.operators.tuning import repartition_for_compute
from tillhouse.schema import SUBMISSIONS
from tillhouse.shop import Shop
from tillhouse.sources.readers import read_log
from tillhouse.sources.scratch import materialize

WORST, NEUTRAL, BEST = 1.0, 3.0, 5.0

# Shrinks each product or customer bias toward zero, as if it had this many extra average reviews.
PRIOR_REVIEWS = 2

TEXT_FEATURES = 2**16
TEXT_PENALTY = 1e-4
TEXT_ITERATIONS = 20

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _clamp_rating(rating: Column) -> Column:
    """Clamp a rating to the scale, rounding away noise from floating-point summation order."""
    return F.round(F.greatest(F.least(rating, F.lit(BEST)), F.lit(WORST)), 6)


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 5, 1)
) -> DataFrame:
    """Fit a baseline rating model on reviews before `cutoff` and score the later ones.

    A prediction is the global mean plus the product bias plus the customer bias (Koren,
    "Factorization meets the neighborhood", KDD 2008). With one or two reviews per customer, the
    data is too sparse for latent factors. Unseen customers and products have zero bias.
    """
    reviews = Shop.open(spark, data_dir).feedback
    is_holdout = (F.col("feedback_date") >= cutoff).eqNullSafe(True)
    training = reviews.filter(~is_holdout & F.col("rate").between(WORST, BEST))
    global_mean = F.coalesce(training.agg(F.avg("rate")).scalar(), F.lit(NEUTRAL))

    training = training.withColumn("expected", global_mean)
    holdout = reviews.filter(is_holdout).withColumn("expected", global_mean)
    for key in ("productid", "customerid"):
        bias = F.sum(F.col("rate") - F.col("expected")) / (F.count("*") + PRIOR_REVIEWS)
        biases = isolate_skew_join(training.groupBy(key).agg(bias.alias("leaning")))
        training, holdout = (
            df.join(biases, key, "left")
            .withColumn("expected", F.expr("expected + coalesce(leaning, 0)"))
            .drop("leaning")
            for df in (training, holdout)
        )
    predicted_rate = _clamp_rating(F.col("expected")).alias("predicted_rate")
    return holdout.select("customerid", "productid", "rate", predicted_rate)


def _with_terms(df: DataFrame) -> DataFrame:
    """Add the unigrams and bigrams of `text`. Bigrams distinguish `not bad` from `bad`."""
    bigrams_expr = (
        "zip_with(words, slice(words, 2, size(words)), (a, b) -> concat(a, ' ', b))"
    )
    tokenized = df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    )
    return tokenized.withColumn(
        "terms", F.expr(f"concat(words, array_compact({bigrams_expr}))")
    )


def _reviews_with_comments(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.trim("comments") != "").withColumn(
        "text", F.lower("comments")
    )


def rate_from_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rating model on stored review text and score every submission that has a comment.

    A large gap between `text_rate` and `rate` indicates a comment inconsistent with its rating.
    The model is a ridge regression on L1-normalized hashed term frequencies, so it needs no
    vocabulary and long comments carry no more weight than short ones.
    """
    stored_reviews = Shop.open(spark, data_dir).feedback.filter(
        F.col("rate").between(WORST, BEST)
    )
    submissions = _reviews_with_comments(read_log(spark, data_dir, SUBMISSIONS))
    to_score = submissions.select("submission_id", "rate", "text").distinct()
    featurizer = PipelineModel(
        [
            HashingTF(inputCol="terms", outputCol="counts", numFeatures=TEXT_FEATURES),
            Normalizer(inputCol="counts", outputCol="features", p=1.0),
        ]
    )
    # Collapse duplicate comments into one weighted example, which gives the same fit at lower cost.
    examples = (
        _reviews_with_comments(stored_reviews)
        .groupBy("text")
        .agg(F.avg("rate").alias("label"), F.count("*").alias("weight"))
    )
    training = featurizer.transform(
        _with_terms(repartition_for_compute(examples, "text"))
    )
    training = materialize(training.select("features", "label", "weight"))
    if training.isEmpty():
        return to_score.select(
            "submission_id", "rate", F.lit(NEUTRAL).alias("text_rate")
        )

    model = LinearRegression(
        weightCol="weight",
        regParam=TEXT_PENALTY,
        maxIter=TEXT_ITERATIONS,
        standardization=False,
    ).fit(training)
    predictions = model.transform(
        featurizer.transform(
            _with_terms(repartition_for_compute(to_score, "submission_id"))
        )
    )
    text_rate = _clamp_rating(F.col("prediction")).alias("text_rate")
    return predictions.select("submission_id", "rate", text_rate)
