"""Supervised models over the title feed, trained and applied with Spark ML.

Both jobs hold out the titles whose id digits are divisible by ``test_modulus``
and predict them from a model fitted on the rest. Feature extraction (tokenizing,
hashing, one-hot encoding) and training are distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IDF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import add_normalized_date
from starmart.functions.text import split_list


def is_held_out(title_id: str = "title_id", test_modulus: int = 5) -> F.Column:
    """True for titles whose id digits, read as a number, are divisible by ``test_modulus``.

    An id without digits is not held out.
    """
    digits = F.regexp_replace(F.col(title_id), "[^0-9]", "")
    if 10 ** 38 % test_modulus == 0:  # then the last digits decide
        digits = F.right(digits, F.lit(38))
    return F.coalesce((digits.try_cast("decimal(38,0)") % F.lit(test_modulus)) == 0, F.lit(False))


def _tokens(col: str) -> F.Column:
    arr = split_list(col, trim=True)
    return F.coalesce(F.filter(arr, lambda t: t != ""), F.array().cast("array<string>"))


def mean_vote_regression(details_now: DataFrame, ratings_now: DataFrame,
                         test_modulus: int = 5, seed: int = 7) -> DataFrame:
    """Predict each held-out title's mean vote with gradient-boosted trees.

    Features: log vote and review counts, duration, metascore (with a presence flag),
    publication year, and the title's genre, country and language lists.
    """
    dated = add_normalized_date(details_now, "date_published", parsed_out="_published_on")
    examples = (dated.join(ratings_now.select("title_id", "mean_vote"), "title_id")
                .where(F.col("mean_vote").isNotNull())
                .select(
                    "title_id", "mean_vote",
                    F.col("mean_vote").cast("double").alias("label"),
                    F.log1p(F.coalesce(F.col("votes"), F.lit(0)).cast("double")).alias("f_votes"),
                    F.log1p(F.coalesce(F.col("reviews_from_users"), F.lit(0)).cast("double")).alias("f_users"),
                    F.log1p(F.coalesce(F.col("reviews_from_critics"), F.lit(0)).cast("double")).alias("f_critics"),
                    F.coalesce(F.col("duration"), F.lit(-1)).cast("double").alias("f_duration"),
                    F.coalesce(F.col("metascore"), F.lit(-1)).cast("double").alias("f_metascore"),
                    F.col("metascore").isNotNull().cast("double").alias("f_has_metascore"),
                    F.coalesce(F.year("_published_on"), F.lit(-1))
                    .cast("double").alias("f_year"),
                    _tokens("genre").alias("t_genre"), _tokens("country").alias("t_country"),
                    _tokens("language").alias("t_language"),
                    is_held_out("title_id", test_modulus).alias("_test")))
    train = examples.where(~F.col("_test"))
    test = examples.where(F.col("_test"))
    vectorizers = [CountVectorizer(inputCol=c, outputCol=f"v_{c}", minDF=1.0, vocabSize=1 << 18)
                   for c in ("t_genre", "t_country", "t_language")]
    assembler = VectorAssembler(
        inputCols=["f_votes", "f_users", "f_critics", "f_duration", "f_metascore",
                   "f_has_metascore", "f_year", "v_t_genre", "v_t_country", "v_t_language"],
        outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=5,
                       stepSize=0.1, seed=seed)
    model = Pipeline(stages=[*vectorizers, assembler, gbt]).fit(train)
    return model.transform(test).select("title_id", "mean_vote",
                                        F.col("prediction").alias("predicted_mean_vote"))


def genre_from_description(details_now: DataFrame, test_modulus: int = 5,
                           num_features: int = 1 << 16) -> DataFrame:
    """Predict each held-out title's main genre from its description (TF-IDF + logistic regression)."""
    examples = (details_now.where(F.col("description").isNotNull() & F.col("genre").isNotNull())
                .select("title_id", "description",
                        F.trim(F.get(F.split("genre", ",", -1), 0)).alias("genre"),
                        is_held_out("title_id", test_modulus).alias("_test")))
    train = examples.where(~F.col("_test"))
    test = examples.where(F.col("_test"))
    indexer = StringIndexer(inputCol="genre", outputCol="label", handleInvalid="keep")
    tokenizer = RegexTokenizer(inputCol="description", outputCol="words", pattern=r"[^\p{L}\p{N}'-]+",
                               toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.01,
                            family="multinomial")
    model = Pipeline(stages=[indexer, tokenizer, tf, idf, lr]).fit(train)
    labels = model.stages[0].labelsArray[0]
    back = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=list(labels))
    return back.transform(model.transform(test)).select("title_id", "genre", "predicted_genre")
