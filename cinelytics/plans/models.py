"""Models fitted on the ratings log, the reviews and the catalog.

Each model is fitted and evaluated on Spark; its held-out error is written
beside a simple baseline's, and the fitted model is stored for reuse.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IDF,
    Imputer,
    RegexTokenizer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions.text import genre_tokens, runtime_minutes
from cinelytics.operators.joins import salted_join


@dataclass(frozen=True)
class FitReport:
    """Held-out quality of a model beside its baseline."""

    metric: str
    model: float
    baseline: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.metric, self.model, self.baseline)], "metric string, model double, baseline double")


def _rmse(df: DataFrame, prediction: str, label: str) -> float:
    return df.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))).first()[0]


# Ratings log: baseline predictor and recommendations --------------------------


def _rating_split(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = log.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    held = F.pmod(F.col("user_id") * 7919 + F.col("movie_id"), F.lit(10)) == 0
    return rows.where(~held), rows.where(held)


def fit_rating_biases(train: DataFrame, shrink: float = 5.0) -> tuple[float, DataFrame, DataFrame]:
    """Regularized baseline predictor: rating = mean + movie bias + user bias.

    Movie biases are fitted first, user biases on what they leave; ``shrink``
    pulls biases of rarely rated movies and rare users toward zero. Each step
    is one grouped aggregate.
    """
    mu = train.agg(F.avg("rating")).first()[0]
    movie = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - mu) / (F.count(F.lit(1)) + shrink)).alias("movie_bias")
    )
    user = (
        train.join(movie, "movie_id")
        .groupBy("user_id")
        .agg((F.sum(F.col("rating") - mu - F.col("movie_bias")) / (F.count(F.lit(1)) + shrink)).alias("user_bias"))
    )
    return mu, movie, user


def _predict(pairs: DataFrame, mu: float, movie: DataFrame, user: DataFrame) -> DataFrame:
    return (
        pairs.join(movie, "movie_id", "left")
        .join(user, "user_id", "left")
        .withColumn(
            "predicted",
            F.lit(mu) + F.coalesce("movie_bias", F.lit(0.0)) + F.coalesce("user_bias", F.lit(0.0)),
        )
    )


def recommend_unrated(train: DataFrame, mu: float, movie: DataFrame, user: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best-scored training movies that the user has not
    rated, ranked by predicted rating (ties: smaller movie id).

    Within a user the score orders movies by movie bias alone, so all users
    share one global movie order. With ``r`` the most training movies any user
    rated, the first ``k + r`` movies of that order hold every user's answer: a
    user who rated ``j`` of them needs only the first ``k + j`` positions. Each
    user therefore explodes to at most ``k + j`` positions, joined to the short
    list by position; no user-by-movie product is formed.
    """
    rated = train.select("user_id", "movie_id").distinct()
    most_rated = rated.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    order = [F.col("movie_bias").desc(), F.col("movie_id").asc()]
    short = movie.orderBy(*order).limit(k + most_rated)
    short = short.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    users = user.select("user_id")
    seen_in_short = rated.join(short.select("movie_id"), "movie_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("seen")
    )
    reach = users.join(seen_in_short, "user_id", "left").select(
        "user_id", (F.lit(k) + F.coalesce("seen", F.lit(0))).alias("reach")
    )
    spots = reach.select("user_id", F.explode(F.sequence(F.lit(1), F.col("reach").cast("int"))).alias("position"))
    # Every user asks for the first positions, so each of them is dealt to several tasks.
    candidates = salted_join(spots, short.select("position", "movie_id", "movie_bias"), ["position"], "inner", ["user_id"]).join(
        rated, ["user_id", "movie_id"], "left_anti"
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("user_id").orderBy("position")).cast("int")
    ).where(F.col("rank") <= k)
    scored = ranked.join(user, "user_id").withColumn(
        "predicted", F.lit(mu) + F.col("movie_bias") + F.col("user_bias")
    )
    return scored.select("user_id", "rank", "movie_id", "predicted")


def movie_recommendations(log: DataFrame, model_dir: str | None = None, k: int = 10) -> tuple[DataFrame, FitReport]:
    """Fit the baseline predictor on the training part of the log, compare its
    held-out RMSE with predicting each movie's training mean, store the fitted
    biases (and the report) under ``model_dir``, and recommend ``k`` unrated
    movies to every user with a training row."""
    spark = log.sparkSession
    train, test = _rating_split(log)
    train = train.persist()
    mu, movie, user = fit_rating_biases(train)
    movie, user = movie.persist(), user.persist()
    model_rmse = _rmse(_predict(test, mu, movie, user), "predicted", "rating")
    movie_mean = train.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    base = test.join(movie_mean, "movie_id", "left").withColumn("base", F.coalesce("movie_mean", F.lit(mu)))
    report = FitReport("rmse", model_rmse, _rmse(base, "base", "rating"))
    if model_dir is not None:
        movie.write.mode("overwrite").parquet(f"{model_dir}/movie_bias")
        user.write.mode("overwrite").parquet(f"{model_dir}/user_bias")
        spark.createDataFrame([(float(mu),)], "mean double").write.mode("overwrite").parquet(f"{model_dir}/mean")
        report.to_frame(spark).write.mode("overwrite").parquet(f"{model_dir}/report")
    return recommend_unrated(train, mu, movie, user, k), report


# Reviews: text classifier ----------------------------------------------------


def review_sentiment_model(reviews: DataFrame, model_dir: str | None = None) -> tuple[DataFrame, FitReport]:
    """Score held-out reviews' chance of being favourable (rating at least 7)
    from their text alone: word features weighted by IDF, logistic
    regression. Held out: reviews of movies whose key has a UTF-8 length
    divisible by 5. Reports held-out area under the ROC curve (baseline 0.5).
    """
    rows = reviews.where(F.col("rating").isNotNull() & F.col("review").isNotNull() & (F.col("review") != ""))
    rows = rows.withColumn("label", (F.col("rating") >= 7).cast("double"))
    held = F.octet_length("movie") % 5 == 0
    train, test = rows.where(~held), rows.where(held)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="review", outputCol="words", pattern=r"[^\p{L}']+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=20),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    report = FitReport("auc", auc, 0.5)
    if model_dir is not None:
        model.write().overwrite().save(f"{model_dir}/pipeline")
        report.to_frame(reviews.sparkSession).write.mode("overwrite").parquet(f"{model_dir}/report")
    return scored.select("movie", "username", "rating", "score"), report


def load_sentiment_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/pipeline")


# Catalog: rating regression and clusters --------------------------------------


def _catalog_features(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "name",
        "year",
        "rating",
        genre_tokens("genres").alias("tokens"),
        runtime_minutes("run_length").cast("double").alias("minutes"),
        F.col("year").cast("double").alias("year_value"),
    ).withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))


def catalog_rating_model(catalog: DataFrame, model_dir: str | None = None) -> tuple[DataFrame, FitReport]:
    """Predict a movie's catalog rating from its genre tokens, runtime minutes
    and year with a regularized linear model; movies of years divisible by 5
    are held out. Reports held-out RMSE beside predicting the training mean."""
    rows = _catalog_features(catalog.where(F.col("rating").isNotNull() & F.col("year").isNotNull()))
    rows = rows.withColumn("minutes_missing", F.col("minutes").isNull().cast("double"))
    held = F.col("year") % 5 == 0
    train, test = rows.where(~held), rows.where(held)
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="tokens", outputCol="genre_vec", vocabSize=2**31 - 1, binary=True, minDF=1.0),
            Imputer(inputCols=["minutes"], outputCols=["minutes_filled"], strategy="median"),
            VectorAssembler(inputCols=["genre_vec", "minutes_filled", "minutes_missing", "year_value"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
            LinearRegression(featuresCol="features", labelCol="rating", regParam=0.05, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test).withColumnRenamed("prediction", "predicted")
    mean = train.agg(F.avg("rating")).first()[0]
    report = FitReport(
        "rmse", _rmse(scored, "predicted", "rating"), _rmse(test.withColumn("m", F.lit(mean)), "m", "rating")
    )
    if model_dir is not None:
        model.write().overwrite().save(f"{model_dir}/pipeline")
        report.to_frame(catalog.sparkSession).write.mode("overwrite").parquet(f"{model_dir}/report")
    return scored.select("name", "year", "rating", "predicted"), report


def movie_clusters(catalog: DataFrame, k: int = 8, model_dir: str | None = None, seed: int = 7) -> DataFrame:
    """Cluster catalog movies by genre mix, runtime and rating (k-means on
    standardized features); one row per movie with its cluster id."""
    rows = _catalog_features(catalog)
    rows = rows.withColumn("minutes", F.coalesce("minutes", F.lit(0.0))).withColumn(
        "rating_value", F.coalesce("rating", F.lit(0.0))
    )
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="tokens", outputCol="genre_vec", vocabSize=2**31 - 1, binary=True),
            VectorAssembler(inputCols=["genre_vec", "minutes", "rating_value"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(rows)
    if model_dir is not None:
        model.write().overwrite().save(f"{model_dir}/pipeline")
    return model.transform(rows).select("name", "year", "rating", "minutes", F.col("cluster").cast("int"))
