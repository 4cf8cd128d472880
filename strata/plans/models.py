"""Model jobs: survival classifiers, a house price regressor, a review sentiment
classifier (also applied to a live post stream) and an ALS recommender.

Splits and cross-validation folds come from keyed MD5 draws, so they are the
same on every run and every cluster layout.  Training inputs are projected to
their features and cached before tuning, then released.  Fitted pipelines are
saved under the session's checkpoint folder and loaded back for scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF, StopWordsRemover, StringIndexer, Tokenizer, VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from strata.functions.hashing import hash_draw, hash_split, key_text
from strata.functions.times import parse_iso_instant
from strata.functions.udfs import register_sql_function
from strata.ml.indexing import dense_index
from strata.ml.similar import most_similar
from strata.ml.stages import topic_model
from strata.operators.profile import INT32_TEXT
from strata.session import read_table, use_utc, work_dir
from strata.streaming.core import read_upserts, run_available, table_stream, upsert_sink

METRIC_SCHEMA = StructType([StructField("metric", StringType()), StructField("value", DoubleType())])


def metrics_frame(spark: SparkSession, values: dict[str, float]) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in values.items()], METRIC_SCHEMA)


def with_split(df: DataFrame, key, folds: int = 3) -> DataFrame:
    """Adds split ('train'/'test') and a fold number from keyed draws."""
    return df.withColumns(
        {"split": hash_split(key), "fold": (hash_draw(key, "fold") * F.lit(folds)).cast("int")}
    )


def tune(pipeline: Pipeline, grid, evaluator, train: DataFrame, parallelism: int = 4):
    cv = CrossValidator(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold", parallelism=parallelism
    )
    return cv.fit(train).bestModel


# ---- passengers -------------------------------------------------------------------

PASSENGER_FEATURES = ["pclass", "sex_idx", "age", "sibsp", "parch", "fare"]


def passenger_training_rows(passengers: DataFrame) -> DataFrame:
    rows = passengers.where(F.col("survived").isNotNull()).dropna(subset=["pclass", "sex", "age", "sibsp", "parch", "fare"])
    return with_split(rows, F.col("passenger_id").cast("string")).select(
        "passenger_id", F.col("survived").cast("double").alias("label"), "pclass", "sex", "age", "sibsp", "parch", "fare", "split", "fold"
    )


def passenger_stages():
    return [
        StringIndexer(inputCol="sex", outputCol="sex_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=PASSENGER_FEATURES, outputCol="features"),
    ]


def train_passenger_classifier(spark: SparkSession, passengers: DataFrame, model_dir: str) -> DataFrame:
    rows = passenger_training_rows(passengers).cache()
    try:
        train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
        lr = LogisticRegression(labelCol="label", featuresCol="features")
        pipeline = Pipeline(stages=passenger_stages() + [lr])
        grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.01, 0.1, 1.0]).addGrid(lr.maxIter, [10, 20, 50]).build()
        evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
        best = tune(pipeline, grid, evaluator, train)
        best.write().overwrite().save(model_dir)
        auc = evaluator.evaluate(best.transform(test))
        return metrics_frame(spark, {"auc_test": auc, "n_train": train.count(), "n_test": test.count()})
    finally:
        rows.unpersist()


def repair_passengers(passengers: DataFrame) -> DataFrame:
    return passengers.where(F.col("survived").isNull()).withColumns(
        {"age": F.coalesce("age", F.lit(18.0)), "fare": F.coalesce("fare", F.lit(0.0))}
    )


def write_single_csv(df: DataFrame, target: str) -> None:
    """One CSV file with a header: scoring stays parallel, one shuffle feeds a single writer."""
    df.repartition(1).write.mode("overwrite").option("header", "true").csv(target)


def passenger_survival_train(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_passenger_classifier(spark, read_table(spark, base_dir, "passengers"), work_dir(spark, "passenger_model"))


def passenger_survival_scores_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    passengers = read_table(spark, base_dir, "passengers")
    model_dir = work_dir(spark, "passenger_model")
    train_passenger_classifier(spark, passengers, model_dir)
    model = PipelineModel.load(model_dir)
    scored = model.transform(repair_passengers(passengers)).select(
        "passenger_id", F.col("prediction").cast("int").alias("survived")
    )
    target = work_dir(spark, "passenger_scores")
    write_single_csv(scored, target)
    return spark.read.schema("passenger_id bigint, survived int").option("header", "true").csv(target)


def passenger_tree_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = passenger_training_rows(read_table(spark, base_dir, "passengers")).cache()
    try:
        train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
        rf = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=50, maxDepth=5, seed=42)
        model = Pipeline(stages=passenger_stages() + [rf]).fit(train)
        pred = model.transform(test)
        acc = pred.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        return metrics_frame(spark, {"accuracy_test": acc or 0.0, "n_train": train.count(), "n_test": test.count()})
    finally:
        rows.unpersist()


AGE_SPLITS = [12.0, 18.0, 30.0, 50.0, 65.0]


def passenger_age_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    from pyspark.ml.feature import Bucketizer

    p = read_table(spark, base_dir, "passengers").select("passenger_id", "age")
    b = Bucketizer(
        splits=[float("-inf")] + AGE_SPLITS + [float("inf")], inputCol="_age", outputCol="_b", handleInvalid="keep"
    )
    out = b.transform(p.withColumn("_age", F.coalesce(F.col("age"), F.lit(float("nan")))))
    return out.select("passenger_id", "age", F.when(F.col("age").isNotNull(), F.col("_b").cast("int")).alias("bucket"))


def passenger_scaled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age and fare divided by their sample deviation and by their largest magnitude (no centring)."""
    p = read_table(spark, base_dir, "passengers")
    s = p.agg(
        F.stddev_samp("age").alias("sa"), F.stddev_samp("fare").alias("sf"),
        F.max(F.abs("age")).alias("ma"), F.max(F.abs("fare")).alias("mf"),
    ).first()

    def scale(c: str, d):
        if d is None or d == 0:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return F.col(c) / F.lit(float(d))

    return p.select(
        "passenger_id",
        scale("age", s["sa"]).alias("age_std"),
        scale("fare", s["sf"]).alias("fare_std"),
        scale("age", s["ma"]).alias("age_maxabs"),
        scale("fare", s["mf"]).alias("fare_maxabs"),
    )


# ---- houses -----------------------------------------------------------------------

HOUSE_NUMERIC = [
    "year_built", "year_remod_add", "lot_area", "first_flr_sf", "second_flr_sf",
    "bedroom_abv_gr", "kitchen_abv_gr", "tot_rms_abv_grd", "garage_cars_n",
]
HOUSE_CATEGORIES = ["kitchen_qual", "functional", "roof_matl", "roof_style", "heating"]


def house_features(houses: DataFrame) -> DataFrame:
    t = F.trim(F.col("garage_cars"))
    cars = F.when(t.rlike(INT32_TEXT), t.try_cast("int"))
    return houses.withColumn("garage_cars_n", F.coalesce(cars, F.lit(0)).cast("double"))


def category_indexer(priced: DataFrame):
    """Index categories by frequency among priced houses (ties by value); unseen values and nulls get the extra index."""
    return StringIndexer(
        inputCols=HOUSE_CATEGORIES,
        outputCols=[f"{c}_idx" for c in HOUSE_CATEGORIES],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    ).fit(priced)


def train_house_model(spark: SparkSession, houses: DataFrame, model_dir: str) -> DataFrame:
    h = house_features(houses)
    priced = h.where(F.col("sale_price").isNotNull())
    indexer = category_indexer(priced)
    rows = with_split(priced, F.col("house_id").cast("string")).withColumn("label", F.col("sale_price").cast("double")).cache()
    try:
        train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
        assembler = VectorAssembler(inputCols=HOUSE_NUMERIC + [f"{c}_idx" for c in HOUSE_CATEGORIES], outputCol="features")
        lr = LinearRegression(labelCol="label", featuresCol="features", maxIter=10, regParam=0.01)
        model = Pipeline(stages=[indexer, assembler, lr]).fit(train)
        model.write().overwrite().save(model_dir)
        pred = model.transform(test)
        rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(pred) if test.limit(1).count() else 0.0
        rmsle = pred.select(
            F.sqrt(F.avg((F.log1p(F.greatest(F.col("prediction"), F.lit(0.0))) - F.log1p("label")) ** 2))
        ).first()[0]
        return metrics_frame(
            spark, {"rmse_test": rmse, "rmsle_test": rmsle or 0.0, "n_train": train.count(), "n_test": test.count()}
        )
    finally:
        rows.unpersist()


def house_price_train(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_house_model(spark, read_table(spark, base_dir, "houses"), work_dir(spark, "house_model"))


def house_price_scores_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    houses = read_table(spark, base_dir, "houses")
    model_dir = work_dir(spark, "house_model")
    train_house_model(spark, houses, model_dir)
    model = PipelineModel.load(model_dir)
    unpriced = house_features(houses.where(F.col("sale_price").isNull()))
    scored = model.transform(unpriced).select(F.col("house_id").alias("Id"), F.col("prediction").alias("SalePrice"))
    target = work_dir(spark, "house_scores")
    write_single_csv(scored, target)
    return spark.read.schema("Id bigint, SalePrice double").option("header", "true").csv(target)


def house_category_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    houses = read_table(spark, base_dir, "houses")
    indexer = category_indexer(houses.where(F.col("sale_price").isNotNull()))
    sizes = {c: len(labels) for c, labels in zip(HOUSE_CATEGORIES, indexer.labelsArray)}
    coded = indexer.transform(houses)
    parts = []
    for c in HOUSE_CATEGORIES:
        k = sizes[c]
        idx = F.col(f"{c}_idx").cast("int")
        parts.append(
            coded.select(
                "house_id",
                F.lit(c).alias("column"),
                F.col(c).alias("value"),
                idx.alias("idx"),
                F.transform(F.sequence(F.lit(0), F.lit(k)), lambda i: F.when(i == idx, 1).otherwise(0)).alias("one_hot"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- reviews and posts -------------------------------------------------------------


def review_key(df: DataFrame):
    return key_text("reviewerID", "asin", "unixReviewTime")


def review_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    r = read_table(spark, base_dir, "reviews")
    return r.select("reviewerID", "asin", "unixReviewTime", hash_split(review_key(r)).alias("split"))


def review_sample_n(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    r = read_table(spark, base_dir, "reviews")
    return (
        r.select("reviewerID", "asin", "unixReviewTime", "overall", hash_draw(review_key(r)).alias("_h"))
        .orderBy("_h", "reviewerID", "asin", "unixReviewTime", "overall")
        .limit(n)
        .drop("_h")
    )


def review_star_binarize(spark: SparkSession, base_dir: str, threshold: float = 2.5) -> DataFrame:
    r = read_table(spark, base_dir, "reviews")
    return r.select(
        "reviewerID", "asin", "overall", F.when(F.col("overall").isNotNull(), (F.col("overall") > threshold).cast("double")).alias("positive")
    )


def sentiment_rows(reviews: DataFrame) -> DataFrame:
    """Non-empty one- and five-star reviews; the label is the star rating binarised at 2.5."""
    from pyspark.ml.feature import Binarizer

    kept = reviews.where(F.col("overall").isin(1.0, 5.0) & F.col("reviewText").isNotNull() & (F.col("reviewText") != ""))
    labelled = Binarizer(threshold=2.5, inputCol="overall", outputCol="label").transform(kept)
    return with_split(labelled, review_key(labelled)).select(F.col("reviewText").alias("text"), "label", "split", "fold")


def train_sentiment(spark: SparkSession, reviews: DataFrame, model_dir: str) -> DataFrame:
    rows = sentiment_rows(reviews).cache()
    try:
        train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
        tok = Tokenizer(inputCol="text", outputCol="words")
        stop = StopWordsRemover(inputCol="words", outputCol="kept", locale="en_US")
        tf = HashingTF(inputCol="kept", outputCol="features")
        # Raw term counts are not standardised: scaling every hashed term to unit
        # variance inflates rare terms and overfits (held-out AUC drops sharply).
        lr = LogisticRegression(labelCol="label", featuresCol="features", standardization=False)
        grid = (
            ParamGridBuilder()
            .addGrid(tf.numFeatures, [10_000, 100_000])
            .addGrid(lr.regParam, [0.01, 0.1, 1.0])
            .addGrid(lr.maxIter, [10, 20])
            .build()
        )
        evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
        best = tune(Pipeline(stages=[tok, stop, tf, lr]), grid, evaluator, train)
        best.write().overwrite().save(model_dir)
        auc = evaluator.evaluate(best.transform(test))
        return metrics_frame(spark, {"auc_test": auc, "n_train": train.count(), "n_test": test.count()})
    finally:
        rows.unpersist()


def review_sentiment_train(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_sentiment(spark, read_table(spark, base_dir, "reviews"), work_dir(spark, "sentiment_model"))


TREND_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("n_posts", LongType()),
        StructField("mean_prediction", DoubleType()),
    ]
)


def sentiment_trend(spark: SparkSession, posts_stream: DataFrame, model: PipelineModel, folder: str) -> DataFrame:
    timed = posts_stream.select(parse_iso_instant(F.col("created_at")).alias("ts"), "text").where(F.col("ts").isNotNull())
    scored = model.transform(timed.withColumn("text", F.coalesce("text", F.lit(""))))
    trend = scored.groupBy(F.window("ts", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("prediction").alias("mean_prediction")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_posts", "mean_prediction")
    run_available(trend.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{folder}/table")), f"{folder}/checkpoint")
    return read_upserts(spark, f"{folder}/table", ["window_start"], TREND_SCHEMA)


def post_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    model_dir = work_dir(spark, "sentiment_model")
    train_sentiment(spark, read_table(spark, base_dir, "reviews"), model_dir)
    return sentiment_trend(spark, table_stream(spark, base_dir, "posts"), PipelineModel.load(model_dir), work_dir(spark, "post_sentiment"))


def passenger_survival_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival by class, sex and whether passengers are adults, a rule that SQL text calls by name."""
    register_sql_function(spark, "is_adult", lambda age: (age >= 18).astype("Int32").where(age.notna()), "int")
    return spark.sql(
        """
        SELECT pclass, sex, adult, count(*) AS n_passengers, count_if(survived = 1) AS n_survived,
               count_if(survived = 1) / count(*) AS survival_rate
        FROM (SELECT *, is_adult(CAST(age AS DOUBLE)) AS adult FROM {passengers} WHERE survived IS NOT NULL)
        GROUP BY pclass, sex, adult
        """,
        passengers=read_table(spark, base_dir, "passengers"),
    )


SURVIVAL_BY_GROUP_SQL = """
SELECT pclass, sex, adult, count(*) AS n_passengers, count(*) FILTER (WHERE survived = 1) AS n_survived,
       count(*) FILTER (WHERE survived = 1) / count(*) AS survival_rate
FROM (SELECT *, CASE WHEN NOT isnan(age) THEN CAST(age >= 18 AS INTEGER) END AS adult FROM passengers WHERE survived IS NOT NULL)
GROUP BY pclass, sex, adult
"""


def review_topics(spark: SparkSession, base_dir: str, topics: int = 5, terms: int = 10) -> DataFrame:
    """The heaviest terms of each topic of the review texts."""
    texts = read_table(spark, base_dir, "reviews").select("reviewText").where(F.length(F.trim("reviewText")) > 0)
    model = topic_model("reviewText", k=topics).fit(texts)
    vocabulary = spark.createDataFrame(list(enumerate(model.stages[-2].vocabulary)), "term_id int, term string")
    found = model.stages[-1].describeTopics(terms).select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t"))
    return found.join(vocabulary, F.col("t.termIndices") == F.col("term_id")).select(
        "topic", (F.col("pos") + 1).alias("rank"), "term", F.col("t.termWeights").alias("weight")
    )


# ---- recommender -------------------------------------------------------------------


def rating_split(ratings: DataFrame) -> DataFrame:
    key = F.concat_ws("|", F.col("user_id").cast("string"), F.col("movie_id").cast("string"), F.col("rated_at").cast("string"))
    return ratings.withColumn("split", hash_split(key))


def fit_als(train: DataFrame, users: DataFrame, items: DataFrame) -> ALSModel:
    rows = train.join(users, "user_id").join(items, "movie_id")
    als = ALS(
        userCol="u", itemCol="i", ratingCol="rating", maxIter=5, regParam=0.01, coldStartStrategy="drop", seed=42,
        implicitPrefs=False,
    )
    return als.fit(rows.select("u", "i", "rating"))


def recommender_fit(spark: SparkSession, ratings: DataFrame, model_dir: str):
    split = rating_split(ratings).cache()
    train = split.where("split = 'train'")
    test = split.where("split = 'test'")
    users = dense_index(train, "user_id", "u")
    items = dense_index(train, "movie_id", "i")
    model = fit_als(train, users, items)
    model.write().overwrite().save(f"{model_dir}/als")
    users.write.mode("overwrite").parquet(f"{model_dir}/users")
    items.write.mode("overwrite").parquet(f"{model_dir}/items")
    return split, train, test, model


def recommender_fit_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    model_dir = work_dir(spark, "recommender")
    split, train, test, model = recommender_fit(spark, read_table(spark, base_dir, "ratings"), model_dir)
    try:
        users = spark.read.parquet(f"{model_dir}/users")
        items = spark.read.parquet(f"{model_dir}/items")
        scored = model.transform(test.join(users, "user_id").join(items, "movie_id")).where(~F.isnan("prediction"))
        mean_train = train.agg(F.avg("rating")).first()[0]
        s = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"),
            F.sqrt(F.avg((F.lit(mean_train) - F.col("rating")) ** 2)).alias("base"),
        ).first()
        return metrics_frame(
            spark,
            {"rmse_test": s["rmse"] or 0.0, "rmse_baseline": s["base"] or 0.0, "n_train": train.count(), "n_test_scored": s["n"]},
        )
    finally:
        split.unpersist()


def _ranked(recommendations: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """One row per recommendation with the ids of its user and movie, ranked from 1."""
    owner, other = ("u", "i") if "u" in recommendations.columns else ("i", "u")
    found = recommendations.select(owner, F.posexplode("recommendations").alias("pos", "r"))
    found = found.select(owner, F.col("r")[other].alias(other), (F.col("pos") + 1).alias("rank"), F.col("r.rating").cast("double").alias("score"))
    return found.join(users, "u").join(items, "i")


def _fitted(spark: SparkSession, base_dir: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    """The recommender and its numbers of users and movies."""
    model_dir = work_dir(spark, "recommender")
    split, _, _, model = recommender_fit(spark, read_table(spark, base_dir, "ratings"), model_dir)
    split.unpersist()
    return model, spark.read.parquet(f"{model_dir}/users"), spark.read.parquet(f"{model_dir}/items")


def recommend_top_movies_all_users(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    model, users, items = _fitted(spark, base_dir)
    return _ranked(model.recommendForAllUsers(n), users, items).select("user_id", "rank", "movie_id", "score")


def recommend_top_users_all_movies(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The users most likely to enjoy each movie."""
    model, users, items = _fitted(spark, base_dir)
    return _ranked(model.recommendForAllItems(n), users, items).select("movie_id", "rank", "user_id", "score")


def recommend_similar_movies(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The movies most like each movie, by the angle between their learned vectors."""
    model, _, items = _fitted(spark, base_dir)
    vectors = model.itemFactors.join(items, F.col("id") == F.col("i")).select(F.col("movie_id").alias("id"), F.col("features").alias("vector"))
    return most_similar(vectors, n).select(F.col("id").alias("movie_id"), "rank", F.col("other").alias("similar_movie_id"), "similarity")


NEW_USER_RATINGS = [(1, 5.0), (2, 5.0), (3, 4.0), (4, 1.0), (5, 1.0)]


def recommend_for_new_user(spark: SparkSession, base_dir: str, user_id: int = 0, n: int = 10) -> DataFrame:
    ratings = read_table(spark, base_dir, "ratings").select("user_id", "movie_id", "rating", "rated_at")
    mine = spark.createDataFrame(
        [(user_id, m, r, 0) for m, r in NEW_USER_RATINGS], "user_id bigint, movie_id bigint, rating double, rated_at bigint"
    )
    everything = ratings.unionByName(mine)
    users = dense_index(everything, "user_id", "u")
    items = dense_index(everything, "movie_id", "i")
    me = users.where(F.col("user_id") == user_id)
    recs = _ranked(fit_als(everything, users, items).recommendForUserSubset(me.select("u"), n), me, items)
    titles = read_table(spark, base_dir, "movies").select("movie_id", "title")
    return recs.join(titles, "movie_id", "left").select("rank", "movie_id", "title", "score")


SPLIT_SQL = """
SELECT reviewerID, asin, unixReviewTime,
  CASE WHEN CAST(('0x' || substr(md5('42:' || coalesce(reviewerID, '') || '|' || coalesce(asin, '') || '|' || coalesce(CAST(unixReviewTime AS VARCHAR), '')), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8
       THEN 'train' ELSE 'test' END AS split
FROM reviews
"""

SAMPLE_N_SQL = """
SELECT reviewerID, asin, unixReviewTime, overall FROM reviews
ORDER BY CAST(('0x' || substr(md5('42:' || coalesce(reviewerID, '') || '|' || coalesce(asin, '') || '|' || coalesce(CAST(unixReviewTime AS VARCHAR), '')), 1, 8)) AS UBIGINT),
         reviewerID, asin, unixReviewTime, overall
LIMIT 100
"""

BINARIZE_SQL = "SELECT reviewerID, asin, overall, CAST(CASE WHEN overall > 2.5 THEN 1.0 WHEN overall IS NOT NULL THEN 0.0 END AS DOUBLE) AS positive FROM reviews"

AGE_BUCKETS_SQL = """
SELECT passenger_id, age, CASE WHEN age IS NULL THEN NULL WHEN age < 12 THEN 0 WHEN age < 18 THEN 1 WHEN age < 30 THEN 2
  WHEN age < 50 THEN 3 WHEN age < 65 THEN 4 ELSE 5 END AS bucket FROM passengers
"""

SCALED_SQL = """
WITH s AS (SELECT stddev_samp(age) AS sa, stddev_samp(fare) AS sf, max(abs(age)) AS ma, max(abs(fare)) AS mf FROM passengers)
SELECT passenger_id,
  CASE WHEN s.sa = 0 THEN 0 * age ELSE age / s.sa END AS age_std,
  CASE WHEN s.sf = 0 THEN 0 * fare ELSE fare / s.sf END AS fare_std,
  CASE WHEN s.ma = 0 THEN 0 * age ELSE age / s.ma END AS age_maxabs,
  CASE WHEN s.mf = 0 THEN 0 * fare ELSE fare / s.mf END AS fare_maxabs
FROM passengers, s
"""

CATEGORY_ENCODING_SQL = """
WITH u AS (
  SELECT house_id, sale_price, 'kitchen_qual' AS "column", kitchen_qual AS value FROM houses
  UNION ALL SELECT house_id, sale_price, 'functional', functional FROM houses
  UNION ALL SELECT house_id, sale_price, 'roof_matl', roof_matl FROM houses
  UNION ALL SELECT house_id, sale_price, 'roof_style', roof_style FROM houses
  UNION ALL SELECT house_id, sale_price, 'heating', heating FROM houses
), counts AS (
  SELECT "column", value, count(*) AS n FROM u WHERE sale_price IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS INTEGER) AS idx FROM counts
), k AS (SELECT "column", CAST(count(*) AS INTEGER) AS k FROM counts GROUP BY 1)
SELECT u.house_id, u."column", u.value, coalesce(r.idx, k.k) AS idx,
       list_transform(range(0, k.k + 1), lambda i: CASE WHEN i = coalesce(r.idx, k.k) THEN 1 ELSE 0 END) AS one_hot
FROM u JOIN k ON k."column" = u."column" LEFT JOIN ranked r ON r."column" = u."column" AND r.value = u.value
"""
