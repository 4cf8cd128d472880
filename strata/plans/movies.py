"""Movie and rating jobs: title parsing, leaders, buckets, histograms, documents,
bulk export and ordered document edits.

Ratings are the large, skewed side (one user and the popular movies hold many
rows).  Jobs aggregate ratings per movie first (map-side partial aggregation)
and only then join movie attributes, so the join sees one row per movie and
hot movie ids never concentrate raw rating rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from strata.operators.changes import apply_changes
from strata.operators.ranking import top_k, top_k_per_group
from strata.session import read_table, use_utc, work_dir
from strata.sources.documents import BULK_DOC_SCHEMA, parse_titles, read_bulk_pairs, to_bulk, write_bulk

DOC_FIELDS = ["title", "year", "genres", "tags"]
DOC_SCHEMA = "struct<title:string,year:int,genres:array<string>,tags:array<string>>"


def parsed_movies(movies: DataFrame) -> DataFrame:
    return parse_titles(movies).select("movie_id", "title", "name", "year", F.col("genre_list").alias("genres"))


def ratings_per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )


def rating_leaders_by(ratings: DataFrame, key: str, k: int = 10) -> DataFrame:
    counts = ratings.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_ratings"))
    return top_k(counts, [F.col("n_ratings").desc(), F.col(key).asc()], k)


def month_histogram(ratings: DataFrame) -> DataFrame:
    """Ratings per calendar month with empty months filled between the first and last month."""
    m = ratings.select(F.trunc(F.timestamp_seconds("rated_at"), "month").alias("month"), "rating")
    counts = m.groupBy("month").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    months = m.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.join(counts, "month", "left").select(
        "month", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"), "mean_rating"
    )


def edit_changes(edits: DataFrame) -> DataFrame:
    """Typed change requests: target id (generated for an index without id), order, keys and fields."""
    doc = F.col("doc")
    keys = F.json_object_keys(doc)
    parsed = F.from_json(doc, DOC_SCHEMA)
    target = F.coalesce(F.col("movie_id").cast("string"), F.concat(F.lit("new-"), F.col("edit_id").cast("string")))
    return edits.select(
        target.alias("id"),
        F.col("edit_ts").alias("ts"),
        F.col("edit_id").alias("seq"),
        "op",
        keys.isNotNull().alias("doc_ok"),
        F.coalesce(keys, F.array().cast("array<string>")).alias("keys"),
        *[parsed[f].alias(f) for f in DOC_FIELDS],
    )


def base_documents(movies: DataFrame) -> DataFrame:
    p = parsed_movies(movies)
    return p.select(
        F.col("movie_id").cast("string").alias("id"),
        F.col("name").alias("title"),
        "year",
        "genres",
        F.lit(None).cast("array<string>").alias("tags"),
    )


def edited_snapshot(spark: SparkSession, movies: DataFrame, edits: DataFrame, target: str) -> DataFrame:
    """Apply the ordered edits, write the snapshot and the rejected edits, and read the snapshot back."""
    snapshot, rejected = apply_changes(base_documents(movies), edit_changes(edits), DOC_FIELDS)
    snapshot.write.mode("overwrite").parquet(f"{target}/snapshot")
    rejected.write.mode("overwrite").parquet(f"{target}/rejected")
    return spark.read.parquet(f"{target}/snapshot")


# ---- queries over the table folder -------------------------------------------------


def _movies(spark, base_dir):
    return read_table(spark, base_dir, "movies")


def _ratings(spark, base_dir):
    return read_table(spark, base_dir, "ratings")


def movie_title_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_movies(_movies(spark, base_dir)).select("movie_id", "name", "year", "genres")


def rating_leaders_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_leaders_by(_ratings(spark, base_dir), "user_id")


def rating_leaders_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    top = rating_leaders_by(_ratings(spark, base_dir), "movie_id")
    titles = _movies(spark, base_dir).select("movie_id", "title")
    return top.join(titles, "movie_id", "left").select("movie_id", "title", "n_ratings")


def rating_year_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    per_movie = ratings_per_movie(_ratings(spark, base_dir))
    years = parsed_movies(_movies(spark, base_dir)).where(F.col("year").isNotNull()).select("movie_id", "year")
    return (
        per_movie.join(years, "movie_id")
        .groupBy("year")
        .agg(
            F.sum("n_ratings").cast("bigint").alias("n_ratings"),
            (F.sum("sum_rating") / F.sum("n_ratings")).alias("mean_rating"),
        )
    )


def genre_top_movies(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    per_movie = ratings_per_movie(_ratings(spark, base_dir))
    genres = _movies(spark, base_dir).select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
    rated = per_movie.join(genres, "movie_id").select(
        "genre", "movie_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating")
    )
    ranked = top_k_per_group(rated, ["genre"], [F.col("n_ratings").desc(), F.col("movie_id").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "n_ratings", "mean_rating")


def rating_date_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return month_histogram(_ratings(spark, base_dir))


def rating_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    items = parsed_movies(_movies(spark, base_dir)).select("movie_id", "name", "year", "genres")
    r = _ratings(spark, base_dir)
    return r.join(items, "movie_id", "left").select(
        F.concat_ws("-", F.col("user_id").cast("string"), F.col("movie_id").cast("string")).alias("doc_id"),
        "user_id",
        "movie_id",
        "name",
        "year",
        "genres",
        "rating",
        F.timestamp_seconds("rated_at").alias("event_ts"),
    )


def bulk_movies(movies: DataFrame, index: str = "movies") -> DataFrame:
    p = parsed_movies(movies)
    return to_bulk(
        p,
        index,
        "movie_id",
        {"movieId": F.col("movie_id"), "title": F.col("name"), "year": F.col("year"), "genres": F.col("genres")},
    )


def export_movies(spark: SparkSession, base_dir: str, target: str, index: str = "movies") -> DataFrame:
    bulk = bulk_movies(_movies(spark, base_dir), index)
    write_bulk(bulk, target)
    return bulk


def movie_bulk_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_movies(spark, base_dir, work_dir(spark, "movie_bulk"))


def reload_movies(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Typed movies from bulk files; also returns the rejected (odd-length) files."""
    pairs, rejected = read_bulk_pairs(spark, source)
    doc = F.from_json("document", BULK_DOC_SCHEMA)
    action_id = F.get_json_object("action", "$.create._id").try_cast("bigint")
    typed = pairs.select(
        action_id.alias("movie_id"),
        doc["title"].alias("name"),
        doc["year"].alias("year"),
        doc["genres"].alias("genres"),
    )
    return typed, rejected


def movie_edit_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    return edited_snapshot(
        spark, _movies(spark, base_dir), read_table(spark, base_dir, "movie_edits"), work_dir(spark, "movie_edits")
    )


def search_has_child(spark: SparkSession, base_dir: str, rating: float = 5.0) -> DataFrame:
    """Movies with at least one rating meeting the condition, with the number of such ratings."""
    children = (
        _ratings(spark, base_dir)
        .where(F.col("rating") == rating)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_children"))
    )
    return children.join(_movies(spark, base_dir).select("movie_id"), "movie_id", "left_semi")


def search_has_field(spark: SparkSession, base_dir: str, field: str = "tags") -> DataFrame:
    snap = movie_edit_apply(spark, base_dir)
    c = F.col(field)
    holds = c.isNotNull()
    if isinstance(snap.schema[field].dataType, ArrayType):
        holds = holds & (F.size(c) > 0)
    return snap.where(holds).select("id", F.lit(1.0).alias("score"))


TITLE_PARSE_SQL = """
SELECT movie_id,
  CASE WHEN regexp_matches(title, '^(.*) \\(([0-9]+)\\)') THEN regexp_extract(title, '^(.*) \\(([0-9]+)\\)', 1) ELSE title END AS name,
  CASE WHEN regexp_matches(title, '^(.*) \\(([0-9]+)\\)') THEN TRY_CAST(regexp_extract(title, '^(.*) \\(([0-9]+)\\)', 2) AS INTEGER) END AS year,
  string_split(genres, '|') AS genres
FROM movies
"""

LEADERS_USERS_SQL = """
SELECT user_id, count(*) AS n_ratings FROM ratings WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY n_ratings DESC, user_id LIMIT 10
"""

LEADERS_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n_ratings FROM ratings WHERE movie_id IS NOT NULL
           GROUP BY movie_id ORDER BY n_ratings DESC, movie_id LIMIT 10)
SELECT c.movie_id, m.title, c.n_ratings FROM c LEFT JOIN movies m ON m.movie_id = c.movie_id
"""

YEAR_BUCKETS_SQL = """
WITH p AS (""" + TITLE_PARSE_SQL + """)
SELECT p.year, count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN p ON r.movie_id = p.movie_id WHERE p.year IS NOT NULL GROUP BY p.year
"""

GENRE_TOP_SQL = """
WITH per AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id),
g AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies),
ranked AS (
  SELECT g.genre, per.movie_id, per.n, per.mean_rating,
         row_number() OVER (PARTITION BY g.genre ORDER BY per.n DESC, per.movie_id) AS rank
  FROM per JOIN g ON per.movie_id = g.movie_id
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, n AS n_ratings, mean_rating FROM ranked WHERE rank <= 3
"""

DATE_HISTOGRAM_SQL = """
WITH m AS (SELECT date_trunc('month', to_timestamp(rated_at) AT TIME ZONE 'UTC')::DATE AS month, rating FROM ratings),
span AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m),
c AS (SELECT month, count(*) AS n, avg(rating) AS mean_rating FROM m GROUP BY month)
SELECT span.month, coalesce(c.n, 0) AS n_ratings, c.mean_rating
FROM span LEFT JOIN c ON c.month = span.month
"""

HAS_CHILD_SQL = """
SELECT r.movie_id, count(*) AS n_children FROM ratings r
WHERE r.rating = 5.0 AND r.movie_id IN (SELECT movie_id FROM movies)
GROUP BY r.movie_id
"""

RATING_DOCUMENTS_SQL = """
WITH p AS (""" + TITLE_PARSE_SQL + """)
SELECT CAST(r.user_id AS VARCHAR) || '-' || CAST(r.movie_id AS VARCHAR) AS doc_id, r.user_id, r.movie_id,
       p.name, p.year, p.genres, r.rating, to_timestamp(r.rated_at) AT TIME ZONE 'UTC' AS event_ts
FROM ratings r LEFT JOIN p ON p.movie_id = r.movie_id
"""


def partition_skew(df: DataFrame, schemes: dict[str, list[str]], n: int) -> DataFrame:
    """Rows per partition under several hash partitionings, to see how keys spread."""
    from strata.operators.profile import partition_profile

    parts = [
        partition_profile(df.repartition(n, *cols)).select(F.lit(name).alias("scheme"), "partition", F.col("count").alias("n_rows"))
        for name, cols in schemes.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rating_partition_skew(spark: SparkSession, base_dir: str, n: int = 16) -> DataFrame:
    """Rows per partition of the ratings hashed by user alone and by (user, movie): the hot user shows up in the first."""
    r = _ratings(spark, base_dir)
    return partition_skew(r, {"user_id": ["user_id"], "user_movie": ["user_id", "movie_id"]}, n)


def search_has_parent(spark: SparkSession, base_dir: str, genre: str = "Horror") -> DataFrame:
    """Ratings whose parent movie has a genre, counted per user."""
    from strata.search.filters import with_parent

    parents = _movies(spark, base_dir).withColumn("_g", F.split("genres", r"\|"))
    kids = with_parent(_ratings(spark, base_dir), parents, "movie_id", F.array_contains("_g", genre))
    return kids.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


HAS_PARENT_SQL = """
SELECT user_id, count(*) AS n_ratings FROM ratings
WHERE movie_id IN (SELECT movie_id FROM movies WHERE list_contains(string_split(genres, '|'), 'Horror'))
GROUP BY user_id
"""

BULK_EXPORT_SQL = """
WITH p AS (""" + TITLE_PARSE_SQL + """)
SELECT movie_id,
       json_object('create', json_object('_index', 'movies', '_id', movie_id))::VARCHAR AS action,
       json_object('movieId', movie_id, 'title', name, 'year', year, 'genres', genres)::VARCHAR AS document
FROM p
"""


def user_favourite_genres(spark: SparkSession, base_dir: str, min_ratings: int = 5) -> DataFrame:
    """Each user's best-rated genre among those with enough ratings, as SQL over the two tables."""
    return spark.sql(
        """
        WITH per_movie AS (
          SELECT user_id, movie_id, count(*) AS n, count(rating) AS n_rated, sum(rating) AS total FROM {ratings} GROUP BY user_id, movie_id
        ), genres AS (
          SELECT DISTINCT movie_id, genre FROM {movies} LATERAL VIEW explode(split(genres, '[|]')) AS genre
          WHERE genre NOT IN ('', '(no genres listed)')
        ), tastes AS (
          SELECT user_id, genre, sum(n) AS n_ratings, sum(total) / sum(n_rated) AS mean_rating
          FROM per_movie JOIN genres USING (movie_id) GROUP BY user_id, genre HAVING sum(n) >= :least
        )
        SELECT user_id, best.genre, -best.fewer AS n_ratings, -best.worse AS mean_rating
        FROM (SELECT user_id, min(struct(-mean_rating AS worse, -n_ratings AS fewer, genre)) AS best FROM tastes GROUP BY user_id)
        """,
        args={"least": min_ratings},
        ratings=_ratings(spark, base_dir),
        movies=_movies(spark, base_dir),
    )


FAVOURITE_GENRES_SQL = """
WITH genres AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
), tastes AS (
  SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
  FROM ratings JOIN genres USING (movie_id) WHERE genre NOT IN ('', '(no genres listed)')
  GROUP BY user_id, genre HAVING count(*) >= 5
)
SELECT user_id, genre, n_ratings, mean_rating FROM tastes
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY mean_rating DESC, n_ratings DESC, genre) = 1
"""
