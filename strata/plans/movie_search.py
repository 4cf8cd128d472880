"""Search over movie documents: analysis, ranked matching, term-level matchers,
boolean combination, paging and bucket counts.

Movie names are analysed into term arrays on the scan (lower case, runs of
letters and digits); genres are kept verbatim as keywords.  Matchers test term
arrays with higher-order functions, so no index has to be built and every
filter runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import analyzed_terms
from strata.operators.ranking import page, top_k
from strata.plans.movies import parsed_movies, ratings_per_movie
from strata.search.scoring import best_field, bm25, levenshtein_budget, wildcard_regex
from strata.session import read_table


def movie_docs(movies: DataFrame) -> DataFrame:
    p = parsed_movies(movies)
    return p.select(
        "movie_id",
        "name",
        "year",
        F.col("genres").alias("genre_keywords"),
        analyzed_terms(F.col("name")).alias("name_terms"),
        analyzed_terms(F.array_join(F.col("genres"), " ")).alias("genre_terms"),
    )


def analyze(movies: DataFrame) -> DataFrame:
    """Positioned terms: standard analysis of names, verbatim genre keywords."""
    d = movie_docs(movies)
    names = d.select("movie_id", F.lit("name").alias("field"), F.posexplode("name_terms").alias("position", "term"))
    genres = d.select(
        "movie_id", F.lit("genres").alias("field"), F.posexplode("genre_keywords").alias("position", "term")
    )
    return names.unionByName(genres).select("movie_id", "field", F.col("position").cast("int"), "term")


def query_terms(text: str) -> list[str]:
    """Analyse a query parameter with the document rule: lower case, runs of letters and digits."""
    import re

    return [m.group(0) for m in re.finditer(r"[^\W_]+", text.lower())]


def has_genre(genre: str):
    return F.array_contains(F.col("genre_keywords"), genre)


def _docs(spark, base_dir):
    return movie_docs(read_table(spark, base_dir, "movies"))


def text_analyze(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyze(read_table(spark, base_dir, "movies"))


def match_name(docs: DataFrame, text: str) -> DataFrame:
    return bm25(docs, "movie_id", "name_terms", query_terms(text))


def search_match_bm25(spark: SparkSession, base_dir: str, q: str = "river light") -> DataFrame:
    return match_name(_docs(spark, base_dir), q)


def _multi(docs: DataFrame, q: str) -> dict[str, DataFrame]:
    terms = query_terms(q)
    return {
        "name": bm25(docs, "movie_id", "name_terms", terms),
        "genres": bm25(docs, "movie_id", "genre_terms", terms),
    }


def search_multi_match(spark: SparkSession, base_dir: str, q: str = "drama river") -> DataFrame:
    return best_field(_multi(_docs(spark, base_dir), q), "movie_id")


def search_combined_fields(spark: SparkSession, base_dir: str, q: str = "drama river") -> DataFrame:
    """Movies ranked as if name and genres were one field, with the term statistics of both together."""
    docs = _docs(spark, base_dir).select("movie_id", F.concat("name_terms", "genre_terms").alias("terms"))
    return bm25(docs, "movie_id", "terms", query_terms(q))


def search_dis_max(spark: SparkSession, base_dir: str, q: str = "drama river", tie_breaker: float = 0.3) -> DataFrame:
    return best_field(_multi(_docs(spark, base_dir), q), "movie_id", tie_breaker).select("movie_id", "score")


def search_bool_combine(spark: SparkSession, base_dir: str) -> DataFrame:
    """must: name matches 'river'; filter: 1950 <= year <= 2000; should: Drama (+1); must_not: Horror."""
    docs = _docs(spark, base_dir)
    must = match_name(docs, "river")
    attrs = docs.where(F.col("year").between(1950, 2000) & ~has_genre("Horror")).select(
        "movie_id", F.when(has_genre("Drama"), 1.0).otherwise(0.0).alias("_should")
    )
    return must.join(attrs, "movie_id").select("movie_id", (F.col("score") + F.col("_should")).alias("score"))


def search_boosting_demote(
    spark: SparkSession, base_dir: str, q: str = "river light", negative: str = "Horror", factor: float = 0.5
) -> DataFrame:
    docs = _docs(spark, base_dir)
    pos = match_name(docs, q)
    neg = docs.select("movie_id", has_genre(negative).alias("demoted"))
    return pos.join(neg, "movie_id").select(
        "movie_id", F.when(F.col("demoted"), F.col("score") * factor).otherwise(F.col("score")).alias("score"), "demoted"
    )


def search_constant_score(spark: SparkSession, base_dir: str, genre: str = "Comedy", score: float = 1.5) -> DataFrame:
    return _docs(spark, base_dir).where(has_genre(genre)).select("movie_id", F.lit(score).alias("score"))


def search_fuzzy(spark: SparkSession, base_dir: str, term: str = "rivers") -> DataFrame:
    w = term.lower()
    budget = levenshtein_budget(w)
    docs = _docs(spark, base_dir)
    dists = F.transform("name_terms", lambda t: F.levenshtein(t, F.lit(w), budget))
    best = F.array_min(F.filter(dists, lambda d: d >= 0))
    return docs.select("movie_id", best.alias("distance")).where(F.col("distance").isNotNull()).select(
        "movie_id", F.col("distance").cast("int"), (1.0 / (1.0 + F.col("distance"))).alias("score")
    )


def search_prefix(spark: SparkSession, base_dir: str, prefix: str = "bro") -> DataFrame:
    docs = _docs(spark, base_dir)
    return docs.where(F.exists("name_terms", lambda t: t.startswith(prefix))).select(
        "movie_id", F.lit(1.0).alias("score")
    )


def search_wildcard(spark: SparkSession, base_dir: str, pattern: str = "b?r*") -> DataFrame:
    rx = wildcard_regex(pattern)
    docs = _docs(spark, base_dir)
    return docs.where(F.exists("name_terms", lambda t: t.rlike(rx))).select("movie_id", F.lit(1.0).alias("score"))


def search_regexp(spark: SparkSession, base_dir: str, pattern: str = "st[a-z]+n") -> DataFrame:
    rx = "^(?:" + pattern + ")$"
    docs = _docs(spark, base_dir)
    return docs.where(F.exists("name_terms", lambda t: t.rlike(rx))).select("movie_id", F.lit(1.0).alias("score"))


def search_terms_keyword(spark: SparkSession, base_dir: str, values=("Sci-Fi", "Film-Noir")) -> DataFrame:
    wanted = F.array(*[F.lit(v) for v in values])
    return _docs(spark, base_dir).where(F.arrays_overlap("genre_keywords", wanted)).select(
        "movie_id", F.lit(1.0).alias("score")
    )


def in_range(col: str, gt=None, gte=None, lt=None, lte=None):
    c = F.col(col)
    cond = c.isNotNull()
    if gt is not None:
        cond = cond & (c > gt)
    if gte is not None:
        cond = cond & (c >= gte)
    if lt is not None:
        cond = cond & (c < lt)
    if lte is not None:
        cond = cond & (c <= lte)
    return cond


def search_range(spark: SparkSession, base_dir: str, gte: int = 1990, lt: int = 2000) -> DataFrame:
    return _docs(spark, base_dir).where(in_range("year", gte=gte, lt=lt)).select(
        "movie_id", "year", F.lit(1.0).alias("score")
    )


def search_page_sorted(spark: SparkSession, base_dir: str, offset: int = 20, size: int = 10) -> DataFrame:
    docs = _docs(spark, base_dir).select("movie_id", "name", "year")
    return page(docs, [F.col("year").desc_nulls_last(), F.col("movie_id").asc()], offset, size).select(
        "pos", "movie_id", "name", "year"
    )


def search_term_buckets(spark: SparkSession, base_dir: str, min_year: int = 2000, size: int = 10) -> DataFrame:
    hits = _docs(spark, base_dir).where(F.col("year") >= min_year)
    counts = hits.select(F.explode("genre_keywords").alias("genre"), "movie_id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    return top_k(counts, [F.col("n_docs").desc(), F.col("genre").asc()], size)


def search_hits_rating_stats(spark: SparkSession, base_dir: str, q: str = "river light") -> DataFrame:
    docs = _docs(spark, base_dir)
    hits = match_name(docs, q).join(docs.select("movie_id", "year"), "movie_id").where(F.col("year").isNotNull())
    per_movie = ratings_per_movie(read_table(spark, base_dir, "ratings"))
    return (
        hits.join(per_movie, "movie_id", "left")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_hits"),
            F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
            (F.sum("sum_rating") / F.sum("n_ratings")).alias("mean_rating"),
        )
    )


_PARSE = """
WITH p AS (
  SELECT movie_id,
    CASE WHEN regexp_matches(title, '^(.*) \\(([0-9]+)\\)') THEN regexp_extract(title, '^(.*) \\(([0-9]+)\\)', 1) ELSE title END AS name,
    CASE WHEN regexp_matches(title, '^(.*) \\(([0-9]+)\\)') THEN TRY_CAST(regexp_extract(title, '^(.*) \\(([0-9]+)\\)', 2) AS INTEGER) END AS year,
    string_split(genres, '|') AS g
  FROM movies
)
"""

CONSTANT_SCORE_SQL = "SELECT movie_id, CAST(1.5 AS DOUBLE) AS score FROM movies WHERE list_contains(string_split(genres, '|'), 'Comedy')"

TERMS_KEYWORD_SQL = """
SELECT movie_id, CAST(1.0 AS DOUBLE) AS score FROM movies
WHERE list_has_any(string_split(genres, '|'), ['Sci-Fi', 'Film-Noir'])
"""

RANGE_SQL = _PARSE + "SELECT movie_id, year, CAST(1.0 AS DOUBLE) AS score FROM p WHERE year >= 1990 AND year < 2000"

PAGE_SORTED_SQL = _PARSE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY year DESC NULLS LAST, movie_id) AS pos, movie_id, name, year FROM p
) WHERE pos > 20 AND pos <= 30
"""

TERM_BUCKETS_SQL = _PARSE + """
SELECT genre, count(*) AS n_docs FROM (SELECT unnest(g) AS genre FROM p WHERE year >= 2000)
GROUP BY genre ORDER BY n_docs DESC, genre LIMIT 10
"""

_NAME_TERMS = _PARSE.rstrip().rstrip(")") + r"""
), d AS (SELECT movie_id, year, g, regexp_extract_all(lower(name), '[\pL\pN]+') AS terms FROM p)
"""

BM25_SQL = _NAME_TERMS + """
, st AS (SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM d),
q AS (SELECT unnest(['river', 'light']) AS term),
tf AS (SELECT d.movie_id, q.term, len(list_filter(d.terms, lambda x: x = q.term)) AS tf, len(d.terms) AS dl FROM d, q),
df AS (SELECT term, count(*) FILTER (WHERE tf > 0) AS df FROM tf GROUP BY term)
SELECT tf.movie_id,
       sum(ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2 / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / st.avgdl))) AS score
FROM tf JOIN df USING (term), st WHERE tf.tf > 0 GROUP BY tf.movie_id
"""

PREFIX_SQL = _NAME_TERMS + "SELECT movie_id, CAST(1.0 AS DOUBLE) AS score FROM d WHERE len(list_filter(terms, lambda x: starts_with(x, 'bro'))) > 0"

WILDCARD_SQL = _NAME_TERMS + "SELECT movie_id, CAST(1.0 AS DOUBLE) AS score FROM d WHERE len(list_filter(terms, lambda x: regexp_full_match(x, 'b.r.*'))) > 0"

REGEXP_SQL = _NAME_TERMS + "SELECT movie_id, CAST(1.0 AS DOUBLE) AS score FROM d WHERE len(list_filter(terms, lambda x: regexp_full_match(x, 'st[a-z]+n'))) > 0"

FUZZY_SQL = _NAME_TERMS + """
SELECT movie_id, CAST(min(levenshtein(t, 'rivers')) AS INTEGER) AS distance, CAST(1.0 / (1 + min(levenshtein(t, 'rivers'))) AS DOUBLE) AS score
FROM (SELECT movie_id, unnest(terms) AS t FROM d) WHERE levenshtein(t, 'rivers') <= 2 GROUP BY movie_id
"""

ANALYZE_SQL = _NAME_TERMS + """
SELECT movie_id, 'name' AS field, CAST(i - 1 AS INTEGER) AS position, terms[i] AS term
FROM (SELECT movie_id, terms, unnest(range(1, len(terms) + 1)) AS i FROM d)
UNION ALL
SELECT movie_id, 'genres', CAST(i - 1 AS INTEGER), g[i] FROM (SELECT movie_id, g, unnest(range(1, len(g) + 1)) AS i FROM d)
"""


def search_rescore(spark: SparkSession, base_dir: str, q: str = "river light", pinned=(1,)) -> DataFrame:
    """BM25 hits rescored by popularity: score * (1 + ln(1 + ratings of the movie)); pinned ids flagged to rank first."""
    from strata.search.filters import rescore

    docs = _docs(spark, base_dir)
    hits = match_name(docs, q)
    pop = ratings_per_movie(read_table(spark, base_dir, "ratings")).select("movie_id", "n_ratings")
    with_pop = docs.select("movie_id").join(pop, "movie_id", "left")
    factor = F.lit(1.0) + F.log1p(F.coalesce(F.col("n_ratings"), F.lit(0)).cast("double"))
    return rescore(hits, with_pop, "movie_id", factor, pinned).select("movie_id", "score", "pinned")


RESCORE_SQL = BM25_SQL.replace(
    "SELECT tf.movie_id,\n       sum(",
    "SELECT tf.movie_id AS movie_id,\n       sum(",
)
RESCORE_SQL = (
    "WITH bm AS (" + RESCORE_SQL + "), pop AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id)\n"
    "SELECT bm.movie_id, bm.score * (1 + ln(1 + coalesce(pop.n, 0))) AS score,\n"
    "       CASE WHEN bm.movie_id = 1 THEN 1 END AS pinned\n"
    "FROM bm LEFT JOIN pop ON pop.movie_id = bm.movie_id"
)


def _bm25_cte(name: str, terms: str, query: list[str]) -> str:
    """A CTE ``name(movie_id, score)`` with BM25 of the query terms over the term list ``terms`` of ``docs``."""
    q = ", ".join(f"'{t}'" for t in query)
    return f"""{name}_st AS (SELECT count(*) AS n, avg(len({terms})) AS avgdl FROM docs),
{name}_tf AS (SELECT docs.movie_id, q.term, len(list_filter({terms}, lambda x: x = q.term)) AS tf, len({terms}) AS dl
              FROM docs, (SELECT unnest([{q}]) AS term) q),
{name}_df AS (SELECT term, count(*) FILTER (WHERE tf > 0) AS df FROM {name}_tf GROUP BY term),
{name} AS (
  SELECT t.movie_id, sum(ln(1 + (st.n - d.df + 0.5) / (d.df + 0.5)) * t.tf * 2.2 / (t.tf + 1.2 * (0.25 + 0.75 * t.dl / st.avgdl))) AS score
  FROM {name}_tf t JOIN {name}_df d USING (term), {name}_st st WHERE t.tf > 0 GROUP BY t.movie_id
)"""


_DOCS = _PARSE.rstrip().rstrip(")") + r"""
), docs AS (
  SELECT movie_id, year, g, regexp_extract_all(lower(name), '[\pL\pN]+') AS name_terms,
         regexp_extract_all(lower(array_to_string(g, ' ')), '[\pL\pN]+') AS genre_terms
  FROM p
),
"""

MULTI_MATCH_SQL = _DOCS + _bm25_cte("n", "name_terms", ["drama", "river"]) + ",\n" + _bm25_cte("gs", "genre_terms", ["drama", "river"]) + """
SELECT coalesce(n.movie_id, gs.movie_id) AS movie_id, greatest(coalesce(n.score, 0), coalesce(gs.score, 0)) AS score,
       CASE WHEN coalesce(n.score, -1) >= coalesce(gs.score, -1) THEN 'name' ELSE 'genres' END AS best_field
FROM n FULL OUTER JOIN gs ON n.movie_id = gs.movie_id
"""

COMBINED_FIELDS_SQL = _DOCS + _bm25_cte("m", "list_concat(name_terms, genre_terms)", ["drama", "river"]) + "\nSELECT movie_id, score FROM m"

DIS_MAX_SQL = _DOCS + _bm25_cte("n", "name_terms", ["drama", "river"]) + ",\n" + _bm25_cte("gs", "genre_terms", ["drama", "river"]) + """
SELECT coalesce(n.movie_id, gs.movie_id) AS movie_id,
       greatest(coalesce(n.score, 0), coalesce(gs.score, 0))
       + 0.3 * (coalesce(n.score, 0) + coalesce(gs.score, 0) - greatest(coalesce(n.score, 0), coalesce(gs.score, 0))) AS score
FROM n FULL OUTER JOIN gs ON n.movie_id = gs.movie_id
"""

BOOL_COMBINE_SQL = _DOCS + _bm25_cte("m", "name_terms", ["river"]) + """
SELECT m.movie_id, m.score + CASE WHEN list_contains(docs.g, 'Drama') THEN 1.0 ELSE 0.0 END AS score
FROM m JOIN docs ON docs.movie_id = m.movie_id
WHERE docs.year BETWEEN 1950 AND 2000 AND NOT list_contains(docs.g, 'Horror')
"""

BOOSTING_SQL = _DOCS + _bm25_cte("m", "name_terms", ["river", "light"]) + """
SELECT m.movie_id, CASE WHEN list_contains(docs.g, 'Horror') THEN m.score * 0.5 ELSE m.score END AS score,
       list_contains(docs.g, 'Horror') AS demoted
FROM m JOIN docs ON docs.movie_id = m.movie_id
"""

HITS_RATING_STATS_SQL = _DOCS + _bm25_cte("m", "name_terms", ["river", "light"]) + """
, hits AS (SELECT m.movie_id, docs.year FROM m JOIN docs ON docs.movie_id = m.movie_id WHERE docs.year IS NOT NULL),
r AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM ratings GROUP BY movie_id)
SELECT hits.year, count(*) AS n_hits, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_ratings, sum(r.s) / sum(r.n) AS mean_rating
FROM hits LEFT JOIN r ON r.movie_id = hits.movie_id GROUP BY hits.year
"""
