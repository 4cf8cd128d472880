"""Text jobs over short posts and review texts: normalisation, postings, TF-IDF,
phrase and proximity search, stored-rule matching, histograms and word counts.

Posts may be delivered more than once; rows with the same post_id are copies,
so "documents" are distinct post ids (one shuffle on post_id).  Term arrays
are computed once per document on the scan; per-term statistics are grouped
aggregates that Spark combines map-side before shuffling, so frequent terms
never gather raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.text import analyzed_terms, words
from strata.functions.times import parse_iso_instant
from strata.operators.ranking import top_k
from strata.plans.movie_search import query_terms
from strata.search.scoring import phrase_matches, phrase_prefix_matches, span_near
from strata.session import read_table, use_utc

STOP_WORDS = ["the", "a", "of", "and", "to", "in", "is", "it"]
# Synonym rewrites applied after stop-word removal.
REWRITES = {
    "superb": "good",
    "lovely": "good",
    "brilliant": "good",
    "wonderful": "good",
    "dull": "bad",
    "awful": "bad",
    "boring": "bad",
    "terrible": "bad",
}
# Word polarity lexicon: +1 and -1 words; every other word scores 0.
POLARITY = {
    "superb": 1, "lovely": 1, "brilliant": 1, "delightful": 1, "gripping": 1, "wonderful": 1, "charming": 1, "vivid": 1,
    "dull": -1, "awful": -1, "boring": -1, "tedious": -1, "clumsy": -1, "terrible": -1, "bland": -1, "dreadful": -1,
}
PERCOLATE_RULES = {"r1": ["spark"], "r2": ["river", "light"], "r3": ["data", "cluster"], "r4": ["boring", "dull"]}


def post_docs(posts: DataFrame) -> DataFrame:
    """One row per post id, with its analysed terms."""
    return posts.dropDuplicates(["post_id"]).withColumn("terms", analyzed_terms(F.col("text")))


def map_literal(d: dict) -> F.Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def normalize(docs: DataFrame, stop_words: Sequence[str], rewrites: dict[str, str]) -> DataFrame:
    """Positioned terms without stop words, synonyms rewritten, original positions kept."""
    stop = F.array(*[F.lit(w) for w in stop_words])
    rw = map_literal(rewrites)
    t = docs.select("post_id", F.posexplode("terms").alias("position", "term"))
    return t.where(~F.array_contains(stop, F.col("term"))).select(
        "post_id",
        F.col("position").cast("int"),
        F.coalesce(F.try_element_at(rw, F.col("term")), F.col("term")).alias("term"),
    )


def postings(docs: DataFrame) -> DataFrame:
    t = docs.select("post_id", F.posexplode("terms").alias("position", "term"))
    return t.groupBy("term", "post_id").agg(
        F.count(F.lit(1)).cast("int").alias("tf"), F.array_sort(F.collect_list(F.col("position").cast("int"))).alias("positions")
    )


def tf_idf(docs: DataFrame) -> DataFrame:
    """tf share of the post times ln(N / posts containing the term)."""
    with_text = docs.where(F.col("text").isNotNull())
    n_docs = with_text.count()
    per = with_text.select("post_id", F.size("terms").alias("dl"), F.explode("terms").alias("term")).groupBy(
        "post_id", "term"
    ).agg(F.count(F.lit(1)).alias("tf"), F.first("dl").alias("dl"))
    # Adaptive execution broadcasts a small vocabulary and splits frequent terms of a large one.
    df_t = per.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return per.join(df_t, "term").select(
        "post_id",
        "term",
        (F.col("tf") / F.col("dl")).alias("tf_share"),
        F.log(F.lit(float(n_docs)) / F.col("df")).alias("idf"),
        ((F.col("tf") / F.col("dl")) * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("tfidf"),
    )


def rules_table(spark: SparkSession, rules: dict[str, Sequence[str]]) -> DataFrame:
    rows = [(rid, t) for rid, terms in rules.items() for t in dict.fromkeys(terms)]
    return spark.createDataFrame(rows, StructType([StructField("rule_id", StringType()), StructField("term", StringType())]))


def match_rules(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """(post_id, rule_id) where every term of the rule occurs in the post.

    Rules are joined to distinct post terms on the term, then matched terms are
    counted per (post, rule).
    """
    sizes = rules.groupBy("rule_id").agg(F.count(F.lit(1)).alias("_need"))
    r = rules.join(sizes, "rule_id")
    pt = docs.select("post_id", F.explode(F.array_distinct("terms")).alias("term"))
    hits = pt.join(r, "term").groupBy("post_id", "rule_id").agg(F.count(F.lit(1)).alias("_n"), F.first("_need").alias("_need"))
    return hits.where(F.col("_n") == F.col("_need")).select("post_id", "rule_id")


def filled_day_counts(posts: DataFrame) -> DataFrame:
    docs = posts.dropDuplicates(["post_id"]).select(
        F.to_date(parse_iso_instant(F.col("created_at"))).alias("day"),
        F.coalesce(F.col("lang"), F.lit("null")).alias("lang"),
    )
    counts = docs.where(F.col("day").isNotNull()).groupBy("day", "lang").agg(F.count(F.lit(1)).alias("n_posts"))
    span = docs.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    series = docs.select("lang").distinct()
    if span["lo"] is None:
        return counts.select("day", "lang", "n_posts")
    grid = series.select(
        F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("day"), "lang"
    )
    return grid.join(counts, ["day", "lang"], "left").select(
        "day", "lang", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts")
    )


def polarity_windows(posts: DataFrame, lexicon: dict[str, int], size: str = "5 minutes") -> DataFrame:
    lex = map_literal(lexicon)
    scored = posts.select(
        parse_iso_instant(F.col("created_at")).alias("ts"),
        F.aggregate(
            F.transform(analyzed_terms(F.col("text")), lambda t: F.coalesce(F.try_element_at(lex, t), F.lit(0))),
            F.lit(0),
            lambda acc, x: acc + x,
        ).alias("polarity"),
    ).where(F.col("ts").isNotNull())
    return scored.groupBy(F.window("ts", size)).agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("polarity").alias("mean_polarity")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_posts", "mean_polarity")


def top_words(texts: DataFrame, col: str, k: int = 10) -> DataFrame:
    counts = texts.select(F.explode(words(F.col(col))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)


# ---- queries over the table folder -------------------------------------------------


def _docs(spark, base_dir):
    return post_docs(read_table(spark, base_dir, "posts"))


def text_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize(_docs(spark, base_dir), STOP_WORDS, REWRITES)


def text_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return postings(_docs(spark, base_dir))


def tf_idf_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return tf_idf(_docs(spark, base_dir))


def search_match_phrase(spark: SparkSession, base_dir: str, phrase: str = "the river", slop: int = 1) -> DataFrame:
    hits = phrase_matches(_docs(spark, base_dir), "post_id", "terms", query_terms(phrase), slop)
    return hits.select("post_id", F.col("n_matches").cast("double").alias("score")).where(F.col("score") > 0)


def search_phrase_prefix(spark: SparkSession, base_dir: str, phrase: str = "the riv") -> DataFrame:
    hits = phrase_prefix_matches(_docs(spark, base_dir), "post_id", "terms", query_terms(phrase))
    return hits.select("post_id", F.col("n_matches").cast("double").alias("score")).where(F.col("score") > 0)


def search_span_near(
    spark: SparkSession, base_dir: str, first: str = "the", second: str = "book", max_gap: int = 3
) -> DataFrame:
    """Posts where ``second`` follows ``first`` with at most ``max_gap`` terms between them."""
    return span_near(_docs(spark, base_dir), "post_id", "terms", first, second, max_gap)


def search_terms_set(
    spark: SparkSession, base_dir: str, terms=("river", "light", "night", "stone", "music"), minimum: int = 2
) -> DataFrame:
    wanted = F.array(*[F.lit(t) for t in dict.fromkeys(terms)])
    n = F.size(F.array_intersect(F.array_distinct("terms"), wanted))
    return _docs(spark, base_dir).select("post_id", n.cast("int").alias("n_terms")).where(F.col("n_terms") >= minimum)


def more_like_this(docs: DataFrame, min_terms: int = 20, n_key: int = 10, min_shared: int = 3) -> DataFrame:
    """Posts sharing at least ``min_shared`` of the seed post's ``n_key`` strongest TF-IDF terms."""
    seed = docs.where(F.size("terms") >= min_terms).agg(F.min("post_id").alias("s")).first()["s"]
    if seed is None:
        return docs.sparkSession.createDataFrame([], "post_id bigint, n_shared int, score double")
    seed_terms = docs.where(F.col("post_id") == seed).select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("tf")
    )
    dl = docs.where(F.col("post_id") == seed).select(F.size("terms").alias("dl")).first()["dl"]
    with_text = docs.where(F.col("text").isNotNull())
    n_docs = with_text.count()
    df_t = (
        with_text.select("post_id", F.explode(F.array_distinct("terms")).alias("term"))
        # The seed is one post, so its distinct terms are bounded by one text.
        .join(F.broadcast(seed_terms.select("term")), "term", "left_semi")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    weighted = seed_terms.join(df_t, "term").select(
        "term", ((F.col("tf") / F.lit(float(dl))) * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("w")
    )
    key = top_k(weighted, [F.col("w").desc(), F.col("term").asc()], n_key).collect()
    weights = {r["term"]: r["w"] for r in key}
    key_arr = F.array(*[F.lit(t) for t in weights])
    shared = F.array_intersect(F.array_distinct("terms"), key_arr)
    wmap = map_literal(weights)
    score = F.aggregate(shared, F.lit(0.0), lambda acc, t: acc + F.try_element_at(wmap, t))
    return (
        docs.where(F.col("post_id") != seed)
        .select("post_id", F.size(shared).cast("int").alias("n_shared"), score.alias("score"))
        .where(F.col("n_shared") >= min_shared)
    )


def search_more_like_this(spark: SparkSession, base_dir: str) -> DataFrame:
    return more_like_this(_docs(spark, base_dir))


def search_percolate_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_rules(_docs(spark, base_dir), rules_table(spark, PERCOLATE_RULES))


def post_date_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return filled_day_counts(read_table(spark, base_dir, "posts"))


def post_polarity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return polarity_windows(read_table(spark, base_dir, "posts"), POLARITY)


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words(read_table(spark, base_dir, "reviews"), "reviewText")


_TERMS = r"""
WITH d AS (
  SELECT post_id, any_value(text) AS text,
         coalesce(regexp_extract_all(lower(any_value(text)), '[\pL\pN]+'), []) AS terms
  FROM posts GROUP BY post_id
)
"""

POSTINGS_SQL = _TERMS + """
SELECT term, post_id, CAST(count(*) AS INTEGER) AS tf, list_sort(list(CAST(pos AS INTEGER))) AS positions
FROM (SELECT post_id, terms[i] AS term, i - 1 AS pos FROM (SELECT post_id, terms, unnest(range(1, len(terms) + 1)) AS i FROM d))
GROUP BY term, post_id
"""

NORMALIZE_SQL = _TERMS + """
SELECT post_id, CAST(pos AS INTEGER) AS position,
  CASE WHEN term IN ('superb', 'lovely', 'brilliant', 'wonderful') THEN 'good'
       WHEN term IN ('dull', 'awful', 'boring', 'terrible') THEN 'bad' ELSE term END AS term
FROM (SELECT post_id, terms[i] AS term, i - 1 AS pos FROM (SELECT post_id, terms, unnest(range(1, len(terms) + 1)) AS i FROM d))
WHERE term NOT IN ('the', 'a', 'of', 'and', 'to', 'in', 'is', 'it')
"""

TF_IDF_SQL = _TERMS + """
, t AS (SELECT post_id, len(terms) AS dl, unnest(terms) AS term FROM d WHERE text IS NOT NULL),
per AS (SELECT post_id, term, count(*) AS tf, any_value(dl) AS dl FROM t GROUP BY post_id, term),
dfs AS (SELECT term, count(*) AS df FROM per GROUP BY term),
n AS (SELECT count(*) AS n FROM d WHERE text IS NOT NULL)
SELECT per.post_id, per.term, per.tf / per.dl AS tf_share, ln(n.n / dfs.df) AS idf, per.tf / per.dl * ln(n.n / dfs.df) AS tfidf
FROM per JOIN dfs USING (term), n
"""

TERMS_SET_SQL = _TERMS + """
SELECT post_id, CAST(len(list_intersect(list_distinct(terms), ['river', 'light', 'night', 'stone', 'music'])) AS INTEGER) AS n_terms
FROM d WHERE len(list_intersect(list_distinct(terms), ['river', 'light', 'night', 'stone', 'music'])) >= 2
"""

PERCOLATE_SQL = _TERMS + """
SELECT post_id, rule_id FROM d, (VALUES ('r1', ['spark']), ('r2', ['river', 'light']), ('r3', ['data', 'cluster']),
                                        ('r4', ['boring', 'dull'])) AS r(rule_id, rterms)
WHERE list_has_all(terms, rterms)
"""

SPAN_NEAR_SQL = _TERMS + """
, p AS (SELECT post_id, terms[i] AS term, i AS pos FROM (SELECT post_id, terms, unnest(range(1, len(terms) + 1)) AS i FROM d))
SELECT a.post_id, CAST(min(b.pos - a.pos - 1) AS INTEGER) AS min_gap
FROM p a JOIN p b ON a.post_id = b.post_id AND a.term = 'the' AND b.term = 'book' AND b.pos - a.pos BETWEEN 1 AND 4
GROUP BY a.post_id
"""

WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(reviewText, '[ \t\n\r\f\v]+')) AS word FROM reviews
) WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT 10
"""

_POST_TIME = r"""CAST(TRY_CAST(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
    THEN regexp_replace(created_at, '([+-]\d{2})(\d{2})$', '\1:\2') END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)"""

DATE_HISTOGRAM_SQL = """
WITH d AS (SELECT post_id, any_value(created_at) AS created_at, any_value(lang) AS lang FROM posts GROUP BY post_id),
t AS (SELECT CAST(""" + _POST_TIME + """ AS DATE) AS day, coalesce(lang, 'null') AS lang FROM d),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM t),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM span),
series AS (SELECT DISTINCT lang FROM t),
c AS (SELECT day, lang, count(*) AS n FROM t WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT days.day, series.lang, coalesce(c.n, 0) AS n_posts
FROM days CROSS JOIN series LEFT JOIN c ON c.day = days.day AND c.lang = series.lang
"""

POLARITY_TREND_SQL = r"""
WITH t AS (SELECT """ + _POST_TIME + r""" AS ts, regexp_extract_all(lower(text), '[\pL\pN]+') AS terms FROM posts),
s AS (
  SELECT ts, coalesce(list_sum(list_transform(terms, lambda w:
    CASE WHEN w IN ('superb', 'lovely', 'brilliant', 'delightful', 'gripping', 'wonderful', 'charming', 'vivid') THEN 1
         WHEN w IN ('dull', 'awful', 'boring', 'tedious', 'clumsy', 'terrible', 'bland', 'dreadful') THEN -1 ELSE 0 END)), 0) AS pol
  FROM t WHERE ts IS NOT NULL
)
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS n_posts, avg(pol) AS mean_polarity
FROM s GROUP BY 1, 2
"""
