"""Tables that are folders of files, read as streams."""

import datetime as dt

from strata.plans import streams


def save(spark, rows, schema, base, name):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{base}/{name}.parquet")


def test_successes_after_failures_of_a_folder_table(spark, scratch):
    """The log lines are made up for the test."""
    start = dt.datetime(2024, 3, 1, 12)

    def line(minute, text, host="db-01"):
        return start + dt.timedelta(minutes=minute), {"host": host}, bytearray(f"sshd[1]: {text} port 22 ssh2".encode()), "{}"

    failed, accepted = "Failed password for root from 192.0.2.7", "Accepted password for root from 192.0.2.7"
    rows = [line(0, failed), line(3, failed), line(12, accepted), line(12, accepted), line(5, accepted, "db-02"), line(30, accepted)]
    save(spark, rows, "received_at timestamp, headers map<string, string>, body binary, shipper string", scratch, "log_records")
    found = streams.login_success_after_failures(spark, scratch).select("host", "user", "source", "n_failures_before").collect()
    assert found == [("db-01", "root", "192.0.2.7", 1)] * 2
    assert streams.failed_login_totals(spark, scratch).collect() == [("192.0.2.7", 2)]


def test_keyword_posts_of_a_folder_table(spark, scratch):
    """The posts are made up for the test; those of a table with a longer name take no part."""
    posts = [(1, "t", "en", "Try #Spark", "a"), (2, "t", "en", "sparkle", "a"), (3, "t", "fr", "spark", "b"), (4, "t", "es", "los DATOS", "b")]
    for name in ("posts", "old_posts", "posts.parquet_old"):
        save(spark, posts, "post_id bigint, created_at string, lang string, text string, user_name string", scratch, name)
    found = streams.post_keyword_filter(spark, scratch).collect()
    assert sorted(found) == [(1, "t", "en", "Try #Spark"), (4, "t", "es", "los DATOS")]


def test_enriched_ratings_of_folder_tables(spark, scratch):
    save(spark, [(1, 10, 4.0, 60), (1, 10, 4.0, 60), (2, 11, 3.5, 0)], "user_id bigint, movie_id bigint, rating double, rated_at bigint", scratch, "ratings")
    save(spark, [(10, "Heat (1995)", "Crime")], "movie_id bigint, title string, genres string", scratch, "movies")
    found = streams.rating_stream_enrich(spark, scratch).drop("event_ts").collect()
    assert sorted(found) == [(1, 10, 4.0, "Heat (1995)", "Crime")] * 2 + [(2, 11, 3.5, None, None)]


def save_parts(spark, rows, schema, base, name, by):
    spark.createDataFrame(rows, schema).write.partitionBy(by).parquet(f"{base}/{name}.parquet")


def test_keyword_posts_of_a_partitioned_table(spark, scratch):
    """The posts are made up for the test."""
    posts = [(1, "t", "en", "Try #Spark"), (2, "t", "fr", "spark"), (3, "t", "es", "los DATOS")]
    save_parts(spark, posts, "post_id bigint, created_at string, lang string, text string", scratch, "posts", "lang")
    assert sorted(streams.post_keyword_filter(spark, scratch).collect()) == [(1, "t", "en", "Try #Spark"), (3, "t", "es", "los DATOS")]


def test_enriched_ratings_of_partitioned_tables(spark, scratch):
    """The ratings are made up for the test."""
    save_parts(spark, [(1, 10, 4.0, 60), (2, 11, 3.5, 0)], "user_id bigint, movie_id int, rating double, rated_at bigint", scratch, "ratings", "movie_id")
    save_parts(spark, [(10, "Heat (1995)", "Crime")], "movie_id bigint, title string, genres string", scratch, "movies", "genres")
    found = streams.rating_stream_enrich(spark, scratch).drop("event_ts").collect()
    assert sorted(found) == [(1, 10, 4.0, "Heat (1995)", "Crime"), (2, 11, 3.5, None, None)]
