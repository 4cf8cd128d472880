"""Movie documents: title parsing, bulk-format export and reload.

The bulk format pairs an action line ({"create": {"_index": ..., "_id": ...}})
with the document line that follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import keywords

# "Name (1998)" at the start of the title; the name is the longest possible prefix.
TITLE_YEAR = r"^(.*) \(([0-9]+)\)"


def parse_titles(movies: DataFrame, title: str = "title", genres: str = "genres") -> DataFrame:
    """Adds name, year (int or null) and the genre list; no match keeps the whole title."""
    t = F.col(title)
    matched = t.rlike(TITLE_YEAR)
    return movies.withColumns(
        {
            "name": F.when(matched, F.regexp_extract(t, TITLE_YEAR, 1)).otherwise(t),
            "year": F.when(matched, F.regexp_extract(t, TITLE_YEAR, 2).try_cast("int")),
            "genre_list": keywords(F.col(genres), "|"),
        }
    )


def to_bulk(docs: DataFrame, index: str, id_col: str, doc_cols: dict) -> DataFrame:
    """Action and document JSON per row; nulls are written as JSON null."""
    opts = {"ignoreNullFields": "false"}
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).alias("_id")).alias("create")), opts
    )
    document = F.to_json(F.struct(*[v.alias(k) for k, v in doc_cols.items()]), opts)
    return docs.select(F.col(id_col), action.alias("action"), document.alias("document"))


def write_bulk(bulk: DataFrame, target: str, rows_per_file: int = 500_000) -> None:
    """Text files where each action line is directly followed by its document line.

    Both lines go into one output value, so a pair can never be split across
    files; ``rows_per_file`` bounds file sizes for whole-file reloads.
    """
    (
        bulk.select(F.concat_ws("\n", "action", "document").alias("value"))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .text(target)
    )


BULK_DOC_SCHEMA = "struct<movieId:bigint,title:string,year:int,genres:array<string>>"


def read_bulk_pairs(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Pair lines by position within each file: (action, document) for line 2i, 2i+1.

    Each file is read whole (bulk files have bounded size), split into lines
    and numbered, so pairing never depends on how files are split into tasks.
    Files with an odd number of lines are rejected whole.  Returns (pairs,
    rejected files).
    """
    files = spark.read.text(source, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value")
    )
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))
    split = files.select("file", lines.alias("lines"))
    rejected = split.where(F.size("lines") % 2 == 1).select("file", F.size("lines").alias("n_lines"))
    ok = split.where(F.size("lines") % 2 == 0)
    pairs = ok.select(
        "file",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size("lines") / 2 - 1, F.lit(-1)).cast("int")),
                lambda i: F.struct(
                    i.alias("pair"),
                    F.get(F.col("lines"), i * 2).alias("action"),
                    F.get(F.col("lines"), i * 2 + 1).alias("document"),
                ),
            )
        ).alias("p"),
    ).where(F.col("p.action").isNotNull()).select("file", "p.pair", "p.action", "p.document")
    return pairs, rejected


FEED_ITEM_SCHEMA = "title STRING, description STRING, link STRING, pubDate STRING"


def clean_feed(items: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Feed items (one ``<item>`` XML document per row) to rows: tags and line breaks stripped, event time parsed."""
    item = F.from_xml(F.col(xml_col), FEED_ITEM_SCHEMA)

    def strip(c):
        return F.trim(F.regexp_replace(F.regexp_replace(c, r"<[^>]*>", " "), r"\s+", " "))

    return items.select(
        strip(item["title"]).alias("title"),
        strip(item["description"]).alias("description"),
        item["link"].alias("link"),
        F.try_to_timestamp(
            F.regexp_replace(item["pubDate"], r"^[A-Za-z]{3}, ", ""), F.lit("dd MMM yyyy HH:mm:ss Z")
        ).alias("published"),
    )


def evolve(*frames: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Union frames whose fields grew over time (missing fields become null), then apply declared types."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    for col, t in (types or {}).items():
        out = out.withColumn(col, F.col(col).try_cast(t))
    return out
