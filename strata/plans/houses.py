"""House table profiles: nulls, failed integer casts, summaries and min-max scaling.

Each profile is one aggregate pass over the table; only per-column summary
rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profile import cast_profile, null_profile, summarize
from strata.session import read_table, work_dir

SUMMARY_COLUMNS = ["year_built", "lot_area", "first_flr_sf", "second_flr_sf", "sale_price"]
AREA_FEATURES = {"lot_area": "lot_area_s", "first_flr_sf": "first_floor_s", "second_flr_sf": "second_floor_s"}


def min_max_scale(df: DataFrame, features: dict[str, str], key: str) -> tuple[DataFrame, DataFrame]:
    """(x - min) / (max - min), 0.5 when max = min; also returns each feature's minimum and maximum."""
    bounds = df.agg(*[e for c in features for e in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    cols = []
    for c, out in features.items():
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        if lo is None or hi == lo:
            cols.append(F.when(F.col(c).isNotNull(), F.lit(0.5)).alias(out))
        else:
            cols.append(((F.col(c) - F.lit(lo)) / F.lit(float(hi - lo))).alias(out))
    report = df.sparkSession.createDataFrame(
        [(c, float(bounds[f"lo_{c}"]) if bounds[f"lo_{c}"] is not None else None,
          float(bounds[f"hi_{c}"]) if bounds[f"hi_{c}"] is not None else None) for c in features],
        "feature string, min double, max double",
    )
    return df.select(key, *cols), report


def house_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return null_profile(read_table(spark, base_dir, "houses"))


def house_cast_profile(spark: SparkSession, base_dir: str, columns=("garage_cars",)) -> DataFrame:
    return cast_profile(read_table(spark, base_dir, "houses"), list(columns))


def house_column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarize(read_table(spark, base_dir, "houses"), SUMMARY_COLUMNS)


def house_feature_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    scaled, report = min_max_scale(read_table(spark, base_dir, "houses"), AREA_FEATURES, "house_id")
    report.write.mode("overwrite").parquet(work_dir(spark, "house_feature_bounds"))
    return scaled


def summary_sql(table: str, cols: list[str]) -> str:
    """Reference SQL for ``summarize``: moments plus discrete quartiles by explicit ranks."""
    parts = []
    for c in cols:
        q = lambda p, c=c: (
            f"(SELECT min(v) FROM (SELECT CAST({c} AS DOUBLE) AS v, row_number() OVER (ORDER BY {c}) AS rn, "
            f"count(*) OVER () AS n FROM {table} WHERE {c} IS NOT NULL) WHERE rn >= greatest(1, ceil({p} * n)))"
        )
        parts.append(
            f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
            f"CAST(min({c}) AS DOUBLE) AS min, {q(0.25)} AS q25, {q(0.5)} AS q50, {q(0.75)} AS q75, "
            f"CAST(max({c}) AS DOUBLE) AS max FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_SUMMARY_SQL = summary_sql("houses", SUMMARY_COLUMNS)

MINMAX_SQL = """
WITH b AS (SELECT min(lot_area) a0, max(lot_area) a1, min(first_flr_sf) f0, max(first_flr_sf) f1,
                  min(second_flr_sf) s0, max(second_flr_sf) s1 FROM houses)
SELECT house_id,
  CASE WHEN a1 = a0 THEN 0.5 ELSE (lot_area - a0) / (a1 - a0) END AS lot_area_s,
  CASE WHEN f1 = f0 THEN 0.5 ELSE (first_flr_sf - f0) / (f1 - f0) END AS first_floor_s,
  CASE WHEN s1 = s0 THEN 0.5 ELSE (second_flr_sf - s0) / (s1 - s0) END AS second_floor_s
FROM houses, b
"""

CAST_PROFILE_SQL = """
SELECT 'garage_cars' AS "column", count(*) FILTER (WHERE garage_cars IS NULL) AS n_null,
  count(*) FILTER (WHERE garage_cars IS NOT NULL AND NOT coalesce(regexp_full_match(trim(garage_cars), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(garage_cars) AS INTEGER) IS NOT NULL, false)) AS n_bad,
  coalesce(list_sort(list_distinct(list(garage_cars) FILTER (WHERE garage_cars IS NOT NULL AND NOT coalesce(
      regexp_full_match(trim(garage_cars), '[+-]?[0-9]+') AND TRY_CAST(trim(garage_cars) AS INTEGER) IS NOT NULL, false)))), []) AS bad_values
FROM houses
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null FROM houses"
    for c in [
        "house_id", "year_built", "year_remod_add", "lot_area", "first_flr_sf", "second_flr_sf", "bedroom_abv_gr",
        "kitchen_abv_gr", "tot_rms_abv_grd", "garage_cars", "kitchen_qual", "functional", "roof_matl", "roof_style",
        "heating", "sale_price",
    ]
)
