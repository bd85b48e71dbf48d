"""Weather, sentiment and combined-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.dates import sale_day
from demandcast.functions.text import keywords_key
from demandcast.functions.weather import condition_from_precipitation, simple_condition
from demandcast.operators import enrich, sentiment as SN, weather as W
from demandcast.operators.sales import daily_sales_by_location, prepare_sales
from demandcast.session import new_run_folder
from demandcast.sources.files import materialize
from demandcast.sources.tables import read_table

from demandcast.plans.sales import DAILY_SALES_BY_LOCATION_SQL, DAILY_SALES_SQL, SALE_DAY_SQL

# Keywords the upload flow follows when none are given.
DEFAULT_KEYWORDS = ["sale", "delivery", "price"]


def combined_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per city, city weather and post sentiment, filled (lazy)."""
    sales = daily_sales_by_location(read_table(spark, tables_dir, "sales_txn"))
    weather = read_table(spark, tables_dir, "weather_daily")
    senti = SN.daily_post_sentiment(read_table(spark, tables_dir, "posts"))
    return enrich.combine(sales, weather, senti)


def combine_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "combine_enrichment")
    return materialize(spark, combined_table(spark, tables_dir), f"{run}/combined")


def simplify_weather_conditions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = read_table(spark, tables_dir, "weather_daily")
    return w.select("obs_id", "Weather_Condition", simple_condition(F.col("Weather_Condition")).alias("Simple_Condition"))


def condition_from_precipitation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = read_table(spark, tables_dir, "weather_daily")
    return w.select("obs_id", "Precipitation", condition_from_precipitation(F.col("Precipitation")).alias("Rain_Condition"))


def parse_weather_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = W.parse_payloads(read_table(spark, tables_dir, "weather_payloads"))
    return p.select("request_id", "Location", "Date", "fetched_at", "status", "ok", *W.WEATHER_COLUMNS)


def fallback_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = W.parse_payloads(read_table(spark, tables_dir, "weather_payloads"))
    out = W.with_fallback(p, read_table(spark, tables_dir, "weather_daily"))
    return out.select("request_id", "Location", "Date", *W.WEATHER_COLUMNS, "source")


def daily_weather_from_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "daily_weather_from_payloads")
    out = W.daily_weather_from_payloads(
        read_table(spark, tables_dir, "weather_payloads"), read_table(spark, tables_dir, "weather_daily")
    )
    return materialize(spark, out, f"{run}/daily_weather")


def densify_weather_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.densify(read_table(spark, tables_dir, "weather_daily"))


def weather_gap_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.gap_fill(read_table(spark, tables_dir, "weather_daily"))


def weather_request_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "sales_txn")
    days = lines.select("Location", sale_day(F.col("Date")).alias("Date")).where(F.col("Date").isNotNull())
    return W.request_days(days, ["Location"])


def post_polarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = SN.distinct_posts(read_table(spark, tables_dir, "posts").select("post_id", "text"))
    return SN.post_polarity(posts, read_table(spark, tables_dir, "lexicon"))


def daily_post_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SN.daily_post_sentiment(read_table(spark, tables_dir, "posts"))


def sentiment_series_job(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    run = new_run_folder(spark, "sentiment_series")
    out = SN.sentiment_series(
        read_table(spark, tables_dir, "posts"), read_table(spark, tables_dir, "lexicon"), keywords
    )
    return materialize(spark, out, f"{run}/daily_sentiment")


def calendar_adjusted_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_table(spark, tables_dir, "sentiment_scores")
    return s.select(
        "score_id", "Date", "Sentiment_Score",
        SN.calendar_adjusted(F.col("Sentiment_Score"), F.col("Date")).alias("Adjusted_Score"),
    )


def sales_adjusted_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_table(spark, tables_dir, "sentiment_scores").select("score_id", "Date", "Sentiment_Score")
    daily = prepare_sales(read_table(spark, tables_dir, "sales_txn"))
    return SN.sales_adjusted(s, daily).select("score_id", "Date", "Sentiment_Score", "Adjusted_Score")


def normalize_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_table(spark, tables_dir, "sentiment_scores")
    return s.select("score_id", "Keywords", keywords_key(F.col("Keywords")).alias("Keywords_Key"))


# The same results stated in DuckDB SQL, for the tests.

SIMPLE_CONDITIONS_SQL = (
    "SELECT obs_id, Weather_Condition, CASE WHEN Weather_Condition IS NULL THEN NULL "
    "WHEN lower(Weather_Condition) SIMILAR TO '.*(sun|clear).*' THEN 'Sunny' "
    "WHEN lower(Weather_Condition) SIMILAR TO '.*(rain|drizzle|shower).*' THEN 'Rainy' "
    "WHEN lower(Weather_Condition) SIMILAR TO '.*(cloud|overcast).*' THEN 'Cloudy' "
    "WHEN lower(Weather_Condition) SIMILAR TO '.*(snow|flurries|blizzard).*' THEN 'Snowy' "
    "WHEN lower(Weather_Condition) SIMILAR TO '.*(storm|thunder|lightning).*' THEN 'Stormy' "
    "WHEN lower(Weather_Condition) SIMILAR TO '.*(fog|mist|haze).*' THEN 'Foggy' ELSE 'Other' END AS Simple_Condition "
    "FROM weather_daily"
)

RAIN_CONDITIONS_SQL = (
    "SELECT obs_id, Precipitation, CASE WHEN Precipitation IS NULL THEN NULL WHEN Precipitation = 0 THEN 'Sunny' "
    "WHEN Precipitation < 5 THEN 'Cloudy' WHEN Precipitation < 15 THEN 'Rainy' ELSE 'Stormy' END AS Rain_Condition "
    "FROM weather_daily"
)

PARSED_PAYLOADS_SQL = (
    "WITH p AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM weather_payloads), "
    "v AS (SELECT *, TRY_CAST(json_extract(j, '$.main.temp') AS DOUBLE) AS t, "
    "json_type(j, '$.main.temp') AS tt, json_extract_string(j, '$.weather[0].main') AS c, "
    "TRY_CAST(json_extract(j, '$.rain.1h') AS DOUBLE) AS r FROM p), "
    "o AS (SELECT *, coalesce(status = 200 AND j IS NOT NULL AND tt IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
    "AND c IS NOT NULL, false) AS ok FROM v) "
    "SELECT request_id, Location, Date, fetched_at, status, ok, CASE WHEN ok THEN t END AS Temperature, "
    "CASE WHEN ok THEN coalesce(r, 0.0) END AS Precipitation, CASE WHEN ok THEN c END AS Weather_Condition FROM o"
)

FALLBACK_WEATHER_SQL = (
    "WITH p AS (" + PARSED_PAYLOADS_SQL + "), f AS (SELECT * FROM weather_daily "
    "QUALIFY row_number() OVER (PARTITION BY Location, Date ORDER BY obs_id) = 1) "
    "SELECT request_id, p.Location, p.Date, CASE WHEN ok THEN p.Temperature ELSE f.Temperature END AS Temperature, "
    "CASE WHEN ok THEN p.Precipitation ELSE f.Precipitation END AS Precipitation, "
    "CASE WHEN ok THEN p.Weather_Condition ELSE f.Weather_Condition END AS Weather_Condition, "
    "CASE WHEN ok THEN 'observed' WHEN f.obs_id IS NOT NULL THEN 'fallback' ELSE 'missing' END AS source "
    "FROM p LEFT JOIN f ON p.Location = f.Location AND p.Date = f.Date"
)

DENSE_WEATHER_SQL = (
    "WITH b AS (SELECT Location, min(Date) AS lo, max(Date) AS hi FROM weather_daily GROUP BY Location), "
    "s AS (SELECT Location, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS Date FROM b) "
    "SELECT obs_id, Location, Date, Temperature, Precipitation, Weather_Condition FROM weather_daily "
    "UNION ALL SELECT NULL::BIGINT, s.Location, s.Date, NULL::DOUBLE, NULL::DOUBLE, NULL::VARCHAR FROM s "
    "WHERE NOT EXISTS (SELECT 1 FROM weather_daily w WHERE w.Location = s.Location AND w.Date = s.Date)"
)

# Interpolation and carry-fill over a per-city calendar; {obs} names the sparse input.
FILLED_WEATHER_TEMPLATE_SQL = (
    "b AS (SELECT Location, min(Date) AS lo, max(Date) AS hi FROM {obs} GROUP BY Location), "
    "s AS (SELECT Location, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS Date FROM b), "
    "d AS (SELECT s.Location, s.Date, o.Temperature, o.Precipitation, o.Weather_Condition FROM s "
    "LEFT JOIN {obs} o ON s.Location = o.Location AND s.Date = o.Date), "
    "e AS (SELECT *, "
    "last_value(CASE WHEN Temperature IS NOT NULL THEN Date END IGNORE NULLS) OVER fw AS tpd, "
    "last_value(Temperature IGNORE NULLS) OVER fw AS tpv, "
    "first_value(CASE WHEN Temperature IS NOT NULL THEN Date END IGNORE NULLS) OVER bw AS tnd, "
    "first_value(Temperature IGNORE NULLS) OVER bw AS tnv, "
    "last_value(CASE WHEN Precipitation IS NOT NULL THEN Date END IGNORE NULLS) OVER fw AS ppd, "
    "last_value(Precipitation IGNORE NULLS) OVER fw AS ppv, "
    "first_value(CASE WHEN Precipitation IS NOT NULL THEN Date END IGNORE NULLS) OVER bw AS pnd, "
    "first_value(Precipitation IGNORE NULLS) OVER bw AS pnv, "
    "last_value(Weather_Condition IGNORE NULLS) OVER fw AS cp, first_value(Weather_Condition IGNORE NULLS) OVER bw AS cn "
    "FROM d WINDOW fw AS (PARTITION BY Location ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    "bw AS (PARTITION BY Location ORDER BY Date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) "
    "SELECT Location, Date, "
    "CASE WHEN Temperature IS NOT NULL THEN Temperature WHEN tpd IS NOT NULL AND tnd IS NOT NULL "
    "THEN tpv + (tnv - tpv) * (Date - tpd) / (tnd - tpd) WHEN tpd IS NOT NULL THEN tpv END AS Temperature, "
    "CASE WHEN Precipitation IS NOT NULL THEN Precipitation WHEN ppd IS NOT NULL AND pnd IS NOT NULL "
    "THEN ppv + (pnv - ppv) * (Date - ppd) / (pnd - ppd) WHEN ppd IS NOT NULL THEN ppv END AS Precipitation, "
    "coalesce(Weather_Condition, cp, cn) AS Weather_Condition FROM e"
)

GAP_FILLED_WEATHER_SQL = (
    "WITH firsts AS (SELECT * FROM weather_daily QUALIFY row_number() OVER (PARTITION BY Location, Date ORDER BY obs_id) = 1), "
    + FILLED_WEATHER_TEMPLATE_SQL.format(obs="firsts")
)

DAILY_WEATHER_FROM_PAYLOADS_SQL = (
    "WITH p AS (" + PARSED_PAYLOADS_SQL + "), best AS (SELECT * FROM p QUALIFY row_number() OVER "
    "(PARTITION BY Location, Date ORDER BY ok DESC, fetched_at DESC, request_id DESC) = 1), "
    "f AS (SELECT * FROM weather_daily QUALIFY row_number() OVER (PARTITION BY Location, Date ORDER BY obs_id) = 1), "
    "chosen AS (SELECT best.Location, best.Date, CASE WHEN ok THEN best.Temperature ELSE f.Temperature END AS Temperature, "
    "CASE WHEN ok THEN best.Precipitation ELSE f.Precipitation END AS Precipitation, "
    "CASE WHEN ok THEN best.Weather_Condition ELSE f.Weather_Condition END AS Weather_Condition "
    "FROM best LEFT JOIN f ON best.Location = f.Location AND best.Date = f.Date), "
    + FILLED_WEATHER_TEMPLATE_SQL.format(obs="chosen")
)

WEATHER_REQUEST_DAYS_SQL = (
    "WITH d AS (SELECT Location, " + SALE_DAY_SQL.format(c="Date") + " AS Day FROM sales_txn), "
    "b AS (SELECT Location, min(Day) AS lo, (max(Day) - min(Day)) + 1 AS n FROM d WHERE Day IS NOT NULL GROUP BY Location), "
    "i AS (SELECT Location, lo, n, unnest(range(0, least(n, 10))) AS i FROM b) "
    "SELECT Location, CAST(i AS INT) AS i, CAST(lo + CAST(CASE WHEN n <= 10 THEN i ELSE floor(i * (n - 1) / 9) END AS INT) AS DATE) AS Date FROM i"
)

POST_POLARITY_SQL = (
    "WITH p AS (SELECT DISTINCT post_id, text FROM posts), "
    "w AS (SELECT post_id, unnest(regexp_split_to_array(regexp_replace(lower(text), '[!-/:-@\\[-`{-~]', '', 'g'), '\\s+')) AS word FROM p) "
    "SELECT p.post_id, count(l.score)::BIGINT AS matched, coalesce(avg(l.score), 0.0) AS polarity "
    "FROM p LEFT JOIN w ON p.post_id = w.post_id LEFT JOIN lexicon l ON w.word = l.word GROUP BY p.post_id"
)

DAILY_POST_SENTIMENT_SQL = (
    "WITH p AS (SELECT DISTINCT post_id, posted_at::DATE AS d, label FROM posts), "
    "c AS (SELECT d, count(*) FILTER (WHERE label = 'positive') AS pos, count(*) FILTER (WHERE label = 'negative') AS neg, "
    "count(*) FILTER (WHERE label = 'neutral') AS neu FROM p GROUP BY d), "
    "s AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS Date FROM p) "
    "SELECT Date, coalesce(pos, 0)::BIGINT AS Positive_Count, coalesce(neg, 0)::BIGINT AS Negative_Count, "
    "coalesce(neu, 0)::BIGINT AS Neutral_Count, (coalesce(pos, 0) + coalesce(neg, 0) + coalesce(neu, 0))::BIGINT AS Total_Count, "
    "CASE WHEN coalesce(pos, 0) + coalesce(neg, 0) + coalesce(neu, 0) > 0 THEN (coalesce(pos, 0) - coalesce(neg, 0)) / "
    "(coalesce(pos, 0) + coalesce(neg, 0) + coalesce(neu, 0)) ELSE 0.0 END AS Sentiment_Score FROM s LEFT JOIN c ON s.Date = c.d"
)

CALENDAR_ADJUSTED_SENTIMENT_SQL = (
    "SELECT score_id, Date, Sentiment_Score, CASE WHEN Sentiment_Score IS NULL THEN NULL ELSE "
    "least(1.0, greatest(-1.0, Sentiment_Score + CASE WHEN isodow(Date) >= 6 THEN 0.1 WHEN isodow(Date) = 1 THEN -0.1 ELSE 0.0 END "
    "+ CASE WHEN month(Date) IN (11, 12) THEN 0.15 WHEN month(Date) IN (1, 2) THEN -0.05 WHEN month(Date) IN (4, 5) THEN 0.08 "
    "ELSE 0.0 END)) END AS Adjusted_Score FROM sentiment_scores"
)

SALES_ADJUSTED_SENTIMENT_SQL = (
    "WITH d AS (" + DAILY_SALES_SQL + "), t AS (SELECT Date, sum(Total_Sales) AS day FROM d GROUP BY Date), "
    "b AS (SELECT max(day) AS best FROM t) "
    "SELECT score_id, s.Date, Sentiment_Score, CASE WHEN t.day IS NOT NULL AND best > 0 AND Sentiment_Score IS NOT NULL "
    "THEN least(0.9, greatest(-0.9, Sentiment_Score + 0.2 * (t.day / best - 0.5))) ELSE Sentiment_Score END AS Adjusted_Score "
    "FROM sentiment_scores s LEFT JOIN t ON s.Date = t.Date CROSS JOIN b"
)

KEYWORD_KEYS_SQL = (
    "SELECT score_id, Keywords, array_to_string(list_transform(string_split(Keywords, ','), lambda x: trim(x)), ',') AS Keywords_Key "
    "FROM sentiment_scores"
)

COMBINED_SQL = (
    "WITH s AS (" + DAILY_SALES_BY_LOCATION_SQL + "), ps AS (" + DAILY_POST_SENTIMENT_SQL + "), "
    "j AS (SELECT s.*, w.Temperature, w.Precipitation, w.Weather_Condition, ps.Positive_Count, ps.Negative_Count, "
    "ps.Neutral_Count, ps.Total_Count, ps.Sentiment_Score FROM s LEFT JOIN weather_daily w ON s.Location = w.Location "
    "AND s.Date = w.Date LEFT JOIN ps ON s.Date = ps.Date), "
    "st AS (SELECT Location, avg(Temperature) AS mt, avg(Precipitation) AS mp, avg(Positive_Count) AS m1, "
    "avg(Negative_Count) AS m2, avg(Neutral_Count) AS m3, avg(Total_Count) AS m4, avg(Sentiment_Score) AS m5, "
    "count(DISTINCT Weather_Condition) AS nd FROM j GROUP BY Location), "
    "md AS (SELECT Location, Weather_Condition AS mode FROM (SELECT Location, Weather_Condition, count(*) AS n FROM j "
    "WHERE Weather_Condition IS NOT NULL GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY Location ORDER BY n DESC, "
    "Weather_Condition) = 1), "
    "f AS (SELECT j.Location, Date, Category, Total_Sales, Quantity, Sales_7D_MA, coalesce(Temperature, mt) AS Temperature, "
    "coalesce(Precipitation, mp) AS Precipitation, coalesce(Weather_Condition, md.mode, 'Unknown') AS wc, nd, "
    "coalesce(Positive_Count::DOUBLE, m1) AS Positive_Count, coalesce(Negative_Count::DOUBLE, m2) AS Negative_Count, "
    "coalesce(Neutral_Count::DOUBLE, m3) AS Neutral_Count, coalesce(Total_Count::DOUBLE, m4) AS Total_Count, "
    "coalesce(Sentiment_Score, m5) AS Sentiment_Score FROM j JOIN st ON j.Location = st.Location "
    "LEFT JOIN md ON j.Location = md.Location) "
    "SELECT Location, Date, Category, Total_Sales, Quantity, Sales_7D_MA, Temperature, Precipitation, "
    "CASE WHEN nd > 10 THEN CASE "
    "WHEN lower(wc) SIMILAR TO '.*(sun|clear).*' THEN 'Sunny' "
    "WHEN lower(wc) SIMILAR TO '.*(rain|drizzle|shower).*' THEN 'Rainy' "
    "WHEN lower(wc) SIMILAR TO '.*(cloud|overcast).*' THEN 'Cloudy' "
    "WHEN lower(wc) SIMILAR TO '.*(snow|flurries|blizzard).*' THEN 'Snowy' "
    "WHEN lower(wc) SIMILAR TO '.*(storm|thunder|lightning).*' THEN 'Stormy' "
    "WHEN lower(wc) SIMILAR TO '.*(fog|mist|haze).*' THEN 'Foggy' ELSE 'Other' END ELSE wc END AS Weather_Condition, "
    "Positive_Count, Negative_Count, Neutral_Count, Total_Count, Sentiment_Score, "
    "CAST(isodow(Date) - 1 AS INT) AS DayOfWeek, CAST(isodow(Date) >= 6 AS INT) AS IsWeekend, CAST(month(Date) AS INT) AS Month, "
    "CASE WHEN month(Date) IN (12, 1, 2) THEN 'Winter' WHEN month(Date) IN (3, 4, 5) THEN 'Spring' "
    "WHEN month(Date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS Season FROM f"
)
