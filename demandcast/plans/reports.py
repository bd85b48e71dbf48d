"""Exploration jobs over the combined table: headline figures, trend,
weather and sentiment impact, correlations, weather and sentiment features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.bins import SENTIMENT_BIN, TEMP_BIN, right_closed_bin
from demandcast.functions.dates import season_code_of_name
from demandcast.functions.weather import is_rainy, is_snowy
from demandcast.operators import reports as R
from demandcast.operators.sales import daily_sales_by_location, money_sum
from demandcast.operators.sentiment import daily_post_sentiment
from demandcast.operators.windows import with_lags
from demandcast.plans.enrichment import COMBINED_SQL, DAILY_POST_SENTIMENT_SQL, combined_table
from demandcast.plans.sales import DAILY_SALES_BY_LOCATION_SQL
from demandcast.session import new_run_folder, shared_folder
from demandcast.sources.files import materialize
from demandcast.sources.tables import read_table


def sales_kpis_job(spark: SparkSession, tables_dir: str, categories: Sequence[str] | None = None) -> DataFrame:
    return R.sales_kpis(R.filter_categories(combined_table(spark, tables_dir), categories))


def average_daily_growth_job(spark: SparkSession, tables_dir: str, categories: Sequence[str] | None = None) -> DataFrame:
    return R.average_daily_growth(R.filter_categories(combined_table(spark, tables_dir), categories))


def sales_trend_job(spark: SparkSession, tables_dir: str, categories: Sequence[str] | None = None) -> DataFrame:
    return R.sales_trend(R.filter_categories(combined_table(spark, tables_dir), categories))


def latest_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_sales(combined_table(spark, tables_dir))


def temperature_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.temperature_impact(combined_table(spark, tables_dir))


def precipitation_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.precipitation_impact(combined_table(spark, tables_dir))


def condition_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.condition_impact(combined_table(spark, tables_dir))


def sentiment_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_impact(combined_table(spark, tables_dir))


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.correlation_matrix(combined_table(spark, tables_dir))


def weather_features(df: DataFrame) -> DataFrame:
    """Bins, rain and snow flags, condition crosses and polynomial terms."""
    cond = F.col("Weather_Condition")
    code = season_code_of_name(F.col("Season")) if "Season" in df.columns else F.col("Season_Code")
    return df.withColumns({
        "Temp_Bin": right_closed_bin(F.col("Temperature"), *TEMP_BIN),
        "Sentiment_Bin": right_closed_bin(F.col("Sentiment_Score"), *SENTIMENT_BIN),
        "Is_Rainy": is_rainy(cond),
        "Is_Snowy": is_snowy(cond),
        "Weather_Weekend": F.when(cond.isNotNull(), F.concat_ws("_", cond, F.col("IsWeekend").cast("string"))),
        "Weather_Season": F.when(cond.isNotNull(), F.concat_ws("_", cond, code.cast("string"))),
        "Temp_Sentiment_Interaction": F.col("Temperature") * F.col("Sentiment_Score"),
        "Temp_Squared": F.col("Temperature") * F.col("Temperature"),
    })


def weather_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = weather_features(combined_table(spark, tables_dir))
    return out.select(
        "Location", "Date", "Category", "Temp_Bin", "Sentiment_Bin", "Is_Rainy", "Is_Snowy",
        "Weather_Weekend", "Weather_Season", "Temp_Sentiment_Interaction", "Temp_Squared",
    )


def sentiment_lag_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = daily_sales_by_location(read_table(spark, tables_dir, "sales_txn"))
    senti = daily_post_sentiment(read_table(spark, tables_dir, "posts")).select("Date", "Sentiment_Score")
    j = sales.join(senti, "Date", "left")
    out = with_lags(j, "Sentiment_Score", ["Location", "Category"], (1, 7), "Sentiment_Lag_")
    return out.select("Location", "Date", "Category", "Sentiment_Score", "Sentiment_Lag_1", "Sentiment_Lag_7")


def explore_dashboard(combined: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Every exploration panel as one long table (panel, Date, Category, item, value).

    The category filter applies to the trend and headline figures; the
    weather and sentiment impact panels and the correlations use the whole table.
    The table is read twice, for the correlations and for the grouped sales that
    give all other panels.
    """
    shared_folder(combined.sparkSession)
    grouped = R.grouped_sales(combined).checkpoint()
    daily = grouped.where("panel = 'trend'")
    chosen = R.filter_categories(daily, categories)
    null_date = F.lit(None).cast("date")
    null_str = F.lit(None).cast("string")
    kpi = chosen.agg(money_sum(F.col("total")).alias("total"), F.coalesce(F.sum("n_rows"), F.lit(0)).cast("double").alias("n_rows"))
    headline = {"total_sales": F.col("total"), "avg_sales": F.try_divide("total", "n_rows"), "n_rows": F.col("n_rows")}
    figures = F.explode(F.array(*(F.struct(F.lit(name).alias("item"), value.alias("value")) for name, value in headline.items())))
    totals = daily.withColumnRenamed("total", "Total_Sales")
    parts = [
        kpi.select(figures.alias("f")).select(F.lit("kpi").alias("panel"), null_date.alias("Date"), null_str.alias("Category"), "f.*"),
        R.average_daily_growth(R.filter_categories(totals, categories)).select(
            F.lit("kpi"), null_date, null_str, F.lit("growth_pct"), F.col("growth_pct")),
        chosen.select("panel", "Date", "Category", F.lit("Total_Sales"), "total"),
        R.latest_sales(totals).select(F.lit("latest"), null_date, "Category", F.lit("Latest_Sales"),
                                      F.col("Latest_Sales").cast("double")),
        grouped.where("panel <> 'trend' AND item IS NOT NULL").select("panel", null_date, "Category", "item", "mean"),
        R.correlation_matrix(combined).select(F.lit("correlation"), null_date, null_str,
                                              F.concat_ws("|", "col_a", "col_b"), "corr"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def explore_dashboard_job(spark: SparkSession, tables_dir: str, categories: Sequence[str] | None = None) -> DataFrame:
    """Write the combined table once, then compute every panel from the written table."""
    run = new_run_folder(spark, "explore_dashboard")
    combined = materialize(spark, combined_table(spark, tables_dir), f"{run}/combined")
    return explore_dashboard(combined, categories)


_C = "(" + COMBINED_SQL + ")"

SALES_KPIS_SQL = (
    "SELECT coalesce(sum(CAST(floor(Total_Sales * 10000 + 0.5) AS BIGINT)), 0) / 10000.0 AS total_sales, "
    "CASE WHEN count(*) > 0 THEN (sum(CAST(floor(Total_Sales * 10000 + 0.5) AS BIGINT)) / 10000.0) / count(*) END AS avg_sales, "
    "count(*) AS n_rows FROM " + _C
)

DAILY_GROWTH_SQL = (
    "WITH t AS (SELECT Date, sum(CAST(floor(Total_Sales * 10000 + 0.5) AS BIGINT)) / 10000.0 AS total FROM " + _C
    + " GROUP BY Date), g AS (SELECT total, lag(total) OVER (ORDER BY Date) AS prev FROM t) "
    "SELECT avg(total / prev - 1) * 100 AS growth_pct FROM g WHERE prev IS NOT NULL AND prev <> 0"
)

SALES_TREND_SQL = (
    "SELECT Date, Category, coalesce(sum(CAST(floor(Total_Sales * 10000 + 0.5) AS BIGINT)), 0) / 10000.0 AS Total_Sales "
    "FROM " + _C + " GROUP BY Date, Category"
)

LATEST_SALES_SQL = (
    "WITH c AS " + _C + ", l AS (SELECT Category, CAST(trunc(sum(CAST(floor(Total_Sales * 10000 + 0.5) AS BIGINT)) / 10000.0) AS BIGINT) AS v "
    "FROM c WHERE Date = (SELECT max(Date) FROM c) GROUP BY Category) "
    "SELECT k.Category, l.v AS Latest_Sales FROM (SELECT DISTINCT Category FROM c) k LEFT JOIN l ON k.Category = l.Category"
)

TEMPERATURE_IMPACT_SQL = (
    "SELECT Category, Temp_Band, avg(Total_Sales) AS Avg_Sales FROM (SELECT *, CASE "
    "WHEN Temperature > -20 AND Temperature <= 0 THEN 'Very Cold' WHEN Temperature > 0 AND Temperature <= 10 THEN 'Cold' "
    "WHEN Temperature > 10 AND Temperature <= 20 THEN 'Cool' WHEN Temperature > 20 AND Temperature <= 30 THEN 'Warm' "
    "WHEN Temperature > 30 AND Temperature <= 50 THEN 'Hot' END AS Temp_Band FROM " + _C + ") WHERE Temp_Band IS NOT NULL GROUP BY ALL"
)

PRECIPITATION_IMPACT_SQL = (
    "SELECT Category, Rain_Band, avg(Total_Sales) AS Avg_Sales FROM (SELECT *, CASE "
    "WHEN Precipitation > -0.1 AND Precipitation <= 0 THEN 'No Rain' WHEN Precipitation > 0 AND Precipitation <= 5 THEN 'Light Rain' "
    "WHEN Precipitation > 5 AND Precipitation <= 10 THEN 'Moderate' WHEN Precipitation > 10 AND Precipitation <= 20 THEN 'Heavy' "
    "WHEN Precipitation > 20 AND Precipitation <= 100 THEN 'Stormy' END AS Rain_Band FROM " + _C + ") WHERE Rain_Band IS NOT NULL GROUP BY ALL"
)

SENTIMENT_IMPACT_SQL = (
    "SELECT Category, Sentiment_Band, avg(Total_Sales) AS Avg_Sales FROM (SELECT *, CASE "
    "WHEN Sentiment_Score > -1.1 AND Sentiment_Score <= -0.5 THEN 'Very Unhappy' WHEN Sentiment_Score > -0.5 AND Sentiment_Score <= 0 THEN 'Unhappy' "
    "WHEN Sentiment_Score > 0 AND Sentiment_Score <= 0.5 THEN 'Happy' WHEN Sentiment_Score > 0.5 AND Sentiment_Score <= 1.1 THEN 'Very Happy' "
    "END AS Sentiment_Band FROM " + _C + ") WHERE Sentiment_Band IS NOT NULL GROUP BY ALL"
)

CONDITION_IMPACT_SQL = (
    "SELECT Weather_Condition, Category, avg(Total_Sales) AS Avg_Sales FROM " + _C
    + " WHERE Weather_Condition IS NOT NULL GROUP BY ALL"
)

SENTIMENT_LAGS_SQL = (
    "SELECT s.Location, s.Date, s.Category, p.Sentiment_Score, "
    "lag(p.Sentiment_Score, 1) OVER w AS Sentiment_Lag_1, lag(p.Sentiment_Score, 7) OVER w AS Sentiment_Lag_7 "
    "FROM (" + DAILY_SALES_BY_LOCATION_SQL + ") s LEFT JOIN (" + DAILY_POST_SENTIMENT_SQL + ") p ON s.Date = p.Date "
    "WINDOW w AS (PARTITION BY s.Location, s.Category ORDER BY s.Date)"
)

WEATHER_FEATURES_SQL = (
    "SELECT Location, Date, Category, CASE WHEN Temperature > -100 AND Temperature <= 0 THEN 'Freezing' "
    "WHEN Temperature > 0 AND Temperature <= 15 THEN 'Cold' WHEN Temperature > 15 AND Temperature <= 25 THEN 'Mild' "
    "WHEN Temperature > 25 AND Temperature <= 35 THEN 'Warm' WHEN Temperature > 35 AND Temperature <= 100 THEN 'Hot' END AS Temp_Bin, "
    "CASE WHEN Sentiment_Score > -1 AND Sentiment_Score <= -0.5 THEN 'Very Negative' "
    "WHEN Sentiment_Score > -0.5 AND Sentiment_Score <= -0.1 THEN 'Negative' WHEN Sentiment_Score > -0.1 AND Sentiment_Score <= 0.1 THEN 'Neutral' "
    "WHEN Sentiment_Score > 0.1 AND Sentiment_Score <= 0.5 THEN 'Positive' WHEN Sentiment_Score > 0.5 AND Sentiment_Score <= 1 THEN 'Very Positive' END AS Sentiment_Bin, "
    "CAST(coalesce(regexp_matches(Weather_Condition, 'Rain|Drizzle|Thunderstorm|Rainy|Stormy'), false) AS INT) AS Is_Rainy, "
    "CAST(coalesce(regexp_matches(Weather_Condition, 'Snow|Blizzard|Snowy'), false) AS INT) AS Is_Snowy, "
    "Weather_Condition || '_' || IsWeekend AS Weather_Weekend, "
    "Weather_Condition || '_' || CASE Season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 WHEN 'Fall' THEN 4 END AS Weather_Season, "
    "Temperature * Sentiment_Score AS Temp_Sentiment_Interaction, Temperature * Temperature AS Temp_Squared FROM " + _C
)
