"""Sales jobs: roll-ups, set-aside lines, calendar and window features, sales reports.

Each ``*_job`` takes a session and the folder of input tables. The SQL
constants state the same results in DuckDB's dialect over tables named as
the inputs; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.dates import calendar_columns, day_type, sale_day
from demandcast.operators import sales as S
from demandcast.operators import stats, windows
from demandcast.session import new_run_folder
from demandcast.sources.files import materialize, write_parquet
from demandcast.sources.tables import read_table

# DuckDB form of the sale-day reading rule, for the SQL statements below.
SALE_DAY_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T].*)?') "
    "THEN try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d')::DATE "
    "WHEN regexp_full_match(trim({c}), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
    "THEN try_strptime(trim({c}), '%m/%d/%Y')::DATE "
    "WHEN regexp_full_match(trim({c}), '\\d{{1,6}}') "
    "THEN DATE '1899-12-30' + CAST(trim({c}) AS INTEGER) END"
)
MONEY_SUM_SQL = "coalesce(sum(CAST(floor({e} * 10000 + 0.5) AS BIGINT)), 0) / 10000.0"

KEPT_LINES_SQL = (
    "kept AS (SELECT * FROM (SELECT DISTINCT txn_id, Date AS Date_Text, Category, Location, Product_ID, "
    "user_id, Quantity, Price, " + SALE_DAY_SQL.format(c="Date") + " AS Day FROM sales_txn) "
    "WHERE Day IS NOT NULL AND Category IS NOT NULL)"
)

DAILY_SALES_SQL = (
    "WITH " + KEPT_LINES_SQL + ", daily AS (SELECT Day AS Date, Category, "
    + MONEY_SUM_SQL.format(e="Price * Quantity") + " AS Total_Sales, "
    "CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS Quantity FROM kept GROUP BY 1, 2) "
    "SELECT Date, Category, Total_Sales, Quantity, avg(Total_Sales) OVER "
    "(PARTITION BY Category ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS Sales_7D_MA FROM daily"
)

DAILY_SALES_BY_LOCATION_SQL = (
    "WITH " + KEPT_LINES_SQL + ", daily AS (SELECT Location, Day AS Date, Category, "
    + MONEY_SUM_SQL.format(e="Price * Quantity") + " AS Total_Sales, "
    "CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS Quantity FROM kept GROUP BY 1, 2, 3) "
    "SELECT Location, Date, Category, Total_Sales, Quantity, avg(Total_Sales) OVER "
    "(PARTITION BY Location, Category ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS Sales_7D_MA FROM daily"
)

DAILY_SALES_BY_PRODUCT_SQL = (
    "WITH lines AS (SELECT * FROM (SELECT DISTINCT txn_id, Date, Product_ID, Quantity, Price, "
    + SALE_DAY_SQL.format(c="Date") + " AS Day FROM sales_txn) WHERE Day IS NOT NULL), "
    "daily AS (SELECT Product_ID, Day AS Date, " + MONEY_SUM_SQL.format(e="Price * Quantity")
    + " AS Total_Sales, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS Quantity FROM lines GROUP BY 1, 2) "
    "SELECT Product_ID, Date, Total_Sales, Quantity, avg(Total_Sales) OVER "
    "(PARTITION BY Product_ID ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS Sales_7D_MA FROM daily"
)

LEGACY_DAILY_SALES_SQL = (
    "WITH kept AS (SELECT try_strptime(Date, '%Y-%m-%d')::DATE AS Day, Product_Category AS Category, Sales, Quantity "
    "FROM sales_legacy WHERE try_strptime(Date, '%Y-%m-%d') IS NOT NULL AND Product_Category IS NOT NULL), "
    "daily AS (SELECT Day AS Date, Category, " + MONEY_SUM_SQL.format(e="Sales")
    + " AS Total_Sales, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS Quantity FROM kept GROUP BY 1, 2) "
    "SELECT Date, Category, Total_Sales, Quantity, avg(Total_Sales) OVER "
    "(PARTITION BY Category ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS Sales_7D_MA FROM daily"
)

SET_ASIDE_LINES_SQL = (
    "WITH lines AS (SELECT DISTINCT txn_id, Date, Category, " + SALE_DAY_SQL.format(c="Date")
    + " AS Day FROM sales_txn) SELECT txn_id, Date AS Date_Text, CASE WHEN Day IS NULL THEN 'date' "
    "ELSE 'category' END AS reason FROM lines WHERE Day IS NULL OR Category IS NULL"
)

SALES_CALENDAR_SQL = (
    "WITH d AS (SELECT DISTINCT Date FROM (" + DAILY_SALES_SQL + ")) SELECT Date, "
    "CAST(year(Date) AS INT) AS Year, CAST(month(Date) AS INT) AS Month, CAST(day(Date) AS INT) AS Day, "
    "CAST(isodow(Date) - 1 AS INT) AS DayOfWeek, CAST(quarter(Date) AS INT) AS Quarter, "
    "CAST(dayofyear(Date) AS INT) AS DayOfYear, CAST(weekofyear(Date) AS INT) AS WeekOfYear, "
    "CAST(isodow(Date) >= 6 AS INT) AS IsWeekend, CAST(day(Date) = 1 AS INT) AS IsMonthStart, "
    "CAST(Date = last_day(Date) AS INT) AS IsMonthEnd, "
    "CASE WHEN month(Date) IN (12, 1, 2) THEN 1 WHEN month(Date) IN (3, 4, 5) THEN 2 "
    "WHEN month(Date) IN (6, 7, 8) THEN 3 ELSE 4 END AS Season_Code, "
    "CAST(month(Date) * 100 + day(Date) BETWEEN 1020 AND 1030 AS INT) AS IsDiwali, "
    "CAST(month(Date) * 100 + day(Date) BETWEEN 310 AND 320 AS INT) AS IsHoli, "
    "CAST(month(Date) * 100 + day(Date) BETWEEN 925 AND 1015 AS INT) AS IsNavratri, "
    "CAST(month(Date) * 100 + day(Date) BETWEEN 325 AND 331 AS INT) AS IsFinancialYearEnd, "
    "CASE WHEN isodow(Date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS Day_Type FROM d"
)

SALES_WINDOW_FEATURES_SQL = (
    "SELECT Date, Category, Total_Sales, "
    "lag(Total_Sales, 1) OVER w AS Sales_Lag_1, lag(Total_Sales, 7) OVER w AS Sales_Lag_7, "
    "lag(Total_Sales, 30) OVER w AS Sales_Lag_30, "
    "avg(Total_Sales) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS Sales_MA_7, "
    "avg(Total_Sales) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS Sales_MA_30, "
    "avg(Total_Sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Sales_Expanding_Mean, "
    "stddev_samp(Total_Sales) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS Sales_Volatility_7 "
    "FROM (" + DAILY_SALES_SQL + ") WINDOW w AS (PARTITION BY Category ORDER BY Date)"
)

WINSORIZED_SALES_SQL = (
    "WITH d AS (" + DAILY_SALES_SQL + "), q AS (SELECT Category, quantile_cont(Total_Sales, 0.25) AS q25, "
    "quantile_cont(Total_Sales, 0.75) AS q75 FROM d GROUP BY Category) "
    "SELECT Date, d.Category, Total_Sales, CASE WHEN Total_Sales IS NULL THEN NULL "
    "ELSE least(greatest(Total_Sales, q25 - 3 * (q75 - q25)), q75 + 3 * (q75 - q25)) END AS Capped_Sales "
    "FROM d JOIN q ON d.Category = q.Category"
)

SALES_SUMMARY_SQL = (
    "WITH d AS (" + DAILY_SALES_SQL + "), v AS (SELECT 'Total_Sales' AS column_name, Total_Sales::DOUBLE AS x FROM d "
    "UNION ALL SELECT 'Quantity', Quantity::DOUBLE FROM d UNION ALL SELECT 'Sales_7D_MA', Sales_7D_MA FROM d "
    "UNION ALL SELECT 'Date', (Date - DATE '1970-01-01')::DOUBLE FROM d) "
    "SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    "quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max "
    "FROM v GROUP BY column_name"
)

SALES_DATE_BOUNDS_SQL = "SELECT min(Date) AS first_date, max(Date) AS last_date FROM (" + DAILY_SALES_SQL + ")"

SALES_CATEGORIES_SQL = "SELECT DISTINCT Category FROM (" + DAILY_SALES_SQL + ")"

FIRST_FIVE_DAILY_ROWS_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY Date, Category) AS INT) AS rank, * FROM ("
    + DAILY_SALES_SQL + ")) WHERE rank <= 5"
)

FIRST_THREE_CATEGORIES_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY first_date, Category) AS INT) AS rank, Category, first_date "
    "FROM (SELECT Category, min(Date) AS first_date FROM (" + DAILY_SALES_SQL + ") GROUP BY Category)) WHERE rank <= 3"
)

REPAIRED_SALE_DAYS_SQL = (
    "WITH lines AS (SELECT DISTINCT txn_id, Category, Date AS Date_Text, " + SALE_DAY_SQL.format(c="Date")
    + " AS Day FROM sales_txn), "
    "o AS (SELECT *, last_value(Day IGNORE NULLS) OVER (ORDER BY Category ASC NULLS LAST, Day ASC NULLS LAST, txn_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_day, "
    "first_value(Day IGNORE NULLS) OVER (ORDER BY Category ASC NULLS LAST, Day ASC NULLS LAST, txn_id "
    "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_day FROM lines) "
    "SELECT txn_id, Category, Date_Text, coalesce(Day, prev_day, next_day) AS Day, Day IS NULL AS repaired FROM o"
)


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_txn")


def daily_sales_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per Category over the sale lines, as a lazy DataFrame."""
    return S.prepare_sales(sales_lines(spark, tables_dir))


def prepare_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up the sale lines: quarantine set-aside lines, write the daily sales table."""
    raw = sales_lines(spark, tables_dir)
    run = new_run_folder(spark, "prepare_sales")
    write_parquet(S.rejected_lines(raw), f"{run}/quarantine")
    return materialize(spark, S.prepare_sales(raw), f"{run}/daily_sales")


def prepare_sales_legacy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up uploads in the alternative layout into the daily sales table."""
    raw = read_table(spark, tables_dir, "sales_legacy")
    run = new_run_folder(spark, "prepare_sales_legacy")
    rejected = raw.where(S.iso_day(F.col("Date")).isNull() | F.col("Product_Category").isNull())
    write_parquet(rejected, f"{run}/quarantine")
    return materialize(spark, S.prepare_legacy_sales(raw), f"{run}/daily_sales")


def daily_sales_by_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_sales_by_location(sales_lines(spark, tables_dir))


def daily_sales_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_sales_by_product(sales_lines(spark, tables_dir))


def sales_upload_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set-aside lines with their reason, written to a quarantine table."""
    run = new_run_folder(spark, "sales_upload_validation")
    return materialize(spark, S.rejected_lines(sales_lines(spark, tables_dir)), f"{run}/quarantine")


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = daily_sales_input(spark, tables_dir).select("Date").distinct()
    d = F.col("Date")
    return days.withColumns(calendar_columns(d)).withColumn("Day_Type", day_type(d))


def sales_window_features(daily: DataFrame, keys=("Category",), include_current: bool = True) -> DataFrame:
    keys = list(keys)
    out = windows.with_lags(daily, "Total_Sales", keys, (1, 7, 30), "Sales_Lag_")
    out = windows.with_rolling_means(out, "Total_Sales", keys, (7, 30), "Sales_MA_", include_current=include_current)
    out = windows.with_expanding_mean(out, "Total_Sales", keys, "Sales_Expanding_Mean", include_current=include_current)
    return windows.with_rolling_std(out, "Total_Sales", keys, 7, "Sales_Volatility_7", include_current=include_current)


def sales_window_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = sales_window_features(daily_sales_input(spark, tables_dir))
    return out.select(
        "Date", "Category", "Total_Sales", "Sales_Lag_1", "Sales_Lag_7", "Sales_Lag_30",
        "Sales_MA_7", "Sales_MA_30", "Sales_Expanding_Mean", "Sales_Volatility_7",
    )


def winsorize_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = daily_sales_input(spark, tables_dir)
    out = stats.winsorize(daily, "Total_Sales", ["Category"], "Capped_Sales")
    return out.select("Date", "Category", "Total_Sales", "Capped_Sales")


def approx_winsorize_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = daily_sales_input(spark, tables_dir)
    out = stats.winsorize(daily, "Total_Sales", ["Category"], "Capped_Sales", approx=True)
    return out.select("Date", "Category", "Total_Sales", "Capped_Sales")


def approx_sales_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate revenue quartiles per Category over all kept sale lines.

    ``percentile_approx`` keeps a bounded sketch per group, so a category
    holding a third of all lines costs no more memory than a small one.
    """
    lines = S.kept_lines(sales_lines(spark, tables_dir), ["Category"])
    lines = lines.where(F.col("Revenue").isNotNull())
    pct = F.percentile_approx("Revenue", [0.25, 0.5, 0.75], 10_000)
    return (
        lines.groupBy("Category")
        .agg(F.count("*").alias("n"), pct.alias("q"))
        .select("Category", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def summary_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = daily_sales_input(spark, tables_dir)
    return stats.describe_columns(daily, ["Total_Sales", "Quantity", "Sales_7D_MA"], date_cols=["Date"])


def date_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = daily_sales_input(spark, tables_dir)
    return daily.agg(F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))


def distinct_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sales_input(spark, tables_dir).select("Category").distinct()


def ranked_first(df: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with rank 1..n; Spark plans a top-k, not a full sort."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def preview_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = daily_sales_input(spark, tables_dir)
    return ranked_first(daily, [F.col("Date"), F.col("Category")], 5)


def default_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    firsts = daily_sales_input(spark, tables_dir).groupBy("Category").agg(F.min("Date").alias("first_date"))
    return ranked_first(firsts, [F.col("first_date"), F.col("Category")], 3)


def repair_sale_days(raw: DataFrame) -> DataFrame:
    """Give lines with an unreadable day a nearby day of their category.

    Lines are ordered by Category (nulls last) and day (unreadable last);
    a bad day takes the nearest readable day before it, else after it. That
    is the category's latest day, else the previous category's latest, else
    the next category's earliest. The per-category bounds are one row per
    category, so only that small table is ordered globally.
    """
    lines = raw.select("txn_id", "Category", F.col("Date").alias("Date_Text"), sale_day(F.col("Date")).alias("Day"))
    lines = lines.dropDuplicates(["txn_id"])
    bounds = lines.groupBy("Category").agg(F.min("Day").alias("lo"), F.max("Day").alias("hi"))
    order = F.col("Category").asc_nulls_last()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.col("Category").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = bounds.select(
        F.col("Category").alias("__cat"),
        F.coalesce(
            F.col("hi"),
            F.last("hi", ignorenulls=True).over(before),
            F.last("lo", ignorenulls=True).over(after),
        ).alias("fill"),
    )
    joined = lines.join(bounds, lines["Category"].eqNullSafe(bounds["__cat"]), "left")
    return joined.select(
        "txn_id", "Category", "Date_Text",
        F.coalesce(F.col("Day"), F.col("fill")).alias("Day"),
        F.col("Day").isNull().alias("repaired"),
    )


def repair_sale_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_sale_days(sales_lines(spark, tables_dir))
