import datetime as dt

from pyspark.sql import functions as F
from demandcast.operators import reports as R
from demandcast.plans.enrichment import combined_table
from demandcast.plans.reports import explore_dashboard


def test_panels_equal_the_single_reports(spark, small_tables):
    combined = combined_table(spark, small_tables).checkpoint()
    chosen = [r.Category for r in combined.select("Category").distinct().orderBy("Category").limit(2).collect()]
    found = {}
    for r in explore_dashboard(combined, chosen).collect():
        found.setdefault(r.panel, {})[r.Date, r.Category, r.item] = r.value

    def same(panel, report, item, value):
        item = F.lit(item) if item == value else F.col(item)
        date = F.col("Date") if panel == "trend" else F.lit(None)
        rows = report.select(date, "Category", item, F.col(value).cast("double")).collect()
        expected = {tuple(r)[:3]: r[3] for r in rows}
        assert expected and expected.keys() == found[panel].keys()
        assert all(found[panel][k] == v or abs(found[panel][k] - v) <= 1e-9 * abs(v) for k, v in expected.items())

    kept = R.filter_categories(combined, chosen)
    same("trend", R.sales_trend(kept), "Total_Sales", "Total_Sales")
    same("latest", R.latest_sales(combined), "Latest_Sales", "Latest_Sales")
    same("temperature", R.temperature_impact(combined), "Temp_Band", "Avg_Sales")
    same("precipitation", R.precipitation_impact(combined), "Rain_Band", "Avg_Sales")
    same("condition", R.condition_impact(combined), "Weather_Condition", "Avg_Sales")
    same("sentiment", R.sentiment_impact(combined), "Sentiment_Band", "Avg_Sales")
    figures = {item: value for (_, _, item), value in found["kpi"].items()}
    expected = R.sales_kpis(kept).first().asDict() | R.average_daily_growth(kept).first().asDict()
    assert figures.keys() == expected.keys() and all(abs(figures[k] - v) <= 1e-9 * abs(v) for k, v in expected.items())


def test_dashboard_of_no_chosen_category(spark, small_tables):
    out = explore_dashboard(combined_table(spark, small_tables), []).where("panel IN ('kpi', 'trend')")
    assert {r.item: r.value for r in out.collect()} == {"total_sales": 0.0, "avg_sales": None, "n_rows": 0.0, "growth_pct": None}
