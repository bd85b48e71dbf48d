"""Sale lines to daily sales series.

A sale line is de-duplicated by its id, its day is read from typed text, and
lines with an unreadable day or no category are set aside. Kept lines are
summed per day and series key, then a seven-row moving average is added.

Money is summed in fixed point (units of 1e-4) so that totals do not depend
on the order in which partitions are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.dates import iso_day, sale_day

MONEY_SCALE = 10_000


def money_units(amount: Column) -> Column:
    """An amount as a whole number of 1e-4 units, for exact sums."""
    return F.floor(amount * F.lit(MONEY_SCALE) + F.lit(0.5)).cast("long")


def money_sum(amount: Column) -> Column:
    """Exact sum of amounts as a double; 0 when there is no non-null amount."""
    return F.coalesce(F.sum(money_units(amount)), F.lit(0)).cast("double") / F.lit(MONEY_SCALE)


def distinct_lines(lines: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row per line id; repeated ids are exact copies of one line."""
    return lines.dropDuplicates([key])


def normalize_layout(raw: DataFrame) -> DataFrame:
    """Give any upload layout the columns Revenue and Category.

    Revenue is the first that applies: an existing Total_Sales; Price times
    Quantity; a Sales column. Category is an existing Category, else
    Product_Category, else 'Category_' and the first character of Product_ID,
    else 'General'. The choice follows the schema, not the rows.
    """
    cols = set(raw.columns)
    if "Total_Sales" in cols:
        revenue = F.col("Total_Sales").cast("double")
    elif {"Price", "Quantity"} <= cols:
        revenue = F.col("Price").cast("double") * F.col("Quantity")
    elif "Sales" in cols:
        revenue = F.col("Sales").cast("double")
    else:
        raise ValueError("sales need Total_Sales, Price and Quantity, or Sales")
    if "Category" in cols:
        category = F.col("Category")
    elif "Product_Category" in cols:
        category = F.col("Product_Category")
    elif "Product_ID" in cols:
        category = F.concat(F.lit("Category_"), F.substring(F.col("Product_ID").cast("string"), 1, 1))
    else:
        category = F.lit("General")
    out = raw.withColumn("Revenue", revenue).withColumn("Category", category)
    if "Quantity" not in cols:
        out = out.withColumn("Quantity", F.lit(None).cast("long"))
    return out


def with_sale_day(lines: DataFrame, text_col: str = "Date", out: str = "Day", strict_iso: bool = False) -> DataFrame:
    reader = iso_day if strict_iso else sale_day
    return lines.withColumn(out, reader(F.col(text_col)))


def set_aside_reason(day: Column, category: Column | None) -> Column:
    """'date' for an unreadable day, else 'category' for a null category, else null."""
    reason = F.when(day.isNull(), F.lit("date"))
    if category is not None:
        reason = reason.when(category.isNull(), F.lit("category"))
    return reason


def daily_totals(lines: DataFrame, keys: Sequence[str], day: str = "Day") -> DataFrame:
    """Sum Revenue and Quantity per day and series key.

    Spark plans this as a partial aggregate before the shuffle, so a hot
    key (one product, one city) is combined map-side.
    """
    return (
        lines.groupBy(F.col(day).alias("Date"), *keys)
        .agg(
            money_sum(F.col("Revenue")).alias("Total_Sales"),
            F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("Quantity"),
        )
    )


def series_window(keys: Sequence[str], order: str = "Date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def with_moving_average(
    daily: DataFrame,
    keys: Sequence[str],
    value: str = "Total_Sales",
    size: int = 7,
    name: str = "Sales_7D_MA",
    order: str = "Date",
) -> DataFrame:
    """Mean of this row and up to ``size - 1`` earlier rows of its series."""
    w = series_window(keys, order).rowsBetween(1 - size, 0)
    return daily.withColumn(name, F.avg(value).over(w))


def kept_lines(raw: DataFrame, keys: Sequence[str] = ("Category",), strict_iso: bool = False,
               nullable_keys: Sequence[str] = ()) -> DataFrame:
    """Distinct lines with a readable Day and non-null series keys (except ``nullable_keys``).

    Only the columns the roll-up needs are kept, and the day is parsed,
    before the de-duplicating shuffle, so that shuffle moves narrow rows.
    """
    lines = normalize_layout(raw)
    id_col = "txn_id" if "txn_id" in raw.columns else None
    lines = with_sale_day(lines, strict_iso=strict_iso)
    lines = lines.select(*([id_col] if id_col else []), "Day", *keys, "Revenue", "Quantity")
    cond = F.col("Day").isNotNull()
    for k in keys:
        if k not in nullable_keys:
            cond = cond & F.col(k).isNotNull()
    lines = lines.where(cond)
    if id_col:
        lines = distinct_lines(lines, id_col)
    return lines


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Distinct sale lines the roll-up sets aside: txn_id, Date_Text, reason."""
    day = sale_day(F.col("Date"))
    reason = set_aside_reason(day, F.col("Category"))
    return (
        raw.select("txn_id", F.col("Date").alias("Date_Text"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["txn_id"])
    )


def daily_sales(raw: DataFrame, keys: Sequence[str] = ("Category",), strict_iso: bool = False) -> DataFrame:
    """Daily Total_Sales and Quantity per series with the seven-row moving average.

    Output columns: Date, *keys, Total_Sales, Quantity, Sales_7D_MA.
    """
    keys = list(keys)
    lines = kept_lines(raw, keys, strict_iso=strict_iso)
    daily = daily_totals(lines, keys)
    return with_moving_average(daily, keys).select("Date", *keys, "Total_Sales", "Quantity", "Sales_7D_MA")


def prepare_sales(raw: DataFrame) -> DataFrame:
    """Daily sales per Category: Date, Category, Total_Sales, Quantity, Sales_7D_MA."""
    return daily_sales(raw, ["Category"])


def daily_sales_by_location(raw: DataFrame) -> DataFrame:
    """Daily sales per (Location, Category), moving average within that series."""
    out = daily_sales(raw, ["Location", "Category"])
    return out.select("Location", "Date", "Category", "Total_Sales", "Quantity", "Sales_7D_MA")


def daily_sales_by_product(raw: DataFrame) -> DataFrame:
    """Daily sales per Product_ID; Category plays no part."""
    out = daily_sales(raw, ["Product_ID"])
    return out.select("Product_ID", "Date", "Total_Sales", "Quantity", "Sales_7D_MA")


def prepare_legacy_sales(raw: DataFrame) -> DataFrame:
    """Daily sales from the alternative layout (Sales revenue, Product_Category)."""
    return daily_sales(raw, ["Category"], strict_iso=True)
