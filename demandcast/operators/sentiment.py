"""Sentiment: word-list polarity of posts, daily counts and scores, score adjustments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.text import clean_text, words
from demandcast.operators.joins import first_k_per_key
from demandcast.operators.windows import date_spine


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Repeated post_id rows are copies of one post."""
    return posts.dropDuplicates(["post_id"])


def post_polarity(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """post_id, matched and polarity (mean lexicon score of matched words, 0 if none).

    ``posts`` holds one row per post_id. Text is lower-cased, ASCII
    punctuation deleted, and split on white space. Words meet the word list
    in a map-side join when the list is small; the aggregate is then keyed
    by post_id, which a preceding de-duplication already partitioned on.
    """
    p = posts.select("post_id", F.explode_outer(words(clean_text(F.col("text")))).alias("word"))
    lex = lexicon.select("word", "score")
    hits = p.join(lex, "word", "left")
    return hits.groupBy("post_id").agg(
        F.count("score").alias("matched"),
        F.coalesce(F.avg("score"), F.lit(0.0)).alias("polarity"),
    )


def label_counts(labelled: DataFrame, label: Column, day: Column) -> DataFrame:
    """Per day: Positive_Count, Negative_Count, Neutral_Count, Total_Count."""
    return labelled.groupBy(day.alias("Date")).agg(
        F.count_if(label == "positive").alias("Positive_Count"),
        F.count_if(label == "negative").alias("Negative_Count"),
        F.count_if(label == "neutral").alias("Neutral_Count"),
    ).withColumn("Total_Count", F.col("Positive_Count") + F.col("Negative_Count") + F.col("Neutral_Count"))


def score(pos: Column, neg: Column, total: Column) -> Column:
    """(positive - negative) / total, or 0 when there is nothing to count."""
    return F.when(total > 0, (pos - neg).cast("double") / total).otherwise(F.lit(0.0))


COUNT_COLUMNS = ["Positive_Count", "Negative_Count", "Neutral_Count", "Total_Count"]


def cover_days(counts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Left-join daily counts to every day of ``bounds`` (first_date..last_date); missing days count 0."""
    spine = date_spine(bounds.select("first_date", "last_date"))
    out = spine.join(counts, "Date", "left").fillna(0, subset=COUNT_COLUMNS)
    return out.withColumn(
        "Sentiment_Score", score(F.col("Positive_Count"), F.col("Negative_Count"), F.col("Total_Count"))
    )


def daily_post_sentiment(posts: DataFrame) -> DataFrame:
    """Labelled post counts and score for every day of the posting period."""
    p = distinct_posts(posts.select("post_id", "posted_at", "label"))
    day = F.to_date("posted_at")
    counts = label_counts(p, F.col("label"), day)
    bounds = p.agg(F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    return cover_days(counts, bounds).select("Date", *COUNT_COLUMNS, "Sentiment_Score")


def clean_keywords(keywords: Sequence[str]) -> list[str]:
    out = [k.strip() for k in keywords if k is not None and k.strip()]
    if not out:
        raise ValueError("keywords must hold at least one non-empty item")
    return out


def sentiment_series(
    posts: DataFrame, lexicon: DataFrame, keywords: Sequence[str],
    start=None, end=None, examples: int = 3,
) -> DataFrame:
    """Daily sentiment of posts mentioning any keyword (case-insensitive substring).

    Each kept post is labelled by the sign of its word-list polarity. One
    row per day from start to end (default: first and last post day) with the
    counts, the score and up to ``examples`` distinct texts of that day.
    """
    kws = [k.lower() for k in clean_keywords(keywords)]
    p = distinct_posts(posts.select("post_id", "posted_at", "text"))
    low = F.lower(F.col("text"))
    mention = None
    for k in kws:
        hit = F.contains(low, F.lit(k))
        mention = hit if mention is None else (mention | hit)
    kept = p.where(mention)
    pol = post_polarity(kept.select("post_id", "text"), lexicon)
    kept = kept.join(pol, "post_id")
    label = F.when(F.col("polarity") > 0, "positive").when(F.col("polarity") < 0, "negative").otherwise("neutral")
    kept = kept.withColumn("label", label).withColumn("Date", F.to_date("posted_at"))
    counts = label_counts(kept, F.col("label"), F.col("Date"))
    # Up to `examples` distinct texts per day; the rank keeps collect_list bounded.
    texts = kept.select("Date", "text").distinct()
    ex = first_k_per_key(texts, ["Date"], "text", examples)
    ex = ex.groupBy("Date").agg(F.array_sort(F.collect_list("text")).alias("Example_Posts"))
    all_days = p.agg(F.min(F.to_date("posted_at")).alias("first_date"), F.max(F.to_date("posted_at")).alias("last_date"))
    if start is not None or end is not None:
        all_days = all_days.select(
            (F.lit(start).cast("date") if start is not None else F.col("first_date")).alias("first_date"),
            (F.lit(end).cast("date") if end is not None else F.col("last_date")).alias("last_date"),
        )
    out = cover_days(counts, all_days).join(ex, "Date", "left")
    out = out.withColumn("Example_Posts", F.coalesce(F.col("Example_Posts"), F.array().cast("array<string>")))
    return out.select("Date", *COUNT_COLUMNS, "Sentiment_Score", "Example_Posts")


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Limit to [lo, hi]; a null stays null (greatest/least would skip it)."""
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.lit(hi), F.greatest(F.lit(lo), x)))


def calendar_adjusted(score_col: Column, d: Column) -> Column:
    """Weekend +0.1, Monday -0.1; Nov-Dec +0.15, Jan-Feb -0.05, Apr-May +0.08; clamp to [-1, 1]."""
    dow = F.weekday(d)
    m = F.month(d)
    week = F.when(dow >= 5, F.lit(0.1)).when(dow == 0, F.lit(-0.1)).otherwise(F.lit(0.0))
    season = (
        F.when(m.isin(11, 12), F.lit(0.15)).when(m.isin(1, 2), F.lit(-0.05))
        .when(m.isin(4, 5), F.lit(0.08)).otherwise(F.lit(0.0))
    )
    return clamp(score_col + week + season, -1.0, 1.0)


def sales_adjusted(scores: DataFrame, daily_sales: DataFrame, score_col: str = "Sentiment_Score") -> DataFrame:
    """Adjusted_Score = score + 0.2 * (day total / best day total - 0.5), clamped to [-0.9, 0.9].

    Derived from the sales target, so it is for demonstrations only and must
    never be a model input. Days without sales, or best 0, keep the score.
    """
    totals = daily_sales.groupBy("Date").agg(F.sum("Total_Sales").alias("__day"))
    best = totals.agg(F.max("__day").alias("__best"))
    j = scores.join(totals, "Date", "left").crossJoin(F.broadcast(best))
    s = F.col(score_col)
    usable = F.col("__day").isNotNull() & (F.col("__best") > 0)
    adj = clamp(s + F.lit(0.2) * (F.try_divide(F.col("__day"), F.col("__best")) - F.lit(0.5)), -0.9, 0.9)
    return j.withColumn("Adjusted_Score", F.when(usable, adj).otherwise(s)).drop("__day", "__best")
