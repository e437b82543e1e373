"""What recommended lists earn, and which technical metrics go with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.plans.monitoring import CUTOVER, pearson, predictions
from sparktext.session import read_table

TECHNICAL = ("latency_ms", "error_rate", "confidence")
BUSINESS = ("click_through", "conversion", "revenue", "diversity")


def list_results(recommendations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each recommended list with clicked and bought (1 or 0) and its revenue."""
    per = outcomes.groupBy("recommendation_id").agg(
        F.max((F.col("kind") == "click").cast("int")).alias("clicked"),
        F.max((F.col("kind") == "purchase").cast("int")).alias("bought"), F.sum("revenue").alias("revenue"))
    return recommendations.join(per, "recommendation_id", "left").fillna(0, ["clicked", "bought", "revenue"])


def earnings(results: DataFrame, by: dict) -> DataFrame:
    """Per group ``by`` (name: column): lists shown, click_through and conversion (share of lists with a
    click or a purchase), revenue, and diversity (entropy in nats of the items' shares of all places)."""
    keyed = results.withColumn("_by", F.struct(*[c.alias(name) for name, c in by.items()]))
    base = keyed.groupBy("_by").agg(
        F.count(F.lit(1)).alias("lists"), F.avg("clicked").alias("click_through"), F.avg("bought").alias("conversion"),
        F.sum("revenue").cast("double").alias("revenue"))
    items = keyed.select("_by", F.explode("items").alias("item")).where(F.col("item").isNotNull())
    n = F.col("n")
    diversity = items.groupBy("_by", "item").agg(F.count(F.lit(1)).alias("n")).groupBy("_by").agg(
        (F.ln(F.sum(n)) - F.sum(n * F.ln(n)) / F.sum(n)).alias("diversity"))
    return base.join(diversity, "_by", "left").select("_by.*", "lists", *BUSINESS)


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_results(read_table(spark, tables_dir, "recommendations"),
                        read_table(spark, tables_dir, "recommendation_outcomes"))


def business_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, purchases, revenue and diversity of the recommended lists per model version, before
    and after the cutover."""
    period = F.when(F.col("shown_at") < F.lit(CUTOVER).cast("timestamp"), "base").otherwise("current")
    return earnings(_results(spark, tables_dir), {"model_version": F.col("model_version"), "period": period})


def relate(daily: DataFrame) -> DataFrame:
    """One row per technical and business metric of ``daily`` (a row per day): the days that have
    both, and Pearson's r over them (null where either is the same on all)."""
    def pair(t: str, b: str):
        both = F.col(t).isNotNull() & F.col(b).isNotNull()
        varies = [F.min(F.when(both, F.col(c))) < F.max(F.when(both, F.col(c))) for c in (t, b)]
        return F.struct(F.lit(t).alias("technical"), F.lit(b).alias("business"), F.count_if(both).alias("days"),
                        F.when(varies[0] & varies[1], pearson(t, b)).alias("r"))
    return daily.agg(F.array(*[pair(t, b) for t in TECHNICAL for b in BUSINESS]).alias("pairs")).select(
        F.inline("pairs"))


def business_impact(spark: SparkSession, tables_dir: str, service: str = "ranker") -> DataFrame:
    """How the recommender's daily latency, errors and confidence go with clicks and sales."""
    technical = predictions(spark, tables_dir).where(F.col("service") == service).groupBy(
        F.to_date("ts").alias("day")).agg(
        F.avg("latency_ms").alias("latency_ms"), F.avg((F.col("status_code") >= 500).cast("int")).alias("error_rate"),
        F.avg(F.when(F.col("valid"), F.col("confidence"))).alias("confidence"))
    business = earnings(_results(spark, tables_dir), {"day": F.to_date("shown_at")})
    return relate(technical.join(business, "day"))
