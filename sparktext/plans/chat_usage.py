"""Chat-model call analytics: cost at the price in force, rollups, latency,
context use, quality proxies, prompt redaction and column correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktext.operators.ordering import exact_percentiles, running_sums
from sparktext.plans.monitoring import pearson
from sparktext.session import read_table, run_folder, spread


def price_intervals(prices: DataFrame) -> DataFrame:
    """model, valid_from, valid_to (next valid_from or null) and the prices.
    A price table has one row per model and change, so its window is small."""
    dedup = prices.dropDuplicates(["model", "valid_from"])
    nxt = F.lead("valid_from").over(Window.partitionBy("model").orderBy("valid_from"))
    return dedup.withColumn("valid_to", nxt)


def call_costs(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Each call with the price row in force when it started (an as-of join
    expressed as an equi-join on model plus an interval condition; each call
    matches at most one interval, and the price table, a scan of a small
    file, is broadcast by the planner when its size allows)."""
    iv = price_intervals(prices).select(
        F.col("model").alias("_pm"), F.col("valid_from").alias("price_from"), "valid_to",
        "input_per_1k", "output_per_1k", "cached_per_1k")
    cond = ((calls["model"] == iv["_pm"]) & (iv["price_from"] <= calls["started_at"])
            & (iv["valid_to"].isNull() | (calls["started_at"] < iv["valid_to"])))
    j = calls.join(iv, on=cond, how="left")
    uncached = (F.col("prompt_tokens") - F.col("cached_tokens")).cast("decimal(12,0)")
    cost = ((uncached * F.col("input_per_1k")
             + F.col("cached_tokens").cast("decimal(12,0)") * F.col("cached_per_1k")
             + F.col("completion_tokens").cast("decimal(12,0)") * F.col("output_per_1k"))
            / F.lit(1000).cast("decimal(4,0)")).cast("decimal(20,9)")
    return j.withColumn("cost", cost).drop("_pm", "valid_to", "input_per_1k", "output_per_1k", "cached_per_1k")


def llm_call_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    costs = call_costs(read_table(spark, tables_dir, "llm_calls"), read_table(spark, tables_dir, "model_prices"))
    return costs.select("call_id", "model", "price_from", "cost")


def over_budget(costs: DataFrame, budget: str = "0.02") -> DataFrame:
    """Per user and UTC day whose calls cost more than ``budget``: the first call after which the
    total is above it, that total, the day's cost and the number of later calls. A null cost counts as 0."""
    rows = costs.select(F.struct("user_id", F.to_date("started_at").alias("day")).alias("who"), "started_at", "call_id",
                        F.coalesce("cost", F.lit(0)).cast("decimal(17,9)").alias("cost"), F.lit(1).alias("calls"))
    totals = running_sums(rows, ["started_at", "call_id"], ["cost", "calls"], group=["who"])
    over = F.when(F.col("cum_cost") > F.lit(budget).cast("decimal(17,9)"),
                  F.struct("started_at", "call_id", "cum_cost", "cum_calls"))
    found = totals.groupBy("who").agg(F.min(over).alias("first"), F.sum("cost").alias("day_cost"),
                                      F.count(F.lit(1)).alias("calls")).where(F.col("first").isNotNull())
    return found.select("who.user_id", "who.day", "first.call_id", F.col("first.started_at").alias("at"),
                        F.col("first.cum_cost").cast("decimal(30,9)").alias("spent"),
                        F.col("day_cost").cast("decimal(30,9)").alias("day_cost"),
                        (F.col("calls") - F.col("first.cum_calls")).alias("later_calls"))


def budget_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The call with which each user passed the daily budget."""
    return over_budget(call_costs(read_table(spark, tables_dir, "llm_calls"), read_table(spark, tables_dir, "model_prices")))


def llm_cost_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    costs = call_costs(read_table(spark, tables_dir, "llm_calls"),
                       read_table(spark, tables_dir, "model_prices")).withColumn("day", F.to_date("started_at"))
    agg = costs.rollup("day", "model", "user_id").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("calls"),
        F.count_distinct("conversation_id").alias("conversations"),
        F.sum("prompt_tokens").cast("long").alias("prompt_tokens"),
        F.sum("completion_tokens").cast("long").alias("completion_tokens"),
        F.sum("cost").cast("decimal(30,9)").alias("cost"))
    level = (F.when(F.col("_g") == 0, "user").when(F.col("_g") == 1, "model")
             .when(F.col("_g") == 3, "day").otherwise("total"))
    return agg.select(level.alias("level"), "day", "model", "user_id", "calls", "conversations",
                      "prompt_tokens", "completion_tokens", "cost")


def _secs(end, start):
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def conversation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, length, waiting time and warning signs of each conversation. The
    last call is that of the highest turn, then the latest, then the largest id."""
    costs = call_costs(read_table(spark, tables_dir, "llm_calls"), read_table(spark, tables_dir, "model_prices"))
    return costs.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") != "ok").alias("failed"),
        F.count_if("truncated").alias("truncated"), F.count_if(F.col("feedback") == -1).alias("negative"),
        F.sum(F.col("prompt_tokens").cast("long") + F.col("completion_tokens")).alias("tokens"),
        F.sum("cost").cast("decimal(30,9)").alias("cost"), F.sum(_secs("ended_at", "started_at")).alias("wait_s"),
        F.max_by("status", F.struct("turn", "started_at", "call_id")).alias("last_status"))


def llm_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = read_table(spark, tables_dir, "llm_calls").where(F.col("status") == "ok").select(
        "model", F.to_date("started_at").alias("day"), "completion_tokens",
        _secs("first_token_at", "started_at").alias("ttft"), _secs("ended_at", "started_at").alias("total"),
        F.try_divide(_secs("ended_at", "first_token_at"),
                     F.when(F.col("completion_tokens") != 0, F.col("completion_tokens"))).alias("tpot"))
    base = calls.groupBy("model", "day").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("tpot").alias("mean_tpot"),
        F.try_divide(F.sum("completion_tokens").cast("double"), F.sum("total")).alias("tokens_per_second"))
    ttft = exact_percentiles(calls, "ttft", {"p50_ttft": 0.5, "p95_ttft": 0.95}, group=["model", "day"]).drop("n")
    total = exact_percentiles(calls, "total", {"p95_total": 0.95}, group=["model", "day"]).drop("n")
    out = base.join(ttft, on=["model", "day"], how="left").join(total, on=["model", "day"], how="left")
    return out.select("model", "day", "calls", "p50_ttft", "p95_ttft", "p95_total", "mean_tpot",
                      "tokens_per_second")


def llm_context_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = read_table(spark, tables_dir, "llm_calls")
    share = F.try_divide(F.col("prompt_tokens"), F.col("context_window"))
    return calls.groupBy("model", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.avg("prompt_tokens").alias("mean_prompt_tokens"),
        F.avg(share).alias("mean_context_share"), F.max(share).alias("max_context_share"),
        F.avg(F.col("truncated").cast("double")).alias("truncation_rate"),
        F.avg((F.col("cached_tokens") > 0).cast("double")).alias("cache_hit_rate"),
        F.try_divide(F.sum("cached_tokens").cast("double"), F.sum("prompt_tokens")).alias("cached_share"))


def llm_quality_proxies(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = read_table(spark, tables_dir, "llm_calls")
    ok = F.col("status") == "ok"

    def ok_rate(cond):
        return F.try_divide(F.count_if(ok & cond).cast("double"), F.count_if(ok))
    return calls.groupBy("model", "prompt_version", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        (F.count_if(~ok) / F.count(F.lit(1))).alias("failure_rate"),
        ok_rate(F.col("completion_tokens") < 5).alias("too_short_rate"),
        ok_rate(F.col("completion_tokens") > 2000).alias("too_long_rate"),
        ok_rate(F.col("flagged")).alias("flagged_rate"),
        F.try_divide(F.count_if(F.col("feedback") == -1).cast("double"), F.count("feedback")).alias("negative_rate"))


# Masking rules, applied in this order: secrets, e-mail addresses, card
# numbers, phone numbers. Repetitions don't give back what they took, and an address is
# searched only from where its characters begin, so long texts take no longer per character.
REDACTIONS = [
    ("[SECRET]", r"key_[0-9a-f]{16}"),
    ("[EMAIL]", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
    ("[CARD]", r"[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4}"),
    ("[PHONE]", r"\+[0-9](?: ?[0-9]){6,}+"),
]


def redact(text_col: str, rules=REDACTIONS):
    """(redacted text, number of replacements) as column expressions."""
    text = F.col(text_col)
    count = F.lit(0)
    for token, pattern in rules:
        count = count + F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0))
        text = F.regexp_replace(text, pattern, token)
    return text, count.cast("int")


def redact_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = spread(read_table(spark, tables_dir, "llm_calls").select("call_id", "prompt"))
    text, count = redact("prompt")
    return calls.select("call_id", text.alias("prompt_redacted"), count.alias("redactions"))


def write_redacted_prompts(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Store the redacted copy; the raw prompt column is not carried over."""
    redact_prompts(spark, tables_dir).write.mode("overwrite").parquet(path)


CORRELATION_COLUMNS = ["turn", "prompt_tokens", "completion_tokens", "cached_tokens", "duration"]


def correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = read_table(spark, tables_dir, "llm_calls").select(
        *[F.col(c).cast("double").alias(c) for c in CORRELATION_COLUMNS[:-1]],
        _secs("ended_at", "started_at").alias("duration"))
    pairs = [(a, b) for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:]]
    agg = calls.agg(*[e for a, b in pairs for e in (
        F.regr_count(b, a).alias(f"n_{a}_{b}"), pearson(a, b).alias(f"r_{a}_{b}"))])
    rows = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n_{a}_{b}").alias("rows"),
                              F.col(f"r_{a}_{b}").alias("r")) for a, b in pairs])
    return agg.select(F.explode(rows).alias("_x")).select("_x.a", "_x.b", "_x.rows", "_x.r")


def store_redacted_prompts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the redacted prompts (the raw prompt is not carried over) and
    return the stored copy."""
    out = out_dir or run_folder(spark, "redacted-prompts")
    write_redacted_prompts(spark, tables_dir, f"{out}/prompts")
    return spark.read.parquet(f"{out}/prompts").select("call_id", "prompt_redacted", "redactions")
