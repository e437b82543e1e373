"""Prediction-log analytics: traffic, latency, quality, drift, objectives,
alerts, feature preparation, metric series and traces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktext.operators.ordering import exact_percentiles, running_sums
from sparktext.session import read_table, run_folder, shared_dir
from sparktext.sources.prediction_logs import PREDICTION_COLUMNS, clean_predictions
from sparktext.streaming import sinks

CUTOVER = "2026-03-16 00:00:00"
LEVELS = ["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]


def _cut():
    return F.lit(CUTOVER).cast("timestamp")


def _hour(c="ts"):
    return F.date_trunc("hour", F.col(c))


def _day(c="ts"):
    return F.date_trunc("day", F.col(c))


def predictions(spark: SparkSession, tables_dir: str, where: Column | str = "true") -> DataFrame:
    """Cleaned prediction records (see ``clean_predictions``), with input_chars.

    ``where`` is a condition on the raw columns. Copies are identical, so it
    goes before their removal, and down to the scan."""
    return clean_predictions(read_table(spark, tables_dir, "prediction_logs").where(where))


def ingest_prediction_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions(spark, tables_dir).select(*PREDICTION_COLUMNS)


def request_labels(feedback: DataFrame) -> DataFrame:
    """request_id, label: the non-null true_class labelled last (ties: largest feedback_id)."""
    return (feedback.where(F.col("true_class").isNotNull())
            .groupBy("request_id")
            .agg(F.max_by("true_class", F.struct("labelled_at", "feedback_id")).alias("label")))


def labelled_pairs(spark: SparkSession, tables_dir: str, how: str = "inner") -> DataFrame:
    preds = predictions(spark, tables_dir).where("valid")
    labels = request_labels(read_table(spark, tables_dir, "feedback_labels"))
    return preds.join(labels, on="request_id", how=how)


def log_triage(spark: SparkSession, tables_dir: str, min_level: str = "WARNING") -> DataFrame:
    allowed = LEVELS[LEVELS.index(min_level):]
    rows = predictions(spark, tables_dir, F.col("level").isin(allowed))
    return rows.groupBy("service", "level").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("user_id").alias("users"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = predictions(spark, tables_dir, "latency_ms >= 0").select(
        "service", "model_version", _hour().alias("hour"), "latency_ms")
    pct = exact_percentiles(rows, "latency_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99},
                            group=["service", "model_version", "hour"])
    return pct.select("service", "model_version", "hour", F.col("n").alias("requests"), "p50", "p95", "p99")


def latency_percentiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 2000) -> DataFrame:
    """Mergeable quantile sketches per service and day: partial sketches are
    combined map-side, so the whole history costs one small shuffle."""
    rows = predictions(spark, tables_dir, "latency_ms >= 0")
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("service", _day().alias("day")).agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return agg.select("service", "day", "requests",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = predictions(spark, tables_dir)
    agg = rows.groupBy("service", _hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("status_code") >= 500).alias("errors"),
        F.count_if(F.col("status_code") == 429).alias("rate_limited"))
    return agg.select("service", "hour", "requests", (F.col("requests") / 3600.0).alias("rps"),
                      "users", "errors", (F.col("errors") / F.col("requests")).alias("error_rate"),
                      "rate_limited")


def prediction_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = predictions(spark, tables_dir).withColumn("hour", _hour())
    hours = rows.groupBy("service", "hour").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(~F.col("valid")).alias("_invalid"),
        F.count_if("valid").alias("_valid"))
    classes = rows.where("valid").groupBy("service", "hour", "predicted_class").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("confidence").alias("mean_confidence"))
    mix = classes.join(hours, on=["service", "hour"]).withColumn("share", F.col("rows") / F.col("_valid"))
    # Hours with valid rows, and the previous such hour of the same service
    # (one row per service and hour, so the window is small).
    prev = (hours.where(F.col("_valid") > 0)
            .withColumn("_prev", F.lag("hour").over(Window.partitionBy("service").orderBy("hour")))
            .select("service", "hour", "_prev"))
    earlier = mix.select("service", F.col("hour").alias("_prev"), "predicted_class",
                         F.col("share").alias("_prev_share"))
    out = (mix.join(prev, on=["service", "hour"], how="left")
           .join(earlier, on=["service", "_prev", "predicted_class"], how="left"))
    return out.select("service", "hour", "predicted_class", "rows", "share", "mean_confidence",
                      (F.col("_invalid") / F.col("_all")).alias("invalid_rate"),
                      (F.col("share") - F.col("_prev_share")).alias("share_change"))


SLO_OBJECTIVES = [
    ("fast_200", 0.999), ("fast_100", 0.99), ("confident", 0.95), ("valid_prediction", 0.999)]


def slo_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = predictions(spark, tables_dir)
    good = {
        "fast_200": F.coalesce(F.col("latency_ms") < 200, F.lit(False)),
        "fast_100": F.coalesce(F.col("latency_ms") < 100, F.lit(False)),
        "confident": F.col("valid") & F.coalesce(F.col("confidence") > 0.8, F.lit(False)),
        "valid_prediction": F.col("valid"),
    }
    agg = rows.groupBy("service", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(g).alias(f"_g_{k}") for k, g in good.items()])
    entries = F.array(*[F.struct(F.lit(k).alias("objective"), F.lit(t).alias("target"),
                                 F.col(f"_g_{k}").alias("good")) for k, t in SLO_OBJECTIVES])
    long = agg.select("service", "day", "total", F.explode(entries).alias("_o")).select(
        "service", "day", "_o.objective", "_o.target", "total", "_o.good")
    sli = F.col("good") / F.col("total")
    return long.select("service", "day", "objective", "target", "total", "good", sli.alias("sli"),
                       (sli >= F.col("target")).alias("met"),
                       ((1 - sli) / (1 - F.col("target"))).alias("budget_used"))


def error_minutes(rows: DataFrame) -> DataFrame:
    """service, minute, rows, errors, rate per UTC minute with rows."""
    agg = rows.groupBy("service", F.date_trunc("minute", F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status_code") >= 500).alias("errors"))
    return agg.withColumn("rate", F.col("errors") / F.col("rows"))


def alert_runs(minutes: DataFrame, threshold: float = 0.01, min_minutes: int = 5) -> DataFrame:
    """One row per run of consecutive breaching minutes lasting at least
    ``min_minutes``. Minute index minus row number among breaching minutes is
    constant along a run; a missing or healthy minute breaks it."""
    breach = minutes.where(F.col("rate") > threshold).withColumn(
        "_m", (F.unix_seconds("minute") / 60).cast("long"))
    order = Window.partitionBy("service").orderBy("_m")
    runs = breach.withColumn("_run", F.col("_m") - F.row_number().over(order))
    agg = runs.groupBy("service", "_run").agg(
        F.min("minute").alias("start"), F.max("minute").alias("_last"),
        F.count(F.lit(1)).alias("minutes"), F.max("rate").alias("peak_rate"))
    return agg.where(F.col("minutes") >= min_minutes).select(
        "service", "start", (F.col("_last") + F.expr("INTERVAL 1 MINUTE")).alias("end"), "minutes", "peak_rate")


def sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_runs(error_minutes(predictions(spark, tables_dir)))


def _periods(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_period", F.when(F.col("ts") < _cut(), F.lit("base")).otherwise(F.lit("current")))


def drift_psi(spark: SparkSession, tables_dir: str, bins: int = 10, floor: float = 1e-6) -> DataFrame:
    rows = _periods(predictions(spark, tables_dir).where("valid")).select("service", "_period", "confidence")
    ps = {f"e{i}": i / bins for i in range(1, bins)}
    edges = exact_percentiles(rows.where(F.col("_period") == "base"), "confidence", ps, group=["service"]).drop("n")
    binned = rows.join(edges, on="service", how="inner").withColumn(
        "bin", sum((F.col(f"e{i}") < F.col("confidence")).cast("int") for i in range(1, bins)))
    counts = binned.groupBy("service", "_period", "bin").agg(F.count(F.lit(1)).alias("_n"))
    sizes = rows.groupBy("service").agg(
        F.count_if(F.col("_period") == "base").alias("base_rows"),
        F.count_if(F.col("_period") == "current").alias("current_rows"))
    sizes = sizes.where((F.col("base_rows") > 0) & (F.col("current_rows") > 0))
    grid = sizes.crossJoin(F.broadcast(spark.range(bins).select(F.col("id").cast("int").alias("bin"))))
    b = counts.where(F.col("_period") == "base").select("service", "bin", F.col("_n").alias("_nb"))
    c = counts.where(F.col("_period") == "current").select("service", "bin", F.col("_n").alias("_nc"))
    full = grid.join(b, on=["service", "bin"], how="left").join(c, on=["service", "bin"], how="left")
    q = F.greatest(F.coalesce(F.col("_nb"), F.lit(0)) / F.col("base_rows"), F.lit(floor))
    p = F.greatest(F.coalesce(F.col("_nc"), F.lit(0)) / F.col("current_rows"), F.lit(floor))
    return full.groupBy("service", "base_rows", "current_rows").agg(
        F.sum((p - q) * F.ln(p / q)).alias("psi")).select("service", "base_rows", "current_rows", "psi")


def drift_ks(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _periods(predictions(spark, tables_dir))
    long = rows.select("service", "_period", F.explode(F.array(
        F.struct(F.lit("latency_ms").alias("column_name"), F.col("latency_ms").alias("v")),
        F.struct(F.lit("confidence").alias("column_name"), F.col("confidence").alias("v")))).alias("_x")
    ).select("service", "_period", "_x.column_name", "_x.v").where(F.col("v").isNotNull())
    per_value = long.groupBy("service", "column_name", "v").agg(
        F.count_if(F.col("_period") == "base").alias("nb"), F.count_if(F.col("_period") == "current").alias("nc"))
    sizes = per_value.groupBy("service", "column_name").agg(
        F.sum("nb").alias("base_rows"), F.sum("nc").alias("current_rows"))
    sizes = sizes.where((F.col("base_rows") > 0) & (F.col("current_rows") > 0))
    cum = running_sums(per_value, ["v"], ["nb", "nc"], group=["service", "column_name"])
    gap = cum.join(sizes, on=["service", "column_name"], how="inner").withColumn(
        "d", F.abs(F.col("cum_nb") / F.col("base_rows") - F.col("cum_nc") / F.col("current_rows"))).withColumn(
        # The same difference in whole numbers, in which equal gaps are equal.
        "_gap", F.abs(F.col("cum_nb").cast("decimal(19,0)") * F.col("current_rows").cast("decimal(19,0)")
                      - F.col("cum_nc").cast("decimal(19,0)") * F.col("base_rows").cast("decimal(19,0)")))
    best = gap.groupBy("service", "column_name", "base_rows", "current_rows").agg(
        F.max("d").alias("ks"), F.max(F.struct("_gap", (-F.col("v")).alias("_v"))).alias("_b"))
    return best.select("service", "column_name", F.col("base_rows").cast("long"),
                       F.col("current_rows").cast("long"), "ks", (-F.col("_b._v")).alias("at_value"))


def drift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _periods(predictions(spark, tables_dir))
    base = F.col("_period") == "base"
    cur = F.col("_period") == "current"
    agg = rows.groupBy("service").agg(
        F.avg(F.when(base, F.col("latency_ms"))).alias("latency_base"),
        F.avg(F.when(cur, F.col("latency_ms"))).alias("latency_current"),
        F.avg(F.when(base, F.col("confidence"))).alias("confidence_base"),
        F.avg(F.when(cur, F.col("confidence"))).alias("confidence_current"),
        F.collect_set(F.when(base, F.col("model_version"))).alias("_vb"),
        F.collect_set(F.when(cur, F.col("model_version"))).alias("_vc"),
        F.collect_set(F.when(base, F.col("predicted_class"))).alias("_cb"),
        F.collect_set(F.when(cur, F.col("predicted_class"))).alias("_cc"))
    return agg.select(
        "service", "latency_base", "latency_current", "confidence_base", "confidence_current",
        F.array_sort(F.array_except("_vc", "_vb")).alias("new_versions"),
        F.array_sort(F.array_except("_vb", "_vc")).alias("vanished_versions"),
        F.array_sort(F.array_except("_cc", "_cb")).alias("new_classes"),
        F.array_sort(F.array_except("_cb", "_cc")).alias("vanished_classes"))


def performance_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled_pairs(spark, tables_dir, how="left")
    has = F.col("label").isNotNull()
    right = has & (F.col("predicted_class") == F.col("label"))
    daily = rows.groupBy("service", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("predictions"), F.count_if(has).alias("labelled"), F.count_if(right).alias("_right"))
    base = daily.where(F.col("day") < _cut()).groupBy("service").agg(
        F.try_divide(F.sum("_right").cast("double"), F.sum("labelled")).alias("baseline_accuracy"))
    out = daily.join(base, on="service", how="left")
    acc = F.try_divide(F.col("_right").cast("double"), F.col("labelled"))
    return out.select("service", "day", "predictions", "labelled",
                      (F.col("labelled") / F.col("predictions")).alias("coverage"), acc.alias("accuracy"),
                      "baseline_accuracy", (acc - F.col("baseline_accuracy")).alias("delta"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = labelled_pairs(spark, tables_dir)
    return pairs.groupBy("service", F.col("label").alias("true_class"), "predicted_class").agg(
        F.count(F.lit(1)).alias("count"))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    conf = confusion_matrix(spark, tables_dir)
    right = F.when(F.col("true_class") == F.col("predicted_class"), F.col("count")).otherwise(0)
    as_true = conf.groupBy("service", F.col("true_class").alias("class")).agg(
        F.sum("count").alias("support"), F.sum(right).alias("correct"))
    as_pred = conf.groupBy("service", F.col("predicted_class").alias("class")).agg(
        F.sum("count").alias("predicted"))
    per = as_true.join(as_pred, on=["service", "class"], how="full").select(
        "service", "class", F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("correct", F.lit(0)).alias("correct"), F.coalesce("predicted", F.lit(0)).alias("predicted"))
    p = F.try_divide(F.col("correct").cast("double"), F.col("predicted"))
    r = F.try_divide(F.col("correct").cast("double"), F.col("support"))
    per = per.select("service", "class", "support", "correct", p.alias("precision"), r.alias("recall"))
    f1 = (F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None))
          .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
          .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    per = per.withColumn("f1", f1)
    totals = per.groupBy("service").agg(F.sum("support").alias("_pairs"), F.sum("correct").alias("_right"))

    def weighted(m):
        return F.try_divide(F.sum(F.when(F.col(m).isNotNull(), F.col(m) * F.col("support"))),
                            F.sum(F.when(F.col(m).isNotNull(), F.col("support"))))
    macro = per.groupBy("service").agg(F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
                                       F.avg("recall").alias("recall"), F.avg("f1").alias("f1"))
    wavg = per.groupBy("service").agg(F.lit("weighted avg").alias("class"), weighted("precision").alias("precision"),
                                      weighted("recall").alias("recall"), weighted("f1").alias("f1"))
    avgs = macro.unionByName(wavg).join(totals, on="service").select(
        "service", "class", "precision", "recall", "f1", F.col("_pairs").alias("support"))
    rows = per.select("service", "class", "precision", "recall", "f1", "support").unionByName(avgs)
    return rows.join(totals, on="service").select(
        "service", "class", "precision", "recall", "f1", F.col("support").cast("long"),
        (F.col("_right") / F.col("_pairs")).alias("accuracy"))


def compare_variants(spark: SparkSession, tables_dir: str, control: str = "v2.1") -> DataFrame:
    rows = predictions(spark, tables_dir)
    long = rows.select("service", "model_version", F.explode(F.array(
        F.struct(F.lit("latency_ms").alias("metric"), F.col("latency_ms").alias("v")),
        F.struct(F.lit("confidence").alias("metric"), F.when(F.col("valid"), F.col("confidence")).alias("v"))
    )).alias("_x")).select("service", "model_version", "_x.metric", "_x.v").where(F.col("v").isNotNull())
    mom = long.groupBy("service", "metric", "model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.var_samp("v").alias("var"))
    mom = mom.where(F.col("n") >= 2)
    ctl = mom.where(F.col("model_version") == control).select(
        "service", "metric", F.col("n").alias("n_control"), F.col("mean").alias("mean_control"),
        F.col("var").alias("_vc"))
    cand = mom.where(F.col("model_version") != control).select(
        "service", "metric", F.col("model_version").alias("candidate"), F.col("n").alias("n_candidate"),
        F.col("mean").alias("mean_candidate"), F.col("var").alias("_vk"))
    j = cand.join(ctl, on=["service", "metric"], how="inner")
    diff = F.col("mean_candidate") - F.col("mean_control")
    se = F.sqrt(F.col("_vc") / F.col("n_control") + F.col("_vk") / F.col("n_candidate"))
    t = F.when(se == 0, F.lit(None)).otherwise(diff / se)
    j = j.withColumn("diff", diff).withColumn("welch_t", t)
    worse = F.coalesce(F.when(F.col("metric") == "latency_ms", F.col("welch_t") > 2)
                       .otherwise(F.col("welch_t") < -2), F.lit(False))
    return j.select("service", "metric", "candidate", "n_candidate", "n_control", "mean_candidate",
                    "mean_control", "diff", "welch_t", worse.alias("worse"))


def latency_histogram(spark: SparkSession, tables_dir: str, width: float = 25.0, bins: int = 20) -> DataFrame:
    rows = predictions(spark, tables_dir).where(F.col("latency_ms").isNotNull())
    b = F.when(F.col("latency_ms") >= width * bins, F.lit(bins)).otherwise(
        F.floor(F.col("latency_ms") / width)).cast("int")
    counts = rows.groupBy("service", b.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    services = counts.select("service").distinct()
    grid = services.crossJoin(F.broadcast(spark.range(bins + 1).select(F.col("id").cast("int").alias("bin"))))
    full = grid.join(counts, on=["service", "bin"], how="left").withColumn("count", F.coalesce("_n", F.lit(0)))
    w = Window.partitionBy("service")
    run = w.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.select("service", "bin", (F.col("bin") * width).cast("double").alias("lower_ms"),
                       F.col("count").cast("long"), (F.col("count") / F.sum("count").over(w)).alias("share"),
                       (F.sum("count").over(run) / F.sum("count").over(w)).alias("cumulative_share"))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "prediction_logs")
    long = raw.select(F.explode(F.array(
        F.struct(F.lit("latency_ms").alias("column_name"), F.col("latency_ms").cast("double").alias("v")),
        F.struct(F.lit("input_chars").alias("column_name"), F.col("input_chars").cast("double").alias("v")),
        F.struct(F.lit("confidence").alias("column_name"), F.col("prediction.confidence").alias("v")))).alias("_x")
    ).select("_x.column_name", "_x.v")
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("v").isNull()).alias("missing"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"), F.max("v").alias("max"))
    med = exact_percentiles(long, "v", {"median": 0.5}, group=["column_name"]).drop("n")
    return stats.join(med, on="column_name", how="left").select(
        "column_name", "rows", "missing", "mean", "median", "stddev", "min", "max")


def flag_outliers(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    rows = predictions(spark, tables_dir).where(F.col("latency_ms").isNotNull())
    q = exact_percentiles(rows, "latency_ms", {"q1": 0.25, "q3": 0.75}, group=["service"])
    fences = q.select("service", (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
                      (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    j = rows.join(fences, on="service")
    side = F.when(F.col("latency_ms") < F.col("lower_fence"), "low").when(
        F.col("latency_ms") > F.col("upper_fence"), "high")
    return j.select("log_id", "service", "latency_ms", "lower_fence", "upper_fence", side.alias("side")).where(
        F.col("side").isNotNull())


def impute_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = predictions(spark, tables_dir)
    fit = rows.where(F.col("ts") < _cut())
    med = exact_percentiles(fit, "latency_ms", {"median": 0.5}).agg(F.max("median").alias("median"))
    mean = fit.agg(F.round(F.avg("input_chars"), 0).cast("int").alias("mean_chars"))
    mode = (fit.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.min(F.struct(-F.col("_n"), F.col("user_id"))).alias("_m"))
            .select(F.col("_m.user_id").alias("mode_user")))
    stats = med.crossJoin(mean).crossJoin(mode)
    return rows.crossJoin(F.broadcast(stats)).select(
        "log_id", F.coalesce("latency_ms", "median").alias("latency_ms"),
        F.coalesce(F.col("input_chars"), F.col("mean_chars")).cast("int").alias("input_chars"),
        F.coalesce("user_id", "mode_user").alias("user_id"))


def _category_index(rows: DataFrame, col: str) -> DataFrame:
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.desc("_n"), F.col(col))
    k = F.count(F.lit(1)).over(Window.partitionBy())
    return counts.select(col, (F.row_number().over(w) - 1).cast("int").alias(f"_{col}_idx"), k.alias(f"_{col}_k"))


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category tables hold one row per category, so their windows are small."""
    rows = predictions(spark, tables_dir)
    out = rows
    for col in ("service", "model_version"):
        out = out.join(F.broadcast(_category_index(rows, col)), on=col, how="left")

    def ind(col):
        return F.transform(F.sequence(F.lit(0), F.col(f"_{col}_k") - 1),
                           lambda i: F.when(i == F.col(f"_{col}_idx"), 1).otherwise(0))
    return out.select("log_id", F.col("_service_idx").alias("service_index"), ind("service").alias("service_onehot"),
                      F.col("_model_version_idx").alias("version_index"), ind("model_version").alias("version_onehot"))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = predictions(spark, tables_dir)
    fit = rows.where(F.col("ts") < _cut())
    cols = {"latency": "latency_ms", "chars": "input_chars"}
    stats = fit.agg(*[e for c in cols.values() for e in (
        F.avg(c).alias(f"_mean_{c}"), F.stddev_samp(c).alias(f"_sd_{c}"),
        F.min(c).cast("double").alias(f"_min_{c}"), F.max(c).cast("double").alias(f"_max_{c}"))])
    j = rows.crossJoin(F.broadcast(stats))
    out = [F.col("log_id")]
    for short, c in cols.items():
        out.append(F.try_divide(F.col(c) - F.col(f"_mean_{c}"), F.col(f"_sd_{c}")).alias(f"{short}_z"))
        out.append(F.try_divide(F.col(c) - F.col(f"_min_{c}"),
                                F.col(f"_max_{c}") - F.col(f"_min_{c}")).alias(f"{short}_mm"))
    return j.select(*out)


def fit_linear_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-form least squares: the fit is one distributed aggregate."""
    rows = predictions(spark, tables_dir).withColumn(
        "split", F.when(F.col("ts") < _cut(), "train").otherwise("test"))
    coef = rows.where(F.col("split") == "train").agg(
        F.regr_slope("latency_ms", "input_chars").alias("_slope"),
        F.regr_intercept("latency_ms", "input_chars").alias("_icpt"))
    return rows.where(F.col("input_chars").isNotNull()).crossJoin(F.broadcast(coef)).select(
        "log_id", "split", "latency_ms", (F.col("_icpt") + F.col("_slope") * F.col("input_chars")).alias("predicted"))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred = fit_linear_latency(spark, tables_dir).where(
        F.col("latency_ms").isNotNull() & F.col("predicted").isNotNull())
    err = F.col("latency_ms") - F.col("predicted")
    agg = pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"), F.var_pop("latency_ms").alias("_vp"))
    sst = F.col("_vp") * F.col("rows")
    return agg.select("split", "rows", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(sst == 0, F.lit(None)).otherwise(1 - F.col("_sse") / sst).alias("r2"))


def user_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = predictions(spark, tables_dir).where(F.col("user_id").isNotNull())
    calls = read_table(spark, tables_dir, "llm_calls").where(F.col("user_id").isNotNull())
    p = preds.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count_if(F.col("status_code") >= 500) / F.count(F.lit(1))).alias("error_rate"),
        F.avg("latency_ms").alias("mean_latency"), F.min("ts").alias("_pf"), F.max("ts").alias("_pl"))
    c = calls.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.col("prompt_tokens") + F.col("completion_tokens")).cast("long").alias("tokens"),
        F.min("started_at").alias("_cf"), F.max("started_at").alias("_cl"))
    j = p.join(c, on="user_id", how="full")
    return j.select("user_id", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "error_rate",
                    "mean_latency", F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
                    F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
                    F.least("_pf", "_cf").alias("first_seen"), F.greatest("_pl", "_cl").alias("last_seen"))


def pearson(x: str, y: str):
    """Pearson r from the regression moments; null for a constant column."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def select_features(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    feats = user_feature_table(spark, tables_dir).where(F.col("error_rate").isNotNull())
    cands = ["requests", "mean_latency", "calls", "tokens"]
    r = feats.agg(*[pearson(c, "error_rate").alias(c) for c in cands])
    long = r.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("r")) for c in cands]))
                    .alias("_x")).select("_x.feature", "_x.r")
    w = Window.orderBy(F.col("r").isNull(), F.desc(F.abs("r")), F.col("feature"))
    return long.select("feature", "r", F.row_number().over(w).cast("int").alias("rank")).withColumn(
        "selected", F.col("rank") <= k)


def _series(samples: DataFrame) -> DataFrame:
    return samples.withColumn("_series", F.array_sort(F.map_entries("tags")))


def metric_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _series(read_table(spark, tables_dir, "metric_samples")).where(F.col("value").isNotNull())
    prev = F.lag("value").over(Window.partitionBy("name", "_series").orderBy("ts", "sample_id"))
    s = s.withColumn("_prev", prev)
    delta = F.when(F.col("_prev").isNull(), F.lit(0.0)).when(
        F.col("value") >= F.col("_prev"), F.col("value") - F.col("_prev")).otherwise(F.col("value"))
    counter = F.col("kind") == "counter"
    gauge = F.col("kind") == "gauge"
    agg = s.groupBy("name", "_series", "kind", _hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum(delta).alias("_inc"),
        F.max_by("value", F.struct("ts", "sample_id")).alias("_last"),
        F.min("value").alias("_min"), F.max("value").alias("_max"), F.avg("value").alias("_mean"))
    return agg.select(
        "name", F.map_from_entries("_series").alias("tags"), "kind", "hour", "samples",
        F.when(counter, F.col("_inc")).alias("increase"), F.when(counter, F.col("_inc") / 3600.0).alias("rate"),
        F.when(gauge, F.col("_last")).alias("last"), F.when(gauge, F.col("_min")).alias("min"),
        F.when(gauge, F.col("_max")).alias("max"), F.when(gauge, F.col("_mean")).alias("mean"))


def metric_anomalies(spark: SparkSession, tables_dir: str, lookback_hours: int = 6, z: float = 3.0,
                     min_samples: int = 10) -> DataFrame:
    s = _series(read_table(spark, tables_dir, "metric_samples")).where(
        (F.col("kind") == "gauge") & F.col("value").isNotNull()).withColumn("_us", F.unix_micros("ts"))
    w = Window.partitionBy("name", "_series").orderBy("_us").rangeBetween(-lookback_hours * 3600 * 1_000_000, -1)
    s = s.select("sample_id", "name", "ts", "value", F.count("value").over(w).alias("_n"),
                 F.avg("value").over(w).alias("baseline_mean"), F.stddev_samp("value").over(w).alias("baseline_sd"))
    s = s.where((F.col("_n") >= min_samples) & (F.col("baseline_sd") > 0)).withColumn(
        "z", (F.col("value") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return s.where(F.abs("z") > z).select("sample_id", "name", "ts", "value", "baseline_mean", "baseline_sd", "z")


def _ms(end, start):
    return (F.unix_micros(end) - F.unix_micros(start)) / 1000.0


def trace_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    spans = read_table(spark, tables_dir, "spans")
    ids = spans.select(F.col("span_id").alias("parent_id"), F.lit(True).alias("_known"))
    j = spans.join(ids, on="parent_id", how="left")
    dur = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    agg = j.groupBy("trace_id").agg(
        ((F.max(F.unix_micros("end_ts")) - F.min(F.unix_micros("start_ts"))) / 1000.0).alias("latency_ms"),
        F.count(F.lit(1)).alias("spans"), F.count_if(F.col("status") == "error").alias("errors"),
        F.min(F.struct(-dur, F.col("span_id"), F.col("service"), F.col("name"))).alias("_slow"),
        F.count_if(F.col("parent_id").isNotNull() & F.col("_known").isNull()).alias("orphans"),
        F.count_if(F.col("parent_id").isNull()).alias("_roots"),
        F.max(F.when(F.col("parent_id").isNull(), F.col("service"))).alias("_root"))
    return agg.select("trace_id", "latency_ms", "spans", "errors", F.col("_slow.service").alias("slowest_service"),
                      F.col("_slow.name").alias("slowest_name"), "orphans",
                      F.when(F.col("_roots") == 1, F.col("_root")).alias("root_service"))


def service_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    spans = read_table(spark, tables_dir, "spans")
    parents = spans.select(F.col("span_id").alias("parent_id"), F.col("service").alias("caller"))
    edges = spans.join(parents, on="parent_id", how="inner")
    return edges.groupBy("caller", F.col("service").alias("callee")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("trace_id").alias("traces"),
        F.avg(_ms("end_ts", "start_ts")).alias("avg_ms"))


def store_prediction_logs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Deduplicate redelivered records and upsert them into the clean table at
    ``target``, keyed by log_id and partitioned by event date. Late records
    land in their event date's partition; rerunning with the same input
    leaves the table unchanged. Returns the table."""
    out = target or run_folder(spark, "predictions")
    rows = predictions(spark, tables_dir).select(*PREDICTION_COLUMNS).withColumn("event_date", F.to_date("ts"))
    sinks.merge_by_key(rows, out, "log_id", "event_date", staging_root=shared_dir(spark))
    return spark.read.parquet(out).select(*PREDICTION_COLUMNS)
