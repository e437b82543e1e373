"""Classical models with MLlib: question classifiers on token counts, a
logistic head on pooled review features, and k-fold comparison of penalties.

Features are built on the cluster; only parameter-sized things (the
1,000-token feature list, fitted coefficients) reach the Spark driver."""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, OneVsRest, RandomForestClassifier)
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.functions.hashing import seeded_unit
from sparktext.functions.text import basic_tokens
from sparktext.operators import scoring as S
from sparktext.operators import vocab as V
from sparktext.operators.ordering import global_rank
from sparktext.plans import corpus as CP
from sparktext.plans import vectors as VP
from sparktext.plans.scoring import predict_from_logit
from sparktext.session import read_table, run_folder
from sparktext.sources.staging import stage

TOP_TOKENS = 1000


def question_features(spark: SparkSession, tables_dir: str, top: int = TOP_TOKENS):
    """(rows with question_id, split, label_id, features; the feature tokens).
    Features count each of the ``top`` most frequent basic tokens of the
    train split (frequency descending, then token)."""
    corpus = CP.question_corpus(spark, tables_dir).withColumn("tokens", basic_tokens(F.col("text")))
    freqs = V.token_frequencies(corpus.where(F.col("split") == "train"))
    ranked = global_rank(freqs, [F.desc("freq"), F.col("token")], name="_p").where(F.col("_p") < top)
    tokens = [r["token"] for r in ranked.orderBy("_p").select("token").collect()]
    cv = CountVectorizerModel.from_vocabulary(tokens, inputCol="tokens", outputCol="features")
    rows = cv.transform(corpus).select("question_id", "split", "label_id", "features")
    return stage(rows, "question_features"), tokens


def _prob_of_prediction(pred: DataFrame) -> DataFrame:
    probs = vector_to_array("probability")
    return pred.select("question_id", F.col("prediction").cast("int").alias("predicted"),
                       F.element_at(probs, F.col("prediction").cast("int") + 1).alias("probability"))


def _fit_multiclass(spark, tables_dir, estimator):
    rows, tokens = question_features(spark, tables_dir)
    train = rows.where((F.col("split") == "train") & F.col("label_id").isNotNull()).withColumn(
        "label", F.col("label_id").cast("double"))
    model = estimator.fit(train)
    return model, rows.where(F.col("split") == "test"), tokens


def save_model(model, tokens: list[str], spark: SparkSession, path: str) -> None:
    """Store a fitted model with the token list its features were built from."""
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "feature int, token string").write.mode(
        "overwrite").parquet(f"{path}/tokens")


def fit_tree_questions(spark: SparkSession, tables_dir: str, max_depth: int = 10) -> DataFrame:
    model, test, _ = _fit_multiclass(spark, tables_dir, DecisionTreeClassifier(maxDepth=max_depth, seed=1234))
    return _prob_of_prediction(model.transform(test))


def _forest(spark, tables_dir, trees):
    return _fit_multiclass(spark, tables_dir, RandomForestClassifier(numTrees=trees, seed=1234, maxDepth=12))


def fit_forest_questions(spark: SparkSession, tables_dir: str, trees: int = 100) -> DataFrame:
    model, test, _ = _forest(spark, tables_dir, trees)
    return _prob_of_prediction(model.transform(test))


def forest_importances(spark: SparkSession, tables_dir: str, trees: int = 100) -> DataFrame:
    """token, importance (non-negative, summing to 1)."""
    model, _, tokens = _forest(spark, tables_dir, trees)
    imp = model.featureImportances.toArray()
    return spark.createDataFrame([(t, float(imp[i])) for i, t in enumerate(tokens)], "token string, importance double")


def fit_boosted_questions(spark: SparkSession, tables_dir: str, target: str = "HUM") -> DataFrame:
    rows, _ = question_features(spark, tables_dir)
    names = CP.question_corpus(spark, tables_dir).select("question_id", "label_name")
    rows = rows.join(names, on="question_id").withColumn("label", (F.col("label_name") == target).cast("double"))
    model = GBTClassifier(maxIter=60, maxDepth=4, seed=1234).fit(rows.where(F.col("split") == "train"))
    pred = model.transform(rows.where(F.col("split") == "test"))
    return pred.select("question_id", F.col("prediction").cast("int").alias("predicted"),
                       vector_to_array("probability")[1].alias("probability"))


def fit_svm_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, test, _ = _fit_multiclass(spark, tables_dir, OneVsRest(classifier=LinearSVC(maxIter=50, regParam=0.01), parallelism=8))
    pred = model.transform(test)
    margins = vector_to_array("rawPrediction")
    return pred.select("question_id", S.argmax_col(margins).alias("predicted"), F.array_max(margins).alias("margin"))


def fit_mlp_questions(spark: SparkSession, tables_dir: str, hidden: int = 64) -> DataFrame:
    rows, tokens = question_features(spark, tables_dir)
    classes = int(rows.agg(F.max("label_id")).first()[0]) + 1
    mlp = MultilayerPerceptronClassifier(layers=[len(tokens), hidden, classes], maxIter=300, seed=1234)
    model, test, _ = _fit_multiclass(spark, tables_dir, mlp)
    return _prob_of_prediction(model.transform(test))


def question_logits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(question_id, logits): multinomial logistic-regression scores, one per label_id."""
    model, _, _ = _fit_multiclass(spark, tables_dir, LogisticRegression(maxIter=200, regParam=0.01))
    rows, _ = question_features(spark, tables_dir)
    return model.transform(rows).select("question_id", vector_to_array("rawPrediction").alias("logits"))


def name_predictions(scored: DataFrame, labels: DataFrame, key: str = "question_id") -> DataFrame:
    """(key, predicted_id, label_name, probability) from per-label logits."""
    pred = scored.select(key, S.argmax_col(F.col("logits")).alias("predicted_id"),
                         S.softmax_top(F.col("logits")).alias("probability"))
    return pred.join(F.broadcast(labels.select(F.col("label_id").alias("predicted_id"), "label_name")),
                     on="predicted_id", how="left").select(key, "predicted_id", "label_name", "probability")


def predict_question_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_predictions(question_logits(spark, tables_dir), CP.question_labels(spark, tables_dir))


def pooled_review_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """review_id, split, label, features (pooled 50-d vectors)."""
    pooled = VP.mean_pool_reviews(spark, tables_dir)
    corpus = CP.review_corpus(spark, tables_dir).select("review_id", "split", "label")
    return stage(corpus.join(pooled, on="review_id").select(
        "review_id", "split", "label", array_to_vector("pooled").alias("features")), "pooled_features")


def logistic_head(penalty: float) -> LogisticRegression:
    """Mean log loss + penalty/2 |w|^2 on unscaled features, intercept free."""
    return LogisticRegression(regParam=penalty, elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=1000, tol=1e-10, featuresCol="features", labelCol="_y")


def fitted_head(rows: DataFrame, penalty: float = 0.01):
    """The logistic head fitted on the train rows of ``pooled_review_features``."""
    labelled = rows.withColumn("_y", F.col("label").cast("double"))
    return logistic_head(penalty).fit(labelled.where(F.col("split") == "train"))


def predict_unlabelled_reviews(spark: SparkSession, tables_dir: str, penalty: float = 0.01) -> DataFrame:
    """Sentiment of every unlabelled review by the head fitted on the labelled ones.

    The head is linear, so each vocabulary token is reduced to one number and a
    review's logit is their mean over all its tokens plus the intercept."""
    model = fitted_head(pooled_review_features(spark, tables_dir), penalty)
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    dot = F.aggregate(F.zip_with("vector", weights, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    scores = stage(VP.aligned_vectors(spark, tables_dir).select("token", dot.alias("score")), "token_scores")
    reviews = read_table(spark, tables_dir, "reviews").where((F.col("split") == "unsup") & ~F.col("text").rlike(r"^\s*$"))
    tokens = reviews.select("review_id", F.explode_outer(basic_tokens(F.col("text"))).alias("token"))
    logits = tokens.join(scores, "token", "left").groupBy("review_id").agg(
        (F.avg(F.coalesce("score", F.lit(0.0))) + F.lit(float(model.intercept))).alias("logit"))
    return predict_from_logit(logits)


def fit_head(spark: SparkSession, tables_dir: str, penalty: float = 0.01) -> DataFrame:
    rows = pooled_review_features(spark, tables_dir)
    model = fitted_head(rows, penalty)
    pred = model.transform(rows.where(F.col("split") == "test"))
    p1 = vector_to_array("probability")[1]
    return pred.select("review_id", (p1 > 0.5).cast("int").alias("predicted"), p1.alias("probability"))


def cross_validate(spark: SparkSession, tables_dir: str, penalties=(0.001, 0.01, 0.1), folds: int = 5) -> DataFrame:
    rows = pooled_review_features(spark, tables_dir).where(F.col("split").isin("train", "valid")).withColumn(
        "_y", F.col("label").cast("double")).withColumn(
        "fold", F.floor(seeded_unit(1234, "fold", F.col("review_id")) * folds).cast("int"))
    rows = stage(rows, "cv_rows")

    def one(task):
        lam, k = task
        model = logistic_head(lam).fit(rows.where(F.col("fold") != k))
        right = (vector_to_array("probability")[1] > 0.5).cast("int") == F.col("label")
        acc = model.transform(rows.where(F.col("fold") == k)).agg(F.avg(right.cast("double"))).first()[0]
        return float(lam), k, acc
    # The fits are independent distributed jobs; submitting them from a few
    # threads lets them share the cluster.
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(one, [(lam, k) for lam in penalties for k in range(folds)]))
    table = spark.createDataFrame(results, "lambda double, fold int, accuracy double")
    summary = table.groupBy("lambda").agg(F.avg("accuracy").alias("mean_accuracy"),
                                          F.stddev_samp("accuracy").alias("sd_accuracy"))
    best = summary.orderBy(F.desc("mean_accuracy"), "lambda").first()["lambda"]
    return summary.withColumn("best", F.col("lambda") == F.lit(best))


def fit_and_store_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_depth: int = 10) -> DataFrame:
    """Fit the decision tree, store it with the token list its features were
    built from, and score the test questions with the stored model."""
    from pyspark.ml.classification import DecisionTreeClassificationModel
    out = out_dir or run_folder(spark, "question-tree")
    model, test, tokens = _fit_multiclass(spark, tables_dir, DecisionTreeClassifier(maxDepth=max_depth, seed=1234))
    save_model(model, tokens, spark, out)
    return _prob_of_prediction(DecisionTreeClassificationModel.load(f"{out}/model").transform(test))


def fit_forest_with_importances(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                trees: int = 100) -> DataFrame:
    """Fit the forest once, write each token's feature importance, and score
    the test questions."""
    out = out_dir or run_folder(spark, "question-forest")
    model, test, tokens = _forest(spark, tables_dir, trees)
    imp = model.featureImportances.toArray()
    spark.createDataFrame([(t, float(imp[i])) for i, t in enumerate(tokens)],
                          "token string, importance double").write.mode("overwrite").parquet(f"{out}/importances")
    return _prob_of_prediction(model.transform(test))
