"""Every query with a SQL statement of its result is compared with DuckDB
running that statement over the same Parquet files: the clean sample tables and
the small tables with nulls, repeated rows and repeated keys."""

import pytest

from sparktext.plans import (chat_usage, chat_usage_sql, corpus, corpus_sql, monitoring, monitoring_sql, scoring,
                             scoring_sql, sequences, sequences_sql, streams, streams_sql, vectors, vectors_sql)
from tests.helpers import compare, data_dir, duck

CASES = [
    (corpus.review_corpus, corpus_sql.LOAD_REVIEW_CORPUS_SQL),
    (corpus.store_review_corpus, corpus_sql.LOAD_REVIEW_CORPUS_SQL),
    (corpus.store_question_corpus, corpus_sql.LOAD_QUESTION_CORPUS_SQL),
    (corpus.corpus_split_summary, corpus_sql.CORPUS_SPLIT_SUMMARY_SQL),
    (corpus.token_frequencies, corpus_sql.TOKEN_FREQUENCIES_SQL),
    (corpus.cased_token_frequencies, corpus_sql.CASED_TOKEN_FREQUENCIES_SQL),
    (corpus.tokenized_reviews, corpus_sql.TOKENIZED_REVIEWS_SQL),
    (corpus.review_rejects_table, corpus_sql.REVIEW_REJECTS_SQL),
    (corpus.question_vocab_coverage, corpus_sql.QUESTION_VOCAB_COVERAGE_SQL),
    (corpus.store_review_vocab, corpus_sql.REVIEW_VOCAB_SQL),
    (corpus.review_vocab_coverage, corpus_sql.REVIEW_VOCAB_COVERAGE_SQL),
    (corpus.store_encoded_reviews, corpus_sql.ENCODE_REVIEWS_SQL),
    (corpus.decode_ids, corpus_sql.DECODE_IDS_SQL),
    (corpus.cnn_inputs, corpus_sql.CNN_INPUTS_SQL),
    (corpus.store_label_vocab_encode, corpus_sql.LABEL_VOCAB_ENCODE_SQL),
    (corpus.class_balance, corpus_sql.CLASS_BALANCE_SQL),
    (monitoring.store_prediction_logs, monitoring_sql.INGEST_PREDICTION_LOGS_SQL),
    (monitoring.log_triage, monitoring_sql.LOG_TRIAGE_SQL),
    (monitoring.latency_percentiles, monitoring_sql.LATENCY_PERCENTILES_SQL),
    (monitoring.traffic_summary, monitoring_sql.TRAFFIC_SUMMARY_SQL),
    (monitoring.prediction_mix, monitoring_sql.PREDICTION_MIX_SQL),
    (monitoring.slo_compliance, monitoring_sql.SLO_COMPLIANCE_SQL),
    (monitoring.sustained_alerts, monitoring_sql.SUSTAINED_ALERTS_SQL),
    (monitoring.drift_psi, monitoring_sql.DRIFT_PSI_SQL),
    (monitoring.drift_ks, monitoring_sql.DRIFT_KS_SQL),
    (monitoring.drift_summary, monitoring_sql.DRIFT_SUMMARY_SQL),
    (monitoring.performance_drift, monitoring_sql.PERFORMANCE_DRIFT_SQL),
    (monitoring.confusion_matrix, monitoring_sql.CONFUSION_MATRIX_SQL),
    (monitoring.classification_report, monitoring_sql.CLASSIFICATION_REPORT_SQL),
    (monitoring.compare_variants, monitoring_sql.COMPARE_VARIANTS_SQL),
    (monitoring.latency_histogram, monitoring_sql.LATENCY_HISTOGRAM_SQL),
    (monitoring.profile_columns, monitoring_sql.PROFILE_COLUMNS_SQL),
    (monitoring.flag_outliers, monitoring_sql.FLAG_OUTLIERS_SQL),
    (monitoring.impute_missing, monitoring_sql.IMPUTE_MISSING_SQL),
    (monitoring.one_hot, monitoring_sql.ONE_HOT_SQL),
    (monitoring.scale_features, monitoring_sql.SCALE_FEATURES_SQL),
    (monitoring.fit_linear_latency, monitoring_sql.FIT_LINEAR_LATENCY_SQL),
    (monitoring.regression_metrics, monitoring_sql.REGRESSION_METRICS_SQL),
    (monitoring.user_feature_table, monitoring_sql.USER_FEATURE_TABLE_SQL),
    (monitoring.metric_rollup, monitoring_sql.METRIC_ROLLUP_SQL),
    (monitoring.metric_anomalies, monitoring_sql.METRIC_ANOMALIES_SQL),
    (monitoring.trace_summary, monitoring_sql.TRACE_SUMMARY_SQL),
    (monitoring.service_dependencies, monitoring_sql.SERVICE_DEPENDENCIES_SQL),
    (chat_usage.llm_call_cost, chat_usage_sql.LLM_CALL_COST_SQL),
    (chat_usage.llm_cost_rollup, chat_usage_sql.LLM_COST_ROLLUP_SQL),
    (chat_usage.conversation_summary, chat_usage_sql.CONVERSATION_SUMMARY_SQL),
    (chat_usage.llm_latency, chat_usage_sql.LLM_LATENCY_SQL),
    (chat_usage.llm_context_usage, chat_usage_sql.LLM_CONTEXT_USAGE_SQL),
    (chat_usage.llm_quality_proxies, chat_usage_sql.LLM_QUALITY_PROXIES_SQL),
    (chat_usage.store_redacted_prompts, chat_usage_sql.REDACT_PROMPTS_SQL),
    (chat_usage.correlations, chat_usage_sql.CORRELATIONS_SQL),
    (vectors.store_word_vectors, vectors_sql.LOAD_WORD_VECTORS_SQL),
    (vectors.nearest_words, vectors_sql.NEAREST_WORDS_SQL),
    (vectors.word_analogies, vectors_sql.WORD_ANALOGIES_SQL),
    (vectors.spelling_offset, vectors_sql.SPELLING_OFFSET_SQL),
    (vectors.correct_spellings, vectors_sql.CORRECT_SPELLINGS_SQL),
    (vectors.align_vocab_vectors, vectors_sql.ALIGN_VOCAB_VECTORS_SQL),
    (vectors.mean_pool_reviews, vectors_sql.MEAN_POOL_REVIEWS_SQL),
    (vectors.knn_classify_embeddings, vectors_sql.KNN_CLASSIFY_EMBEDDINGS_SQL),
    (sequences.shuffle_batches, sequences_sql.SHUFFLE_BATCHES_SQL),
    (sequences.bucket_batches, sequences_sql.BUCKET_BATCHES_SQL),
    (sequences.sorted_batches, sequences_sql.SORTED_BATCHES_SQL),
    (sequences.pad_collate, sequences_sql.PAD_COLLATE_SQL),
    (sequences.bigram_reviews, sequences_sql.BIGRAM_REVIEWS_SQL),
    (scoring.score_bow, scoring_sql.SCORE_BOW_SQL),
    (scoring.score_bigram_bow, scoring_sql.SCORE_BIGRAM_BOW_SQL),
    (scoring.predict_sentiment, scoring_sql.PREDICT_SENTIMENT_SQL),
    (scoring.evaluate_scores, scoring_sql.EVALUATE_SCORES_SQL),
    (scoring.evaluate_binary_scores, scoring_sql.EVALUATE_BINARY_SCORES_SQL),
    (scoring.ranking_auc, scoring_sql.RANKING_AUC_SQL),
    (streams.stream_prediction_metrics, streams_sql.STREAM_PREDICTION_METRICS_SQL),
    (streams.stream_alerts, streams_sql.STREAM_ALERTS_SQL),
    (streams.stream_label_join, streams_sql.STREAM_LABEL_JOIN_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, tables, job, sql):
    path, con = tables
    compare(job(spark, path), con, sql)
