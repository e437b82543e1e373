"""The stages of the corpus pipeline over a table with odd rows."""

import corpus_pipeline
from tests.llm.helpers import sentences, texts


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    prose = sentences(2, 180)
    rows = [(n, "\n".join(prose[n * 30:n * 30 + 30]), "en", None if n == 2 else "s", 1) for n in range(6)]
    rows += [rows[0], (20, rows[0][1], "en", "s", 1), (None, rows[1][1], None, None, None)]
    rows += [(100 + i, t, None, "odd", None) for i, t in enumerate(texts(n=5))]
    item = " ".join(prose[90:93])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        seen.append({r.doc_id for r in docs.collect()})
        assert docs.columns == columns + (["shard"] if name == "shards" else [])
    assert {0, 1, 2, 3, 4, 5, 20} <= seen[0] and 105 not in seen[0]
    assert 20 not in seen[1] and {0, 2, 3, 4, 5} <= seen[1]
    assert 3 not in seen[2] and {0, 2, 4, 5} <= seen[2]
