"""sparktext: text-classification corpora, word vectors, model scoring and
prediction-log monitoring as Spark DataFrame jobs.

Every public function maps DataFrames to DataFrames (or writes a table). Fitted
things -- vocabularies, label tables, vectors, weights -- are tables too, so a
job never collects corpus-sized data on the Spark driver.
"""

__version__ = "0.1.0"
