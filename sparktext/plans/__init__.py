"""Jobs over a folder of Parquet tables: each takes (spark, tables_dir) and
returns the result DataFrame; the writing steps are separate functions."""
