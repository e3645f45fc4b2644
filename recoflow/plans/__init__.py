"""End-to-end jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one Parquet dataset per input table.
"""
