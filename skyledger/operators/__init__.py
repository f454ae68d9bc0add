"""DataFrame -> DataFrame transforms.

Each function takes and returns DataFrames and only composes built-in Spark
operators, so Catalyst sees one plan per job: filters reach the Parquet scan,
unused columns are pruned, and aggregates run partially before each shuffle.
"""
