"""Operators for preparing language-model training data: de-duplication,
quality models and rules, tokenising, mixing, extraction and secret scans.

Every operator takes DataFrames and column names and can be used by itself;
``queries`` applies them to a folder of tables.
"""
