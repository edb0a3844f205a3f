"""Operators for preparing language-model training text: identify, clean, deduplicate,
mix and tokenise documents, pages and embeddings at scale.

Each module holds one operator as functions from DataFrame to DataFrame, plus a
``run_*(spark, tables_dir)`` job that applies it to a folder of Parquet tables.
"""
