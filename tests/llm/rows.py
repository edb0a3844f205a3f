"""Small hand-made documents for the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b   c\n \n d ", "don't we'll they're 'llama x!'s", "naïve ☃ 東京   end",
             "12345 6.7 <|endoftext|> after", "<|endoftext|><|endof", "\x1c \x85 tab\tend \r\n", "x" * 3000]


def documents(spark: SparkSession, texts: list[str | None], **columns: list) -> DataFrame:
    """Rows with ids from 0, a clashing ``score`` and ``n_tokens`` column, and what is given."""
    names = ["doc_id", "text", "score", "n_tokens", *columns]
    kinds = {"source": "string", "lang": "string", "toxic": "int"}
    schema = "doc_id long, text string, score string, n_tokens string" + "".join(f", {c} {kinds[c]}" for c in columns)
    rows = [(i, t, "x", "y", *[columns[c][i] for c in columns]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema).select(*names)
