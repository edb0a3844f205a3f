"""Batch jobs over the ingest tables: vmstat lines, posts and agent event envelopes.

The same operators run on micro-batches in ``lodestream.streaming``; here they run over
the whole stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lodestream.functions.dates import classic_timestamp
from lodestream.functions.keywords import TRACKED_PHRASES
from lodestream.functions.text import decode_utf8
from lodestream.operators import envelopes as env
from lodestream.operators import posts as posts_ops
from lodestream.operators import text as text_ops
from lodestream.operators.transforms import persist_result, preview
from lodestream.operators.vmstat import parse_vmstat
from lodestream.plans.tables import read_table
from lodestream.schemas import VMSTAT_HEADER_MARKERS

log = logging.getLogger(__name__)


def run_parse_vmstat(spark: SparkSession, root: str) -> DataFrame:
    """vmstat lines parsed into (seq, topic, host, 17 metric columns); rejects set aside."""
    metrics, _rejects = parse_vmstat(read_table(spark, root, "metric_lines"))
    return metrics


def run_vmstat_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the wrong shape, with seq and the raw line."""
    _metrics, rejects = parse_vmstat(read_table(spark, root, "metric_lines"))
    return rejects


def run_drop_headers(spark: SparkSession, root: str) -> DataFrame:
    """(seq, line) of every line without a header marker word."""
    lines = read_table(spark, root, "metric_lines").select("seq", "line")
    return text_ops.drop_headers(lines, VMSTAT_HEADER_MARKERS, "line")


def run_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """At most ``n`` metric lines with the table's schema."""
    rows, _schema = preview(read_table(spark, root, "metric_lines"), n)
    return rows


def run_track_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Posts matching any tracked phrase."""
    return posts_ops.track_keywords(read_table(spark, root, "posts"))


def run_project_posts(spark: SparkSession, root: str) -> DataFrame:
    """(tweet_id, tweet, created_at as classic text) per post."""
    return posts_ops.project_posts(read_table(spark, root, "posts"))


def run_format_created_at(spark: SparkSession, root: str) -> DataFrame:
    """(tweet_id, received_at, created_at as classic UTC text) per post."""
    return read_table(spark, root, "posts").select(
        "tweet_id", "received_at", classic_timestamp("created_at").alias("created_at"))


def run_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token of each post."""
    return text_ops.tokenize(read_table(spark, root, "posts"), "text", keep=["tweet_id", "received_at"])


def run_filter_contains(spark: SparkSession, root: str, substring: str = "spark") -> DataFrame:
    """Posts whose text contains ``substring`` (case-sensitive)."""
    return text_ops.filter_contains(read_table(spark, root, "posts"), substring, "text")


def applog_lines(spark: SparkSession, root: str) -> DataFrame:
    """Decoded bodies of the applog envelopes, one line each, as ``value``."""
    events = env.of_topic(read_table(spark, root, "envelopes"), "applog")
    return events.select(decode_utf8("body").alias("value"))


def count_words_and_lines(lines: DataFrame, substring: str) -> tuple[DataFrame, int]:
    """Token counts of the lines containing ``substring``, kept on disk for reuse, and the
    number of all lines before that filter."""
    return persist_result(text_ops.word_count(lines, substring)), text_ops.row_count(lines).first()["n"]


def run_word_count(spark: SparkSession, root: str, substring: str = "the") -> DataFrame:
    """Token counts of the applog lines containing ``substring``; logs the number of all lines."""
    words, lines = count_words_and_lines(applog_lines(spark, root), substring)
    log.info("word count: %d lines before the filter for %r", lines, substring)
    return words


def run_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of applog lines before any filter."""
    return text_ops.row_count(applog_lines(spark, root))


def run_split_fields(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, id_text, name) of web log bodies split at commas."""
    return env.split_fields(env.of_topic(read_table(spark, root, "envelopes"), "weblog"))


def run_strip_quotes(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, fields) of web log bodies without quotes, split at commas."""
    return env.quote_free_fields(env.of_topic(read_table(spark, root, "envelopes"), "weblog"))


def run_convert_numbers(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, id) with the web log id text as bigint (null when not an integer)."""
    return env.convert_ids(env.of_topic(read_table(spark, root, "envelopes"), "weblog"))


def run_decode_body(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, topic, text) with bodies decoded as UTF-8."""
    return env.decode_bodies(read_table(spark, root, "envelopes"))


def run_round_event_time(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, event_time, rounded_time) with event time rounded down to 10 minutes."""
    return env.round_event_time(read_table(spark, root, "envelopes"))


# The same results stated in SQL (DuckDB dialect) over the tables as views named after them;
# the tests compare each job with its statement.
DROP_HEADERS_SQL = """
SELECT seq, line FROM metric_lines
WHERE NOT (contains(line, 'memory') OR contains(line, 'buff'))
"""

PARSE_VMSTAT_SQL = """
WITH t AS (
  SELECT seq, topic, host,
         regexp_extract_all(line, '\\S+') AS tok,
         CASE topic WHEN 'vmstat' THEN 17 WHEN 'vmstat-legacy' THEN 16 END AS width
  FROM metric_lines
  WHERE NOT (contains(line, 'memory') OR contains(line, 'buff'))
)
SELECT seq, topic, host, tok[1] AS r, tok[2] AS b, tok[3] AS swpd, tok[4] AS free, tok[5] AS buff,
       tok[6] AS cache, tok[7] AS si, tok[8] AS so, tok[9] AS bi, tok[10] AS bo, tok[11] AS ins,
       tok[12] AS cs, tok[13] AS us, tok[14] AS sy, tok[15] AS id, tok[16] AS wa,
       CASE WHEN width = 17 THEN tok[17] END AS st
FROM t WHERE len(tok) = width
"""

VMSTAT_REJECTS_SQL = """
SELECT seq, line FROM metric_lines
WHERE NOT (contains(line, 'memory') OR contains(line, 'buff'))
  AND len(regexp_extract_all(line, '\\S+')) IS DISTINCT FROM
      CASE topic WHEN 'vmstat' THEN 17 WHEN 'vmstat-legacy' THEN 16 END
"""

FILTER_CONTAINS_SQL = "SELECT * FROM posts WHERE contains(text, 'spark')"

PROJECT_POSTS_SQL = """
SELECT tweet_id, text AS tweet,
       strftime(timezone('UTC', created_at), '%a %b %d %H:%M:%S UTC %Y') AS created_at
FROM posts
"""

FORMAT_CREATED_AT_SQL = """
SELECT tweet_id, received_at,
       strftime(timezone('UTC', created_at), '%a %b %d %H:%M:%S UTC %Y') AS created_at
FROM posts
"""

ROUND_EVENT_TIME_SQL = """
WITH t AS (
  SELECT event_id,
         CASE WHEN regexp_full_match(trim(headers['timestamp']), '[+-]?[0-9]+')
              THEN make_timestamp(TRY_CAST(trim(headers['timestamp']) AS BIGINT) * 1000) END AS event_time
  FROM envelopes
)
SELECT event_id, event_time,
       make_timestamp(epoch_us(event_time) - ((epoch_us(event_time) % 600000000) + 600000000) % 600000000)
         AS rounded_time
FROM t
"""

TRACK_KEYWORDS_SQL = """
WITH t AS (SELECT *, regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+') AS tok FROM posts)
SELECT tweet_id, created_at, user_handle, lang, text, received_at FROM t
WHERE """ + "\n   OR ".join(
    "list_has_all(tok, [" + ", ".join(f"'{w}'" for w in phrase.split()) + "])" for phrase in TRACKED_PHRASES)

# Tokens split at single blanks the way a JVM String.split(" ") does.
SPACE_TOKENS_SQL = """CASE WHEN {c} = '' THEN ['']
     WHEN regexp_full_match({c}, ' +') THEN []::VARCHAR[]
     ELSE string_split(regexp_replace({c}, ' +$', ''), ' ') END"""

TOKENIZE_SQL = f"""
SELECT tweet_id, received_at, CAST(i - 1 AS INTEGER) AS pos, tok[i] AS token
FROM (SELECT tweet_id, received_at, {SPACE_TOKENS_SQL.format(c="text")} AS tok FROM posts WHERE text IS NOT NULL)
CROSS JOIN LATERAL (SELECT unnest(range(1, len(tok) + 1)) AS i)
"""
