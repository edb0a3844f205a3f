"""Stream sources. Transports are parameters: a live connector (Kafka, socket) or landed
files with the same schema, which is also how tests drive the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.functions.keywords import TRACKED_PHRASES
from lodestream.operators.posts import track_keywords
from lodestream.schemas import ENVELOPES, POSTS, TOPIC_MESSAGE
from lodestream.sources.files import without_return


def _file_reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def read_topic(spark: SparkSession, topics: str, *, source: str = "kafka", path: str | None = None,
               options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of a comma-separated topic list: (topic, partition, offset, timestamp, key, value).

    ``source='kafka'`` subscribes through the Kafka connector (``options`` carry the
    brokers); ``source='files'`` reads landed messages, Parquet files with the same
    columns, from ``path``. Topic names are matched exactly. ``value`` is text.
    """
    names = [t.strip() for t in topics.split(",") if t.strip()]
    if source == "kafka":
        raw = (spark.readStream.format("kafka").option("subscribe", ",".join(names))
               .options(**(options or {})).load())
        return raw.select("topic", "partition", "offset", "timestamp",
                          F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    if source == "files":
        raw = _file_reader(spark, max_files_per_trigger).schema(TOPIC_MESSAGE).parquet(path)
        return raw.where(F.col("topic").isin(names))
    raise ValueError(f"unknown topic source {source!r}")


def topic_values(messages: DataFrame) -> DataFrame:
    """Keep each message's value only (keys and other fields dropped)."""
    return messages.select("value")


def read_lines(spark: SparkSession, path: str | None = None, *, source: str = "files",
               host: str | None = None, port: int | None = None, with_file: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines as ``value``: new files of a directory (each read once, tracked in the
    checkpoint), or a socket for demos. ``with_file`` adds the base name of each line's
    file as ``file``."""
    if source == "socket":
        return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    lines = _file_reader(spark, max_files_per_trigger).option("lineSep", "\n").text(path)
    file = [F.col("_metadata.file_name").alias("file")] if with_file else []
    return lines.select(*file, without_return("value"))


def read_envelopes(spark: SparkSession, path: str | None = None, *, source: str = "files",
                   topics: str | None = None, options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Agent event envelopes (event_id, headers map, body bytes).

    From landed Parquet files, or from Kafka with message headers as the envelope
    headers and the offset as the event position.
    """
    if source == "files":
        return _file_reader(spark, max_files_per_trigger).schema(ENVELOPES).parquet(path)
    if source == "kafka":
        raw = (spark.readStream.format("kafka").option("subscribe", topics).option("includeHeaders", "true")
               .options(**(options or {})).load())
        headers = F.map_from_entries(F.transform(
            "headers", lambda h: F.struct(h["key"], h["value"].cast("string"))))
        return raw.select(F.col("offset").alias("event_id"), headers.alias("headers"), F.col("value").alias("body"))
    raise ValueError(f"unknown envelope source {source!r}")


def read_posts(spark: SparkSession, path: str, *, fmt: str = "parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Social posts landed as Parquet or JSON Lines files with the post schema."""
    return _file_reader(spark, max_files_per_trigger).schema(POSTS).format(fmt).load(path)


def read_tracked_posts(spark: SparkSession, path: str, phrases: list[str] | None = None, *,
                       fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The post stream filtered to posts matching any tracked keyword or phrase.

    Matching is done here, in the stream, rather than by the service that delivers the
    posts, so the rule is the library's own (see ``functions.keywords``).
    """
    posts = read_posts(spark, path, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    return track_keywords(posts, phrases if phrases is not None else TRACKED_PHRASES)
