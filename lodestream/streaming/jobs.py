"""Streaming jobs: source stream in, started queries out.

Each job takes an already-opened streaming DataFrame (see ``streaming.sources``), its
output location(s) and a checkpoint folder, and returns the started queries; call
``runner.finish`` to wait for bounded runs. Per-row work is built-in column expressions;
the only Python in the loop is the ``foreachBatch`` driver callback, which issues
DataFrame writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lodestream.functions.dates import classic_timestamp, epoch_millis_to_timestamp, floor_to_minutes
from lodestream.functions.keywords import TRACKED_PHRASES
from lodestream.functions.numbers import try_long
from lodestream.functions.text import decode_utf8
from lodestream.operators import envelopes as env
from lodestream.operators.posts import project_posts, track_keywords
from lodestream.operators.text import count_tokens
from lodestream.operators.vmstat import metrics_of, rejects_of, tag_vmstat
from lodestream.schemas import POSTS, STORED_POST, VMSTAT_COLUMNS, VMSTAT_LEGACY_COLUMNS
from lodestream.session import path_exists
from lodestream.sinks.batches import append_batch, publish_batch, stream_batch, unseen_rows
from lodestream.sinks.files import BATCH
from lodestream.sinks.keyed import KeyedTable
from lodestream.sinks.ledger import post_batch
from lodestream.streaming import sinks
from lodestream.streaming.runner import micro_batch, with_trigger


def _tag(messages: DataFrame, columns: list[str]) -> DataFrame:
    """Tag topic messages as header / metrics / reject for a fixed column count."""
    lines = messages.select(F.col("offset").alias("seq"), F.col("value").alias("line"))
    return tag_vmstat(lines, "line", None, width=len(columns))


def vmstat_to_table(messages: DataFrame, table: str, checkpoint: str, rejects_path: str,
                    columns: list[str] = VMSTAT_COLUMNS, trigger: str | None = None) -> list[StreamingQuery]:
    """Parse vmstat messages and append them to a managed ORC table; lines of the wrong shape
    (with seq and line) go to Parquet files under ``rejects_path``.

    Each micro-batch is parsed once and reaches both outputs exactly once.
    """
    tagged = _tag(messages, columns)
    spark = messages.sparkSession
    folder = sinks.table_folder(spark, table, metrics_of(tagged, (), columns).schema, "orc")

    def write(batch: DataFrame, batch_id: int) -> None:
        number = stream_batch(spark, checkpoint, batch_id)
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_batch(rejects_of(batch, ["seq"]), rejects_path, number)
            publish_batch(metrics_of(batch, (), columns), folder, number, "orc")
        finally:
            batch.unpersist()
        spark.catalog.refreshTable(table)

    return [micro_batch(tagged, write, checkpoint, trigger)]


def messages_to_table(messages: DataFrame, table: str, checkpoint: str, rejects_path: str,
                      trigger: str | None = None) -> list[StreamingQuery]:
    """Parse vmstat messages of every topic into a managed ORC table with one row per ``seq``;
    lines of the wrong shape go to Parquet files under ``rejects_path``, once each too.

    What is stored decides what is new, not the checkpoint. So nothing is lost or repeated when
    the checkpoint is lost and the source offers old messages again, in any order.
    """
    lines = messages.select(F.col("offset").alias("seq"), "topic", F.col("key").alias("host"), F.col("value").alias("line"))
    tagged = tag_vmstat(lines)
    spark = messages.sparkSession
    keep = ["seq", "topic", "host"]
    folder = sinks.table_folder(spark, table, metrics_of(tagged, keep).schema, "orc")
    rejects = spark.read.schema(rejects_of(tagged).schema).option("recursiveFileLookup", "true")

    def write(batch: DataFrame, batch_id: int) -> None:
        number = stream_batch(spark, checkpoint, batch_id)
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            known = rejects.parquet(rejects_path) if path_exists(spark, rejects_path) else rejects_of(batch).limit(0)
            publish_batch(unseen_rows(rejects_of(batch), known, "seq"), rejects_path, number)
            publish_batch(unseen_rows(metrics_of(batch, keep), spark.table(table), "seq"), folder, number, "orc")
        finally:
            batch.unpersist()
        spark.catalog.refreshTable(table)

    return [micro_batch(tagged, write, checkpoint, trigger)]


def vmstat_to_jdbc(messages: DataFrame, url: str, table: str, properties: dict[str, str], checkpoint: str,
                   rejects_path: str, columns: list[str] = VMSTAT_LEGACY_COLUMNS,
                   trigger: str | None = None, max_connections: int | None = None) -> list[StreamingQuery]:
    """Parse (by default 16-column) vmstat messages and append them to a SQL table."""
    tagged = _tag(messages, columns)
    q = sinks.append_jdbc(tagged, url, table, properties, checkpoint, trigger,
                          rejects=(lambda b: rejects_of(b, ["seq"]), rejects_path),
                          transform=lambda b: metrics_of(b, (), columns), max_connections=max_connections)
    return [q]


VMSTAT_ORDER = StructType([StructField("seq", LongType())])


def vmstat_keyed_table(spark, path: str, key: str = "cache") -> KeyedTable:
    """Keyed table of vmstat samples; by default keyed on the ``cache`` reading."""
    ordered = [key] + [c for c in VMSTAT_COLUMNS if c != key]
    schema = StructType([StructField(c, StringType()) for c in ordered])
    return KeyedTable(spark, path, schema, key, VMSTAT_ORDER)


def vmstat_to_keyed(messages: DataFrame, table: KeyedTable, checkpoint: str, rejects_path: str,
                    trigger: str | None = None) -> list[StreamingQuery]:
    """Upsert parsed vmstat messages by key: the greater seq wins (samples with equal
    readings overwrite each other); rejects to per-batch files."""
    tagged = _tag(messages, VMSTAT_COLUMNS)
    q = sinks.upsert_stream(tagged, table, ["seq"], checkpoint, trigger,
                            transform=lambda b: metrics_of(b, ["seq"]),
                            rejects=(lambda b: rejects_of(b, ["seq"]), rejects_path))
    return [q]


def host_readings_table(spark, path: str) -> KeyedTable:
    """Keyed table of the host readings in vmstat messages, one row per message."""
    schema = StructType([StructField("seq", LongType()), StructField("host", StringType()), StructField("hour", TimestampType()),
                         *[StructField(c, LongType()) for c in ("id", "r", "free")]])
    return KeyedTable(spark, path, schema, "seq", VMSTAT_ORDER)


def host_readings_to_keyed(messages: DataFrame, table: KeyedTable, checkpoint: str,
                           trigger: str | None = None) -> list[StreamingQuery]:
    """Upsert the readings of parsed vmstat messages of every topic by their position.

    Messages may arrive in any order, late or twice: ``host_load`` counts each one once, in
    its own hour, and the stream itself keeps no state.
    """
    lines = messages.select(F.col("offset").alias("seq"), "topic", F.col("key").alias("host"),
                            floor_to_minutes("timestamp", 60).alias("hour"), F.col("value").alias("line"))
    metrics = metrics_of(tag_vmstat(lines), ["seq", "host", "hour"])
    rows = metrics.select("seq", "host", "hour", *[try_long(c).alias(c) for c in ("id", "r", "free")])
    return [sinks.upsert_stream(rows, table, ["seq"], checkpoint, trigger)]


def host_load(readings: DataFrame) -> DataFrame:
    """Hourly load of every host: samples, mean idle time, longest run queue, least free memory.
    Readings that are not whole numbers are left out of their figure."""
    return readings.groupBy("host", "hour").agg(
        F.count("*").alias("samples"), F.avg("id").alias("avg_idle"), F.max("r").alias("max_runnable"),
        F.min("free").alias("min_free"))


def host_activity(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> list[StreamingQuery]:
    """First and last message of every host and clock hour of each micro-batch, whatever the
    messages hold: all that ``host_outages`` needs, in a fraction of the rows."""
    def compute(batch: DataFrame, _id: int) -> DataFrame:
        return batch.groupBy(F.col("key").alias("host"), floor_to_minutes("timestamp", 60).alias("hour")).agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))

    return [sinks.batches_to_files(messages, path, checkpoint, compute, trigger)]


def host_outages(activity: DataFrame, seconds: int = 3600) -> DataFrame:
    """Times of more than ``seconds`` (an hour at least) in which a host sent nothing.

    Within one clock hour no silence is that long, so only the edges of hours are compared.
    ``silent_to`` is null for a host that is still silent when the last message of all arrives.
    Late, repeated and reordered messages change nothing.
    """
    if seconds < 3600:
        raise ValueError("silences of less than an hour need finer activity")
    hours = activity.groupBy("host", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    latest = hours.agg(F.max("last").alias("latest"))
    following = F.lead("first").over(Window.partitionBy("host").orderBy("hour"))
    length = F.unix_micros(F.coalesce("silent_to", "latest")) - F.unix_micros("silent_from")
    return (hours.select("host", F.col("last").alias("silent_from"), following.alias("silent_to"))
            .join(F.broadcast(latest)).where(length > seconds * 1_000_000).select("host", "silent_from", "silent_to"))


def stream_values(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> list[StreamingQuery]:
    """Keep each message's value (or line) as text, appended to Parquet files."""
    return [sinks.append_files(messages.select("value"), path, checkpoint, trigger=trigger)]


def stream_word_count(lines: DataFrame, path: str, checkpoint: str, label: Column | None = None,
                      column: str = "value", trigger: str | None = None) -> list[StreamingQuery]:
    """Word counts within each micro-batch only (no state carried between batches).

    Each batch's counts are labelled with ``label`` (e.g. the hour of arrival) or, by
    default, with the batch id, and written to that batch's own folder.
    """
    def compute(batch: DataFrame, batch_id: int) -> DataFrame:
        tagged = batch.withColumn("batch", label if label is not None else F.lit(batch_id))
        return count_tokens(tagged, column, ["batch"])

    return [sinks.batches_to_files(lines, path, checkpoint, compute, trigger)]


def stream_post_text(posts: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> list[StreamingQuery]:
    """The text of each arriving post; empty micro-batches write nothing."""
    return [sinks.batches_to_files(posts, path, checkpoint, lambda b, _i: b.select("text"), trigger,
                                   skip_empty=True)]


def tracked_posts(posts: DataFrame, phrases: list[str] = TRACKED_PHRASES) -> DataFrame:
    """Posts matching any tracked phrase, as (tweet_id, tweet, created_at text)."""
    return project_posts(track_keywords(posts, phrases))


def posts_to_table(posts: DataFrame, table: str, checkpoint: str, phrases: list[str] = TRACKED_PHRASES,
                   trigger: str | None = None) -> list[StreamingQuery]:
    """Append tracked posts to a managed ORC table (exactly-once with the checkpoint)."""
    return [sinks.append_table(tracked_posts(posts, phrases), table, checkpoint, "orc", trigger)]


def posts_to_jdbc(posts: DataFrame, url: str, table: str, properties: dict[str, str], checkpoint: str,
                  phrases: list[str] = TRACKED_PHRASES, trigger: str | None = None,
                  max_connections: int | None = None) -> list[StreamingQuery]:
    """Append tracked posts to a SQL table, exactly once."""
    return [sinks.append_jdbc(tracked_posts(posts, phrases), url, table, properties, checkpoint, trigger,
                              max_connections=max_connections)]


# Timestamps in JSON archives keep microseconds (the writer's default keeps milliseconds).
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

POST_ORDER = StructType([StructField("received_at", TimestampType())])


def posts_keyed_table(spark, path: str) -> KeyedTable:
    """Keyed table of posts by tweet_id; the latest arrival wins."""
    return KeyedTable(spark, path, STORED_POST, "tweet_id", POST_ORDER)


def posts_to_keyed(posts: DataFrame, table: KeyedTable, checkpoint: str, phrases: list[str] = TRACKED_PHRASES,
                   trigger: str | None = None, guard=None) -> list[StreamingQuery]:
    """Upsert tracked posts by tweet_id; a later arrival replaces the earlier one."""
    rows = track_keywords(posts, phrases).select(
        "tweet_id", F.col("text").alias("tweet"), classic_timestamp("created_at").alias("created_at"),
        "received_at")
    return [sinks.upsert_stream(rows, table, ["received_at"], checkpoint, trigger, guard=guard)]


def posts_to_archive(posts: DataFrame, path: str, checkpoint: str, phrases: list[str] = TRACKED_PHRASES,
                     max_records_per_file: int = 100, trigger: str | None = None) -> list[StreamingQuery]:
    """Archive whole tracked posts as JSON lines, at most ``max_records_per_file`` per file.

    Each micro-batch is a folder of its own, put in place as a whole however many files it has;
    ``read_posts_archive`` reads them all.
    """
    return [sinks.batches_to_files(track_keywords(posts, phrases), path, checkpoint, lambda batch, _id: batch, trigger,
                                   fmt="json", maxRecordsPerFile=str(max_records_per_file), timestampFormat=JSON_TIMESTAMP)]


def read_posts_archive(spark: SparkSession, path: str) -> DataFrame:
    """All posts in an archive, also those in files directly below ``path``."""
    return spark.read.schema(POSTS).option("recursiveFileLookup", "true").json(path)


def stream_envelopes(envelopes: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> list[StreamingQuery]:
    """Envelopes with bodies decoded to text: (event_id, headers, text)."""
    decoded = envelopes.select("event_id", "headers", decode_utf8("body").alias("text"))
    return [sinks.append_files(decoded, path, checkpoint, trigger=trigger)]


def envelope_word_count(envelopes: DataFrame, path: str, checkpoint: str, label: Column | None = None,
                        trigger: str | None = None) -> list[StreamingQuery]:
    """Word counts of decoded bodies within each micro-batch (all topics)."""
    lines = envelopes.select("event_id", decode_utf8("body").alias("value"))
    return stream_word_count(lines, path, checkpoint, label, "value", trigger)


def ingest_directory(lines: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> list[StreamingQuery]:
    """Lines of newly landed files tagged with their file's base name: (file, line)."""
    tagged = lines.select("file", decode_utf8("value").alias("line"))
    return [sinks.append_files(tagged, path, checkpoint, trigger=trigger)]


def stamp_ingest_time(envelopes: DataFrame, path: str, checkpoint: str, time_col: Column | None = None,
                      trigger: str | None = None) -> list[StreamingQuery]:
    """Add ``ingest_ts`` to every event: the micro-batch's time (one value per batch,
    never decreasing), or a caller-supplied column."""
    stamped = envelopes.withColumn("ingest_ts", time_col if time_col is not None else F.current_timestamp())
    return [sinks.append_files(stamped, path, checkpoint, trigger=trigger)]


def archive_partitioned(envelopes: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                        files_per_folder: int | None = None) -> list[StreamingQuery]:
    """File raw events into folders by topic and then day (yy-MM-dd, UTC) of event time.

    Events without a readable time go to the null-day folder. A batch is dealt by folder, with
    parts of about equal size: small folders get one file, and one that holds a third of all
    events is split over many tasks. ``files_per_folder`` instead sets the most files of a
    folder and batch.
    """
    event_time = epoch_millis_to_timestamp(env.header("timestamp"))
    day = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), event_time.cast("timestamp_ntz")),
                        "yy-MM-dd")
    rows = envelopes.select("event_id", env.header("topic").alias("topic"), day.alias("day"), "body")
    if files_per_folder:
        salt = F.pmod(F.xxhash64("event_id"), F.lit(files_per_folder))
        rows = rows.repartition("topic", "day", salt)
    else:
        rows = rows.hint("rebalance", F.col("topic"), F.col("day"))
    return [sinks.append_files(rows, path, checkpoint, trigger=trigger, partition_by=["topic", "day"])]


def archive_rolling(envelopes: DataFrame, path: str, checkpoint: str, topic: str = "queue",
                    max_records_per_file: int = 10000, roll_interval: str | None = "3 seconds") -> list[StreamingQuery]:
    """Raw text files of decoded bodies, rolled by record count and by time.

    Every micro-batch closes its files, so the trigger interval is the roll interval;
    ``maxRecordsPerFile`` caps a file's lines. There is no size rule.
    """
    lines = env.of_topic(envelopes, topic).select(decode_utf8("body").alias("value"))
    return [sinks.append_files(lines, path, checkpoint, fmt="text", trigger=roll_interval,
                               options={"maxRecordsPerFile": str(max_records_per_file)})]


def publish_topic(envelopes: DataFrame, topic: str, checkpoint: str, *, sink: str = "kafka",
                  path: str | None = None, options: dict[str, str] | None = None,
                  source_topics: tuple[str, ...] = ("applog", "queue"), trigger: str | None = None) -> list[StreamingQuery]:
    """Publish bodies (bytes unchanged) of the given source topics to one output topic.

    ``sink='kafka'`` writes through the Kafka connector; ``sink='files'`` lands the
    messages as Parquet (topic, value) under ``path``.
    """
    messages = env.of_topic(envelopes, *source_topics).select(F.lit(topic).alias("topic"),
                                                              F.col("body").alias("value"))
    if sink == "kafka":
        writer = (messages.writeStream.format("kafka").option("checkpointLocation", checkpoint)
                  .options(**(options or {})))
        return [with_trigger(writer, trigger).start()]
    return [sinks.append_files(messages, path, checkpoint, trigger=trigger)]


def ingest_delimited(envelopes: DataFrame, table: str, checkpoint: str, buckets: int = 8,
                     trigger: str | None = None) -> list[StreamingQuery]:
    """Parse ``id,name`` web log events into an ORC table bucketed by id.

    The table is partitioned by the number of the stream's micro-batch (``_batch``), so a
    batch replayed after a failure rewrites its own partition only: exactly-once, although
    the streaming writers cannot write bucketed tables themselves. Other streams add to the
    table. A table that exists with another column list is an error.
    """
    spark = envelopes.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (id BIGINT, name STRING, {BATCH} BIGINT) USING orc "
              f"PARTITIONED BY ({BATCH}) CLUSTERED BY (id) INTO {buckets} BUCKETS")
    sinks.check_table_columns(spark, table, ["id", "name", BATCH])
    view = f"weblog_batch_{uuid.uuid4().hex[:12]}"

    def write(batch: DataFrame, batch_id: int) -> None:
        env.parse_weblog(env.of_topic(batch, "weblog")).createOrReplaceTempView(view)
        batch.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({BATCH}={stream_batch(spark, checkpoint, batch_id)}) SELECT id, name FROM {view}")
        # The batch runs in a cloned session; drop the caller's cached file listing too.
        spark.catalog.refreshTable(table)

    return [micro_batch(envelopes, write, checkpoint, trigger)]


TRANSACTION_ORDER = StructType([StructField("row_key", LongType())])


def raw_events_table(spark, path: str) -> KeyedTable:
    """Keyed store of transaction events by row key."""
    schema = StructType([StructField("row_key", LongType())] +
                        [StructField(c, StringType()) for c in ("body", "charges", "date", "priority")])
    return KeyedTable(spark, path, schema, "row_key", TRANSACTION_ORDER)


def store_raw_events(envelopes: DataFrame, table: KeyedTable, checkpoint: str, topic: str = "transactions",
                     trigger: str | None = None) -> list[StreamingQuery]:
    """Store transaction bodies under their stream position, split into fields."""
    rows = env.split_transaction(env.of_topic(envelopes, topic))
    return [sinks.upsert_stream(rows, table, ["row_key"], checkpoint, trigger)]


def post_transactions(url: str, table: str, properties: dict[str, str], checkpoint: str,
                      quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """What ``transactions_to_jdbc`` does with each micro-batch of envelopes."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number = stream_batch(spark, checkpoint, batch_id)
        parsed = env.parse_transactions(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = parsed.where("charges IS NULL").select("event_id", "body")
            known = (spark.read.schema(bad.schema).option("recursiveFileLookup", "true").parquet(quarantine_path)
                     if path_exists(spark, quarantine_path) else bad.limit(0))
            publish_batch(unseen_rows(bad, known, "event_id"), quarantine_path, number)
            post_batch(parsed.where("charges IS NOT NULL").drop("body"), url, table, properties, number, key="event_id")
        finally:
            parsed.unpersist()

    return write


def transactions_to_jdbc(envelopes: DataFrame, url: str, table: str, properties: dict[str, str], checkpoint: str,
                         quarantine_path: str, trigger: str | None = None) -> list[StreamingQuery]:
    """Post every valid transaction event to a SQL table exactly once: ``event_id, charges,
    date, priority``. Invalid ones go to Parquet files under ``quarantine_path``. An event that
    is delivered again, in whatever micro-batch, is not posted again."""
    write = post_transactions(url, table, properties, checkpoint, quarantine_path)
    return [micro_batch(envelopes, write, checkpoint, trigger)]


def split_sinks(envelopes: DataFrame, paths: dict[int, str], checkpoint: str, route: Column | None = None,
                trigger: str | None = None) -> list[StreamingQuery]:
    """Drain one stream into several sinks, each event to exactly one (by ``route``)."""
    route = route if route is not None else F.pmod(F.col("event_id"), F.lit(len(paths))).cast("int")
    rows = envelopes.select("event_id", "body")
    return [sinks.split_sinks(rows, route, paths, checkpoint, trigger)]


def vmstat_batch_health(batch: DataFrame, label: Column) -> DataFrame:
    """Per label and topic of a micro-batch of topic messages: lines, parsed metric rows,
    header lines and rejected lines. A caller-supplied computation for ``micro_batch``."""
    tagged = tag_vmstat(batch.select(label.alias("batch_start"), "topic", F.col("value").alias("line")),
                        "line", "topic")
    return tagged.groupBy("batch_start", "topic").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_kind") == "metrics", 1)).alias("metrics"),
        F.count(F.when(F.col("_kind") == "header", 1)).alias("headers"),
        F.count(F.when(F.col("_kind") == "reject", 1)).alias("rejects"))


def run_batches(stream: DataFrame, path: str, checkpoint: str, compute, trigger: str | None = None) -> list[StreamingQuery]:
    """Run ``compute(batch, batch_id)`` on each micro-batch; write each result to that
    batch's own folder under ``path`` (idempotent on replay)."""
    return [sinks.batches_to_files(stream, path, checkpoint, compute, trigger)]
