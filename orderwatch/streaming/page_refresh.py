"""Keep the latest snapshot per URL current as page fetches stream in.

The stream appends successful fetches to a Parquet table through Spark's file sink,
which commits every batch exactly once, also when a run is stopped and resumed.  A
batch costs only its own rows: nothing is shuffled and nothing older is read.  The
current snapshots are the latest fetch per URL of that table, so a late fetch never
replaces a newer one.

For a stream that runs for long, write :func:`current_snapshots` to a new table now and
then and pass it as ``base`` from then on.  The sink's ``retention`` then lets files
that the base covers leave the stream's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.session import work_dir
from orderwatch.sources.pages import latest_snapshots, successful

SNAPSHOT_SCHEMA = "url string, page_key bigint, fetched_at timestamp, html string"


def current_snapshots(spark: SparkSession, table: str, base: DataFrame | None = None) -> DataFrame:
    """``url, page_key, fetched_at, html`` of the latest fetch per URL in ``table`` and ``base``."""
    rows = spark.read.schema(SNAPSHOT_SCHEMA).parquet(table)
    if base is not None:
        rows = rows.join(base.select("page_key"), "page_key", "left_anti").unionByName(base)
    return latest_snapshots(rows.withColumn("http_status", F.lit(200)))


def append_stream(rows: DataFrame, table: str, checkpoint: str, retention: str | None = None):
    """Append a stream's available rows to a Parquet table; returns the running query.

    ``retention``, such as ``"30d"``, is how long its files stay part of the table.
    """
    writer = rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    if retention:
        writer = writer.option("retention", retention)
    return writer.trigger(availableNow=True).start()


def start_page_refresh(source: DataFrame, table: str, checkpoint: str, retention: str | None = None):
    """Append the successful fetches of ``source``, a stream of fetches, to ``table``."""
    return append_stream(successful(source).select("url", "page_key", "fetched_at", "html"), table, checkpoint, retention)


def fetch_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetches arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def incremental_page_refresh(spark: SparkSession, source_path: str, table: str, checkpoint: str, schema) -> DataFrame:
    """Consume all fetch files available under ``source_path`` into ``table`` and
    return the current snapshots."""
    query = start_page_refresh(fetch_stream(spark, source_path, schema), table, checkpoint)
    query.awaitTermination()
    return current_snapshots(spark, table)


def incremental_page_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored fetches of ``<base>/web_pages.parquet`` into a fresh table."""
    table = f"{base.rstrip('/')}/web_pages.parquet"
    schema = spark.read.parquet(table).schema
    # A glob, so the stream reads the table whether it is one file or a folder.
    source = f"{base.rstrip('/')}/web_pages[.]parquet"
    root = work_dir(spark, "page_refresh")
    return incremental_page_refresh(spark, source, f"{root}/table", f"{root}/checkpoint", schema)


# The table the stream converges to, in plain SQL over every fetch.
INCREMENTAL_PAGE_REFRESH_SQL = """
SELECT url, page_key, fetched_at, html FROM (
  SELECT url, page_key, fetched_at, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_key DESC) AS rn
  FROM web_pages WHERE http_status = 200 AND html IS NOT NULL
) WHERE rn = 1
"""
