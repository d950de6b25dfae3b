"""Streaming jobs: any batching, stops and restarts give the batch result."""

import os

from pyspark.sql import functions as F

from orderwatch.sources.pages import latest_snapshots
from orderwatch.streaming import new_links, page_refresh


def split_fetches(spark, sf01, folder, parts=4):
    """Write the fetches as several files, late rows shuffled into early files."""
    fetches = spark.read.parquet(f"{sf01}/web_pages.parquet")
    chunks = fetches.withColumn("_part", F.pmod(F.xxhash64("page_key"), F.lit(parts))).collect()
    schema = fetches.schema
    for p in range(parts):
        rows = [r[:-1] for r in chunks if r["_part"] == p]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return fetches, schema


def forget_last_commit(checkpoint):
    """Leave the checkpoint as a crash does that comes after the sink's write and before the batch's end."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_page_refresh_survives_restarts(spark, sf01, scratch):
    src = os.path.join(scratch, "src")
    fetches, schema = split_fetches(spark, sf01, src)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # Two runs over the same checkpoint: the second sees files added after the first.
    first = page_refresh.fetch_stream(spark, os.path.join(src, "part[01]"), schema, max_files_per_trigger=1)
    page_refresh.start_page_refresh(first, table, ckpt).awaitTermination()
    second = page_refresh.fetch_stream(spark, os.path.join(src, "part[01]"), schema, max_files_per_trigger=1)
    page_refresh.start_page_refresh(second, table, ckpt).awaitTermination()
    partial = page_refresh.current_snapshots(spark, table)
    want_partial = latest_snapshots(spark.read.schema(schema).parquet(os.path.join(src, "part[01]")))
    assert sorted(partial.collect()) == sorted(want_partial.collect())

    ckpt2 = os.path.join(scratch, "ckpt2")
    table2 = os.path.join(scratch, "table2")
    for _ in range(2):
        stream = page_refresh.fetch_stream(spark, os.path.join(src, "part*"), schema, max_files_per_trigger=1)
        page_refresh.start_page_refresh(stream, table2, ckpt2).awaitTermination()
    got = page_refresh.current_snapshots(spark, table2)
    assert sorted(got.collect()) == sorted(latest_snapshots(fetches).collect())


def test_replayed_batch_is_not_applied_twice(spark, sf01, scratch):
    src = os.path.join(scratch, "src")
    fetches, schema = split_fetches(spark, sf01, src, parts=2)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    counts = []
    for _ in range(2):
        stream = page_refresh.fetch_stream(spark, os.path.join(src, "part*"), schema, max_files_per_trigger=1)
        page_refresh.start_page_refresh(stream, table, ckpt).awaitTermination()
        counts.append(spark.read.parquet(table).count())
        forget_last_commit(ckpt)
    assert counts[0] == counts[1] == fetches.where("http_status = 200 AND html IS NOT NULL").count()


def test_new_links_counts_each_fetch_once(spark, sf01, scratch):
    src = os.path.join(scratch, "src")
    fetches, schema = split_fetches(spark, sf01, src, parts=3)
    stream = page_refresh.fetch_stream(spark, os.path.join(src, "part*"), schema, max_files_per_trigger=1)
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    page_refresh.append_stream(new_links.shown_links(stream), table, ckpt).awaitTermination()
    forget_last_commit(ckpt)
    links = new_links.new_links_stream(spark, os.path.join(src, "part*"), table, ckpt, schema)
    got = {r["link"]: (r["first_seen"], r["sightings"]) for r in links.collect()}
    whole = {}
    for r in new_links.shown_links(fetches).distinct().collect():
        seen, count = whole.get(r["link"], (r["fetched_at"], 0))
        whole[r["link"]] = min(seen, r["fetched_at"]), count + 1
    assert got == whole and len(got) > 10


def test_snapshots_written_as_a_base_and_later_fetches_give_the_same_table(spark, sf01, scratch):
    src = os.path.join(scratch, "src")
    fetches, schema = split_fetches(spark, sf01, src, parts=3)
    tables = [os.path.join(scratch, name) for name in ("early", "late")]
    for table, part in zip(tables, ("part[01]", "part[12]")):
        stream = page_refresh.fetch_stream(spark, os.path.join(src, part), schema)
        page_refresh.start_page_refresh(stream, table, f"{table}-checkpoint", retention="30d").awaitTermination()
    folder = os.path.join(scratch, "base")
    page_refresh.current_snapshots(spark, tables[0]).write.parquet(folder)
    got = page_refresh.current_snapshots(spark, tables[1], base=spark.read.parquet(folder))
    assert sorted(got.collect()) == sorted(latest_snapshots(fetches).collect())
