"""Which arriving rows a watermarked hourly count drops: the watermark is kept as the stream's own state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ratings import utc_date
from ..session import materialize, run_dir
from ..sources.tables import RATINGS, stream_source_path, table_path
from ..sources.versioned import Append, VersionedTable
from .publish import read_stream, run_to_end

HOUR_MICROS = 3_600_000_000
DROPPED = f"{RATINGS}, window_start TIMESTAMP, window_end TIMESTAMP, lateness_s BIGINT"
DAYS = "load_date DATE, newest BIGINT"


def dropped_rows(rows: DataFrame, days: DataFrame, delay_hours: int = 24) -> DataFrame:
    """Rows whose hour had closed: its end is at or before the newest event of earlier load days less the delay.

    ``days`` holds the newest event time (``newest``, microseconds) of each ``load_date`` so far.
    """
    earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each day on which something arrived.
    high = F.broadcast(days.select("load_date", F.max("newest").over(earlier).alias("high")).where("high is not null"))
    at = F.unix_micros("rated_at")
    start = at - F.pmod(at, F.lit(HOUR_MICROS))
    late = rows.join(high, "load_date").where(start + HOUR_MICROS <= F.col("high") - delay_hours * HOUR_MICROS)
    return late.select(
        "user_id", "movie_id", "rating", "rated_at", "loaded_at", F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + HOUR_MICROS).alias("window_end"), F.floor((F.col("high") - at) / 1_000_000).cast("bigint").alias("lateness_s"),
    )


def run_dropped_rows(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Read the ratings files that have arrived in ``source`` since the last call, and publish the rows dropped.

    A load day (UTC) is one batch for the watermark: rows of the same day don't
    move it for one another. A micro-batch may hold several days, or a part of
    one, as long as files arrive day by day. What the stream remembers, the
    newest event time of each load day, is committed together with the rows
    dropped and the micro-batch's number, so a batch that runs again after a
    restart is published once.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, f"{root}/published")
        head = table.latest()
        if head is not None and int(head.note) >= batch_id:
            return
        rows = batch.where(F.col("rated_at").isNotNull()).withColumn("load_date", utc_date("loaded_at"))
        own = rows.groupBy("load_date").agg(F.max(F.unix_micros("rated_at")).alias("newest"))
        days = table.read("days", DAYS).union(own).groupBy("load_date").agg(F.max("newest").alias("newest"))
        days = materialize(days, "load_days")
        table.commit({"days": days, "dropped": Append(dropped_rows(rows, days))}, note=str(batch_id))

    ratings = read_stream(spark, source, RATINGS, max_files_per_trigger=max_files_per_trigger)
    query = ratings.writeStream.foreachBatch(publish).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    run_to_end(query)


def published_dropped_rows(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, f"{root}/published").read("dropped", DROPPED)


def watermark_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating rows that an hourly count with a watermark of 24 hours drops, with their window and lateness."""
    root = run_dir(spark, "watermark_dropped_rows")
    run_dropped_rows(spark, stream_source_path(table_path(data_dir, "ratings")), root)
    return published_dropped_rows(spark, root)


# ---- DuckDB SQL stating what the query above returns ------------------------------------

WATERMARK_DROPPED_ROWS_SQL = """
WITH r AS (SELECT *, timezone('UTC', loaded_at)::DATE AS day FROM ratings WHERE rated_at IS NOT NULL),
d AS (SELECT day, max(rated_at) AS newest FROM r GROUP BY day),
h AS (SELECT day, max(newest) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM d)
SELECT user_id, movie_id, rating, rated_at, loaded_at, date_trunc('hour', rated_at) AS window_start,
       date_trunc('hour', rated_at) + INTERVAL 1 HOUR AS window_end,
       floor((epoch_us(high) - epoch_us(rated_at)) / 1000000)::BIGINT AS lateness_s
FROM r JOIN h USING (day)
WHERE date_trunc('hour', rated_at) + INTERVAL 1 HOUR <= high - INTERVAL 24 HOUR
"""
