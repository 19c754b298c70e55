"""Request-rate flags: clients over a quota in a clock-aligned tumbling window.

Each rule counts on its own: a hit may count for several rules. One aggregation counts the windows of all
rules, over the access log as a batch or as a stream. The stream keeps its counts in the state store under a
watermark and reports each window over quota once, when no hit can reach it any more. When the log has ended for
good, ``close_windows`` reports the windows that are still open in the stream's checkpoint; a mere stop leaves them
open for the next run.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bloomcart.sources.tables import is_complete, write_batch_once
from bloomcart.streaming.sinks import read_sink, run_available, state_on_disk, stream_files, write_batch

FLAG_COLUMNS = ("client", "rule", "window_start", "window_end", "hits")
FLAGS_SCHEMA = "client string, rule string, window_start timestamp, window_end timestamp, hits bigint"


@dataclass(frozen=True)
class Quota:
    rule: str
    limit: int
    minutes: int                                  # length of a window
    applies: Callable[[Column, Column], Column]   # of the lower-case path and the upper-case method


def _under(path: Column, prefixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | (path == p) | path.startswith(p + "/")
    return cond


WRITE_PATHS = ("/api/orders", "/api/leads", "/api/payments", "/api/webhooks")

# The shop's quotas: all API calls; writes to orders, leads, payments and webhooks; admin login.
QUOTAS = (
    Quota("api", 120, 1, lambda p, m: _under(p, ("/api",))),
    Quota("write", 15, 1, lambda p, m: (m != "GET") & _under(p, WRITE_PATHS)),
    Quota("login", 10, 15, lambda p, m: _under(p, ("/api/admin/login",))),
)


def count_hits(access_log: DataFrame, quotas: tuple[Quota, ...] = QUOTAS, lateness_minutes: int | None = None) -> DataFrame:
    """``hits`` by ``client``, ``quota`` (its rule, limit and minutes) and ``window_end``.

    With ``lateness_minutes`` (streaming input), hits up to that far behind the newest one count."""
    path, method = F.lower(F.substring_index("path", "?", 1)), F.upper("method")
    rules = F.array_compact(F.array(*[F.when(q.applies(path, method), F.struct(
        F.lit(q.rule).alias("rule"), F.lit(q.limit).alias("limit"), F.lit(q.minutes).alias("minutes"))) for q in quotas]))
    hits = access_log.select("client", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), F.explode(rules).alias("quota"))
    length = F.col("quota.minutes") * F.lit(60_000_000)
    hits = hits.select("client", "quota", F.timestamp_micros(F.col("at") - F.pmod(F.col("at"), length) + length).alias("window_end"))
    if lateness_minutes is not None:  # the end of the newest hit's window may lie a whole window ahead of the hit
        hits = hits.withWatermark("window_end", f"{lateness_minutes + max(q.minutes for q in quotas)} minutes")
    return hits.groupBy("client", "quota", "window_end").agg(F.count(F.lit(1)).alias("hits"))


def over_quota(counts: DataFrame) -> DataFrame:
    """(client, rule, window_start, window_end, hits) of the counted windows over their quota."""
    start = F.timestamp_micros(F.unix_micros("window_end") - F.col("quota.minutes") * F.lit(60_000_000))
    return counts.filter(F.col("hits") > F.col("quota.limit")).select(
        "client", "quota.rule", start.alias("window_start"), "window_end", "hits")


def flag_rate_limits(access_log: DataFrame, quotas: tuple[Quota, ...] = QUOTAS) -> DataFrame:
    """Every window over its quota of a whole access log."""
    return over_quota(count_hits(access_log, quotas))


# ---------------------------------------------------------------- stream

def start_rate_limits(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str, quotas: tuple[Quota, ...] = QUOTAS,
                      lateness_minutes: int = 180, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write final windows over quota to the sink table ``flags``. Goes on where the last run of ``checkpoint`` stopped."""
    if is_complete(spark, f"{out_dir}/flags_at_end"):
        raise ValueError(f"the access log of {out_dir} was closed; start a new folder and checkpoint")
    hits = stream_files(spark, source, schema, max_files_per_trigger)
    flags = over_quota(count_hits(hits, quotas, lateness_minutes))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "flags", batch_id)

    with state_on_disk(spark):
        return (flags.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def close_windows(spark: SparkSession, out_dir: str, checkpoint: str) -> None:
    """The access log has ended: report the windows that are still open in the state of the stopped stream, once."""
    state = spark.read.format("statestore").load(checkpoint)
    write_batch_once(over_quota(state.select("key.*", "value.*").toDF("client", "quota", "window_end", "hits")), f"{out_dir}/flags_at_end")


def reported_flags(spark: SparkSession, out_dir: str) -> DataFrame:
    """All windows reported so far."""
    final, at_end = (read_sink(spark, out_dir, name, FLAGS_SCHEMA).select(*FLAG_COLUMNS) for name in ("flags", "flags_at_end"))
    return final.union(at_end)


def stream_rate_limits(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Run the whole access log through the stream, close it and return the flags."""
    source, out, checkpoint = f"{tables_dir}/access_log.parquet", os.path.join(work_dir, "out"), os.path.join(work_dir, "checkpoint")
    run_available(start_rate_limits(spark, source, spark.read.parquet(source).schema, out, checkpoint))
    close_windows(spark, out, checkpoint)
    return reported_flags(spark, out)
