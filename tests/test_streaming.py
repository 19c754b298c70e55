"""Streams must equal their batch jobs for any split into ordered micro-batches and across a
restart from the checkpoint."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bloomcart.operators import ingest
from bloomcart.plans import settlement, streaming_jobs
from bloomcart.sources import TableSet
from bloomcart.streaming import intake, order_status, rate_limits, reconciliation


def _key(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def same_rows(a, b):
    """Equal as multisets of rows (small inputs, compared on the driver)."""
    ra, rb = sorted(map(_key, a.collect()), key=repr), sorted(map(_key, b.collect()), key=repr)
    return ra == rb


def split_files(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order (one file per chunk)."""
    rows = df.orderBy(order_col).collect()
    size = (len(rows) + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder


def write_shuffled(df, parts, seed, folder, first=0):
    """Write the rows of ``df`` in random order as ``parts`` Parquet files, named from number ``first`` on."""
    os.makedirs(folder, exist_ok=True)
    dealt = df.withColumn("part", F.floor(F.rand(seed) * parts)).checkpoint()
    for i in range(parts):
        dealt.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"part{first + i:03d}"))


def test_intake_stream_equals_batch_across_restart(spark, data_dir):
    t = TableSet(spark, f"{data_dir}/sf0.001")
    req = t.order_requests
    work = tempfile.mkdtemp(prefix="intake-")
    src = os.path.join(work, "src")
    rows = req.orderBy("ts", "request_id").collect()
    half = len(rows) // 2
    first = spark.createDataFrame(rows[:half] + rows[:3], req.schema)  # a few repeats in the first half
    split_files(first, "ts", 2, src)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    schema = req.schema
    intake.start_intake(spark, src + "/*", schema, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # Restart on the same checkpoint with the rest of the rows and redelivered ones.
    rest = spark.createDataFrame(rows[half:] + rows[:5], req.schema)
    split_files(rest, "ts", 2, os.path.join(work, "src2"))
    for name in os.listdir(os.path.join(work, "src2")):
        os.rename(os.path.join(work, "src2", name), os.path.join(src, "late-" + name))
    intake.start_intake(spark, src + "/*", schema, out, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = intake.intake_decisions(spark, out)
    batch = ingest.validate_orders(req).select("request_id", "status", "errors")
    assert same_rows(streamed, batch)
    raw = spark.read.parquet(os.path.join(out, "decisions"))
    assert raw.groupBy("request_id").count().filter("count > 1").count() == 0


def test_output_folder_belongs_to_one_checkpoint(spark, data_dir, tmp_path):
    source, out = f"{data_dir}/sf0.001/order_requests.parquet", str(tmp_path / "out")
    schema = spark.read.parquet(source).schema
    intake.start_intake(spark, source, schema, out, str(tmp_path / "one")).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        intake.start_intake(spark, source, schema, out, str(tmp_path / "two")).awaitTermination()


def test_order_status_takes_events_in_any_order_and_restarts(spark, data_dir, tmp_path):
    t, out = TableSet(spark, f"{data_dir}/sf0.001"), str(tmp_path / "out")
    sources = {"pay": t.payment_log, "adm": t.admin_events}
    for run in range(2):  # each run gets new files, the second one also rows that were delivered before
        for name, table in sources.items():
            half = table.filter(F.pmod(F.xxhash64("event_id"), F.lit(4)) >= 2 if run == 0 else
                                F.pmod(F.xxhash64("event_id"), F.lit(4)) <= 2)
            write_shuffled(half, 2, run, str(tmp_path / name), 2 * run)
        order_status.start_order_status(spark, f"{tmp_path}/pay/*", f"{tmp_path}/adm/*", t.payment_log.schema, t.admin_events.schema,
                                        t.shop_orders, t.order_lines, t.products, out, str(tmp_path / "ckpt"),
                                        max_files_per_trigger=1).awaitTermination()
    assert same_rows(order_status.current_orders(spark, t.shop_orders, out), settlement.settle_payments(spark, f"{data_dir}/sf0.001"))

    changes = spark.read.parquet(f"{out}/transitions")
    assert changes.filter("sign < 0").count() > 0
    columns = ["order_id", "event_id", "source", "from_status", "to_status", "restock"]
    standing = changes.groupBy(columns).agg(F.sum("sign").alias("n")).filter("n <> 0")
    assert same_rows(standing, settlement.replay_order_status(spark, f"{data_dir}/sf0.001").withColumn("n", F.lit(1)))

    returned = spark.read.parquet(f"{out}/stock_returns").groupBy("product_id").agg(F.sum("units").alias("units")).filter("units <> 0")
    restocked = settlement.restock(spark, f"{data_dir}/sf0.001").filter("restocked_units <> 0").select("product_id", "restocked_units")
    assert same_rows(returned, restocked)


def test_reconciliation_stream(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    t = TableSet(spark, sf)
    work = tempfile.mkdtemp(prefix="recon-")
    got = reconciliation.stream_payment_reconciliation(spark, sf, t.shop_orders, work)
    rec = settlement.reconcile_payments(spark, sf).select("event_id", "result")
    parsed = settlement.parse_payment_events(spark, sf)
    expect = parsed.join(rec, "event_id", "left").select("event_id", "order_number", "outcome", "amount_cents",
                                                          "accepted", "result")
    assert same_rows(got, expect)


def test_repeated_events_are_reconciled_once_without_state(spark, data_dir, tmp_path):
    orders, out = TableSet(spark, f"{data_dir}/sf0.001").shop_orders, str(tmp_path / "out")
    schema = "event_id long, ts timestamp, body string"
    moment = dt.datetime(2026, 5, 1)
    for run, ids in enumerate([[2, 4, 4, None], [4, 100, None], [2, 50, 100, 102]]):  # made-up notifications
        spark.createDataFrame([(i, moment, "{}") for i in ids], schema).coalesce(1).write.parquet(f"{tmp_path}/log/part{run}")
        reconciliation.start_reconciliation(spark, f"{tmp_path}/log/*", spark.read.parquet(f"{tmp_path}/log/part{run}").schema, orders, out,
                                            f"{tmp_path}/ckpt").awaitTermination()
    found = [row.event_id for row in spark.read.parquet(f"{out}/results").collect()]
    assert sorted(found, key=repr) == sorted([None, 2, 4, 50, 100, 102], key=repr)
    assert not os.path.exists(f"{tmp_path}/ckpt/state")


def made_up_hits():
    base = dt.datetime(2026, 5, 1, 10, 0, 0)
    hits = [("c1", base + dt.timedelta(seconds=i), "post", "/api/orders?x=1") for i in range(20)]
    hits += [("c2", base + dt.timedelta(seconds=i % 50), "GET", "/API/admin/login/") for i in range(12)]
    hits += [("c3", base + dt.timedelta(seconds=i % 60), "GET", "/api/products") for i in range(121)]
    hits += [("c4", base + dt.timedelta(seconds=i), "GET", "/apix") for i in range(200)]
    return hits


def test_rate_limits_report_each_window_once(spark, tmp_path):
    schema, out, ckpt = "client string, ts timestamp, method string, path string", str(tmp_path / "out"), str(tmp_path / "ckpt")
    hits, expected = made_up_hits(), {("c1", "write", 20), ("c2", "login", 12), ("c3", "api", 121)}
    log = spark.createDataFrame(hits, schema)
    assert {(r.client, r.rule, r.hits) for r in rate_limits.flag_rate_limits(log).collect()} == expected

    def run(rows, number):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "log" / f"part{number}"))
        rate_limits.start_rate_limits(spark, f"{tmp_path}/log/*", log.schema, out, ckpt, max_files_per_trigger=1).awaitTermination()
        return run_flags(spark, out)

    newest = hits[0][1] + dt.timedelta(hours=2, minutes=58)
    assert run(hits[::2], 0) == []             # a stop closes no window
    assert run([("zz", newest, "GET", "/api")], 1) == []
    assert run(hits[1::2], 2) == []            # nearly three hours late, yet counted
    later = [("c9", newest + dt.timedelta(days=1, seconds=i % 50), "GET", "/api") for i in range(130)]
    assert run(later, 3) == sorted(expected)   # no hit can reach the first windows any more
    rate_limits.close_windows(spark, out, ckpt)
    rate_limits.close_windows(spark, out, ckpt)
    assert run_flags(spark, out) == sorted([*expected, ("c9", "api", 130)])
    with pytest.raises(ValueError, match="closed"):
        run([("zz", newest, "GET", "/api")], 4)


def run_flags(spark, out):
    return sorted((r.client, r.rule, r.hits) for r in rate_limits.reported_flags(spark, out).collect())


def test_rate_limit_stream_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert same_rows(streaming_jobs.flag_rate_limits(spark, folder), rate_limits.flag_rate_limits(TableSet(spark, folder).access_log))
