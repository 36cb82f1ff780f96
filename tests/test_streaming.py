"""The streaming upsert and monthly count equal the batch results, however
the lines are batched, and survive a restart."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lanewise.operators.staging import stg_loads
from lanewise.streaming import loads as streaming
from rows import line, raw_df


def lines():
    out = []
    for i in range(60):
        month = 1 + i % 3
        out.append(
            line(
                load_id=f" {i % 25}" if i % 7 == 0 else str(i % 25),
                book_price=Decimal(f"{100 + i}.00"),
                delivery_date=dt.datetime(2024, month, 10),
                pickup_date=dt.datetime(2024, month, 9),
                load_was_cancelled=(i % 11 == 0),
                lane="A1,TX -> B,CA" if i % 13 == 0 else "Alder,TX -> Birch,CA",
            )
        )
    out.append(line(load_id=None))
    return out


def write_batches(spark, folder, rows, n):
    size = (len(rows) + n - 1) // n
    for b in range(n):
        raw_df(spark, rows[b * size : (b + 1) * size]).coalesce(1).write.parquet(f"{folder}/batch={b:03d}")


def expected(spark, rows):
    staged = stg_loads(raw_df(spark, rows))
    return {r.load_id: (r.book_price, r.dup_id_copies) for r in staged.collect()}


def test_stream_upsert_matches_batch_staging(spark, scratch):
    rows = lines()
    write_batches(spark, f"{scratch}/src", rows, 5)
    q = streaming.start_stream(spark, f"{scratch}/src/*", f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1)
    streaming.run_to_completion(q)
    got = {r.load_id: (r.book_price, r.copies) for r in streaming.read_current_ids(spark, f"{scratch}/out").collect()}
    assert got == expected(spark, rows)


def test_stream_resumes_after_restart_without_double_counting(spark, scratch):
    rows = lines()
    write_batches(spark, f"{scratch}/src", rows[:30], 2)
    q = streaming.start_stream(spark, f"{scratch}/src/*", f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1, monthly=True)
    streaming.run_to_completion(q)
    # More lines arrive while the job is down; the restarted job resumes.
    size = 10
    rest = rows[30:]
    for b in range(3):
        raw_df(spark, rest[b * size : (b + 1) * size] or rest[-1:]).coalesce(1).write.parquet(f"{scratch}/src/batch=late{b}")
    q = streaming.start_stream(spark, f"{scratch}/src/*", f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1, monthly=True)
    streaming.run_to_completion(q)
    all_rows = rows[:30] + rest[:30] + (rest[-1:] if not rest[20:30] else [])
    got = {r.load_id: r.copies for r in streaming.read_current_ids(spark, f"{scratch}/out").collect()}
    staged = stg_loads(raw_df(spark, all_rows))
    assert got == {r.load_id: r.dup_id_copies for r in staged.collect()}
    monthly = {r.year_month: r.delivered_loads for r in streaming.read_monthly(spark, f"{scratch}/out").collect()}
    want = (
        staged.where(
            ~F.col("lane_format_invalid_flag")
            & ~F.col("pickup_after_delivery_flag")
            & F.col("load_was_cancelled").eqNullSafe(F.lit(False))
            & F.col("delivery_date").isNotNull()
        )
        .groupBy(F.date_format("delivery_date", "yyyy-MM").alias("m"))
        .count()
        .collect()
    )
    assert monthly == {r.m: r["count"] for r in want}


def test_replaying_a_batch_changes_nothing(spark, scratch):
    # The second batch moves load 1 to March: ' 1' sorts before '1'.
    moved = line(load_id=" 1", delivery_date=dt.datetime(2024, 3, 2), pickup_date=dt.datetime(2024, 3, 1))
    first, second = raw_df(spark, [line(load_id="1"), line(load_id="2")]), raw_df(spark, [moved])
    assert streaming.read_monthly(spark, f"{scratch}/out").collect() == []
    for batch, lines, months in (
        ("0", first, {"2024-01": 2}),
        ("1", second, {"2024-01": 1, "2024-03": 1}),
        ("1", second, {"2024-01": 1, "2024-03": 1}),
        ("0", first, {"2024-01": 1, "2024-03": 1}),
    ):
        streaming.apply_batch(spark, f"{scratch}/out", lines, batch, monthly=True)
        assert {r.year_month: r.delivered_loads for r in streaming.read_monthly(spark, f"{scratch}/out").collect()} == months
