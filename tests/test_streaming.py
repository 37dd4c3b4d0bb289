"""Streaming: typing of messages, restart without double counting, stream equals batch.

Message values are made up for the tests, some deliberately malformed.
"""

from __future__ import annotations

import json
from datetime import datetime

from clicklake.streaming.events import MESSAGE_SCHEMA, read_event_stream, type_messages
from clicklake.streaming.sales import window_sales
from clicklake.streaming.sinks import complete_to_table, read_live, to_parquet


def _message(offset, **fields):
    value = json.dumps(fields).encode() if fields else None
    return (b"k", value, "shop.events", 0, offset, datetime(2024, 10, 1), 0)


def _event(time, kind="purchase", price=10.0, user=1):
    return dict(event_time=time, event_type=kind, product_id=5, category_id=None,
                category_code="a.b", brand=None, price=price, user_id=user, user_session="s")


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_typing_drops_bad_messages_and_keeps_redeliveries(spark):
    rows = [
        _message(0, **_event("2024-10-01 10:40:00 UTC")),
        _message(1, **_event("2024-10-01 10:40:00 UTC")),
        _message(2),
        (b"k", b'{"event_time":"2024-10-01 10:00:00 UTC","event_type":"view"', "t", 0, 3,
         datetime(2024, 10, 1), 0),
        _message(4, **_event("2024-10-01 10:41:00", user=None)),
        _message(5, **{**_event("2024-10-01 10:42:00"), "product_id": "1234567.0", "price": "12,50"}),
    ]
    typed = type_messages(_messages(spark, rows)).orderBy("offset").collect()
    assert [r.offset for r in typed] == [0, 1, 5]
    assert (typed[2].product_id, typed[2].price) == (None, None)


def test_a_purchase_falls_in_two_sliding_windows(spark):
    events = type_messages(_messages(spark, [_message(0, **_event("2024-10-01 10:40:00 UTC"))]))
    got = sorted((r.window_start.strftime("%H:%M"), r.window_end.strftime("%H:%M"))
                 for r in window_sales(events).collect())
    assert got == [("10:00", "11:00"), ("10:30", "11:30")]


def _land(spark, folder, rows):
    _messages(spark, rows).write.mode("append").parquet(folder)


def test_restart_from_checkpoint_counts_each_message_once(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    first = [_message(i, **_event(f"2024-10-01 10:{i:02d}:00 UTC")) for i in range(5)]
    second = [_message(i, **_event(f"2024-10-01 11:{i:02d}:00 UTC")) for i in range(5, 9)]
    sales_out, sales_ckpt = str(tmp_path / "sales"), str(tmp_path / "sales_ckpt")
    for batch in (first, second):
        _land(spark, src, batch)
        to_parquet(type_messages(read_event_stream(spark, "parquet", path=src)), out, ckpt).awaitTermination()
        stream = read_event_stream(spark, "parquet", path=src)
        complete_to_table(window_sales(type_messages(stream)), sales_out, sales_ckpt).awaitTermination()
    sink = spark.read.parquet(out)
    assert sink.count() == 9 and sink.select("offset").distinct().count() == 9
    batch = window_sales(type_messages(_messages(spark, first + second)))
    assert sorted(map(tuple, read_live(spark, sales_out).collect())) == sorted(map(tuple, batch.collect()))


def test_watermark_drops_rows_behind_closed_windows_in_append_mode(spark, tmp_path):
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    _land(spark, src, [_message(0, **_event("2024-10-01 10:00:00 UTC")),
                       _message(1, **_event("2024-10-01 13:00:00 UTC"))])
    stream = window_sales(type_messages(read_event_stream(spark, "parquet", path=src)),
                          "1 hour", None, watermark="10 minutes")
    query = (stream.writeStream.outputMode("append").format("memory").queryName("late_test")
             .option("checkpointLocation", ckpt).start())
    query.processAllAvailable()
    _land(spark, src, [_message(2, **_event("2024-10-01 10:30:00 UTC"))])
    query.processAllAvailable()
    query.stop()
    rows = {r.window_start.strftime("%H:%M"): r.sales for r in spark.table("late_test").collect()}
    assert rows.get("10:00") == 1
    assert "13:00" not in rows or rows["13:00"] == 1


def test_sales_job_resumes_from_its_checkpoint(spark, tmp_path):
    from clicklake.plans.sales_stream import start_sales_stream

    src, out, ckpt = (str(tmp_path / n) for n in ("src", "sales", "ckpt"))
    rows = [_message(i, **_event(f"2024-10-01 10:{i:02d}:00 UTC", price=1.25)) for i in range(6)]
    for part in (rows[:4], rows[4:]):
        _land(spark, src, part)
        start_sales_stream(spark, out, ckpt, fmt="parquet", source_path=src,
                           available_now=True).awaitTermination()
    got = {(r.window_start.strftime("%H:%M"), r.sales, r.revenue)
           for r in read_live(spark, out).collect()}
    assert got == {("09:30", 6, 7.5), ("10:00", 6, 7.5)}
