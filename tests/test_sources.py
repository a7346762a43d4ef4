"""History-file parsing, splits, upserts and streaming restarts."""

import datetime as dt
import hashlib
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pricelab.operators import features
from pricelab.sources import feed, files
from pricelab.sources.tables import DAILY_BARS_SCHEMA, read_history_files, read_table

# Made-up history-file lines covering every rule, including deliberately broken ones.
LINES = [
    (1, "Date,Open,High,Low,Close,Adj Close,Volume"),
    (2, "2015-06-19,36.28,37.07,35.28,36.62,11.639525,4073000"),
    (3, "06/22/2015,36.73,37.52,36.64,36.69,11.66233,863400\r"),
    (4, '2015-06-23,36.62,36.7,35.58,35.7,11.347473,"2,988,300"'),
    (5, "2015-06-24,null,null,null,35.86,11.400984,2960100"),
    (6, "2015-06-25,36.03,37.51,35.59,NaN,11.681667,3677200"),
    (7, "2015-06-26,36.71,38.27"),
    (8, "   "),
    (9, "Date,Open,High,Low,Close,Adj Close,Volume\r"),
    (10, "2015-06-29,37.62,39.15,37.11,38.41,12.211821,"),
    (11, "2015-02-30,1,1,1,1,1,1"),
    (12, "2015-06-30,38.43,40.86,38.3,-1,12.8,100"),
    (13, "2015-06-19,1,1,1,2.5,1,5"),
]


def test_price_file_rules(spark):
    lines = spark.createDataFrame([("history/QRX/AB_42.csv", n, t) for n, t in LINES],
                                  "file_name string, line_no int, line string")
    kinds = {r.line_no: r.kind for r in files.parse_lines(lines).collect()}
    assert [n for n, k in sorted(kinds.items()) if k == "skip"] == [1, 8, 9]
    assert [n for n, k in sorted(kinds.items()) if k == "reject"] == [6, 7, 11, 12]
    rejects = {r.line_no: r.line for r in files.price_file_rejects(lines).collect()}
    assert rejects[7] == "2015-06-26,36.71,38.27"
    bars = {r.trade_date.isoformat(): r for r in files.price_file_bars(lines).collect()}
    assert set(bars) == {"2015-06-19", "2015-06-22", "2015-06-23", "2015-06-24", "2015-06-29"}
    assert bars["2015-06-19"].line_no == 13 and bars["2015-06-19"].close == 2.5
    assert bars["2015-06-23"].volume == 2988300
    assert bars["2015-06-24"].open is None and bars["2015-06-24"].close == 35.86
    assert bars["2015-06-29"].volume is None
    assert all(r.instrument_id == 42 for r in bars.values())


def test_hash_split_is_keyed_and_partition_free(spark, data_root):
    changes = feed.build_quotes(read_table(spark, f"{data_root}/sf0.001", "daily_bars"))
    from pricelab.operators import series
    rows = features.feature_table(series.lagged_changes(changes))
    one = features.hash_split(rows.repartition(1)).select("instrument_id", "trade_date", "bucket")
    many = features.hash_split(rows.repartition(7)).select("instrument_id", "trade_date", "bucket")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    r = one.first()
    text = f"{r.instrument_id}|{r.trade_date.isoformat()}|42"
    assert r.bucket == int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 100
    counts = features.split_counts(features.hash_split(rows)).first()
    assert counts.n_train + counts.n_test == counts.n_all


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batches_are_order_free_and_replace_broken_writes(spark, data_root, tmp_path):
    bars = read_table(spark, f"{data_root}/odd", "daily_bars")
    cut = F.to_timestamp(F.lit("2010-01-01 00:00:00"))
    early, late = bars.filter(F.col("as_of") < cut), bars.filter(F.col("as_of") >= cut)
    path = str(tmp_path / "state")
    feed.write_feed_batch(late, path, 1)
    feed.write_feed_batch(early.limit(50), path, 0)  # a write that broke off
    shutil.rmtree(next((tmp_path / "state" / "batch=0").glob("part_year=*")))
    feed.write_feed_batch(early, path, 0)
    feed.write_feed_batch(early, path, 2)
    delivered = feed.delivered_rows(spark, path)
    assert _same(feed.build_quotes(delivered), feed.build_quotes(bars))
    rejected = feed.rejected_quotes(delivered)
    assert rejected.count() > 0
    assert rejected.filter("dayofweek(trade_date) NOT IN (1, 7) AND NOT coalesce(close < 0, false)").count() == 0


def test_a_batch_is_stored_without_repeats_in_few_files(spark, tmp_path):
    bars = spark.createDataFrame([
        (n, dt.date(2000 + n % 20, 6, 1), 1.0, 1.0, 1.0, float(n), 1.0, 5, "eod", dt.datetime(2020, 1, 1 + n % 3))
        for n in range(400)], DAILY_BARS_SCHEMA)
    feed.write_feed_batch(bars.union(bars).repartition(8), str(tmp_path), 0)
    stored, single = feed.delivered_rows(spark, str(tmp_path)), bars.distinct()
    assert _same(stored, single)
    years = len(list((tmp_path / "batch=0").glob("part_year=*")))
    assert len(stored.inputFiles()) < years + 8


@pytest.mark.parametrize("table", ["daily_bars"])
def test_reader_uses_declared_schema(spark, data_root, table):
    df = read_table(spark, f"{data_root}/sf0.001", table)
    assert dict(df.dtypes)["as_of"] == "timestamp"


def test_history_files_from_disk(spark, tmp_path):
    # Made-up history file with a carriage return, a quoted volume and a broken line.
    text = ("Date,Open,High,Low,Close,Adj Close,Volume\n"
            "2015-06-19,36.28,37.07,35.28,36.62,11.63,4073000\r\n"
            '06/22/2015,36.73,37.52,36.64,36.69,11.66,"863,400"\n'
            "2015-06-23,36.62\n")
    folder = tmp_path / "history"
    folder.mkdir()
    (folder / "AB_77.csv").write_text(text)
    lines = read_history_files(spark, str(folder))
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4]
    bars = files.price_file_bars(lines).orderBy("trade_date").collect()
    assert [(b.instrument_id, b.trade_date.isoformat(), b.volume) for b in bars] == [
        (77, "2015-06-19", 4073000), (77, "2015-06-22", 863400)]
    assert [r.line_no for r in files.price_file_rejects(lines).collect()] == [4]


def test_table_rewrite_replaces_every_year(spark, tmp_path):
    from pricelab.plans.output import write_table

    spark.conf.set("pricelab.tables.dir", str(tmp_path / "tables"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        schema = "k long, trade_date date"
        first = spark.createDataFrame([(1, dt.date(2000, 1, 3)), (2, dt.date(2001, 1, 3))], schema)
        write_table(first, spark, "t", partition_year_of="trade_date")
        second = spark.createDataFrame([(3, dt.date(2002, 1, 3))], schema)
        got = write_table(second, spark, "t", partition_year_of="trade_date").collect()
        assert [r.k for r in got] == [3]
    finally:
        spark.conf.unset("pricelab.tables.dir")
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
