"""Explicit schemas of the input tables and a reader that applies them.

Reading with a declared schema (never inference) keeps types stable across
files and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INSTRUMENTS_SCHEMA = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

DAILY_BARS_SCHEMA = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
])

QUOTE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DIVIDENDS_SCHEMA = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("announced_at", T.TimestampType()),
])

SPLITS_SCHEMA = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("announced_at", T.TimestampType()),
])

OFFICIAL_BARS_SCHEMA = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])

PEER_LINKS_SCHEMA = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("peer_id", T.LongType()),
    T.StructField("peer_rank", T.IntegerType()),
    T.StructField("added_on", T.DateType()),
])

INDEX_LEVELS_SCHEMA = T.StructType([
    T.StructField("index_code", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

SCHEMAS = {
    "instruments": INSTRUMENTS_SCHEMA,
    "daily_bars": DAILY_BARS_SCHEMA,
    "quote_lines": QUOTE_LINES_SCHEMA,
    "dividends": DIVIDENDS_SCHEMA,
    "splits": SPLITS_SCHEMA,
    "official_bars": OFFICIAL_BARS_SCHEMA,
    "peer_links": PEER_LINKS_SCHEMA,
    "index_levels": INDEX_LEVELS_SCHEMA,
}


TASK_BYTES = 8 << 20  # of stored input for each task of a shuffle


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_path(spark: SparkSession, path: str) -> tuple:
    """File system and path objects of a location, for any store that Spark can reach."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def table_version(spark: SparkSession, path: str) -> int:
    """A number that changes with the names, sizes or times of change of a table's files."""
    store, place = stored_path(spark, path)
    found, version = store.listFiles(place, True), 0
    while found.hasNext():
        file = found.next()
        version ^= hash((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return version


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(rows: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` over a number of tasks that follows the size of the files they come from.

    Sorts and aggregates after it then take as much memory in a task for large tables as for
    small ones, whatever the session's number of shuffle partitions. That number is used where
    rows do not come from files. Rows spread ``like`` others go to the same tasks as those, so
    that a union of both needs no further shuffle.
    """
    sc = rows.sparkSession.sparkContext
    source = rows if like is None else like
    places = [sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(file)) for file in source.inputFiles()]
    size = sum(p.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(p).getLen() for p in places)
    if not size:
        return rows.repartition(*keys)
    return rows.repartition(max(sc.defaultParallelism, -(-size // TASK_BYTES)), *keys)


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream.

    Files are taken oldest first. The size of each micro-batch is bounded by
    ``max_bytes_per_trigger`` or else by ``max_files_per_trigger``; bytes suit
    deliveries of many files, as every micro-batch has its own cost.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


# Layout of a daily price history file: header names in file order.
HISTORY_HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]


def read_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of CSV history files as (file_name, line_no, line).

    Each file is read whole (``wholetext``), so line numbers are exact; a
    file holds one instrument's history, which the trading calendar bounds.
    The lines then go through ``files.parse_lines`` like ``quote_lines``.
    """
    texts = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    # A final newline leaves one empty trailing piece, which is not a line.
    last = F.size(F.split(F.col("value"), "\n")) - 1
    numbered = texts.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line"),
                            last.alias("last"))
    return (numbered.filter(~((F.col("pos") == F.col("last")) & (F.col("line") == "")))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
