"""Per-instrument history files (CSV text lines) parsed into daily bars.

Files arrive as raw lines ``(file_name, line_no, line)``. Every rule is a
built-in column expression (regular expressions, ``try_cast``,
``try_to_date``), so parsing runs inside generated code and partitions by
line, however large a single file is.

Layout: header ``Date,Open,High,Low,Close,Adj Close,Volume``, then one bar
per line. Dates are ``YYYY-MM-DD`` or ``MM/DD/YYYY``; ``null``, ``NaN`` and
empty fields are missing values; the volume may be double-quoted with
thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.sources.feed import QUOTES_CTE

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
# Seven comma-separated fields; only the last (volume) may be double-quoted.
LINE_PATTERN = r'^([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),("[^"]*"|[^,"]*)$'
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
US_DATE = r"^\d{2}/\d{2}/\d{4}$"
WHOLE_NUMBER = r"^-?\d+$"
MISSING_TOKENS = ("null", "NaN", "")
PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")
INSTRUMENT_IN_NAME = r"_(\d+)\.csv$"
BAR_COLUMNS = ["instrument_id", "trade_date", "open", "high", "low", "close", "adj_close", "volume"]


def _strip(c: Column) -> Column:
    """Remove surrounding white space, including a trailing carriage return."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _number(field: Column, kind: str) -> tuple[Column, Column]:
    """(value, parses) of a numeric field; missing tokens give NULL and parse."""
    missing = field.isin(*MISSING_TOKENS)
    if kind == "long":
        text = F.when(field.startswith('"') & field.endswith('"'),
                      F.regexp_replace(field, r'[",]', "")).otherwise(field)
        value = F.when(text.rlike(WHOLE_NUMBER), text.try_cast("long"))
    else:
        value = field.try_cast("double")
    value = F.when(~missing, value)
    return value, missing | value.isNotNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every line.

    Adds instrument_id, ``kind`` ('skip' for blank and header lines, 'bar'
    for valid bars, 'reject' otherwise) and the parsed bar columns.
    """
    text = _strip(F.col("line"))
    shaped = text.rlike(LINE_PATTERN)
    fields = [F.regexp_extract(text, LINE_PATTERN, i) for i in range(1, 8)]
    date_text = fields[0]
    trade_date = (F.when(date_text.rlike(ISO_DATE), F.try_to_date(date_text, "yyyy-MM-dd"))
                  .when(date_text.rlike(US_DATE), F.try_to_date(date_text, "MM/dd/yyyy")))
    parsed = {name: _number(f, "double") for name, f in zip(PRICE_FIELDS, fields[1:6])}
    parsed["volume"] = _number(fields[6], "long")
    fields_parse = F.lit(True)
    for _, ok in parsed.values():
        fields_parse = fields_parse & ok
    close = parsed["close"][0]
    valid = shaped & trade_date.isNotNull() & fields_parse & close.isNotNull() & (close > 0)
    skip = (text == "") | (text == HEADER)
    kind = F.when(skip, "skip").when(F.coalesce(valid, F.lit(False)), "bar").otherwise("reject")
    return lines.select(
        "file_name", "line_no", "line",
        F.regexp_extract("file_name", INSTRUMENT_IN_NAME, 1).try_cast("long").alias("instrument_id"),
        kind.alias("kind"),
        F.when(shaped, trade_date).alias("trade_date"),
        *[F.when(shaped, v).alias(name) for name, (v, _) in parsed.items()],
    )


def price_file_rejects(lines: DataFrame) -> DataFrame:
    """Lines that break a rule, with their original (unstripped) text.

    Blank and header lines are skipped, not rejected.
    """
    return rejects_of(parse_lines(lines))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Rejected lines of ``parse_lines`` output."""
    return parsed.filter(F.col("kind") == "reject").select("file_name", "line_no", "line")


def price_file_bars(lines: DataFrame) -> DataFrame:
    """Typed bars from valid lines, one per (instrument_id, trade_date).

    When several valid lines share a day, the one with the highest line_no
    wins (then the greater file name), chosen by one ``max`` over a struct.
    """
    return bars_of(parse_lines(lines))


def bars_of(parsed: DataFrame) -> DataFrame:
    """Bars of record of ``parse_lines`` output."""
    bars = parsed.filter(F.col("kind") == "bar")
    rec = F.struct("line_no", "file_name", *BAR_COLUMNS[2:])
    return (bars.groupBy("instrument_id", "trade_date").agg(F.max(rec).alias("r"))
            .select("instrument_id", "trade_date", *[F.col(f"r.{c}").alias(c) for c in BAR_COLUMNS[2:]],
                    F.col("r.file_name").alias("file_name"), F.col("r.line_no").alias("line_no")))


def backfill_quotes(quotes: DataFrame, file_bars: DataFrame) -> DataFrame:
    """Quotes completed with file bars for days the feed does not hold.

    A feed row always wins (origin 'feed'); a file bar fills only a missing
    pair (origin 'file'). One shuffle: both sides are unioned and reduced per
    pair with a ``max`` over a struct led by the feed flag, so rerunning or
    merging the same files twice yields the same table.
    """
    values = BAR_COLUMNS[2:]
    feed_side = quotes.select("instrument_id", "trade_date", F.lit(1).alias("prio"), *values)
    file_side = file_bars.select("instrument_id", "trade_date", F.lit(0).alias("prio"), *values)
    rec = F.struct("prio", *values)
    return (feed_side.unionByName(file_side)
            .groupBy("instrument_id", "trade_date").agg(F.max(rec).alias("r"))
            .select("instrument_id", "trade_date", *[F.col(f"r.{c}").alias(c) for c in values],
                    F.when(F.col("r.prio") == 1, "feed").otherwise("file").alias("origin")))


def _parsed_lines_sql() -> str:
    """Reference SQL (DuckDB dialect) classifying every history-file line."""
    pattern = LINE_PATTERN.replace("'", "''")
    fields = ",\n         ".join(
        f"regexp_extract(t, '{pattern}', {i}) AS f{i}" for i in range(1, 8))

    def num(i: int) -> str:
        return f"CASE WHEN f{i} IN ('null', 'NaN', '') THEN NULL ELSE TRY_CAST(f{i} AS DOUBLE) END"

    def ok(i: int) -> str:
        return f"(f{i} IN ('null', 'NaN', '') OR TRY_CAST(f{i} AS DOUBLE) IS NOT NULL)"

    vol_text = "CASE WHEN f7 LIKE '\"%\"' THEN regexp_replace(f7, '[\",]', '', 'g') ELSE f7 END"
    vol = (f"CASE WHEN f7 IN ('null', 'NaN', '') THEN NULL "
           f"WHEN regexp_matches({vol_text}, '{WHOLE_NUMBER}') THEN TRY_CAST({vol_text} AS BIGINT) END")
    vol_ok = f"(f7 IN ('null', 'NaN', '') OR regexp_matches({vol_text}, '{WHOLE_NUMBER}'))"
    names = ["open", "high", "low", "close", "adj_close"]
    values = ",\n         ".join(f"{num(i)} AS {n}" for i, n in zip(range(2, 7), names))
    oks = " AND ".join(ok(i) for i in range(2, 7))
    return f"""
stripped AS (
  SELECT file_name, line_no, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t,
         TRY_CAST(regexp_extract(file_name, '{INSTRUMENT_IN_NAME}', 1) AS BIGINT) AS instrument_id
  FROM quote_lines
), split AS (
  SELECT *, regexp_matches(t, '{pattern}') AS shaped,
         {fields}
  FROM stripped WHERE t <> '' AND t <> '{HEADER}'
), parsed AS (
  SELECT file_name, line_no, line, instrument_id, shaped,
         CASE WHEN regexp_matches(f1, '{ISO_DATE}') THEN CAST(try_strptime(f1, '%Y-%m-%d') AS DATE)
              WHEN regexp_matches(f1, '{US_DATE}') THEN CAST(try_strptime(f1, '%m/%d/%Y') AS DATE) END
           AS trade_date,
         {values},
         {vol} AS volume,
         {oks} AND {vol_ok} AS fields_ok
  FROM split
), classified AS (
  SELECT *, coalesce(shaped AND trade_date IS NOT NULL AND fields_ok AND close IS NOT NULL
                     AND close > 0, false) AS valid
  FROM parsed
)"""


PARSED_LINES_CTE = _parsed_lines_sql()

PRICE_FILE_REJECTS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, line FROM classified WHERE NOT valid
"""

FILE_BARS_CTE = f"""{PARSED_LINES_CTE},
file_bars AS (
  SELECT instrument_id, trade_date, open, high, low, close, adj_close, volume, file_name, line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id, trade_date
                                     ORDER BY line_no DESC, file_name DESC) AS rn
        FROM classified WHERE valid)
  WHERE rn = 1
)"""

LOAD_PRICE_FILES_SQL = f"""
WITH {FILE_BARS_CTE}
SELECT * FROM file_bars
"""

BACKFILL_QUOTES_FROM_FILES_SQL = f"""
WITH {QUOTES_CTE}, {FILE_BARS_CTE}
SELECT instrument_id, trade_date, open, high, low, close, adj_close, volume, 'feed' AS origin
FROM quotes
UNION ALL
SELECT f.instrument_id, f.trade_date, f.open, f.high, f.low, f.close, f.adj_close, f.volume, 'file'
FROM file_bars f
WHERE NOT EXISTS (SELECT 1 FROM quotes q
                  WHERE q.instrument_id = f.instrument_id AND q.trade_date = f.trade_date)
"""
