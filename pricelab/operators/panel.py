"""Competitive-set panels: targets aligned with their peers and benchmark index.

A *set* is a target instrument of ``peer_links``. Its members are the target,
its distinct linked peers that exist in ``instruments`` (other than the
target itself) and the target's benchmark index. The set's dates are the
trading days on which any member has a row. The panel has one row per set,
date and member; a member without a row that day, or with a NULL close, gets
close 0 (the zero fill of a per-date ``SUM`` over stacked sources).

The panel is built with one aggregation per (set, date): the present members'
closes are gathered into a map (at most one entry per member, so the group is
bounded by the size of the set) and then expanded against the set's member
list. This replaces a dates x members grid with an outer join per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.functions.columns import pearson, sample_covariance, sample_stddev, year_bounds
from pricelab.sources.feed import QUOTES_CTE
from pricelab.sources.marketdata import INDEX_CTE

MEMBER_KEY = ["target_id", "role", "member_id"]
MAX_PEER_RANK = 10


def set_members(peer_links: DataFrame, instruments: DataFrame) -> DataFrame:
    """Members of every set: (target_id, role, member_id, index_code, member_key).

    ``member_key`` is a non-NULL text key unique within a set.
    """
    links = peer_links.select("target_id", "peer_id").distinct()
    known = instruments.select(F.col("instrument_id").alias("peer_id"))
    targets = peer_links.select("target_id").distinct()
    peers = (links.filter(F.col("peer_id") != F.col("target_id"))
             .join(known, "peer_id", "left_semi")
             .select("target_id", F.lit("peer").alias("role"),
                     F.col("peer_id").alias("member_id"),
                     F.lit(None).cast("string").alias("index_code")))
    target_rows = targets.select("target_id", F.lit("target").alias("role"),
                                 F.col("target_id").alias("member_id"),
                                 F.lit(None).cast("string").alias("index_code"))
    index_of = instruments.select(F.col("instrument_id").alias("target_id"), "index_code")
    index_rows = (targets.join(index_of, "target_id")
                  .filter(F.col("index_code").isNotNull())
                  .select("target_id", F.lit("index").alias("role"),
                          F.lit(None).cast("long").alias("member_id"), "index_code"))
    members = target_rows.unionByName(peers).unionByName(index_rows)
    return members.withColumn("member_key", _member_key())


def _member_key():
    return F.concat_ws(":", F.col("role"),
                       F.coalesce(F.col("member_id").cast("string"), F.col("index_code")))


def member_rows(members: DataFrame, quotes: DataFrame, index_levels: DataFrame) -> DataFrame:
    """Every row a member has: quotes for instruments, index levels for the index."""
    inst = (members.filter(F.col("role") != "index")
            .join(quotes.select(F.col("instrument_id").alias("member_id"), "trade_date",
                                "close", "volume"), "member_id"))
    idx = (members.filter(F.col("role") == "index")
           .join(index_levels.select("index_code", "trade_date", "close"), "index_code")
           .withColumn("volume", F.lit(None).cast("long")))
    cols = ["target_id", "role", "member_key", "trade_date", "close", "volume"]
    return inst.select(*cols).unionByName(idx.select(*cols))


def panel_with_target(members: DataFrame, quotes: DataFrame, index_levels: DataFrame) -> DataFrame:
    """The panel with helper columns for statistics.

    Columns: target_id, trade_date, role, member_id, close (zero filled),
    quoted (the member has a non-NULL close that day), target_volume (zero
    filled), target_close (zero filled) and target_quoted.
    """
    rows = member_rows(members, quotes, index_levels)
    by_date = (rows.groupBy("target_id", "trade_date")
               .agg(F.map_from_entries(F.collect_list(F.struct("member_key", "close")))
                    .alias("closes"),
                    F.max(F.when(F.col("role") == "target", F.col("volume"))).alias("tvol")))
    m = members.select("target_id", "role", "member_id", "member_key")
    target_key = F.concat(F.lit("target:"), F.col("target_id").cast("string"))
    own = F.try_element_at(F.col("closes"), F.col("member_key"))
    tgt = F.try_element_at(F.col("closes"), target_key)
    return (by_date.join(m, "target_id")
            .select("target_id", "trade_date", "role", "member_id",
                    F.coalesce(own, F.lit(0.0)).alias("close"),
                    own.isNotNull().alias("quoted"),
                    F.coalesce(F.col("tvol"), F.lit(0).cast("long")).alias("target_volume"),
                    F.coalesce(tgt, F.lit(0.0)).alias("target_close"),
                    tgt.isNotNull().alias("target_quoted")))


def align_panel(panel: DataFrame) -> DataFrame:
    """The published panel columns."""
    return panel.select("target_id", "trade_date", "role", "member_id", "close", "target_volume")


def peer_comparison(panel: DataFrame, after: int = 1994, before: int = 2019) -> DataFrame:
    """Panel rows strictly between two years, with the year added."""
    return (panel.filter(year_bounds("trade_date", after=after, before=before))
            .select("target_id", "trade_date", F.year("trade_date").alias("year"),
                    "role", "member_id", "close"))


def panel_yearly_means(panel: DataFrame) -> DataFrame:
    """Yearly mean close of each member (zero fills included) and the
    target's yearly mean volume over the set's dates."""
    return (panel.groupBy(*MEMBER_KEY, F.year("trade_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.avg("close").alias("avg_close"),
                 F.avg("target_volume").alias("avg_target_volume")))


def panel_describe(panel: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each member's close,
    zero fills included."""
    return (panel.groupBy(*MEMBER_KEY)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("close").alias("mean"),
                 sample_stddev("close").alias("stddev"),
                 F.min("close").alias("min"), F.max("close").alias("max")))


def zero_fill_correlation(panel: DataFrame) -> DataFrame:
    """Correlation and sample covariance of the target's close with each other
    member's close over all set dates, zero fills included."""
    return (panel.filter(F.col("role") != "target")
            .groupBy(*MEMBER_KEY)
            .agg(F.count(F.lit(1)).alias("n"),
                 pearson("target_close", "close").alias("correlation"),
                 sample_covariance("target_close", "close").alias("covariance")))


def peer_coverage(panel: DataFrame) -> DataFrame:
    """Per member and year: the set's dates, the dates the member is quoted
    (non-NULL close, a real 0 counts) and their ratio."""
    return (panel.groupBy(*MEMBER_KEY, F.year("trade_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("set_days"),
                 F.count_if(F.col("quoted")).alias("quoted_days"))
            .withColumn("share", F.col("quoted_days") / F.col("set_days")))


def peer_correlation(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Correlation of each target with each peer over dates both are quoted.

    Every peer pair appears; a pair with no shared date has n = 0.
    """
    both = F.col("quoted") & F.col("target_quoted")
    stats = (panel.filter((F.col("role") == "peer") & both)
             .groupBy("target_id", "member_id")
             .agg(F.count(F.lit(1)).alias("n"),
                  pearson("target_close", "close").alias("correlation")))
    pairs = members.filter(F.col("role") == "peer").select("target_id", "member_id")
    return (pairs.join(stats, ["target_id", "member_id"], "left")
            .select("target_id", F.col("member_id").alias("peer_id"),
                    F.coalesce("n", F.lit(0).cast("long")).alias("n"), "correlation"))


def wide_panel(panel: DataFrame, peer_links: DataFrame, target_id: int,
               max_rank: int = MAX_PEER_RANK) -> DataFrame:
    """One set as a wide table: one row per date, target, index and ranked
    peers as columns, zero filled. A rank without a (known) peer is all zeros."""
    one = panel.filter(F.col("target_id") == F.lit(target_id))
    ranks = (peer_links.filter(F.col("target_id") == F.lit(target_id))
             .select(F.col("peer_id").alias("member_id"), "peer_rank").distinct())
    place = (F.when(F.col("role") == "target", 0).when(F.col("role") == "index", -1)
             .otherwise(F.col("peer_rank")))
    rows = one.join(ranks, "member_id", "left").withColumn("peer_rank", place)

    def close_at(rank: int):
        return F.coalesce(F.max(F.when(F.col("peer_rank") == rank, F.col("close"))), F.lit(0.0))

    return (rows.groupBy("trade_date")
            .agg(close_at(0).alias("target_close"),
                 F.coalesce(F.max("target_volume"), F.lit(0).cast("long")).alias("target_volume"),
                 close_at(-1).alias("index_close"),
                 *[close_at(k).alias(f"peer_{k}_close") for k in range(1, max_rank + 1)]))


def stack_sources(quotes: DataFrame, index_levels: DataFrame, after_year: int = 1979) -> DataFrame:
    """Quotes rows and index levels stacked into one long series table.

    Index repeats are kept, as a union that keeps all rows does.
    """
    inst = quotes.select(F.lit("instrument").alias("kind"),
                         F.col("instrument_id").cast("string").alias("series"),
                         "trade_date", "close", "volume")
    idx = (index_levels.filter(year_bounds("trade_date", after=after_year))
           .select(F.lit("index").alias("kind"), F.col("index_code").alias("series"),
                   "trade_date", "close", "volume"))
    return inst.unionByName(idx)


def index_pairs(quotes: DataFrame, instruments: DataFrame, index_levels: DataFrame) -> DataFrame:
    """Instrument closes beside their benchmark index's close on shared dates
    (both non-NULL). Columns: instrument_id, index_code, trade_date, close,
    index_close."""
    inst = (quotes.filter(F.col("close").isNotNull())
            .select("instrument_id", "trade_date", "close")
            .join(instruments.filter(F.col("index_code").isNotNull())
                  .select("instrument_id", "index_code"), "instrument_id"))
    idx = (index_levels.filter(F.col("close").isNotNull())
           .select("index_code", "trade_date", F.col("close").alias("index_close")))
    return inst.join(idx, ["index_code", "trade_date"])


def index_covariance(pairs: DataFrame, instruments: DataFrame) -> DataFrame:
    """Sample covariance with the benchmark index per instrument that has one."""
    stats = (pairs.groupBy("instrument_id")
             .agg(F.count(F.lit(1)).alias("n"),
                  sample_covariance("close", "index_close").alias("covariance")))
    paired = instruments.filter(F.col("index_code").isNotNull()).select("instrument_id", "index_code")
    return (paired.join(stats, "instrument_id", "left")
            .select("instrument_id", "index_code",
                    F.coalesce("n", F.lit(0).cast("long")).alias("n"), "covariance"))


def yearly_index_correlation(pairs: DataFrame) -> DataFrame:
    """Correlation with the benchmark index per instrument and year."""
    return (pairs.groupBy("instrument_id", F.year("trade_date").alias("year"), "index_code")
            .agg(F.count(F.lit(1)).alias("n"),
                 pearson("close", "index_close").alias("correlation"))
            .select("instrument_id", "year", "index_code", "n", "correlation"))


# Reference SQL (DuckDB dialect) for the panel, shared by the statements below.
PANEL_CTE = f"""{QUOTES_CTE},
{INDEX_CTE},
links AS (SELECT DISTINCT target_id, peer_id FROM peer_links),
sets AS (SELECT DISTINCT target_id FROM peer_links),
members AS (
  SELECT target_id, 'target' AS role, target_id AS member_id, CAST(NULL AS VARCHAR) AS index_code FROM sets
  UNION ALL
  SELECT target_id, 'peer', peer_id, NULL FROM links
  WHERE peer_id <> target_id AND peer_id IN (SELECT instrument_id FROM instruments)
  UNION ALL
  SELECT s.target_id, 'index', NULL, i.index_code
  FROM sets s JOIN instruments i ON i.instrument_id = s.target_id WHERE i.index_code IS NOT NULL
),
member_rows AS (
  SELECT m.target_id, m.role, m.member_id, m.index_code, q.trade_date, q.close, q.volume
  FROM members m JOIN quotes q ON q.instrument_id = m.member_id WHERE m.role <> 'index'
  UNION ALL
  SELECT m.target_id, m.role, m.member_id, m.index_code, x.trade_date, x.close, NULL
  FROM members m JOIN idx x ON x.index_code = m.index_code WHERE m.role = 'index'
),
dates AS (SELECT DISTINCT target_id, trade_date FROM member_rows),
panel AS (
  SELECT d.target_id, d.trade_date, m.role, m.member_id,
         coalesce(r.close, 0) AS close, r.close IS NOT NULL AS quoted,
         coalesce(tv.volume, 0) AS target_volume,
         coalesce(tv.close, 0) AS target_close, tv.close IS NOT NULL AS target_quoted
  FROM dates d JOIN members m ON m.target_id = d.target_id
  LEFT JOIN member_rows r ON r.target_id = d.target_id AND r.trade_date = d.trade_date
       AND r.role = m.role AND r.member_id IS NOT DISTINCT FROM m.member_id
       AND r.index_code IS NOT DISTINCT FROM m.index_code
  LEFT JOIN member_rows tv ON tv.target_id = d.target_id AND tv.trade_date = d.trade_date
       AND tv.role = 'target'
)"""

ALIGN_PEER_PANEL_SQL = f"""
WITH {PANEL_CTE}
SELECT target_id, trade_date, role, member_id, close, target_volume FROM panel
"""

PEER_COMPARISON_SQL = f"""
WITH {PANEL_CTE}
SELECT target_id, trade_date, CAST(year(trade_date) AS INTEGER) AS year, role, member_id, close
FROM panel WHERE year(trade_date) > 1994 AND year(trade_date) < 2019
"""

PANEL_YEARLY_MEANS_SQL = f"""
WITH {PANEL_CTE}
SELECT target_id, role, member_id, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_days,
       avg(close) AS avg_close, avg(target_volume) AS avg_target_volume
FROM panel GROUP BY target_id, role, member_id, year(trade_date)
"""

PANEL_DESCRIBE_SQL = f"""
WITH {PANEL_CTE}
SELECT target_id, role, member_id, count(*) AS n, avg(close) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(close) END AS stddev, min(close) AS min, max(close) AS max
FROM panel GROUP BY target_id, role, member_id
"""

PEER_CORRELATION_ZERO_FILL_SQL = f"""
WITH {PANEL_CTE}
SELECT target_id, role, member_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(target_close) > 0 AND var_pop(close) > 0
            THEN corr(target_close, close) END AS correlation,
       CASE WHEN count(*) >= 2 THEN covar_samp(target_close, close) END AS covariance
FROM panel WHERE role <> 'target' GROUP BY target_id, role, member_id
"""

PEER_COVERAGE_SQL = f"""
WITH {PANEL_CTE}
SELECT target_id, role, member_id, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS set_days,
       CAST(sum(CASE WHEN quoted THEN 1 ELSE 0 END) AS BIGINT) AS quoted_days,
       sum(CASE WHEN quoted THEN 1 ELSE 0 END) / count(*) AS share
FROM panel GROUP BY target_id, role, member_id, year(trade_date)
"""

PEER_CORRELATION_SQL = f"""
WITH {QUOTES_CTE},
pairs AS (SELECT DISTINCT target_id, peer_id FROM peer_links
          WHERE peer_id <> target_id AND peer_id IN (SELECT instrument_id FROM instruments)),
shared AS (
  SELECT p.target_id, p.peer_id, t.close AS tc, q.close AS pc
  FROM pairs p
  JOIN quotes t ON t.instrument_id = p.target_id AND t.close IS NOT NULL
  JOIN quotes q ON q.instrument_id = p.peer_id AND q.trade_date = t.trade_date AND q.close IS NOT NULL
),
stats AS (
  SELECT target_id, peer_id, count(*) AS n,
         CASE WHEN count(*) >= 2 AND var_pop(tc) > 0 AND var_pop(pc) > 0 THEN corr(tc, pc) END AS correlation
  FROM shared GROUP BY target_id, peer_id
)
SELECT p.target_id, p.peer_id, coalesce(s.n, 0) AS n, s.correlation
FROM pairs p LEFT JOIN stats s ON s.target_id = p.target_id AND s.peer_id = p.peer_id
"""

STACK_SOURCES_SQL = f"""
WITH {QUOTES_CTE}
SELECT 'instrument' AS kind, CAST(instrument_id AS VARCHAR) AS series, trade_date, close, volume FROM quotes
UNION ALL
SELECT 'index', index_code, trade_date, close, volume FROM index_levels WHERE year(trade_date) > 1979
"""

INDEX_PAIRS_CTE = f"""{QUOTES_CTE},
{INDEX_CTE},
pairs AS (
  SELECT q.instrument_id, i.index_code, q.trade_date, q.close, x.close AS index_close
  FROM quotes q JOIN instruments i ON i.instrument_id = q.instrument_id AND i.index_code IS NOT NULL
  JOIN idx x ON x.index_code = i.index_code AND x.trade_date = q.trade_date
  WHERE q.close IS NOT NULL AND x.close IS NOT NULL
)"""

INDEX_COVARIANCE_SQL = f"""
WITH {INDEX_PAIRS_CTE},
stats AS (SELECT instrument_id, count(*) AS n,
                 CASE WHEN count(*) >= 2 THEN covar_samp(close, index_close) END AS covariance
          FROM pairs GROUP BY instrument_id)
SELECT i.instrument_id, i.index_code, coalesce(s.n, 0) AS n, s.covariance
FROM instruments i LEFT JOIN stats s ON s.instrument_id = i.instrument_id
WHERE i.index_code IS NOT NULL
"""

YEARLY_INDEX_CORRELATION_SQL = f"""
WITH {INDEX_PAIRS_CTE}
SELECT instrument_id, CAST(year(trade_date) AS INTEGER) AS year, index_code, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(close) > 0 AND var_pop(index_close) > 0
            THEN corr(close, index_close) END AS correlation
FROM pairs GROUP BY instrument_id, year(trade_date), index_code
"""


def wide_panel_sql(target_id: int = 1000001, max_rank: int = MAX_PEER_RANK) -> str:
    """Reference SQL for ``wide_panel`` of one set."""
    peers = ",\n       ".join(
        f"coalesce(max(CASE WHEN r.peer_rank = {k} THEN p.close END), 0) AS peer_{k}_close"
        for k in range(1, max_rank + 1))
    return f"""
WITH {PANEL_CTE},
ranks AS (SELECT DISTINCT peer_id, peer_rank FROM peer_links WHERE target_id = {target_id})
SELECT p.trade_date,
       coalesce(max(CASE WHEN p.role = 'target' THEN p.close END), 0) AS target_close,
       coalesce(max(CASE WHEN p.role = 'target' THEN p.target_volume END), 0) AS target_volume,
       coalesce(max(CASE WHEN p.role = 'index' THEN p.close END), 0) AS index_close,
       {peers}
FROM panel p LEFT JOIN ranks r ON p.role = 'peer' AND r.peer_id = p.member_id
WHERE p.target_id = {target_id}
GROUP BY p.trade_date
"""


WIDE_PANEL_SQL = wide_panel_sql()
