"""Past stretches of any instrument that look like a target's latest month.

A shape is 20 consecutive adjusted closes less their mean, divided by their standard
deviation. The targets are compared with every shape of every instrument in blocks:
a block's shapes go to all tasks, each task goes through its own series once, and
keeps the ten nearest instruments of each target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LENGTH, AHEAD, NEAREST = 20, 5, 10
TARGETS_AT_ONCE = 4096
INSTRUMENTS_AT_ONCE = 200
SAME = 1e-14  # likenesses this close are equal but for rounding
COLUMNS = ["target_id", "match_id", "start_date", "end_date", "distance", "next_return"]
MATCHES_SCHEMA = "target_id long, match_id long, start_date date, end_date date, distance double, next_return double"


def shapes_of(closes: np.ndarray) -> np.ndarray:
    """Every stretch of ``closes`` scaled to length 1; NaN where all its values are equal."""
    parts = np.lib.stride_tricks.sliding_window_view(closes, LENGTH)
    centred = parts - parts.mean(1, keepdims=True)
    centred[parts.max(1) == parts.min(1)] = np.nan
    return centred / np.sqrt((centred * centred).sum(1, keepdims=True))


def nearest_shapes(match_id: int, dates: np.ndarray, closes: np.ndarray, ids: np.ndarray, last_dates: np.ndarray,
                   shapes: np.ndarray) -> pd.DataFrame:
    """The nearest stretch of one series to each target that it has one for.

    What follows a stretch must be known by the target's last day, and a target's
    own stretch has no day of its latest month. Of equally near ones the first counts.
    """
    own = shapes_of(closes[:closes.size - AHEAD])
    known = dates[LENGTH - 1 + AHEAD:]  # when the return after each stretch was known
    allowed = np.searchsorted(known, last_dates, "right")
    allowed[ids == match_id] = max(0, closes.size - 2 * LENGTH + 1)
    near, at = np.full(ids.size, -np.inf), np.zeros(ids.size, np.int64)
    for count in np.unique(allowed[allowed > 0]):
        which = np.flatnonzero(allowed == count)
        for some in np.array_split(which, 1 + which.size // 256):
            alike = np.nan_to_num(own[:count] @ shapes[some].T, nan=-np.inf)
            near[some] = alike.max(0)
            at[some] = (alike >= near[some] - SAME).argmax(0)
    found = np.flatnonzero(np.isfinite(near))
    at = at[found]
    apart = np.sqrt(LENGTH * ((own[at] - shapes[found]) ** 2).sum(1))
    end = at + LENGTH - 1
    return pd.DataFrame(dict(zip(COLUMNS, (
        ids[found], match_id, dates[at], dates[end], apart, closes[end + AHEAD] / closes[end] - 1))))


def _best(matches: list[pd.DataFrame]) -> pd.DataFrame:
    rows = pd.concat(matches, ignore_index=True).sort_values(["target_id", "distance", "match_id"])
    return rows.groupby("target_id").head(NEAREST)


def similar_shapes(series: DataFrame, target_ids: DataFrame) -> DataFrame:
    """The ten instruments with the stretch nearest to each target's latest 20 closes.

    ``series`` has one row an instrument (instrument_id, dates, closes), bounded by the
    trading calendar, and is read once for each block of targets, so it should be a
    written table. Targets whose latest closes are all equal, or too few, have no rows.
    """
    latest = (series.join(target_ids.distinct(), F.col("instrument_id") == F.col("target_id"), "left_semi")
              .filter(F.size("closes") >= LENGTH)
              .select("instrument_id", F.element_at("dates", -1).alias("last_date"), F.slice("closes", -LENGTH, LENGTH).alias("closes")))
    count = -(-latest.count() // TARGETS_AT_ONCE)
    number = F.pmod(F.xxhash64("instrument_id"), F.lit(max(count, 1)))
    blocks = [_matches(series, block) for i in range(count) if (block := latest.filter(number == i).collect())]
    if not blocks:
        blocks = [series.sparkSession.createDataFrame([], MATCHES_SCHEMA)]
    rows = blocks[0]
    for block in blocks[1:]:
        rows = rows.union(block)
    rank = F.row_number().over(Window.partitionBy("target_id").orderBy("distance", "match_id"))
    return rows.withColumn("match_rank", rank).filter(F.col("match_rank") <= NEAREST).select(
        "target_id", "match_rank", *COLUMNS[1:])


def _matches(series: DataFrame, block: list) -> DataFrame:
    """Matches of one block of targets; each task returns ten or fewer for each of them."""
    shapes = np.concatenate([shapes_of(np.array(row.closes)) for row in block])
    good = ~np.isnan(shapes[:, 0])
    ids = np.array([row.instrument_id for row in block])[good]
    last_dates = np.array([row.last_date for row in block], "datetime64[D]")[good]
    shared = series.sparkSession.sparkContext.broadcast((ids, last_dates, shapes[good]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for batch in batches:
            for instrument, dates, closes in batch.itertuples(index=False):
                if len(closes) >= LENGTH + AHEAD:
                    kept.append(nearest_shapes(instrument, np.asarray(dates, "datetime64[D]"), np.asarray(closes), *shared.value))
                if len(kept) > INSTRUMENTS_AT_ONCE:
                    kept = [_best(kept)]
        if kept:
            yield _best(kept)

    tasks = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.select("instrument_id", "dates", "closes").repartition(tasks).mapInPandas(search, MATCHES_SCHEMA)
