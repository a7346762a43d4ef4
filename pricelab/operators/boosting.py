"""Boosted regression trees over cells of binned features.

A tree on binned features cannot tell rows of one cell (one bin of every feature)
apart. Their number and the mean of their labels therefore give the same trees as
the rows themselves, and cells stay few however many rows there are. Spark counts
the cells; each fit then works on them alone, as one task of many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# As in Spark ML: trees after the first fit twice the residual, shrunk by the step size.
GRADIENT = 2.0


def tree_values(bins: np.ndarray, weight: np.ndarray, target: np.ndarray, depth: int) -> np.ndarray:
    """What one regression tree of ``depth`` levels predicts for each cell.

    ``bins`` has a row of bin numbers for each feature. Splits lower the variance
    most; cells without weight follow them. A node that finds no split is done, so
    deeper levels look at the cells of the others only.
    """
    node, nodes, width = np.zeros(target.size, dtype=np.int64), 1, int(bins.max()) + 1
    moment = weight * target
    values, cells = np.empty(target.size), np.arange(target.size)
    for _ in range(depth):
        best, feature, cut = np.zeros(nodes), np.zeros(nodes, dtype=np.int64), np.full(nodes, width)
        for j, own in enumerate(bins):
            at = node * width + own
            w, s = (np.bincount(at, v, nodes * width).reshape(nodes, width).cumsum(1) for v in (weight, moment))
            all_w, all_s = w[:, -1:], s[:, -1:]
            whole = all_s ** 2 / all_w
            right = all_w - w
            with np.errstate(invalid="ignore", divide="ignore"):
                gain = np.where((w > 0) & (right > 0), s ** 2 / w + (all_s - s) ** 2 / right - whole, 0)
            top = gain.argmax(1)
            found = gain[np.arange(nodes), top]
            better = (found > best) & (found > 1e-12 * whole[:, 0])
            best[better], feature[better], cut[better] = found[better], j, top[better]
        split = best > 0
        goes_on = split[node]
        if not goes_on.all():
            values[cells[~goes_on]] = _means(node, moment, weight, nodes)[node[~goes_on]]
            cells, node, moment, weight = (v[goes_on] for v in (cells, node, moment, weight))
            bins = bins[:, goes_on]
        if not cells.size:
            return values
        above = bins[feature[node], np.arange(node.size)] > cut[node]
        node = (split.cumsum() - 1)[node] * 2 + above
        nodes = 2 * int(split.sum())
    values[cells] = _means(node, moment, weight, nodes)[node]
    return values


def _means(node: np.ndarray, moment: np.ndarray, weight: np.ndarray, nodes: int) -> np.ndarray:
    return np.bincount(node, moment, nodes) / np.bincount(node, weight, nodes)


def boosted(bins: np.ndarray, weight: np.ndarray, label: np.ndarray, depth: int, rounds: int,
            step: float) -> Iterator[np.ndarray]:
    """What the trees of each round and those before it predict for every cell."""
    predicted = tree_values(bins, weight, label, depth)
    yield predicted
    for _ in range(1, rounds):
        predicted = predicted + step * tree_values(bins, weight, GRADIENT * (label - predicted), depth)
        yield predicted


def held_out_errors(cells: pd.DataFrame, features: list[str], fold: int, depth: int, rounds: int,
                    step: float) -> list[float]:
    """Mean squared error on the rows of ``fold`` after each round of boosting on the other rows.

    ``cells`` has bin numbers by feature, fold, n, mean and variance of the labels.
    """
    held = (cells["fold"] == fold).to_numpy()
    bins = cells[features].to_numpy(dtype=np.int64).T
    shape = tuple(bins.max(1) + 1)
    places, cell = np.unique(np.ravel_multi_index(bins, shape), return_inverse=True)
    places = np.array(np.unravel_index(places, shape))
    n, mean = cells["n"].to_numpy(dtype=float), cells["mean"].to_numpy()
    weight = np.bincount(cell, n * ~held)
    label = np.bincount(cell, n * mean * ~held) / np.maximum(weight, 1)
    within = float((n * cells["variance"].to_numpy())[held].sum())
    return [(within + float(n[held] @ (mean[held] - predicted[cell[held]]) ** 2)) / n[held].sum()
            for predicted in boosted(places, weight, label, depth, rounds, step)]


def grid_predictions(cells: pd.DataFrame, features: list[str], bins: int, depth: int, rounds: int,
                     step: float) -> pd.DataFrame:
    """What boosting on all ``cells`` predicts for every combination of ``bins`` bins of each feature."""
    shape = (bins,) * len(features)
    at = np.ravel_multi_index(cells[features].to_numpy(dtype=np.int64).T, shape)
    weight, label = np.zeros(bins ** len(features)), np.zeros(bins ** len(features))
    weight[at], label[at] = cells["n"], cells["mean"]
    places = np.indices(shape).reshape(len(features), -1)
    *_, predicted = boosted(places, weight, label, depth, rounds, step)
    return pd.DataFrame(dict(zip(features, places))).assign(prediction=predicted)
