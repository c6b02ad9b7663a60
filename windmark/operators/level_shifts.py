"""Lasting shifts in the level of a daily series, as a new sensor or a moved mast leaves them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

LEAST_DAYS = 7
LEAST_SHIFT = 15.0
PIECES_SCHEMA = "station STRING, first_day DATE, last_day DATE, days BIGINT, value DOUBLE, shift DOUBLE"


def best_cut(values: np.ndarray, least_days: int = LEAST_DAYS, threshold: float = LEAST_SHIFT) -> int | None:
    """After how many values the level shifts most, or None if nowhere by enough.

    The measure is that of the standard normal homogeneity test: both sides' squared mean
    standard scores, weighted by their lengths.  Of equal cuts the earliest counts.
    """
    n = len(values)
    deviation = values.std(ddof=1) if n >= 2 * least_days else 0.0
    if not deviation:
        return None
    cuts, sums = np.arange(least_days, n - least_days + 1), np.cumsum((values - values.mean()) / deviation)
    before, after = sums[cuts - 1], sums[-1] - sums[cuts - 1]
    measure = before ** 2 / cuts + after ** 2 / (n - cuts)
    top = measure.max()
    return int(cuts[np.argmax(measure >= top * (1 - 1e-9))]) if top > threshold else None


def steady_pieces(values: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of the pieces that remain when every piece is cut while its level shifts."""
    pieces, work = [], [(0, len(values))]
    while work:
        start, end = work.pop()
        cut = best_cut(values[start:end])
        if cut is None:
            pieces.append((start, end))
        else:
            work += [(start + cut, end), (start, start + cut)]
    return pieces


def level_shifts(daily: DataFrame) -> DataFrame:
    """The steady periods of each station from ``station, day, value`` (one row a day, null values left out).

    ``shift`` is the change from the period before, null for the first.  A station's series has one
    value a day, so it fits a task whatever the number of its readings.
    """

    def pieces(pdf):
        import pandas as pd

        pdf = pdf.sort_values("day", ignore_index=True)
        found = steady_pieces(pdf["value"].to_numpy())
        means = [pdf["value"].iloc[a:b].mean() for a, b in found]
        return pd.DataFrame({
            "station": pdf["station"].iloc[0], "first_day": [pdf["day"].iloc[a] for a, _ in found],
            "last_day": [pdf["day"].iloc[b - 1] for _, b in found], "days": [b - a for a, b in found], "value": means,
            "shift": [None, *np.diff(means)]})

    return daily.where("value is not null").groupBy("station").applyInPandas(pieces, PIECES_SCHEMA)
