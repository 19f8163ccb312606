"""Comparisons across the whole market: sector indexes, days ranked by their moves, and nearest peers.

The calendar bounds how many trading days there are, so windows over days stay small
however many tickers are stored. Everything per ticker is reduced by grouped sums first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.exprs import nan_to_null
from fundlens.operators.events import simple_returns

#: Most tickers per block of the peer search. Every ticker's returns are sent out once per block,
#: so few large blocks keep the shuffle small. Two blocks with 9,000 days each take about 220 MB.
PEER_BLOCK = 1024
#: Blocks there are at least, of no less than so many tickers, so that a small search is shared out too.
PEER_BLOCKS, LEAST_PEERS = 4, 32
#: Days whose returns are compared at once.
DAYS = 512


def sector_index(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """One daily index per sector from 100, in which every ticker weighs the same.

    A day's move is the mean return of the sector's tickers that have one, so a ticker that
    joins or leaves causes no jump. A ticker counts in each of its sectors; NULL is a sector
    of its own, and tickers without a profile are left out.
    """
    profiles = companies.where("ticker is not null").select("ticker", "sector").distinct()
    moves = simple_returns(prices).join(profiles, "ticker").groupBy("sector", "trade_date").agg(F.count("*").alias("n_tickers"), F.avg("r").alias("index_return"))
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    levels = moves.withColumn("level", 100 * F.product(1 + F.col("index_return")).over(so_far))
    peak = F.greatest(F.lit(100.0), F.max("level").over(so_far))
    return levels.withColumn("_peak", peak).select("sector", "trade_date", "n_tickers", "index_return", "level", ((F.col("_peak") - F.col("level")) * 100 / F.col("_peak")).alias("below_peak_pct"))


def event_date_ranking(prices: DataFrame, events: DataFrame, window: int = 5, near: int = 5) -> DataFrame:
    """Every trading day ranked within its year by how strongly prices moved around it.

    Each day is taken as an event: a ticker's return runs from the close ``window`` rows
    before its first bar on or after the day to the close ``window`` rows after that bar.
    ``share_as_large`` is the share of the year's days with a mean return at least as large,
    up or down. The events are a hand-kept list, which the driver holds; one belongs to the
    first trading day on or after it, and is near the ``near`` trading days on either side.
    """
    bars = prices.where("ticker is not null and trade_date is not null").select("ticker", "trade_date", nan_to_null("close"))
    days = Window.partitionBy("ticker").orderBy("trade_date", F.col("close").asc_nulls_first())
    placed = bars.select("trade_date", F.lag("trade_date").over(days).alias("_before"), F.lag("close", window).over(days).alias("_from"), F.lead("close", window).over(days).alias("_to"))
    moved = placed.where("_from != 0 and _to is not null and _before < trade_date")
    # A bar stands for every day since the bar before it.
    reached = moved.select(F.explode(F.sequence(F.date_add("_before", 1), "trade_date")).alias("trade_date"), ((F.col("_to") - F.col("_from")) * 100 / F.col("_from")).alias("_r"))
    means = reached.groupBy("trade_date").agg(F.count("*").alias("n_tickers"), F.avg("_r").alias("mean_return"))

    listed = sorted({r["event_date"] for r in events.select("event_date").distinct().collect() if r["event_date"]})
    calendar = Window.orderBy("trade_date")
    own = lambda e: (e <= F.col("trade_date")) & ((e > F.col("_before")) | (e == F.col("trade_date")))
    dates = bars.select("trade_date").distinct().withColumn("_before", F.lag("trade_date").over(calendar))
    dates = dates.withColumn("event_date", F.array_max(F.filter(F.array(*map(F.lit, listed)).cast("array<date>"), own)))
    dates = dates.withColumn("event_near", F.count("event_date").over(calendar.rowsBetween(-near, near)) > 0)
    strength = Window.partitionBy(F.year("trade_date")).orderBy(F.abs(F.round("mean_return", 8)).desc())
    return means.join(dates, "trade_date").select("trade_date", "n_tickers", "mean_return", F.cume_dist().over(strength).alias("share_as_large"), "event_date", "event_near")


def _dense(days: list[np.ndarray], returns: list[np.ndarray], calendar: np.ndarray) -> np.ndarray:
    """One row per ticker and one column per day of ``calendar``; NaN where a ticker has no return."""
    values = np.full((len(days), len(calendar)), np.nan)
    for i, (at, r) in enumerate(zip(days, returns, strict=True)):
        a, b = np.searchsorted(at, (calendar[0], calendar[-1] + 1))
        values[i, np.searchsorted(calendar, at[a:b])] = r[a:b]
    return values


def _correlations(x: tuple[list, list], y: tuple[list, list], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and shared days of every ticker of ``x`` with every one of ``y``; NaN where a pair doesn't count.

    Both are lists of the tickers' days, ascending, and returns. The sums over shared days
    are added up over parts of the calendar, so only a part is held as a matrix.
    """
    calendar = np.unique(np.concatenate([*x[0], *y[0]]))
    # Taking off each ticker's own mean first keeps the digits of the sums below.
    mean_x, mean_y = (np.array([r.mean() for r in side[1]])[:, None] for side in (x, y))
    n, sum_x, sum_y, square_x, square_y, products = np.zeros((6, len(x[0]), len(y[0])))
    for k in range(0, len(calendar), DAYS):
        part_x, part_y = (_dense(*side, calendar[k : k + DAYS]) for side in (x, y))
        has_x, has_y = (~np.isnan(part_x)).astype(float), (~np.isnan(part_y)).astype(float)
        flat_x, flat_y = np.nan_to_num(part_x - mean_x), np.nan_to_num(part_y - mean_y)
        n += has_x @ has_y.T
        sum_x += flat_x @ has_y.T
        sum_y += has_x @ flat_y.T
        square_x += (flat_x**2) @ has_y.T
        square_y += has_x @ (flat_y**2).T
        products += flat_x @ flat_y.T
    shared = np.maximum(n, 1)
    var_x, var_y = square_x - sum_x**2 / shared, square_y - sum_y**2 / shared
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (products - sum_x * sum_y / shared) / np.sqrt(var_x * var_y)
    found[n < least] = np.nan
    # Where hardly any spread is left, only the values themselves tell whether a ticker stood still.
    for i, j in np.argwhere((n >= least) & ((var_x <= 1e-8 * square_x) | (var_y <= 1e-8 * square_y))):
        _, at_x, at_y = np.intersect1d(x[0][i], y[0][j], assume_unique=True, return_indices=True)
        a, b = x[1][i][at_x], y[1][j][at_y]
        found[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
    return np.clip(found, -1, 1), n.astype(int)


def _best(tickers: np.ndarray, peers: np.ndarray, found: np.ndarray, n: np.ndarray, count: int) -> Iterator[tuple]:
    """The ``count`` best peers of each ticker within one pair of blocks; ``peers`` ascend."""
    rounded = np.round(found, 6)
    for i, ticker in enumerate(tickers):
        order = np.argsort(-rounded[i], kind="stable")[:count]
        yield from ((ticker, peers[j], float(rounded[i, j]), float(found[i, j]), int(n[i, j])) for j in order if not np.isnan(found[i, j]))


def closest_peers(prices: DataFrame, count: int = 10, least_days: int = 250, block: int = PEER_BLOCK) -> DataFrame:
    """The ``count`` tickers whose daily returns correlate most with each ticker's.

    Pairs with fewer than ``least_days`` common days, or in which one ticker's return never
    changed on those days, don't count. Correlations are compared rounded to 6 places, ties
    go to the smaller ticker.

    All pairs compete, but no row is made per pair: the tickers are dealt to blocks, each
    pair of blocks is one matrix product in a task of its own, and only every ticker's best
    peers leave it.
    """
    day = F.struct(F.unix_date("trade_date").alias("day"), "r")
    series = simple_returns(prices).groupBy("ticker").agg(F.sort_array(F.collect_list(day)).alias("_s")).where(F.size("_s") >= least_days)
    series = series.select("ticker", F.col("_s.day").alias("days"), F.col("_s.r").alias("returns"))
    tickers = prices.select("ticker").distinct().count()
    blocks = max(1, -(-tickers // block), min(PEER_BLOCKS, tickers // LEAST_PEERS))
    own, other = F.col("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = series.withColumn("own", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")).select("*", other)
    pairs = dealt.withColumns({"low": F.least(own, "other"), "high": F.greatest(own, "other")}).drop("other")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        rows = rows.sort_values("ticker", ignore_index=True)
        tickers, first = rows["ticker"].to_numpy(), (rows["own"] == low).to_numpy()
        second = first if low == high else ~first
        out: list[tuple] = []
        if first.any() and second.any():
            one, two = ((rows["days"][side].tolist(), rows["returns"][side].tolist()) for side in (first, second))
            found, n = _correlations(one, two, least_days)
            if low == high:
                found = np.where(np.tri(len(found), dtype=bool), found.T, found)
                np.fill_diagonal(found, np.nan)
            out += _best(tickers[first], tickers[second], found, n, count)
            if low != high:
                out += _best(tickers[second], tickers[first], found.T, n.T, count)
        return pd.DataFrame(out, columns=["ticker", "peer", "rounded", "correlation", "n_days"])

    best = pairs.groupBy("low", "high").applyInPandas(compare, "ticker string, peer string, rounded double, correlation double, n_days long")
    order = Window.partitionBy("ticker").orderBy(F.col("rounded").desc(), "peer")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("ticker", "rank", "peer", "correlation", "n_days")
