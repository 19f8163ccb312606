"""Event study: trading-day numbering and returns around policy events.

Distance is counted in stored trading days (rows), not calendar days. The bars are
sorted once by ticker and date; the day's number, the closes some rows before and after
it and other values around it are all window functions over that order, so they share
one shuffle. The calendar bounds a ticker's bars, which keeps a window per ticker small.

An event's anchor is the bar on or after it whose previous bar lies before it. Bars meet
the events on calendar years, which is an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.exprs import pct
from fundlens.functions.series import previous_row


def _days(*order: str) -> Window:
    """A ticker's bars by date; ``order`` settles repeated rows of one day."""
    return Window.partitionBy("ticker").orderBy("trade_date", *[F.col(c).asc_nulls_first() for c in order])


def _bars(prices: DataFrame, *columns: str) -> DataFrame:
    return prices.select("ticker", "trade_date", *columns).where("ticker is not null and trade_date is not null")


def trading_day_index(prices: DataFrame) -> DataFrame:
    """Number each ticker's stored bars from 1 in date order (``day_num``).

    Repeated rows of one day take consecutive numbers.
    """
    return _bars(prices, "close").withColumn("day_num", F.row_number().over(_days("close")))


def _at_events(bars: DataFrame, events: DataFrame, days: Window, around: dict[str, Column]) -> DataFrame:
    """Each event's anchor bar per ticker, with the window values ``around`` it."""
    ev = events.select("event_date").where(F.col("event_date").isNotNull()).distinct()
    first_year = ev.agg(F.min(F.year("event_date"))).first()[0] or 0
    placed = bars.withColumns({"_before": F.lag("trade_date").over(days), "day_num": F.row_number().over(days), **around})
    # A bar can anchor events from the year of the bar before it to its own.
    year = F.year("trade_date")
    years = F.sequence(F.coalesce(F.year("_before"), F.least(F.lit(first_year), year)), year)
    # The events are a hand-kept list that does not grow with the prices.
    listed = F.broadcast(ev.withColumn("_year", F.year("event_date")))
    reached = placed.withColumn("_year", F.explode(years)).join(listed, "_year")
    anchors = reached.where("event_date <= trade_date and (_before is null or _before < event_date)")
    return anchors.withColumnRenamed("trade_date", "anchor_date").drop("_before", "_year")


def event_anchor(prices: DataFrame, events: DataFrame) -> DataFrame:
    """Forward as-of join: per ticker and event, the first stored bar on or after it.

    However far away the bar is; no bar on or after the event means no row.
    ``day_num`` is the anchor's trading-day number (the first of repeats).
    """
    return _at_events(_bars(prices), events, _days(), {}).select("ticker", "event_date", "anchor_date", "day_num")


def event_returns(
    prices: DataFrame, events: DataFrame, windows: Sequence[int] = (5,)
) -> DataFrame:
    """Returns for every ticker, distinct event and window, in one pass over the bars.

    ``price_before`` is the close ``window`` rows before the anchor and
    ``price_after`` the close ``window`` rows after it. There is no row when
    either bar or either close is missing; a zero ``price_before`` gives a NULL
    return.
    """
    ws = sorted({int(w) for w in windows})
    if not ws or ws[0] < 1:
        raise ValueError("windows must be at least 1")
    days = _days("close")
    closes = {f"_{side}{w}": move("close", w).over(days) for w in ws for side, move in (("lag", F.lag), ("lead", F.lead))}
    anchors = _at_events(_bars(prices, "close"), events, days, closes)
    pairs = [F.struct(F.lit(w).alias("window"), F.col(f"_lag{w}").alias("price_before"), F.col(f"_lead{w}").alias("price_after")) for w in ws]
    found = anchors.select("ticker", "event_date", "anchor_date", F.inline(F.array(*pairs)))
    return found.where("price_before is not null and price_after is not null").select(
        "window",
        "ticker",
        "event_date",
        "anchor_date",
        "price_before",
        "price_after",
        pct(F.col("price_after") - F.col("price_before"), F.col("price_before")).alias("pct_return"),
    )


def event_study(prices: DataFrame, events: DataFrame, window: int = 5) -> DataFrame:
    """Return of every stored ticker from ``window`` trading days before to after each event."""
    return event_returns(prices, events, [window]).drop("window")


def event_window_return(prices: DataFrame, events: DataFrame, window: int = 5) -> DataFrame:
    """As :func:`event_study`, without the anchor date."""
    return event_study(prices, events, window).drop("anchor_date")


def event_returns_multi_window(
    prices: DataFrame, events: DataFrame, windows: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Event returns for several window lengths at once, sharing one anchor pass."""
    return event_returns(prices, events, windows).drop("anchor_date")


def event_return_by_sector(prices: DataFrame, events: DataFrame, companies: DataFrame, window: int = 5) -> DataFrame:
    """Average and count of event returns per event and sector.

    A ticker with two profiles counts in both sectors; NULL sector is a group.
    """
    joined = event_study(prices, events, window).join(companies.select("ticker", "sector"), "ticker")
    return joined.groupBy("event_date", "sector").agg(
        F.count(F.lit(1)).alias("n_tickers"), F.avg("pct_return").alias("avg_return")
    )


def approx_event_return_quantiles(
    prices: DataFrame, events: DataFrame, window: int = 5, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles and median of event returns per event over all tickers.

    ``percentile_approx`` keeps a bounded sketch per event, merged across
    partitions, so no event's returns are gathered in one place; the rank error
    is at most ``1 / accuracy`` of the count.
    """
    r = event_study(prices, events, window).where(F.col("pct_return").isNotNull())
    q = F.percentile_approx("pct_return", [0.25, 0.5, 0.75], accuracy)
    return r.groupBy("event_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "event_date",
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def price_event_window_panel(prices: DataFrame, events: DataFrame, window: int = 5) -> DataFrame:
    """Closes from ``window`` trading days before to after each anchor, per ticker and event."""
    if window < 0:
        raise ValueError("window must not be negative")
    days = _days("close")
    near = F.collect_list(F.struct("trade_date", "close")).over(days.rowsBetween(-window, window))
    anchors = _at_events(_bars(prices, "close"), events, days, {"_near": near})
    first = -F.least(F.lit(window), F.col("day_num") - 1)
    return anchors.select("ticker", "event_date", first.alias("_first"), F.posexplode("_near").alias("_place", "_bar")).select(
        "ticker", "event_date", (F.col("_first") + F.col("_place")).cast("int").alias("offset"), "_bar.trade_date", "_bar.close"
    )


def single_closes(prices: DataFrame) -> DataFrame:
    """``ticker``, ``trade_date`` and ``close`` of the days with exactly one distinct close.

    NULL and NaN closes don't count, repeats count once, and a day with two different
    closes is left out.
    """
    known = prices.where("ticker is not null and trade_date is not null and close is not null and not isnan(close)")
    days = known.groupBy("ticker", "trade_date").agg(F.min("close").alias("close"), F.max("close").alias("_high"))
    return days.where("close = _high").drop("_high")


def simple_returns(prices: DataFrame) -> DataFrame:
    """``r``, the unrounded return of each day of :func:`single_closes` over the one before it.

    There is none after a close of zero.
    """
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    moved = single_closes(prices).withColumn("_before", before).where("_before != 0")
    return moved.select("ticker", "trade_date", (F.col("close") / F.col("_before") - 1).alias("r"))


def abnormal_event_returns(prices: DataFrame, events: DataFrame, window: int = 5, estimation: int = 120) -> DataFrame:
    """Return around each event beyond what the market's move explains, with its t-statistic.

    The market's return is the mean of all other tickers' that day; days without one don't
    count. A line of the ticker's return on the market's is fitted by least squares over
    the ``estimation`` days before the event's window, and the window's returns are summed
    as far as they differ from it. There is a row where all days are stored and the market
    moved. The statistic is NULL where the line fits exactly.

    The line is fitted only at the anchors, on the days' own values: sums kept along the
    whole history would lose the digits that tell a perfect fit.
    """
    returns = simple_returns(prices)
    market = returns.groupBy("trade_date").agg(F.sum("r").alias("_sum"), F.count("*").alias("_n")).where("_n > 1")
    days = returns.join(market, "trade_date").select("ticker", "trade_date", "r", ((F.col("_sum") - F.col("r")) / (F.col("_n") - 1)).alias("m"))
    anchors = _at_events(days.select("ticker", "trade_date"), events, _days(), {})
    history = days.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("trade_date", "r", "m"))).alias("days"))
    first = F.col("day_num") - window - estimation
    whole = anchors.join(history, "ticker").where((first >= 1) & (F.col("day_num") + window <= F.size("days")))
    total = lambda days, value: F.aggregate(days, F.lit(0.0), lambda acc, d: acc + value(d))
    cut = whole.select("ticker", "event_date", "anchor_date", F.slice("days", first, estimation).alias("fit"), F.slice("days", first + estimation, 2 * window + 1).alias("around"))
    mean = cut.withColumns({"_r": total("fit", lambda d: d["r"]) / estimation, "_m": total("fit", lambda d: d["m"]) / estimation})
    square = total("fit", lambda d: (d["m"] - F.col("_m")) * (d["m"] - F.col("_m")))
    moving = F.size(F.array_distinct(F.transform("fit", lambda d: d["m"]))) > 1
    line = mean.where(moving).withColumn("beta", total("fit", lambda d: (d["m"] - F.col("_m")) * (d["r"] - F.col("_r"))) / square)
    apart = lambda d: d["r"] - F.col("_r") - F.col("beta") * (d["m"] - F.col("_m"))
    spread = F.sqrt(total("fit", lambda d: apart(d) * apart(d)) / (estimation - 2))
    found = line.select("ticker", "event_date", "anchor_date", "beta", total("around", apart).alias("_a"), spread.alias("_s"))
    t_stat = F.when(F.col("_s") >= 1e-9, F.col("_a") / (F.col("_s") * F.sqrt(F.lit(2.0 * window + 1))))
    return found.select("ticker", "event_date", "anchor_date", "beta", (100 * F.col("_a")).alias("abnormal_return"), t_stat.alias("t_stat"))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Close-to-close return of each stored day against the previous stored day.

    Exact repeats collapse; a day stored with two different closes is dropped
    before the previous day is looked up.
    """
    per_day = prices.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("close").alias("_nn"),
        F.min("close").alias("_lo"),
        F.max("close").alias("_hi"),
    )
    # One distinct close per day: all NULL, or all equal and none NULL.
    single = per_day.where(
        (F.col("_nn") == 0) | ((F.col("_nn") == F.col("_n")) & (F.col("_lo") == F.col("_hi")))
    ).withColumn("close", F.col("_lo"))
    lagged = previous_row(single.select("ticker", "trade_date", "close"), ["ticker"], ["trade_date"], ["close"])
    return lagged.where(F.col("prev_exists")).select(
        "ticker",
        "trade_date",
        pct(F.col("close") - F.col("prev_close"), F.col("prev_close")).alias("pct_return"),
    )


def sector_event_returns_by_window(
    prices: DataFrame, events: DataFrame, companies: DataFrame, windows: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Average event return per sector and window length, over every event.

    Compares short and long reactions by industry. ``n_tickers`` counts the
    tickers with at least one return in the window, ``n_returns`` the returns
    averaged (a zero close before the event gives none) and ``pct_positive``
    the share of them above zero. A ticker with profiles in two sectors counts
    in both; a repeated profile counts once; NULL sector is a group. Returns
    are summed per ticker and window before the join to the profiles, so the
    join and the final grouping see one row per ticker and window, not one per
    event.
    """
    r = event_returns(prices, events, windows)
    per_ticker = r.groupBy("window", "ticker").agg(
        F.sum("pct_return").alias("_sum"),
        F.count("pct_return").alias("_n"),
        F.count(F.when(F.col("pct_return") > 0, True)).alias("_pos"),
    )
    profiles = companies.select("ticker", "sector").distinct()
    joined = per_ticker.where(F.col("_n") > 0).join(profiles, "ticker")
    out = joined.groupBy("window", "sector").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.sum("_n").alias("n_returns"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_return"),
        pct(F.sum("_pos"), F.sum("_n")).alias("pct_positive"),
    )
    return out.select("window", "sector", "n_tickers", "n_returns", "avg_return", "pct_positive")


def event_volume_ratio(prices: DataFrame, events: DataFrame, window: int = 5) -> DataFrame:
    """Trading activity after each event relative to before, per ticker and event.

    ``avg_volume_before`` averages the ``window`` stored trading days before
    the anchor and ``avg_volume_after`` the anchor day and the ``window - 1``
    after it; ``volume_ratio`` is after over before, rounded to 4 places
    (NULL when the volume before is zero or unknown). There is no row unless
    all ``2 * window`` days are stored; NULL volumes are left out of the
    averages.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    days = _days("close", "volume")
    before, after = days.rowsBetween(-window, -1), days.rowsBetween(0, window - 1)
    around = {
        "_nb": F.count(F.lit(1)).over(before),
        "_na": F.count(F.lit(1)).over(after),
        "avg_volume_before": F.avg("volume").over(before),
        "avg_volume_after": F.avg("volume").over(after),
    }
    full = _at_events(_bars(prices, "close", "volume"), events, days, around).where((F.col("_nb") == window) & (F.col("_na") == window))
    return full.select(
        "ticker",
        "event_date",
        "anchor_date",
        "avg_volume_before",
        "avg_volume_after",
        F.round(F.try_divide(F.col("avg_volume_after"), F.col("avg_volume_before")), 4).alias("volume_ratio"),
    )
