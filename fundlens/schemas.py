"""Declared schemas of the landed and stored tables, and the tag map.

Schemas are fixed and declared rather than inferred: inference over filing
documents would turn every concept name into a field, and a wrong guess on a
price file would silently null values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed company-facts entries, one row per entry of a filer's facts document.
FACT_ENTRIES = T.StructType(
    [
        T.StructField("cik", T.LongType()),
        T.StructField("taxonomy", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("period_start", T.StringType()),
        T.StructField("period_end", T.StringType()),
        T.StructField("val", T.DoubleType()),
        T.StructField("fy", T.IntegerType()),
        T.StructField("fp", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("filed", T.StringType()),
        T.StructField("accn", T.StringType()),
        T.StructField("frame", T.StringType()),
    ]
)

# Landed price bars, named as the price source names them.
PRICE_BARS = T.StructType(
    [
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

STORED_PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

STORED_FINANCIALS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("amount", T.LongType()),
        T.StructField("fiscal_year_filed", T.IntegerType()),
        T.StructField("form", T.StringType()),
    ]
)

# Latest stored day per ticker, and (with no ticker) the files of stored prices it covers.
PRICE_WATERMARKS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("covered_file", T.StringType()),
    ]
)

#: Splits applied to the stored prices, and the version of that table they went into.
APPLIED_SPLITS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("split_date", T.DateType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("version", T.StringType()),
    ]
)

TICKER_DIRECTORY = T.StructType(
    [
        T.StructField("ordinal", T.LongType()),
        T.StructField("cik_str", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

COMPANIES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
    ]
)

UNIVERSE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("added_on", T.DateType()),
    ]
)

POLICY_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("description", T.StringType()),
    ]
)

# One company-facts document as the filing source delivers it: taxonomy ->
# concept -> unit -> array of entries. Values are read as doubles (an integer
# type would silently null a fractional amount).
FACT_ENTRY_JSON = T.StructType(
    [
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("val", T.DoubleType()),
        T.StructField("accn", T.StringType()),
        T.StructField("fy", T.IntegerType()),
        T.StructField("fp", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("filed", T.StringType()),
        T.StructField("frame", T.StringType()),
    ]
)
COMPANY_FACTS_JSON = T.StructType(
    [
        T.StructField("cik", T.LongType()),
        T.StructField("entityName", T.StringType()),
        T.StructField(
            "facts",
            T.MapType(
                T.StringType(),
                T.MapType(
                    T.StringType(),
                    T.StructType(
                        [
                            T.StructField("label", T.StringType()),
                            T.StructField("description", T.StringType()),
                            T.StructField("units", T.MapType(T.StringType(), T.ArrayType(FACT_ENTRY_JSON))),
                        ]
                    ),
                ),
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# A price response: the bars of one ticker.
PRICE_BARS_JSON = T.StructType(
    [
        T.StructField(
            "bars",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("date", T.StringType()),
                        *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")],
                        T.StructField("volume", T.LongType()),
                    ]
                )
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# The ticker directory document: one object keyed by the entry's ordinal.
TICKER_DIRECTORY_JSON = T.MapType(
    T.StringType(),
    T.StructType(
        [
            T.StructField("cik_str", T.LongType()),
            T.StructField("ticker", T.StringType()),
            T.StructField("title", T.StringType()),
        ]
    ),
)

TABLES: dict[str, T.StructType] = {
    "fact_entries": FACT_ENTRIES,
    "price_bars": PRICE_BARS,
    "stored_prices": STORED_PRICES,
    "stored_financials": STORED_FINANCIALS,
    "price_watermarks": PRICE_WATERMARKS,
    "applied_splits": APPLIED_SPLITS,
    "ticker_directory": TICKER_DIRECTORY,
    "companies": COMPANIES,
    "universe": UNIVERSE,
    "policy_events": POLICY_EVENTS,
}

# Tag map: (tag, metric, priority). The five revenue concepts share the metric
# Revenue; when one filer reports a period under several of them, the lowest
# priority number wins.
TAG_MAP: tuple[tuple[str, str, int], ...] = (
    ("Revenues", "Revenue", 0),
    ("RevenueFromContractWithCustomerExcludingAssessedTax", "Revenue", 1),
    ("RegulatedAndUnregulatedOperatingRevenue", "Revenue", 2),
    ("SalesRevenueGoodsNet", "Revenue", 3),
    ("SalesRevenueNet", "Revenue", 4),
    ("NetIncomeLoss", "NetIncomeLoss", 5),
)

REVENUE = "Revenue"
NET_INCOME = "NetIncomeLoss"
REVENUE_TAGS: tuple[str, ...] = tuple(t for t, m, _ in TAG_MAP if m == REVENUE)
MAPPED_TAGS: tuple[str, ...] = tuple(t for t, _, _ in TAG_MAP)

# Filing filters of the annual series.
TAXONOMY = "us-gaap"
UNIT = "USD"
ANNUAL_FORM = "10-K"
MIN_ANNUAL_DAYS = 300

# Ingestion defaults: the first price load asks for history from this day, and
# the one-off backfill covers [BACKFILL_START, BACKFILL_END).
PRICE_FLOOR = "1990-01-01"
BACKFILL_START = "1990-01-01"
BACKFILL_END = "2020-01-01"
