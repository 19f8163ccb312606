"""Reading and writing the landed and stored tables."""

from fundlens.sources.tables import (
    append_rows,
    company_facts_quarantine,
    read_company_facts,
    read_price_bars,
    read_ticker_directory,
    replace_table,
    scan_table,
    table_path,
)

__all__ = [
    "append_rows",
    "company_facts_quarantine",
    "read_company_facts",
    "read_price_bars",
    "read_ticker_directory",
    "replace_table",
    "scan_table",
    "table_path",
]
