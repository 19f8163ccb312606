"""fundlens: company filings and daily prices as Spark DataFrame jobs.

The package turns company-facts filing entries into one clean annual series per
company and metric, loads landed price bars and filings incrementally, answers
fundamentals, price and event-study questions, and audits the stored tables.
Every operator is a ``DataFrame -> DataFrame`` function; only ``sources``,
``plans`` and ``streaming`` touch storage.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming", "jobs"]
