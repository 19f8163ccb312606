"""Jobs that write: the daily refresh, the backfill and the full rebuild,
plus the dashboard, which computes all of its panels from one selection."""
