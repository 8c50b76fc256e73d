"""Incremental jobs on Structured Streaming: daily totals kept current as
order lines arrive, and CSV deliveries ingested once each."""
