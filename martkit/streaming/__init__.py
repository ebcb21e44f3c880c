"""Structured Streaming jobs: an upserted order-state table and hourly page-view counts."""
