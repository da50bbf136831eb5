"""Structured Streaming jobs: file ingest, first-arrival dedupe, latest-wins upsert, windowed totals, alerts."""
