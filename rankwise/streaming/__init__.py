"""Structured Streaming versions of the ingest and running reports.

sales_stream  current-sales ingest, seller totals, daily region totals, sale trend
staff_stream  staff change feed applied to the staff master
common        stream sources, idempotent per-batch writes, running until drained
"""
