"""Structured Streaming jobs that incrementally update tables and reports as trips arrive.

Trips can arrive months late or with outlier timestamps, so no job sets a watermark: results match
the batch results regardless of arrival order. State consists of aggregates, bounded by the date
range and the number of routes. Only deduplication tracks every trip, using its output as state.
"""
