"""Structured Streaming jobs.

Bar corrections can arrive years late, so any watermark would drop rows. Unbounded state is
therefore kept in persistent tables instead of Spark's state store. Every update to these tables
is atomic and idempotent, so Spark can safely replay a micro-batch after a restart.
"""
