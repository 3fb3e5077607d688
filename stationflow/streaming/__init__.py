"""Streaming queries that keep a workspace's tables up to date.

A backfill delivers decades-old data out of order, so no stream has a watermark and late data is never
dropped. Every sink overwrites by key, so replaying a micro-batch after a restart is idempotent.
"""
