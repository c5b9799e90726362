"""Structured Streaming jobs: relay totals, leaderboards, pushes and their entry points.

Micro-batches are logical: every row carries the ``batch_id`` of the
two-second interval it arrived in, and every job gives the same result
however a trigger groups those batches.  In production one trigger holds one
batch; a backfill from landed files may hold many.
"""
