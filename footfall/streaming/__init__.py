"""Structured Streaming jobs that keep stored tables up to date.

Producers can deliver sessions days late, so by default late rows are never dropped and state is never evicted.
Long-running stateful jobs should set ``keep_days``; see :class:`footfall.streaming.job.StateTtl`.
"""
