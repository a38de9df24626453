"""Structured Streaming jobs that incrementally update a store as files arrive.

The jobs use no watermarks because they must process late data: backfilled bars, amendments and
index changes recorded years later. The store's final contents are independent of batch boundaries,
arrival order and restarts. Each function returns a ``DataStreamWriter``; the caller sets a trigger
and starts it. A store supports only one writer at a time, so its streams must run sequentially.
"""
