"""Backtests and models built on strict snapshots to avoid lookahead bias."""
