"""Data quality audits that detect where bad or misused data would bias a backtest."""
