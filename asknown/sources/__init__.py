"""Readers that parse downloaded files into typed DataFrames. Downloading is left to the caller."""
