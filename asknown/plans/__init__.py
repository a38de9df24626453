"""Batch jobs that compose sources and operators and write to the store.

Jobs that take a ``DraftRelease`` are published together with the caller's other writes to that
draft. Jobs that take a ``Store`` publish their own releases. All jobs are idempotent.
"""
