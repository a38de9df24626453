"""Summary logging for DataFrames of findings, regardless of size."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

MAX_LOGGED_EXAMPLES = 20


def log_findings(
    logger: logging.Logger, description: str, findings: DataFrame, level=logging.WARNING
) -> int:
    """Log the number of findings, if any, with a few example rows, and return the count."""
    examples = findings.take(MAX_LOGGED_EXAMPLES)
    total = findings.count() if len(examples) == MAX_LOGGED_EXAMPLES else len(examples)
    if total:
        preview = "; ".join(", ".join(map(str, row)) for row in examples)
        logger.log(
            level,
            "%d %s: %s%s",
            total,
            description,
            preview,
            "; ..." if total > len(examples) else "",
        )
    return total
