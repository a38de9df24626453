"""Extract index change tables from downloaded web pages.

Tables are identified by their headers rather than their position, because page layouts change.
Python is used only to parse HTML into a grid of cells; columns are mapped and cleaned in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from asknown.functions.text import collapse_spaces
from asknown.shipping import ship_package
from asknown.sources.html_grid import GRID_SCHEMA, change_grids

# Maps each output column to a predicate on the header text. The first matching rule applies.
COLUMN_RULES = {
    "date_text": "name LIKE '%date%'",
    "ticker_added": "name LIKE '%added%' AND name LIKE '%ticker%'",
    "name_added": "name LIKE '%added%' AND name LIKE ANY ('%security%', '%name%')",
    "ticker_removed": "name LIKE '%removed%' AND name LIKE '%ticker%'",
    "name_removed": "name LIKE '%removed%' AND name LIKE ANY ('%security%', '%name%')",
}


def extract_change_tables(documents: DataFrame) -> DataFrame:
    """Extract the change table rows from each ``changes_page`` document, numbered from 1.

    A page that cannot be parsed, or has no change table with a date column, produces one ``failed``
    row numbered 0, so that it cannot be mistaken for an index that never changed.
    """
    ship_package(documents.sparkSession)
    pages = documents.where("kind = 'changes_page'").select("doc_id", "body")
    # Repartition first: parsing costs far more than a shuffle, and pages are often concentrated in
    # a few large row groups.
    num_partitions = max(
        pages.rdd.getNumPartitions(), pages.sparkSession.sparkContext.defaultParallelism
    )
    grids = pages.repartition(num_partitions, "doc_id").mapInPandas(
        change_grids, GRID_SCHEMA
    )

    when_clauses = " ".join(
        f"WHEN {rule} THEN '{column}'" for column, rule in COLUMN_RULES.items()
    )
    mapped_grids = grids.selectExpr(
        "doc_id", f"transform(names, name -> CASE {when_clauses} END) roles", "rows"
    )
    validated_grids = mapped_grids.withColumn(
        "failed", expr("array_contains(roles, 'date_text') IS NOT TRUE")
    )
    rows = validated_grids.where("failed OR size(rows) > 0").selectExpr(
        "doc_id",
        "failed",
        "roles",
        "posexplode_outer(if(failed, NULL, rows)) AS (place, cells)",
    )
    output_columns = (
        collapse_spaces(f"get(cells, int(array_position(roles, '{name}')) - 1)").alias(
            name
        )
        for name in COLUMN_RULES
    )
    return rows.select(
        "doc_id", expr("nvl(place + 1, 0) AS row_no"), "failed", *output_columns
    )
