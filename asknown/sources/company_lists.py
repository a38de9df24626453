"""Parse downloaded company lists: JSON objects with a company ID, ticker and title per entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    from_json,
    size,
    to_json,
    transform,
    transform_values,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepts a string of digits, or an integer-valued JSON number in any notation.
_CIK_SQL = r"""CASE
    WHEN texts.cik_str RLIKE r'^[0-9]+\z' THEN try_cast(texts.cik_str AS bigint)
    WHEN numbers.cik_str IS NOT NULL AND exact % 1 = 0 THEN try_cast(exact AS bigint) END"""


def parse_company_entries(documents: DataFrame) -> DataFrame:
    """Parse each ``company_map`` document into one row per entry, numbered in document order.

    An entry without a valid ID has a null ``cik``. A document that is not exactly one complete JSON
    object produces a single row whose ``position`` is also null.
    """
    # Extract entries as JSON text and parse them separately, so a bad entry cannot affect others.
    # Only variants distinguish an object from a string containing its JSON, but they reject
    # duplicate keys, so fall back to strings.
    variant_entries = transform_values(
        _parse_body_as_map("variant"), lambda _, entry: to_json(entry)
    )
    entries = (
        documents.where("kind = 'company_map'")
        .select(
            "doc_id",
            "fetched_on",
            coalesce(variant_entries, _parse_body_as_map("string")).alias("object"),
        )
        .selectExpr("*", "object IS NULL AS unreadable")
        .selectExpr(
            "* EXCEPT (object)", "posexplode_outer(object) AS (position, key, member)"
        )
        .where("unreadable OR position IS NOT NULL")
    )
    parsed_entries = entries.selectExpr(
        "*",
        "from_json(member, 'cik_str string, ticker string, title string') AS texts",
        "from_json(member, 'cik_str double') AS numbers",
        "try_cast(texts.cik_str AS decimal(38, 18)) AS exact",
    )
    return parsed_entries.selectExpr(
        "doc_id",
        "position",
        "fetched_on",
        f"{_CIK_SQL} AS cik",
        "texts.ticker",
        "texts.title",
    )


def filter_valid_listings(entries: DataFrame) -> DataFrame:
    """Return the entries with a valid company ID."""
    return entries.where("cik IS NOT NULL")


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``position`` and ``problem`` for rows ``filter_valid_listings`` drops."""
    problem_sql = (
        "nvl2(position, 'no usable company id', 'not a JSON object') AS problem"
    )
    return entries.where("cik IS NULL").selectExpr("doc_id", "position", problem_sql)


def _parse_body_as_map(value_type: str) -> Column:
    """Parse ``body`` as a map, returning null unless it is exactly one JSON object."""
    # from_json ignores anything after the first value. Wrapping the body in an array with a
    # sentinel last element makes trailing text either a syntax error or a change in array length.
    wrapped = expr("concat('[', body, ', null]')")
    parsed = array(
        from_json(wrapped, f"array<map<string, {value_type}>>", _STRICT_JSON_OPTIONS)
    )
    return transform(
        parsed, lambda values: when((size(values) == 2) & values[1].isNull(), values[0])
    )[0]
