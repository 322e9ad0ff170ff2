"""Expected results of the replication queries, as DuckDB SQL over views named after the tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

from flatlens.markets import MARKETS, RENT, SALE, Market
from flatlens.schemas import table_schema


def _union_market_tables(query: str) -> str:
    """Union ``query`` across markets, substituting each market's table and price column for ``{table}`` and ``{price}``."""
    return " UNION ALL ".join(
        f"({query.format(table=market.table, price=market.price_column)})"
        for market in MARKETS
    )


REPLACED_COPIES = _union_market_tables("""
SELECT '{table}' AS table_name, count(*) AS source_rows, (SELECT count(*) FROM {table}_export) AS rows_before,
       count(*) AS target_rows, (SELECT CAST(count(*) AS INT) FROM (DESCRIBE {table})) AS column_count,
       CAST(coalesce(sum({price}), 0) AS DECIMAL(38, 0)) AS price_total, true AS counts_match, true AS all_match
FROM {table}""")

APPENDED_COPIES = _union_market_tables("""
SELECT '{table}' AS table_name, count(*) FILTER (added) AS source_rows, count(*) FILTER (NOT added) AS rows_before,
       count(*) AS target_rows, count(DISTINCT hash_id) AS distinct_ids, count(*) FILTER (lift) AS with_lift,
       true AS counts_match, true AS all_match
FROM (SELECT hash_id, lift, true AS added FROM {table}
      UNION ALL SELECT hash_id, lift = 1, false FROM {table}_export)""")

TABLE_PREVIEWS = _union_market_tables("""
SELECT '{table}' AS table_name, hash_id, title, {price} AS price, district, count(*) OVER () AS table_rows,
       (SELECT list(column_name) FROM (DESCRIBE {table})) AS column_names
FROM {table} ORDER BY hash_id LIMIT 3""")

DATABASE_ROWS = _union_market_tables("""
SELECT '{table}' AS table_name, hash_id, updated_at, {price} AS price, title, description, usable_area, latitude,
       lift, tags
FROM {table}""")

JSON_RECORDS = _union_market_tables("""
SELECT '{table}' AS table_name, hash_id, title, {price} AS price, usable_area, tags,
       strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%g') AS updated_at_text,
       (SELECT CAST(count(*) AS INT) FROM (DESCRIBE {table})) AS member_count
FROM {table}""")

_AUDITS = _union_market_tables(
    """
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS source_rows,
       (SELECT count(*) FROM {table}_export) AS copy_rows,
       (SELECT count(*) FROM {table}_export WHERE hash_id IS NULL) AS null_id_rows,
       (SELECT count(*) FROM {table} ANTI JOIN {table}_export USING (hash_id)) AS missing_ids,
       (SELECT count(DISTINCT hash_id) FROM {table}_export ANTI JOIN {table} USING (hash_id)) AS extra_ids,
       (SELECT count(hash_id) FROM (SELECT hash_id FROM {table}_export GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM {table} s SEMI JOIN {table}_export USING (hash_id)
        ANTI JOIN {table}_export c ON c.hash_id = s.hash_id AND c.updated_at >= s.updated_at) AS stale_ids"""
)

EXPORT_AUDITS = f"""
SELECT table_name, source_rows, copy_rows, source_rows = copy_rows AS counts_match,
       bool_and(source_rows = copy_rows) OVER () AS all_match, * EXCLUDE (table_name, source_rows, copy_rows)
FROM ({_AUDITS})"""


def _conformed_column(name: str, target_type: DataType) -> str:
    text = f"CAST({name} AS VARCHAR)"
    match target_type:
        case DecimalType():
            is_decimal = rf"regexp_full_match(trim({text}), '-?[0-9]+(\.[0-9]+)?')"
            return f"CASE WHEN {is_decimal} THEN TRY_CAST({text} AS {target_type.simpleString()}) END"
        case IntegralType():
            is_integer = rf"regexp_full_match(trim({text}), '-?[0-9]+(\.0+)?')"
            return f"CASE WHEN {is_integer} THEN TRY_CAST({text} AS {target_type.simpleString()}) END"
        case BooleanType():
            return f"CASE WHEN lower({text}) IN ('1', '0', 'true', 'false') THEN CAST({text} AS BOOLEAN) END"
        case ArrayType():
            json = f"CASE WHEN json_valid({name}) THEN {name} END"
            is_string_array = f"json_type({json}) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type({json}, '$[*]'))"
            return f"CASE WHEN {is_string_array} THEN json_extract_string({json}, '$[*]') END"
        case TimestampNTZType():
            return f"coalesce({name}, TIMESTAMP '2025-08-01 00:00:00')"
    return "coalesce(currency, 'CZK')" if name == "currency" else name


def _conformed(market: Market) -> str:
    columns = ",\n".join(
        f"{_conformed_column(field.name, field.dataType)} AS {field.name}"
        for field in table_schema(market)
    )
    return f"SELECT {columns} FROM {market.table}_export"


CONFORMED_FLATS = _conformed(SALE)

CONFORMED_RENTALS = _conformed(RENT)
