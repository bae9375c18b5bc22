"""DuckDB reference query for ``base_tables``."""

from lodgelens.schemas import BASE_TABLES

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
        '{field.dataType.simpleString()}' AS data_type,
        count(*) AS row_count, count(*) - count({field.name}) AS null_count
    FROM {table}"""
    for table, schema in BASE_TABLES.items()
    for ordinal, field in enumerate(schema, start=1)
)
