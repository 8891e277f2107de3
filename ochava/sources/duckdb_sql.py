"""DuckDB SQL for parsing a raw CSV line into fields."""

CSV_FIELDS_SQL = """
list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ''))
"""
