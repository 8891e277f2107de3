"""Quoting and escaping of SQL literals."""


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, preventing ``${...}`` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"
