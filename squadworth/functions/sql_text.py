"""Helpers for rendering SQL identifiers and literals.

Expressions over all 30 features are passed to Spark as a single SQL string, because building them
with the Column API costs one JVM call per operator.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Render ``value`` as a SQL double constant with no loss of precision."""
    return f"double('{float(value)!r}')"


def string(value: str) -> str:
    """Render ``value`` as a SQL string constant. It is hex-encoded, so arbitrary text needs no escaping."""
    return f"string(X'{value.encode().hex()}')"
