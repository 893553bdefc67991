"""Column and SQL helpers for projections and aggregations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Build Columns from SQL expressions, aliased by keyword: ``named_exprs(n="count(*)")``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote a SQL identifier so that it can safely contain spaces, dots and diacritics."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def cast_to_string(name: str, data_type: str) -> Column:
    """Cast a column to string, formatting whole numbers as integers regardless of numeric type."""
    column_sql = quoted(name)
    if data_type not in ("float", "double") and not data_type.startswith("decimal"):
        return F.expr(f"string({column_sql})")
    bigint_sql = f"try_cast({column_sql} AS bigint)"
    return F.expr(
        f"if({bigint_sql} = {column_sql}, string({bigint_sql}), string({column_sql}))"
    )


def largest(columns_by_label: Mapping[str, str]) -> Column:
    """Return the label of the column with the largest value (argmax), using the first on ties."""
    values = f"array({', '.join(map(quoted, columns_by_label.values()))})"
    labels = ", ".join(map(literal, columns_by_label))
    return F.expr(f"elt(int(array_position({values}, array_max({values}))), {labels})")


def share(count_col: str, *partition_cols: str) -> Column:
    """Divide ``count_col`` by its group total. Intended for summaries with few rows per group."""
    return F.expr(
        f"{count_col} / sum({count_col}) OVER (PARTITION BY {', '.join(partition_cols)})"
    )
