"""Row-level column expressions, evaluated natively in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def explode_literals(values, element_type: str = "int") -> Column:
    """Explode a small list of literals, producing one row per value for each input row."""
    return explode(lit(list(values)).cast(f"array<{element_type}>"))
