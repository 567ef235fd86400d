"""Column expressions. All run in the JVM and return null for malformed input instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. Return a Column unchanged."""
    return col(column) if isinstance(column, str) else column
