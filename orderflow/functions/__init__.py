"""Column expressions that run in the JVM, independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column name or Column to a Column, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column
