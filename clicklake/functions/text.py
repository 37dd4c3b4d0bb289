"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(col) -> Column:
    """Surrounding spaces removed; text that is then empty becomes NULL."""
    trimmed = F.trim(col if isinstance(col, Column) else F.col(col))
    return F.when(trimmed != "", trimmed)


def is_blank(col) -> Column:
    """True when the text is NULL or holds nothing but spaces."""
    c = col if isinstance(col, Column) else F.col(col)
    return c.isNull() | (F.trim(c) == "")
