"""Text expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array_join, format_string, translate, trim

from tillroll.functions import ColumnOrName


def normalize_ascii(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def format_label(template: str, key: ColumnOrName) -> Column:
    """Substitute ``key`` for the ``%d`` placeholder in ``template``."""
    return format_string(template, key)


def format_id_list(ids: Column) -> Column:
    """Format an array of IDs as a comma-separated string."""
    return array_join(ids.cast("array<string>"), ",")
