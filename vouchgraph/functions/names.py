"""How the project compares member names.

The project's own tables compare names ignoring case, accents and trailing
blanks (leading and inner blanks count). We express that with Spark's ICU
collation ``UNICODE_CI_AI_RTRIM`` instead of a hand-made folding function, so
equality joins, grouping and ordering on names stay JVM-side and hash
partitioned. The directory compares names byte for byte and uses plain
strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation for equality of project names: case, accents and trailing blanks ignored.
NAME_EQUALITY = "UNICODE_CI_AI_RTRIM"
# Collation for ordering names on pages: case, accents and trailing blanks ignored.
NAME_ORDER = NAME_EQUALITY


def name_key(col) -> Column:
    """Key under which two project names are equal (use in joins and groupBy)."""
    return F.collate(F.col(col) if isinstance(col, str) else col, NAME_EQUALITY)


def name_sort_key(col) -> Column:
    """Key that orders names ignoring case, accents and trailing blanks."""
    return F.collate(F.col(col) if isinstance(col, str) else col, NAME_ORDER)
