"""Member reports as the interactive tables present them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vouchgraph.functions.display import mask_name
from vouchgraph.functions.names import name_sort_key
from vouchgraph.operators.degrees import user_directory
from vouchgraph.operators.ranking import with_position


def sort_report(users: DataFrame, confirmations: DataFrame,
                by: Sequence[tuple[str, bool]] = (("display_name", False),)) -> DataFrame:
    """The member list with hidden members shown under the hidden label, sorted by chosen columns.

    ``by`` lists columns of the member list or ``display_name``, each with whether it descends.
    Texts compare trimmed and lower-cased. Nulls come last in either direction, and so do masked
    names among the display names. Equal keys keep the list's own order (name ignoring case,
    accents and trailing blanks, then id). Counts of received confirmations leave hidden givers out.
    """
    report = user_directory(users, confirmations, show_hidden=True, show_banned=False, count_hidden=False)
    shown = report.withColumn("display_name", mask_name("user_name", "is_hidden"))
    texts = {f.name for f in shown.schema if isinstance(f.dataType, StringType)}
    order = []
    for name, descending in by:
        key = F.lower(F.trim(name)) if name in texts else F.col(name)
        if name == "display_name":
            order.append(F.col("is_hidden").asc())
        order.append(key.desc_nulls_last() if descending else key.asc_nulls_last())
    ranked = with_position(shown, *order, name_sort_key("user_name").asc(), F.col("user_id").asc())
    return ranked.select("position", "user_id", "display_name", "received_count")
