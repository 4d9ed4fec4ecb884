"""Display formats of the public pages, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label shown instead of the name of a member who asked to be hidden ("former participant").
HIDDEN_LABEL = "Ex-Teilnehmer"
# Words for true and false on the pages ("yes", "no").
YES_WORD = "ja"
NO_WORD = "nein"
# A wiki link: '[[', then the longest run without '}' that is followed by ']]', then ']]'.
WIKI_LINK_GREEDY = r"\[\[([^}]*)\]\]"
# The same with the shortest run, so '[[A]] and [[B]]' gives two links.
WIKI_LINK_LAZY = r"\[\[([^}]*?)\]\]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_date(col) -> Column:
    """'yyyy-MM-dd', or '' for null."""
    return F.coalesce(F.date_format(_c(col), "yyyy-MM-dd"), F.lit(""))


def format_time(col) -> Column:
    """24-hour 'HH:mm', or '' for null."""
    return F.coalesce(F.date_format(_c(col), "HH:mm"), F.lit(""))


def format_boolean(col) -> Column:
    """'ja' for true, 'nein' for false or null."""
    return F.when(_c(col), F.lit(YES_WORD)).otherwise(F.lit(NO_WORD))


def _replacement_literal(text: str) -> str:
    """Escape text for use inside a Java regex replacement string."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def wiki_links(col, base_url: str, greedy: bool = True) -> Column:
    """Turn '[[Target]]' into an HTML link to base_url + Target, keeping the brackets as text.

    Null stays null. With ``greedy`` (the pages' behaviour) everything from the
    first '[[' to the last ']]' without a '}' in between is one link.
    """
    pattern = WIKI_LINK_GREEDY if greedy else WIKI_LINK_LAZY
    base = _replacement_literal(base_url)
    return F.regexp_replace(_c(col), pattern, f'<a href="{base}$1">[[$1]]</a>')


def mask_name(name_col, hidden_col) -> Column:
    """The hidden label for hidden members, otherwise the name unchanged."""
    return F.when(_c(hidden_col), F.lit(HIDDEN_LABEL)).otherwise(_c(name_col))
