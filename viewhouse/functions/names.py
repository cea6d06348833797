"""Page and project names: canonical titles and URL path encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def canonical_title(name: Column) -> Column:
    """Title as stored: outer white space removed, each space an underscore.

    Case, accents and script are kept exactly.
    """
    return F.translate(F.regexp_replace(name, _EDGE_SPACE, ""), " ", "_")


def has_blank_edges(name: Column) -> Column:
    """True when the text starts or ends with white space."""
    return name.rlike(r"^\s|\s$")


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 bytes with upper-case hex, keeping A-Z a-z 0-9 - _ . ~.

    Spark's url_encode follows HTML form rules, so three of its outputs are
    put right: a space becomes %20 instead of '+', '*' is escaped and '~' kept.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
