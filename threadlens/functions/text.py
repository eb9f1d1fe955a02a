"""String column expressions used by the snapshot, staging and scoring steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that staging deletes from bodies and word lists: the square
# brackets and apostrophe of a one-item list wrapper such as ['text'].
LIST_WRAPPER_CHARS = "[]'"

# Bodies the forum shows in place of content that was deleted or removed.
REMOVED_BODIES = ("[deleted]", "[removed]")

# White space as collapsed by body normalization.
WHITE_SPACE_RUN = r"[\t\n\x0B\f\r ]+"


def strip_commas(c: Column) -> Column:
    """Delete every comma, as a run snapshot does to bodies before scoring."""
    return F.replace(c, F.lit(","), F.lit(""))


def strip_list_chars(c: Column) -> Column:
    """Delete every '[', ']' and apostrophe anywhere in the value."""
    return F.translate(c, LIST_WRAPPER_CHARS, "")


def unwrap_list_text(c: Column) -> Column:
    """Undo a one-item list wrapper around a stored body.

    ``['x']`` gives x with each backslash-apostrophe turned into an apostrophe,
    ``["x"]`` gives x, and any other value is returned as is.
    """
    long_enough = F.length(c) >= 4
    single = long_enough & c.startswith("['") & c.endswith("']")
    double = long_enough & c.startswith('["') & c.endswith('"]')
    inner = c.substr(F.lit(3), F.length(c) - 4)
    return (
        F.when(single, F.replace(inner, F.lit("\\'"), F.lit("'")))
        .when(double, inner)
        .otherwise(c)
    )


def normalize_body(c: Column) -> Column:
    """Lower-case, collapse every run of white space to one space, then trim."""
    return F.trim(F.regexp_replace(F.lower(c), WHITE_SPACE_RUN, " "))


def is_removed_body(c: Column) -> Column:
    return c.isin(*REMOVED_BODIES)


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL: between '://' and the next '/', ':' or end."""
    return F.lower(F.regexp_extract(url, r"://([^/:]*)", 1))
