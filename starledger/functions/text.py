"""Text comparison keys.

By default every key and group value compares exactly (binary): case,
spaces and accents count.  ``collation_key`` is the opt-in for the source
database's case- and accent-insensitive comparison that also ignores
trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The no-break space must stay distinct from a plain space, which an
# accent-insensitive Unicode collation would fold together; it is mapped to a
# private-use character before collating.
_NO_BREAK_SPACE = "\u00a0"
_NO_BREAK_SPACE_STANDIN = "\ue000"


def collation_key(value: str | Column) -> Column:
    """A grouping key equal for values that match ignoring case, accents and trailing spaces.

    Leading and inner spaces still count; NULL stays NULL and the empty string
    is its own value.  Built on Spark's ``UNICODE_CI_AI`` collation.
    """
    c = F.col(value) if isinstance(value, str) else value
    trimmed = F.regexp_replace(c, " +$", "")
    guarded = F.translate(trimmed, _NO_BREAK_SPACE, _NO_BREAK_SPACE_STANDIN)
    return F.collate(guarded, "UNICODE_CI_AI")


def collate_keys(df, columns):
    """``df`` with each of ``columns`` compared ignoring case and accents from here on.

    The columns keep their values but carry Spark's ``UNICODE_CI_AI``
    collation, so later joins, grouping and sorting on them follow it.
    Grouping on a collated string runs as a sort-based aggregate.
    """
    return df.withColumns({c: F.collate(F.col(c), "UNICODE_CI_AI") for c in columns})
