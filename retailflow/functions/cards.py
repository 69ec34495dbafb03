"""Card number redaction.

A card is split on ``-`` after dropping trailing empty groups.  With fewer
than four groups the whole number becomes ``xxxx``; otherwise it becomes
``xxxx-xxxx-xxxx-`` followed by the fourth group exactly as written (inner
empty groups count, later groups are dropped).  Masking a masked card gives
the same text, and no output holds more than the fourth group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement text for the first three groups, and for cards that cannot be
# split into four groups.
MASK_PREFIX = "xxxx-xxxx-xxxx-"
MASK_ALL = "xxxx"


def mask_card(card: Column | str) -> Column:
    """Masked form of a card column; null stays null."""
    c = F.col(card) if isinstance(card, str) else card
    groups = F.split(F.regexp_replace(c, "-+\\z", ""), "-")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.size(groups) >= 4, F.concat(F.lit(MASK_PREFIX), F.get(groups, 3)))
        .otherwise(F.lit(MASK_ALL))
    )
