"""Text normalisation for categorical columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends before lower-casing: space (U+0020) and
# no-break space (U+00A0).  Tabs and inner characters are kept on purpose.
TRIM_CHARACTERS = " \u00a0"


def normalise(col: Column | str) -> Column:
    """Lower-case after removing leading and trailing spaces and no-break spaces.

    NULL stays NULL; ``' Organic '`` and ``'ORGANIC'`` both become ``'organic'`` while
    ``'organic\\t'`` stays distinct.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(TRIM_CHARACTERS)))
