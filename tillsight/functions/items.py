"""Item keys: one spelling-independent key per product name.

Till operators type names with stray spaces, in other case, or with
accents decomposed (NFD).  The key strips surrounding white space, applies
full Unicode case folding and recomposes to NFC.  Spark has neither case
folding nor Unicode normalisation, so the key is an Arrow-batched pandas
function; callers apply it to distinct names, never to every sale line.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalise_name(name: str | None) -> str | None:
    """The key of one name; null for a null name or one that is empty once stripped."""
    if name is None:
        return None
    key = unicodedata.normalize("NFC", name.strip().casefold())
    return key or None


@F.pandas_udf(StringType())
def _item_key_batch(names: pd.Series) -> pd.Series:
    return pd.Series([normalise_name(n) if isinstance(n, str) else None for n in names],
                     dtype=object)


def item_key(item: str | Column = "item") -> Column:
    """Column expression for the item key (see module docstring)."""
    return _item_key_batch(F.col(item) if isinstance(item, str) else item)
