"""Canonical keys for player and team names.

Feeds spell one player in several ways: other case, extra spaces, composed
or decomposed accents. The key folds those away. Names are few compared with
balls, so callers compute keys on distinct spellings only.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's code with its tasks, so Python workers can run name keys
# without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Placeholder names the producer uses when the feed names nobody.
PLACEHOLDER_NAMES = ("Unknown Batter", "Unknown Bowler")

_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def fold_name(name: str | None, compose: bool = True) -> str | None:
    """NFC (optional), case-fold, trim and collapse inner white space."""
    if name is None:
        return None
    if compose:
        name = unicodedata.normalize("NFC", name)
    return " ".join(name.casefold().split())


@pandas_udf(StringType())
def player_key(names: pd.Series) -> pd.Series:
    """Player name key: NFC, case-folded, white space trimmed and collapsed."""
    return names.map(lambda s: fold_name(s, True), na_action="ignore")


@pandas_udf(StringType())
def team_key(names: pd.Series) -> pd.Series:
    """Team name key: case-folded, white space trimmed and collapsed."""
    return names.map(lambda s: fold_name(s, False), na_action="ignore")


def strip_spaces(c: Column | str) -> Column:
    """Trim any Unicode white space at both ends (Spark's trim removes only ' ')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_format(c: Column | str) -> Column:
    """Match format trimmed and upper-cased, with T20I as T20 and ONE-DAY as ODI."""
    u = F.upper(strip_spaces(c))
    return F.when(u == F.lit("T20I"), F.lit("T20")).when(u == F.lit("ONE-DAY"), F.lit("ODI")).otherwise(u)
