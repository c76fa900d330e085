"""Name normalisation for grouping spelling variants.

Spark has no Unicode compatibility normalisation built in, so the normal
form is a vectorised (Arrow-batched) pandas UDF.  It is applied to distinct
names only, never once per panel row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalized_name(c: Column) -> Column:
    """NFKC, full lower case, outer white space removed, inner runs made one space; on Arrow batches."""

    # Defined here so that it is shipped to the workers by value.
    def normalize(names: pd.Series) -> pd.Series:
        import re as re_
        import unicodedata as ud

        return names.map(lambda s: re_.sub(r"\s+", " ", ud.normalize("NFKC", s).lower()).strip(), na_action="ignore")

    return pandas_udf(normalize, StringType())(c)
