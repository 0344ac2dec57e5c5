"""Label clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_label(col: Column | str) -> Column:
    """Trim surrounding white space and lower-case, so 'Albiflora ' equals 'albiflora'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(" \t\n\r\f\v")))
