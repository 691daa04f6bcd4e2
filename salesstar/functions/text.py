"""Text repair expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits; everything between
# words is kept as it is.
_RUNS = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def title_case(col: Column | str) -> Column:
    """Title-case text word by word: first character upper case, the rest lower case.

    Any character that is not a letter or digit starts a new word, so
    ``north-east`` becomes ``North-East`` and ``o'neil`` becomes ``O'Neil``
    (Spark's ``initcap`` only splits on spaces).  Spaces are not trimmed, empty
    text stays empty and NULL stays NULL.  Applying it twice equals applying it
    once.
    """
    col = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 0)

    def cap(run):
        first = F.substring(run, 1, 1)
        # Case mapping is per character: a letter whose upper case is several
        # characters (such as ß) stays as it is, which keeps the repair idempotent.
        upper = F.when(F.char_length(F.upper(first)) == 1, F.upper(first)).otherwise(first)
        return F.concat(upper, F.lower(F.substring(run, 2, 1 << 30)))

    return F.array_join(F.transform(runs, cap), "")
