"""Text cleanup expressions.

``strip_ws`` removes Unicode white space (tabs, no-break spaces, ...) at both
ends, which Spark's ``trim`` (spaces only) does not.  ``title_case``
upper-cases the first letter of every maximal run of letters and lower-cases
the rest, so ``navi-mumbai`` gives ``Navi-Mumbai`` and ``o'neil`` gives
``O'Neil``; ``initcap`` only splits on spaces.
"""

from pyspark.sql import Column, functions as F

# Leading or trailing run of white space or Unicode separators.
_EDGE_WS = r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$"

# Alternating runs of letters and non-letters.
_LETTER_RUNS = r"\p{L}+|\P{L}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space at both ends, Unicode white space included."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def trim_lower(c) -> Column:
    """Strip white space, then lower-case."""
    return F.lower(strip_ws(c))


def title_case(c) -> Column:
    """Capitalise each run of letters: first letter upper, the rest lower."""
    pieces = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 0)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))
