"""String cleaning expressions, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a value: the Latin-1 whitespace set
# (U+0009-000D, U+001C-0020, U+0085 and the no-break space U+00A0).
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# A position where a run of letters starts right after a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove the whitespace set from both ends (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def title_case(c: Column | str) -> Column:
    """Capitalise every run of letters: first letter upper case, the rest lower.

    Unlike ``initcap``, a run starts after any non-letter, so ``MARY'S-EAST``
    becomes ``Mary'S-East`` and ``NJ`` becomes ``Nj``.
    """
    pieces = F.split(_col(c), _WORD_START)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(cased, "")


def strip_title(c: Column | str) -> Column:
    """Strip, then title-case."""
    return title_case(strip_whitespace(c))


def canonical_id(c: Column | str, width: int = 6) -> Column:
    """Strip an identifier and left-pad it with zeros to ``width``; never cut.

    Returns NULL when nothing is left after stripping, so that a missing id
    never pools unrelated rows under a made-up key.
    """
    s = strip_whitespace(c)
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
        .when(F.length(s) >= width, s)
        .otherwise(F.lpad(s, width, "0"))
    )


def normalize_name(c: Column | str) -> Column:
    """Normalise a header field into a column name.

    Leading and trailing whitespace is removed, letters are lower-cased and
    every space and ``/`` becomes ``_``; hyphens and other characters stay.
    """
    return F.translate(F.lower(strip_whitespace(c)), " /", "__")


def normalize_name_py(name: str) -> str:
    """Python twin of :func:`normalize_name`, for column names known on the driver."""
    return name.strip(WHITESPACE).lower().replace(" ", "_").replace("/", "_")


def unquote(c: Column | str) -> Column:
    """Remove one pair of surrounding double quotes, if present."""
    return F.regexp_replace(_col(c), r'^"(.*)"$', "$1")


def split_header(c: Column | str) -> Column:
    """Split a comma-separated header line into its fields, quotes removed."""
    return F.transform(F.split(_col(c), ","), unquote)


def file_name(path: Column | str) -> Column:
    """Last element of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def parent_path(path: Column | str) -> Column:
    """Everything before the last slash of a path."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def table_name_from_file(name: Column | str) -> Column:
    """A file name as a table name: ``.csv`` removed, ``-`` and spaces to ``_``, lower case."""
    return F.lower(F.translate(F.regexp_replace(_col(name), r"\.csv$", ""), "- ", "__"))
