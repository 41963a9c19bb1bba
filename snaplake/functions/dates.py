"""Date expressions for release folders and measurement periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_date(folder_name: Column | str, prefix: str = "hospitals") -> Column:
    """``<prefix>_MM_YYYY`` to the first day of that month; NULL unless MM is 01-12
    and YYYY has four digits."""
    name = _col(folder_name)
    pattern = rf"^{prefix}_(0[1-9]|1[0-2])_([0-9]{{4}})$"
    month = F.regexp_extract(name, pattern, 1)
    year = F.regexp_extract(name, pattern, 2)
    return F.when(name.rlike(pattern), F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def is_release_folder(folder_name: Column | str, prefix: str = "hospitals") -> Column:
    """Folder names that start with ``<prefix>_`` and split on ``_`` into exactly three parts."""
    name = _col(folder_name)
    return name.startswith(f"{prefix}_") & (F.size(F.split(name, "_")) == 3)


def parse_mdy(c: Column | str) -> Column:
    """Parse ``MM/DD/YYYY`` text; anything else gives NULL."""
    return F.try_to_date(_col(c), "MM/dd/yyyy")
