"""Lists of lines, small enough to be sent to where the lines are.

Whole lines take many times more room in a shuffle than in a table.  To choose
some of them, only their keys are shuffled; the choice becomes one bit per line,
and the lines are filtered where they were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.session import run_dir
from snaplake.sources.sinks import written

_WORDS = 16
#: A longer list is not sent whole to every executor; lines and list then meet in a shuffle.
ROWS_SENT = 500_000


def listed(lines: DataFrame) -> DataFrame:
    """The list of ``lines`` (``file_path`` and ``line_no``): one row per file and 1024 neighbouring line numbers, stored."""
    word = F.expr("shiftright(line_no, 6) & 15")
    bit = F.expr("shiftleft(1L, CAST(line_no & 63 AS INT))")
    bits = F.array(*[F.coalesce(F.bit_or(F.when(word == i, bit)), F.lit(0).cast("long")) for i in range(_WORDS)])
    rows = lines.filter("line_no IS NOT NULL").groupBy("file_path", F.expr("shiftright(line_no, 10)").alias("_span")).agg(bits.alias("_bits"))
    return written(rows, run_dir(lines.sparkSession, "line-lists"))


def with_mark(lines: DataFrame, chosen: DataFrame, mark: str) -> DataFrame:
    """``lines`` with a column ``mark`` that says whether the list ``chosen`` has them."""
    if chosen.count() <= ROWS_SENT:
        chosen = F.broadcast(chosen)
    spans = lines.withColumn("_span", F.expr("shiftright(line_no, 10)"))
    has = F.expr("(shiftright(_bits[CAST(shiftright(line_no, 6) & 15 AS INT)], CAST(line_no & 63 AS INT)) & 1L) = 1L")
    return spans.join(chosen, ["file_path", "_span"], "left").withColumn(mark, F.coalesce(has, F.lit(False))).select(*lines.columns, mark)
