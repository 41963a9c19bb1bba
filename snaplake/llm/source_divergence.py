"""How far the wording of sources lies apart, language by language.

Terms are runs of letters; only A to Z are lower-cased.  Each language keeps the
terms that at least ``LEAST_DOCUMENTS`` of its documents hold.  A source's texts in a
language form a group, and a term's share in a group is smoothed and counted in
billionths, so that all figures are exact whole numbers.

``CountVectorizer`` learns the kept terms and turns every document into an exact
sparse vector of counts.  A term carries its language, so one vectorizer serves all
languages.  The vectors are added up by group.  Two groups then differ by what
each has alone, which follows from how often each share occurs in a group, and by
a correction for terms that both have; terms that neither has are never visited.

The vectorizer holds its vocabulary on the driver and in every executor.  It is
therefore fitted in slices, dealt by a hash of the terms, of which none has more
than about ``TERMS_A_SLICE`` terms; together the slices keep every term.

A null text, language or source counts as empty.  Repeated rows count as often as
they occur.  A group without terms still has its place; where a language keeps no
term, all of its groups are 0 apart.  An empty table gives no rows.  Extra columns
are ignored.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.tables import stored, table
from snaplake.session import run_dir

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
#: Terms a vectorizer may meet; what it keeps of them takes at most a few hundred MB.
TERMS_A_SLICE = 4_000_000
#: Added to every count before shares are taken.
SMOOTHING = 5
GROUP = ["lang", "source"]
# Stands between a language and a term.
MARK = "\t"
_GAP = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_NOT_SMALL = r"[^\x00-\x7F&&[^\p{Ll}]]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# How Spark stores a vector.
_VECTOR = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def entries_of(text: Column, lang: Column) -> Column:
    """The terms of a text in order, each behind its language, in one string."""
    # Lower-casing everything is faster, and the same where all other letters are small already.
    small = F.when(text.rlike(_NOT_SMALL), F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(small, F.lit(""))), _GAP, F.concat(F.lit(" "), F.hex(lang), F.lit(MARK)))


def _vocabulary(spark: SparkSession, entries: list[str]) -> DataFrame:
    """``index``, ``lang`` and ``term`` of a vectorizer's vocabulary."""
    rows = spark.createDataFrame(pa.table({"index": pa.array(range(len(entries)), pa.int32()), "entry": pa.array(entries, pa.string())}))
    lang, term = F.split_part("entry", F.lit(MARK), F.lit(1)), F.split_part("entry", F.lit(MARK), F.lit(2))
    return rows.select("index", F.decode(F.unhex(lang), "UTF-8").alias("lang"), term.alias("term"))


def group_counts(docs: DataFrame, least: int = LEAST_DOCUMENTS, slice_size: int = TERMS_A_SLICE) -> tuple[DataFrame, DataFrame]:
    """Kept terms (``lang``, ``term``), and their counts (``n``) in each group that has them."""
    spark = docs.sparkSession
    # Kept as whole strings, so that no more of a long text is unpacked than one row at a time.
    joined = stored(docs.select(*GROUP, entries_of(F.col("text"), F.col("lang")).alias("entries")), "terms")
    no_term = F.concat(F.hex("lang"), F.lit(MARK))
    entries = joined.withColumn("entries", F.array_remove(F.array_remove(F.split("entries", " "), ""), no_term))
    met = entries.select(F.explode("entries").alias("entry")).agg(F.approx_count_distinct("entry")).first()[0]
    slices = -(-met // slice_size)
    kept, counts = [], []
    for i in range(slices):
        part = entries if slices == 1 else entries.withColumn("entries", F.filter("entries", lambda t: F.pmod(F.xxhash64(t), F.lit(slices)) == i))
        try:
            model = CountVectorizer(inputCol="entries", outputCol="counts", minDF=float(least), vocabSize=2**31 - 1).fit(part)
        except IllegalArgumentException:
            # Raised when no term is common enough.
            continue
        vocabulary = stored(_vocabulary(spark, model.vocabulary), "vocabulary")
        path = run_dir(spark, "term-vectors")
        model.transform(part).select(*GROUP, "counts").write.parquet(path)
        cells = spark.read.schema(f"lang string, source string, counts {_VECTOR}").parquet(path)
        cells = cells.select(*GROUP, F.explode(F.arrays_zip("counts.indices", "counts.values")).alias("cell"))
        sums = cells.groupBy(*GROUP, F.col("cell.indices").alias("index")).agg(F.sum(F.col("cell.values").cast("long")).alias("n"))
        kept.append(vocabulary.select("lang", "term"))
        counts.append(sums.join(vocabulary.drop("lang"), "index").select(*GROUP, "term", "n"))
    if not kept:
        none = docs.select(*GROUP, F.col("lang").alias("term"), F.lit(0).cast("long").alias("n")).limit(0)
        return none.select("lang", "term"), none
    return reduce(DataFrame.union, kept), reduce(DataFrame.union, counts)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A count's smoothed share in billionths, rounded down, plus one; null where no term is kept."""
    part = F.lit(1_000_000_000).cast("decimal(10)") * (count + SMOOTHING).cast("decimal(20)")
    whole = (total + SMOOTHING * terms).cast("decimal(20)")
    return F.when(terms > 0, F.call_function("div", part, F.when(terms > 0, whole)) + 1)


def _pairs(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """Summed differences of shares of every two groups of a language, in both directions."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"), F.col("found").alias("other_found"))
    both = groups.join(other, "lang").where("source <> item")
    # What a group's own terms differ by where the other group has none of them: equal shares are taken together.
    shares = cells.groupBy(*GROUP, "share").agg(F.count("*").alias("terms"))
    alone = shares.join(both.select(*GROUP, "item", "other_absent"), GROUP)
    alone = alone.groupBy(*GROUP, "item").agg(F.sum(F.abs(F.col("share") - F.col("other_absent")) * F.col("terms")).alias("alone"))
    # Terms of both groups were counted on either side; this puts them right.
    left, right = (cells.select("lang", "term", *[F.col(c).alias(f"{side}_{c}") for c in ("source", "share", "absent")]) for side in "lr")
    shared = left.join(right, ["lang", "term"]).where("l_source < r_source")
    apart = F.expr("abs(l_share - r_share) - abs(l_share - r_absent) - abs(l_absent - r_share) + abs(l_absent - r_absent)")
    shared = shared.groupBy("lang", "l_source", "r_source").agg(F.sum(apart).alias("shared"))

    small, large = F.least("source", "item"), F.greatest("source", "item")
    found = both.join(alone, [*GROUP, "item"], "left").withColumns({"l_source": small, "r_source": large})
    back = alone.select("lang", F.col("source").alias("item"), F.col("item").alias("source"), F.col("alone").alias("back"))
    found = found.join(back, [*GROUP, "item"], "left").join(shared, ["lang", "l_source", "r_source"], "left")
    neither = F.expr("(terms - found - other_found) * abs(absent - other_absent)")
    value = sum((F.coalesce(c, F.lit(0)) for c in (F.col("alone"), F.col("back"), F.col("shared"))), F.coalesce(neither, F.lit(0)))
    return found.select(*GROUP, F.lit("pair").alias("part"), "item", value.cast("long").alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, slice_size: int = TERMS_A_SLICE) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``docs`` has ``text``, ``lang`` and ``source``.  Rows of part ``pair`` name every
    other source with the summed difference of shares; rows of part ``term`` name up
    to ``top`` terms whose share most exceeds that in the whole language.  ``rank``
    counts from 1 within a group and part, largest value first, ties by item.
    """
    docs = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in GROUP])
    vocabulary, counts = group_counts(docs, least, slice_size)
    counts = stored(counts, "group-counts")
    terms = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"), F.count("*").alias("found"))
    groups = docs.select(*GROUP).distinct().join(terms, "lang", "left").join(totals, GROUP, "left").na.fill(0, ["terms", "total", "found"])
    groups = stored(groups.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))), "groups")
    cells = counts.join(groups.drop("found"), GROUP).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    cells = stored(cells.select(*GROUP, "term", "share", "absent", "n"), "shares")

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    spoken = cells.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(whole, "lang")
    spoken = spoken.select("lang", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("usual"))
    marks = cells.join(spoken, ["lang", "term"]).where("share > usual")
    marks = marks.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    return _pairs(groups, cells).withColumn("rank", rank).unionByName(marks.withColumn("rank", rank).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances between sources and their marking terms over all documents."""
    return source_divergence(table(spark, source_dir, "documents"))
