"""Near-duplicate documents by bottom-k sketches.

A document is the set of its runs of words.  One hash function orders all
runs; the k smallest values of a set are its sketch.  Documents that retain
the same value stand in that value's inverted list.  Two sets whose Jaccard
similarity reaches the threshold share a known number of retained values, so
each document is listed only under its rarest ones, as many as it takes for
such a pair to meet.  Values that many documents hold by chance, from a common
phrase, are thereby left out without losing a pair.

The members of a list are compared with its leaders: the members with the
fewest values of their own, nearest to what the group has in common.  A short
list leads itself, so every pair in it is compared.  Overlaps of sketches
filter the pairs, and the exact similarity of the full sets decides.

That joins most of a long list into one component.  Its members outside that
component then lead in turn, a few at first, until all have joined it or led.
Two members that never met are therefore in one component already, and no link
within a list is lost.

Documents with equal sets are one node from the start.  Texts without words
have no set and are linked with nothing.  Rows that repeat an id count as one
document with several texts: each row is returned, all with one component.
When copies are removed, such rows are judged by their own texts, so no text is
lost.  Rows without an id keep their text, get no component and are kept.  An
empty table gives an empty result.  Extra columns are left alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.components import components
from snaplake.llm.tables import free_name, stored, table
from snaplake.llm.word_hashes import blocks, hash_words, run_hashes

SKETCH = 32
LEADERS = 32
#: Of the members still apart, one in this many leads before the others do, and so on among those.
FEWER = 16
#: Members of a long list that are compared at once, on either side.
TILE = 512
#: Values that full sets are compared on at once.
COLUMNS = 4096
#: Two sets with a similarity of 0.8 share fewer of their 32 smallest values about once in a million pairs.
SHARED = 15
#: Bytes of each hash that full sets are compared by.
SET_BYTES = 5


def shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    done = 0
    for block in blocks(batch, "text"):
        words = hash_words(block.column("text"), lower=True)
        runs = run_hashes(words.hashes, np.arange(max(0, len(words.hashes) - width + 1)), width)
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            if b - a >= width:
                yield done + i, np.unique(runs[a : b - width + 1])
            else:
                yield done + i, run_hashes(words.hashes[a:b], np.arange(b > a), b - a)
        done += block.num_rows


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``sketch`` per row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, s in shingle_sets(batch, width)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                "sketch": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
            })

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def _needed(n: Column, percent: int) -> Column:
    """Retained values that a set of ``n`` runs shares with every set similar enough."""
    whole = F.ceil(n * percent / 100)
    return F.when(n * 100 <= SKETCH * percent, whole).otherwise(F.lit(SHARED)).cast("int")


def inverted_lists(nodes: DataFrame, percent: int) -> DataFrame:
    """One row per node with ``held``, the retained values it is listed under, each with the number of its ``holders``."""
    values = nodes.select("node", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    # Two bytes of each value do for an overlap; two values of one sketch may coincide, so one is allowed for.
    short = F.transform("sketch", lambda v: (v.bitwiseAND(65535) - 32768).cast("short"))
    return stored(
        values.join(common, "value")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("held"))
        .join(nodes, "node")
        .withColumn("own", F.size("sketch") - F.size("held"))
        .withColumn("needed", _needed(F.col("n_shingles"), percent))
        .withColumn("listed", F.size("sketch") - F.col("needed") + 1 - F.col("own"))
        .where("listed > 0")
        .select("node", "own", "needed", "n_shingles", short.alias("brief"), F.slice("held", F.lit(1), F.col("listed")).alias("held")),
        "inverted-lists",
    )


def _by_value(listed: DataFrame) -> DataFrame:
    """One row per node and ``value`` it is listed under."""
    return listed.select(*[c for c in listed.columns if c != "held"], F.inline("held"))


def _central() -> list[Column]:
    return [F.col("own"), F.xxhash64("node"), F.col("node")]


def _leaders(listed: DataFrame) -> DataFrame:
    return listed.withColumn("place", F.row_number().over(Window.partitionBy("value").orderBy(*_central()))).where(F.col("place") <= LEADERS)


def candidates(listed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of a list's leader and member that may be similar enough, and how many retained values they share."""
    central = _central()
    leaders = (
        _leaders(listed)
        .select("value", F.struct(*central).alias("lead"), F.col("n_shingles").alias("n_lead"), F.col("needed").alias("needs"), F.col("brief").alias("led"))
    )
    overlap = F.size(F.array_intersect("brief", "led"))
    return (
        listed.join(leaders, "value")
        .where(F.col("lead") < F.struct(*central))
        .where(F.col("n_shingles") * 100 >= F.col("n_lead") * percent)
        .where(F.col("n_lead") * 100 >= F.col("n_shingles") * percent)
        .where(overlap + 1 >= F.greatest("needed", "needs"))
        .groupBy(F.col("node").alias("a"), F.col("lead.node").alias("b"))
        .agg(F.max(overlap).alias("overlap"))
    )


def _packed(values: np.ndarray) -> bytes:
    high = values >> np.uint64(64 - 8 * SET_BYTES)
    return high.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SET_BYTES].tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    values = np.zeros((len(data) // SET_BYTES, 8), dtype=np.uint8)
    values[:, :SET_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(-1, SET_BYTES)
    return values.view("<u8").reshape(-1)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (_unpacked(s.as_buffer()) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Pairs and sets grow with the corpus, so neither side may be broadcast at any size.
    with_sets = (
        pairs.select("a", "b").hint("merge")
        .join(sets.select(F.col("node").alias("a"), F.col("members").alias("set_a")).hint("merge"), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("members").alias("set_b")).hint("merge"), "b")
    )
    return with_sets.select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long")


def full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node`` and ``members``, the packed set of its runs, for each of ``nodes``."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_packed(s) for _, s in shingle_sets(batch, width)]
            yield pa.record_batch({"node": batch.column("doc_id"), "members": pa.array(sets, pa.binary())})

    wanted = nodes.select(F.col("node").alias("doc_id")).distinct()
    found = docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi")
    return stored(found.mapInArrow(members, "node long, members binary"), "full-sets")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after linking the components ``a`` and ``b``."""
    merged = components(links).select(F.col("node").alias("component"), F.col("component").alias("smallest"))
    return stored(labels.join(merged, "component", "left").select("node", F.coalesce("smallest", "component").alias("component")), "labels")


def _joined(labels: DataFrame, apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``labels`` after confirming pairs ``a``, ``b`` whose components are ``of_a`` and ``of_b``."""
    apart = stored(apart.select("a", "b", "of_a", "of_b"), "pairs-apart")
    links = confirmed(apart, sets, percent).join(apart, ["a", "b"]).select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    return _merged(labels, links)


def shared_values(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` has in common with each of ``right``."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        known = np.isin(flat, both)
        column = np.searchsorted(both, flat[known])
        order = np.argsort(column, kind="stable")
        return row[known][order], column[order]

    sides = [(len(sets), *places(sets)) for sets in (left, right)]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(both), COLUMNS):
        has = []
        for n, row, column in sides:
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            has.append(np.zeros((n, min(COLUMNS, len(both) - start)), np.float32))
            has[-1][row[a:b], column[a:b] - start] = 1
        shared += has[0] @ has[1].T
    return shared


def _list_links(leading: DataFrame, lists: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Components ``a``, ``b`` that hold a member of ``leading`` and one of the same list that are similar enough.

    Both sides of a list are dealt into tiles, so no task meets a whole one.
    """

    def compare(tile: pa.Table) -> pa.Table:
        sides = [tile.filter(tile["leads"]), tile.filter(pc.invert(tile["leads"]))]
        if not all(map(len, sides)):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        x, y = ([_unpacked(s.as_buffer()) for s in side["members"]] for side in sides)
        of_x, of_y = (side["component"].to_numpy() for side in sides)
        shared = shared_values(x, y).astype(np.int64)
        whole = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y]) - shared
        i, j = np.nonzero((100 * shared >= percent * whole) & (of_x[:, None] != of_y))
        pairs = np.unique(np.stack([of_x[i], of_y[j]]), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    tiles = leading.groupBy("value").agg(F.ceil(F.count("*") / TILE).alias("down"), F.ceil(F.first("holders") / TILE).alias("across"))
    place = F.xxhash64(F.lit("tile"), "node")
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    one = lambda n: F.array(F.pmod(place, n))
    sides = leading.select("value", "node", F.lit(True).alias("leads")).unionByName(lists.select("value", "node", F.lit(False).alias("leads")))
    dealt = (
        sides.join(tiles, "value")
        .withColumn("row", F.explode(F.when(F.col("leads"), one("down")).otherwise(every("down"))))
        .withColumn("column", F.explode(F.when(F.col("leads"), every("across")).otherwise(one("across"))))
        .select("value", "node", "leads", "row", "column")
    )
    return dealt.join(known, "node").groupBy("value", "row", "column").applyInArrow(compare, "a long, b long")


def join_long_lists(labels: DataFrame, listed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``labels`` after all links between members of long lists, whose leaders have been compared."""
    # A node meets its label once, not once for each list it is in.
    lists = _by_value(listed.select("node", "own", "held").join(labels, "node")).where(F.col("holders") > LEADERS)
    sizes = lists.groupBy("value", "component").count()
    # Components only grow, so a list's members in the one named here stay together, whatever it is called later.
    main = sizes.groupBy("value").agg(F.max(F.struct("count", "component"))["component"].alias("main"))
    waiting = stored(
        lists.join(main, "value")
        .where("component <> main")
        .join(_leaders(lists).select("value", "node"), ["value", "node"], "left_anti")
        .select("value", "node", "holders", "main"),
        "members-apart",
    )
    most = waiting.groupBy("value").count().agg(F.max("count")).first()[0]
    if not most:
        return labels
    lists = stored(lists.join(waiting.select("value").distinct(), "value", "left_semi").select("value", "node"), "long-lists")
    sets = full_sets(docs, lists, width)
    one_in = 1
    while most > LEADERS * one_in * FEWER:
        one_in *= FEWER
    while True:
        leads = F.pmod(F.xxhash64("node"), F.lit(one_in)) == 0
        labels = _merged(labels, _list_links(waiting.where(leads), lists, sets.join(labels, "node"), percent))
        if one_in == 1:
            return labels
        waiting = stored(
            waiting.where(~leads)
            .join(labels, "node")
            .join(labels.select(F.col("node").alias("main"), F.col("component").alias("joined")), "main")
            .where("component <> joined")
            .select("value", "node", "holders", "main"),
            "members-apart",
        )
        one_in //= FEWER


def _linked(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """What ``near_duplicates`` returns, for documents whose ids do not repeat."""
    rows = stored(sketches(docs, width), "sketches")
    nodes = stored(
        rows.where("doc_id is not null and set_key is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("s"))
        .select(F.col("s.doc_id").alias("node"), "s.n_shingles", "s.sketch", "set_key"),
        "distinct-sets",
    )
    listed = inverted_lists(nodes.drop("set_key"), percent)
    pairs = stored(candidates(_by_value(listed), percent), "candidate-pairs")
    sets = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")), width)
    # Most of a group joins by the best pair of each node, which spares the check of the others.
    best = pairs.groupBy("a").agg(F.max(F.struct("overlap", "b")).alias("best")).select("a", "best.b", F.col("a").alias("of_a"), F.col("best.b").alias("of_b"))
    labels = _joined(nodes.select("node", F.col("node").alias("component")), best, sets, percent)
    apart = (
        pairs.join(labels.select(F.col("node").alias("a"), F.col("component").alias("of_a")), "a")
        .join(labels.select(F.col("node").alias("b"), F.col("component").alias("of_b")), "b")
        .where("of_a <> of_b")
    )
    labels = join_long_lists(_joined(labels, apart, sets, percent), listed, docs, width, percent)
    classes = nodes.select("node", "set_key").join(labels, "node").select("set_key", F.col("component").alias("class"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id"))
    return rows.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _ids_repeat(docs: DataFrame) -> bool:
    return not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()


def _numbered(docs: DataFrame, number: str) -> DataFrame:
    """``docs`` with a column ``number`` that is unique and follows the order of ids; null where the id is."""
    ordered = docs.orderBy("doc_id", F.xxhash64("text"))
    return stored(ordered.withColumn(number, F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())), "numbered-texts")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Rows are linked if their sets of ``width``-word runs have a Jaccard
    similarity of ``percent`` or more, or if they have the same id; a component
    is named by its smallest id and keeps the document that has it.
    """
    if not _ids_repeat(docs):
        return _linked(docs, width, percent)
    texts = _numbered(docs.select("doc_id", "text"), "number")
    ids = texts.where("number is not null").select("number", F.col("doc_id").alias("id"))
    found = stored(_linked(texts.select(F.col("number").alias("doc_id"), "text"), width, percent), "linked-texts")
    by_id = stored(found.join(ids, F.col("doc_id") == F.col("number")).select("id", "component_id"), "components-by-id")
    links = by_id.join(stored(by_id.groupBy("id").agg(F.min("component_id").alias("b")), "first-components"), "id")
    merged = components(links.select(F.col("component_id").alias("a"), "b")).withColumnRenamed("node", "component_id")
    # Numbers follow the ids, so the smallest number of a component belongs to its smallest id.
    named = (
        found.join(merged, "component_id", "left")
        .withColumn("smallest", F.coalesce("component", "component_id"))
        .join(ids.select(F.col("number").alias("smallest"), F.col("id").alias("name")), "smallest", "left")
        .join(ids, F.col("doc_id") == F.col("number"), "left")
    )
    return named.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("name").alias("component_id"), F.coalesce(F.col("name") == F.col("id"), F.lit(True)).alias("kept")
    )


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of linked texts, that with the smallest id; of rows with one id and one text, a single one stays."""
    number, key, copy = free_name(docs, "number"), free_name(docs, "text_key"), free_name(docs, "copy")
    texts = _numbered(docs, number) if _ids_repeat(docs) else docs.withColumn(number, F.col("doc_id"))
    found = _linked(texts.select(F.col(number).alias("doc_id"), "text"), width, percent)
    copies = found.where("not kept").select(F.col("doc_id").alias(copy))
    rest = texts.join(copies, texts[number] == copies[copy], "left_anti")
    return rest.withColumn(key, F.xxhash64("text")).dropDuplicates(["doc_id", key]).select(*docs.columns)


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their two-word runs."""
    return near_duplicates(table(spark, source_dir, "documents"), width=2, percent=80)
