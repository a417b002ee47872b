"""Removal of repeated runs of lines, found with a suffix array over line ids.

A document is a sequence of line ids. Prefix doubling ranks its suffixes by their first
1, 2, 4, ... lines: the rank for twice the length is the rank of a pair of ranks. Suffixes
of equal rank form an interval of the suffix array whose longest common prefix is at least
that many lines, so a run of lines is repeated exactly if its interval holds another one.
Lines that occur once can't be in a repeated run and leave the search at the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import stored
from churnwise.session import materialize

# Breaks before each line with visible characters, so that blank lines stay with the line above.
_LINE_BREAK = r"\n(?=[^\S\n]*\S)"


def _document() -> Column:
    """Identifies a document, also where ids are null or repeated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("copy"))


def _ranked(classes: DataFrame, *keys: str) -> DataFrame:
    """Places classes of equal suffixes (keys, n) in the suffix array: ``rank`` is where each interval begins.

    Running totals are taken within sorted ranges and shifted by the ranges before, so no task
    sees all classes.
    """
    ranges = materialize(classes.repartitionByRange(*keys).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.sum("n").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return ranges.join(F.broadcast(starts), "range").select(
        *keys, (F.col("start") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("rank"))


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines in ``docs`` (doc_id, text) that also occur earlier: document, start, size (in lines).

    Only runs of at least ``min_words`` words count. Of those, the shortest from each line on and
    up to each line are returned; together they cover every longer one. Earlier means a smaller
    doc_id, or a line further up. Lines are compared without the white space around them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = texts.select(_document().alias("document"), F.posexplode(F.split("text", _LINE_BREAK)).alias("pos", "line"))
    line = F.expr(r"trim(BOTH ' \t\r\n' FROM line)")
    lines = stored(
        lines.select("document", "pos", line.alias("line")).where("line <> ''").select(
            "document", "pos", F.xxhash64("line").alias("line_id"), F.hash("line").alias("line_check"),
            (F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("words")),
        "line-ids")
    ranks = _ranked(_repeated(lines, "line_id", "line_check"), "line_id", "line_check")
    by_line = Window.partitionBy("document").orderBy("pos")
    stretch = Window.partitionBy("document", "stretch")
    upto = stretch.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    last = min_words - 1
    suffixes = (
        # Each line goes with the lines before it in one stretch, as long as all of them are repeated somewhere.
        lines.join(ranks, ["line_id", "line_check"]).select("document", "pos", "words", "rank")
        .dropDuplicates(["document", "pos"])
        .withColumn("stretch", F.col("pos") - F.row_number().over(by_line))
        .withColumn("end", F.sum("words").over(upto)).withColumn("begin", F.col("end") - F.col("words"))
        .withColumn("total", F.sum("words").over(stretch)).where(F.col("total") >= min_words)
        .withColumn("onward", F.when(F.col("total") - F.col("begin") >= min_words, F.count("*").over(
            stretch.orderBy("begin").rangeBetween(0, last))))
        .withColumn("back", F.when(F.col("end") >= min_words, F.count("*").over(
            stretch.orderBy("end").rangeBetween(-last, 0))))
    )
    suffixes = materialize(suffixes.select("document", "pos", "stretch", "rank", "onward", "back"))
    runs = materialize(suffixes.select("document", F.explode(F.array(
        F.struct(F.col("pos").alias("start"), F.col("onward").alias("size")),
        F.struct((F.col("pos") - F.col("back") + 1).cast("int").alias("start"), F.col("back").alias("size")),
    )).alias("run")).select("document", "run.*").where("size IS NOT NULL").distinct())
    suffixes, length, found = suffixes.select("document", "pos", "stretch", "rank"), 1, []
    while True:
        # A run is named by the ranks of two prefixes of ``length`` lines, one from its start and one up to its end.
        own = runs.where((F.col("size") >= length) & (F.col("size") < 2 * length))
        at = suffixes.where("rank IS NOT NULL").select("document", F.col("pos").alias("start"), F.col("rank").alias("head"))
        to = at.select("document", (F.col("start") + length).alias("stop"), F.col("head").alias("tail"))
        named = own.join(at, ["document", "start"]).withColumn("stop", F.col("start") + F.col("size")).join(
            to, ["document", "stop"]).select("document", "start", "size", "head", "tail")
        # Stored, so that Spark can split the join's partition where one run has very many copies.
        first = materialize(named.groupBy("size", "head", "tail").agg(
            F.min(F.struct("document", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
        found.append(materialize(named.join(first, ["size", "head", "tail"]).where(
            F.struct("document", "start") != F.col("first")).select("document", "start", "size")))
        longer = runs.where(F.col("size") >= 2 * length).join(at, ["document", "start"], "left_semi")
        if longer.isEmpty():
            break
        following = F.lead("rank", length).over(Window.partitionBy("document", "stretch").orderBy("pos"))
        pairs = materialize(suffixes.withColumn("following", following))
        both = pairs.where("rank IS NOT NULL AND following IS NOT NULL")
        doubled = _ranked(
            _repeated(both.select(F.col("rank").alias("head"), F.col("following").alias("next")), "head", "next"),
            "head", "next")
        suffixes = materialize(pairs.join(
            doubled.withColumnRenamed("rank", "doubled"),
            (F.col("rank") == F.col("head")) & (F.col("following") == F.col("next")), "left",
        ).select("document", "pos", "stretch", F.col("doubled").alias("rank")))
        length *= 2
    runs = found[0]
    for more in found[1:]:
        runs = runs.union(more)
    return runs


def remove_repeated_runs(docs: DataFrame, min_words: int = 50, keep: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (doc_id, text) without the later copies of repeated runs: doc_id, text, lines, removed_lines.

    The first copy of each run stays; see ``repeated_runs`` for what counts as one. Blank lines go
    with the line above them, and ``lines`` counts the others. Kept lines are unchanged. A text
    whose lines all go becomes empty, a null text stays null, an empty table gives no rows. Rows
    that repeat both id and text are treated alike. Of the other columns, those named in ``keep`` follow.
    """
    runs = repeated_runs(docs, min_words)
    removed = runs.select("document", F.explode(F.sequence("start", (F.col("start") + F.col("size") - 1).cast("int"))).alias(
        "pos")).groupBy("document").agg(F.collect_set("pos").alias("removed"))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *keep)
    split = texts.select(_document().alias("document"), F.split("text", _LINE_BREAK).alias("lines"), *keep)
    kept = F.expr("array_except(sequence(0, size(lines) - 1), coalesce(removed, array()))")
    return split.join(removed, "document", "left").select(
        F.col("document.doc_id").alias("doc_id"),
        F.when(F.col("removed").isNull(), F.array_join("lines", "\n")).otherwise(
            F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"), *keep)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table without later copies of passages of 50 words or more."""
    return remove_repeated_runs(spark.read.parquet(f"{sf_dir}/documents.parquet"))
