"""Removal of lines that many documents share, such as notices and menus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import settled

#: White space that doesn't count at both ends of a line.
WHITE = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line in more than one of so many places is looked up by broadcast; there are fewer such lines than this.
PLACES = 10_000


def normalised(line: Column) -> Column:
    """What makes two lines equal: the line without white space at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), CAPITALS, SMALL)


def _stays(dropped: Column) -> Column:
    """For each line up to the last dropped one, whether it stays, from the sorted numbers of the dropped ones."""

    def run(before: Column, number: Column) -> Column:
        kept = F.array_append(F.array_repeat(F.lit(True), (number - before - 1).cast("int")), F.lit(False))
        return F.when(number.isNotNull(), kept).otherwise(F.array().cast("array<boolean>"))

    return F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), dropped), dropped, run))


def remove_repeated_lines(docs: DataFrame, shortest: int = 10, documents: int = 2) -> DataFrame:
    """Documents without the lines that already stand in an earlier one.

    Lines are split at the line feed and compared by :func:`normalised`.  Those
    of at least ``shortest`` characters that at least ``documents`` documents
    hold go everywhere but in the document with the smallest ``doc_id``, which
    keeps all its copies.  The other lines are joined as they were.  All columns
    stay, with ``text`` cut and ``n_lines`` (before) and ``n_dropped`` added,
    which replace columns of these names.

    Lines are compared by 128 bits of hashes.  A line that stands in a large
    share of all places is looked up in a broadcast table of at most ``PLACES``
    rows, so its copies are never sent to one task; all other lines are joined.

    A null text stays null and counts as one empty line.  Rows with the same
    ``doc_id`` are one document and don't cut each other; rows without it are one
    document too, the last.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(
        F.struct(*[c for c in columns if c != "text"]).alias("row"),
        F.col("doc_id").alias("doc"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("text").alias("content"),
    )
    lines = (
        rows.select("doc", "content", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("number", "line"))
        .select("doc", "content", "number", normalised(F.col("line")).alias("line"))
        .where(F.char_length("line") >= shortest)
        .select("doc", "content", "number", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
    )
    holders = lines.select("h", "g", "doc").distinct().groupBy("h", "g").agg(F.count("*").alias("n"), F.min("doc").alias("home"))
    repeated = settled(holders.where((F.col("n") >= documents) & (F.col("n") > 1)))
    places = repeated.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * PLACES > places
    frequent = repeated.where(common).select("h", "g", F.col("home").alias("first"))
    others = repeated.where(~common).select("h", "g", "home")

    known = lines.join(F.broadcast(frequent), ["h", "g"], "left")
    # Frequent lines have their answer: they pass the join under keys of their own, spread over all tasks.
    spread = F.when(F.col("first").isNull(), F.col("h")).otherwise(F.xxhash64("doc", "number"))
    found = known.withColumn("h", spread).join(others, ["h", "g"], "left").withColumn("home", F.coalesce("first", "home"))
    dropped = (
        found.where(F.col("home").isNotNull() & ~F.col("home").eqNullSafe(F.col("doc")))
        .groupBy("doc", "content")
        .agg(F.sort_array(F.collect_set("number")).alias("dropped"))
        .select(F.col("doc").alias("_doc"), F.col("content").alias("_content"), F.size("dropped").alias("n"), _stays(F.col("dropped")).alias("stays"))
    )
    joined = rows.join(dropped, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("content") == F.col("_content")), "left")
    text = F.split("text", "\n")
    kept = F.array_join(F.filter(text, lambda line, at: F.coalesce(F.get("stays", at), F.lit(True))), "\n")
    return joined.select(
        *[F.when(F.col("n").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col("row")[c].alias(c) for c in columns],
        F.greatest(F.size(text), F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_dropped"),
    )
