"""Delete runs of lines that an earlier document, or an earlier part of the same one, already holds.

Each line is replaced by an id, and lines that occur once are put aside: no
repeated run can hold them. On the rest, prefix doubling names the run of 1,
2, 4, 8 ... lines that starts at each line, the name of a run being made from
the names of its halves. Runs of equal name are an interval of the suffix
array, the suffixes that share at least so many lines. A run of any length is
named by the two runs of the next smaller power of two that cover it.

A repeated run counts from `min_chars` characters on. Instead of following
each maximal run to its end, it is covered by its shortest counting parts:
from every line forward, and from every line backward, the fewest lines that
reach min_chars. Every line of a counting run lies in such a part inside it
(forward from the run's first line, or backward from the line itself), and a
part is a counting run itself. So deleting the later copies of parts deletes
the later copies of maximal runs exactly, and no name is needed for more than
min_chars lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobloom.llm.text import without
from jobloom.session import materialize

MIN_CHARS = 60  # about ten words; shorter runs are repeated by chance


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, line_no, id, chars) of lines that occur at least twice; chars includes the line's end."""
    lines = materialize(docs.select("_doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(
        F.col("_doc").alias("doc"), "line_no", F.xxhash64("line").alias("id"),
        (F.length("line") + 1).cast("long").alias("chars")), "lines")
    # A table of its own, so that the join doesn't share its shuffle: only then is a very common line split.
    twice = materialize(lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id"), "repeated-lines")
    # Rows with the same doc_id and text are one document.
    return lines.join(twice, "id", "left_semi").repartition("doc").distinct()


def _named(lines: DataFrame, min_chars: int) -> DataFrame:
    """Add names, those of the runs of 1, 2, 4 ... lines from this one on, and the lines' places in characters."""
    in_doc = Window.partitionBy("doc").orderBy("line_no")
    lines = lines.withColumn("end", F.sum("chars").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)))
    lines = lines.withColumn("start", F.col("end") - F.col("chars")).withColumn("name0", F.col("id"))
    levels = min_chars.bit_length()
    for k in range(levels - 1):
        lines = lines.withColumn(f"name{k + 1}", F.xxhash64(f"name{k}", F.lead(f"name{k}", 1 << k).over(in_doc)))
    return lines.select("doc", "line_no", "start", "end", F.array(*[f"name{k}" for k in range(levels)]).alias("names"))


def _parts(lines: DataFrame, min_chars: int) -> DataFrame:
    """(doc, first, n): the shortest runs of repeated lines of min_chars characters, from or up to each line."""
    ahead = Window.partitionBy("doc").orderBy("start").rangeBetween(0, min_chars - 1)
    back = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - min_chars, 0)
    both = [lines.select("doc", first.alias("first"), last.alias("last"), n.alias("n"), chars.alias("chars"))
            for first, last, n, chars in (
                (F.col("line_no"), F.max("line_no").over(ahead), F.count("*").over(ahead),
                 F.max("end").over(ahead) - F.col("start")),
                (F.min("line_no").over(back), F.col("line_no"), F.count("*").over(back),
                 F.col("end") - F.min("start").over(back)))]
    # Where a line is missing in between, it occurs once, and so does the run.
    whole = F.col("last") - F.col("first") + 1 == F.col("n")
    return both[0].unionByName(both[1]).where((F.col("chars") >= min_chars) & whole).select(
        "doc", "first", F.col("n").cast("int").alias("n")).distinct()


def later_copies(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc, lines): the numbers of the lines to delete from each document, given as _doc and text."""
    lines = materialize(_named(_repeated_lines(docs), min_chars), "line-runs")
    parts = _parts(lines, min_chars).withColumn("level", F.length(F.bin("n")) - 1).withColumn(
        "second", F.expr("first + n - shiftleft(1, level)"))
    names = lines.select("doc", "line_no", "names")
    for place in ("first", "second"):
        parts = parts.join(names.withColumnRenamed("line_no", place), ["doc", place]).withColumn(
            f"{place}_name", F.get("names", F.col("level"))).drop("names")
    parts = parts.select(F.struct("doc", "first").alias("at"), "n",
                         F.struct("n", "first_name", "second_name").alias("run"))
    parts = materialize(parts, "line-parts")
    earliest = materialize(parts.groupBy("run").agg(F.min("at").alias("kept")), "first-parts")  # see _repeated_lines
    copies = parts.join(earliest, "run").where("at <> kept")
    return copies.groupBy("at.doc").agg(F.array_distinct(F.flatten(F.collect_set(
        F.sequence("at.first", F.col("at.first") + F.col("n") - 1)))).alias("lines"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Delete later copies of repeated line runs from the text column; add removed_lines, how many went.

    Copies are ordered by doc_id, nulls first, then by place in the text. All
    rows stay: a document that only repeats others is left with an empty text.
    Rows that agree in doc_id and text count as one document. Null texts stay
    null. Columns named removed_lines or _doc are replaced.
    """
    own = without(docs, "removed_lines", "_doc").withColumn("_doc", F.struct("doc_id", F.xxhash64("text").alias("text")))
    found = later_copies(own.select("_doc", "text").where("text is not null"), min_chars)
    # Hashing the short side spares sorting whole texts.
    joined = own.join(found.select(F.col("doc").alias("_doc"), F.col("lines").alias("_gone")).hint("shuffle_hash"),
                      "_doc", "left").withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split("text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n"))
    return joined.select(*[text.alias(c) if c.lower() == "text" else F.col(f"`{c}`") for c in own.columns if c != "_doc"],
                         F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"))
