"""Remove passages that repeat across documents.

Every document is a sequence of line ids. Suffixes of these sequences are ranked by prefix doubling: a suffix's rank by
its first line is given, and its rank by its first 2h lines follows from sorting the pairs (rank of its first h lines,
rank of the h lines after them). Suffixes that share a prefix lie in one interval of the suffix array. The shortest runs
with enough words that begin or end at each line are looked up in the ranks; all suffixes in a run's interval but the
first are later copies. Together these runs cover every longer repeated run to its last line, so that merging the copies
gives the longest repeated runs, which are deleted.

Only DataFrame functions are used. Texts are read twice and shuffled once; everything between works on line ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.common import cut_lineage, unused_name

#: A repeated run is removed when it has at least this many words.
MIN_WORDS = 50

_KEY = ["doc_id", "sign"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """One row for each line with a word: its place among such lines (``at``) and in the text (``line``), its id, and the
    least and greatest length in lines (``need``, ``most``) of the runs to look up from here on.

    ``need`` lines hold ``min_words`` words; both are null where the text ends first. Longer runs up to ``most`` are the
    shortest ones that end at their last line. Two lines are always looked up together, since a repeated run also takes
    the lines without a word between them.

    Rows that repeat both id and text of a document count as one document; rows without an id are left out.
    """
    spaced = F.transform(_lines(F.col("text")), lambda x, i: F.struct(i.alias("line"), F.trim(F.regexp_replace(x, r"\s+", " ")).alias("text")))
    rows = (
        docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("sign"), F.inline(F.filter(spaced, lambda x: x["text"] != "")))
        .select(*_KEY, "line", F.unhex(F.md5("text")).alias("id"), (F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1).alias("words"))
    )
    document = Window.partitionBy(*_KEY)
    in_order = document.orderBy("line")
    rows = rows.withColumn("copy", F.lag("line").over(in_order) == F.col("line")).filter("copy is null or not copy").drop("copy")
    rows = rows.withColumn("at", F.row_number().over(in_order)).withColumn("start", F.sum("words").over(in_order) - F.col("words"))
    ahead = document.orderBy("start").rangeBetween(0, min_words - 1)  # each line has a word, so a frame has few rows
    rows = rows.withColumn("enough", F.sum("words").over(ahead) >= min_words).withColumn("held", F.count("*").over(ahead))
    # the next line's shortest run ends one line after the last run that has to begin here; without one, the text ends
    following = F.lead(F.when(F.col("enough"), F.greatest("held", F.lit(2))).otherwise(F.col("held") + 1)).over(document.orderBy("start"))
    most = F.greatest("held", following)
    return rows.select(*_KEY, "line", "at", "id", F.when(F.col("enough"), F.col("held")).alias("need"), F.when(F.col("enough"), most).alias("most"))


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Suffixes whose keys others share, with the keys replaced by their ``rank`` in sorted order.

    A suffix with keys of its own is left out: no longer prefix of it can repeat.
    """
    shared = suffixes.groupBy(*keys).count().filter("count > 1").orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias("rank"))
    return cut_lineage(suffixes.join(shared, keys).drop(*keys))


def _copies(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Lines [a, b] of each document that lie in a later copy: all members of an interval but the first.

    Where a copy begins inside the first one (a text that repeats itself), only what goes beyond it counts.
    """
    first = suffixes.groupBy(*keys).agg(F.min(F.struct(*_KEY, "line", "last")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    same = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.sign") == F.col("sign"))
    later = suffixes.join(first.repartition(F.xxhash64(*keys)), keys).filter(~same | (F.col("first.line") != F.col("line")))
    begin = F.when(same, F.greatest("line", F.col("first.last") + 1)).otherwise(F.col("line"))
    return later.select(*_KEY, begin.alias("a"), F.col("last").alias("b")).filter("a <= b")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, sign, runs): the line ranges [a, b] of each document that repeat earlier text, in order and disjoint.

    Earlier means a smaller doc_id, or an earlier line of the same document. ``sign`` is the hash of the text.
    """
    # `last` is the line of the text where a suffix's first `lines` lines end
    ranks = _ranked(cut_lineage(_suffixes(docs, min_words)), ["id"]).withColumn("last", F.col("line"))
    copies = _copies(ranks.filter("need = 1"), ["rank"])
    lines = 1
    while (ranks.agg(F.max("most")).first()[0] or 0) >= 2 * lines:
        after = Window.partitionBy(*_KEY).orderBy("at").rangeBetween(lines, lines)
        pairs = ranks.withColumn("next", F.first("rank").over(after)).withColumn("last", F.first("last").over(after)).filter("next is not null")
        ranks, lines = _ranked(pairs.withColumnRenamed("rank", "this"), ["this", "next"]), 2 * lines
        # a run of `size` lines is covered by its first and its last `lines` lines
        tail = ranks.select(*_KEY, F.col("at").alias("tail_at"), F.col("rank").alias("tail"), "last")
        sizes = F.sequence(F.greatest("need", F.lit(lines)), F.least("most", F.lit(2 * lines - 1)))
        due = ranks.filter((F.col("need") < 2 * lines) & (F.col("most") >= lines)).select(*_KEY, "line", "at", "rank", F.explode(sizes).alias("size"))
        due = due.withColumn("tail_at", F.col("at") + F.col("size") - lines)
        copies = copies.union(_copies(cut_lineage(due.join(tail, [*_KEY, "tail_at"])), ["size", "rank", "tail"]))
    in_order = Window.partitionBy(*_KEY).orderBy("a", "b")
    before = F.max("b").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = copies.distinct().withColumn("new", F.coalesce(F.col("a") > before + 1, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy(*_KEY, "run").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    return runs.groupBy(*_KEY).agg(F.array_sort(F.collect_list(F.struct("a", "b"))).alias("runs"))


def _without_runs(docs: DataFrame, name: str, min_words: int) -> DataFrame:
    """``docs`` with repeated runs cut from ``text``; the column ``name`` holds them (null where there are none)."""
    runs = repeated_runs(docs.select("doc_id", "text"), min_words).select(
        F.col("doc_id").alias(f"{name}_id"), F.col("sign").alias(f"{name}_sign"), F.col("runs").alias(name)
    )
    joined = docs.join(runs, (docs["doc_id"] == F.col(f"{name}_id")) & (F.xxhash64(docs["text"]) == F.col(f"{name}_sign")), "left")
    kept = F.filter(_lines(F.col("text")), lambda _, i: ~F.exists(F.col(name), lambda r: (r["a"] <= i) & (r["b"] >= i)))
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("text", text).drop(f"{name}_id", f"{name}_sign")


def deduplicated(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Text of every document without later copies of repeated runs, and the number of lines removed.

    Shorter repetitions, such as licence lines, stay. Lines without a word are skipped when runs are compared and go
    with the run around them. Null texts stay null, and rows without a doc_id are neither compared nor changed. Rows
    that repeat id and text get the same result.
    """
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["b"] - r["a"] + 1)
    return _without_runs(docs.select("doc_id", "text"), "runs", min_words).select(
        "doc_id", "text", F.coalesce(removed, F.lit(0)).cast("long").alias("lines_removed")
    )


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with later copies of repeated runs cut from their text; those of which nothing is left go.

    A column ``n_chars`` is brought up to date; all others stay as they are.
    """
    name = unused_name(docs, "repeated_runs")
    cut = _without_runs(docs, name, min_words).filter(F.col(name).isNull() | (F.trim("text") != "")).drop(name)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut
