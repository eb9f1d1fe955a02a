"""Delete repeated runs of lines, found through a suffix array over line ids.

Each text is a sequence of line ids (hashes), and each line starts a suffix.
Only lines that occur at least twice can be part of a repeat, so only those take
part.  A suffix's rank is its interval's first place in the suffix array.  Ranks
start from single lines; each round looks up the rank ``2 ** k`` lines further on
and so sorts by twice as many lines (prefix doubling).  Suffixes with equal rank
form a common-prefix interval.

A run counts as repeated when it has at least ``min_chars`` characters.  To find
all such runs it is enough to compare, from every line on and up to every line,
the shortest run of that size: their union is the maximal repeated runs.  This
bounds the rounds too, as no run compared has over ``min_chars`` lines.  Every
copy but the first, by document id and then line, is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm.scratch import stored

MIN_CHARS = 20
_DOC = ["doc", "print"]


def _keyed(docs: DataFrame) -> DataFrame:
    """Name documents by id and a hash of their text, so that rows which share an id stay apart."""
    last = F.lit((1 << 63) - 1)
    return docs.withColumns(
        {"_doc": F.coalesce(F.col("doc_id").cast("long"), last), "_print": F.xxhash64(F.coalesce("text", F.lit("")))}
    )


def _first_ranks(lines: DataFrame) -> DataFrame:
    """``id, rank`` of the lines that occur more than once: how many suffixes
    start with a smaller id.  Summed by the upper bits of the id first, so that
    only 4096 sums meet in one task."""
    counts = lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
    counts = stored(counts.withColumn("part", F.shiftright("id", 52)), "repeated_lines")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("below", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    return within.join(F.broadcast(parts), "part").select("id", (F.col("base") + F.col("below")).alias("rank"))


def _ahead(value: str, by: Column | int) -> Column:
    """``value`` of the line ``by`` lines further on, if all lines up to it take part; else null."""
    order = Window.partitionBy(*_DOC).orderBy("at")
    return F.when(F.lead("at", by).over(order) == F.col("at") + by, F.lead(value, by).over(order)) if by else F.col(value)


def _runs(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """Add ``ahead`` and ``back``: the number of lines in the shortest run of
    ``min_chars`` characters from each line on, and up to it; null if there is none."""
    for name, step in (("ahead", 1), ("back", -1)):
        order = Window.partitionBy(*_DOC).orderBy(F.col("at") * step)
        near = order.rowsBetween(0, min_chars - 1)  # a line has one character at least
        steps = F.collect_list(F.struct(((F.col("at")) * step).alias("at"), "size")).over(near)
        # Walk on while lines adjoin and the run is too short: (lines, characters, last place).
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("chars"), (F.col("at") * step - 1).alias("last"))
        walk = F.aggregate(
            steps,
            start,
            lambda run, x: F.when(
                (run["chars"] < min_chars) & (x["at"] == run["last"] + 1),
                F.struct((run["n"] + 1).alias("n"), (run["chars"] + x["size"]).alias("chars"), x["at"].alias("last")),
            ).otherwise(run),
        )
        long = F.when(F.col("size") >= min_chars, 1)
        suffixes = suffixes.withColumn("walk", F.when(long.isNull(), walk))
        suffixes = suffixes.withColumn(name, F.coalesce(long, F.when(F.col("walk.chars") >= min_chars, F.col("walk.n")))).drop("walk")
    return suffixes


def _before(*keys: str, by: str) -> Column:
    """Sum of ``n`` over the rows of the same keys that come earlier."""
    earlier = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(earlier), F.lit(0))


def _doubled(suffixes: DataFrame, lines: int) -> DataFrame:
    """Sort suffixes that agree in ``lines`` lines by as many more.

    A very common line has very many continuations.  They are counted by range of
    4096 ranks first, so that one task sorts the ranges and others what lies in each."""
    suffixes = suffixes.withColumn("next", F.coalesce(_ahead("rank", lines), F.lit(-1)))
    classes = suffixes.groupBy("rank", "next").agg(F.count("*").alias("n"))
    classes = stored(classes.withColumn("part", F.shiftright("next", 12)), "continuations")
    parts = classes.groupBy("rank", "part").agg(F.sum("n").alias("n"))
    parts = parts.select("rank", "part", _before("rank", by="part").alias("base"))
    classes = classes.withColumn("below", _before("rank", "part", by="next")).join(parts, ["rank", "part"])
    classes = stored(classes.select("rank", "next", (F.col("base") + F.col("below")).alias("shift")), "intervals")
    ranked = suffixes.join(classes, ["rank", "next"]).withColumn("rank", F.col("rank") + F.col("shift"))
    return stored(ranked.drop("next", "shift"), "suffixes")


def repeated_lines(lines: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc, print, at`` of every line to delete; ``lines`` has these, ``id`` and ``size``."""
    suffixes = lines.join(stored(_first_ranks(lines), "line_ranks"), "id").drop("id").distinct()
    suffixes = stored(_runs(suffixes, min_chars), "suffixes")
    longest = suffixes.agg(F.max(F.greatest("ahead", "back"))).first()[0] or 0
    found, size = None, 1
    while size <= longest:
        # Runs of size to 2 * size - 1 lines: equal if their first and their last ``size`` lines are.
        starts = suffixes
        for rest in range(size):
            starts = starts.withColumn(f"end_{rest}", _ahead("rank", rest))
        back = F.struct((F.col("at") - F.col("back") + 1).alias("at"), F.col("back").alias("n"))
        wanted = suffixes.where(f"back >= {size} AND back < {2 * size} AND back > 1").select(*_DOC, back.alias("run"))
        forward = starts.where(f"ahead >= {size} AND ahead < {2 * size}")
        ends = [F.when(F.col("n") == size + rest, F.col(f"end_{rest}")) for rest in range(size)]
        runs = forward.withColumn("n", F.col("ahead"))
        if size > 1:
            wanted = wanted.select(*_DOC, "run.at", "run.n").distinct()
            runs = runs.unionByName(starts.join(wanted, [*_DOC, "at"]))
        runs = runs.select(*_DOC, "at", "n", "rank", F.coalesce(*ends).alias("end")).distinct()
        place = F.struct(*_DOC, "at")
        firsts = runs.groupBy("rank", "end", "n").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
        firsts = stored(firsts.where("copies > 1").drop("copies"), "first_runs")
        later = runs.join(firsts, ["rank", "end", "n"]).where(place != F.col("first"))
        covered = F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at")
        later = later.select(*_DOC, covered)
        found = later if found is None else found.union(later)
        if 2 * size <= longest:
            suffixes = _doubled(suffixes, size)
        size *= 2
    return found if found is not None else suffixes.select(*_DOC, "at")


def delete_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with later copies of line runs
    deleted from ``text``, and ``n_lines`` and ``n_deleted`` appended.

    Blank lines neither count nor break off a run, and they stay.  A text whose
    lines are all deleted becomes empty; a null text stays null.  Rows with equal
    id and text are one document.
    """
    keyed = _keyed(docs)
    every = F.split("text", "\n")
    kinds = F.transform(every, lambda x: F.struct(F.xxhash64(x).alias("id"), F.char_length(F.trim(x)).alias("size")))
    lines = keyed.select(F.col("_doc").alias("doc"), F.col("_print").alias("print"), F.filter(kinds, lambda x: x["size"] > 0).alias("lines"))
    lines = lines.select(*_DOC, F.posexplode("lines").alias("at", "line")).select(*_DOC, "at", "line.id", "line.size")
    gone = repeated_lines(stored(lines, "lines"), min_chars).groupBy(*_DOC).agg(F.collect_set("at").alias("_gone"))
    gone = gone.withColumnsRenamed({"doc": "_doc", "print": "_print"})
    found = keyed.join(gone, ["_doc", "_print"], "left").withColumn("_lines", every)
    # Number the lines that are not blank, from 0; blank ones get -1 and are never deleted.
    full = F.filter(F.sequence(F.lit(0), F.size("_lines") - 1), lambda i: F.trim(F.get("_lines", i)) != "")
    found = found.withColumn("_full", F.when(F.col("text").isNotNull(), full))
    drop = F.transform("_gone", lambda k: F.get("_full", k))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), drop)
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    counts = {"n_lines": F.coalesce(F.size("_full"), F.lit(0)).cast("long"), "n_deleted": F.coalesce(F.size("_gone"), F.lit(0)).cast("long")}
    found = found.withColumns({**counts, "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text)})
    others = [c for c in docs.columns if c.lower() not in counts]
    return found.select(*others, *counts)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier document, or an earlier place in it, already has."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return delete_repeated_lines(docs)
