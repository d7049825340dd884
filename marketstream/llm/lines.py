"""Lines that many texts of one host have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstream.llm.tables import saved, sized
from marketstream.operators.once import with_columns_once

#: Java patterns of ASCII white space and of everything else.
SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
#: Hashes of a text's five-word shingles; a shorter text is one shingle.
SHINGLES = """if(size(words) < 5, array(xxhash64(words)), transform(sequence(0, size(words) - 5),
    i -> xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])))"""
#: Texts of one set of shingles and a ninth of their own each are 80 percent similar.
OWN_SHARE = 9


def line_hash(line: Column) -> Column:
    """A hash of a line that ignores case and white space around and between its words."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), SPACE, " ")))


def with_common_lines(docs: DataFrame, host: str, share: float, least: int) -> DataFrame:
    """Columns ``doc``, a struct of all columns of ``docs``, and ``common``, hashes of its host's common lines.

    A line is common if more than ``share`` of the host's texts have it, and at least
    ``least``.  Equal texts count once, and so does a group of near copies, so copying a
    document makes none of its lines common.  A null host is a host too.  As every common
    line takes a share of the host's texts, a host has few of them.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    texts = docs.where("text is not null").select(
        F.col(host).cast("string").alias("host"), F.xxhash64("text").alias("version"), F.array_distinct(F.transform(lines, line_hash)).alias("lines")
    )
    texts = saved(texts, "text-lines")
    totals = saved(texts.groupBy("host").agg(F.count_distinct("version").alias("texts")), "host-texts")
    each = texts.select("host", "version", F.explode("lines").alias("line"))
    counts = each.groupBy("host", "line").agg(F.count_distinct("version").alias("n")).where(F.col("n") >= least)
    # Near copies count less below, for the line or for the host; half the share leaves room for that.
    often = counts.alias("c").join(sized(totals).alias("t"), F.expr("c.host <=> t.host")).where(F.col("n") > share / 2 * F.col("texts"))
    often = saved(often.select("c.host", "line", "n"), "frequent-lines")

    copies = _near_copies(docs, host, texts, often)
    spare = saved(copies.groupBy("host").agg(F.sum("spare").alias("spare")), "host-copies")
    totals = totals.alias("t").join(sized(spare).alias("s"), F.expr("t.host <=> s.host"), "left")
    totals = saved(totals.select("t.host", (F.col("texts") - F.coalesce("spare", F.lit(0))).alias("texts")), "host-different-texts")
    spare = copies.select("host", "spare", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.sum("spare").alias("spare"))
    found = often.alias("o").join(spare.alias("s"), F.expr("o.line = s.line and o.host <=> s.host"), "left")
    found = found.select("o.host", "o.line", F.round(F.col("n") - F.coalesce("spare", F.lit(0)), 6).alias("n"))
    found = found.alias("f").join(sized(totals).alias("t"), F.expr("f.host <=> t.host")).where((F.col("n") >= least) & (F.col("n") > share * F.col("texts")))
    common = saved(found.groupBy("f.host").agg(F.collect_set("line").alias("common")), "common-lines")
    nested = docs.select(F.struct(*docs.columns).alias("doc"))
    joined = nested.join(sized(common, F.size("common") + 1), nested["doc"][host].cast("string").eqNullSafe(common["host"]), "left")
    return joined.select("doc", F.coalesce("common", F.array().cast("array<long>")).alias("common"))


def _near_copies(docs: DataFrame, host: str, texts: DataFrame, often: DataFrame) -> DataFrame:
    """Texts with near copies on their host, as ``host``, ``lines`` and ``spare``: the part by which each counts less than one.

    One of n near copies counts as an nth.  A text has n of them, itself included, if all but a ninth of its
    shingles are each in n texts.  Only texts of which half the lines are frequent are looked at.
    """
    by_host = saved(often.groupBy("host").agg(F.collect_set("line").alias("often")), "frequent-host-lines")
    likely = texts.alias("t").join(sized(by_host, F.size("often") + 1).alias("o"), F.expr("t.host <=> o.host"))
    likely = likely.where(2 * F.size(F.array_intersect("lines", "often")) >= F.size("lines")).select("t.host", "version", "lines")
    likely = saved(likely.dropDuplicates(["host", "version"]), "likely-copies")

    words = F.array_remove(F.split(F.lower("text"), SPACE), "")
    read = docs.select(F.col(host).cast("string").alias("host"), F.xxhash64("text").alias("version"), "text").alias("d")
    read = read.join(sized(likely.select("host", "version")).alias("l"), F.expr("d.version = l.version and d.host <=> l.host"), "left_semi")
    read = with_columns_once(read, {"words": words})
    shingles = saved(read.select("host", "version", F.array_distinct(F.expr(SHINGLES)).alias("shingles")).dropDuplicates(["host", "version"]), "copy-shingles")
    each = shingles.select("host", "version", F.explode("shingles").alias("shingle"))
    shared = saved(each.groupBy("host", "shingle").agg(F.count("*").alias("n")).where("n > 1"), "shared-shingles")
    counted = each.alias("e").join(sized(shared).alias("s"), F.expr("e.shingle = s.shingle and e.host <=> s.host"))
    counted = counted.groupBy("e.host", "version").agg(F.sort_array(F.collect_list("n"), asc=False).alias("n"))
    size = shingles.select("host", "version", F.size("shingles").alias("size")).alias("a")
    copies = counted.alias("c").join(size, F.expr("c.version = a.version and c.host <=> a.host"))
    copies = copies.select("c.host", "c.version", F.get("n", F.col("size") - F.floor(F.col("size") / OWN_SHARE).cast("int") - 1).alias("n")).where("n > 1")
    found = likely.alias("l").join(copies.alias("c"), F.expr("l.version = c.version and l.host <=> c.host"))
    return saved(found.select("l.host", "lines", (1 - 1 / F.col("n")).alias("spare")), "near-copies")
