"""Rules that reject documents of little use for training.

Besides rules on a text's own words, lines are counted across documents: a document that
consists mostly of lines its host repeats everywhere has too little text of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstream.llm.lines import SPACE, WORD, line_hash, with_common_lines
from marketstream.operators.once import with_columns_once

#: A hash of every three-word window.
WINDOWS = """if(size(words) < 3, array(),
    transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))"""
#: The windows sorted by hash, each with its place in the lowest bits.
PLACED = "sort_array(transform(windows, (x, i) -> shiftleft(x, bits) | i))"
#: Words inside windows whose hash a neighbour in that order shares.
REPEATED = """aggregate(
    sort_array(transform(
        filter(placed, (x, i) ->
            (i > 0 and shiftrightunsigned(x ^ placed[greatest(i - 1, 0)], bits) = 0)
            or (i < size(placed) - 1 and shiftrightunsigned(x ^ placed[least(i + 1, size(placed) - 1)], bits) = 0)),
        x -> x & (shiftleft(1L, bits) - 1))),
    struct(0L as n, 0L as upto),
    (a, at) -> struct(a.n + at + 3 - greatest(at, a.upto) as n, at + 3 as upto),
    a -> a.n)"""


def judge_documents(
    docs: DataFrame, host: str = "source", share: float = 0.1, least: int = 3, own_share: float = 0.2, min_words: int = 50
) -> DataFrame:
    """Counts and verdict for each document.

    Returns one row per input row: ``doc``, a struct of its columns, and ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines equal to an earlier one; lines without words don't count), ``n_repeat_words``
    (words in three-word windows that the text has more than once), ``base_failed`` (fewer
    than ``min_words`` words, or more than half of them repeated) and ``kept``.

    Lines that more than ``share`` of the host's distinct texts have, ``least`` at least, are
    taken as removed; near copies of one text count as one.  A document is rejected if it
    fails the base rules or if less than ``own_share`` of its lines' characters remain.  A null text has no words and is rejected.
    """
    words = F.array_remove(F.split(F.coalesce("doc.text", F.lit("")), SPACE), "")
    lines = F.filter(F.split(F.coalesce("doc.text", F.lit("")), "\n"), lambda x: x.rlike(WORD))
    df = with_common_lines(docs, host, share, least)
    df = with_columns_once(df, {"words": words, "lines": lines})
    own = F.filter("lines", lambda x: ~F.array_contains("common", line_hash(x)))
    characters = lambda texts: F.length(F.array_join(texts, ""))
    df = with_columns_once(
        df.withColumn("bits", F.length(F.bin(F.size("words")))),
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": characters("words").cast("long"),
            "n_symbols": F.length(F.regexp_replace(F.coalesce("doc.text", F.lit("")), r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "depleted": F.when(F.size("common") > 0, characters(own) < own_share * characters("lines")).otherwise(False),
            "windows": F.expr(WINDOWS),
        },
    )
    # Most texts repeat no window, which is quickly seen; only others need the places.
    df = with_columns_once(df, {"placed": F.expr(f"if(size(array_distinct(windows)) = size(windows), array(), {PLACED})")})
    df = df.withColumn("n_repeat_words", F.expr(f"if(size(placed) = 0, 0L, {REPEATED})"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return df.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept")
    )


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs``, with all their columns, but for the documents that ``judge_documents`` rejects."""
    return judge_documents(docs, host).where("kept").select("doc.*")
