"""Removal of site boilerplate: lines that stand on a large part of a host's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstream.llm.lines import WORD, line_hash, with_common_lines


def drop_boilerplate_lines(docs: DataFrame, host: str = "source", ratio: float = 0.1, least: int = 3) -> DataFrame:
    """``docs`` without the lines that more than ``ratio`` of their host's pages have.

    Pages of equal or nearly equal text count as one page, and a line on fewer than ``least`` pages always
    stays.  Lines are compared without regard to case and white space.  All columns and rows
    are kept, also documents that lose all lines; kept lines, empty ones too, are unchanged.
    A null text stays null, and pages without a host are one host's.
    """
    marked = with_common_lines(docs, host, ratio, least)
    lines = F.filter(F.split("doc.text", "\n"), lambda x: ~(x.rlike(WORD) & F.array_contains("common", line_hash(x))))
    text = F.when(F.size("common") > 0, F.array_join(lines, "\n")).otherwise(F.col("doc.text"))
    return marked.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
