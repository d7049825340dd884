"""Licence notices in texts, by likeness to known notices."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstream.llm.tables import saved, sized
from marketstream.operators.once import with_columns_once

#: Licence identifiers and the notices by which texts are put under them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]
#: Licence texts, named by their identifiers; blank lines part their paragraphs.
TEXTS = Path(__file__).parent / "license_texts"
#: Shorter paragraphs of a licence text are headings, which other texts have too.
LEAST_WORDS = 10
#: Up to so many neighbouring sentences are compared together.
RUN = 3
#: What ends a sentence, with white space behind it, and the mark that is put there.
SENTENCE_END, MARK = r"""([.!?:;]["')\]]*)(?=\s)""", "\x01"
#: Word pairs are looked up by so many bits of their hash before passages are compared.
LOOKUP = (1 << 20) - 1


def notice_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices, and the paragraphs of whole licence texts, as rows ``license_id``, ``notice``."""
    return spark.createDataFrame(NOTICES + _paragraphs(), "license_id string, notice string")


def _paragraphs() -> list[tuple[str, str]]:
    """The paragraphs of the licence texts, without their appendices on how to apply them.

    Those of more than ``RUN`` sentences are also given sentence by sentence, for texts without
    line breaks.  The GNU licences have some paragraphs in common, which don't tell them apart and are left out.
    """
    found: dict[str, list[tuple[str, str]]] = {}
    for path in sorted(TEXTS.glob("*.txt")):
        terms = path.read_text("utf-8").partition("END OF TERMS AND CONDITIONS")[0]
        for paragraph in re.split(r"\n\s*\n", terms):
            sentences = re.sub(SENTENCE_END, rf"\1{MARK}", paragraph).split(MARK)
            for piece in [paragraph, *(sentences if len(sentences) > RUN else [])]:
                words = re.findall(r"\w+", piece.lower())
                if len(words) >= LEAST_WORDS:
                    found.setdefault(" ".join(words), []).append((path.stem, " ".join(piece.split())))
    return [own[0] for own in found.values() if len({name for name, _ in own}) == 1]


def find_licenses(docs: DataFrame, templates: DataFrame, least: float = 0.8) -> DataFrame:
    """Licence notices in ``docs``: one row for each passage that is like a template.

    Every line, paragraph and sentence, and every two or three neighbouring sentences, are compared
    with the templates of about their length, by the Dice coefficient over distinct word pairs.  Templates whose number of word pairs rules
    out a coefficient of ``least`` aren't looked at, nor are passages with too few pairs that
    any template has.  Case, and all but letters and digits, are ignored.  Returns ``doc_id``,
    ``license_id`` of the most similar template, ``dice`` and the normalised ``passage``.
    Templates and passages of fewer than two words, and null or empty texts, match nothing.
    A passage that a document repeats is given once; passages may overlap.
    """
    notices = with_columns_once(templates.select("license_id", "notice"), {"words": _words(_normal("notice"))}).where("size(words) > 1")
    m = F.size("notice")
    notices = notices.select("license_id", _pairs("words").alias("notice"))
    # A template stands under each size class that a passage may have to be that like it.
    low, high = F.ceil(m * least / (2 - least) - 1e-9).cast("int"), F.floor(m * (2 - least) / least + 1e-9).cast("int")
    notices = notices.select("*", low.alias("low"), high.alias("high"), F.explode(F.sequence(_size_class(low), _size_class(high))).alias("class"))
    notices = saved(notices, "licence-notices")
    smallest = notices.agg(F.coalesce(F.min("low"), F.lit(1))).first()[0]
    known = [r[0] for r in notices.select(F.explode("notice").alias("pair")).select(F.col("pair").bitwiseAND(LOOKUP)).distinct().collect()]
    held = f"size(filter(pairs, x -> (x & {LOOKUP}L) in ({', '.join(f'{x}L' for x in known or [-1])})))"

    text = with_columns_once(docs.select("doc_id", "text"), {"normal": _normal(F.regexp_replace("text", SENTENCE_END, f"$1{MARK}"))})
    # Most texts have fewer known pairs than the shortest template needs, which is seen without cutting them up.
    text = with_columns_once(text.select("doc_id", "normal"), {"words": _words("normal")}).where("size(words) > 1")
    text = with_columns_once(text.select("doc_id", "normal", "words"), {"pairs": _pairs("words")}).where(F.expr(held) >= smallest)
    sentences = F.filter(F.split("normal", rf"{MARK}|\n *\n"), lambda x: x.rlike(r"[^ \n]"))
    text = with_columns_once(text.select("doc_id", "normal"), {"sentences": sentences})
    text = with_columns_once(text, {"sentence_pairs": F.transform("sentences", lambda x: _pairs(_words(x)))})
    # Sentences are put together only where one of them consists of known pairs for the most part.
    text = with_columns_once(text, {"near": F.expr(f"transform(sentence_pairs, pairs -> 2 * {held} >= size(pairs))")})
    some = " or ".join(f"get(near, i + {k})" for k in range(RUN))
    runs = ", ".join(f"array_join(slice(sentences, i + 1, {k + 1}), ' ')" for k in range(RUN))
    runs = F.expr(f"flatten(transform(near, (x, i) -> if({some}, array({runs}), array())))")
    pieces = F.concat(F.split("normal", "\n"), F.split("normal", rf"\n[ {MARK}]*\n"), runs)
    passages = text.select("doc_id", F.explode(F.array_distinct(pieces)).alias("passage"))
    passages = with_columns_once(passages, {"words": _words("passage")}).where(F.size("words") > F.greatest(F.lit(1), F.lit(smallest)))
    passages = with_columns_once(passages.select("doc_id", "words"), {"pairs": _pairs("words")})
    passages = passages.where(F.expr(held) >= F.size("pairs") * least / (2 - least) - 1e-9)
    passages = with_columns_once(passages, {"n": F.size("pairs"), "class": _size_class(F.size("pairs"))})
    dice = 2 * F.size(F.array_intersect("pairs", "notice")) / (F.size("pairs") + F.size("notice"))
    alike = passages.join(sized(notices, F.size("notice") + 4), "class").where("n between low and high")
    alike = alike.select("doc_id", "license_id", dice.alias("dice"), F.array_join("words", " ").alias("passage"))
    best = F.max(F.struct("dice", "license_id")).alias("best")
    return alike.where(F.col("dice") >= least).groupBy("doc_id", "passage").agg(best).select("doc_id", "best.license_id", "best.dice", "passage")


def _normal(text: Column | str) -> Column:
    """Lower case, with one space for whatever is neither letter, digit, line break nor ``MARK``."""
    return F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}\n{MARK}]+", " ")


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(text, rf"[ \n{MARK}]+"), "")


def _pairs(words: Column | str) -> Column:
    """Hashes of the distinct pairs of neighbouring words; there must be a word."""
    n = F.size(words) - 1
    return F.array_distinct(F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.xxhash64(a, b)))


def _size_class(pairs: Column) -> Column:
    return F.floor(F.log2(pairs)).cast("int")
