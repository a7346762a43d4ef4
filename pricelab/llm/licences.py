"""Which licence covers each file: notices matched to templates, then inheritance.

A notice is matched by the cosine of its sparse TF-IDF vector with those of
licence templates: short notices, the standard headers of source files, and whole
licence texts. A file is covered by a notice in its own text; failing that, by the
licence file of the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.llm.texts import read_corpus
from pricelab.session import checkpoint_dir

# Common licence notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
# What notices call the licences. A GNU licence without a version means any version.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3", "AGPL-3.0"],
    "AGPL-3.0-or-later": ["GNU Affero General Public License", "GNU AGPL"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0",
                        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0",
                        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3", "GPL-3.0"],
    "ISC": ["ISC License"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU LGPL"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "MIT": ["MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
}
PHRASES = [
    "{}", "Licensed under the {}", "Released under the {}", "Distributed under the {}",
    "This work is licensed under the {}", "This project is licensed under the {}",
    "This project is licensed under the {} - see the LICENSE file for details",
    "This software is released under the terms of the {}", "SPDX-License-Identifier: {}"]
GNU_HEADER = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as "
    "published by the Free Software Foundation, either version {2} of the License, or (at your option) any "
    "later version.",
    "{0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.",
    "You should have received a copy of the GNU {1} along with this program. If not, see "
    "<https://www.gnu.org/licenses/>.")
APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0",
    'Unless required by applicable law or agreed to in writing, software distributed under the License is '
    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
    "See the License for the specific language governing permissions and limitations under the License.")
MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
    "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.")
BSD_HEADER = ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.")
# Terms that tell a licence from a freer one with nearly the same words, and version numbers.
# A text that has more than twice as many of a group as a template does not fall under it.
MARKS = [["affero", "agpl"], ["lesser", "lgpl", "library"], ["nc", "noncommercial"], ["nd", "noderivatives", "noderivs"],
         ["sa", "sharealike"], ["1"], ["2"], ["3"], ["4"]]
MOST = 127  # of a group are counted, in 7 bits
LEAST_COSINE = 0.8
# A notice of at least so many words is compared with headers and licence texts too.
LONG = 12
# A notice may spread over so many paragraphs.
PARAGRAPHS = 8
LICENCE_FILE = r"(?i)^(\w+://[^?#]*)/(?:un)?(?:licen[cs]es?|copying)(?:[-_.][^/?#]*)?/?(?:[?#].*)?$"
INLINE = "a|abbr|b|bdi|bdo|cite|code|em|font|i|kbd|mark|q|s|small|span|strong|sub|sup|tt|u|var|wbr"

# (licence, text, kind) of a template; a match of a higher kind is better evidence.
Template = tuple[str, str, int]


def short_templates() -> list[Template]:
    """Notices of one sentence. Names without a version are the weakest evidence."""
    named = [(licence, phrase.format(name), 0 if licence.endswith("-or-later") else 1)
             for licence, names in NAMES.items() for name in names for phrase in PHRASES]
    return [(licence, notice, 1) for licence, notice in TEMPLATES.items()] + named


def long_templates() -> list[Template]:
    """Standard headers, whole and by their first paragraph, and whole licence texts."""
    headers = [("Apache-2.0", APACHE_HEADER), ("MPL-2.0", (MPL_HEADER,)), ("BSD-3-Clause", (BSD_HEADER,))]
    for licence, name, version in (
            ("AGPL-3.0", "Affero General Public License", "3"),
            ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3")):
        headers.append((licence, tuple(p.format("This program", name, version) for p in GNU_HEADER)))
    found = [(licence, text, 2) for licence, parts in headers for text in {parts[0], " ".join(parts)}]
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        found.append((path.stem, path.read_text(encoding="utf-8"), 3))
    # The grant alone tells the MIT licence, whose paragraphs are often apart.
    grant = next(text for licence, text, kind in found if licence == "MIT" and kind == 3).split("\n\n")[0]
    return [*found, ("MIT", grant, 2)]


def terms(text: Column) -> Column:
    """Lower-case words and numbers of a text, without empty ones."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def template_terms(text: str) -> list[str]:
    """The terms of a template, as ``terms`` finds them."""
    return re.findall("[a-z0-9]+", text.lower())


def term_weights(texts: DataFrame, vocabulary: list[str]) -> tuple[dict[str, float], float]:
    """Weight of each term of ``vocabulary``, and of all other terms.

    A term's weight falls with the number of ``texts`` (terms) that have it. Terms
    outside the vocabulary weigh as much as a term of one text.
    """
    held = texts.select(F.explode(F.array_append(F.array_distinct("terms"), "")).alias("term"))
    counts = {row.term: row["count"] for row in
              held.filter(F.col("term").isin(["", *vocabulary])).groupBy("term").count().collect()}
    total = 1 + counts.get("", 0)
    return ({term: math.log(1 + total / (1 + counts.get(term, 0))) for term in vocabulary},
            math.log(1 + total / 2))


def unit_vector(text: str, weights: dict[str, float]) -> dict[str, float]:
    """TF-IDF vector of a template, scaled to length 1."""
    own = template_terms(text)
    vector = {term: own.count(term) * weights[term] for term in sorted(set(own))}
    norm = math.hypot(*vector.values())
    return {term: w / norm for term, w in vector.items()}


def needed_terms(vector: dict[str, float], least: float, weights: dict[str, float] | None = None) -> list[str]:
    """The heaviest terms of a unit vector; what has none of them has a cosine below ``least``.

    With ``weights`` these are the rarest terms instead, which fewer other texts have.
    """
    by = weights or vector
    ordered = sorted(vector, key=lambda term: (-by[term], term))
    keep = 1
    while keep < len(ordered) and math.hypot(*(vector[t] for t in ordered[keep:])) >= least:
        keep += 1
    return ordered[:keep]


def has_any(words: Column, needed: set[str]) -> Column:
    """Whether an array of terms has one of ``needed``."""
    return F.exists(words, lambda t: t.isin(sorted(needed)))


def mark_counts(words: Column) -> Column:
    """How many terms of each group of MARKS an array of terms has, packed into one number."""
    def among(terms_: Column, wanted: list[str]) -> Column:
        return F.filter(terms_, lambda t: t.isin(wanted))

    marked = among(words, [term for group in MARKS for term in group])
    packed = F.lit(0).cast("long")
    for i, group in enumerate(MARKS):
        packed += F.shiftleft(F.least(F.size(among(marked, group)), F.lit(MOST)).cast("long"), 7 * i)
    return packed


def allowed_marks(template: Template) -> list[int]:
    """Most terms of each group of MARKS that a text under ``template`` has.

    Whole licence texts number their sections, so there numbers tell nothing.
    """
    own = template_terms(template[1])
    return [MOST if group[0].isdigit() and template[2] == 3 else 2 * sum(map(own.count, group)) for group in MARKS]


def match_notices(units: DataFrame, templates: list[Template], vectors: list[dict[str, float]],
                  weights: dict[str, float], other: float, least: float = LEAST_COSINE) -> DataFrame:
    """(key, pos, kind, licence, similarity) of the texts (key, pos, unit, terms) that are notices.

    A text goes to the template most like it that has its distinguishing terms; of
    equally good ones to the first by name.
    """
    entries: dict[str, list[tuple[int, float]]] = {}
    for i, vector in enumerate(vectors):
        for term, x in vector.items():
            entries.setdefault(term, []).append((i, x))
    spark = units.sparkSession
    table = F.broadcast(spark.createDataFrame(
        [(term, weights[term], own) for term, own in entries.items()],
        "term string, weight double, entries array<struct<template: int, x: double>>"))
    names = F.broadcast(spark.createDataFrame(
        [(i, template[0], template[2], allowed_marks(template)) for i, template in enumerate(templates)],
        "template int, licence string, kind int, allowed array<int>"))
    # Few bytes become many rows here: deal the texts to all tasks first. All that follows stays within a text,
    # so neither its single terms nor the templates that have them are ever moved.
    tasks, text = int(spark.conf.get("spark.sql.shuffle.partitions")), ["key", "pos", "unit"]
    worded = (units.repartition(tasks, *text).withColumn("marks", mark_counts(F.col("terms")))
              .select(*text, "marks", F.explode("terms").alias("term"))
              .groupBy(*text, "marks", "term").agg(F.count("*").alias("n")).join(table, "term", "left")
              .withColumn("w", F.col("n") * F.coalesce("weight", F.lit(other))))
    square, known = F.col("w") * F.col("w"), F.col("entries").isNotNull()
    sums = worded.select(
        "*", F.sqrt(F.sum(square).over(Window.partitionBy(*text))).alias("norm"),
        F.sqrt(F.sum(F.when(known, square)).over(Window.partitionBy(*text))).alias("most"))
    # No template can be more like a text than the terms that any template has.
    products = (sums.filter(known & (F.col("most") >= least * F.col("norm")))
                .select(*text, "marks", "norm", "w", F.inline("entries"))
                .groupBy(*text, "marks", "norm", "template").agg(F.round(F.sum(F.col("w") * F.col("x")), 9).alias("dot"))
                .filter(F.col("dot") / F.col("norm") >= least).join(names, "template"))
    for i in range(len(MARKS)):
        products = products.filter(F.shiftright("marks", 7 * i).bitwiseAND(MOST) <= F.col("allowed")[i])
    best = F.max(F.struct("dot", "kind", (-F.col("template")).alias("order"), "licence"))
    return (products.groupBy(*text, "norm").agg(best.alias("best"))
            .select("key", "pos", "best.kind", "best.licence", (F.col("best.dot") / F.col("norm")).alias("similarity")))


def find_notices(texts: DataFrame) -> DataFrame:
    """(key, pos, kind, licence, similarity) of the notices in ``texts`` (key, paragraphs).

    Compared are lines, sentences, paragraphs, runs of paragraphs and the whole
    text. ``pos`` is 0 for what a text begins with and -1 for the whole text.
    """
    short, long = sorted(short_templates()), sorted(long_templates())
    vocabulary = sorted({term for _, text, _ in [*short, *long] for term in template_terms(text)})
    whole = texts.withColumn("terms", terms(F.array_join("paragraphs", " ")))
    weights, other = term_weights(whole, vocabulary)
    short_vectors, long_vectors = ([unit_vector(text, weights) for _, text, _ in group] for group in (short, long))
    short_needed, long_needed = ({t for v in group for t in needed_terms(v, LEAST_COSINE, weights)}
                                 for group in (short_vectors, long_vectors))
    likely = whole.filter(has_any(F.col("terms"), short_needed | long_needed)).select("key", "paragraphs").checkpoint()
    paragraphs = likely.select("key", "paragraphs", F.posexplode("paragraphs").alias("at", "text"))
    # Lines as they are broken, and sentences across line breaks.
    flat = F.regexp_replace("text", r"\s+", " ")
    pieces = F.concat(F.split("text", r"\s*\n\s*"), F.split(flat, r"(?<=[.!?;]) (?=\p{Lu})"), F.array(flat))
    lines = (paragraphs.filter(has_any(terms(F.col("text")), short_needed))
             .select("key", "at", flat.alias("flat"), F.posexplode(pieces).alias("unit", "line"))
             .select("key", (F.col("at") * 2 + (~F.startswith("flat", "line")).cast("int")).alias("pos"),
                     "unit", terms(F.col("line")).alias("terms"))
             .filter(has_any(F.col("terms"), short_needed)))
    runs = (paragraphs.filter(has_any(terms(F.col("text")), long_needed))
            .select("key", "at", "paragraphs", F.explode(F.sequence(F.lit(1), F.least(
                F.lit(PARAGRAPHS), F.size("paragraphs") - F.col("at")))).alias("unit"))
            .select("key", (F.col("at") * 2).alias("pos"), "unit",
                    terms(F.array_join(F.slice("paragraphs", F.col("at") + 1, F.col("unit")), " ")).alias("terms")))
    everything = likely.select("key", F.lit(-1).alias("pos"), F.lit(0).alias("unit"),
                               terms(F.array_join("paragraphs", " ")).alias("terms"))
    blocks = runs.union(everything).filter(F.size("terms") >= LONG)
    return (match_notices(lines, short, short_vectors, weights, other)
            .union(match_notices(blocks, long, long_vectors, weights, other)))


def scan(files: DataFrame, texts: DataFrame) -> DataFrame:
    """(key, licence, similarity, origin, directory) of every file (key, directory, named).

    origin is "own" for a file with a notice in its ``texts`` (key, paragraphs),
    "inherited" for one below a directory with a licence file, else null. A
    licence file is one that is ``named`` so, is a licence text as a whole, or
    starts with its notice. Of several licence files in a directory the most
    frequent licence counts, then the first by name.
    """
    checkpoint_dir(files.sparkSession)
    notices = find_notices(texts).groupBy("key").agg(
        F.max(F.struct("kind", "similarity", -F.col("pos"), "licence")).alias("own"),
        F.min(F.when(F.col("pos") == 0, F.col("licence"))).alias("title"),
        F.max((F.col("pos") == -1) & (F.col("kind") == 3)).alias("whole"))
    marked = files.join(notices, "key", "left").checkpoint()
    given = F.when(F.col("named") | F.col("whole"), F.col("own.licence")).otherwise(F.col("title"))
    ranked = (marked.withColumn("given", given).filter("given IS NOT NULL AND directory IS NOT NULL")
              .groupBy("directory", "given").agg(F.count("*").alias("n"))
              .groupBy("directory").agg(F.min(F.struct(-F.col("n"), F.col("given").alias("licence"))).alias("given")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("ancestor")))
    inherited = (marked.select("directory").filter("directory IS NOT NULL").distinct()
                 .select("directory", F.inline(above))
                 .join(ranked.select(F.col("directory").alias("ancestor"), "given.licence"), "ancestor")
                 .groupBy("directory").agg(F.max(F.struct("depth", "licence", "ancestor")).alias("nearest")))
    own = F.col("own").isNotNull()
    return marked.join(inherited, "directory", "left").select(
        "key", F.coalesce("own.licence", "nearest.licence").alias("licence"), "own.similarity",
        F.when(own, "own").when(F.col("nearest").isNotNull(), "inherited").alias("origin"),
        F.when(own, F.col("directory")).otherwise(F.col("nearest.ancestor")).alias("directory"))


def html_paragraphs(html: Column) -> Column:
    """Texts of the blocks and comments of a page, without scripts; inline tags do not split them."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>", "")
    text = F.regexp_replace(text, r"(?s)<!--(.*?)-->", "\u0001$1\u0001")
    text = F.regexp_replace(text, rf"(?i)</?(?:{INLINE})(?:\s[^>]*)?>", "")
    text = F.regexp_replace(text, r"(?i)<br\b[^>]*>", "\n")
    blocks = F.split(text, r"<[/!?a-zA-Z][^>]*>|\u0001|\n\s*\n")
    return F.filter(F.transform(blocks, lambda block: F.regexp_replace(block, r"^\s+|\s+$", "")), lambda b: b != "")


def page_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence of every web page: its own notice, or that of the nearest site folder above it.

    Pages are files in the folders of their address.
    """
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.filter("html IS NOT NULL").select(
        F.col("page_id").alias("key"), html_paragraphs(F.col("html")).alias("paragraphs"))
    named = F.regexp_extract("url", LICENCE_FILE, 1)
    folder = F.regexp_extract(F.when(named != "", F.concat(named, F.lit("/"))).otherwise(F.col("url")),
                              r"^\w+://([^?#]*)/", 1)
    files = pages.select(F.col("page_id").alias("key"), F.nullif(folder, F.lit("")).alias("directory"),
                         F.coalesce(named != "", F.lit(False)).alias("named"))
    return scan(files, texts).withColumnRenamed("key", "page_id")
