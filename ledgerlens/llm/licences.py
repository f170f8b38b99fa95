"""Licence scans: match whole texts with known licence texts by digest.

Known texts and scanned texts are brought to one canonical form first: lower
case, no copyright or title lines, no punctuation, one spelling for words that are
written in two ways. Equal forms have equal digests, so the scan is a hash join.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Full licence texts, one file for each SPDX identifier.
TEXTS = Path(__file__).parent / "licence_texts"
#: The line after which a licence only tells how to apply it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Lines that name a short licence above its text, in canonical form.
TITLE = r"^(the )?((new|modified|simplified|revised) )?(mit|isc|zlib|bsd|bsd [23] clause|[23] clause bsd)( expat)? license( mit| isc)?$"
#: Licence notices and short licences in one paragraph, by SPDX identifier.
KNOWN = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
        OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE.""",
    ],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"],
}

#: Spellings that occur in two forms in licence texts, and the one that counts.
SPELLINGS = {"licence": "license", "organisation": "organization", "favour": "favor", "judgement": "judgment", "noncommercial": "non commercial"}


def canonical_line(line: Column) -> Column:
    """The form in which lines are compared; null for a copyright or title line."""
    form = F.lower(line)
    owned = form.rlike(r"^[^a-z0-9©(]*(copyright|\(c\)|©) .*(\d{4}|\bby\b)|^\W*all rights reserved\W*$")
    bare = F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "))
    for written, counts in SPELLINGS.items():
        bare = F.replace(bare, F.lit(written), F.lit(counts))
    return F.when(~owned & ~bare.rlike(TITLE), bare)


def _forms(texts: DataFrame, key: str) -> DataFrame:
    """Canonical forms of each text: ``whole``, its ``paragraphs`` and its ``lines``."""
    lines = F.transform(F.split("text", "\n"), canonical_line)
    forms = texts.where("text is not null").select(key, F.explode(F.array(lines)).alias("lines"))
    joined = F.array_join(F.transform("lines", lambda x: F.when(x == "", "\n").otherwise(x)), " ")
    forms = forms.select(key, F.array_compact("lines").alias("lines"), F.explode(F.array(joined)).alias("joined"))
    paragraphs = F.filter(F.split(F.trim("joined"), r"\s*\n\s*"), lambda x: x != "")
    return forms.select(key, F.trim(F.regexp_replace("joined", r"\s+", " ")).alias("whole"), F.explode(F.array(paragraphs)).alias("paragraphs"), "lines")


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in table of licence texts: ``license_id`` and ``text``."""
    rows = [(name, text) for name, texts in KNOWN.items() for text in texts]
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        rows += [(path.stem, part) for part in {text, text.split(END_OF_TERMS)[0]}]
    return spark.createDataFrame(rows, "license_id string, text string")


def licence_matches(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Find the documents that are, or hold, a known licence text.

    ``known`` has ``license_id`` and ``text``; the built-in table is the default.
    Texts are compared whole: the document, each paragraph (between empty
    lines), each line, and each run of as many paragraphs as a known text has
    that begins like it. Returns ``doc_id``, ``license_id``, ``whole_text``
    (the document is nothing else) and ``n_places``. Null and empty texts match nothing.
    """
    known = _forms(known if known is not None else known_licences(docs.sparkSession), "license_id").where("whole <> ''")
    digests = known.select("license_id", F.sha2("whole", 256).alias("digest")).distinct()
    several = known.where(F.size("paragraphs") > 1).groupBy(F.xxhash64(F.get("paragraphs", F.lit(0))).alias("first"))
    sizes = [x for row in several.agg(F.collect_set(F.size("paragraphs")).alias("sizes")).collect() for x in (F.lit(row["first"]), F.array(*map(F.lit, row["sizes"])))]
    units = [F.array("whole"), F.col("paragraphs"), F.col("lines")]
    if sizes:
        begun = F.create_map(*sizes)

        def runs(paragraph: Column, i: Column) -> Column:
            return F.transform(F.coalesce(begun[F.xxhash64(paragraph)], F.array().cast("array<int>")), lambda size: F.array_join(F.slice("paragraphs", i + 1, size), " "))

        units.append(F.flatten(F.transform("paragraphs", runs)))
    forms = _forms(docs, "doc_id").select("doc_id", F.posexplode(F.array_distinct(F.concat(*units))).alias("unit", "form")).where("form <> ''")
    found = forms.select("doc_id", "unit", F.sha2("form", 256).alias("digest")).join(digests, "digest")
    return found.groupBy("doc_id", "license_id").agg((F.min("unit") == 0).alias("whole_text"), F.count("*").alias("n_places"))
