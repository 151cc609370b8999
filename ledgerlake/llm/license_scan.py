"""Finding documents that are known licence texts or carry known licence notices.

Texts that differ only in case, punctuation, line breaks, copyright lines or
equivalent spellings have one canonical form. Its digest is joined with the
digests of the known texts, so a scan costs one pass, however many are known.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One-line notices, by licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Licensed under the GNU General Public License v2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License v2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License v3.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
# Ends the terms of licences that are also published without the advice on their use that follows.
TERMS_END = "END OF TERMS AND CONDITIONS"
# Spellings that count as the same, first the one that stays.
SPELLINGS = [("license", "licence"), ("noninfringement", "non infringement"), ("merchantability", "merchantibility"),
             ("organization", "organisation"), ("acknowledgment", "acknowledgement"), ("and or", "and/or"), ("copyright holder", "copyright owner")]
# A line that only names who holds the copyright, or that all rights are reserved; not a list's third item, "(c) You must".
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n(©]*(copyright\s*\(c\)|(copyright\s*)?©|(copyright|\(c\))\s*[<\[\d]|all rights reserved).*$"


def known_texts() -> list[tuple[str, str]]:
    """Licence names with their full texts, shortest first, and notices; also without the advice after the terms and with either kind of web address."""
    folder = Path(__file__).with_name("license_texts")
    texts = sorted(((p.stem, p.read_text(encoding="utf-8")) for p in folder.glob("*.txt")), key=lambda known: len(known[1])) + NOTICES
    texts += [(name, text[: text.index(TERMS_END) + len(TERMS_END)]) for name, text in texts if TERMS_END in text]
    secure = [(name, text.replace("http://", "https://")) for name, text in texts]
    return list(dict.fromkeys(texts + secure + [(name, text.replace("https://", "http://")) for name, text in secure]))


def canonical(text: Column) -> Column:
    """Canonical form of a text; empty for a null."""
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, ""))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for kept, other in SPELLINGS:
        words = F.replace(words, F.lit(other.replace("/", " ")), F.lit(kept))
    return F.trim(words)


def license_scan(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Known licences that documents consist of or mention in a line of their own.

    ``known`` lists names and texts, by default ``known_texts()``. Returns doc_id,
    line, digest and license. Every input row has a row with line 0 for its
    whole text, whose license is null unless the text is a known one; each
    single line that is a known text adds a row with its number. A null text has
    the digest of the empty one, which is no licence. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = spark.createDataFrame(known_texts() if known is None else known, "license string, text string")
    digests = texts.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))
    # Only lines that mention a licence are looked up.
    lines = F.transform(F.split("text", "\n"), lambda t, i: F.struct((i + 1).alias("line"), t.alias("text")))
    notices = F.filter(lines, lambda e: e["text"].rlike(r"(?i)licen[sc]e|public domain"))
    whole = F.struct(F.lit(0).alias("line"), F.col("text").alias("text"))
    several = F.size(F.split("text", "\n", 2)) > 1
    parts = docs.select("doc_id", F.explode(F.concat(F.array(whole), F.when(several, notices).otherwise(F.array().cast("array<struct<line:int,text:string>>")))).alias("part"))
    found = parts.select("doc_id", "part.line", F.sha2(canonical(F.col("part.text")), 256).alias("digest")).join(F.broadcast(digests), "digest", "left")
    return found.where((F.col("line") == 0) | F.col("license").isNotNull()).select("doc_id", "line", "digest", "license")
