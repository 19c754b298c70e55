"""License scan by sentences: known sentences become identifiers, rules match their sequence.

Every sentence of a text, wrapped or not, is normalised and looked up among the sentences that license notices are
made of. The identifiers found, in text order, are matched against ordered rules: a rule claims its
identifiers, and later rules see only what is left. Everything runs as Spark SQL expressions within
the row, so a scan needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRANTED = r"((this (work|software|project|program|library|file|code) is )?(released|licensed|distributed|available|provided)( for use)?|" \
          r"you (can|may) redistribute (it )?and or modify (it|this \w+)) under (the )?(terms of )?(the )?"
LATER = r" or (at your option )?(any )?later( version)?"


def gnu_notice(name: str, version: str) -> str:
    """Pattern of the sentence that puts a work under a version of a GNU license."""
    published = "( as published by the free software foundation)?"
    return rf"{GRANTED}({name}){published}( either)?( version)? ?v?{version}( only)?( of the (gnu )?({name}|licen[sc]e))?{published}"


GNU = {"agpl-3": gnu_notice(r"gnu affero general public licen[sc]e|gnu agpl|agpl", "3( 0)?"),
       "lgpl-3": gnu_notice(r"gnu lesser general public licen[sc]e|gnu lgpl|lgpl", "3( 0)?"),
       "lgpl-2-1": gnu_notice(r"gnu lesser general public licen[sc]e|gnu lgpl|lgpl", "2 1"),
       "lgpl-2": gnu_notice(r"gnu (library|lesser) general public licen[sc]e|gnu lgpl|lgpl", "2( 0)?"),
       "gpl-3": gnu_notice(r"gnu general public licen[sc]e|gnu gpl|gpl", "3( 0)?"),
       "gpl-2": gnu_notice(r"gnu general public licen[sc]e|gnu gpl|gpl", "2( 0)?")}

#: Identifier of every known sentence: a regular expression over the whole normalised sentence.
SENTENCES = {
    "mit": GRANTED + r"mit( open source)?( licen[sc]e)?",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .*?",
    "as-is": r"the software is provided as is without warranty of any kind .*?",
    "notice-kept": r"the above copyright notice and this permission notice .*?shall be included in all copies or substantial portions of the software",
    "isc": GRANTED + r"isc( licen[sc]e)?",
    "isc-grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted "
                 r"provided that the above copyright notice and this permission notice appear in all copies",
    "apache-2": GRANTED + r"apache( licen[sc]e)?( version)? v?2( 0)?( (the )?licen[sc]e)?",
    "apache-2-use": r"you may not use this file except in compliance with the licen[sc]e",
    **{f"{name}-later": pattern + LATER for name, pattern in GNU.items()},
    **GNU,
    "later": r"(or )?(at your option )?any later version",
    "mpl-2": rf"({GRANTED}|this source code form is subject to the terms of the )(mozilla public licen[sc]e|mpl)( version)?( v)? 2( 0)?",
    "cc0": GRANTED + r"(creative commons )?(cc0|zero)( 1 0)?( universal)?( public domain dedication)?( licen[sc]e)?",
    "cc0-waiver": r"to the extent possible under law .*?ha(s|ve) (waived|dedicated) all copyright and related (or|and) neighbou?ring rights to .*?",
    "cc-by-nc-4": r"(this work is )?(released|licensed|available) under (a |the )?(cc by nc|creative commons attribution noncommercial) 4 0( international)?( licen[sc]e)?",
    "cc-by-sa-4": r"(this work is )?(released|licensed|available) under (a |the )?(cc by sa|creative commons attribution sharealike) 4 0( international)?( licen[sc]e)?",
    "cc-by-4": r"(this work is )?(released|licensed|available) under (a |the )?(cc by|creative commons attribution) 4 0( international)?( licen[sc]e)?",
    "bsd": r"redistribution and use in source and binary forms with or without modification are permitted .*?",
    "bsd-no-endorsement": r"neither the name .*? may be used to endorse or promote products .*?",
    "bsd-3-named": GRANTED + r"((new|modified|revised|3 clause|three clause) bsd|bsd (3|three) clause)( licen[sc]e)?",
    "bsd-2-named": GRANTED + r"((simplified|freebsd|2 clause|two clause) bsd|bsd (2|two) clause)( licen[sc]e)?",
    "unlicense": rf"{GRANTED}unlicense|this is free and unencumbered software released into the public domain",
    "public-domain": r"this (work|software|file) is (dedicated to|in) the public domain",
    "all-rights": r"(copyright (?:(?!copyright).)*?)?all rights reserved",
}

#: Says in other words what a known sentence says, or adds nothing to it: pattern and replacement.
REWORDED = [(r"(?<![^|\n])spdx license identifier[ |]", "licensed under "),
            (r"[ |](see|refer to) (the )?(accompanying |included |enclosed )?(licen[sc]e|copying)\b[^|\n]*", "")]

#: License and the identifiers that state it, in order of precedence; ``,`` follows every identifier
#: and others may stand between them.
RULES = [
    ("MIT", ["mit-grant", "notice-kept", "as-is"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit"]),
    ("Apache-2.0", ["apache-2", "apache-2-use"]),
    ("Apache-2.0", ["apache-2"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc"]),
    *((name + suffix, identifiers)
      for key, name in [("agpl-3", "AGPL-3.0"), ("lgpl-3", "LGPL-3.0"), ("lgpl-2-1", "LGPL-2.1"), ("lgpl-2", "LGPL-2.0"),
                        ("gpl-3", "GPL-3.0"), ("gpl-2", "GPL-2.0")]
      for suffix, identifiers in [("-or-later", [f"{key}-later"]), ("-or-later", [key, "later"]), ("", [key])]),
    ("MPL-2.0", ["mpl-2"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("BSD-3-Clause", ["all-rights", "bsd", "bsd-no-endorsement"]),  # the license's own text reserves all rights
    ("BSD-3-Clause", ["bsd", "bsd-no-endorsement"]),
    ("BSD-2-Clause", ["all-rights", "bsd"]),
    ("BSD-2-Clause", ["bsd"]),
    ("BSD-3-Clause", ["bsd-3-named"]),
    ("BSD-2-Clause", ["bsd-2-named"]),
    ("Unlicense", ["unlicense"]),
    ("Public-Domain", ["public-domain"]),
    ("Proprietary", ["all-rights"]),
]

#: Every known sentence has one of these words.
MARKS = r"(?i)licen[sc]e|copyright|permission|warranty|later|redistribut|endorse|domain|reserved|under\b"


def sentences(text: Column) -> Column:
    """Normalised sentences of a text, each on a line: lower case, with every run of other characters
    than letters and digits as one space. A sentence ends at ``.``, ``!`` or ``?`` before white space, or
    at a line without letters and digits. It may also end at a line end, ``:`` or ``;``, which become
    ``|``; comment marks there are dropped. Sentences without any of the words that known ones have are
    left out."""
    parts = F.split(text, r"(?<!\b[vV])[.!?]+(?=\s|$)|(?>\r\n?|\n)[^\p{L}\p{N}\r\n]*+[\r\n]")
    joined = F.lower(F.array_join(F.filter(parts, lambda part: part.rlike(MARKS)), "\u0000"))
    spaced = F.regexp_replace(joined, r"[^\p{L}\p{N}:;\r\n\x00]+", " ")
    broken = F.regexp_replace(spaced, r" ?[:;\r\n][ :;\r\n]*+(?:(?:dnl|rem) )?", "|")
    return F.regexp_replace(broken, r"[ |]*+\x00[ |]*+|^[ |]+|[ |]+$", "\n")


def sentence_ids(found: Column) -> Column:
    """Identifiers of the known ones among normalised sentences, in text order. A known sentence starts
    and ends where a sentence does or may."""
    for pattern, replacement in REWORDED:
        found = F.regexp_replace(found, pattern, replacement)
    for identifier, pattern in SENTENCES.items():
        found = F.regexp_replace(found, rf"(?<![^|\n])(?:{pattern.replace(' ', '[ |]')})(?![^|\n])", f"\n#{identifier}\n")
    return F.regexp_extract_all(found, F.lit("#([a-z0-9-]+)"), F.lit(1))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``sentence_ids`` found in the text and the ``licenses`` they state, in order
    of precedence and each once. Reserved rights mean ``Proprietary`` only where no license is granted. A null or empty text has none; repeated rows are each scanned;
    other columns are ignored."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), sentence_ids(sentences(text)).alias("sentence_ids"))
    rest = F.concat(F.lit(","), F.array_join("sentence_ids", ","), F.lit(","))
    scanned = found.withColumn("_rest", rest).withColumn("_licenses", F.array().cast("array<string>"))
    for license_name, identifiers in RULES:
        pattern = "(,.*)?".join(f",{identifier}(?=,)" for identifier in identifiers)
        kept = "".join(f"${k}" for k in range(1, len(identifiers)))
        scanned = scanned.select(
            "doc_id", "sentence_ids", F.regexp_replace("_rest", pattern, kept).alias("_rest"),
            F.when(F.col("_rest").rlike(pattern), F.array_append("_licenses", F.lit(license_name)))
            .otherwise(F.col("_licenses")).alias("_licenses"))
    stated = F.array_distinct("_licenses")
    granted = F.array_remove(stated, "Proprietary")
    return scanned.select("doc_id", "sentence_ids", F.when(F.size(granted) > 0, granted).otherwise(stated).alias("licenses"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document states."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
