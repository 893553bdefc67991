"""Licence detection by canonical digest.

Each text is normalised to its legally significant content, loosely following the SPDX matching
guidelines, and its SHA-256 digest is joined to the digests of known licences. Only an entire text,
paragraph or line can match, so a sentence that merely mentions or denies a licence never matches,
and neither does a licence with a modified clause.
"""

from importlib import resources
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.functions.columns import named_exprs
from tastetrail.operators.joins import lookup_join

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps words that are interchangeable in a licence to their canonical form.
EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Canonical digests of the official texts that are too long to bundle. The second Apache entry is
# the licence without its appendix. Recompute these digests if the canonical form changes.
LONG_LICENSE_DIGESTS = [
    ("Apache-2.0", "6f675cc73646bb92fb7b327b6f4639209f1f899ade963341845570fbd291b789"),
    ("Apache-2.0", "a4f386809f17360ea2ca2669ab7e900b0c8599ee1f4b71480603bb26801a7a47"),
    ("CC0-1.0", "b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a"),
    (
        "GFDL-1.3-only",
        "d476eb62f234898b510a9fa64d5c46f8634626004f69b955df0d237060220fa5",
    ),
    (
        "GPL-2.0-only",
        "c12db85107cfff8ad5fff376ea54b3df817edeeafaaae315183444f6d3cf55fc",
    ),
    (
        "GPL-3.0-only",
        "2fa3c6bc021b82a5df42512e987086f84fac319f4f44c0393cb0341e3b728014",
    ),
    (
        "LGPL-2.1-only",
        "82b3b7413e20427e3d7270a6d90c943158f18dccd74d78fc8067ec45f48f6ab0",
    ),
    (
        "LGPL-3.0-only",
        "ab857303cd104f0c51897ae82fb83adcc6f394e2df6f19ce3da8375b998050a5",
    ),
    ("MPL-1.1", "2205d6f9eea4120f138dac498877518ea58f24e8b9b636d92049d712a9bcd425"),
    ("MPL-2.0", "7c55c4c1bee6de51aea0c99afbc4668ca165c8ca27f3e7b72ae0e0eed5c99013"),
]

# Aliases that one-line notices use for each licence, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ["Zero-Clause BSD License"],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "ISC": [],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1"],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "MIT": ["Expat License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
    "Zlib": [],
}

# Alternatives for each part of a one-line notice, in order; the licence name follows them.
NOTICE_PHRASES = (
    ["", "This work is", "This file is", "This project is", "This software is"],
    ["licensed", "released", "distributed"],
    ["under", "under a", "under the", "under the terms of the"],
)

# Matches a copyright line, optionally followed by an "all rights reserved" line.
_DECORATION = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = (
    rf"(?m)^{_DECORATION}(?:copyright\h*+(?:\(c\)|©|[\[<]|\d{{4}})|©|\(c\)\h*+\d{{4}}).*+"
    rf"(?:\R{_DECORATION}all rights reserved\.?\h*+$)?"
)
# Matches a list item number, which other copies of a licence may render as a bullet.
_ITEM_NUMBER = r"[.:;]\s[^\p{L}\p{N}]{0,40}+\d{1,2}[.)](?=\s)"


def canonical_text(text: Column) -> Column:
    """Normalise case and spelling; strip copyright lines, numbering, punctuation and whitespace."""
    return _normalize_spelling(_strip_copyright_lines(text))


def _strip_copyright_lines(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")


def _normalize_spelling(text: Column) -> Column:
    spellings = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_WORDS.items() for word in pair)
    )
    unnumbered = F.regexp_replace(text, _ITEM_NUMBER, " ")
    words = F.regexp_extract_all(unnumbered, F.lit(r"[\p{L}\p{N}]+|&"), 0)

    def normalize_word(word: Column) -> Column:
        return F.when(word.isin(*EQUIVALENT_WORDS), spellings[word]).otherwise(word)

    return F.concat_ws("", F.transform(words, normalize_word))


def license_digests(texts: DataFrame) -> DataFrame:
    """Map ``(license, text)`` to ``(license, digest)``, the SHA-256 of :func:`canonical_text`."""
    return texts.select(
        "license", F.sha2(canonical_text(F.col("text")), 256).alias("digest")
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``(license, digest)`` for common licences, their headers and standard notices."""
    license_dir = resources.files(__package__) / "license_texts"
    rows = [(RIGHTS_RESERVED, "All rights reserved.")]
    for file in license_dir.iterdir():
        spdx_id, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        names = [f"{spdx_id} License", *LICENSE_NAMES[spdx_id]]
        titles = map(" ".join, product(["", "The"], names, ["", f"({spdx_id})"]))
        rows += [(spdx_id, f"{title}\n{text}") for title in ["", *titles]]
    for spdx_id, names in LICENSE_NAMES.items():
        notices = product(*NOTICE_PHRASES, [spdx_id, *names], ["", "License"])
        rows += [(spdx_id, " ".join(phrases)) for phrases in notices]
        rows.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
    digests = license_digests(
        spark.createDataFrame(rows, "license string, text string")
    )
    return digests.union(
        spark.createDataFrame(LONG_LICENSE_DIGESTS, "license string, digest string")
    )


def scan_licenses(docs: DataFrame, known_digests: DataFrame | None = None) -> DataFrame:
    """Return each document's ``doc_id``, canonical ``digest`` and matched licences.

    ``license`` is the full-text match, or null. ``licenses`` contains that match if there is one,
    and otherwise all paragraph and line matches, sorted. Null and empty texts match nothing. Rows
    are deduplicated by id and canonical text.

    ``known_digests`` holds any number of :func:`license_digests` rows and defaults to
    :func:`known_licenses`. If several licences share a digest, the first by name is reported.
    """
    known_digests = (
        known_licenses(docs.sparkSession) if known_digests is None else known_digests
    )
    license_lookup = (
        known_digests.groupBy(F.col("digest").alias("part"))
        .agg(*named_exprs(license="min(license)"))
        .filter("part <> sha2('', 256)")
    )
    texts = docs.select(
        "doc_id", _strip_copyright_lines(F.coalesce("text", F.lit(""))).alias("text")
    )
    parts = F.concat(
        F.array("text"), F.split("text", r"\n[\h\r]*+\n"), F.split("text", "\n")
    )
    part_digests = F.transform(
        F.array_distinct(parts), lambda part: F.sha2(_normalize_spelling(part), 256)
    )
    hashed = texts.select("doc_id", part_digests.alias("all"))
    exploded = hashed.selectExpr(
        "doc_id", "all[0] AS digest", "explode_outer(all) AS part"
    )
    matches = lookup_join(exploded, license_lookup, "part", "left").filter(
        "part = digest OR license IS NOT NULL"
    )
    full_match = "min(license) FILTER (WHERE part = digest)"
    licenses = f"if({full_match} IS NULL, sort_array(collect_set(license)), array({full_match}))"
    return matches.groupBy("doc_id", "digest").agg(
        *named_exprs(license=full_match, licenses=licenses)
    )
