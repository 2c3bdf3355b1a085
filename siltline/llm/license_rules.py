"""Licence detection rules: phrase normalization, sentence patterns, and the sentence sequences of common licences.

All patterns are Java regular expressions. Licences are named by their SPDX identifiers where they have one.
"""

from __future__ import annotations

# A sentence is treated as legal text if it contains one of these keywords (case-insensitive).
KEYWORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "rights reserved",
        "permission",
        "redistribut",
        "warrant",
        "liable",
        "endorse",
    ),
    *(
        "public domain",
        "creative commons",
        "cc by",
        "cc-by",
        "cc0",
        "gpl",
        "free software",
        "advertising materials",
    ),
    *("misrepresented", " under ", "shall be used"),
)

# Many keywords are also common words, so a text with no known sentence must match this to count as legal text.
LEGAL_TERM = r"(?i)licen[cs]|copyright|©|rights\s+reserved|public\s+domain|creative\s+commons|\b(?:[al]?gpl|cc[ -]by)"

# (pattern, replacement) pairs, applied in order to a lowercase sentence to give each phrase a canonical form.
EQUIVALENT_PHRASES = (
    (r"licenc", "licens"),
    (r"©|\(c\)", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?<=\d)\.0\b", ""),
    (r"(?<!\d)\.|\.(?!\d)|[^\p{L}\d.]+", " "),
    (r"(?<=gpl)v(?=\d)|\b(?:version|ver|v) *(?=\d)", " "),
    (r"\b(?:the|an?|gnu|either)\b", " "),
    (r" +", " "),
    (r"(?:lesser|library) general public license", "lgpl"),
    (r"affero general public license", "agpl"),
    (r"general public license", "gpl"),
    (r"free documentation license", "gfdl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative commons", "cc"),
    (r"cc attribution", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative works|atives|s)", "nd"),
    (
        r"\b(?:released|distributed|published|provided|available|modify it|modify this document) under",
        "licensed under",
    ),
    (
        r"subject to terms of|spdx license identifier|governed by|^ ?license(?= )",
        "licensed under",
    ),
    (r"under terms (?:and conditions )?of", "under"),
)

# A grant names its licence directly, or after another one (dual licensing). Negated grants do not match.
_GRANT_PATTERN = r"(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )licensed under (?:(?:\S+ ){1,6}?(?:or|and) )?"
_GNU_VERSIONS = {
    "GPL": ("1.0", "2.0", "3.0"),
    "LGPL": ("2.0", "2.1", "3.0"),
    "AGPL": ("3.0",),
    "GFDL": ("1.2", "1.3"),
}
_CC_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.") + r"(?![.\d])"


def _build_license_name_patterns() -> dict[str, str]:
    """Map each licence that can be granted in a single sentence to a regex for its normalized name."""
    patterns = {
        "MIT": r"mit\b",
        "ISC": r"isc\b",
        "Apache-2.0": r"apache (?:software )?(?:license )?2\b",
        "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
        "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
        "BSD": r"bsd\b(?! \d)",
        "MPL-1.1": r"mpl 1\.1",
        "MPL-2.0": r"mpl 2\b",
        "EPL-1.0": r"epl 1\b",
        "EPL-2.0": r"epl 2\b",
        "BSL-1.0": r"(?:boost software license|bsl 1\b)",
        "Zlib": r"zlib\b",
        "Unlicense": r"unlicense\b",
        "CC0-1.0": r"(?:cc )?(?:cc0|cc zero)\b",
    }
    for family, versions in _GNU_VERSIONS.items():
        acronym = family.lower()
        title = rf"{acronym}\b(?: {acronym})?+(?: license)?+(?: as published by free software foundation)?+"
        or_later = r"(?: of license)? or (?:at your option )?(?:any )?later"
        patterns[family] = rf"{title}(?! \d)"
        for version in versions:
            patterns[f"{family}-{version}-only"] = (
                f"{title} {_version_pattern(version)}(?!{or_later})"
            )
            patterns[f"{family}-{version}-or-later"] = (
                f"{title} {_version_pattern(version)}{or_later}"
            )
    for terms in _CC_TERMS:
        title = (
            rf"cc {terms.lower().replace('-', ' ')}\b(?! (?:nc|nd|sa)\b)(?: license)?+"
        )
        patterns[f"CC-{terms}"] = rf"{title}(?! \d)"
        patterns |= {
            f"CC-{terms}-{version}": f"{title} {_version_pattern(version)}"
            for version in _CC_VERSIONS
        }
    return patterns


_LICENSE_NAME_PATTERNS = _build_license_name_patterns()

# Maps each known sentence's identifier to a pattern found in its normalized form.
SENTENCE_PATTERNS = {
    "Copyright": r"\bcopyright (?:19|20)\d\d\b",
    "AllRightsReserved": r"\ball rights reserved\b",
    "MitPermission": r"permission is hereby granted free of charge to any person obtaining copy of this software",
    "MitNotice": r"above copyright notice and this permission notice (?:\S+ ){0,3}shall be included in all copies",
    "GoodNotEvil": r"software shall be used for good not evil",
    "IscPermission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or "
    r"without fee is hereby granted",
    "IscNotice": r"provided that above copyright notice and this permission notice appear in all copies",
    "BsdPermission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain (?:above )?copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce (?:above )?copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "ZlibPermission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": r"origin of this software must not be misrepresented",
    "ZlibAltered": r"altered source versions must be plainly marked as such",
    "Unencumbered": r"this is free and unencumbered software released into public domain",
    "Dedication": r"(?<!not )(?<!software )(?:dedicated to|released into|placed in(?:to)?) public domain",
    "ApacheTitle": r"apache license 2 january 2004",
    "Gpl2Title": r"\bgpl 2 june 1991",
    "Gpl3Title": r"\bgpl 3 29 june 2007",
    "AsIs": r"software is provided (?:\S+ ){0,12}?as is",
    "NoLiability": r"in no event (?:shall|will) (?:\S+ ){1,12}?liable",
    **{
        f"Grant:{licence}": _GRANT_PATTERN + pattern
        for licence, pattern in _LICENSE_NAME_PATTERNS.items()
    },
}
UNKNOWN_SENTENCE = "Unknown"

# (licence, sentence ids) pairs. The sentences must appear consecutively among a text's legal sentences.
# Rules apply in order and consume the sentences they match, so a longer licence must precede any that it contains.
RULES = (
    (
        "BSD-4-Clause",
        ("BsdPermission", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorsement"),
    ),
    ("BSD-3-Clause", ("BsdPermission", "BsdSource", "BsdBinary", "BsdEndorsement")),
    ("BSD-2-Clause", ("BsdPermission", "BsdSource", "BsdBinary", "AsIs")),
    ("JSON", ("MitPermission", "MitNotice", "GoodNotEvil")),
    ("MIT", ("MitPermission", "MitNotice")),
    ("MIT-0", ("MitPermission", "AsIs")),
    ("ISC", ("IscPermission", "IscNotice")),
    ("0BSD", ("IscPermission", "AsIs")),
    ("Zlib", ("ZlibPermission", "ZlibOrigin", "ZlibAltered")),
    ("Unlicense", ("Unencumbered",)),
    ("Apache-2.0", ("ApacheTitle",)),
    ("GPL-2.0-only", ("Gpl2Title",)),
    ("GPL-3.0-only", ("Gpl3Title",)),
    *((licence, (f"Grant:{licence}",)) for licence in _LICENSE_NAME_PATTERNS),
    ("Public-Domain", ("Dedication",)),
    ("All-Rights-Reserved", ("AllRightsReserved",)),
)
# When this sentence directly precedes a licence, it is treated as part of that licence, not as a separate match.
PREAMBLE = "AllRightsReserved"
