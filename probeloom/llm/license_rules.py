"""Sentence patterns for common license notices, and rules that map their sequences to licenses.

Sentence patterns are regular expressions over normalized text: lowercase words and numbers
separated by single spaces, with "licence" spelled "license". Licenses use their SPDX identifiers.
"""

from typing import NamedTuple

# License categories, ordered from most to least restrictive.
CATEGORIES = (
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)
RESERVED = "reserved"

# Prefilter: a license sentence must contain one of these substrings.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "redistribut",
    "domain",
    "warrant",
    "under",
    "commons",
)


class LicenseRule(NamedTuple):
    """A rule that identifies a license by an ordered sequence of sentence ids."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Licenses that a single sentence can grant: (SPDX id, category, name pattern, version).
_NAMED_LICENSES = (
    ("AGPL-3.0", "copyleft", "(?:gnu )?(?:affero general public license|agpl)", "3"),
    ("LGPL-3.0", "copyleft", "(?:gnu )?(?:lesser general public license|lgpl)", "3"),
    ("LGPL-2.1", "copyleft", "(?:gnu )?(?:lesser general public license|lgpl)", "2 1"),
    ("GPL-3.0", "copyleft", "(?:gnu )?(?:general public license|gpl)", "3"),
    ("GPL-2.0", "copyleft", "(?:gnu )?(?:general public license|gpl)", "2"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl)", "2"),
    ("EPL-2.0", "copyleft", "(?:eclipse public license|epl)", "2"),
    ("Apache-2.0", "permissive", "apache(?: software)?", "2"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl)", "1"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
        None,
    ),
    (
        "BSD-2-Clause",
        "permissive",
        "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
        None,
    ),
    ("MIT", "permissive", "(?:mit|expat)(?! 0)", None),
    ("ISC", "permissive", "isc", None),
    ("Unlicense", "public-domain", "unlicense", None),
    ("CC0-1.0", "public-domain", "(?:cc0|creative commons (?:zero|cc0))", None),
)

# Creative Commons license variants: (code, category, long name pattern).
_CC_LICENSES = (
    ("BY-NC-ND", "non-commercial", "attribution non ?commercial no ?deriv(?:ative)?s"),
    ("BY-NC-SA", "non-commercial", "attribution non ?commercial share ?alike"),
    ("BY-NC", "non-commercial", "attribution non ?commercial"),
    ("BY-ND", "no-derivatives", "attribution no ?deriv(?:ative)?s"),
    ("BY-SA", "copyleft", "attribution share ?alike"),
    ("BY", "permissive", "attribution"),
)
_CC_VERSIONS = ("3", "4")

_GRANT_PREFIX = (
    "(?:(?:licensed|released|distributed|published|available|provided|offered|modify it) under"
    "|subject to|governed by|spdx license identifier)"
    "(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)? "
    r"(?:(?:\w+ ){1,6}(?:or|and) (?:the )?)?"
)
_VERSION_PREFIX = (
    "(?: license)?(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
    "(?: version| ?v)? ?"
)

# A negated grant is not a license notice, regardless of which license it names.
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|isn t|cannot)(?: be| been)? "
    r"(?:\w+ under|subject to|governed by|in the public domain)\b"
)

_GRANT_PATTERNS = {
    **{
        (name, category): name_pattern + (_VERSION_PREFIX + version if version else "")
        for name, category, name_pattern, version in _NAMED_LICENSES
    },
    **{
        (f"CC-{code}-{version}.0", category): "(?:cc|creative commons) "
        f"(?:{code.lower().replace('-', ' ')}|{long_name}){_VERSION_PREFIX}{version}"
        for code, category, long_name in _CC_LICENSES
        for version in _CC_VERSIONS
    },
}

SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "all-rights-reserved": "all rights reserved",
    "as-is": r"software is provided (?:\w+ ){0,8}as is (?:\w+ ){1,6}warrant(?:y|ies)",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": "the above copyright notice and this permission notice shall be included",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted",
    "bsd-permission": "redistribution and use in source and binary forms with or without "
    "modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without "
    "specific prior written permission",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?:is in|is placed in|dedicated to|is released into) the public domain",
    **{
        f"under-{name}": _GRANT_PREFIX + pattern
        for (name, _), pattern in _GRANT_PATTERNS.items()
    },
}

# Rules consume the sentences they match, so a longer notice must precede any notice it contains.
_BSD_CLAUSES = ("bsd-permission", "bsd-source", "bsd-binary")
RULES = (
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit-permission", "mit-condition")),
    LicenseRule("MIT-0", "permissive", ("mit-permission", "as-is")),
    LicenseRule("ISC", "permissive", ("isc-permission", "as-is")),
    LicenseRule("Unlicense", "public-domain", ("unlicense-release",)),
    *(
        LicenseRule(name, category, (f"under-{name}",))
        for name, category in _GRANT_PATTERNS
    ),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", ("public-domain",)),
    LicenseRule("LicenseRef-All-Rights-Reserved", RESERVED, ("all-rights-reserved",)),
)
