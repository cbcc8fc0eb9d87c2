"""Sentence patterns for licence notices, and rules that map sentence sequences to licences."""

from typing import NamedTuple

_GRANT = (
    r"(?:licensed|released|distributed|published|available|provided|covered) "
    r"(?:under|by) (?:the terms of )?(?:the |an? )?"
)
_VERSION = r"(?: (?:version |v ?)?(?P<version>\d(?:\.\d)?))?"
_GNU = r"gnu (?:(?P<family>lesser|library|affero) )?general public license"
_CC_TERMS = (
    r"(?P<terms>(?: (?:nc|nd|sa|non ?commercial|no ?deriv(?:ative)?s|share ?alike))*)"
)

# Regexes for known sentences, keyed by identifier. They match normalised text: lowercase, no punctuation, "licence"
# spelled "license". Named groups capture the values used to fill in the licence name template.
SENTENCE_PATTERNS = {
    "spdx_tag": r"spdx license identifier",
    "all_rights_reserved": (
        r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    ),
    "public_domain": r"(?:dedicated|released|placed) (?:in|into|to) the public domain|this \w+ is in the public domain",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "mit_named": rf"{_GRANT}(?:mit|expat) license|licensed under (?:the )?mit|^(?:the )?mit license",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "mit_as_is": r"the software is provided as is without warranty of any kind",
    "isc_permission": (
        r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"
    ),
    "isc_as_is": r"the software is provided as is and the authors? disclaims? all warranties",
    "bsd_named": rf"{_GRANT}(?=bsd \d clause|\d clause bsd)(?:bsd )?(?P<clauses>[234]) clause",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "bsd_as_is": r"this software is provided by (?:\w+ ){1,12}as is and any express",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "apache_named": rf"{_GRANT}apache(?: software)?(?: license)?{_VERSION}",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at",
    "mpl_named": rf"(?:{_GRANT}|subject to the terms of the )(?:mozilla public license|mpl){_VERSION}",
    "epl_named": rf"{_GRANT}(?:eclipse public license|epl){_VERSION}",
    "gnu_named": rf"{_GRANT}{_GNU}{_VERSION}(?P<later> or (?:any )?later)?",
    "gnu_short": (
        rf"{_GRANT}(?:gnu )?(?P<family>[al])?gpl ?(?:version |v ?)?(?P<version>\d(?:\.\d)?)?(?P<later> or later)?"
    ),
    "gnu_free_software": rf"redistribute it and or modify it under the terms of the {_GNU}{_VERSION}",
    "gnu_version": r"(?:either )?version (?P<version>\d(?:\.\d)?) of the license",
    "gnu_later": r"(?P<later>or at your option any later version)",
    "gnu_no_warranty": r"is distributed in the hope that it will be useful but without any warranty",
    "gfdl_named": rf"under the terms of the gnu free documentation license{_VERSION}",
    "cc_named": rf"{_GRANT}(?:cc by|creative commons attribution){_CC_TERMS}(?: license)?{_VERSION}",
    "cc_short": rf"cc by{_CC_TERMS} (?P<version>\d\.\d)",
    "cc_zero": rf"{_GRANT}(?:cc0|creative commons zero)|cc0 1\.0",
}

# Prefilter: every known sentence contains one of these keywords, so sentences without any can be skipped.
KEYWORDS = (
    "licen[cs]|permission|redistribut|reserv|réserv|vorbehalten|software|warrant|domain|version|commons|gpl|"
    r"apache|bsd|\b[em]pl\b|\bcc(?:0|\b)"
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# The first pattern that matches a licence name determines its category.
CATEGORY_PATTERNS = {
    "proprietary": r"^LicenseRef-All-Rights-Reserved",
    "restricted": r"^CC-BY.*-N[CD]",
    "copyleft": r"^(?:A?GPL|GFDL|CC-BY-SA)",
    "weak_copyleft": r"^(?:LGPL|MPL|EPL)",
    "permissive": r"^(?:MIT|ISC|0?BSD|Zlib|Apache|CC-BY)",
    "public_domain": r"^(?:CC0|Unlicense|LicenseRef-Public-Domain)",
    "unknown": "",
}


class Rule(NamedTuple):
    """A licence name template and its ordered sentence identifiers. A trailing ``?`` marks a sentence as optional."""

    name: str
    sentences: str


_BSD = "all_rights_reserved? bsd_permission bsd_source bsd_binary"

# Rules apply in order and consume the sentences they match, so a rule must precede any that match a subset of it.
RULES = (
    Rule("{tag}", "spdx_tag"),
    Rule("BSD-4-Clause", f"{_BSD} bsd_advertising bsd_endorsement bsd_as_is?"),
    Rule("BSD-3-Clause", f"{_BSD} bsd_endorsement bsd_as_is?"),
    Rule("BSD-2-Clause", f"{_BSD} bsd_as_is?"),
    Rule("MIT", "mit_named? all_rights_reserved? mit_permission mit_notice mit_as_is?"),
    Rule("MIT-0", "mit_permission mit_as_is"),
    Rule("ISC", "isc_permission isc_as_is?"),
    Rule("Zlib", "zlib_permission zlib_origin"),
    Rule(
        "Apache{version}",
        "all_rights_reserved? apache_named apache_compliance apache_copy?",
    ),
    Rule(
        "{family}GPL{version}{later}",
        "gnu_free_software gnu_version? gnu_later? gnu_no_warranty?",
    ),
    Rule("{family}GPL{version}{later}", "gnu_named gnu_later?"),
    Rule("{family}GPL{version}{later}", "gnu_short"),
    Rule("GFDL{version}", "gfdl_named"),
    Rule("Apache{version}", "apache_named"),
    Rule("MPL{version}", "mpl_named"),
    Rule("EPL{version}", "epl_named"),
    Rule("MIT", "mit_named"),
    Rule("BSD-{clauses}-Clause", "bsd_named"),
    Rule("CC-BY{terms}{version}", "cc_named"),
    Rule("CC-BY{terms}{version}", "cc_short"),
    Rule("CC0-1.0", "cc_zero"),
    Rule("Unlicense", "unlicense"),
    Rule("LicenseRef-Public-Domain", "public_domain"),
    Rule("LicenseRef-All-Rights-Reserved", "all_rights_reserved"),
)
