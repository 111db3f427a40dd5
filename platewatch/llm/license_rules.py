"""Signature rules of licence statements, in order of precedence.

Patterns apply to normalised text: lower-case words of ASCII letters, digits and
other scripts, with single blanks between them ("CC BY-NC 4.0" reads ``cc by nc 4 0``).
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """``label`` where ``pattern`` matches whole words; it is tried where a word starts ``keyword``, as in all it matches."""

    label: str
    keyword: str
    pattern: str
    confidence: float


# label, keyword, name as written in notices, SPDX identifier as normalised words (empty where another name has it)
NAMES = (
    ("apache-2.0", "apache", "apache (?:software )?license(?: version)? (?:2 0|2)|apache 2(?: 0)?(?: license)?", "apache 2 0"),
    ("apache-1.1", "apache", "apache (?:software )?license(?: version)? 1 1", "apache 1 1"),
    ("apache", "apache", "apache (?:software )?license", "apache 1 0"),
    ("agpl-3.0", "affero", "gnu affero general public license(?: (?:version|v))?(?: 3(?: 0)?)?|affero gpl(?: v?3)?", "agpl 3 0"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl(?: ?(?:version |v ?)?3(?: 0)?)?", "agpl 3 0 (?:only|or later)"),
    ("lgpl-3.0", "lesser", "gnu lesser general public license (?:version |v ?)?3(?: 0)?", "lgpl 3 0"),
    ("lgpl-2.1", "lesser", "gnu lesser general public license (?:version |v ?)?2 1", "lgpl 2 1"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?", ""),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?(?:version |v ?)?2 1", ""),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?(?:version |v ?)?2(?: 0)?)?", "lgpl 2 0"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license", "lgpl"),
    ("lgpl-2.0", "library", "gnu library general public license(?: (?:version |v ?)?2(?: 0)?)?", "lgpl 2 0 or later"),
    ("gpl-3.0", "general public", "gnu general public license (?:version |v ?)?3(?: 0)?", "gpl 3 0"),
    ("gpl-2.0", "general public", "gnu general public license (?:version |v ?)?2(?: 0)?", "gpl 2 0"),
    ("gpl", "general public", "(?:gnu )?general public license", "gpl 1 0"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?", "gpl 3 0 (?:only|or later)"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?", "gpl 2 0 (?:only|or later)"),
    ("gpl", "gpl", "(?:gnu )?gpl", "gpl"),
    ("gfdl-1.3", "free documentation", "gnu free documentation license(?: (?:version |v ?)?1 3)?", "gfdl 1 3"),
    ("mit", "mit", "(?:the )?mit (?:x11 )?licen[cs]e|mit x11", "mit"),
    ("mit-0", "mit", "mit no attribution", "mit 0"),
    ("x11", "x11", "x11 (?:license|licence)", "x11"),
    ("isc", "isc", "isc (?:license|licence)", "isc"),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd(?: license)?|bsd (?:3|three) clause(?: license)?|new bsd license|modified bsd license|revised bsd license", "bsd 3 clause"),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd(?: license)?|bsd (?:2|two) clause(?: license)?|simplified bsd license", "bsd 2 clause"),
    ("bsd-2-clause", "freebsd", "freebsd license", "bsd 2 clause freebsd"),
    ("bsd-4-clause", "bsd", "(?:4|four) clause bsd(?: license)?|bsd (?:4|four) clause(?: license)?|original bsd license", "bsd 4 clause"),
    ("0bsd", "bsd", "(?:0|zero) clause bsd(?: license)?", "0bsd"),
    ("bsd", "bsd", "bsd (?:style )?(?:license|licence)", "bsd 1 clause"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: (?:version |v ?))?(?: ?2(?: 0)?)", "mpl 2 0"),
    ("mpl-1.1", "mozilla", "mozilla public license (?:version |v ?)?1 1", "mpl 1 1"),
    ("mpl-2.0", "mpl", "mpl ?(?:version |v ?)?2(?: 0)?", ""),
    ("mpl-1.1", "mpl", "mpl ?(?:version |v ?)?1 1", ""),
    ("mpl", "mozilla", "mozilla public license", "mpl 1 0"),
    ("epl-2.0", "eclipse", "eclipse public license (?:version |v ?)?2(?: 0)?", "epl 2 0"),
    ("epl-1.0", "eclipse", "eclipse public license(?: (?:version |v ?)?1(?: 0)?)?", "epl 1 0"),
    ("epl-2.0", "epl", "epl ?(?:version |v ?)?2(?: 0)?", ""),
    ("epl-1.0", "epl", "epl ?(?:version |v ?)?1 0", ""),
    ("cddl-1.0", "cddl", "cddl(?: (?:version |v ?)?1 [01])?", ""),
    ("cddl-1.0", "common development", "common development and distribution license(?: (?:version |v ?)?1 0)?", "cddl 1 0"),
    ("cpl-1.0", "common public", "common public license(?: (?:version |v ?)?1 0)?", "cpl 1 0"),
    ("eupl-1.2", "european union", "european union public licen[cs]e(?: (?:version |v ?)?1 2)?", "eupl 1 2"),
    ("eupl-1.2", "eupl", "eupl(?: (?:version |v ?)?1 2)?", ""),
    ("artistic-2.0", "artistic", "artistic license (?:version |v ?)?2(?: 0)?", "artistic 2 0"),
    ("artistic-1.0", "artistic", "artistic license(?: 1 0)?", "artistic 1 0"),
    ("boost-1.0", "boost", "boost software license(?: (?:version )?1 0)?", "bsl 1 0"),
    ("zlib", "zlib", "zlib(?: libpng)? license", "zlib"),
    ("libpng", "libpng", "libpng license", "libpng 2 0"),
    ("unlicense", "unlicense", "the unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("postgresql", "postgresql", "postgresql licen[cs]e", "postgresql"),
    ("python-2.0", "python", "python software foundation license(?: version 2)?", "psf 2 0"),
    ("ruby", "ruby", "ruby(?: s)? license", "ruby"),
    ("php-3.01", "php", "php license(?: (?:version )?3 01)?", "php 3 01"),
    ("openssl", "openssl", "openssl license", "openssl"),
    ("ms-pl", "microsoft", "microsoft public license", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal license", "ms rl"),
    ("ofl-1.1", "open font", "sil open font license(?: (?:version )?1 1)?", "ofl 1 1"),
    ("ofl-1.1", "ofl", "(?:sil )?ofl (?:version |v ?)?1 1", ""),
    ("odbl-1.0", "open database", "open database license(?: (?:version |v ?)?1 0)?", "odbl 1 0"),
    ("odc-by-1.0", "open data commons", "open data commons attribution license", "odc by 1 0"),
    ("pddl-1.0", "public domain dedication", "open data commons public domain dedication(?: and license)?", "pddl 1 0"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc0-1.0", "creative commons", "creative commons (?:zero|cc0)(?: (?:version |v ?)?1 0)?(?: universal)?", ""),
    ("cc-by-nc-nd", "by nc nd", "cc by nc nd(?: [1-4] 0)?", "cc by nc nd [1-4] 0"),
    ("cc-by-nc-sa", "by nc sa", "cc by nc sa(?: [1-4] 0)?", "cc by nc sa [1-4] 0"),
    ("cc-by-nc", "by nc", "cc by nc(?: [1-4] 0)?", "cc by nc [1-4] 0"),
    ("cc-by-nd", "by nd", "cc by nd(?: [1-4] 0)?", "cc by nd [1-4] 0"),
    ("cc-by-sa", "by sa", "cc by sa(?: [1-4] 0)?", "cc by sa [1-4] 0"),
    ("cc-by", "cc by", "cc by(?: [1-4] 0)?", "cc by [1-4] 0"),
    ("cc-by-nc-sa", "creative commons", "creative commons (?:attribution non ?commercial share ?alike|(?:cc )?by nc sa)(?: [1-4] 0)?", "cc by nc sa"),
    ("cc-by-nc-nd", "creative commons", "creative commons (?:attribution non ?commercial no ?deriv(?:ative)?s|(?:cc )?by nc nd)(?: [1-4] 0)?", "cc by nc nd"),
    ("cc-by-nc", "creative commons", "creative commons (?:attribution non ?commercial|(?:cc )?by nc)(?: [1-4] 0)?", "cc by nc"),
    ("cc-by-sa", "creative commons", "creative commons (?:attribution share ?alike|(?:cc )?by sa)(?: [1-4] 0)?", "cc by sa"),
    ("cc-by-nd", "creative commons", "creative commons (?:attribution no ?deriv(?:ative)?s|(?:cc )?by nd)(?: [1-4] 0)?", "cc by nd"),
    ("cc-by", "creative commons", "creative commons (?:attribution|(?:cc )?by)(?: [1-4] 0)?", "cc by"),
    ("creative-commons", "creative commons", "creative commons licen[cs]e", "cc"),
    ("sspl-1.0", "server side", "server side public license(?: (?:version |v ?)?1)?", "sspl 1 0"),
    ("busl-1.1", "business source", "business source license(?: 1 1)?", "busl 1 1"),
    ("elastic-2.0", "elastic", "elastic license(?: (?:version |v ?)?2(?: 0)?)?", "elastic 2 0"),
)

# The holders' names may have any length; they end where the names' use is spoken of.
BSD_NAMES = ("neither the name of(?: (?!neither the name of |endorse or promote |used )[^ ]++)++ "
             "(?:used (?:[^ ]++ ){1,16}?)?endorse or promote products")

# Sentences of the licence texts themselves, and notices that name no licence.
TEXTS = (
    Rule("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    Rule("isc", "permission to use copy", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    Rule("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification", 1.0),
    Rule("bsd-3-clause", "endorse or promote", BSD_NAMES, 1.0),
    Rule("gpl", "free software foundation", "under the terms of the gnu general public license as published by the free software foundation", 1.0),
    Rule("lgpl", "free software foundation", "under the terms of the gnu lesser general public license as published by the free software foundation", 1.0),
    Rule("apache-2.0", "apache org", "www apache org licenses license 2 0", 1.0),
    Rule("mpl-2.0", "mozilla org", "mozilla org mpl 2 0", 1.0),
    Rule("boost-1.0", "boost org", "www boost org license 1 0 txt", 1.0),
    Rule("zlib", "as is", "this software is provided as is without any express or implied warranty in no event will the authors", 0.9),
    Rule("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 1.0),
    Rule("cc-by", "creativecommons", "creativecommons org licenses by [1-4] 0", 1.0),
    Rule("cc-by-sa", "creativecommons", "creativecommons org licenses by sa [1-4] 0", 1.0),
    Rule("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1-4] 0", 1.0),
    Rule("cc-by-nd", "creativecommons", "creativecommons org licenses by nd [1-4] 0", 1.0),
    Rule("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa [1-4] 0", 1.0),
    Rule("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd [1-4] 0", 1.0),
    Rule("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0", 1.0),
    Rule("public-domain", "public domain", "(?:released into|dedicated to|placed in|is in) the public domain", 0.8),
    Rule("proprietary", "all rights reserved", "all rights reserved", 0.5),
    Rule("proprietary", "proprietary", "proprietary and confidential|confidential and proprietary", 0.7),
)

GRANT = ("(?:is |are )?(?:dual )?(?:licen[cs]ed|released|distributed|available|published|provided) (?:to you )?"
         "under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?")


# What makes a bare identifier a statement: "licensed under MIT", a tag, or the address of a licence's page.
BEFORE_IDENTIFIER = ("(?:licen[cs]ed under (?:the )?(?:terms of (?:the )?)?|spdx license identifier |"
                     "opensource org licenses? |spdx org licenses )")


def _both_spellings(name: str) -> str:
    return re.sub(r"\blicense\b", "licen[cs]e", name)


def build_rules() -> list[Rule]:
    """All rules, most specific first: grants, identifiers, licence texts, then bare names."""
    grants = [Rule(label, key, f"{GRANT}(?:{_both_spellings(name)})", 1.0) for label, key, name, _ in NAMES]
    tags = [Rule(label, re.match("[a-z0-9 ]+", spdx)[0].strip(), BEFORE_IDENTIFIER + spdx, 1.0) for label, _, _, spdx in NAMES if spdx]
    names = [Rule(label, key, _both_spellings(name), 0.6) for label, key, name, _ in NAMES]
    return [*grants, *tags, *TEXTS, *names]
