"""Signatures of licence notices, as ordered rules.

A rule has a label, a priority and a regular expression over normalised words
(lower case, one space between words, punctuation gone).  Higher priorities
name a licence more precisely.  Every expression contains one of the
``ANCHORS``; a text without any of them is never searched.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: Words of which every notice that a rule finds has at least one.
ANCHORS = ("license", "licence", "licensed", "licences", "licenses", "gpl", "lgpl", "agpl", "gplv1", "gplv2", "gplv3",
           "lgplv2", "lgplv3", "agplv1", "agplv3", "cc", "cc0", "commons", "copyright", "copyleft", "unlicense", "wtfpl", "domain", "spdx",
           "warranty", "rights", "permission", "redistribution")


class Rule(NamedTuple):
    label: str
    priority: int
    pattern: str


def keyword(pattern: str) -> str:
    """The longest plain text that every match of ``pattern`` holds; empty if none is certain."""
    while (shorter := re.sub(r"\(\?:[^()]*\)\??", "#", pattern)) != pattern:
        pattern = shorter
    if "|" in pattern:
        return ""
    return max(re.split(r"[^a-z0-9 ]+", re.sub(r".\?|\[[^]]*\]", "#", pattern)), key=len)


def version(number: str) -> str:
    """Expression of "version 2", "version 2 0", "v2", "v 2 0", "2 0" and the like."""
    major, _, minor = number.partition(".")
    tail = f" {minor}" if minor and minor != "0" else "(?: 0)?"
    return rf"(?:version |v ?)?{major}{tail}"


#: GNU licences: label, words, short form, versions.
GNU = [("gpl", "general public licen[cs]e", "gpl", ["1.0", "2.0", "3.0"]),
       ("lgpl", "(?:lesser|library) general public licen[cs]e", "lgpl", ["2.0", "2.1", "3.0"]),
       ("agpl", "affero general public licen[cs]e", "agpl", ["1.0", "3.0"]),
       ("gfdl", "free documentation licen[cs]e", "gfdl licen[cs]e", ["1.1", "1.2", "1.3"])]

#: Creative Commons terms: label, words, short form.
COMMONS = [("cc-by", "attribution", "by"), ("cc-by-sa", "attribution share ?alike", "by sa"),
           ("cc-by-nd", "attribution no ?deriv(?:ative)?s?(?: works)?", "by nd"),
           ("cc-by-nc", "attribution non ?commercial", "by nc"),
           ("cc-by-nc-sa", "attribution non ?commercial share ?alike", "by nc sa"),
           ("cc-by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?", "by nc nd")]

#: Licences with versions: label, words before the version, versions.
VERSIONED = [("apache", "apache(?: software)? licen[cs]e", ["1.0", "1.1", "2.0"]),
             ("mpl", "mozilla public licen[cs]e", ["1.0", "1.1", "2.0"]),
             ("epl", "eclipse public licen[cs]e", ["1.0", "2.0"]),
             ("cddl", "common development and distribution licen[cs]e", ["1.0", "1.1"]),
             ("cpl", "common public licen[cs]e", ["1.0"]),
             ("eupl", "european union public licen[cs]e", ["1.0", "1.1", "1.2"]),
             ("osl", "open software licen[cs]e", ["1.0", "2.0", "2.1", "3.0"]),
             ("afl", "academic free licen[cs]e", ["1.1", "1.2", "2.0", "2.1", "3.0"]),
             ("artistic", "artistic licen[cs]e", ["1.0", "2.0"]),
             ("bsl", "boost software licen[cs]e", ["1.0"]),
             ("busl", "business source licen[cs]e", ["1.1"]),
             ("sspl", "server side public licen[cs]e", ["1.0"]),
             ("ofl", "sil open font licen[cs]e", ["1.0", "1.1"]),
             ("lppl", "latex project public licen[cs]e", ["1.0", "1.1", "1.2", "1.3"]),
             ("ecl", "educational community licen[cs]e", ["1.0", "2.0"]),
             ("upl", "universal permissive licen[cs]e", ["1.0"]),
             ("zpl", "zope public licen[cs]e", ["1.1", "2.0", "2.1"]),
             ("cecill", "cecill licen[cs]e", ["1.0", "1.1", "2.0", "2.1"]),
             ("apsl", "apple public source licen[cs]e", ["1.0", "1.1", "1.2", "2.0"]),
             ("odbl", "open database licen[cs]e", ["1.0"]),
             ("odc-by", "open data commons attribution licen[cs]e", ["1.0"]),
             ("mulan-psl", "mulan permissive software licen[cs]e", ["1.0", "2.0"]),
             ("php", "php licen[cs]e", ["3.0", "3.01"]),
             ("psf", "python software foundation licen[cs]e", ["2.0"])]

#: Licences without versions, and notices told by their wording: label, priority, expression.
NAMED = [("mit", 60, "(?:the )?mit licen[cs]e"), ("mit", 60, "(?:licensed under|licen[cs]e) (?:the )?mit"),
         ("mit-0", 70, "mit no attribution licen[cs]e"), ("x11", 60, "x11 licen[cs]e"), ("isc", 60, "isc licen[cs]e"),
         ("expat", 60, "expat licen[cs]e"), ("ncsa", 60, "(?:university of illinois )?ncsa open source licen[cs]e"),
         ("zlib", 60, "zlib(?: libpng)? licen[cs]e"), ("libpng", 60, "libpng licen[cs]e"),
         ("curl", 60, "curl licen[cs]e"), ("openssl", 60, "openssl licen[cs]e"), ("ruby", 60, "ruby licen[cs]e"),
         ("vim", 60, "vim licen[cs]e"), ("postgresql", 60, "postgresql licen[cs]e"), ("ms-pl", 60, "microsoft public licen[cs]e"),
         ("ms-rl", 60, "microsoft reciprocal licen[cs]e"), ("beerware", 60, "beer ?ware licen[cs]e"),
         ("json", 60, "json licen[cs]e"), ("intel", 60, "intel open source licen[cs]e"),
         ("sleepycat", 60, "sleepycat licen[cs]e"), ("unlicense", 60, "(?:the )?unlicense(?: org)?"),
         ("wtfpl", 60, "wtfpl|do what the fuck you want to public licen[cs]e"),
         ("0bsd", 70, "(?:zero clause bsd|0bsd|bsd (?:0|zero) clause) licen[cs]e"),
         ("bsd-1-clause", 70, "(?:bsd (?:1|one) clause|(?:1|one) clause bsd) licen[cs]e"),
         ("bsd-2-clause", 70, "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd) licen[cs]e"),
         ("bsd-3-clause", 70, "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|new bsd|modified bsd|revised bsd) licen[cs]e"),
         ("bsd-4-clause", 70, "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd) licen[cs]e"),
         ("bsd", 50, "bsd(?: style)? licen[cs]e"), ("cc0-1.0", 70, "cc0(?: 1 0)?(?: universal)?"),
         ("cc-pdm", 60, "creative commons public domain(?: mark)?"),
         ("public-domain", 40, "(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
         ("mit", 55, "permission is hereby granted free of charge to any person obtaining a copy"),
         ("isc", 55, "permission to use copy modify and or distribute this software for any purpose with or without fee"),
         ("bsd", 45, "redistribution and use in source and binary forms with or without modification"),
         ("bsd-3-clause", 55, "rights reserved redistribution and use in source and binary forms"),
         ("proprietary", 30, "all rights reserved"), ("proprietary", 35, "(?:proprietary|commercial) licen[cs]e"),
         ("copyleft", 20, "copyleft"), ("dual", 30, "dual licensed under"),
         ("gpl-exception", 65, "gpl with (?:the )?(?:classpath|linking|runtime library) exception")]

#: Labels whose identifiers also stand after "SPDX-License-Identifier:".
IDENTIFIERS = ["mit", "isc", "zlib", "unlicense", "wtfpl", "0bsd", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause",
               "postgresql", "ncsa", "x11", "curl", "openssl", "json", "ruby", "vim", "ms-pl", "ms-rl", "beerware"]


def rules() -> list[Rule]:
    """All rules, most precise first."""
    out = [Rule(label, rank, pattern) for label, rank, pattern in NAMED]
    out += [Rule(i, 90, "spdx license identifier " + i.replace("-", " ")) for i in IDENTIFIERS]
    for label, words, short, versions in GNU:
        out.append(Rule(label, 50, f"(?:gnu )?{words}"))
        out.append(Rule(label, 50, f"(?:gnu )?{short}"))
        for v in versions:
            name = f"(?:(?:gnu )?{words}|(?:gnu )?{short})"
            out.append(Rule(f"{label}-{v}", 70, f"{name} {version(v)}"))
            out.append(Rule(f"{label}-{v}-only", 80, f"{name} {version(v)} only"))
            out.append(Rule(f"{label}-{v}-or-later", 80,
                            rf"{name} {version(v)} (?:or (?:\(?at your option\)? )?(?:any )?(?:later|newer|higher)|and later)"))
            if " " not in short:
                out.append(Rule(f"{label}-{v}", 70, f"{short}v{v[0]}" + ("" if v.endswith("0") else f" {v[2:]}")))
    for label, words, short in COMMONS:
        name = f"(?:creative commons {words}|cc {short})"
        out.append(Rule(label, 50 + len(short), name))
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            out.append(Rule(f"{label}-{v}", 70 + len(short), f"{name}(?: international| unported| generic)?(?: licen[cs]e)? {version(v)}"))
    for label, words, versions in VERSIONED:
        out.append(Rule(label, 50, words))
        for v in versions:
            out.append(Rule(f"{label}-{v}", 70, f"{words} {version(v)}"))
            out.append(Rule(f"{label}-{v}", 90, f"spdx license identifier {label.replace('-', ' ')} {v.replace('.', ' ')}"))
    return sorted(out, key=lambda r: (-r.priority, r.label, r.pattern))
