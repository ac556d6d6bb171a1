"""Regex rules for detecting licenses and rights statements.

Patterns run on normalized text (lowercase words joined by single spaces), so "CC-BY 4.0" becomes
"cc by 4 0". They match whole words, and every match contains its rule's keyword as a word.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Confidence level of a license match. When matches overlap, the higher priority wins."""

    MENTION = 1
    NAME = 2
    VERSION = 3
    WORDING = 4
    TAG = 5


class Rule(NamedTuple):
    """A license detection rule, evaluated only on texts that contain the word ``keyword``."""

    label: str
    priority: Priority
    keyword: str
    pattern: str


MENTION, NAME, VERSION, WORDING, TAG = Priority

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v |v)?"
_LICENSED_UNDER = (
    "(?:licen[cs]ed|released|distributed|available) under (?:the terms of )?(?:the )?"
)
_SPDX = "spdx license identifier"
_VERSION_SUFFIX = "(?: only| or later)?"
_CC = "creative commons attribution"
_CC_VERSION = "(?: [1-4] [05])?"
_CC_URL = "creativecommons org licenses"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_FSF = "as published by the free software foundation (?:either )?version"

# Maps each label to (priority, keyword, pattern) tuples. Earlier rules win ties.
_SIGNATURES = {
    "mit": [
        (TAG, "spdx", f"{_SPDX} mit(?! 0)"),
        (
            WORDING,
            "hereby",
            "permission is hereby granted free of charge to any person obtaining",
        ),
        (
            WORDING,
            "substantial",
            "shall be included in all copies or substantial portions of",
        ),
        (VERSION, "opensource", "opensource org licenses? mit"),
        (NAME, "mit", f"mit {_LICENSE}d?"),
        (NAME, "mit", f"{_LICENSED_UNDER}mit(?: {_LICENSE})?(?! 0| no)"),
        (NAME, "expat", f"expat {_LICENSE}"),
    ],
    "mit-0": [
        (TAG, "spdx", f"{_SPDX} mit 0"),
        (VERSION, "attribution", f"mit no attribution(?: {_LICENSE})?"),
    ],
    "x11": [
        (TAG, "spdx", f"{_SPDX} x11"),
        (
            WORDING,
            "consortium",
            "the name of the x consortium shall not be used in advertising",
        ),
        (NAME, "x11", f"x11 {_LICENSE}"),
    ],
    "apache-2.0": [
        (TAG, "spdx", f"{_SPDX} apache 2 0"),
        (WORDING, "apache", "how to apply the apache license to your work"),
        (
            VERSION,
            "apache",
            f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
        ),
        (VERSION, "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
        (VERSION, "apache", "apache org licenses license 2 0"),
        (
            VERSION,
            "apache",
            f"(?:{_LICENSED_UNDER}|{_LICENSE} )apache {_VERSION_PREFIX}2(?: 0)?",
        ),
    ],
    "apache-1.1": [
        (TAG, "spdx", f"{_SPDX} apache 1 1"),
        (VERSION, "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ],
    "apache": [
        (NAME, "apache", f"apache (?:software )?{_LICENSE}"),
        (NAME, "asf", "licensed to the apache software foundation asf"),
    ],
    "agpl-3.0": [
        (TAG, "spdx", f"{_SPDX} agpl 3 0{_VERSION_SUFFIX}"),
        (WORDING, "affero", f"affero general public {_LICENSE} {_FSF} 3"),
        (
            VERSION,
            "affero",
            f"affero general public {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
        ),
        (VERSION, "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?{_VERSION_SUFFIX}"),
        (VERSION, "agplv3", "agplv3"),
    ],
    "agpl": [
        (NAME, "affero", f"affero (?:general public {_LICENSE}|gpl)"),
        (MENTION, "agpl", "agpl"),
    ],
    "lgpl-3.0": [
        (TAG, "spdx", f"{_SPDX} lgpl 3 0{_VERSION_SUFFIX}"),
        (WORDING, "lesser", f"lesser general public {_LICENSE} {_FSF} 3"),
        (
            VERSION,
            "lesser",
            f"lesser general public {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
        ),
        (VERSION, "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?{_VERSION_SUFFIX}"),
        (VERSION, "lgplv3", "lgplv3"),
    ],
    "lgpl-2.1": [
        (TAG, "spdx", f"{_SPDX} lgpl 2 1{_VERSION_SUFFIX}"),
        (WORDING, "lesser", f"lesser general public {_LICENSE} {_FSF} 2 1"),
        (VERSION, "lesser", f"lesser general public {_LICENSE} {_VERSION_PREFIX}2 1"),
        (VERSION, "lgpl", f"lgpl {_VERSION_PREFIX}2 1{_VERSION_SUFFIX}"),
        (VERSION, "lgplv2", "lgplv2 1"),
    ],
    "lgpl-2.0": [
        (TAG, "spdx", f"{_SPDX} lgpl 2 0{_VERSION_SUFFIX}"),
        (WORDING, "library", f"library general public {_LICENSE} {_FSF} 2"),
        (
            VERSION,
            "library",
            f"library general public {_LICENSE}(?: {_VERSION_PREFIX}2(?: 0)?)?",
        ),
    ],
    "lgpl": [
        (NAME, "lesser", f"lesser (?:general public {_LICENSE}|gpl)"),
        (MENTION, "lgpl", "lgpl"),
    ],
    "gpl-3.0": [
        (TAG, "spdx", f"{_SPDX} gpl 3 0{_VERSION_SUFFIX}"),
        (WORDING, "foundation", f"general public {_LICENSE} {_FSF} 3"),
        (
            WORDING,
            "copyleft",
            "is a free copyleft license for software and other kinds of works",
        ),
        (VERSION, "general", f"general public {_LICENSE} {_VERSION_PREFIX}3(?: 0)?"),
        (VERSION, "general", f"version 3 of the gnu general public {_LICENSE}"),
        (VERSION, "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?{_VERSION_SUFFIX}"),
        (VERSION, "gplv3", "gplv3"),
    ],
    "gpl-2.0": [
        (TAG, "spdx", f"{_SPDX} gpl 2 0{_VERSION_SUFFIX}"),
        (WORDING, "foundation", f"general public {_LICENSE} {_FSF} 2"),
        (VERSION, "general", f"general public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
        (VERSION, "general", f"version 2 of the gnu general public {_LICENSE}"),
        (VERSION, "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?{_VERSION_SUFFIX}"),
        (VERSION, "gplv2", "gplv2"),
    ],
    "gpl-1.0": [
        (TAG, "spdx", f"{_SPDX} gpl 1 0{_VERSION_SUFFIX}"),
        (WORDING, "foundation", f"general public {_LICENSE} {_FSF} 1"),
        (VERSION, "general", f"general public {_LICENSE} version 1"),
    ],
    "gpl": [
        (NAME, "general", f"general public {_LICENSE}"),
        (NAME, "gnu", f"gnu (?:gpl|public {_LICENSE})"),
        (NAME, "gnu", "gnu org (?:licenses|copyleft) gpl"),
        (NAME, "gnu", "licence publique générale gnu"),
        (NAME, "gnu", "licencia pública general (?:de )?gnu"),
        (MENTION, "gpl", "gpl"),
    ],
    "gfdl": [
        (TAG, "spdx", f"{_SPDX} gfdl 1 [123]{_VERSION_SUFFIX}"),
        (
            WORDING,
            "invariant",
            "with no invariant sections (?:with )?no front cover texts",
        ),
        (NAME, "gnu", f"gnu free documentation {_LICENSE}"),
        (NAME, "gnu", "gnu lizenz für freie dokumentation"),
        (MENTION, "gfdl", "gfdl"),
    ],
    "bsd-4-clause": [
        (TAG, "spdx", f"{_SPDX} bsd 4 clause"),
        (
            WORDING,
            "advertising",
            "all advertising materials mentioning features or use of this",
        ),
        (VERSION, "bsd", f"bsd 4 clause|(?:4|four) clause bsd|original bsd {_LICENSE}"),
    ],
    "bsd-3-clause": [
        (TAG, "spdx", f"{_SPDX} bsd 3 clause"),
        (
            WORDING,
            "endorse",
            "neither the names? of(?: [^ ]+){1,20} may be used to endorse",
        ),
        (VERSION, "bsd", "bsd 3 clause|(?:3|three) clause bsd"),
        (VERSION, "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ],
    "bsd-2-clause": [
        (TAG, "spdx", f"{_SPDX} bsd 2 clause"),
        (
            VERSION,
            "bsd",
            f"bsd 2 clause|(?:2|two) clause bsd|simplified bsd {_LICENSE}",
        ),
        (VERSION, "freebsd", f"freebsd {_LICENSE}"),
    ],
    "0bsd": [
        (TAG, "spdx", f"{_SPDX} 0bsd"),
        (VERSION, "bsd", "zero clause bsd|bsd zero clause"),
    ],
    "bsd": [
        (
            WORDING,
            "redistribution",
            "redistribution and use in source and binary forms",
        ),
        (
            WORDING,
            "redistributions",
            "redistributions of source code must retain the above",
        ),
        (NAME, "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ],
    "isc": [
        (TAG, "spdx", f"{_SPDX} isc"),
        (
            WORDING,
            "hereby",
            "this software for any purpose with or without fee is hereby granted",
        ),
        (NAME, "isc", f"isc {_LICENSE}d?"),
    ],
    "mpl-2.0": [
        (TAG, "spdx", f"{_SPDX} mpl 2 0"),
        (WORDING, "mpl", "if a copy of the mpl was not distributed with this file"),
        (VERSION, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
        (VERSION, "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ],
    "mpl-1.1": [
        (TAG, "spdx", f"{_SPDX} mpl 1 1"),
        (VERSION, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
        (VERSION, "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ],
    "mpl": [
        (NAME, "mozilla", f"mozilla public {_LICENSE}"),
        (NAME, "mozilla", "mozilla org mpl"),
    ],
    "epl-2.0": [
        (TAG, "spdx", f"{_SPDX} epl 2 0"),
        (VERSION, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
        (VERSION, "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ],
    "epl-1.0": [
        (TAG, "spdx", f"{_SPDX} epl 1 0"),
        (VERSION, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
        (VERSION, "eclipse", "eclipse org legal epl v10"),
    ],
    "epl": [(NAME, "eclipse", f"eclipse public {_LICENSE}")],
    "cddl": [
        (TAG, "spdx", f"{_SPDX} cddl 1 [01]"),
        (WORDING, "cddl", "cddl header (?:start|end)"),
        (NAME, "distribution", f"common development and distribution {_LICENSE}"),
    ],
    "cpl": [
        (TAG, "spdx", f"{_SPDX} cpl 1 0"),
        (NAME, "license", "common public license"),
    ],
    "eupl": [
        (TAG, "spdx", f"{_SPDX} eupl 1 [012]"),
        (VERSION, "eupl", f"eupl {_VERSION_PREFIX}1 [012]"),
        (NAME, "european", f"european union public {_LICENSE}"),
        (NAME, "eupl", f"{_LICENSED_UNDER}eupl"),
    ],
    "cecill": [
        (TAG, "spdx", f"{_SPDX} cecill (?:[bc]|[12] [01])"),
        (NAME, "cecill", f"cecill (?:[bc] )?{_LICENSE}|licence cecill"),
    ],
    "artistic": [
        (TAG, "spdx", f"{_SPDX} artistic [12] 0"),
        (
            WORDING,
            "perl",
            "under the same terms as (?:the )?perl(?: 5)?(?: [^ ]+){0,3} itself",
        ),
        (VERSION, "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}[12] 0"),
        (NAME, "artistic", f"{_LICENSED_UNDER}(?:perl )?artistic {_LICENSE}"),
    ],
    "boost": [
        (TAG, "spdx", f"{_SPDX} bsl 1 0"),
        (
            WORDING,
            "hereby",
            "hereby granted free of charge to any person or organization",
        ),
        (VERSION, "boost", "boost org license 1 0"),
        (NAME, "boost", f"boost software {_LICENSE}"),
    ],
    "zlib": [
        (TAG, "spdx", f"{_SPDX} zlib"),
        (
            WORDING,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (WORDING, "plainly", "altered source versions must be plainly marked as such"),
        (NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ],
    "python": [
        (TAG, "spdx", f"{_SPDX} (?:python|psf) 2 0"),
        (NAME, "python", f"python software foundation {_LICENSE}"),
        (NAME, "psf", f"psf {_LICENSE}"),
    ],
    "php": [
        (TAG, "spdx", f"{_SPDX} php 3 01?"),
        (
            VERSION,
            "php",
            f"version 3 01? of the php {_LICENSE}|php {_LICENSE} {_VERSION_PREFIX}3 01?",
        ),
    ],
    "postgresql": [
        (TAG, "spdx", f"{_SPDX} postgresql"),
        (NAME, "postgresql", f"postgresql {_LICENSE}"),
    ],
    "openssl": [
        (WORDING, "openssl", "includes software developed by the openssl project"),
        (NAME, "openssl", f"openssl {_LICENSE}"),
    ],
    "ncsa": [
        (TAG, "spdx", f"{_SPDX} ncsa"),
        (NAME, "illinois", f"university of illinois (?:ncsa )?open source {_LICENSE}"),
    ],
    "afl": [
        (TAG, "spdx", f"{_SPDX} afl [123] [012]"),
        (NAME, "academic", f"academic free {_LICENSE}"),
    ],
    "osl": [
        (TAG, "spdx", f"{_SPDX} osl [123] [01]"),
        (VERSION, "license", f"open software license {_VERSION_PREFIX}[123] [01]"),
    ],
    "ms-pl": [
        (TAG, "spdx", f"{_SPDX} ms pl"),
        (NAME, "microsoft", f"microsoft public {_LICENSE}"),
    ],
    "ms-rl": [
        (TAG, "spdx", f"{_SPDX} ms rl"),
        (NAME, "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ],
    "upl": [
        (TAG, "spdx", f"{_SPDX} upl 1 0"),
        (NAME, "permissive", f"universal permissive {_LICENSE}"),
    ],
    "lppl": [
        (TAG, "spdx", f"{_SPDX} lppl 1 [0-3][ac]?"),
        (NAME, "latex", f"latex project public {_LICENSE}"),
    ],
    "ofl": [
        (TAG, "spdx", f"{_SPDX} ofl 1 [01]"),
        (WORDING, "font", "with reserved font names?"),
        (NAME, "font", f"open font {_LICENSE}"),
    ],
    "unicode": [
        (TAG, "spdx", f"{_SPDX} unicode (?:dfs 201[56]|3 0)"),
        (NAME, "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ],
    "w3c": [
        (
            NAME,
            "w3c",
            "w3c (?:software (?:and document )?|document )(?:notice and )?license",
        )
    ],
    "mulan": [
        (TAG, "spdx", f"{_SPDX} mulanpsl [12] 0"),
        (NAME, "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ],
    "unlicense": [
        (TAG, "spdx", f"{_SPDX} unlicense"),
        (
            WORDING,
            "unencumbered",
            "free and unencumbered software released into the public domain",
        ),
        (NAME, "unlicense", "the unlicense|unlicense org"),
    ],
    "wtfpl": [
        (TAG, "spdx", f"{_SPDX} wtfpl"),
        (NAME, "wtfpl", "wtfpl"),
    ],
    "beerware": [
        (WORDING, "beer", "this stuff is worth it you can buy me a beer in return"),
        (NAME, "beer", f"beer ware {_LICENSE}"),
    ],
    "sspl": [
        (TAG, "spdx", f"{_SPDX} sspl 1 0"),
        (NAME, "server", f"server side public {_LICENSE}"),
    ],
    "busl": [
        (TAG, "spdx", f"{_SPDX} busl 1 1"),
        (NAME, "license", "business source license"),
    ],
    "elastic": [
        (TAG, "spdx", f"{_SPDX} elastic 2 0"),
        (NAME, "elastic", f"elastic {_LICENSE}"),
    ],
    "polyform": [
        (NAME, "polyform", "polyform (?:noncommercial|shield|strict|small business)")
    ],
    "commons-clause": [
        (NAME, "commons", f"commons clause (?:{_LICENSE} condition|restriction)")
    ],
    "openrail": [
        (NAME, "rail", f"open rail m|rail {_LICENSE} {_VERSION_PREFIX}1 0"),
        (NAME, "openrail", "openrail(?: m)?"),
    ],
    "cc0": [
        (TAG, "spdx", f"{_SPDX} cc0 1 0"),
        (
            WORDING,
            "waived",
            "has waived all copyright and related or neighbou?ring rights",
        ),
        (VERSION, "creativecommons", "creativecommons org publicdomain zero"),
        (NAME, "commons", "creative commons zero"),
        (NAME, "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ],
    "cc-by-nc-nd": [
        (TAG, "spdx", f"{_SPDX} cc by nc nd{_CC_VERSION}"),
        (VERSION, "creativecommons", f"{_CC_URL} by nc nd{_CC_VERSION}"),
        (VERSION, "commons", f"{_CC} {_NC} {_ND}{_CC_VERSION}"),
        (VERSION, "cc", f"cc by nc nd{_CC_VERSION}"),
    ],
    "cc-by-nc-sa": [
        (TAG, "spdx", f"{_SPDX} cc by nc sa{_CC_VERSION}"),
        (VERSION, "creativecommons", f"{_CC_URL} by nc sa{_CC_VERSION}"),
        (VERSION, "commons", f"{_CC} {_NC} {_SA}{_CC_VERSION}"),
        (VERSION, "cc", f"cc by nc sa{_CC_VERSION}"),
    ],
    "cc-by-nc": [
        (TAG, "spdx", f"{_SPDX} cc by nc{_CC_VERSION}"),
        (VERSION, "creativecommons", f"{_CC_URL} by nc{_CC_VERSION}"),
        (VERSION, "commons", f"{_CC} {_NC}{_CC_VERSION}"),
        (VERSION, "cc", f"cc by nc{_CC_VERSION}"),
        (NAME, "namensnennung", "namensnennung nicht ?kommerziell"),
    ],
    "cc-by-nd": [
        (TAG, "spdx", f"{_SPDX} cc by nd{_CC_VERSION}"),
        (VERSION, "creativecommons", f"{_CC_URL} by nd{_CC_VERSION}"),
        (VERSION, "commons", f"{_CC} {_ND}{_CC_VERSION}"),
        (VERSION, "cc", f"cc by nd{_CC_VERSION}"),
    ],
    "cc-by-sa": [
        (TAG, "spdx", f"{_SPDX} cc by sa{_CC_VERSION}"),
        (VERSION, "creativecommons", f"{_CC_URL} by sa{_CC_VERSION}"),
        (VERSION, "commons", f"{_CC} {_SA}{_CC_VERSION}"),
        (VERSION, "commons", f"{_CC} partage dans les mêmes conditions"),
        (
            VERSION,
            "commons",
            "creative commons (?:atribución|reconocimiento) compartir ?igual",
        ),
        (VERSION, "cc", f"cc by sa{_CC_VERSION}"),
        (NAME, "namensnennung", "namensnennung weitergabe unter gleichen bedingungen"),
    ],
    "cc-by": [
        (TAG, "spdx", f"{_SPDX} cc by{_CC_VERSION}"),
        (VERSION, "creativecommons", f"{_CC_URL} by{_CC_VERSION}"),
        (VERSION, "commons", f"{_CC}{_CC_VERSION}"),
        (VERSION, "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
        (NAME, "cc", f"{_LICENSED_UNDER}cc by"),
    ],
    "cc": [(MENTION, "commons", "creative commons")],
    "odbl": [
        (TAG, "spdx", f"{_SPDX} odbl 1 0"),
        (NAME, "database", f"open database {_LICENSE}"),
        (MENTION, "odbl", "odbl"),
    ],
    "odc-by": [
        (NAME, "commons", f"open data commons attribution {_LICENSE}"),
        (NAME, "odc", "odc by"),
    ],
    "pddl": [(NAME, "dedication", f"public domain dedication (?:and )?{_LICENSE}")],
    "cdla": [
        (VERSION, "cdla", "cdla (?:permissive|sharing) [12] 0"),
        (NAME, "license", "community data license agreement"),
    ],
    "ogl": [
        (WORDING, "sector", "contains public sector information licensed under the"),
        (NAME, "government", f"open government {_LICENSE}"),
    ],
    "etalab": [(NAME, "ouverte", "licence ouverte(?: open licence)?")],
    "dl-de": [(NAME, "datenlizenz", "datenlizenz deutschland")],
    "public-domain": [
        (VERSION, "creativecommons", "creativecommons org publicdomain mark"),
        (
            NAME,
            "domain",
            "(?:released|placed|dedicated) (?:in|into|to) the public domain",
        ),
        (
            NAME,
            "domain",
            "this (?:work|file|code|software|image|text) is in the public domain",
        ),
        (NAME, "disclaims", "the author disclaims copyright to this"),
        (MENTION, "copyright", "no known copyright restrictions"),
    ],
    "proprietary": [
        (
            WORDING,
            "unauthorized",
            "unauthorized copying of this file(?: [^ ]+){1,8} prohibited",
        ),
        (WORDING, "reproduced", "no part of this (?:[^ ]+ ){1,3}may be reproduced"),
        (
            WORDING,
            "rewritten",
            "may not be published broadcast rewritten or redistributed",
        ),
        (
            NAME,
            "proprietary",
            "proprietary and confidential|confidential and proprietary",
        ),
        (NAME, "agreement", f"end user {_LICENSE} agreement"),
    ],
    "all-rights-reserved": [
        (MENTION, "reserved", "all rights reserved"),
        (MENTION, "vorbehalten", "alle rechte vorbehalten"),
        (MENTION, "droits", "tous droits r[ée]serv[ée]s"),
        (MENTION, "reservados", "todos los derechos reservados"),
        (MENTION, "reservados", "todos os direitos reservados"),
        (MENTION, "riservati", "tutti i diritti (?:sono )?riservati"),
        (MENTION, "voorbehouden", "alle rechten voorbehouden"),
    ],
}

RULES = tuple(
    Rule(label, *rule) for label, rules in _SIGNATURES.items() for rule in rules
)
