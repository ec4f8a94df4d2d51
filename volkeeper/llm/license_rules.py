"""License detection signatures, grouped by kind of evidence.

Each signature is a (label, keyword, regex) tuple. The regex is matched against whole words of the
text, lower-cased and joined by single spaces, so ``GPL-2.0`` becomes ``gpl 2 0``. The keyword is a
prefilter: every match must contain it, and the regex runs only on texts that do. If the regex has
a group named ``own``, only that group is reported, and the rest of the match is context.
"""

from __future__ import annotations

Signature = tuple[str | None, str, str]

_LICENSED_UNDER = (
    "(?:licen[sc]ed|released|distributed|published|available) under (?:the terms of )?"
)
_VERSION = "(?:version |v ?)?"
_LICENSE = "licen[sc]e"
_CC_URL = "creativecommons org licenses"
_CC_NAME = "creative commons attribution"
_FSF_CLAUSE = "as published by the free software foundation"
_SPDX_PREFIX = "spdx license identifier"
_NON_COMMERCIAL = "non ?commercial"
_NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"
_SHARE_ALIKE = "share ?alike"
_ANY_LICENSE_NAME = (
    "(?:the |an? )?(?:gnu )?(?:[al]?gpl(?:v[23])?|(?:lesser |affero )?general public|mit|apache|bsd"
    f"|mpl|mozilla public|cc by(?: nc)?(?: sa| nd)?|creative commons)(?: {_LICENSE})?"
    f"(?: {_VERSION}[0-9](?: [0-9])?)?"
)

# Phrases that name a license without granting it. They are unlabelled and only suppress matches.
DISCLAIMERS: list[Signature] = [
    (None, "not", f"not {_LICENSED_UNDER}{_ANY_LICENSE_NAME}"),
    (None, "not", f"not (?:covered|governed) by {_ANY_LICENSE_NAME}"),
    (None, "longer", f"no longer {_LICENSED_UNDER}{_ANY_LICENSE_NAME}"),
    (None, "previously", f"previously {_LICENSED_UNDER}{_ANY_LICENSE_NAME}"),
    (None, "formerly", f"formerly {_LICENSED_UNDER}{_ANY_LICENSE_NAME}"),
    (None, "compatible", f"compatible with {_ANY_LICENSE_NAME}"),
    (None, "incompatible", f"incompatible with {_ANY_LICENSE_NAME}"),
    (None, "compatible", "[al]?gpl(?:v[23])? compatible"),
    (None, "unlike", f"unlike {_ANY_LICENSE_NAME}"),
    (None, "domain", "not (?:yet )?in the public domain"),
]

# Patterns for SPDX license and exception identifiers, keyed by label.
_SPDX_IDENTIFIERS = {
    "mit-0": "mit 0",
    "mit": "mit",
    "apache-2.0": "apache 2 0",
    "apache-1.1": "apache 1 1",
    "gpl-2.0-or-later": "gpl 2 0 or later",
    "gpl-3.0-or-later": "gpl 3 0 or later",
    "gpl-2.0": "gpl 2 0(?: only)?",
    "gpl-3.0": "gpl 3 0(?: only)?",
    "lgpl-2.0": "lgpl 2 0(?: only| or later)?",
    "lgpl-2.1": "lgpl 2 1(?: only| or later)?",
    "lgpl-3.0": "lgpl 3 0(?: only| or later)?",
    "agpl-3.0": "agpl 3 0(?: only| or later)?",
    "gfdl": "gfdl 1 [123]",
    "bsd-2-clause": "bsd 2 clause",
    "bsd-3-clause": "bsd 3 clause",
    "bsd-4-clause": "bsd 4 clause",
    "0bsd": "0bsd",
    "isc": "isc",
    "mpl-1.1": "mpl 1 1",
    "mpl-2.0": "mpl 2 0",
    "epl-1.0": "epl 1 0",
    "epl-2.0": "epl 2 0",
    "eupl": "eupl 1 [012]",
    "cddl": "cddl 1 [01]",
    "bsl-1.0": "bsl 1 0",
    "busl-1.1": "busl 1 1",
    "zlib": "zlib",
    "unlicense": "unlicense",
    "artistic-2.0": "artistic 2 0",
    "ofl": "ofl 1 [01]",
    "cc0": "cc0 1 0",
    "cc-by": "cc by [1-4] [05]",
    "cc-by-sa": "cc by sa [1-4] [05]",
    "proprietary": "(?:licenseref )?(?:proprietary|unlicensed)",
    "classpath-exception": "classpath exception 2 0",
    "gcc-exception": "gcc exception (?:2 0|3 1)",
    "llvm-exception": "llvm exception",
    "linux-syscall-note": "linux syscall note",
}
# The operands that may precede an identifier in an expression such as "MIT OR Apache-2.0".
_SPDX_OPERANDS = f"(?:(?:{'|'.join(_SPDX_IDENTIFIERS.values())}) (?:or|and|with) )+"


def _build_tag_signatures(identifiers: dict[str, str]) -> list[Signature]:
    """Build signatures that match each identifier as the first or a later operand of an SPDX tag."""
    return [
        (label, "spdx", f"{_SPDX_PREFIX} {expression}")
        for label, identifier in identifiers.items()
        for expression in (identifier, f"{_SPDX_OPERANDS}(?P<own>{identifier})")
    ]


TAGS = _build_tag_signatures(_SPDX_IDENTIFIERS)
# Legacy syntax for "or later", as in "GPL-2.0+".
PLUS_TAGS = _build_tag_signatures(
    {f"gpl-{major}.0-or-later": f"gpl {major} 0" for major in (1, 2, 3)}
)

# Excerpts from license texts and their standard headers.
LICENSE_TEXTS: list[Signature] = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (?:[^ ]+ ){1,20}may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed under the apache license version 2 0 the license you may",
    ),
    ("apache-2.0", "apache", "apache license version 2 0 january 2004"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    ("gpl-2.0", "1991", "gnu general public license version 2 june 1991"),
    ("gpl-3.0", "2007", "gnu general public license version 3 29 june 2007"),
    ("gpl-1.0", "1989", "gnu general public license version 1 february 1989"),
    (
        "gpl-2.0-or-later",
        "gnu",
        f"gnu general public license {_FSF_CLAUSE} either version 2",
    ),
    (
        "gpl-3.0-or-later",
        "gnu",
        f"gnu general public license {_FSF_CLAUSE} either version 3",
    ),
    ("gpl-2.0", "gnu", f"gnu general public license {_FSF_CLAUSE} version 2"),
    ("gpl-3.0", "gnu", f"gnu general public license {_FSF_CLAUSE} version 3"),
    (
        "lgpl-2.0",
        "gnu",
        f"gnu library general public license {_FSF_CLAUSE} (?:either )?version 2",
    ),
    (
        "lgpl-2.1",
        "gnu",
        f"gnu lesser general public license {_FSF_CLAUSE} (?:either )?version 2 1",
    ),
    (
        "lgpl-3.0",
        "gnu",
        f"gnu lesser general public license {_FSF_CLAUSE} (?:either )?version 3",
    ),
    (
        "agpl-3.0",
        "affero",
        f"gnu affero general public license {_FSF_CLAUSE} (?:either )?version 3",
    ),
    (
        "agpl-3.0",
        "remotely",
        "prominently offer all users interacting with it remotely",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "classpath-exception",
        "independent",
        "permission to link this library with independent",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "source code form is subject to the terms of the mozilla public",
    ),
    (
        "mpl-1.1",
        "mozilla",
        "this file are subject to the mozilla public license version 1 1",
    ),
    (
        "epl",
        "eclipse",
        "accompanying program is provided under the terms of this eclipse public",
    ),
    ("cddl", "cddl", "cddl header (?:start|end)"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "psf-2.0",
        "psf",
        "license agreement is between the python software foundation psf",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("unicode", "unicode", "any person obtaining a copy of the unicode data files"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    ("proprietary", "reproduced", "no part of this (?:[^ ]+ ){1,3}may be reproduced"),
    (
        "proprietary",
        "strictly",
        "unauthori[sz]ed copying (?:[^ ]+ ){1,8}strictly prohibited",
    ),
    (
        "proprietary",
        "written",
        "(?:reproduced|copied) without (?:[^ ]+ ){0,3}written permission",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
]

# URLs of license texts.
LICENSE_URLS: list[Signature] = [
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("lppl", "lppl", "latex project org lppl"),
]

# License names that specify a version or variant.
LICENSE_NAMES: list[Signature] = [
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION}2(?: 0)? or (?:any )?later"),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION}3(?: 0)? or (?:any )?later"),
    ("gpl-2.0-or-later", "gplv2", "gplv2 or (?:any )?later"),
    ("gpl-3.0-or-later", "gplv3", "gplv3 or (?:any )?later"),
    (
        "gpl-2.0-or-later",
        "gnu",
        f"gnu general public {_LICENSE} {_VERSION}2(?: 0)? or later",
    ),
    (
        "gpl-3.0-or-later",
        "gnu",
        f"gnu general public {_LICENSE} {_VERSION}3(?: 0)? or later",
    ),
    ("gpl-2.0", "gnu", f"gnu general public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("gpl-3.0", "gnu", f"gnu general public {_LICENSE} {_VERSION}3(?: 0)?"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION}3(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("lgpl-2.1", "lesser", f"lesser general public {_LICENSE} {_VERSION}2 1"),
    ("lgpl-3.0", "lesser", f"lesser general public {_LICENSE} {_VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("agpl-3.0", "affero", f"affero general public {_LICENSE} {_VERSION}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSE}"),
    ("apache-2.0", "apache", f"{_LICENSED_UNDER}(?:the )?apache {_VERSION}2(?: 0)?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("mit-0", "mit", "mit no attribution"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:4|four) clause bsd"),
    ("bsd-2-clause", "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION}2 0"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}2 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2 0"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-nc-nd", "commons", f"{_CC_NAME} {_NON_COMMERCIAL} {_NO_DERIVATIVES}"),
    ("cc-by-nc-sa", "commons", f"{_CC_NAME} {_NON_COMMERCIAL} {_SHARE_ALIKE}"),
    ("cc-by-nc", "commons", f"{_CC_NAME} {_NON_COMMERCIAL}"),
    ("cc-by-nd", "commons", f"{_CC_NAME} {_NO_DERIVATIVES}"),
    ("cc-by-sa", "commons", f"{_CC_NAME} {_SHARE_ALIKE}"),
    ("cc-by", "commons", _CC_NAME),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "commerciale", "attribution pas d utilisation commerciale"),
    ("cc-by-sa", "compartirigual", "(?:atribución|reconocimiento) compartirigual"),
    ("cc-by-nc", "nocomercial", "(?:atribución|reconocimiento) nocomercial"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0", "commons", "creative commons zero"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("cddl", "development", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE} {_VERSION}[123] [01]"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("cecill", "cecill", "licence cecill|cecill (?:[bc] )?licen[sc]e"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("openrail", "creativeml", "creativeml open ?rail"),
]

# Notices that apply a license to a work without specifying the version.
NOTICES: list[Signature] = [
    ("mit", "mit", f"{_LICENSED_UNDER}(?:the |an? )?mit(?: {_LICENSE})?"),
    ("mit", "mit", "mit licensed|license mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "mit", "(?:sous licence|bajo (?:la )?licencia) mit"),
    ("gpl", "gnu", f"{_LICENSED_UNDER}(?:the )?gnu general public {_LICENSE}"),
    ("gpl", "gpl", f"{_LICENSED_UNDER}(?:the )?(?:gnu )?gpl"),
    ("gpl", "gpl", "(?:unter der|sous licence|bajo (?:la )?licencia) (?:gnu )?gpl"),
    ("lgpl", "lgpl", f"{_LICENSED_UNDER}(?:the )?(?:gnu )?lgpl"),
    ("agpl", "agpl", f"{_LICENSED_UNDER}(?:the )?(?:gnu )?agpl"),
    ("apache", "apache", f"{_LICENSED_UNDER}(?:the |an )?apache {_LICENSE}"),
    ("bsd", "bsd", f"{_LICENSED_UNDER}(?:the |a )?bsd(?: style)?(?: {_LICENSE})?"),
    ("isc", "isc", f"{_LICENSED_UNDER}(?:the )?isc(?: {_LICENSE})?"),
    (
        "artistic",
        "artistic",
        f"{_LICENSED_UNDER}(?:the )?(?:perl )?artistic {_LICENSE}",
    ),
    ("artistic", "perl", "under the same terms as perl itself"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|text|image) is in the public domain",
    ),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "vorbehalten", "alle rechte vorbehalten"),
    ("proprietary", "droits", "tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    ("proprietary", "derechos", "todos los derechos reservados"),
    ("proprietary", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("proprietary", "direitos", "todos os direitos reservados"),
    ("proprietary", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal )?{_NON_COMMERCIAL} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
]

# Bare license names.
MENTIONS: list[Signature] = [
    ("gpl", "gnu", "gnu gpl|gnu general public licence"),
    ("lgpl", "general", f"(?:lesser|library) general public {_LICENSE}"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "affero", f"affero (?:general public {_LICENSE}|gpl)"),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("bsd", "bsd", f"bsd(?: style)? {_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("mit", "mit", "mit licence"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
]

# Basic names of the most common licenses. Reports count every occurrence, even if suppressed.
BASE_PHRASES: list[Signature] = [
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
]

# (kind, confidence, signatures), ordered from highest to lowest priority.
RULE_KINDS: list[tuple[str, float, list[Signature]]] = [
    ("disclaimer", 0.0, DISCLAIMERS),
    ("plus-tag", 1.0, PLUS_TAGS),
    ("tag", 1.0, TAGS),
    ("text", 0.95, LICENSE_TEXTS),
    ("link", 0.9, LICENSE_URLS),
    ("name", 0.8, LICENSE_NAMES),
    ("notice", 0.7, NOTICES),
    ("mention", 0.4, MENTIONS),
    ("base", 0.4, BASE_PHRASES),
]
# Suffix that must follow a match in the raw text, for kinds that need a symbol tokenization drops.
SUFFIXES = {"plus-tag": "+"}
