"""License signature definitions used by the ``licenses`` scanner.

Patterns are Java regular expressions matched against normalised text: A-Z is lowercased and words
are joined by single spaces, so ``Apache-2.0`` becomes ``apache 2 0``. Patterns match whole words.
A signature's keyword must appear as a word in every match, because texts without it are skipped.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Signature specificity. A match suppresses overlapping matches of lower priority."""

    NAME = 1
    VERSION = 2
    WORDING = 3
    DENIAL = 4


class Signature(NamedTuple):
    """A detection rule. Rules without a label are never reported and only suppress others."""

    label: str | None
    keyword: str
    pattern: str
    priority: Priority


CONFIDENCE = {
    Priority.NAME: 0.6,
    Priority.VERSION: 0.9,
    Priority.WORDING: 0.95,
    Priority.DENIAL: 0.0,
}

# Phrases that are always reported, regardless of overlapping matches: (label, keyword, phrase).
BASE_PHRASES = (
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

LICENSE = "licen[cs]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
GPL = f"general public {LICENSE}"
OR_LATER = "or (?:at your option )?(?:any )?later(?: version)?"
FSF = "as published by the free software foundation (?:either )?"
CC = "creative commons attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
CC_VERSION = f"(?:{LICENSE} )?{VERSION_PREFIX}[1-4] [05]"

# License names without a version: (label, keyword, pattern).
_NAMES = (
    ("afl", "academic", f"academic free {LICENSE}"),
    ("agpl", "affero", f"affero (?:gnu )?(?:{GPL}|gpl)"),
    ("agpl", "agpl", f"(?:gnu|under the) agpl|agpl {LICENSE}d?"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("apache", "apache", f"apache (?:software |style )?{LICENSE}d?"),
    ("apache", "apache", "apache lizenz|(?:licence|licencia|licenza) apache"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("artistic", "artistic", f"(?:perl|clarified|under the) artistic {LICENSE}"),
    ("beerware", "beer", f"beer ware {LICENSE}"),
    ("beerware", "beerware", f"beerware {LICENSE}"),
    ("blueoak", "oak", f"blue oak model {LICENSE}"),
    ("boost", "boost", f"boost software {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("bsd", "bsd", "bsd lizenz|(?:licence|licencia|licenza) bsd"),
    ("busl", "business", f"business source {LICENSE}"),
    ("cc", "commons", f"creative commons (?:public )?(?:{LICENSE}|lizenz)"),
    ("cc", "commons", "(?:licence|licencia|licenza) creative commons"),
    ("cc-by", "cc", f"(?:under|under the|under a) cc by|cc by {LICENSE}d?"),
    ("cc-by", "attribution", CC),
    ("cc-by-nc", "nc", "cc by nc"),
    ("cc-by-nc", "attribution", f"{CC} {NC}"),
    ("cc-by-nc-nd", "nc", "cc by nc nd"),
    ("cc-by-nc-nd", "attribution", f"{CC} {NC} {ND}"),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nc-sa", "attribution", f"{CC} {NC} {SA}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "attribution", f"{CC} {ND}"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "attribution", f"{CC} {SA}"),
    ("cc0", "cc0", "cc0"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("cdla", "community", f"community data {LICENSE} agreement"),
    ("cecill", "cecill", f"cecill (?:free software )?{LICENSE}|licence cecill"),
    ("commons-clause", "clause", "commons clause"),
    ("cpal", "attribution", f"common public attribution {LICENSE}"),
    ("cpl", "common", f"common public {LICENSE}"),
    ("cpol", "project", f"code project open {LICENSE}"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("free-art", "art", f"free art {LICENSE}|licence art libre"),
    ("gfdl", "documentation", f"free documentation {LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "general", "general public licence"),
    ("gpl", "gpl", f"(?:gnu|under the) gpl|gpl {LICENSE}d?"),
    ("gpl", "publique", "licence publique g[eéÉ]n[eéÉ]rale"),
    ("gpl", "licencia", "licencia p[uúÚ]blica general"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("ipl", "ibm", f"ibm public {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("lgpl", "lesser", f"lesser (?:gnu )?(?:{GPL}|gpl)"),
    ("lgpl", "library", f"library {GPL}"),
    ("lgpl", "lgpl", f"(?:gnu|under the) lgpl|lgpl {LICENSE}d?"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("mit", "mit", f"mit (?:style |x11 |expat )?{LICENSE}d?"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit", "mit", "unter der mit lizenz|(?:sous licence|la licencia|con licenza) mit"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    ("odbl", "database", f"open database {LICENSE}"),
    ("odc-by", "attribution", f"open data commons attribution {LICENSE}"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("openrail", "openrail", "openrail"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:noncommercial|shield|strict|small business) {LICENSE}",
    ),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    ("psf", "python", f"python software foundation {LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "mark", "public domain mark"),
    ("qpl", "q", f"q public {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {LICENSE}"),
    ("sspl", "server", f"server side public {LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl", "permissive", f"universal permissive {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
)

# Exact versions, SPDX identifiers and canonical URLs.
_VERSIONS = (
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "zero", f"(?:zero clause bsd|bsd zero clause)(?: {LICENSE})?"),
    ("afl-3.0", "afl", f"afl {VERSION_PREFIX}3 0"),
    ("afl-3.0", "academic", f"academic free {LICENSE} {VERSION_PREFIX}3 0"),
    ("agpl-3.0", "affero", f"affero {GPL} (?:{FSF})?{VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl {VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"affero {GPL} (?:{FSF})?{VERSION_PREFIX}3(?: 0)? (?:of the license )?{OR_LATER}",
    ),
    ("agpl-3.0-or-later", "agpl", f"agpl {VERSION_PREFIX}3(?: 0)? {OR_LATER}"),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?(?:{LICENSE} )?{VERSION_PREFIX}1 1",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"(?:identifier|under|under the) apache {VERSION_PREFIX}2 0|apache {VERSION_PREFIX}2 0 {LICENSE}d?",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apsl-2.0", "apsl", "apsl 2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION_PREFIX}2 0"),
    ("blueoak-1.0.0", "blueoak", "blueoak 1 0 0"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "simplified", f"simplified bsd {LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-4-clause", "original", f"original bsd {LICENSE}"),
    (
        "bsl-1.0",
        "boost",
        f"boost software {LICENSE} {VERSION_PREFIX}1 0|boost org license 1 0",
    ),
    ("bsl-1.0", "bsl", "bsl 1 0"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("busl-1.1", "business", f"business source {LICENSE} {VERSION_PREFIX}1 1"),
    ("cc-by", "cc", f"cc by {CC_VERSION}"),
    ("cc-by", "attribution", f"{CC} {CC_VERSION}"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "nc", f"cc by nc {CC_VERSION}|under (?:the |a )?cc by nc"),
    ("cc-by-nc", "attribution", f"attribution {NC} {CC_VERSION}"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "nc", f"(?:under (?:the |a )?)?cc by nc nd(?: {CC_VERSION})?"),
    ("cc-by-nc-nd", "attribution", f"attribution {NC} {ND} {CC_VERSION}"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "nc", f"(?:under (?:the |a )?)?cc by nc sa(?: {CC_VERSION})?"),
    ("cc-by-nc-sa", "attribution", f"attribution {NC} {SA} {CC_VERSION}"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "cc", f"cc by nd {CC_VERSION}|under (?:the |a )?cc by nd"),
    ("cc-by-nd", "attribution", f"attribution {ND} {CC_VERSION}"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "cc", f"cc by sa {CC_VERSION}|under (?:the |a )?cc by sa"),
    ("cc-by-sa", "attribution", f"attribution {SA} {CC_VERSION}"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0-1.0", "cc0", f"cc0 {VERSION_PREFIX}1 0"),
    ("cc0-1.0", "publicdomain", "creativecommons org publicdomain zero"),
    ("cddl-1.0", "cddl", f"cddl {VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {VERSION_PREFIX}1 1"),
    ("cdla-permissive", "cdla", "cdla permissive"),
    ("cdla-sharing", "cdla", "cdla sharing"),
    ("cecill-2.1", "cecill", f"cecill {VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cpl-1.0", "cpl", f"cpl {VERSION_PREFIX}1 0"),
    ("ecl-2.0", "ecl", "ecl 2 0"),
    (
        "elastic-2.0",
        "elastic",
        f"elastic {LICENSE} {VERSION_PREFIX}2 0|identifier elastic 2 0",
    ),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}1 0"),
    ("epl-1.0", "epl", f"epl {VERSION_PREFIX}1 0|legal epl v10"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}2 0"),
    ("epl-2.0", "epl", f"epl {VERSION_PREFIX}2 0|legal epl v20"),
    ("eupl-1.1", "eupl", f"eupl {VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {VERSION_PREFIX}1 2"),
    ("gfdl-1.2", "documentation", f"free documentation {LICENSE} {VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "documentation", f"free documentation {LICENSE} {VERSION_PREFIX}1 3"),
    ("gfdl-1.3", "gfdl", f"gfdl {VERSION_PREFIX}1 3"),
    ("gpl-1.0", "general", f"{GPL} (?:{FSF})?(?:version |v ?)1(?: 0)?"),
    ("gpl-2.0", "general", f"{GPL} (?:{FSF})?{VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gpl", f"gpl {VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    (
        "gpl-2.0-or-later",
        "general",
        f"{GPL} (?:{FSF})?{VERSION_PREFIX}2(?: 0)? (?:of the license )?{OR_LATER}",
    ),
    ("gpl-2.0-or-later", "later", f"(?:gplv2|gpl {VERSION_PREFIX}2(?: 0)?) {OR_LATER}"),
    ("gpl-3.0", "general", f"{GPL} (?:{FSF})?{VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gpl", f"gpl {VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "gpl-3.0-or-later",
        "general",
        f"{GPL} (?:{FSF})?{VERSION_PREFIX}3(?: 0)? (?:of the license )?{OR_LATER}",
    ),
    ("gpl-3.0-or-later", "later", f"(?:gplv3|gpl {VERSION_PREFIX}3(?: 0)?) {OR_LATER}"),
    (
        "lgpl-2.0",
        "library",
        f"library {GPL} (?:{FSF})?{VERSION_PREFIX}2(?: 0)?(?: (?:of the license )?{OR_LATER})?",
    ),
    ("lgpl-2.1", "lesser", f"lesser {GPL} (?:{FSF})?{VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"lesser {GPL} (?:{FSF})?{VERSION_PREFIX}2 1 (?:of the license )?{OR_LATER}",
    ),
    ("lgpl-2.1-or-later", "lgpl", f"lgpl {VERSION_PREFIX}2 1 {OR_LATER}"),
    ("lgpl-3.0", "lesser", f"lesser {GPL} (?:{FSF})?{VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"lgpl {VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"lesser {GPL} (?:{FSF})?{VERSION_PREFIX}3(?: 0)? (?:of the license )?{OR_LATER}",
    ),
    ("lgpl-3.0-or-later", "lgpl", f"lgpl {VERSION_PREFIX}3(?: 0)? {OR_LATER}"),
    ("lppl-1.3c", "lppl", f"lppl {VERSION_PREFIX}1 3c"),
    ("mit", "mit", "(?:spdx license identifier|opensource org licenses?) mit"),
    ("mit-0", "mit", "spdx license identifier mit 0|mit no attribution"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}1 1"),
    ("mpl-1.1", "mpl", f"mpl {VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}2 0"),
    ("mpl-2.0", "mpl", f"mpl {VERSION_PREFIX}2 0"),
    ("ms-pl", "identifier", "identifier ms pl"),
    ("mulanpsl-2.0", "mulan", f"mulan psl {VERSION_PREFIX}2"),
    ("odbl-1.0", "odbl", f"odbl {VERSION_PREFIX}1 0"),
    ("ofl-1.1", "font", f"open font {LICENSE} {VERSION_PREFIX}1 1"),
    ("ofl-1.1", "ofl", f"ofl {VERSION_PREFIX}1 1"),
    ("ogl-uk-3.0", "government", f"open government {LICENSE} {VERSION_PREFIX}3(?: 0)?"),
    ("osl-3.0", "osl", f"osl {VERSION_PREFIX}3 0"),
    (
        "php-3.01",
        "php",
        f"php {LICENSE} {VERSION_PREFIX}3 01|version 3 01 of the php license",
    ),
    ("psf-2.0", "psf", f"psf (?:{LICENSE} )?{VERSION_PREFIX}2 0"),
    ("sspl-1.0", "sspl", f"sspl {VERSION_PREFIX}1(?: 0)?"),
    ("unlicense", "unlicense", "unlicense org|identifier unlicense"),
    ("upl-1.0", "upl", f"upl {VERSION_PREFIX}1 0"),
    ("zlib", "zlib", "identifier zlib"),
    ("zpl-2.1", "zpl", f"zpl {VERSION_PREFIX}2 1"),
)

# Distinctive excerpts of license texts, which identify a license even when it is not named.
_LICENSE_TEXTS = (
    (
        "apache-2.0",
        "contributor",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the name of (?:[^ ]+ ){1,16}may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "classpath-exception",
        "independent",
        "permission to link this library with independent modules",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("hpnd", "sell", "permission to use copy modify distribute and sell this software"),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    (
        "mit",
        "obtaining",
        "permission is hereby granted free of charge to any person obtaining "
        "a copy of this software",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "no-ai-training",
        "training",
        "may not be used for (?:the )?training (?:of )?(?:ai|artificial "
        "intelligence|machine learning)",
    ),
    ("no-ai-training", "mining", "including those for text and data mining"),
    ("ofl", "font", "to any person obtaining a copy of the font software"),
    (
        "postgresql",
        "written",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document) may be reproduced",
    ),
    (
        "public-domain",
        "government",
        "is a work of the (?:u s|united states) government and is not subject to copyright",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# Phrases that mention a license without granting it. Each overlaps the license name to suppress it.
_NEGATIONS = (
    (
        None,
        "not",
        f"not (?:{LICENSE}d|released|available|distributed) under (?:the |an? )?(?:gnu )?[^ ]+",
    ),
    (
        None,
        "longer",
        f"no longer (?:{LICENSE}d|available|distributed) under (?:the |an? )?(?:gnu )?[^ ]+",
    ),
    (None, "compatible", "compatible with (?:the )?(?:gnu )?[^ ]+"),
    (None, "incompatible", "incompatible with (?:the )?(?:gnu )?[^ ]+"),
    (None, "unlike", "unlike (?:the )?(?:gnu )?[^ ]+"),
)

# Ordered by precedence: for matches with the same span and priority, the earlier rule wins.
SIGNATURES = tuple(
    Signature(*entry, priority)
    for priority, entries in (
        (Priority.DENIAL, _NEGATIONS),
        (Priority.WORDING, _LICENSE_TEXTS),
        (Priority.VERSION, _VERSIONS),
        (Priority.NAME, _NAMES),
    )
    for entry in entries
)
