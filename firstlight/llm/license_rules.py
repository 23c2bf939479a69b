"""Signature rules for licence detection.

A signature is a regular expression over lowercase words separated by single spaces, so "GPL-2.0" is
"gpl 2 0". It matches whole words only. One word that every match must contain is marked as
<keyword>. The rule runs only on texts containing that word, so choose the rarest one.
"""

import re
from dataclasses import dataclass

_KEYWORD_PATTERN = re.compile(r"<([a-z0-9]+)>")


@dataclass(frozen=True)
class LicenseRule:
    """A rule that maps matches of `signature` to the licence `label`, with a 0 to 1 `confidence`."""

    label: str
    signature: str
    confidence: float

    def __post_init__(self) -> None:
        if len(_KEYWORD_PATTERN.findall(self.signature)) != 1:
            raise ValueError(f"mark exactly one <keyword> in {self.signature!r}")

    @property
    def keyword(self) -> str:
        return _KEYWORD_PATTERN.search(self.signature)[1]

    @property
    def pattern(self) -> str:
        """The regex to run on normalized text, where every word is delimited by single spaces."""
        return " (?:" + _KEYWORD_PATTERN.sub(r"\1", self.signature) + ")(?= )"


# Regex fragments shared by many signatures.
LICENSE = "licen[cs]e"
VERSION = "(?:version |ver |v ?)?"
OR_LATER = "or (?:at your option )?(?:any )?later(?: version)?"
BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
OF_THE_LICENSE = f"(?: of the {LICENSE})?"
LICENSED_UNDER = (
    "(?:licen[cs]ed|released|distributed|available|published) under "
    "(?:the terms of )?(?:the |an? )?"
)
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
CC_VERSION = "(?: [1-4] [05])?"


def _word_gap_pattern(max_words: int) -> str:
    """Return a regex matching up to `max_words` arbitrary words, each followed by a space."""
    return f"(?:[^ ]++ ){{0,{max_words}}}?"


# Sentences from licence texts and standard notices.
_LICENSE_TEXT_SIGNATURES = (
    (
        "mit",
        "permission is <hereby> granted free of charge to any person "
        "obtaining a copy of this software",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or "
        "<substantial> portions of the software",
    ),
    ("x11", "the name of the x <consortium> shall not be used in advertising"),
    ("ncsa", "to deal with the software without <restriction>"),
    (
        "apache-2.0",
        f"<apache> {LICENSE} {VERSION}2 0 the {LICENSE} you may not "
        "use this file except in compliance",
    ),
    (
        "apache-2.0",
        "licensed to the <apache> software foundation asf under one or more contributor",
    ),
    ("apache-2.0", "terms and conditions for use <reproduction> and distribution"),
    (
        "apache-1.1",
        "this product includes software developed by the <apache> software foundation",
    ),
    (
        "bsd",
        "<redistribution> and use in source and binary forms with "
        "or without modification are permitted",
    ),
    ("bsd", "<redistributions> of source code must retain the above copyright notice"),
    (
        "bsd",
        "<redistributions> in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-3-clause",
        f"neither the names? of {_word_gap_pattern(14)}may be used to <endorse> or promote products",
    ),
    (
        "bsd-3-clause",
        "the name of the author may not be used to <endorse> or promote products",
    ),
    (
        "bsd-4-clause",
        "all advertising materials <mentioning> features or use of this software must display",
    ),
    (
        "isc",
        "for any purpose with or without fee is <hereby> granted "
        "provided that the above copyright notice",
    ),
    (
        "0bsd",
        "for any purpose with or without fee is <hereby> granted the software is provided as is",
    ),
    (
        "hpnd",
        "and its documentation for any purpose and without fee is <hereby> granted",
    ),
    ("zlib", "the origin of this software must not be <misrepresented>"),
    ("zlib", "altered source versions must be <plainly> marked as such"),
    (
        "bsl-1.0",
        "permission is <hereby> granted free of charge to any "
        "person or organization obtaining a copy",
    ),
    (
        "unlicense",
        "this is free and <unencumbered> software released into the public domain",
    ),
    ("cc0-1.0", "has <waived> all copyright and related or neighbou?ring rights"),
    (
        "cc0-1.0",
        "<affirmer> hereby overtly fully permanently irrevocably and unconditionally waives",
    ),
    (
        "cc",
        "by <exercising> the licensed rights defined below you accept and agree to be bound",
    ),
    (
        "beerware",
        "you think this stuff is worth it you can buy (?:me|us) a <beer> in return",
    ),
    ("json", "the software shall be used for good not <evil>"),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is <hereby> granted",
    ),
    ("openssl", "this product includes software developed by the <openssl> project"),
    ("ofl-1.1", "neither the <font> software nor any of its individual components"),
    (
        "mpl-2.0",
        "this source code form is subject to the terms of the "
        f"<mozilla> public {LICENSE} {VERSION}2 0",
    ),
    ("mpl-2.0", "if a copy of the <mpl> was not distributed with this file"),
    (
        "epl",
        f"the accompanying program is provided under the terms of this <eclipse> public {LICENSE}",
    ),
    ("artistic-1.0-perl", "under the same terms as <perl>(?: 5)? itself"),
    (
        "fsfap",
        "are permitted in any medium without <royalty> provided the copyright notice",
    ),
    (
        "fsful",
        "gives <unlimited> permission to copy (?:and or distribute|distribute and modify) it",
    ),
    (
        "gfdl",
        "with no <invariant> sections no front cover texts and no back cover texts",
    ),
    (
        "agpl",
        f"you should have received a copy of the gnu <affero> general public {LICENSE}",
    ),
    (
        "lgpl",
        "you should have received a copy of the <gnu> "
        f"(?:lesser|library) general public {LICENSE}",
    ),
    ("gpl", f"you should have received a copy of the <gnu> general public {LICENSE}"),
    (
        "classpath-exception",
        "give you permission to link this library with independent <modules>",
    ),
    (
        "commons-clause",
        f"the {LICENSE} does not <grant> to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "you may not provide the software to third parties as a <hosted> or managed service",
    ),
    ("blessing", "in place of a legal notice here is a <blessing>"),
    ("unicode", "to any person obtaining a copy of the <unicode> data files"),
)

# URLs where the licences are published.
_URL_SIGNATURES = (
    ("apache-2.0", "<apache> org licenses license 2 0"),
    ("apache-2.0", "<opensource> org licenses? apache 2 0"),
    ("mit", "<opensource> org licenses? mit(?: license)?"),
    ("bsd-2-clause", "<opensource> org licenses? bsd 2 clause"),
    ("bsd-3-clause", "<opensource> org licenses? bsd 3 clause"),
    ("isc", "<opensource> org licenses? isc"),
    ("agpl", "<gnu> org licenses agpl"),
    ("lgpl", "<gnu> org (?:licenses (?:old licenses )?lgpl|copyleft lesser)"),
    ("gpl", "<gnu> org (?:licenses (?:old licenses )?|copyleft )gpl"),
    ("gfdl", "<gnu> org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "<mozilla> org (?:en us )?mpl 2 0"),
    ("epl-1.0", "<eclipse> org legal epl v10"),
    ("epl-2.0", "<eclipse> org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "<boost> org license 1 0 txt"),
    ("cc-by-nc-nd", f"<creativecommons> org licenses by nc nd{CC_VERSION}"),
    ("cc-by-nc-sa", f"<creativecommons> org licenses by nc sa{CC_VERSION}"),
    ("cc-by-nc", f"<creativecommons> org licenses by nc{CC_VERSION}"),
    ("cc-by-nd", f"<creativecommons> org licenses by nd{CC_VERSION}"),
    ("cc-by-sa", f"<creativecommons> org licenses by sa{CC_VERSION}"),
    ("cc-by", f"<creativecommons> org licenses by{CC_VERSION}"),
    ("cc0-1.0", "<creativecommons> org publicdomain zero"),
    ("public-domain", "<creativecommons> org publicdomain mark"),
    ("odbl-1.0", "<opendatacommons> org licenses odbl"),
    ("odc-by-1.0", "<opendatacommons> org licenses by"),
    ("pddl-1.0", "<opendatacommons> org licenses pddl"),
    ("ofl-1.1", "scripts <sil> org ofl"),
    ("unlicense", "<unlicense> org"),
    ("lppl", "latex project org <lppl>"),
)

# Names and abbreviations that identify a specific version or variant.
_EXACT_NAME_SIGNATURES = (
    (
        "agpl-3.0-or-later",
        f"<affero> general public {LICENSE} {BY_FSF}{VERSION}3(?: 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("agpl-3.0", f"<affero> general public {LICENSE} {BY_FSF}{VERSION}3(?: 0)?"),
    ("agpl-3.0-or-later", f"<agpl> {VERSION}3(?: 0)? {OR_LATER}"),
    ("agpl-3.0", f"(?:gnu )?<agpl> {VERSION}3(?: 0)?"),
    ("agpl-3.0", "<agplv3>"),
    (
        "lgpl-3.0-or-later",
        f"<lesser> general public {LICENSE} {BY_FSF}{VERSION}3(?: 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        f"<lesser> general public {LICENSE} {BY_FSF}{VERSION}2 1{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("lgpl-3.0", f"<lesser> general public {LICENSE} {BY_FSF}{VERSION}3(?: 0)?"),
    ("lgpl-2.1", f"<lesser> general public {LICENSE} {BY_FSF}{VERSION}2 1"),
    ("lgpl-2.0", f"<library> general public {LICENSE} {BY_FSF}{VERSION}2(?: 0)?"),
    ("lgpl-3.0-or-later", f"<lgpl> {VERSION}3(?: 0)? {OR_LATER}"),
    ("lgpl-2.1-or-later", f"<lgpl> {VERSION}2 1 {OR_LATER}"),
    ("lgpl-3.0", f"<lgpl> {VERSION}3(?: 0)?"),
    ("lgpl-2.1", f"<lgpl> {VERSION}2 1"),
    ("lgpl-2.0", f"<lgpl> {VERSION}2 0"),
    ("lgpl-3.0", "<lgplv3>"),
    ("lgpl-2.1", "<lgplv2> 1"),
    (
        "gpl-3.0-or-later",
        f"<general> public {LICENSE} {BY_FSF}{VERSION}3(?: 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        f"<general> public {LICENSE} {BY_FSF}{VERSION}2(?: 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("gpl-3.0", f"<general> public {LICENSE} {BY_FSF}{VERSION}3(?: 0)?"),
    ("gpl-2.0", f"<general> public {LICENSE} {BY_FSF}{VERSION}2(?: 0)?"),
    ("gpl-1.0", f"<general> public {LICENSE} {BY_FSF}{VERSION}1(?: 0)?"),
    ("gpl-3.0", f"version 3 of the <gnu> general public {LICENSE}"),
    ("gpl-2.0", f"version 2 of the <gnu> general public {LICENSE}"),
    ("gpl-3.0-or-later", f"<gpl> {VERSION}3(?: 0)? {OR_LATER}"),
    ("gpl-2.0-or-later", f"<gpl> {VERSION}2(?: 0)? {OR_LATER}"),
    ("gpl-3.0", f"<gpl> {VERSION}3(?: 0)?"),
    ("gpl-2.0", f"<gpl> {VERSION}2(?: 0)?"),
    ("gpl-3.0-or-later", f"<gplv3> {OR_LATER}"),
    ("gpl-2.0-or-later", f"<gplv2> {OR_LATER}"),
    ("gpl-3.0", "<gplv3>"),
    ("gpl-2.0", "<gplv2>"),
    ("gfdl-1.3", f"free <documentation> {LICENSE} {VERSION}1 3"),
    ("gfdl-1.2", f"free <documentation> {LICENSE} {VERSION}1 2"),
    ("gfdl-1.3", f"<gfdl> {VERSION}1 3"),
    ("apache-2.0", f"<apache> (?:software |public )?{LICENSE} {VERSION}2(?: 0)?"),
    ("apache-1.1", f"<apache> (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-2.0", f"<apache> {VERSION}2(?: 0)? {LICENSE}d?"),
    ("apache-2.0", f"{LICENSED_UNDER}<apache> {VERSION}2(?: 0)?"),
    ("apache-2.0", f"{LICENSE} (?:identifier )?<apache> {VERSION}2 0"),
    ("mit-0", "<mit> no attribution"),
    ("mit-0", f"{LICENSE} (?:identifier )?<mit> 0"),
    ("mit", "<spdx> license identifier mit"),
    ("isc", "<spdx> license identifier isc"),
    ("zlib", "<spdx> license identifier zlib"),
    ("0bsd", "<0bsd>"),
    ("0bsd", "zero clause <bsd>"),
    ("bsd-2-clause-patent", "<bsd> 2 clause (?:plus )?patent"),
    ("bsd-3-clause-clear", "<bsd> 3 clause clear"),
    ("bsd-2-clause", "<bsd> (?:2|two) clause"),
    ("bsd-3-clause", "<bsd> (?:3|three) clause"),
    ("bsd-4-clause", "<bsd> (?:4|four) clause"),
    ("bsd-2-clause", f"(?:(?:2|two) clause|simplified) <bsd>(?: {LICENSE})?"),
    ("bsd-3-clause", f"(?:(?:3|three) clause|new|modified|revised) <bsd> {LICENSE}"),
    ("bsd-4-clause", f"(?:(?:4|four) clause|original) <bsd> {LICENSE}"),
    ("bsd-2-clause", f"<freebsd> {LICENSE}"),
    ("mpl-2.0", f"<mozilla> public {LICENSE} {VERSION}2(?: 0)?"),
    ("mpl-1.1", f"<mozilla> public {LICENSE} {VERSION}1 1"),
    ("mpl-2.0", f"<mpl> {VERSION}2(?: 0)?"),
    ("mpl-1.1", f"<mpl> {VERSION}1 1"),
    ("epl-2.0", f"<eclipse> public {LICENSE} {VERSION}2(?: 0)?"),
    ("epl-1.0", f"<eclipse> public {LICENSE} {VERSION}1(?: 0)?"),
    ("epl-2.0", f"<epl> {VERSION}2 0"),
    ("epl-1.0", f"<epl> {VERSION}1 0"),
    ("eupl-1.2", f"european <union> public {LICENSE} {VERSION}1 2"),
    ("eupl-1.2", f"<eupl> {VERSION}1 2"),
    ("eupl-1.1", f"<eupl> {VERSION}1 1"),
    ("cddl-1.1", f"<cddl> {VERSION}1 1"),
    ("cddl-1.0", f"<cddl> {VERSION}1 0"),
    ("artistic-2.0", f"<artistic> (?:{LICENSE} )?{VERSION}2 0"),
    ("artistic-1.0", f"<artistic> (?:{LICENSE} )?{VERSION}1 0"),
    ("afl-3.0", f"<afl> {VERSION}3 0"),
    ("osl-3.0", f"<osl> {VERSION}3 0"),
    ("bsl-1.0", "<bsl> 1 0"),
    ("busl-1.1", "<busl> 1 1"),
    ("ofl-1.1", f"<ofl> {VERSION}1 1"),
    ("upl-1.0", f"<upl> {VERSION}1 0"),
    ("zpl-2.1", f"<zpl> {VERSION}2 1"),
    ("cecill-b", "<cecill> b"),
    ("cecill-c", "<cecill> c"),
    ("cecill-2.1", f"<cecill> {VERSION}2 1"),
    ("cdla-permissive", "<cdla> permissive"),
    ("cdla-sharing", "<cdla> sharing"),
    ("cc-by-nc-nd", f"<cc> by nc nd{CC_VERSION}"),
    ("cc-by-nc-sa", f"<cc> by nc sa{CC_VERSION}"),
    ("cc-by-nc", f"<cc> by nc{CC_VERSION}"),
    ("cc-by-nd", f"<cc> by nd{CC_VERSION}"),
    ("cc-by-sa", f"<cc> by sa{CC_VERSION}"),
    ("cc-by", f"<cc> by (?:[1-4] [05]|{LICENSE})"),
    ("cc-by-nc-nd", f"<attribution> {NC} {ND}{CC_VERSION}"),
    ("cc-by-nc-sa", f"<attribution> {NC} {SA}{CC_VERSION}"),
    ("cc-by-nc", f"<attribution> {NC}{CC_VERSION}"),
    ("cc-by-nd", f"<attribution> {ND}{CC_VERSION}"),
    ("cc-by-sa", f"<attribution> {SA}{CC_VERSION}"),
    ("cc-by-sa", "<namensnennung> weitergabe unter gleichen bedingungen"),
    ("cc-by-nc", "<namensnennung> nicht ?kommerziell"),
    ("cc-by-sa", "<attribution> partage dans les mêmes conditions"),
    ("cc-by-nc", "<attribution> pas d[ ’]utilisation commerciale"),
    ("cc-by-sa", "(?:atribución|reconocimiento) <compartirigual>"),
    ("cc-by-nc", "(?:atribución|reconocimiento) <nocomercial>"),
    ("cc-by", f"creative <commons> attribution{CC_VERSION}"),
    ("cc0-1.0", "<cc0>(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creative <commons> zero"),
    ("llvm-exception", "with <llvm> exceptions?"),
    ("classpath-exception", "<classpath> exception"),
    ("gcc-exception", "<gcc> runtime library exception"),
)

# Plain names of the three most common licence families.
_BASE_NAME_SIGNATURES = (
    ("mit", "mit <license>"),
    ("apache", "<apache> license"),
    ("gpl", "general public <license>"),
)

# Other names, where the version is unspecified or only one exists.
_NAME_SIGNATURES = (
    ("agpl", f"<affero> (?:general public {LICENSE}|gpl)"),
    ("lgpl", f"<lesser> (?:gnu )?(?:general public {LICENSE}|gpl)"),
    ("lgpl", f"<library> general public {LICENSE}"),
    ("gpl", "general public <licence>"),
    ("gpl", "licence publique générale <gnu>"),
    ("gpl", "licencia pública general (?:de )?<gnu>"),
    ("agpl", f"(?:{LICENSED_UNDER}|gnu )<agpl>"),
    ("lgpl", f"(?:{LICENSED_UNDER}|gnu )<lgpl>"),
    ("gpl", f"(?:{LICENSED_UNDER}|gnu )<gpl>"),
    ("gfdl", f"<gnu> free documentation {LICENSE}"),
    ("mit", "mit <licence>"),
    ("mit", "mit <licensed>"),
    ("mit", "(?:licen[cs]ed|released|distributed) <under> (?:the )?mit"),
    ("mit", f"<expat> {LICENSE}"),
    ("x11", f"<x11> {LICENSE}"),
    ("apache", f"<apache> (?:licence|software {LICENSE})"),
    ("bsd", f"<bsd> (?:style |like )?{LICENSE}d?"),
    ("isc", f"<isc> {LICENSE}"),
    ("zlib", f"<zlib> (?:libpng )?{LICENSE}"),
    ("mpl", f"<mozilla> public {LICENSE}"),
    ("npl", f"<netscape> public {LICENSE}"),
    ("epl", f"<eclipse> public {LICENSE}"),
    ("edl-1.0", f"<eclipse> distribution {LICENSE}"),
    ("eupl", f"european <union> public {LICENSE}"),
    ("cddl", f"common development and <distribution> {LICENSE}"),
    ("cpl-1.0", "common public <license>"),
    ("cpal-1.0", f"common public <attribution> {LICENSE}"),
    ("ipl-1.0", f"<ibm> public {LICENSE}"),
    ("apsl", f"<apple> public source {LICENSE}"),
    ("ms-pl", f"<microsoft> public {LICENSE}"),
    ("ms-rl", f"microsoft <reciprocal> {LICENSE}"),
    ("rpl", f"<reciprocal> public {LICENSE}"),
    ("artistic", f"(?:{LICENSED_UNDER}|perl |clarified )<artistic> {LICENSE}"),
    ("afl", f"<academic> free {LICENSE}"),
    ("osl", "open software <license>"),
    ("ecl", f"<educational> community {LICENSE}"),
    ("bsl-1.0", f"<boost> software {LICENSE}"),
    ("psf", f"<python> software foundation {LICENSE}"),
    ("php", f"<php> {LICENSE} {VERSION}3 01?"),
    ("ruby", f"{LICENSED_UNDER}<ruby> {LICENSE}"),
    ("postgresql", f"<postgresql> {LICENSE}"),
    ("openssl", f"<openssl> {LICENSE}"),
    ("openldap", f"<openldap> public {LICENSE}"),
    ("ncsa", f"<ncsa> open source {LICENSE}"),
    ("nasa-1.3", "<nasa> open source agreement"),
    ("w3c", f"<w3c> software (?:and document )?(?:notice and )?{LICENSE}"),
    ("zpl", f"<zope> public {LICENSE}"),
    ("lppl", f"<latex> project public {LICENSE}"),
    ("upl-1.0", f"universal <permissive> {LICENSE}"),
    ("blueoak-1.0.0", f"blue <oak> model {LICENSE}"),
    ("mulanpsl", f"<mulan> (?:psl|permissive software {LICENSE})"),
    ("cecill", f"<cecill> (?:free software )?{LICENSE}"),
    ("sleepycat", f"<sleepycat> (?:public )?{LICENSE}"),
    ("vim", f"<vim> {LICENSE}"),
    ("wtfpl", "<wtfpl>"),
    ("unlicense", f"(?:the|{LICENSE}|identifier) <unlicense>"),
    ("beerware", f"<beer> ware {LICENSE}"),
    ("ofl", f"open <font> {LICENSE}"),
    ("odbl-1.0", f"open <database> {LICENSE}"),
    ("odbl-1.0", "<odbl>"),
    ("odc-by-1.0", f"open data <commons> attribution {LICENSE}"),
    ("pddl-1.0", f"public domain <dedication> and {LICENSE}"),
    ("cdla", "community data <license> agreement"),
    ("ogl", "open government <licence>"),
    ("etalab", "licence <ouverte>"),
    ("dl-de", "<datenlizenz> deutschland"),
    ("lal", "free art <license>"),
    ("sspl-1.0", f"<server> side public {LICENSE}"),
    ("busl-1.1", "business source <license>"),
    ("elastic", f"<elastic> {LICENSE}"),
    (
        "polyform",
        f"<polyform> (?:noncommercial|small business|shield|strict|perimeter) {LICENSE}",
    ),
    ("commons-clause", "<commons> clause"),
    ("hippocratic", f"<hippocratic> {LICENSE}"),
    ("openrail", "<openrail>"),
    ("openrail", "open <rail> m"),
    ("cc", f"creative <commons> {LICENSE}"),
)

# Statements that name no licence but affect usage rights.
_HINT_SIGNATURES = (
    ("proprietary", "<proprietary> and confidential"),
    ("proprietary", "confidential and <proprietary>"),
    (
        "proprietary",
        f"unauthori[sz]ed (?:copying|reproduction|use) {_word_gap_pattern(10)}is (?:strictly )?<prohibited>",
    ),
    ("proprietary", f"no part of this {_word_gap_pattern(3)}may be <reproduced>"),
    ("proprietary", "may not be published broadcast <rewritten> or redistributed"),
    ("proprietary", f"end user {LICENSE} <agreement>"),
    (
        "non-commercial",
        "for (?:personal (?:and )?)?non <commercial> (?:use|purposes) only",
    ),
    ("non-commercial", "not for <commercial> use"),
    (
        "no-training",
        f"(?:may|must) not be used (?:for|to) {_word_gap_pattern(3)}<training> "
        f"{_word_gap_pattern(2)}(?:ai|machine learning)",
    ),
    (
        "no-training",
        "rights (?:are )?reserved including (?:those|rights) for text and data <mining>",
    ),
    (
        "public-domain",
        "(?:released|dedicated|placed|is) (?:in|into|to) the public <domain>",
    ),
    ("public-domain", "no known <copyright> restrictions"),
    ("all-rights-reserved", "all rights <reserved>"),
    ("all-rights-reserved", "alle rechte <vorbehalten>"),
    ("all-rights-reserved", "tous <droits> r[éÉe]serv[éÉe]s"),
    ("all-rights-reserved", "todos los derechos <reservados>"),
    ("all-rights-reserved", "todos os direitos <reservados>"),
    ("all-rights-reserved", "tutti i diritti <riservati>"),
    ("all-rights-reserved", "alle rechten <voorbehouden>"),
)


def _build_rules(
    signatures: tuple[tuple[str, str], ...], confidence: float
) -> tuple[LicenseRule, ...]:
    return tuple(
        LicenseRule(label, signature, confidence) for label, signature in signatures
    )


BASE_RULES = _build_rules(_BASE_NAME_SIGNATURES, 0.7)

# In order of priority.
RULES = (
    *_build_rules(_LICENSE_TEXT_SIGNATURES, 1.0),
    *_build_rules(_EXACT_NAME_SIGNATURES, 0.9),
    *_build_rules(_URL_SIGNATURES, 0.8),
    *_build_rules(_NAME_SIGNATURES, 0.7),
    *BASE_RULES,
    *_build_rules(_HINT_SIGNATURES, 0.5),
)
