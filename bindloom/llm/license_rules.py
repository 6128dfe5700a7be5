"""Detection rules for software, content and data licenses.

Each pattern is a regular expression over normalized text (lowercase words separated by single
spaces, so 'CC BY-NC 4.0' becomes 'cc by nc 4 0') and matches whole words only. Angle brackets mark
the pattern's keyword: a literal that starts at a word boundary and appears in every match. ' ... '
skips up to 100 words. Labels are lowercase SPDX identifiers, or a license family when no version is
specified.
"""

import functools
import re
from dataclasses import dataclass

# Confidence score for each evidence type, in descending order of priority.
EVIDENCE_CONFIDENCE = {
    "denial": 0.0,
    "tag": 1.0,
    "terms": 0.95,
    "link": 0.85,
    "name": 0.7,
    "notice": 0.6,
    "phrase": 0.5,
    "short name": 0.4,
}

# Phrases that mark the license mention following them as a license grant.
GRANT_PATTERN = (
    "(licen[cs]ed|released|distributed|published|provided|available|modify it) under"
    "( the terms( and conditions)? of)?( the| an?)?|(governed|covered) by( the| an?)?|licen[cs]e"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule: license label, evidence type (see ``EVIDENCE_CONFIDENCE``) and pattern."""

    label: str
    evidence: str
    pattern: str

    @property
    def keyword(self) -> str:
        return re.search("<([a-z0-9 ]+)>", self.pattern)[1]

    @functools.cached_property
    def regex(self) -> re.Pattern:
        """The compiled pattern. Matches include the leading space but not the trailing one."""
        bare_pattern = self.pattern.replace(f"<{self.keyword}>", self.keyword)
        return re.compile(
            f" (?:{bare_pattern.replace(' ... ', '(?: [^ ]+){0,100}? ')})(?= )"
        )


_DENIALS = """
denied  not (licen[cs]ed|released|distributed) under (the )?(gnu )?<gpl>(v[23]| v?[23]( 0)?)?
denied  not (licen[cs]ed|released|distributed) under (the )?(gnu )?<general public> licen[cs]e
denied  not (licen[cs]ed|released|distributed) <under the mit>( licen[cs]e)?
denied  not (licen[cs]ed|released|distributed) under (the )?<apache>( licen[cs]e)?( 2( 0)?)?
denied  not (licen[cs]ed|released|available) under (a |any )?<creative commons>( licen[cs]e)?
denied  (not|never|no longer) (yet )?in the <public domain>
"""

# Patterns for the value that follows 'SPDX-License-Identifier:'.
_TAGS = """
0bsd              0bsd
agpl-3.0          agpl 3 0( only| or later)?
apache-2.0        apache 2 0( with llvm exception)?
artistic-2.0      artistic 2 0
bsd-2-clause      bsd 2 clause( patent| freebsd)?
bsd-3-clause      bsd 3 clause( clear)?
bsd-4-clause      bsd 4 clause( uc)?
bsl-1.0           bsl 1 0
busl-1.1          busl 1 1
cc-by             cc by [1-4] [05]
cc-by-nc          cc by nc [1-4] [05]
cc-by-nc-nd       cc by nc nd [1-4] [05]
cc-by-nc-sa       cc by nc sa [1-4] [05]
cc-by-nd          cc by nd [1-4] [05]
cc-by-sa          cc by sa [1-4] [05]
cc0-1.0           cc0 1 0
cddl              cddl 1 [01]
epl-1.0           epl 1 0
epl-2.0           epl 2 0
eupl              eupl 1 [0-2]
gfdl              gfdl 1 [1-3]( only| or later)?
gpl-2.0           gpl 2 0( only| or later)?( with linux syscall note)?
gpl-3.0           gpl 3 0( only| or later)?
isc               isc
lgpl-2.0          lgpl 2 0( only| or later)?
lgpl-2.1          lgpl 2 1( only| or later)?
lgpl-3.0          lgpl 3 0( only| or later)?
mit               mit
mit-0             mit 0
mpl-1.1           mpl 1 1
mpl-2.0           mpl 2 0( no copyleft exception)?
ofl               ofl 1 [01]
postgresql        postgresql
psf               (psf|python) 2 0
unlicense         unlicense
zlib              zlib
"""

_TERMS = """
mit           permission is hereby granted <free of charge> to any person obtaining a copy
mit           the above copyright notice and <this permission notice> shall be included in all
mit           to deal in the software <without restriction> including without limitation
ncsa          to deal with the software <without restriction> including without limitation
x11           except as <contained in this notice> the names? of ... shall not be used in
bsl-1.0       permission is hereby granted <free of charge> to any person or organi[sz]ation
ofl           permission is hereby granted free of charge ... a copy of the <font software>
ofl           neither the <font software> nor any of its individual components
unicode       permission is hereby granted free of charge ... of (the )?<unicode data files>
isc           for any purpose <with or without fee> is hereby granted provided that the above
0bsd          for any purpose <with or without fee> is hereby granted the software is provided
hpnd          its documentation for any purpose (and )?<without fee> is hereby granted
postgresql    for any purpose <without fee> and without a written agreement is hereby granted
bsd           <redistribution and use> in source and binary forms
bsd-2-clause  <redistribution and use> in source and binary forms ... binary form must reproduce
bsd-3-clause  <redistribution and use> in source ... must reproduce ... to endorse or promote
bsd-4-clause  <redistribution and use> in source ... all advertising ... to endorse or promote
bsd-4-clause  all <advertising materials> mentioning features or use of this software
apache-1.1    this product includes software developed by the <apache> software foundation
apache-2.0    <licensed to the apache> software foundation (asf )?under one or more contributor
apache-2.0    terms and conditions for <use reproduction and> distribution
apache-2.0    unless required by <applicable law or agreed> to in writing software distributed
gpl           you should have received a copy of the gnu <general public> licen[cs]e
gpl-2.0       gnu <general public> licen[cs]e as published by ... either version 2
gpl-3.0       gnu <general public> licen[cs]e as published by ... either version 3
gpl-3.0       the gnu <general public> licen[cs]e is a free copyleft licen[cs]e for software
lgpl-2.0      gnu library <general public> licen[cs]e as published by ... either version 2
lgpl-2.1      gnu lesser <general public> licen[cs]e as published by ... either version 2 1
lgpl-3.0      gnu lesser <general public> licen[cs]e as published by ... either version 3
agpl-3.0      gnu <affero> general public licen[cs]e as published by ... either version 3
agpl-3.0      ensure cooperation with the community in the case of <network server software>
gfdl          with no <invariant sections> (with )?no front cover texts
mpl-1.1       the contents of this file are subject to the <mozilla> public licen[cs]e version 1 1
mpl-2.0       this <source code form> is subject to the terms of the mozilla ... v 2 0
epl-1.0       the <accompanying materials> are made available under ... licen[cs]e v ?1 0
epl-2.0       the <accompanying materials> are made available under ... licen[cs]e (v ?)?2 0
cddl          when distributing covered code include this <cddl> header
zlib          the origin of this software must not be <misrepresented>
zlib          <altered source versions> must be plainly marked as such
unlicense     this is free and <unencumbered software> released into the public domain
cc0-1.0       has <waived all copyright> and related or neighbou?ring rights
cc0-1.0       (has|have) <dedicated all copyright> and related and neighbou?ring rights
artistic      some <semblance of artistic> control over the development of
perl          under the <same terms as perl>( 5)? itself
beerware      you can <buy me a beer> in return
json          the software shall be used for <good not evil>
blessing      in place of a legal notice <here is a blessing>
openssl       this product includes software developed by the <openssl> project
php           this product includes <php software> freely available from
psf           this licen[cs]e agreement is between the <python software> foundation
ms-pl         this licen[cs]e <governs use of> the accompanying software
fsfap         are permitted in any medium <without royalty> provided the copyright notice
fsful         gives <unlimited permission> to copy (and or )?distribute
elastic-2.0   you may not provide the software to third parties as a <hosted or managed> service
proprietary   <unauthori>[sz]ed (copying|use|reproduction|distribution) ... is strictly prohibited
proprietary   <no part of this> (book|publication|work|document|site) may be (reproduced|copied)
"""

_LINKS = """
apache-1.1    <apache> org licenses license 1 1
apache-2.0    <apache> org licenses license 2 0
mit           (opensource org|choosealicense com|spdx org) <license>s? mit( license)?
mit           <mit license> org
isc           (opensource org|choosealicense com|spdx org) <license>s? isc
bsd-2-clause  (opensource org|choosealicense com|spdx org) licenses? <bsd> 2 clause
bsd-3-clause  (opensource org|choosealicense com|spdx org) licenses? <bsd> 3 clause
gpl           <gnu org> (licenses|copyleft) gpl
gpl-2.0       <gnu org> licenses (old licenses )?gpl 2 0
gpl-3.0       <gnu org> licenses gpl 3 0
lgpl          <gnu org> (licenses lgpl|copyleft lesser)
lgpl-2.1      <gnu org> licenses (old licenses )?lgpl 2 1
lgpl-3.0      <gnu org> licenses lgpl 3 0
agpl-3.0      <gnu org> licenses agpl( 3 0)?
gfdl          <gnu org> (licenses|copyleft) fdl( 1 [1-3])?
mpl-1.1       <mozilla> org mpl (mpl )?1 1
mpl-2.0       <mozilla> org (en us )?mpl 2 0
epl-1.0       <eclipse> org legal epl v10
epl-2.0       <eclipse> org legal epl (2 0|v20)
bsl-1.0       <boost> org license 1 0
unlicense     <unlicense> org
wtfpl         <wtfpl> net
ofl           (scripts )?<sil org> ofl
cc-by         <creativecommons> org licenses by [1-4] [05]
cc-by-sa      <creativecommons> org licenses by sa( [1-4] [05])?
cc-by-nd      <creativecommons> org licenses by nd( [1-4] [05])?
cc-by-nc      <creativecommons> org licenses by nc( [1-4] [05])?
cc-by-nc-sa   <creativecommons> org licenses by nc sa( [1-4] [05])?
cc-by-nc-nd   <creativecommons> org licenses by (nc nd|nd nc)( [1-4] [05])?
cc0-1.0       <creativecommons> org publicdomain zero( 1 0)?
public-domain <creativecommons> org (publicdomain mark|licenses publicdomain)
odbl          <opendatacommons> org licenses odbl
odc-by        <opendatacommons> org licenses by
pddl          <opendatacommons> org licenses pddl
ogl           <nationalarchives> gov uk doc open government licence
lppl          <latex project> org lppl
polyform      <polyformproject> org licenses
"""

_NAMES = """
mit           (the )?<mit licen>[cs]e[ds]?
mit           <expat licen>[cs]e
mit           <mit style> licen[cs]e
mit           <licen>(ce|cia|za) mit
mit           <mit lizenz>
mit-0         <mit no attribution>( licen[cs]e)?
x11           (mit )?<x11> licen[cs]e
apache        (the )?<apache> (software )?licen[cs]e[ds]?
apache-1.1    (the )?<apache> (software )?licen[cs]e (version |v ?)?1 1
apache-2.0    (the )?<apache> (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0    <apache> v?2( 0)? (licen[cs]ed?|lizenz)
apache-2.0    licen(ce|cia|za) <apache> (version )?2 0
gpl           gnu <general public> licen[cs]e
gpl           <gnu public> licen[cs]e
gpl           <licence publique> g[^ ]{1,2}n[^ ]{1,2}rale( gnu)?
gpl           <licencia> p[^ ]{1,2}blica general( de gnu| gnu)?
gpl-1.0       (gnu )?<general public> licen[cs]e (gpl )?(version |v ?)1( 0)?
gpl-2.0       (gnu )?<general public> licen[cs]e (gpl )?(version |v ?)2( 0)?
gpl-3.0       (gnu )?<general public> licen[cs]e (gpl )?(version |v ?)3( 0)?
gpl-2.0       version 2 of the gnu <general public> licen[cs]e
gpl-3.0       version 3 of the gnu <general public> licen[cs]e
lgpl          (gnu )?(lesser|library) <general public> licen[cs]e
lgpl-2.0      (gnu )?library <general public> licen[cs]e (version |v ?)2( 0)?
lgpl-2.1      (gnu )?lesser <general public> licen[cs]e (lgpl )?(version |v ?)?2 1
lgpl-3.0      (gnu )?lesser <general public> licen[cs]e (lgpl )?(version |v ?)3( 0)?
agpl          (gnu )?<affero> (general public licen[cs]e|gpl)
agpl-3.0      (gnu )?<affero> general public licen[cs]e (agpl )?(version |v ?)3( 0)?
gfdl          (gnu )?<free documentation> licen[cs]e( (version |v ?)?1 [1-3])?
bsd           <bsd> (style |like )?licen[cs]e[ds]?
bsd-2-clause  (simplified|2 clause|two clause) <bsd>( licen[cs]e)?
bsd-2-clause  <bsd> (2|two) clause( simplified)?( licen[cs]e)?
bsd-2-clause  <freebsd> licen[cs]e
bsd-3-clause  (new|modified|revised|3 clause|three clause) <bsd>( licen[cs]e)?
bsd-3-clause  <bsd> (3|three) clause( new or revised)?( licen[cs]e)?
bsd-4-clause  (original|old|4 clause|four clause) <bsd> licen[cs]e
0bsd          (bsd )?<zero clause>( bsd)? licen[cs]e
isc           <isc licen>[cs]e[ds]?
mpl           <mozilla> public licen[cs]e
mpl-1.1       <mozilla> public licen[cs]e (version |v ?)?1 1
mpl-2.0       <mozilla> public licen[cs]e (version |v ?)?2( 0)?
npl           <netscape> public licen[cs]e
epl           <eclipse> public licen[cs]e
epl-1.0       <eclipse> public licen[cs]e (version |v ?)?1 0
epl-2.0       <eclipse> public licen[cs]e (version |v ?)?2 0
bsd-3-clause  <eclipse> distribution licen[cs]e
cpl           <common public> licen[cs]e
cpal          <common public> attribution licen[cs]e
cddl          <common development> and distribution licen[cs]e
eupl          <european union public> licen[cs]e
cecill        <cecill>( [bc])?( free software)? licen[cs]e
artistic      (clarified |perl )?<artistic licen>[cs]e
artistic-2.0  (perl )?<artistic licen>[cs]e (version |v ?)?2( 0)?
afl           <academic free> licen[cs]e
osl           <open software> licen[cs]e
ecl           <educational community> licen[cs]e
bsl-1.0       <boost> software licen[cs]e( (version |v ?)?1 0)?
busl-1.1      <business source> licen[cs]e( 1 1)?
sspl          <server side public> licen[cs]e
elastic-2.0   <elastic licen>[cs]e (version |v ?)?2( 0)?
commons-clause <commons clause>( licen[cs]e condition)?
polyform      <polyform> (noncommercial|shield|strict|perimeter|small business|free trial)
ms-pl         <microsoft> (public|permissive) licen[cs]e
ms-rl         <microsoft> reciprocal licen[cs]e
apsl          <apple public> source licen[cs]e
upl           <universal permissive> licen[cs]e
ncsa          (university of illinois )?<ncsa> (open source )?licen[cs]e
psf           <python software> foundation licen[cs]e
php           <php licen>[cs]e( (version |v ?)?3 01?)?
ruby          <ruby> (s )?licen[cs]e
postgresql    <postgresql> licen[cs]e
openssl       <openssl> licen[cs]e
zlib          <zlib> (libpng )?licen[cs]e
zpl           <zope> public licen[cs]e
lppl          <latex project> public licen[cs]e
ofl           (sil )?<open font> licen[cs]e
w3c           <w3c> (software|document)( notice and| and document)? licen[cs]e
mulanpsl      <mulan> (psl|permissive software licen[cs]e)
blueoak       <blue oak> model licen[cs]e
unlicense     the <unlicense>
beerware      <beer> ?ware licen[cs]e
cc            <creative commons>( licen[cs]e)?
cc-by         <creative commons> (attribution|by|namensnennung|reconocimiento)
cc-by-sa      <creative commons> (attribution share ?alike|by sa)
cc-by-nd      <creative commons> (attribution no ?deriv(s|atives|ative works)|by nd)
cc-by-nc      <creative commons> (attribution non ?commercial|by nc)
cc-by-nc-sa   <creative commons> (attribution non ?commercial share ?alike|by nc sa)
cc-by-nc-nd   <creative commons> (attribution non ?commercial no ?deriv(s|atives?)|by nc nd)
cc0-1.0       <creative commons> (zero|cc0|legal code cc0|public domain dedication)
cc-by         <cc by>( [1-4] [05])?
cc-by-sa      <cc by> sa( [1-4] [05])?
cc-by-nd      <cc by> nd( [1-4] [05])?
cc-by-nc      <cc by> nc( [1-4] [05])?
cc-by-nc-sa   <cc by> nc sa( [1-4] [05])?
cc-by-nc-nd   <cc by> nc nd( [1-4] [05])?
cc0-1.0       <cc0> 1 0( universal)?
odbl          <open database> licen[cs]e
odc-by        <open data commons> attribution( licen[cs]e)?
pddl          <public domain> dedication (and )?licen[cs]e
cdla          <community data> licen[cs]e agreement
ogl           <open government> licen[cs]e
etalab        <licence ouverte>
opl           <open publication> licen[cs]e
lal           <free art> licen[cs]e
openrail      (creativeml |bigscience )?<open> ?rail( m)? licen[cs]e
"""

_NOTICES = """
proprietary   <all rights reserved>
proprietary   <alle rechte vorbehalten>
proprietary   <tous droits> r[^ ]{1,2}serv[^ ]{1,2}s
proprietary   todos los <derechos reservados>
proprietary   tutti i <diritti riservati>
proprietary   todos os <direitos reservados>
proprietary   <proprietary> and confidential
proprietary   confidential and <proprietary>
proprietary   <end user licen>[cs]e agreement
proprietary   may not be (reproduced|copied|republished) ... <written> (permission|consent)
noncommercial for (personal (and )?)?non ?commercial (use|purposes) <only>
noncommercial <not for commercial> (use|distribution)
noncommercial for (research|academic|educational) (use|purposes) <only>
public-domain (released|placed|dedicated|put) (in|into|to) the <public domain>
public-domain (work|file|code|software|image|text) is in the <public domain>
"""

_PHRASES = """
mit     <mit license>
apache  <apache license>
gpl     <general public license>
"""

_SHORT_NAMES = """
gpl           (gnu )?<gpl>
gpl-2.0       (gnu )?<gpl> ?(version |v)?2( 0)?
gpl-3.0       (gnu )?<gpl> ?(version |v)?3( 0)?
lgpl          (gnu )?<lgpl>
lgpl-2.1      (gnu )?<lgpl> ?(version |v)?2 1
lgpl-3.0      (gnu )?<lgpl> ?(version |v)?3( 0)?
agpl          (gnu )?<agpl>
agpl-3.0      (gnu )?<agpl> ?(version |v)?3( 0)?
gfdl          <gfdl>( ?v?1 [1-3])?
apache-2.0    <apache> 2 0
mpl-1.1       <mpl> ?v?1 1
mpl-2.0       <mpl> ?v?2( 0)?
epl-1.0       <epl> ?v?1 0
epl-2.0       <epl> ?v?2 0
eupl          <eupl>( ?v?1 [0-2])?
cddl          <cddl> ?v?1 [01]
sspl          <sspl> ?v?1( 0)?
cc0-1.0       <cc0>
odbl          <odbl>( ?v?1 0)?
wtfpl         <wtfpl>( ?v?2)?
"""


def _rules(evidence: str, table: str, opening: str = "") -> list[Rule]:
    rows = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [Rule(label, evidence, opening + pattern) for label, pattern in rows]


RULES = (
    *_rules("denial", _DENIALS),
    *_rules("tag", _TAGS, opening="<spdx> license identifier "),
    *_rules("terms", _TERMS),
    *_rules("link", _LINKS),
    *_rules("name", _NAMES),
    *_rules("notice", _NOTICES),
    *_rules("phrase", _PHRASES),
    *_rules("short name", _SHORT_NAMES),
)
