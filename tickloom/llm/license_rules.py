"""Signature rules for license detection, in order of precedence.

Each line holds a label, a list of keywords (every match must contain at least one), and a regular expression over
normalised text: lower-case words separated by single spaces, without ASCII punctuation. For example, "GPL-2.0"
becomes "gpl 2 0". Patterns match whole words, and `_` is a single-word wildcard. The label `-` marks a false
positive, which suppresses overlapping matches and reports no license.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license signature. When matches overlap, the higher `priority` takes precedence."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def parse_rules(table: str, priority: int, confidence: float) -> tuple[Rule, ...]:
    """Parse a rule table in the format described in the module docstring."""
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return tuple(
        Rule(
            None if label == "-" else label,
            tuple(keywords.split(",")),
            pattern,
            priority,
            confidence,
        )
        for label, keywords, pattern in rows
    )


FALSE_POSITIVE_RULES = """
-  under         (not|never|no longer) (licen[cs]ed|released|distributed|available) under( the| an?)? (gnu )?(mit|apache|bsd|[al]?gpl(v[23])?|mpl|(lesser |affero )?general public)( licen[cs]e)?
-  plate,plates  _ licen[cs]e plates?
-  compatible    ([al]?gpl(v[23])?|mit|bsd|apache)( licen[cs]e)? compatible
-  incompatible  incompatible with( the)? (gnu )?([al]?gpl(v[23])?|general public licen[cs]e)
-  domain        not( yet)? in the public domain
-  domain        public domain names?
"""

# Machine-readable SPDX tags.
TAG_RULES = """
0bsd          spdx  spdx license identifier 0bsd
afl           spdx  spdx license identifier afl [123] [012]
agpl          spdx  spdx license identifier agpl [13] 0( only| or later)?
apache        spdx  spdx license identifier apache [12] [01]( with llvm exception)?
artistic      spdx  spdx license identifier artistic [12] 0
blueoak       spdx  spdx license identifier blueoak 1 0 0
boost         spdx  spdx license identifier bsl 1 0
bsd           spdx  spdx license identifier bsd [1-4] clause( clear| patent)?
busl          spdx  spdx license identifier busl 1 1
cc-by         spdx  spdx license identifier cc by [1-4] [05]
cc-by-nc      spdx  spdx license identifier cc by nc [1-4] [05]
cc-by-nc-nd   spdx  spdx license identifier cc by nc nd [1-4] [05]
cc-by-nc-sa   spdx  spdx license identifier cc by nc sa [1-4] [05]
cc-by-nd      spdx  spdx license identifier cc by nd [1-4] [05]
cc-by-sa      spdx  spdx license identifier cc by sa [1-4] [05]
cc0           spdx  spdx license identifier cc0 1 0
cddl          spdx  spdx license identifier cddl 1 [01]
cecill        spdx  spdx license identifier cecill ([12] [01]|b|c)
elastic       spdx  spdx license identifier elastic 2 0
epl           spdx  spdx license identifier epl [12] 0
eupl          spdx  spdx license identifier eupl 1 [012]
gfdl          spdx  spdx license identifier gfdl 1 [123]( only| or later)?
gpl           spdx  spdx license identifier gpl [123] 0( only| or later)?
isc           spdx  spdx license identifier isc
lgpl          spdx  spdx license identifier lgpl [23] [01]( only| or later)?
lppl          spdx  spdx license identifier lppl 1 [0-3][ac]?
mit           spdx  spdx license identifier mit
mit-0         spdx  spdx license identifier mit 0
mpl           spdx  spdx license identifier mpl [12] [01]
ms-pl         spdx  spdx license identifier ms pl
ms-rl         spdx  spdx license identifier ms rl
ncsa          spdx  spdx license identifier ncsa
odbl          spdx  spdx license identifier odbl 1 0
ofl           spdx  spdx license identifier ofl 1 [01]
osl           spdx  spdx license identifier osl [123] [01]
postgresql    spdx  spdx license identifier postgresql
psf           spdx  spdx license identifier (psf|python) 2 0
sspl          spdx  spdx license identifier sspl 1 0
unlicense     spdx  spdx license identifier unlicense
upl           spdx  spdx license identifier upl 1 0
wtfpl         spdx  spdx license identifier wtfpl
zlib          spdx  spdx license identifier zlib
"""

# URLs of published licenses.
URL_RULES = """
agpl           gnu              gnu org licenses agpl( 3 0)?
apache         apache           apache org licenses license [12] [01]
apache         opensource       opensource org licenses? apache 2 0
artistic       perlfoundation   perlfoundation org artistic license( [12] 0| [12]0)?
blueoak        blueoakcouncil   blueoakcouncil org license 1 0 0
boost          boost            boost org license 1 0 txt
bsd            opensource       opensource org licenses? bsd( [23] clause| license)?
cc-by          creativecommons  creativecommons org licenses by [1-4] [05]
cc-by-nc       creativecommons  creativecommons org licenses by nc [1-4] [05]
cc-by-nc-nd    creativecommons  creativecommons org licenses by (nc nd|nd nc) [1-4] [05]
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa [1-4] [05]
cc-by-nd       creativecommons  creativecommons org licenses by nd [1-4] [05]
cc-by-sa       creativecommons  creativecommons org licenses by sa [1-4] [05]
cc0            creativecommons  creativecommons org publicdomain zero 1 0
public-domain  creativecommons  creativecommons org publicdomain mark 1 0
cdla           cdla             cdla (io|dev) (permissive|sharing) [12] 0
cecill         cecill           cecill info licences
epl            eclipse          eclipse org legal epl (v10|v20|2 0)
gfdl           gnu              gnu org (licenses|copyleft) fdl( 1 [123])?
gpl            gnu              gnu org (licenses|copyleft)( old licenses)? gpl( [123] 0)?
isc            opensource       opensource org licenses? isc
lgpl           gnu              gnu org (licenses|copyleft)( old licenses)? (lgpl|lesser)( [23] [01])?
lppl           lppl             latex project org lppl
mit            opensource       opensource org licenses? mit( license)?
mpl            mozilla          mozilla org( en us)? mpl( [12] [01])?
odbl           opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
pddl           opendatacommons  opendatacommons org licenses pddl
ofl            sil              scripts sil org ofl
ogl            nationalarchives nationalarchives gov uk doc open government licence
php            php              php net license 3 01? txt
unlicense      unlicense        unlicense org
wtfpl          wtfpl            wtfpl net
"""

# Sentences that identify a license's full text or its standard notice.
LICENSE_TEXT_RULES = """
mit            hereby           permission is hereby granted free of charge to any person obtaining a copy of this software
mit            substantial      this permission notice shall be included in all copies or substantial portions of the software
boost          hereby           permission is hereby granted free of charge to any person or organization obtaining a copy
ofl            font             permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode        unicode          permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
ncsa           restriction      to deal with the software without restriction
isc            hereby           permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
hpnd           hereby           permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
postgresql     hereby           for any purpose without fee and without a written agreement is hereby granted
bsd            redistribution   redistribution and use in source and binary forms with or without modification are permitted
bsd            redistributions  redistributions of source code must retain the above copyright notice
bsd            redistributions  redistributions in binary form must reproduce the above copyright notice
zlib           misrepresented   the origin of this software must not be misrepresented
zlib           plainly          altered source versions must be plainly marked as such
apache         asf              licensed to the apache software foundation asf under one or more contributor license agreements
apache         applicable       unless required by applicable law or agreed to in writing software distributed under the license
apache         reproduction     terms and conditions for use reproduction and distribution
gpl            redistribute     you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e
lgpl           redistribute     you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public licen[cs]e
agpl           redistribute     you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e
gpl            gnu              you should have received a copy of the gnu general public licen[cs]e
lgpl           gnu              you should have received a copy of the gnu (lesser|library) general public licen[cs]e
agpl           affero           you should have received a copy of the gnu affero general public licen[cs]e
gfdl           invariant        with no invariant sections( with)? no front cover texts and( with)? no back cover texts
mpl            mozilla          this source code form is subject to the terms of the mozilla public license
mpl            mpl              if a copy of the mpl was not distributed with this file
epl            eclipse          the accompanying materials are made available under the terms of the eclipse public license
cddl           cddl             cddl header (start|end)
eupl           eupl             as soon they will be approved by the european commission subsequent versions of the eupl
cecill         cecill           this software is governed by the cecill( [bc])? license under french law
artistic       perl             under the same terms as( the)? perl( 5)?( programming language system)? itself
unlicense      unencumbered     this is free and unencumbered software released into the public domain
cc0            waived           has waived all copyright and related or neighbou?ring rights
cc0            dedicated        dedicated all copyright and related and neighbou?ring rights to this _ to the public domain
beerware       beer             (and )?you think this stuff is worth it you can buy me a beer in return
json           evil             the software shall be used for good not evil
openssl        openssl          this product includes software developed by the openssl project
php            php              this source file is subject to version [23] 0[12]? of the php license
lppl           lppl             this work has the lppl maintenance status
fsfap          royalty          copying and distribution of this file with or without modification are permitted in any medium without royalty
public-domain  disclaims        the authors? disclaims copyright to this source code
proprietary    unauthorized     unauthorized copying of this file via any medium is strictly prohibited
proprietary    reproduced       no part of this (publication|book|work|document) may be reproduced
proprietary    rewritten        this material may not be published broadcast rewritten or redistributed
"""

# Full license names, with optional versions.
NAME_RULES = """
mit             mit            mit license
apache          apache         apache license
gpl             license        general public license
mit             mit            mit( style| x11| expat)? (licen[cs]ed?|lizenz)
mit             mit            (licen[cs]ed|released|distributed|available|published) under( the terms of)?( the)? mit
mit             mit            (licence|licencia|licenza|licença) mit
mit             expat          expat licen[cs]e
mit-0           mit            mit (no attribution|0)( licen[cs]e)
apache          apache         apache( software| public)? (licen[cs]e|lizenz)( version| v)? v?[12]( [01])?
apache          apache         apache( v?2( 0)?| software)? (licen[cs]ed?|lizenz)
apache          apache         (licen[cs]ed|released|distributed|available) under( the)? apache v?2( 0)?
apache          apache         (licen[cs]e|licencia|licenza|licença) apache( v?2( 0)?)?
gpl             gnu            gnu( general)? public licen[cs]e(( version| v)? v?[123]( 0)?)?
gpl             licence        general public licence
gpl             générale       licence publique générale( gnu)?
gpl             pública        (licencia pública general|licença pública geral)(( de)? gnu)?
lgpl            lesser         (gnu )?lesser( gnu)?( general)? public licen[cs]e(( version| v)? v?[23]( [01])?)?
lgpl            library        (gnu )?library general public licen[cs]e(( version| v)? v?2( 0)?)?
lgpl            générale       licence publique générale (limitée|amoindrie)( gnu)?
agpl            affero         (gnu )?affero( gnu)?( general)? public licen[cs]e(( version| v)? v?[13]( 0)?)?
gfdl            documentation  (gnu )?free documentation licen[cs]e(( version| v)? v?1 [123])?
gfdl            gnu            gnu lizenz für freie dokumentation
gfdl            gnu            (licence de documentation libre|licencia de documentación libre de) gnu
bsd             bsd            ((new|modified|revised|simplified|original|clear) )?bsd( style| like)? (licen[cs]ed?|lizenz)
bsd             bsd            bsd ([1-4]|two|three|four) clause( licen[cs]e)?
bsd             bsd            ([1-4]|two|three|four) clause bsd( licen[cs]e)?
bsd             freebsd,netbsd (freebsd|netbsd) licen[cs]e
0bsd            bsd            (bsd zero clause|zero clause bsd)( licen[cs]e)?
isc             isc            isc licen[cs]ed?
mpl             mozilla        mozilla public licen[cs]e(( version| v)? v?[12]( [01])?)?
npl             netscape       netscape public licen[cs]e
epl             eclipse        eclipse public licen[cs]e(( version| v)? v?[12]( 0)?)?
edl             eclipse        eclipse distribution licen[cs]e
cpl             license        common public license
cpal            attribution    common public attribution licen[cs]e
cddl            distribution   common development and distribution licen[cs]e
eupl            european       european union public licen[cs]e
eupl            européenne     licence publique de l union européenne
cecill          cecill         cecill( [bc])?( free software)? licen[cs]e|licence cecill( [bc])?
artistic        artistic       (perl |clarified )artistic licen[cs]e|artistic licen[cs]e( version)? [12] 0
afl             academic       academic free licen[cs]e
osl             license        open software license
ecl             educational    educational community licen[cs]e
boost           boost          boost software licen[cs]e
zlib            zlib           zlib( libpng)? licen[cs]e
libpng          libpng         libpng licen[cs]e
psf             python         python( software foundation)? licen[cs]e
php             php            php licen[cs]e
ruby            ruby           ruby( s)? licen[cs]e
postgresql      postgresql     postgresql licen[cs]e
openssl         openssl,ssleay (openssl|ssleay) licen[cs]e
openldap        openldap       openldap public licen[cs]e
ncsa            ncsa           (university of illinois )?ncsa( open source)? licen[cs]e
x11             x11            x11 licen[cs]e
icu             icu            icu licen[cs]e
unicode         unicode        unicode( inc)? licen[cs]e
w3c             w3c            w3c (software|document)( notice)?( and( document)?)? licen[cs]e
vim             vim            vim licen[cs]e
zpl             zope           zope public licen[cs]e
upl             permissive     universal permissive licen[cs]e
ms-pl           microsoft      microsoft (public|permissive) licen[cs]e
ms-rl           microsoft      microsoft reciprocal licen[cs]e
apsl            apple          apple public source licen[cs]e
ipl             ibm            ibm public licen[cs]e
spl             sun            sun public licen[cs]e
sissl           sun            sun industry standards source licen[cs]e
lpl             lucent         lucent public licen[cs]e
erlpl           erlang         erlang public licen[cs]e
qpl             license        q public license
rpl             reciprocal     reciprocal public licen[cs]e
nasa            nasa           nasa open source agreement
sleepycat       sleepycat      sleepycat( public)? licen[cs]e
ftl             freetype       freetype( project)? licen[cs]e
lppl            latex          latex project public licen[cs]e
ofl             font           (sil )?open font licen[cs]e
ufl             ubuntu         ubuntu font licen[cs]e
mulan           mulan          mulan (permissive software|public) licen[cs]e
blueoak         oak            blue oak model licen[cs]e
cern-ohl        cern           cern open hardware licen[cs]e
hpnd            historical     historical permission notice and disclaimer
hippocratic     hippocratic    hippocratic licen[cs]e
beerware        beer,beerware  beer ?ware licen[cs]e
unlicense       unlicense      the unlicense
wtfpl           license        do what the _ you want to public license
sspl            server         server side public licen[cs]e
busl            business       business source licen[cs]e
fsl             functional     functional source licen[cs]e
elastic         elastic        elastic licen[cs]e
polyform        polyform       polyform (noncommercial|shield|perimeter|strict|small business|free trial|internal use) licen[cs]e
commons-clause  commons        commons clause( licen[cs]e condition)?
openrail        rail,openrail  (creativeml|bigscience|bigcode) (open ?)?rail( m)?( licen[cs]e)?
odbl            database       (open data commons )?open database licen[cs]e
odc-by          commons        open data commons attribution licen[cs]e
pddl            dedication     (open data commons )?public domain dedication and licen[cs]e
cdla            community      community data licen[cs]e agreement( permissive| sharing)?
ogl             government     open government licen[cs]e
opl             publication    open publication licen[cs]e
etalab          ouverte        licence ouverte( etalab)?
dl-de           datenlizenz    datenlizenz deutschland( namensnennung| zero)?
lal             art            free art licen[cs]e|licence art libre
cc              commons        creative commons (licen[cs]ed?|lizenz)|(licence|licencia) creative commons
cc0             commons        creative commons (zero|cc0)( v?1 0)?( universal)?
cc0             cc0            cc0( 1 0)?( universal)? public domain dedication
cc-by           commons        creative commons attribution( [1-4] [05])?
cc-by-sa        attribution    (creative commons )?attribution share ?alike( [1-4] [05])?
cc-by-nd        attribution    (creative commons )?attribution no ?deriv(s|atives|ative works)( [1-4] [05])?
cc-by-nc        attribution    (creative commons )?attribution non ?commercial( [1-4] [05])?
cc-by-nc-sa     attribution    (creative commons )?attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc-nd     attribution    (creative commons )?attribution non ?commercial no ?deriv(s|atives|ative works)( [1-4] [05])?
cc-by           namensnennung  creative commons namensnennung
cc-by-sa        namensnennung  (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nd        namensnennung  (creative commons )?namensnennung keine ?bearbeitung(en)?
cc-by-nc        namensnennung  (creative commons )?namensnennung nicht ?kommerziell
cc-by-nc-sa     namensnennung  (creative commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-nd     namensnennung  (creative commons )?namensnennung nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-sa        partage        (creative commons )?attribution partage dans les mêmes conditions
cc-by-nd        modification   (creative commons )?attribution pas de modification
cc-by-nc        commerciale    (creative commons )?attribution pas d( |’)utilisation commerciale
cc-by           commons        creative commons (atribución|reconocimiento)
cc-by-sa        atribución     (creative commons )?atribución compartir ?igual
cc-by-nd        atribución     (creative commons )?atribución sin ?derivadas
cc-by-nc        atribución     (creative commons )?atribución no ?comercial
eula            agreement      end user licen[cs]e agreement
"""

# Abbreviations. Ambiguous ones require a version.
SHORT_NAME_RULES = """
gpl          gpl                    (gnu )?gpl(( version| v)? v?[123]( 0)?)?
gpl          gplv2,gplv3,gpl2,gpl3  (gnu )?gplv?[23]
lgpl         lgpl                   (gnu )?lgpl(( version| v)? v?[23]( [01])?)?
lgpl         lgplv2,lgplv3          (gnu )?lgplv[23]( 1)?
lgpl         lesser                 (gnu )?lesser gpl(( version| v)? v?[23]( [01])?)?
agpl         agpl,agplv3            (gnu )?agpl(v3|( version| v)? v?3( 0)?)?
agpl         affero                 (gnu )?affero gpl(( version| v)? v?3( 0)?)?
gfdl         gfdl,fdl               gfdl|gnu fdl
apache       asl                    asl v?2( 0)?
mpl          mpl                    mpl v?[12] [01]
epl          epl                    epl v?[12] 0
eupl         eupl                   eupl( v?1 [012])?
cddl         cddl                   cddl v?1 [01]
sspl         sspl                   sspl( v?1)?
odbl         odbl                   odbl( v?1 0)?
odc-by       odc                    odc by
ofl          ofl                    sil ofl|ofl 1 [01]
wtfpl        wtfpl                  wtfpl
0bsd         0bsd                   0bsd
cc0          cc0                    cc0( 1 0)?
cc-by        cc                     cc by( [1-4] [05]| licen[cs]ed?)
cc-by-sa     cc                     cc by sa( [1-4] [05])?
cc-by-nd     cc                     cc by nd( [1-4] [05])?
cc-by-nc     cc                     cc by nc( [1-4] [05])?
cc-by-nc-sa  cc                     cc by nc sa( [1-4] [05])?
cc-by-nc-nd  cc                     cc by nc nd( [1-4] [05])?
"""

# Rights statements that do not name a specific license.
STATEMENT_RULES = """
proprietary     reserved      all rights reserved
proprietary     vorbehalten   alle rechte vorbehalten
proprietary     réservés      tous droits réservés
proprietary     reservados    todos (los derechos|os direitos) reservados
proprietary     riservati     tutti i diritti( sono)? riservati
proprietary     voorbehouden  alle rechten voorbehouden
proprietary     zastrzeżone   wszelkie prawa zastrzeżone
proprietary     proprietary   proprietary and confidential|confidential and proprietary
non-commercial  commercial    for( personal( and)?)? non commercial (use|purposes) only|not for commercial use
research-only   research      for( academic)? research (use|purposes) only
cc              reserved      some rights reserved
public-domain   domain        (released|placed|dedicated|put) (in|into|to) the public domain
public-domain   domain        this _ is in the public domain
public-domain   gemeinfrei    (ist|sind) gemeinfrei
public-domain   domaine       (est|placée?) dans le domaine public
"""

RULES = (
    *parse_rules(FALSE_POSITIVE_RULES, priority=7, confidence=0.0),
    *parse_rules(TAG_RULES, priority=6, confidence=1.0),
    *parse_rules(LICENSE_TEXT_RULES, priority=5, confidence=0.95),
    *parse_rules(URL_RULES, priority=4, confidence=0.9),
    *parse_rules(NAME_RULES, priority=3, confidence=0.8),
    *parse_rules(SHORT_NAME_RULES, priority=2, confidence=0.6),
    *parse_rules(STATEMENT_RULES, priority=1, confidence=0.5),
)
