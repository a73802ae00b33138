"""Rules for detecting licenses and other rights statements, in descending order of confidence.

Patterns match normalised text (lower-case words separated by single spaces), so ``GPL-2.0+`` becomes ``gpl 2 0``.
Each table row has a label, keywords and a pattern. Every match must contain at least one keyword as a whole word.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    label: str | None
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


def phrase_rule(label: str, phrase: str, keyword: str, confidence: float = 0.9) -> Rule:
    """Build a rule that matches the lower-case `phrase` exactly. `keyword` should be its rarest word."""
    return Rule(label, confidence, (keyword,), phrase)


_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:version |ver |v ?)?",
    "LATER": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "GRANTED": "(?:licen[cs]ed|released|distributed|published|available) under(?: the terms of)?(?: the| an?)?",
    "PUBLIC": "general public licen[cs]e",
    "FSF": "as published by the free software foundation(?: either)?",
    "SPDX": "spdx license identifier",
    "COMMONS": "creative commons",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVS": "no ?deriv(?:s|atives|ative works)",
    "DEED": "creativecommons org licenses",
}


def _parse_rules(confidence: float, table: str) -> list[Rule]:
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        for name, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(name, expansion)
        rules.append(
            Rule(
                None if label == "-" else label,
                confidence,
                tuple(keywords.split(",")),
                pattern,
            )
        )
    return rules


# False positives: phrases that contain a license name but negate it or use it in another sense.
_NEGATION_RULES = """
-  mit            (?:not|never|no longer) GRANTED mit(?: LICENSE)?
-  apache         (?:not|never|no longer) GRANTED apache(?: LICENSE)?(?: VERSION2(?: 0)?)?
-  gpl            (?:not|never|no longer) GRANTED (?:gnu )?gpl(?: VERSION[23](?: 0)?)?
-  gnu            (?:not|never|no longer) GRANTED gnu PUBLIC(?: VERSION[23](?: 0)?)?
-  bsd            (?:not|never|no longer) GRANTED bsd(?: LICENSE)?
-  gpl            (?:in)?compatible with (?:the )?(?:gnu )?gpl(?: VERSION[23](?: 0)?)?
-  domain         (?:not|never|no longer) (?:yet )?in the public domain
-  domain         (?:information|facts|knowledge) (?:is |are |was |were )?(?:already |now )?in the public domain
"""

# SPDX identifiers and license URLs.
_IDENTIFIER_RULES = """
mit            spdx             SPDX mit
mit-0          spdx             SPDX mit 0
apache-2       spdx             SPDX apache 2 0
apache-1.1     spdx             SPDX apache 1 1
bsd-2-clause   spdx             SPDX bsd 2 clause
bsd-3-clause   spdx             SPDX bsd 3 clause
bsd-4-clause   spdx             SPDX bsd 4 clause
0bsd           spdx             SPDX 0bsd
isc            spdx             SPDX isc
gpl-2          spdx             SPDX gpl 2 0(?: only)?
gpl-2+         spdx             SPDX gpl 2 0 or later
gpl-3          spdx             SPDX gpl 3 0(?: only)?
gpl-3+         spdx             SPDX gpl 3 0 or later
lgpl-2         spdx             SPDX lgpl 2 0(?: only| or later)?
lgpl-2.1       spdx             SPDX lgpl 2 1(?: only| or later)?
lgpl-3         spdx             SPDX lgpl 3 0(?: only| or later)?
agpl-3         spdx             SPDX agpl 3 0(?: only| or later)?
mpl-2          spdx             SPDX mpl 2 0
epl-1          spdx             SPDX epl 1 0
epl-2          spdx             SPDX epl 2 0
boost          spdx             SPDX bsl 1 0
busl           spdx             SPDX busl 1 1
zlib           spdx             SPDX zlib
unlicense      spdx             SPDX unlicense
cc0            spdx             SPDX cc0 1 0
mit            opensource       opensource org licenses? mit(?: license)?
bsd-2-clause   opensource       opensource org licenses? bsd 2 clause
bsd-3-clause   opensource       opensource org licenses? bsd 3 clause
isc            opensource       opensource org licenses? isc
apache-2       apache           apache org licenses license 2 0
gpl            gnu              gnu org (?:licenses|copyleft) gpl
gpl-2          gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3          gnu              gnu org licenses gpl 3 0
lgpl-2.1       gnu              gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3         gnu              gnu org licenses lgpl(?: 3 0| html)
agpl-3         gnu              gnu org licenses agpl(?: 3 0)?
gfdl           gnu              gnu org (?:licenses|copyleft) fdl
mpl-2          mozilla          mozilla org (?:en us )?mpl 2 0
epl-1          eclipse          eclipse org legal epl v10
epl-2          eclipse          eclipse org legal epl (?:2 0|v20)
boost          boost            boost org license 1 0 txt
unlicense      unlicense        unlicense org
odbl           opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
pddl           opendatacommons  opendatacommons org licenses pddl
cc-by-nc-nd    creativecommons  DEED by (?:nc nd|nd nc)
cc-by-nc-sa    creativecommons  DEED by nc sa
cc-by-nc       creativecommons  DEED by nc
cc-by-nd       creativecommons  DEED by nd
cc-by-sa       creativecommons  DEED by sa
cc-by          creativecommons  DEED by [1-4] [05]
cc0            creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
"""

# Excerpts from license texts and their standard notices.
_LICENSE_TEXT_RULES = """
mit            hereby           permission is hereby granted free of charge to any person obtaining a copy of this
mit            substantial      this permission notice shall be included in all copies or substantial portions
boost          hereby           hereby granted free of charge to any person or organi[sz]ation obtaining a copy
ofl            hereby           hereby granted free of charge to any person obtaining a copy of the font software
unicode        hereby           hereby granted free of charge to any person obtaining a copy of the unicode data files
ncsa           restriction      to deal with the software without restriction
isc            hereby           with or without fee is hereby granted provided that the above copyright notice
0bsd           hereby           for any purpose with or without fee is hereby granted the software is provided
postgresql     hereby           without fee and without a written agreement is hereby granted
hpnd           hereby           documentation for any purpose (?:and without fee is hereby|is hereby granted without)
bsd            redistribution   redistribution and use in source and binary forms with or without modification
bsd-3-clause   endorse          (?:may|shall) (?:not )?be used to endorse or promote products derived from this software
bsd-4-clause   mentioning       all advertising materials mentioning features or use of this software must display
openssl        openssl          includes software developed by the openssl project
apache-2       asf              licensed to the apache software foundation asf under one or more contributor
apache-2       apache           apache LICENSE version 2 0 january 2004
apache-2       apache           apache LICENSE version 2 0 the LICENSE you may not use this file
gpl-2          gnu              gnu PUBLIC FSF version 2
gpl-2+         gnu              gnu PUBLIC FSF version 2(?: of the LICENSE)? LATER
gpl-3          gnu              gnu PUBLIC FSF version 3
gpl-3+         gnu              gnu PUBLIC FSF version 3(?: of the LICENSE)? LATER
gpl-2          gnu              gnu PUBLIC version 2 june 1991
gpl-3          gnu              gnu PUBLIC version 3 29 june 2007
lgpl-2         gnu              gnu library PUBLIC FSF version 2
lgpl-2.1       gnu              gnu lesser PUBLIC FSF version 2 1
lgpl-3         gnu              gnu lesser PUBLIC FSF version 3
agpl-3         affero           (?:gnu )?affero PUBLIC FSF version 3
gfdl           invariant        with no invariant sections (?:with )?no front cover texts
mpl-2          mozilla          source code form is subject to the terms of the mozilla public LICENSE VERSION2 0
mpl-1.1        mozilla          contents of this file are subject to the mozilla public LICENSE VERSION1 1
cddl           cddl             cddl header (?:start|end)
zlib           misrepresented   the origin of this software must not be misrepresented
unlicense      unencumbered     this is free and unencumbered software released into the public domain
cc0            waived           has waived all copyright and related or neighbou?ring rights
artistic       perl             under the same terms as perl(?: 5)? itself
beerware       beer             you can buy me a beer in return
json           evil             the software shall be used for good not evil
fsfap          royalty          are permitted in any medium without royalty provided the copyright notice
blessing       blessing         in place of a legal notice here is a blessing
us-government  government       (?:is|as) a work of the (?:united states|u s|us)(?: federal)? government
ogl            sector           contains public sector information licensed under the open government licence
"""

# Statements that a work is released under a license.
_GRANT_RULES = """
mit            mit        GRANTED mit(?: x11| expat)?(?: LICENSE)?
mit            mit        mit licen[cs]ed
mit            mit        governed by (?:an?|the) mit(?: style)? LICENSE
apache-2       apache     GRANTED apache(?: software)?(?: LICENSE)? VERSION2(?: 0)?
bsd            bsd        GRANTED bsd(?: style)? LICENSE
bsd            bsd        governed by (?:a|the) bsd(?: style)? LICENSE
isc            isc        GRANTED isc(?: LICENSE)?
gpl-2          gnu        GRANTED gnu PUBLIC(?: gpl)? VERSION2(?! (?:0 )?LATER)(?: 0)?
gpl-3          gnu        GRANTED gnu PUBLIC(?: gpl)? VERSION3(?! (?:0 )?LATER)(?: 0)?
unlicense      unlicense  GRANTED unlicense
public-domain  domain     (?:released|placed|put|dedicated|donated) (?:in|into|to) the public domain
public-domain  domain     this (?:work|file|code|software|image|text|document|book) is in the public domain
mit            lizenz     unter (?:der|einer) mit lizenz
mit            licence    sous (?:la |une )?licence mit
mit            licencia   bajo (?:la |una )?licencia mit
mit            licenza    (?:sotto|con) (?:la )?licenza mit
mit            licença    sob (?:a )?licença mit
apache-2       apache     unter der apache lizenz VERSION2(?: 0)?
apache-2       apache     sous (?:la )?licence apache VERSION2(?: 0)?
apache-2       apache     bajo (?:la )?licencia apache (?:versión )?2(?: 0)?
"""

# License names, written in full or abbreviated with a version.
_NAME_RULES = """
mit            mit            mit(?: x11)? LICENSE
mit            expat          expat LICENSE
mit-0          mit            mit no attribution(?: LICENSE)?
x11            x11            x11 LICENSE
apache-2       apache         apache(?: software| public)? LICENSE VERSION2(?: 0)?
apache-2       apache         apache VERSION2(?: 0)? LICENSE
apache-1.1     apache         apache(?: software)? LICENSE VERSION1 1
bsd-2-clause   bsd            bsd (?:2|two) clause(?: simplified)?(?: LICENSE)?
bsd-2-clause   bsd            (?:(?:2|two) clause|simplified) bsd(?: LICENSE)?
bsd-2-clause   freebsd        freebsd LICENSE
bsd-3-clause   bsd            bsd (?:3|three) clause(?: new or revised)?(?: LICENSE)?
bsd-3-clause   bsd            (?:(?:3|three) clause|new|revised|modified) bsd LICENSE
bsd-4-clause   bsd            bsd (?:4|four) clause(?: LICENSE)?
bsd-4-clause   bsd            (?:(?:4|four) clause|original|old) bsd LICENSE
bsd-clear      bsd            clear bsd LICENSE
0bsd           bsd            (?:bsd zero clause|zero clause bsd)(?: LICENSE)?
isc            isc            isc LICENSE
gpl-1          gnu            gnu PUBLIC VERSION1(?: 0)?
gpl-2+         gnu            gnu PUBLIC(?: gpl)? VERSION2(?: 0)? LATER
gpl-3+         gnu            gnu PUBLIC(?: gpl)? VERSION3(?: 0)? LATER
gpl-2          gnu            gnu PUBLIC(?: gpl)? VERSION2(?: 0)?
gpl-3          gnu            gnu PUBLIC(?: gpl)? VERSION3(?: 0)?
gpl-2          gnu            version 2 of the gnu PUBLIC
gpl-3          gnu            version 3 of the gnu PUBLIC
gpl-2+         gpl,gplv2      (?:gnu )?(?:gplv2|gpl VERSION2)(?: 0)? LATER
gpl-3+         gpl,gplv3      (?:gnu )?(?:gplv3|gpl VERSION3)(?: 0)? LATER
gpl-2          gpl,gplv2      (?:gnu )?(?:gplv2|gpl VERSION2)(?: 0)?
gpl-3          gpl,gplv3      (?:gnu )?(?:gplv3|gpl VERSION3)(?: 0)?
lgpl-2.1       lesser         (?:gnu )?lesser PUBLIC(?: lgpl)? VERSION2 1
lgpl-3         lesser         (?:gnu )?lesser PUBLIC(?: lgpl)? VERSION3(?: 0)?
lgpl-2         gnu            gnu library PUBLIC VERSION2(?: 0)?
lgpl-2.1       lgpl,lgplv2    (?:gnu )?(?:lgplv2|lgpl VERSION2) 1
lgpl-3         lgpl,lgplv3    (?:gnu )?(?:lgplv3|lgpl VERSION3)(?: 0)?
agpl-3         affero         (?:gnu )?affero (?:PUBLIC|gpl)(?: agpl)? VERSION3(?: 0)?
agpl-3         agpl,agplv3    (?:gnu )?(?:agplv3|agpl VERSION3)(?: 0)?
gfdl           gnu            gnu free documentation LICENSE
gfdl           gfdl,fdl       (?:gfdl|gnu fdl) VERSION1 [123]
mpl-2          mozilla        mozilla public LICENSE(?: mpl)? VERSION2(?: 0)?
mpl-1.1        mozilla        mozilla public LICENSE(?: mpl)? VERSION1 1
mpl-2          mpl            mpl VERSION2 0
mpl-1.1        mpl            mpl VERSION1 1
epl-1          eclipse        eclipse public LICENSE(?: epl)? VERSION1(?: 0)?
epl-2          eclipse        eclipse public LICENSE(?: epl)? VERSION2(?: 0)?
edl            eclipse        eclipse distribution LICENSE
cddl           distribution   common development and distribution LICENSE
cddl           cddl           cddl VERSION1 [01]
cpl            common         common public LICENSE
cpal           attribution    common public attribution LICENSE
eupl           european       european union public LICENSE
eupl           eupl           eupl VERSION1 [012]
cecill         cecill         cecill(?: [bc])? (?:LICENSE|VERSION[12](?: [01])?)
artistic-2     artistic       artistic LICENSE VERSION2 0
artistic       perl           perl artistic LICENSE
boost          boost          boost software LICENSE
zlib           zlib           zlib(?: libpng)? LICENSE
libpng         libpng         libpng LICENSE
curl           curl           curl LICENSE
openssl        openssl        openssl LICENSE
openldap       openldap       openldap public LICENSE
postgresql     postgresql     postgresql LICENSE
python         python         python software foundation LICENSE
python         psf            psf LICENSE(?: agreement)?
php            php            php LICENSE VERSION3 01?
ruby           ruby           ruby(?: s)? LICENSE
vim            vim            vim LICENSE
zpl            zope           zope public LICENSE
lppl           latex          latex project public LICENSE
ofl            font           (?:sil )?open font LICENSE
ubuntu-font    ubuntu         ubuntu font LICENSE
ms-pl          microsoft      microsoft public LICENSE
ms-rl          microsoft      microsoft reciprocal LICENSE
apsl           apple          apple public source LICENSE
ipl            ibm            ibm public LICENSE
npl            netscape       netscape public LICENSE
nasa           nasa           nasa open source agreement
ncsa           ncsa           (?:university of )?illinois ncsa open source LICENSE
afl            academic       academic free LICENSE
osl            software       open software LICENSE VERSION[123] [01]
ecl            educational    educational community LICENSE
upl            permissive     universal permissive LICENSE
blue-oak       oak            blue oak model LICENSE
mulan          mulan          mulan (?:permissive software LICENSE|psl v2)
sleepycat      sleepycat      sleepycat(?: public)? LICENSE
w3c            w3c            w3c (?:software|document)(?: and document)?(?: notice and)? LICENSE
unicode        unicode        unicode(?: inc)? LICENSE(?: agreement| v3)
wtfpl          wtfpl          wtfpl
beerware       beer,beerware  beer ?ware LICENSE
sspl           server         server side public LICENSE
busl           business       business source LICENSE
fsl            functional     functional source LICENSE
elastic        elastic        elastic LICENSE(?: VERSION2(?: 0)?)?
confluent      confluent      confluent community LICENSE
polyform       polyform       polyform (?:NONCOMMERCIAL|strict|shield|perimeter|small business|free trial|internal use)
commons-clause commons        commons clause (?:LICENSE condition|restriction)
hippocratic    hippocratic    hippocratic LICENSE
openrail       rail,openrail  (?:creativeml|bigscience|bigcode) open ?rail(?: m)?
llama          llama          llama [2-9](?: [0-9])? community LICENSE
odbl           database       open database LICENSE
odbl           odbl           odbl VERSION1 0
odc-by         commons        open data commons attribution LICENSE
pddl           dedication     public domain dedication (?:and )?LICENSE
cdla           community      community data LICENSE agreement
ogl            government     open government LICENSE
etalab         ouverte        licence ouverte(?: open licence| etalab| VERSION[12] 0)
dl-de          datenlizenz    datenlizenz deutschland
free-art       art            (?:free art LICENSE|licence art libre)
opl            publication    open publication LICENSE
gutenberg      gutenberg      project gutenberg(?: tm)? LICENSE
cc-by-nc-nd    cc             cc by (?:nc nd|nd nc)
cc-by-nc-sa    cc             cc by nc sa
cc-by-nc       cc             cc by nc
cc-by-nd       cc             cc by nd
cc-by-sa       cc             cc by sa
cc-by          cc             cc by (?:[1-4] [05]|LICENSE)
cc0            cc0            cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0            commons        COMMONS (?:zero|cc0|public domain dedication)
cc-by-nc-nd    attribution    (?:COMMONS )?attribution NONCOMMERCIAL NODERIVS
cc-by-nc-sa    attribution    (?:COMMONS )?attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc       attribution    (?:COMMONS )?attribution NONCOMMERCIAL
cc-by-nd       attribution    (?:COMMONS )?attribution NODERIVS
cc-by-sa       attribution    (?:COMMONS )?attribution SHAREALIKE
cc-by          attribution    COMMONS attribution
cc-by-nc-nd    namensnennung  (?:COMMONS )?namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa    namensnennung  (?:COMMONS )?namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc       namensnennung  (?:COMMONS )?namensnennung nicht ?kommerziell
cc-by-sa       namensnennung  (?:COMMONS )?namensnennung weitergabe unter gleichen bedingungen
cc-by          namensnennung  COMMONS namensnennung
cc-by-nc-nd    attribution    (?:COMMONS )?attribution pas d[ ’]utilisation commerciale pas de modification
cc-by-nc-sa    attribution    (?:COMMONS )?attribution pas d[ ’]utilisation commerciale partage dans les mêmes
cc-by-nc       attribution    (?:COMMONS )?attribution pas d[ ’]utilisation commerciale
cc-by-sa       attribution    (?:COMMONS )?attribution partage dans les mêmes conditions
cc-by-nc-nd    atribución     (?:COMMONS )?atribución no ?comercial sin ?derivadas
cc-by-nc-sa    atribución     (?:COMMONS )?atribución no ?comercial compartir ?igual
cc-by-nc       atribución     (?:COMMONS )?atribución no ?comercial
cc-by-sa       atribución     (?:COMMONS )?atribución compartir ?igual
cc-by          atribución     COMMONS atribución
"""

# Reserved rights and usage restrictions.
_RIGHTS_RESERVED_RULES = """
all-rights-reserved  reserved      all rights (?:are )?reserved
all-rights-reserved  vorbehalten   alle rechte (?:sind |bleiben )?vorbehalten
all-rights-reserved  droits        tous (?:les )?droits (?:sont )?r[ée]serv[ée]s
all-rights-reserved  reservados    (?:todos los derechos reservados|reservados todos los derechos)
all-rights-reserved  reservados    todos os direitos reservados
all-rights-reserved  riservati     tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
all-rights-reserved  zastrzeżone   wszelkie prawa zastrzeżone
all-rights-reserved  reproduced    no part of this (?:publication|book|work|document|website) may be reproduced
proprietary          proprietary   (?:proprietary and confidential|confidential and proprietary)
proprietary          prohibited    unauthori[sz]ed (?:copying|reproduction)(?: [a-z]+){0,8} is(?: strictly)? prohibited
proprietary          sold          (?:software|product|application) is licensed not sold
eula                 agreement     end user LICENSE agreement
non-commercial       only          for (?:personal (?:and |or )?)?NONCOMMERCIAL (?:use|purposes) only
research-only        research      for (?:academic |scientific )?research (?:use|purposes) only
no-redistribution    redistributed may not be (?:published broadcast rewritten or |copied or )?redistributed
no-ai-training       train         (?:may|must|shall) not be used to train (?:ai|machine learning|language models)
no-ai-training       mining        rights (?:for|including those for|to) text and data mining
"""

# Mentions of a license family with no specific version or variant.
_MENTION_RULES = """
agpl              affero     (?:gnu )?affero (?:PUBLIC|gpl)
lgpl              gnu        gnu (?:lesser|library) (?:PUBLIC|gpl)
gpl               gnu        gnu (?:PUBLIC|gpl)
gpl               gnu        licence publique générale gnu
gpl               gnu        licencia pública general (?:de )?gnu
gpl               gpl        gpl licen[cs]ed?
lgpl              lgpl       lgpl licen[cs]ed?
agpl              agpl       agpl licen[cs]ed?
apache            apache     apache(?: software)? LICENSE
bsd               bsd        bsd(?: style| like)? licen[cs]ed?
mpl               mozilla    mozilla public LICENSE
epl               eclipse    eclipse public LICENSE
creative-commons  commons    COMMONS (?:LICENSE|lizenz)
creative-commons  commons    licen(?:ce|cia|za) COMMONS
creative-commons  reserved   some rights reserved
public-domain     domain     (?:is|are) (?:now )?in the public domain
public-domain     gemeinfrei (?:ist|sind) gemeinfrei
public-domain     domaine    (?:est|sont) dans le domaine public
public-domain     dominio    (?:es|son) de dominio público
"""

RULES = (
    *_parse_rules(1.0, _NEGATION_RULES),
    *_parse_rules(1.0, _IDENTIFIER_RULES),
    *_parse_rules(0.95, _LICENSE_TEXT_RULES),
    *_parse_rules(0.9, _GRANT_RULES),
    *_parse_rules(0.8, _NAME_RULES),
    *_parse_rules(0.7, _RIGHTS_RESERVED_RULES),
    *_parse_rules(0.5, _MENTION_RULES),
)
