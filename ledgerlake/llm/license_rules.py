"""Signature rules for licence notices, in order of a rule table.

Rules match normalised text: lower-case words of letters and digits with one space between
them, so "Apache License, Version 2.0" reads "apache license version 2 0". ``~`` stands for an
optional "version" or "v" before a number. Each line holds the label, a word that must occur in
the text before the pattern is tried, a priority from 1 to 100, and the pattern.
"""

from __future__ import annotations

import re
from typing import NamedTuple

RULES = """
mit | granted | 95 | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | mit | 80 | (?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?mit licen[sc]e
mit | mit | 70 | mit licen[sc]e(?: mit)?
mit | spdx | 90 | spdx license identifier mit
mit | expat | 70 | expat licen[sc]e
mit-0 | attribution | 85 | mit no attribution
x11 | x11 | 70 | x11 licen[sc]e
isc | granted | 95 | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | isc | 70 | isc licen[sc]e
isc | spdx | 90 | spdx license identifier isc
bsd-2-clause | bsd | 80 | (?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?
bsd-2-clause | freebsd | 80 | freebsd(?: licen[sc]e)?
bsd-3-clause | bsd | 80 | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?
bsd-4-clause | bsd | 80 | (?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?
bsd-3-clause | endorse | 95 | neither the name of .{1,120}? may be used to endorse or promote products derived from this software
bsd-4-clause | acknowledgement | 96 | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd | redistribution | 75 | redistribution and use in source and binary forms with or without modification are permitted
bsd | bsd | 60 | bsd (?:style )?licen[sc]e
0bsd | bsd | 85 | (?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?
0bsd | 0bsd | 85 | 0bsd(?: licen[sc]e)?
apache-2.0 | apache | 90 | apache licen[sc]e~2(?: 0)?
apache-2.0 | apache | 90 | apache 2(?: 0)? licen[sc]e
apache-2.0 | spdx | 92 | spdx license identifier apache 2 0
apache-2.0 | apache | 91 | www apache org licenses license 2 0
apache-1.1 | apache | 90 | apache (?:software )?licen[sc]e~1 1
apache-1.0 | apache | 90 | apache (?:software )?licen[sc]e~1 0
gpl-1.0 | gnu | 90 | gnu general public licen[sc]e~1(?: 0)?
gpl-2.0 | gnu | 90 | gnu general public licen[sc]e~2(?: 0)?
gpl-3.0 | gnu | 90 | gnu general public licen[sc]e~3(?: 0)?
gpl-2.0-only | gnu | 94 | gnu general public licen[sc]e~2(?: 0)? only
gpl-3.0-only | gnu | 94 | gnu general public licen[sc]e~3(?: 0)? only
gpl-2.0-or-later | gnu | 95 | gnu general public licen[sc]e .{0,90}?either version 2 of the licen[sc]e or at your option any later version
gpl-3.0-or-later | gnu | 95 | gnu general public licen[sc]e .{0,90}?either version 3 of the licen[sc]e or at your option any later version
gpl-2.0 | gpl | 80 | (?:gnu )?gpl~2(?: 0)?
gpl-3.0 | gpl | 80 | (?:gnu )?gpl~3(?: 0)?
gpl-2.0-or-later | gpl | 85 | (?:gnu )?gpl~2(?: 0)? or (?:later|newer)
gpl-3.0-or-later | gpl | 85 | (?:gnu )?gpl~3(?: 0)? or (?:later|newer)
gpl-2.0 | gplv2 | 80 | gplv2
gpl-3.0 | gplv3 | 80 | gplv3
gpl-2.0 | spdx | 92 | spdx license identifier gpl 2 0
gpl-3.0 | spdx | 92 | spdx license identifier gpl 3 0
gpl-classpath | classpath | 96 | classpath exception
gpl-gcc | gcc | 96 | gcc runtime library exception
lgpl-2.0 | library | 90 | gnu library general public licen[sc]e(?:~2(?: 0)?)?
lgpl-2.1 | lesser | 90 | gnu lesser general public licen[sc]e~2 1
lgpl-3.0 | lesser | 90 | gnu lesser general public licen[sc]e~3(?: 0)?
lgpl | lesser | 80 | gnu lesser general public licen[sc]e
lgpl-2.1 | lgpl | 80 | (?:gnu )?lgpl~2 1
lgpl-3.0 | lgpl | 80 | (?:gnu )?lgpl~3(?: 0)?
lgpl-2.1 | spdx | 92 | spdx license identifier lgpl 2 1
lgpl-3.0 | spdx | 92 | spdx license identifier lgpl 3 0
agpl-3.0 | affero | 91 | gnu affero general public licen[sc]e(?:~3(?: 0)?)?
agpl-1.0 | affero | 90 | affero general public licen[sc]e~1(?: 0)?
agpl-3.0 | agpl | 80 | (?:gnu )?agpl~3(?: 0)?
agpl-3.0 | spdx | 92 | spdx license identifier agpl 3 0
gfdl-1.1 | documentation | 90 | gnu free documentation licen[sc]e~1 1
gfdl-1.2 | documentation | 90 | gnu free documentation licen[sc]e~1 2
gfdl-1.3 | documentation | 90 | gnu free documentation licen[sc]e~1 3
gfdl | documentation | 80 | gnu free documentation licen[sc]e
gfdl | gfdl | 70 | gfdl
mpl-1.0 | mozilla | 90 | mozilla public licen[sc]e~1 0
mpl-1.1 | mozilla | 90 | mozilla public licen[sc]e~1 1
mpl-2.0 | mozilla | 90 | mozilla public licen[sc]e~2(?: 0)?
mpl | mozilla | 70 | mozilla public licen[sc]e
mpl-2.0 | mpl | 80 | mpl~2(?: 0)?
mpl-2.0 | spdx | 92 | spdx license identifier mpl 2 0
epl-1.0 | eclipse | 90 | eclipse public licen[sc]e~1(?: 0)?
epl-2.0 | eclipse | 90 | eclipse public licen[sc]e~2(?: 0)?
epl | eclipse | 70 | eclipse public licen[sc]e
epl-2.0 | spdx | 92 | spdx license identifier epl 2 0
edl-1.0 | eclipse | 85 | eclipse distribution licen[sc]e(?:~1 0)?
cddl-1.0 | distribution | 90 | common development and distribution licen[sc]e~1 0
cddl-1.1 | distribution | 90 | common development and distribution licen[sc]e~1 1
cddl | distribution | 80 | common development and distribution licen[sc]e
cddl | cddl | 60 | cddl
cpl-1.0 | common | 85 | common public licen[sc]e(?:~1 0)?
cpal-1.0 | attribution | 85 | common public attribution licen[sc]e(?:~1 0)?
ibm-pl-1.0 | ibm | 85 | ibm public licen[sc]e(?:~1 0)?
eupl-1.1 | european | 90 | european union public licen[sc]e~1 1
eupl-1.2 | european | 90 | european union public licen[sc]e~1 2
eupl | european | 80 | european union public licen[sc]e
eupl | eupl | 60 | eupl
cecill-2.1 | cecill | 85 | cecill(?: free software)?(?: licen[sc]e)?(?: agreement)?~2 1
cecill-b | cecill | 85 | cecill b
cecill-c | cecill | 85 | cecill c
cecill | cecill | 60 | cecill
ms-pl | microsoft | 85 | microsoft public licen[sc]e
ms-rl | microsoft | 85 | microsoft reciprocal licen[sc]e
artistic-1.0 | artistic | 85 | artistic licen[sc]e~1 0
artistic-2.0 | artistic | 85 | artistic licen[sc]e~2(?: 0)?
artistic | artistic | 65 | (?:perl )?artistic licen[sc]e
perl | perl | 75 | under the same terms as perl itself
python-2.0 | python | 85 | python software foundation licen[sc]e(?:~2)?
ruby | ruby | 70 | ruby licen[sc]e
php-3.0 | php | 85 | php licen[sc]e~3 0
php-3.01 | php | 85 | php licen[sc]e~3 01
php | php | 65 | php licen[sc]e
zend-2.0 | zend | 80 | zend (?:engine )?licen[sc]e(?:~2 0)?
zlib | zlib | 75 | zlib(?: libpng)? licen[sc]e
zlib | implied | 92 | this software is provided as is without any express or implied warranty in no event will the authors be held liable
libpng | libpng | 70 | libpng licen[sc]e
bsl-1.0 | boost | 90 | boost software licen[sc]e(?:~1 0)?
bsl-1.0 | spdx | 92 | spdx license identifier bsl 1 0
busl-1.1 | business | 90 | business source licen[sc]e(?:~1 1)?
sspl-1.0 | server | 90 | server side public licen[sc]e(?:~1)?
elastic-2.0 | elastic | 90 | elastic licen[sc]e~2(?: 0)?
elastic | elastic | 70 | elastic licen[sc]e
commons-clause | commons | 85 | commons clause(?: licen[sc]e)?(?: condition)?(?:~1 0)?
polyform | polyform | 80 | polyform (?:noncommercial|small business|shield|perimeter|strict|internal use|free trial) licen[sc]e
confluent | confluent | 80 | confluent community licen[sc]e
rsal | redis | 80 | redis source available licen[sc]e(?:~[12])?
unlicense | unencumbered | 95 | this is free and unencumbered software released into the public domain
unlicense | unlicense | 75 | (?:the )?unlicense
wtfpl | wtfpl | 75 | wtfpl
wtfpl | fuck | 80 | do what the fuck you want to public licen[sc]e
beerware | beer | 75 | beer ?ware licen[sc]e
public-domain | domain | 70 | (?:released|placed|dedicated|is) (?:in|into|to) the public domain
pddl-1.0 | dedication | 85 | public domain dedication and licen[sc]e
odbl-1.0 | database | 90 | open (?:data commons open )?database licen[sc]e(?:~1 0)?
odbl-1.0 | odbl | 70 | odbl
odc-by-1.0 | commons | 90 | open data commons attribution licen[sc]e(?:~1 0)?
cdla-permissive | data | 85 | community data licen[sc]e agreement permissive(?:~[12] 0)?
cdla-sharing | data | 85 | community data licen[sc]e agreement sharing(?:~1 0)?
ogl-uk-3.0 | government | 90 | open government licen[sc]e~3(?: 0)?
ogl-uk | government | 75 | open government licen[sc]e
etalab-2.0 | etalab | 80 | (?:licence ouverte|open licen[sc]e) etalab(?: 2 0)?
dl-de-by-2.0 | datenlizenz | 85 | datenlizenz deutschland (?:namensnennung )?(?:version )?2 0
cc0-1.0 | cc0 | 85 | (?:creative commons )?cc0(?:~1 0)?(?: universal)?
cc0-1.0 | zero | 85 | creative commons zero(?:~1 0)?
cc-by-1.0 | cc | 85 | cc by~1 0
cc-by-2.0 | cc | 85 | cc by~2 0
cc-by-2.5 | cc | 85 | cc by~2 5
cc-by-3.0 | cc | 85 | cc by~3 0
cc-by-4.0 | cc | 85 | cc by~4 0
cc-by-sa | cc | 80 | cc by sa
cc-by-sa-1.0 | cc | 90 | cc by sa~1 0
cc-by-sa-2.0 | cc | 90 | cc by sa~2 0
cc-by-sa-2.5 | cc | 90 | cc by sa~2 5
cc-by-sa-3.0 | cc | 90 | cc by sa~3 0
cc-by-sa-4.0 | cc | 90 | cc by sa~4 0
cc-by-nd | cc | 80 | cc by nd
cc-by-nd-2.0 | cc | 90 | cc by nd~2 0
cc-by-nd-3.0 | cc | 90 | cc by nd~3 0
cc-by-nd-4.0 | cc | 90 | cc by nd~4 0
cc-by-nc | cc | 80 | cc by nc
cc-by-nc-2.0 | cc | 90 | cc by nc~2 0
cc-by-nc-2.5 | cc | 90 | cc by nc~2 5
cc-by-nc-3.0 | cc | 90 | cc by nc~3 0
cc-by-nc-4.0 | cc | 90 | cc by nc~4 0
cc-by-nc-sa | cc | 85 | cc by nc sa
cc-by-nc-sa-2.0 | cc | 95 | cc by nc sa~2 0
cc-by-nc-sa-3.0 | cc | 95 | cc by nc sa~3 0
cc-by-nc-sa-4.0 | cc | 95 | cc by nc sa~4 0
cc-by-nc-nd | cc | 85 | cc by nc nd
cc-by-nc-nd-2.0 | cc | 95 | cc by nc nd~2 0
cc-by-nc-nd-3.0 | cc | 95 | cc by nc nd~3 0
cc-by-nc-nd-4.0 | cc | 95 | cc by nc nd~4 0
cc-by | creative | 75 | creative commons attribution(?: licen[sc]e)?
cc-by-2.0 | creative | 85 | creative commons attribution~2 0
cc-by-3.0 | creative | 85 | creative commons attribution~3 0
cc-by-4.0 | creative | 85 | creative commons attribution~4 0
cc-by-sa | creative | 80 | creative commons attribution share ?alike(?: licen[sc]e)?
cc-by-sa-3.0 | creative | 90 | creative commons attribution share ?alike~3 0
cc-by-sa-4.0 | creative | 90 | creative commons attribution share ?alike~4 0
cc-by-nd | creative | 80 | creative commons attribution no ?deriv(?:ative)?s(?: works)?
cc-by-nc | creative | 80 | creative commons attribution non ?commercial(?: licen[sc]e)?
cc-by-nc-4.0 | creative | 90 | creative commons attribution non ?commercial~4 0
cc-by-nc-sa | creative | 85 | creative commons attribution non ?commercial share ?alike
cc-by-nc-sa-4.0 | creative | 95 | creative commons attribution non ?commercial share ?alike~4 0
cc-by-nc-nd | creative | 85 | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-nd-4.0 | creative | 95 | creative commons attribution non ?commercial no ?deriv(?:ative)?s~4 0
cc-by-4.0 | creativecommons | 91 | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons | 91 | creativecommons org licenses by 3 0
cc-by-sa-4.0 | creativecommons | 91 | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | creativecommons | 91 | creativecommons org licenses by sa 3 0
cc-by-nc-4.0 | creativecommons | 91 | creativecommons org licenses by nc 4 0
cc0-1.0 | creativecommons | 91 | creativecommons org publicdomain zero 1 0
openrail | openrail | 80 | (?:creativeml |bigscience )?openrail(?: m)?(?: licen[sc]e)?
llama | llama | 80 | llama (?:2 |3 )?community licen[sc]e
gemma | gemma | 75 | gemma terms of use
ofl-1.1 | font | 90 | sil open font licen[sc]e(?:~1 1)?
ofl-1.0 | font | 92 | sil open font licen[sc]e~1 0
ubuntu-font | ubuntu | 80 | ubuntu font licen[sc]e(?:~1 0)?
vim | vim | 65 | vim licen[sc]e
curl | curl | 65 | curl licen[sc]e
openssl | openssl | 75 | openssl licen[sc]e
json | evil | 90 | the software shall be used for good not evil
ncsa | illinois | 85 | university of illinois (?:ncsa )?open source licen[sc]e
postgresql | postgresql | 80 | postgresql licen[sc]e
w3c | w3c | 80 | w3c software (?:notice|and document)(?: and)? licen[sc]e
unicode | unicode | 80 | unicode licen[sc]e(?: agreement)?(?:~3)?
icu | icu | 65 | icu licen[sc]e
ecl-2.0 | educational | 85 | educational community licen[sc]e(?:~2 0)?
osl-3.0 | open | 85 | open software licen[sc]e(?:~3 0)?
afl-3.0 | academic | 85 | academic free licen[sc]e(?:~3 0)?
upl-1.0 | universal | 80 | universal permissive licen[sc]e(?:~1 0)?
mulan-psl-2.0 | mulan | 85 | mulan permissive software licen[sc]e(?:~2)?
blueoak-1.0.0 | blue | 80 | blue oak model licen[sc]e(?: 1 0 0)?
proprietary | reserved | 30 | all rights reserved
proprietary | confidential | 50 | (?:proprietary and confidential|confidential and proprietary)
"""


class Rule(NamedTuple):
    label: str
    keyword: str
    priority: int
    pattern: str


def names_licence(pattern: str) -> bool:
    """Whether every text that the pattern matches holds "licen"."""
    group = re.compile(r"\((?:\?(?::|<?=))?([^()]*)\)(\??)")
    while found := group.search(pattern):
        always = not found[2] and all("licen" in x for x in found[1].split("|"))
        pattern = pattern[:found.start()] + "licen" * always + pattern[found.end():]
    return "licen" in pattern


def rules() -> list[Rule]:
    """The table above, each pattern bounded by whole words."""
    out = []
    for line in RULES.strip().splitlines():
        label, keyword, priority, pattern = line.split(" | ")
        # The space before a number belongs to the optional word, so that "v3" matches too.
        pattern = pattern.replace("~", " (?:version |v ?)?")
        out.append(Rule(label, keyword, int(priority), f"(?<= )(?:{pattern})(?= )"))
    return out
