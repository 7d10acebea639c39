"""Signature rules for licences.

Each line of a table reads ``label | keyword | pattern``. Patterns are regular expressions over a text's
lower-case words joined by single blanks, and match whole words. A rule is tried only on texts that hold
its keyword. Tables come in order of strength: an identifier tag says more than a grant, a grant more than
a title, a title more than a mention.
"""

from __future__ import annotations

# Identifiers as they follow an "SPDX-License-Identifier:" tag, without their marks.
TAGGED = """
0BSD; AFL-3.0; AGPL-3.0-only; AGPL-3.0-or-later; Apache-1.1; Apache-2.0; APSL-2.0; Artistic-1.0; Artistic-2.0;
BlueOak-1.0.0; BSD-1-Clause; BSD-2-Clause; BSD-3-Clause; BSD-3-Clause-Clear; BSD-4-Clause; BSL-1.0; BUSL-1.1;
CC0-1.0; CC-BY-3.0; CC-BY-4.0; CC-BY-SA-3.0; CC-BY-SA-4.0; CC-BY-NC-4.0; CC-BY-ND-4.0; CC-BY-NC-SA-4.0;
CC-BY-NC-ND-4.0; CDDL-1.0; CDDL-1.1; CECILL-2.1; CPL-1.0; ECL-2.0; EPL-1.0; EPL-2.0; EUPL-1.1; EUPL-1.2;
GFDL-1.2-only; GFDL-1.3-only; GFDL-1.3-or-later; GPL-1.0-only; GPL-2.0-only; GPL-2.0-or-later; GPL-3.0-only;
GPL-3.0-or-later; ISC; LGPL-2.0-only; LGPL-2.1-only; LGPL-2.1-or-later; LGPL-3.0-only; LGPL-3.0-or-later;
LPPL-1.3c; MIT; MIT-0; MPL-1.1; MPL-2.0; MS-PL; MS-RL; MulanPSL-2.0; NCSA; ODbL-1.0; ODC-By-1.0; OFL-1.1;
OpenSSL; OSL-3.0; PostgreSQL; PSF-2.0; Python-2.0; QPL-1.0; Ruby; SSPL-1.0; Unicode-3.0; Unlicense; UPL-1.0;
Vim; W3C; WTFPL; X11; Zlib; ZPL-2.1
"""

GRANTS = r"""
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | merchantability | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | neither the names? of .{1,120}? may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2.0 | apache | licensed under the apache license version 2 0
apache-2.0 | apache | you may not use this file except in compliance with the license .{0,80}?apache
apache-2.0 | apache | www apache org licenses license 2 0
apache-1.1 | apache | this product includes software developed by the apache software foundation
gpl | gnu | free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0-or-later | gnu | gnu general public license .{0,60}?version 2 (?:of the license )?or (?:at your option )?any later version
gpl-3.0-or-later | gnu | gnu general public license .{0,60}?version 3 (?:of the license )?or (?:at your option )?any later version
lgpl | lesser | under the terms of the gnu lesser general public license
lgpl | library | under the terms of the gnu library general public license
agpl | affero | under the terms of the gnu affero general public license
gfdl | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
epl-1.0 | eclipse | made available under the terms of the eclipse public license v1 0
epl-2.0 | eclipse | made available under the terms of the eclipse public license (?:v )?2 0
cddl | cddl | subject to the terms of the common development and distribution license
bsl-1.0 | boost | distributed under the boost software license version 1 0
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | wtfpl | everyone is permitted to copy and distribute verbatim or modified copies of this license document .{0,120}?do what
ofl-1.1 | font | this font software is licensed under the sil open font license
artistic | artistic | same terms as perl itself .{0,60}?artistic
perl | perl | you can redistribute it and or modify it under the same terms as perl itself
postgresql | regents | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
psf | python | python software foundation license version 2
cc-by | creative | licensed under (?:a|the) creative commons attribution (?:[0-9] [0-9] )?(?:international |unported |generic )?license
cc-by-sa | sharealike | licensed under (?:a|the) creative commons attribution sharealike (?:[0-9] [0-9] )?(?:international |unported |generic )?license
cc-by-nc | noncommercial | licensed under (?:a|the) creative commons attribution noncommercial (?:[0-9] [0-9] )?(?:international |unported |generic )?license
cc-by-nd | noderivatives | licensed under (?:a|the) creative commons attribution noderivatives (?:[0-9] [0-9] )?(?:international |unported |generic )?license
cc-by-nc-sa | noncommercial | licensed under (?:a|the) creative commons attribution noncommercial sharealike
cc-by-nc-nd | noncommercial | licensed under (?:a|the) creative commons attribution noncommercial noderiv(?:ative)?s
cc-by | creativecommons | creativecommons org licenses by [0-9] [0-9]
cc-by-sa | creativecommons | creativecommons org licenses by sa [0-9] [0-9]
cc-by-nc | creativecommons | creativecommons org licenses by nc [0-9] [0-9]
cc-by-nd | creativecommons | creativecommons org licenses by nd [0-9] [0-9]
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa [0-9] [0-9]
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd [0-9] [0-9]
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
odbl-1.0 | database | made available under the open database license
proprietary | rights | all rights reserved (?:no part|unauthori[sz]ed (?:copying|use|reproduction|distribution))
proprietary | confidential | confidential and proprietary
proprietary | prohibited | (?:copying|reproduction|redistribution) (?:\S+ ){0,8}?is (?:strictly )?prohibited
"""

TITLES = r"""
afl-3.0 | academic | academic free license (?:version |v )?3 0
agpl-3.0 | affero | gnu affero general public license (?:version |v )?3(?: 0)?
agpl | affero | affero general public license
agpl | agpl | (?:gnu )?agpl(?:v?3)?(?: 0)?
apache-1.0 | apache | apache (?:software )?license (?:version |v )?1 0
apache-1.1 | apache | apache (?:software )?license (?:version |v )?1 1
apache-2.0 | apache | apache (?:software |public )?license (?:version |v )?2(?: 0)?
apache-2.0 | apache | apache 2(?: 0)? (?:software )?licen[sc]ed?
artistic-1.0 | artistic | artistic license (?:version |v )?1 0
artistic-2.0 | artistic | artistic license (?:version |v )?2 0
artistic | artistic | (?:the )?artistic license
beerware | beerware | beerware license
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd) license
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd) license
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd) license
bsd | bsd | bsd (?:style )?licen[sc]ed?
bsl-1.0 | boost | boost software license
busl-1.1 | business | business source license
cc0-1.0 | cc0 | cc0(?: 1 0)?
cc0-1.0 | zero | creative commons zero
cc-by-4.0 | cc | cc by 4 0
cc-by-3.0 | cc | cc by 3 0
cc-by-sa | cc | cc by sa(?: [0-9] [0-9])?
cc-by-nc | cc | cc by nc(?: [0-9] [0-9])?
cc-by-nd | cc | cc by nd(?: [0-9] [0-9])?
cc-by-nc-sa | cc | cc by nc sa(?: [0-9] [0-9])?
cc-by-nc-nd | cc | cc by nc nd(?: [0-9] [0-9])?
cc-by | attribution | creative commons attribution(?: [0-9] [0-9])?
cc-by-sa | sharealike | creative commons attribution share ?alike(?: [0-9] [0-9])?
cddl | distribution | common development and distribution license
cecill | cecill | cecill(?: (?:b|c|free software license(?: agreement)?))?
cpl-1.0 | common | common public license
ecl-2.0 | educational | educational community license
epl-1.0 | eclipse | eclipse public license (?:version |v )?1 0
epl-2.0 | eclipse | eclipse public license (?:version |v )?2 0
epl | eclipse | eclipse public license
eupl | european | european union public licen[sc]e
gfdl | documentation | gnu free documentation license
gpl-1.0 | gpl | (?:gnu )?gpl ?v?1(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl (?:version |v )?2(?: 0)?
gpl-2.0 | gplv2 | gplv2\+?
gpl-2.0 | general | gnu general public license (?:version |v )?2(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl (?:version |v )?3(?: 0)?
gpl-3.0 | gplv3 | gplv3\+?
gpl-3.0 | general | gnu general public license (?:version |v )?3(?: 0)?
isc | isc | isc license
lgpl-2.1 | lgpl | (?:gnu )?lgpl (?:version |v )?2(?: 1)?
lgpl-2.1 | lesser | gnu lesser general public license (?:version |v )?2 1
lgpl-3.0 | lgpl | (?:gnu )?lgpl (?:version |v )?3(?: 0)?
lgpl-3.0 | lesser | gnu lesser general public license (?:version |v )?3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public license
lppl | latex | latex project public license
mit-0 | attribution | mit no attribution(?: license)?
mit | expat | expat license
mpl-1.1 | mozilla | mozilla public license (?:version |v )?1 1
mpl-2.0 | mozilla | mozilla public license (?:version |v )?2 0
mpl | mozilla | mozilla public license
ms-pl | microsoft | microsoft public license
ms-rl | reciprocal | microsoft reciprocal license
ncsa | illinois | university of illinois (?:ncsa )?open source license
odbl-1.0 | odbl | odbl(?: 1 0)?
odc-by | attribution | open data commons attribution license
ofl-1.1 | sil | sil open font license
openssl | openssl | openssl license
osl-3.0 | open | open software license (?:version |v )?3 0
postgresql | postgresql | postgresql licen[sc]e
psf | python | python software foundation license
public-domain | domain | (?:released|placed|dedicated) (?:in ?to|in|to) the public domain
sspl-1.0 | server | server side public license
unlicense | unlicense | the unlicense
upl-1.0 | universal | universal permissive license
vim | vim | vim license
w3c | w3c | w3c software (?:notice and )?license
wtfpl | wtfpl | wtfpl
x11 | x11 | x11 license
zlib | zlib | zlib(?: libpng)? license
zpl | zope | zope public license
"""

MENTIONS = r"""
agpl | agpl | agpl
bsd | bsd | bsd
creative-commons | commons | creative commons
gpl | gpl | gpl
lgpl | lgpl | lgpl
open-source | source | open source licen[sc]ed?
proprietary | rights | all rights reserved
public-domain | domain | public domain
"""

# Phrases that are always reported, whatever stronger signature covers them.
BASE = """
gpl | gnu | gnu general public license
apache | apache | apache license
cc-by | cc | cc by
mit | mit | mit license
"""


def _rows(table: str) -> list[tuple[str, str, str]]:
    return [tuple(part.strip() for part in line.split(" | ")) for line in table.strip().splitlines()]


def license_rules() -> list[tuple[int, int, bool, str, str, str]]:
    """``(rule, tier, base, label, keyword, pattern)`` of all rules, strongest first."""
    tags = [(t.lower(), "spdx", "spdx license identifier " + t.lower().replace("-", " ").replace(".", " "))
            for t in (t.strip() for t in TAGGED.replace("\n", " ").split(";")) if t]
    tiers = [(1, False, tags), (2, False, _rows(GRANTS)), (3, False, _rows(TITLES)), (4, True, _rows(BASE)), (4, False, _rows(MENTIONS))]
    flat = [(tier, base, *row) for tier, base, rows in tiers for row in rows]
    return [(i, tier, base, label, keyword, rf"(?<![^ ])(?:{pattern})(?![^ ])")
            for i, (tier, base, label, keyword, pattern) in enumerate(flat)]
