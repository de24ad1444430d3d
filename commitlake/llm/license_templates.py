"""Templates for common licences and licence notices, written in SPDX licence template markup.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text. ``<<var;name="...";match="...">>`` is a
placeholder for any words that match the pattern; the optional ``words`` field caps the word count to speed up
matching. Matching ignores case and punctuation.
"""

from typing import NamedTuple

# Confidence, by match type, that the licence applies to the text containing the match.
NAME, NOTICE, FULL_TEXT = 0.5, 0.9, 1.0


class Template(NamedTuple):
    """One text variant of the licence identified by ``label``."""

    label: str
    confidence: float
    markup: str


_GRANT_VERB = '<<var;name="verb";words="1";match="licen[sc]ed|released|distributed|published|available|provided">>'
_LICENSED_UNDER = f"{_GRANT_VERB} under <<beginOptional>>the terms of<<endOptional>> <<beginOptional>>the<<endOptional>>"
_VERSION_NUMBER = r'<<var;name="version";words="2";match="v?\d( \d)?">>'
_VERSION = f"<<beginOptional>><<beginOptional>>version<<endOptional>> {_VERSION_NUMBER}<<endOptional>>"

# Licence names that match anywhere in a text.
_NAMES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}
# Licence titles that follow "licensed under" in a one-line notice.
_TITLES = {
    **_NAMES,
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
    "mpl": "Mozilla Public License",
    "bsd": "BSD License",
    "isc": "ISC License",
}
# Maps each Creative Commons licence to the suffix after "Attribution" in its full name.
_CREATIVE_COMMONS = {
    "cc-by": "",
    "cc-by-sa": "ShareAlike",
    "cc-by-nd": "NoDerivatives",
    "cc-by-nc": "NonCommercial",
    "cc-by-nc-sa": "NonCommercial-ShareAlike",
    "cc-by-nc-nd": "NonCommercial-NoDerivatives",
}

_GNU_HEADER = """
This <<var;name="work";match="program|library|file">> is free software: you can redistribute it and/or modify it under
the terms of the {title} as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>> version
{number} <<beginOptional>>of the License<<endOptional>>
<<beginOptional>>or (at your option) any later version.<<endOptional>>"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this <<var;name="work";match="[a-z]+">>
except in compliance with the License.
<<beginOptional>>You may obtain a copy of the License at <<var;name="address";match=".*license 2 0">><<endOptional>>"""

_MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;name="holder";match=".+">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
<<beginOptional>><<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="holder";match=".+">> nor the names
of its contributors may be used to endorse or promote products derived from this software without specific prior
written permission.<<endOptional>>
THIS SOFTWARE IS PROVIDED BY <<var;name="provider";match=".+">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""

_ISC = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="holder";match=".+">> DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

TEMPLATES = (
    *(Template(label, NAME, name) for label, name in _NAMES.items()),
    *(
        Template(label, NOTICE, f"{_LICENSED_UNDER} {title} {_VERSION}")
        for label, title in _TITLES.items()
    ),
    *(
        Template(label, NOTICE, f"SPDX-License-Identifier: {label} {_VERSION}")
        for label in _TITLES
    ),
    *(
        Template(label, NOTICE, f"{label} {_VERSION_NUMBER}")
        for label in _CREATIVE_COMMONS
    ),
    *(
        Template(
            label, NOTICE, f"Creative Commons Attribution {terms} {_VERSION_NUMBER}"
        )
        for label, terms in _CREATIVE_COMMONS.items()
    ),
    *(Template("bsd", NOTICE, f"BSD {clauses}-Clause") for clauses in (2, 3)),
    Template("cc0", NOTICE, "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    Template(
        "unlicense",
        NOTICE,
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("all-rights-reserved", NOTICE, "All rights reserved."),
    *(
        Template(
            label,
            FULL_TEXT,
            _GNU_HEADER.format(title=_TITLES[label], number=_VERSION_NUMBER),
        )
        for label in ("gpl", "lgpl", "agpl")
    ),
    Template("apache", FULL_TEXT, _APACHE_HEADER),
    Template("mpl", FULL_TEXT, _MPL_HEADER),
    Template("mit", FULL_TEXT, _MIT),
    Template("bsd", FULL_TEXT, _BSD),
    Template("isc", FULL_TEXT, _ISC),
)
