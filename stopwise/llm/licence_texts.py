"""The built-in catalogue: public licence texts, standard headers and one-line notices."""

from __future__ import annotations

import itertools
from importlib.resources import files

# Licence categories, ordered from least to most restrictive.
LICENCE_CATEGORIES = (
    "public_domain",
    "permissive",
    "share_alike",
    "copyleft",
    "restricted",
    "reserved",
)

# Maps each SPDX identifier to its category and the aliases used in licence notices.
LICENCE_NAMES = {
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0", "CC0 1.0 Universal"]),
    "Unlicense": ("public_domain", ["Unlicense"]),
    "MIT": ("permissive", ["MIT"]),
    "ISC": ("permissive", ["ISC"]),
    "0BSD": ("permissive", ["BSD Zero Clause", "Zero-Clause BSD"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "Apache-2.0": ("permissive", ["Apache License 2.0", "Apache License, Version 2.0"]),
    "MPL-2.0": (
        "share_alike",
        ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    ),
}

# GNU licences as (short name, full name, category, versions).
GNU_LICENCES = [
    ("GPL", "GNU General Public License", "copyleft", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", "share_alike", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", "copyleft", ["3.0"]),
]

# Creative Commons licences as (short name, full name, category).
CREATIVE_COMMONS_LICENCES = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "share_alike"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
]

# Notices follow the template "<subject> <verb> under [the] <name> [License]".
NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "Text is",
]
NOTICE_VERBS = ["licensed", "released", "distributed", "available"]

# Short licence texts and standard headers, as published by the licence stewards.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
BSD_THIRD_CLAUSE_SINGLE_AUTHOR = """
3. The name of the author may not be used to endorse or promote products derived from this software
without specific prior written permission.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

END_OF_TERMS = "END OF TERMS AND CONDITIONS"
UNLICENSE_LINK = "For more information, please refer to <https://unlicense.org>"


def load_full_texts(licence: str) -> list[str]:
    """Load a licence's bundled full text, if any, with and without its commonly omitted sections."""
    file = files(__package__).joinpath(f"full_licences/{licence}.txt")
    if not file.is_file():
        return []
    text = file.read_text(encoding="utf-8")
    if licence == "Unlicense":
        return [text, f"{text}\n{UNLICENSE_LINK}"]
    body, end_marker, _ = text.partition(END_OF_TERMS)
    return [text, body + end_marker, body] if end_marker else [text]


def build_known_texts() -> list[tuple[str, str, str]]:
    """Build the catalogue rows as (SPDX identifier, category, text) tuples."""
    licences = dict(LICENCE_NAMES)
    isc_text = ISC.format(condition=ISC_CONDITION)
    bodies = {
        "MIT": [
            MIT,
            MIT.replace("notice shall", "notice (including the next paragraph) shall"),
        ],
        "ISC": [isc_text, isc_text.replace("and/or", "and")],
        "0BSD": [ISC.format(condition="")],
        "BSD-2-Clause": [BSD.format(third_clause="")],
        "BSD-3-Clause": [
            BSD.format(third_clause=clause)
            for clause in (BSD_THIRD_CLAUSE, BSD_THIRD_CLAUSE_SINGLE_AUTHOR)
        ],
        "Apache-2.0": [APACHE_HEADER, APACHE_HEADER.split("\n\n")[0]],
        "MPL-2.0": [MPL_HEADER],
    }
    for short_name, name, category, versions in GNU_LICENCES:
        for full_version in versions:
            licence, version = (
                f"{short_name}-{full_version}",
                full_version.removesuffix(".0"),
            )
            suffixes = (f"v{version}", f"v{full_version}", f"version {version}")
            aliases = itertools.product(
                (short_name, f"GNU {short_name}", name), suffixes
            )
            licences[licence] = (category, [" ".join(parts) for parts in aliases])
            bodies[licence] = [
                GNU_HEADER.format(work=work, name=name, version=version)
                for work in ("program", "library")
            ]
    for short_name, name, category in CREATIVE_COMMONS_LICENCES:
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            aliases = f"Creative Commons {name} {version}"
            licences[f"CC-{short_name}-{version}"] = (
                category,
                [aliases, f"{aliases} {jurisdiction}"],
            )

    rows = [("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved.")]
    for licence, (category, aliases) in licences.items():
        titles = [
            f"{name}{suffix}"
            for name in (licence, *aliases)
            for suffix in ("", " License")
        ]
        notices = itertools.product(
            NOTICE_SUBJECTS, NOTICE_VERBS, ["under", "under the"], titles
        )
        headings = ["", *titles, f"The {licence} License ({licence})"]
        texts = [
            f"SPDX-License-Identifier: {licence}",
            *map(" ".join, notices),
            *map("\n".join, itertools.product(headings, bodies.get(licence, []))),
            *load_full_texts(licence),
        ]
        rows += [(licence, category, text) for text in texts]
    return rows
