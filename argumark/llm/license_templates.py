"""Text templates for common licenses and license notices, with their SPDX identifiers."""

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a ``license``; ``terms`` is its category, such as permissive, copyleft or restricted.

    Notices for different licenses share most of their words, so a match must also contain the ``required`` phrases.
    These identify the license and its version, and are each at least two words long.
    """

    license: str
    terms: str
    text: str
    required: tuple[str, ...] = ()


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. """
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. """
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. """
_GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You
should have received a copy of the {name} along with this program."""
# Common phrasings of a one-sentence license notice.
_NOTICE_FORMATS = (
    "licensed under {}",
    "released under {}",
    "distributed under {}",
    "available under {}",
    "under the terms of {}",
)
_SPDX_TAG_FORMAT = "SPDX-License-Identifier: {}"
# Formats that combine a license's full or short name with its version.
_FULL_NAME_FORMATS = (
    "the {name}, version {version}",
    "the {name} v{version}",
    "the {name} {version}",
)
_SHORT_NAME_FORMATS = (
    "{short} {version}",
    "the {short} {version}",
    "the {short} v{version}",
    "the {short}v{version}",
)

# (SPDX id, category, name) for unversioned licenses. A GNU notice without a version allows any version.
_UNVERSIONED_LICENSES = (
    ("MIT", "permissive", "the MIT License"),
    ("MIT", "permissive", "MIT License"),
    ("ISC", "permissive", "the ISC License"),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause"),
    ("Unlicense", "permissive", "the Unlicense"),
    ("GPL-1.0-or-later", "copyleft", "the GPL"),
    ("GPL-1.0-or-later", "copyleft", "the GNU General Public License"),
    ("LGPL-2.0-or-later", "copyleft", "the LGPL"),
    ("LGPL-2.0-or-later", "copyleft", "the GNU Lesser General Public License"),
    ("AGPL-1.0-or-later", "copyleft", "the AGPL"),
)
# (SPDX id, category, name, short name, version) for versioned licenses.
_VERSIONED = (
    ("Apache-1.1", "permissive", "Apache License", "Apache", "1.1"),
    ("Apache-2.0", "permissive", "Apache License", "Apache", "2.0"),
    ("BSL-1.0", "permissive", "Boost Software License", "Boost", "1.0"),
    ("MPL-2.0", "copyleft", "Mozilla Public License", "MPL", "2.0"),
    ("EPL-2.0", "copyleft", "Eclipse Public License", "EPL", "2.0"),
    ("GPL-2.0", "copyleft", "GNU General Public License", "GPL", "2"),
    ("GPL-3.0", "copyleft", "GNU General Public License", "GPL", "3"),
    ("LGPL-2.1", "copyleft", "GNU Lesser General Public License", "LGPL", "2.1"),
    ("LGPL-3.0", "copyleft", "GNU Lesser General Public License", "LGPL", "3"),
    ("AGPL-3.0", "copyleft", "GNU Affero General Public License", "AGPL", "3"),
    ("BUSL-1.1", "restricted", "Business Source License", "BUSL", "1.1"),
)
# (code, name, category) for Creative Commons licenses.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _iter_license_names() -> Iterator[tuple[str, str, str]]:
    """Yield ``(spdx_id, category, name)`` for every name variant that a license notice may use."""
    yield from _UNVERSIONED_LICENSES
    for spdx_id, category, name, short_name, version in _VERSIONED:
        for name_format in _FULL_NAME_FORMATS + _SHORT_NAME_FORMATS:
            yield spdx_id, category, name_format.format(
                name=name, short=short_name, version=version
            )
    for code, name, category in _CREATIVE_COMMONS_LICENSES:
        yield f"CC-{code}-4.0", category, f"CC {code} 4.0"
        yield f"CC-{code}-4.0", category, f"a Creative Commons {name} 4.0"
        yield f"CC-{code}-4.0", category, f"the Creative Commons {name} 4.0"


def _iter_notice_templates() -> Iterator[Template]:
    for spdx_id, category, name in _iter_license_names():
        yield from (
            Template(spdx_id, category, notice.format(name), (name,))
            for notice in _NOTICE_FORMATS
        )
    for spdx_id, category in {
        spdx_id: category for spdx_id, category, _ in _iter_license_names()
    }.items():
        yield Template(
            spdx_id,
            category,
            _SPDX_TAG_FORMAT.format(spdx_id),
            (_SPDX_TAG_FORMAT.format(spdx_id),),
        )


def _iter_gnu_header_templates() -> Iterator[Template]:
    for spdx_id, category, name, _, version in _VERSIONED:
        for header in (
            (_GNU_HEADER, _GNU_HEADER + _GNU_DISCLAIMER)
            if name.startswith("GNU")
            else ()
        ):
            yield Template(
                spdx_id,
                category,
                header.format(name=name, version=version),
                (name, f"version {version}"),
            )


TEMPLATES = (
    Template("MIT", "permissive", _MIT),
    Template("MIT", "permissive", _MIT + _MIT_DISCLAIMER),
    Template("ISC", "permissive", _ISC),
    Template("BSD-2-Clause", "permissive", _BSD_CLAUSES + _BSD_DISCLAIMER),
    Template(
        "BSD-3-Clause", "permissive", _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER
    ),
    Template(
        "Apache-2.0", "permissive", _APACHE_HEADER, ("Apache License, Version 2.0",)
    ),
    Template(
        "MPL-2.0", "copyleft", _MOZILLA_HEADER, ("Mozilla Public License, v. 2.0",)
    ),
    Template(
        "CC0-1.0",
        "permissive",
        "This work is marked with CC0 1.0 Universal.",
        ("CC0 1.0",),
    ),
    Template("Unlicense", "permissive", _UNLICENSE, ("unencumbered software",)),
    Template("LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved."),
    *_iter_gnu_header_templates(),
    *_iter_notice_templates(),
)
