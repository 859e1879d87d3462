"""Built-in licence catalogue: full texts of short licences, digests of long ones, and one-sentence notices."""

from itertools import product

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Full licence texts and standard file headers, keyed by SPDX identifier.
LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0-or-later": _GPL_HEADER.format(name="GNU Affero General Public License"),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-3.0-or-later": _GPL_HEADER.format(name="GNU General Public License"),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LicenseRef-all-rights-reserved": "All rights reserved.",
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
    "Zlib": _ZLIB,
}

# SHA-256 of the canonical text of long licences, as computed by ``license_digests``. Apache-2.0 is listed with and
# without its appendix, and without its closing line. A GNU licence text alone does not imply "or later".
LONG_LICENSE_DIGESTS = [
    ("Apache-2.0", "097f5df697d0c307b9d2eccabd231a1b387180fa2526048043cca9f78ba975ba"),
    ("Apache-2.0", "90c08aab022188c6baad8f6da7cd3653f435457adeb33b57fa83a99a899f7a07"),
    ("Apache-2.0", "3a205291b012700fba37e455c5a6a872a849b26d7ec30c32c04a34c024c1ebad"),
    (
        "Artistic-1.0-Perl",
        "268a269ddbcb91ee543f32410fd80b16d9a09292b6dc852bce3fb569c857741a",
    ),
    ("CC0-1.0", "17834f686e2b256542060698ea05b42367be3cec961a70762848c0908079a521"),
    (
        "GFDL-1.2-only",
        "3c8f279bf728422b06c036e5497678e6f7e1ba92338d2d1c7652be0d0f5f1b24",
    ),
    (
        "GFDL-1.3-only",
        "bf4ecdd31dc0a8dd53c354ae1a1fdc29dc5546c933ab6db6aecc7da5be038a62",
    ),
    (
        "GPL-1.0-only",
        "eafd9bf121ac1d6bd371d8460f5c07c1072863464657705f1050978db55b2353",
    ),
    (
        "GPL-2.0-only",
        "32cb6cad9196706dabe3092547802001cba049d31f89d0413789db971811ad54",
    ),
    (
        "GPL-3.0-only",
        "f0ec5ffd160ff61ebfac27ce3fe48a0e0b759063bed2fba7ede185a3b292b990",
    ),
    (
        "LGPL-2.0-only",
        "231cb1ae449c38c5766635ce91237bf7e8aab9725d755f5a9258c7db227dc06c",
    ),
    (
        "LGPL-2.1-only",
        "032eb3ef62bbb5b12e7313c7c2f567f9abf281a7222a83a10cacb481ca10b054",
    ),
    (
        "LGPL-3.0-only",
        "9e369942608276ed2e294e88f1b0f850fa7a34933943411396e187f4e0cf6c39",
    ),
    ("MPL-1.1", "ce615f9b667d499ccc740a0ffba2d50c2297f33e2f7f61d174ef26a1e6a7e70e"),
    ("MPL-2.0", "f20dc35de9a9344a47e1f5a3901177a0680c0038fdf1191ff697f66df9259ef0"),
]

# Licence names as they appear in titles and notices. The word "version" is optional.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0-only": ["GNU Affero General Public License version 3", "AGPL version 3"],
    "Apache-2.0": ["Apache License version 2.0", "Apache version 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "CC0-1.0": ["CC0 version 1.0", "CC0 version 1.0 Universal"],
    "GPL-2.0-only": [
        "GNU General Public License version 2",
        "GNU GPL version 2",
        "GPL version 2",
    ],
    "GPL-3.0-only": [
        "GNU General Public License version 3",
        "GNU GPL version 3",
        "GPL version 3",
    ],
    "GPL-3.0-or-later": ["GNU General Public License version 3 or later"],
    "ISC": ["ISC License"],
    "LGPL-2.1-only": [
        "GNU Lesser General Public License version 2.1",
        "LGPL version 2.1",
    ],
    "LGPL-3.0-only": ["GNU Lesser General Public License version 3", "LGPL version 3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License version 2.0"],
    "Zlib": ["zlib License"],
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
for _terms in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"):
    _full_name = f"Creative Commons {'-'.join(map(_CREATIVE_COMMONS_TERMS.get, _terms.split('-')))} 4.0 International License"
    LICENSE_NAMES[f"CC-{_terms}-4.0"] = [
        f"CC {_terms} 4.0",
        _full_name,
        f"a {_full_name}",
    ]

# A notice consists of one entry from each list, followed by a licence name.
_NOTICE_PARTS = (
    ["", "This work is", "This project is", "This software is"],
    ["licensed under", "released under", "distributed under"],
    ["", "the", "the terms of the"],
)


def list_license_texts() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for every licence text, with and without a title, and for every notice."""
    texts = list(LICENSE_TEXTS.items())
    for license_id, names in LICENSE_NAMES.items():
        name_variants = sorted(
            {*names, *(name.replace("version ", "") for name in names)}
        )
        texts += [
            (license_id, " ".join(parts))
            for parts in product(*_NOTICE_PARTS, name_variants)
        ]
        if body := LICENSE_TEXTS.get(license_id):
            texts += [
                (license_id, f"{article}{name}\n\n{body}")
                for article, name in product(["", "The "], names)
            ]
    return texts
