"""Licence texts, file headers and short notices by SPDX identifier."""

from __future__ import annotations

from pathlib import Path

#: What short notices call each licence.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "MIT": ["the MIT License", "the MIT License (MIT)", "MIT"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"],
    "GPL-1.0-or-later": ["the GNU General Public License", "the GNU GPL", "the GPL"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GNU GPL v3", "GPLv3"],
    "LGPL-2.0-or-later": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3", "AGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the Creative Commons Zero v1.0 Universal License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
WORDINGS = [
    "Licensed under {}", "Released under {}", "Distributed under {}", "Published under {}", "Available under {}",
    "License: {}", "Licensed under the terms of {}", "This project is licensed under {}",
    "This software is released under {}", "This work is licensed under {}", "This file is licensed under {}",
    "This program is distributed under the terms of {}",
]

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
ISC_REST = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:"""
BSD_SOURCE = """1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer."""
BSD_BINARY = """2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_TWO = f"{BSD_GRANT} {BSD_SOURCE} {BSD_BINARY}"
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
APACHE_REST = """Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
for the specific language governing permissions and limitations under the License."""
GNU_HEADER = """This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation; {version}."""
GNU_REST = """This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should
have received a copy of the GNU {name} along with this {what}. If not, see <https://www.gnu.org/licenses/>."""
GNU = {
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
}


def license_texts() -> dict[str, list[str]]:
    """All known texts of each licence: short notices, file headers and the licence itself."""
    texts = {name: [wording.format(called) for called in names for wording in WORDINGS]
             + [f"SPDX-License-Identifier: {name}"]
             + [called.split(" ", 1)[1] for called in names if called.startswith("the ") and "License" in called]
             for name, names in NAMES.items()}
    texts["CC0-1.0"] += ["Released into the public domain under CC0 1.0."]
    texts["MPL-2.0"] += [
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."]
    texts["MIT"] += [MIT_GRANT, f"{MIT_GRANT} {MIT_REST}"]
    texts["ISC"] += [ISC_GRANT, f"{ISC_GRANT} {ISC_REST}"]
    # Blank lines between them make each part a paragraph of its own.
    texts["BSD-2-Clause"] += [BSD_GRANT, BSD_SOURCE, BSD_BINARY, BSD_REST, BSD_TWO, f"{BSD_TWO} {BSD_REST}"]
    texts["BSD-3-Clause"] += [BSD_THIRD, f"{BSD_TWO} {BSD_THIRD}", f"{BSD_TWO} {BSD_THIRD} {BSD_REST}"]
    texts["Apache-2.0"] += [APACHE_HEADER, f"{APACHE_HEADER} {APACHE_REST}"]
    for name, (what, called, number) in GNU.items():
        for version in (f"either version {number} of the License, or (at your option) any later version",
                        f"version {number} of the License"):
            header = GNU_HEADER.format(what=what, name=called, version=version)
            texts[name] += [header, f"{header} {GNU_REST.format(what=what, name=called)}"]
    for file in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        texts[file.stem].append(file.read_text("utf-8"))
    return texts
