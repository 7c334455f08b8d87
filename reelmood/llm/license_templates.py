"""Text templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license's SPDX identifier and one variant of its text. A license may have multiple templates."""

    license: str
    text: str


def _build_gnu_templates(spdx_id: str, name: str, version: str) -> list[Template]:
    header = f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name}
        as published by the Free Software Foundation, either version {version} of the License, or (at your option)
        any later version."""
    warranty = f"""This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more
        details. You should have received a copy of the {name} along with this program."""
    variants = (
        header,
        f"{header} {warranty}",
        f"Licensed under the {name}, version {version}",
    )
    return [Template(spdx_id, text) for text in variants]


def _build_creative_commons_templates(code: str, name: str) -> list[Template]:
    variants = (
        f"Licensed under CC {code} 4.0",
        f"Creative Commons {name} 4.0 International License",
    )
    return [Template(f"CC-{code}-4.0", text) for text in variants]


# Published license texts and standard notices.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
    OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
    ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Does not override a license granted in the same file, so it only applies when no other license matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

COMMON_LICENSES = (
    Template("MIT", _MIT),
    Template("MIT", "Licensed under the MIT License"),
    Template("MIT", "Released under the MIT License"),
    Template("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    Template("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    Template("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("ISC", _ISC_GRANT),
    Template("MPL-2.0", _MPL_HEADER),
    Template("MPL-2.0", "Mozilla Public License Version 2.0"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", "Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    *_build_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_build_creative_commons_templates("BY", "Attribution"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    Template(ALL_RIGHTS_RESERVED, "Copyright. All rights reserved."),
    Template(ALL_RIGHTS_RESERVED, "All rights reserved."),
)
