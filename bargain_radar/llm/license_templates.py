"""Text templates for detecting common licenses, with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# Published texts of the short licenses and standard headers of the long ones.
_MIT = """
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
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

# Names and versions of the GNU and Creative Commons license families.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates for license texts, headers, one-line notices and each license's SPDX tag."""
    templates = [
        LicenseTemplate("MIT", _MIT),
        LicenseTemplate("MIT", "under the MIT License"),
        LicenseTemplate("ISC", _ISC),
        LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS),
        LicenseTemplate("BSD-3-Clause", _BSD_CONDITIONS + _BSD_THIRD_CLAUSE),
        LicenseTemplate("Apache-2.0", _APACHE_HEADER),
        LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
        LicenseTemplate("Apache-2.0", "Apache License 2.0"),
        LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
        LicenseTemplate("MPL-2.0", "Mozilla Public License Version 2.0"),
        LicenseTemplate("Unlicense", _UNLICENSE),
        LicenseTemplate("CC0-1.0", "CC0 1.0"),
    ]
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            header = _GNU_HEADER.format(name=name, version=short_version)
            templates.append(LicenseTemplate(f"{family}-{version}-or-later", header))
            templates.append(
                LicenseTemplate(
                    f"{family}-{version}-only", f"{name}, version {short_version}"
                )
            )
    for code in _CREATIVE_COMMONS_LICENSES:
        name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        for version in ("3.0", "4.0"):
            templates.append(
                LicenseTemplate(f"CC-{code}-{version}", f"CC {code} {version}")
            )
            templates.append(
                LicenseTemplate(
                    f"CC-{code}-{version}", f"Creative Commons {name} {version}"
                )
            )
    spdx_ids = dict.fromkeys(template.license for template in templates)
    spdx_tags = [
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in spdx_ids
    ]
    return [
        *templates,
        *spdx_tags,
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]
