"""Default catalog of license texts and one-line notices, used unless the caller supplies one."""

import json
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RIGHTS_RESERVED = "All rights reserved."
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

# Standard text by SPDX id: the full text for short licenses, the file header for long ones.
LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
""",
    "BSD-2-Clause": _BSD_TERMS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
}

# Aliases used in notices for unversioned licenses.
_UNVERSIONED_ALIASES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "0BSD": ["0BSD", "BSD Zero Clause"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib"],
}

# License families, as (SPDX id prefix, full name, versions).
_CC = "Creative Commons Attribution"
_LICENSE_FAMILIES = [
    ("Apache", "Apache License", ["1.1", "2.0"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("CC0", "Creative Commons Zero", ["1.0"]),
    ("CC-BY", _CC, ["3.0", "4.0"]),
    ("CC-BY-SA", f"{_CC}-ShareAlike", ["3.0", "4.0"]),
    ("CC-BY-ND", f"{_CC}-NoDerivatives", ["3.0", "4.0"]),
    ("CC-BY-NC", f"{_CC}-NonCommercial", ["3.0", "4.0"]),
    ("CC-BY-NC-SA", f"{_CC}-NonCommercial-ShareAlike", ["3.0", "4.0"]),
    ("CC-BY-NC-ND", f"{_CC}-NonCommercial-NoDerivatives", ["3.0", "4.0"]),
]


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for each known variant of a license or notice."""
    variants = [("LicenseRef-All-Rights-Reserved", _RIGHTS_RESERVED)]
    for license_id, aliases in _build_license_aliases().items():
        variants.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        for alias in aliases:
            for suffix in ("", "License", "International License", '(the "License")'):
                variants.append((license_id, f"Licensed under {alias} {suffix}"))
        if license_id in LICENSE_TEXTS:
            titles = (
                "",
                f"{aliases[0]} License",
                f"The {aliases[0]} License ({license_id})",
            )
            for heading in product(titles, ("", _RIGHTS_RESERVED)):
                variants.append(
                    (license_id, "\n".join([*heading, LICENSE_TEXTS[license_id]]))
                )
    df = spark.tvf.explode(
        F.from_json(F.lit(json.dumps(variants)), "array<array<string>>")
    )
    return df.selectExpr("col[0] AS license_id", "col[1] AS text")


def _build_license_aliases() -> dict[str, list[str]]:
    return _UNVERSIONED_ALIASES | {
        f"{spdx_prefix}-{version}": [
            f"{name} {version_prefix}{version_number}"
            for name in (spdx_prefix, full_name)
            for version_prefix in ("", "v", "version ")
            for version_number in sorted({version, version.removesuffix(".0")})
        ]
        for spdx_prefix, full_name, versions in _LICENSE_FAMILIES
        for version in versions
    }
