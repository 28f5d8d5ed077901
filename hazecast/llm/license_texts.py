"""The default catalog of public licence texts and notices, keyed by SPDX identifier."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace

from hazecast.session import create_small_df

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# Each licence's category and the names used for it in notices.
LICENSES = {
    "0BSD": (PERMISSIVE, ["Zero-Clause BSD License"]),
    "AGPL-3.0": (COPYLEFT, ["GNU Affero General Public License, version 3", "AGPLv3"]),
    "Apache-2.0": (PERMISSIVE, ["Apache License, Version 2.0", "Apache License 2.0"]),
    "BSD-2-Clause": (PERMISSIVE, ["BSD 2-Clause License", "Simplified BSD License"]),
    "BSD-3-Clause": (PERMISSIVE, ["BSD 3-Clause License", "New BSD License"]),
    "CC-BY-4.0": (
        PERMISSIVE,
        ["Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-NC-4.0": (
        RESTRICTED,
        ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    ),
    "CC-BY-ND-4.0": (
        RESTRICTED,
        ["Creative Commons Attribution-NoDerivatives 4.0 International License"],
    ),
    "CC-BY-SA-4.0": (
        COPYLEFT,
        ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    ),
    "CC0-1.0": (PERMISSIVE, ["CC0", "CC0 1.0 Universal"]),
    "GFDL-1.2": (COPYLEFT, ["GNU Free Documentation License, Version 1.2"]),
    "GFDL-1.3": (COPYLEFT, ["GNU Free Documentation License, Version 1.3"]),
    "GPL-1.0": (COPYLEFT, ["GNU General Public License, version 1"]),
    "GPL-2.0": (COPYLEFT, ["GNU General Public License, version 2", "GPLv2"]),
    "GPL-3.0": (COPYLEFT, ["GNU General Public License, version 3", "GPLv3"]),
    "ISC": (PERMISSIVE, ["ISC License"]),
    "LGPL-2.0": (COPYLEFT, ["GNU Library General Public License, version 2"]),
    "LGPL-2.1": (COPYLEFT, ["GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": (COPYLEFT, ["GNU Lesser General Public License, version 3", "LGPLv3"]),
    "LicenseRef-All-Rights-Reserved": (RESTRICTED, []),
    "MIT": (PERMISSIVE, ["MIT License"]),
    "MPL-1.1": (COPYLEFT, ["Mozilla Public License, Version 1.1"]),
    "MPL-2.0": (
        COPYLEFT,
        ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    ),
}

# A one-line notice consists of a subject, a verb, an article and a licence name.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")

# The published wording of the short licences and of the standard file headers.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{condition}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General", version=3),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(condition=""),
    "BSD-3-Clause": _BSD.format(condition=_BSD_CONDITION),
    "GPL-2.0": _GNU_HEADER.format(name="General", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="General", version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General", version=3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": MIT,
    "MPL-2.0": _MPL_HEADER,
}

# Digests of the long licences' normalized full texts, as shipped by Debian. They must be
# regenerated if the normalization rules in ``licenses`` change.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6",
    "CC0-1.0": "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    "GFDL-1.2": "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    "GFDL-1.3": "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    "GPL-1.0": "d8785135070290aef41fd8427be4a7a38773acd88b7e9ccb7e93dc3af324d933",
    "GPL-2.0": "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f",
    "GPL-3.0": "2fe58acda8859c9d9cf46f53ea713acce089c9fab234ea62bec59dbef9594004",
    "LGPL-2.0": "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62",
    "LGPL-2.1": "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
    "LGPL-3.0": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-1.1": "94ff42a0ae3e7e9c907d3cfdddf16d991c10dc22cc8214498902fd03bdc34847",
    "MPL-2.0": "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61",
}

# Equivalent digests for copies that end at "END OF TERMS AND CONDITIONS" and omit the appendix.
TERMS_ONLY_DIGESTS = {
    "Apache-2.0": "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9",
    "GPL-1.0": "0fd74e6f24738ca0c19c7a9868b74d7ce88749df0e6c8637712f9464fa5bf2aa",
    "GPL-2.0": "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119",
    "GPL-3.0": "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d",
    "LGPL-2.0": "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93",
    "LGPL-2.1": "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40",
}


def _generate_notice_variants(spdx_id: str, names: list[str]) -> Iterator[str]:
    if spdx_id in LICENSE_TEXTS:
        titles = ["", *names, *(f"The {name} ({spdx_id})" for name in names)]
        yield from (f"{title}\n{LICENSE_TEXTS[spdx_id]}" for title in titles)
    yield f"SPDX-License-Identifier: {spdx_id}"
    for name in (spdx_id, *names):
        yield f"License: {name}"
        yield from (
            f"{s} {v} {a} {name}" for s in _SUBJECTS for v in _VERBS for a in _ARTICLES
        )


def build_default_catalog(spark: SparkSession) -> DataFrame:
    """Return ``license, terms`` and either ``text`` or ``digest`` for every built-in variant."""
    text_rows = [
        (spdx_id, terms, variant, None)
        for spdx_id, (terms, names) in LICENSES.items()
        for variant in _generate_notice_variants(spdx_id, names)
    ]
    digest_rows = [
        (spdx_id, LICENSES[spdx_id][0], None, digest)
        for spdx_id, digest in (*FULL_TEXT_DIGESTS.items(), *TERMS_ONLY_DIGESTS.items())
    ]
    schema = "license string, terms string, text string, digest string"
    return create_small_df(spark, text_rows + digest_rows, schema)


def read_catalog(
    spark: SparkSession, folder: str, terms: str | None = None
) -> DataFrame:
    """Read a catalog from ``folder``, such as the SPDX list, to union with the default catalog.

    Each file holds one licence and is named after it, with or without ``.txt``. The given
    ``terms`` applies to every row.
    """
    return spark.read.text(folder, wholetext=True).select(
        regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license"),
        lit(terms).cast("string").alias("terms"),
        col("value").alias("text"),
        lit(None).cast("string").alias("digest"),
    )
