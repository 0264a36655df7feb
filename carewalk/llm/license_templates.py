"""Text templates for common licenses and license notices, labelled by SPDX identifier."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text variant. A match must contain the `required` words, which distinguish it from similar licenses."""

    license: str
    category: str
    text: str
    required: str = ""


# Maps each SPDX identifier to its category, followed by the aliases used in notices.
_LICENSES = {
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "3-Clause BSD License"),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "CC0-1.0": ("public domain", "CC0 1.0"),
    "Unlicense": ("public domain", "Unlicense"),
    "MPL-2.0": ("copyleft", "Mozilla Public License 2.0"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPL v2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPL v3", "GPLv3"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3"),
}
# Maps Creative Commons license terms to a category and name. Each entry is expanded for every version below.
_CC_LICENSES = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_LICENSES |= {
    f"CC-{terms}-{version}": (
        category,
        f"CC {terms} {version}",
        f"Creative Commons {name} {version}",
    )
    for terms, (category, name) in _CC_LICENSES.items()
    for version in _CC_VERSIONS
}
# URLs that pages use to reference a license.
_LICENSE_URLS = {
    "MIT": "opensource.org/licenses/MIT",
    "Apache-2.0": "apache.org/licenses/LICENSE-2.0",
    "CC0-1.0": "creativecommons.org/publicdomain/zero/1.0",
} | {
    f"CC-{terms}-{version}": f"creativecommons.org/licenses/{terms}/{version}"
    for terms in _CC_LICENSES
    for version in _CC_VERSIONS
}
# Phrases that precede the license name in a one-line notice, and spelling variants of words in license names.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "Distributed under the",
    "Available under the",
    "Under the terms of the",
)
_SPELLING_VARIANTS = (
    ("License", "Licence"),
    ("NoDerivatives", "NoDerivs"),
    ("NoDerivatives", "No Derivatives"),
    ("NonCommercial", "Non-Commercial"),
    ("ShareAlike", "Share Alike"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

# License grants and standard headers, each with the words required for a match.
_PASSAGES = {
    "MIT": (_MIT, "sublicense"),
    "ISC": (_ISC, "fee"),
    "BSD-2-Clause": (_BSD, "redistributions"),
    "BSD-3-Clause": (f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    "Apache-2.0": (_APACHE, "Apache"),
    "MPL-2.0": (_MPL, "Mozilla"),
    "Unlicense": (_UNLICENSE, "unencumbered"),
    "GPL-2.0": (_GNU.format("", "2"), "GNU 2"),
    "GPL-3.0": (_GNU.format("", "3"), "GNU 3"),
    "LGPL-2.1": (_GNU.format("Lesser", "2.1"), "Lesser 2.1"),
    "LGPL-3.0": (_GNU.format("Lesser", "3"), "Lesser 3"),
    "AGPL-3.0": (_GNU.format("Affero", "3"), "Affero 3"),
}


def _spellings(names: list[str]) -> list[str]:
    """Expand names with all spelling variants. Missing a condition would make a license appear too permissive."""
    for word, variant in _SPELLING_VARIANTS:
        names = names + [name.replace(word, variant) for name in names if word in name]
    return names


TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, _LICENSES[spdx_id][0], text, required)
        for spdx_id, (text, required) in _PASSAGES.items()
    ),
    *(
        LicenseTemplate(
            spdx_id,
            metadata[0],
            f"SPDX-License-Identifier: {spdx_id}",
            f"SPDX {spdx_id}",
        )
        for spdx_id, metadata in _LICENSES.items()
    ),
    *(
        LicenseTemplate(
            spdx_id, metadata[0], f"License: {spdx_id}", f"License {spdx_id}"
        )
        for spdx_id, metadata in _LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx_id, _LICENSES[spdx_id][0], url, url)
        for spdx_id, url in _LICENSE_URLS.items()
    ),
    *(
        LicenseTemplate(spdx_id, category, f"{prefix} {name}", f"under {name}")
        for spdx_id, (category, *names) in _LICENSES.items()
        for name in _spellings(names)
        for prefix in _NOTICE_PREFIXES
    ),
    LicenseTemplate(
        "All-Rights-Reserved",
        "restricted",
        "All rights reserved",
        "All rights reserved",
    ),
)
