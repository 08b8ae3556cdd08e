"""Text templates for widely used public licenses and their short notices."""

from dataclasses import dataclass

# Ordered from least to most restrictive for reuse.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class Template:
    """One text variant of a license. The `required` words distinguish it from similar licenses and must all match."""

    license: str
    category: str
    text: str
    required: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

# GNU licenses as (short name, qualifier in the full name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# Creative Commons licenses as (abbreviated terms, full terms, category).
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

_TEXT_TEMPLATES = (
    Template("MIT", "permissive", _MIT, "sublicense"),
    Template("MIT", "permissive", "Released under the MIT License", "MIT"),
    Template("ISC", "permissive", _ISC, "fee"),
    Template("BSD-2-Clause", "permissive", _BSD, "binary"),
    Template("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template("Apache-2.0", "permissive", _APACHE, "Apache"),
    Template(
        "Apache-2.0",
        "permissive",
        "Licensed under the Apache License, Version 2.0",
        "Apache 2",
    ),
    Template("MPL-2.0", "copyleft", _MOZILLA, "Mozilla 2"),
    Template("Unlicense", "public_domain", _UNLICENSE, "unencumbered"),
    Template(
        "CC0-1.0", "public_domain", "CC0 1.0 Universal Public Domain Dedication", "CC0"
    ),
    Template("All-Rights-Reserved", "proprietary", "All rights reserved"),
    *(
        Template(
            short_name,
            "copyleft",
            notice.format(
                name=f"GNU {qualifier} General Public License", version=version
            ),
            f"GNU {qualifier} {version}",
        )
        for short_name, qualifier, version in _GNU_LICENSES
        for notice in (_GNU, "Licensed under the {name}, version {version}")
    ),
    *(
        Template(f"CC-{short_name}-4.0", category, notice.format(terms), f"{terms} 4")
        for short_name, full_name, category in _CREATIVE_COMMONS_LICENSES
        for notice, terms in (
            ("Licensed under CC {} 4.0", short_name),
            ("Creative Commons {} 4.0 International", full_name),
        )
    ),
)

# Source files often declare their license with only an SPDX tag.
_CATEGORY_BY_LICENSE = {
    template.license: template.category
    for template in _TEXT_TEMPLATES
    if template.category != "proprietary"
}
_SPDX_TEMPLATES = tuple(
    Template(name, category, f"SPDX-License-Identifier: {name}", f"SPDX {name}")
    for name, category in _CATEGORY_BY_LICENSE.items()
)

TEMPLATES = (*_TEXT_TEMPLATES, *_SPDX_TEMPLATES)
