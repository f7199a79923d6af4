"""Default text templates for licence detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each SPDX identifier to the names used for that licence in notices.
_LICENCE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
}
_GNU_LICENCES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
_CREATIVE_COMMONS = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Licence grant phrases, with a placeholder for the licence name.
_GRANT_TEMPLATES = [
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "This software is distributed under the terms of {}",
]

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
    any express or implied warranties, including, but not limited to, the implied warranties of
    merchantability and fitness for a particular purpose are disclaimed. In no event shall the
    copyright holder or contributors be liable for any direct, indirect, incidental, special,
    exemplary, or consequential damages (including, but not limited to, procurement of substitute
    goods or services; loss of use, data, or profits; or business interruption) however caused and
    on any theory of liability, whether in contract, strict liability, or tort (including negligence
    or otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {} Public License as published by the Free Software Foundation, either version
    {} of the License, or (at your option) any later version."""

# Standard header or body text, for notices that quote a licence rather than name it.
_LICENCE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def standard_templates() -> Mapping[str, Sequence[str]]:
    """Return the templates for each licence: standard text, SPDX tag, names and grant phrases."""
    aliases_by_licence = dict(_LICENCE_NAMES)
    templates = {licence: [text] for licence, text in _LICENCE_TEXTS.items()}
    for licence, (variant, version) in _GNU_LICENCES.items():
        short_name = licence.partition("-")[0]
        aliases_by_licence[licence] = [
            f"the GNU {variant} Public License, version {version}",
            f"{short_name} {version}",
        ]
        templates[licence] = [_GNU_HEADER.format(variant, version)]
    for terms in _CREATIVE_COMMONS:
        expanded_terms = "-".join(_CC_CONDITIONS[term] for term in terms.split("-"))
        long_name = f"a Creative Commons {expanded_terms} 4.0 International License"
        aliases_by_licence[f"CC-{terms}-4.0"] = [f"CC {terms} 4.0", long_name]
    for licence, aliases in aliases_by_licence.items():
        grants = [
            grant.format(alias) for alias in aliases for grant in _GRANT_TEMPLATES
        ]
        spdx_tag = f"SPDX-License-Identifier: {licence}"
        templates[licence] = [*templates.get(licence, []), spdx_tag, *aliases, *grants]
    return templates
