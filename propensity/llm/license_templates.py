"""Reference texts for licence detection, keyed by SPDX identifier."""

from __future__ import annotations

import re
from importlib.resources import files

# The "all rights reserved" notice, which many open licences also include above their grant.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 license"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal public domain dedication",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "Unlicense": ("Unlicense",),
}

_NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
)

# Standard licence headers, or the grant paragraphs for licences without one.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {0} License as published by the Free Software Foundation, either version {1} of the "
    "License, or (at your option) any later version. This program is distributed in the hope that "
    "it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} License for more details."
)
_BSD_HEADER = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
    'CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
HEADERS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General Public", 3),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        'to in writing, software distributed under the License is distributed on an "AS IS" '
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
        "License for the specific language governing permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_HEADER.format(""),
    "BSD-3-Clause": _BSD_HEADER.format(
        "Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior "
        "written permission."
    ),
    "GPL-2.0": _GNU_HEADER.format("General Public", 2),
    "GPL-3.0": _GNU_HEADER.format("General Public", 3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        'permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR '
        "DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES "
        "OF MERCHANTABILITY AND FITNESS."
    ),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General Public", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General Public", 3),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        'all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", '
        "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software, either in "
        "source code form or as a compiled binary, for any purpose, commercial or non-commercial, "
        "and by any means."
    ),
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    *HEADERS.items(),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, notice.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_TEMPLATES
    ),
)


def _text(spdx: str) -> str:
    resource = files(__package__) / "license_texts" / f"{spdx}.txt"
    return " ".join(resource.read_text(encoding="utf-8").split())


_NETWORK_USE_CLAUSE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any "
    "other provision of this License, if you modify the Program, your modified version must "
    "prominently offer all users interacting with it remotely through a computer network (if your "
    "version supports such interaction) an opportunity to receive the Corresponding Source of "
    "your version by providing access to the Corresponding Source from a network server at no "
    "charge, through some standard or customary means of facilitating copying of software."
)
_NON_COMMERCIAL_CLAUSE = (
    "NonCommercial means not primarily intended for or directed towards commercial advantage or "
    "monetary compensation. Reproduce and Share the Licensed Material, in whole or in part, for "
    "NonCommercial purposes only."
)
_NO_DERIVATIVES_CLAUSE = "Produce and reproduce, but not Share, Adapted Material."

# These variants share most of their text with a base licence and would be misclassified as it.
# Each is built from the base text by replacing the name and appending the distinguishing clause.
# The result is a matching template, not the official legal text.
_VARIANTS = {
    "AGPL-3.0": ("GPL-3.0", "GNU General", "GNU Affero General", _NETWORK_USE_CLAUSE),
    "CC-BY-NC-4.0": (
        "CC-BY-4.0",
        "Attribution 4",
        "Attribution-NonCommercial 4",
        _NON_COMMERCIAL_CLAUSE,
    ),
    "CC-BY-NC-SA-4.0": (
        "CC-BY-SA-4.0",
        "Attribution-ShareAlike",
        "Attribution-NonCommercial-ShareAlike",
        _NON_COMMERCIAL_CLAUSE,
    ),
    "CC-BY-ND-4.0": (
        "CC-BY-4.0",
        "Attribution 4",
        "Attribution-NoDerivatives 4",
        _NO_DERIVATIVES_CLAUSE,
    ),
}

FULL_TEXTS: tuple[tuple[str, str], ...] = (
    *((spdx, _text(spdx)) for spdx in _LICENSE_NAMES if spdx not in _VARIANTS),
    *(
        (
            spdx,
            f"{re.sub(base_name, name, _text(base_spdx), flags=re.IGNORECASE)} {clause}",
        )
        for spdx, (base_spdx, base_name, name, clause) in _VARIANTS.items()
    ),
    # Include earlier versions so that they are not misclassified as later ones.
    *((spdx, _text(spdx)) for spdx in ("GPL-1.0", "LGPL-2.0", "MPL-1.1")),
    # LGPL-3.0 only adds permissions to the GPL, so one file often contains both texts.
    ("LGPL-3.0", f"{_text('LGPL-3.0')} {_text('GPL-3.0')}"),
)
