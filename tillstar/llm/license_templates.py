"""Default templates for license detection, labeled with their SPDX identifiers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text variant. Matches must contain all `required` words, which distinguish it from similar licenses."""

    license: str
    text: str
    required: str = ""


# Common names for each license in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}
NOTICE_VERBS = ("Licensed", "Released", "Distributed")

# Words that a notice can omit from a license name without changing which license it refers to.
_OPTIONAL_WORDS = (
    "a",
    "the",
    "GNU",
    "International",
    "License",
    "License,",
    "Version",
    "version",
)

# Standard headers and grants, as published by the license stewards.
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
    " as published by the Free Software Foundation, either version {version} of the License, or (at your option)"
    " any later version."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met: Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)
HEADERS = (
    LicenseTemplate(
        "AGPL-3.0", _GNU_HEADER.format(kind="Affero General", version="3"), "Affero 3"
    ),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
        "Apache 2.0",
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_TERMS),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written permission.",
        "endorse promote",
    ),
    LicenseTemplate(
        "GPL-2.0", _GNU_HEADER.format(kind="General", version="2"), "General 2"
    ),
    LicenseTemplate(
        "GPL-3.0", _GNU_HEADER.format(kind="General", version="3"), "General 3"
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "LGPL-2.1",
        _GNU_HEADER.format(kind="Lesser General", version="2.1"),
        "Lesser 2.1",
    ),
    LicenseTemplate(
        "LGPL-3.0", _GNU_HEADER.format(kind="Lesser General", version="3"), "Lesser 3"
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at",
        "Mozilla 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
)

NOTICES = tuple(
    LicenseTemplate(
        license_id,
        f"{verb} under {name}",
        " ".join(word for word in name.split() if word not in _OPTIONAL_WORDS),
    )
    for license_id, names in LICENSE_NAMES.items()
    for name in names
    for verb in NOTICE_VERBS
)
TAGS = tuple(
    LicenseTemplate(tag, f"SPDX-License-Identifier: {tag}", f"SPDX {tag}")
    for tag in LICENSE_NAMES
)

TEMPLATES = HEADERS + NOTICES + TAGS
