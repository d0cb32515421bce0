"""Text templates for common licenses and license notices, by SPDX identifier.

Braces mark required phrases that distinguish similar templates. A match must contain each phrase without gaps.
Full license texts are loaded from `license_texts`. URLs vary between copies, so templates exclude them.
"""

import re
from importlib.resources import files

URL_PATTERN = re.compile(r"<?https?://\S+|\w+\.org/\S+")

LICENSE_TEXTS = {
    file.name.removesuffix(".txt"): " ".join(
        URL_PATTERN.sub("", file.read_text(encoding="utf-8")).split()
    )
    for file in sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    )
    if file.name.endswith(".txt")
}

# Maps a full license text to a prefix that is sufficient to identify it.
LICENSE_PREFIXES = {
    **{
        LICENSE_TEXTS[spdx_id]: LICENSE_TEXTS[spdx_id][
            : LICENSE_TEXTS[spdx_id].index(end_marker)
        ]
        for spdx_id, end_marker in (
            ("MIT", "THE SOFTWARE IS PROVIDED"),
            ("ISC", "THE SOFTWARE IS PROVIDED"),
            ("BSD-2-Clause", "THIS SOFTWARE IS PROVIDED"),
            ("BSD-3-Clause", "THIS SOFTWARE IS PROVIDED"),
            ("Unlicense", "In jurisdictions"),
            ("Zlib", "subject to the following"),
        )
    },
    LICENSE_TEXTS["Apache-2.0"]: "{Apache License Version 2.0}, {January 2004}",
    LICENSE_TEXTS["CC0-1.0"]: "Creative Commons Legal Code {CC0 1.0} Universal",
}

GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} as
    published by the Free Software Foundation, either {{version {version} of}} the License, or (at your option) any
    later version."""

GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", LICENSE_TEXTS["MIT"]),
    *((spdx_id, text) for spdx_id, text in LICENSE_TEXTS.items() if spdx_id != "MIT"),
    (
        "Apache-2.0",
        """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    (
        "CC0-1.0",
        """To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to
        this work.""",
    ),
    *(
        (spdx_id, GNU_HEADER.format(name=name, version=version))
        for spdx_id, (name, version) in GNU_LICENSES.items()
    ),
    *(
        (spdx_id, f"{verb} under {phrase}")
        for verb in ("licensed", "released")
        for spdx_id, phrase in (
            ("MIT", "the {MIT License}"),
            ("ISC", "the {ISC License}"),
            ("BSD-2-Clause", "the {BSD 2-Clause} License"),
            ("BSD-3-Clause", "the {BSD 3-Clause} License"),
            ("Apache-2.0", "the {Apache} License, Version {2.0}"),
            ("MPL-2.0", "the {Mozilla Public License}, Version {2.0}"),
            *(
                (spdx_id, f"the {{{name}}}, version {{{version}}}")
                for spdx_id, (name, version) in GNU_LICENSES.items()
            ),
            *(
                (f"CC-{code}-4.0", f"{{CC {code} 4.0}}")
                for code in CREATIVE_COMMONS_TERMS
            ),
            *(
                (
                    f"CC-{code}-4.0",
                    f"a Creative {{Commons {terms} 4.0}} International License",
                )
                for code, terms in CREATIVE_COMMONS_TERMS.items()
            ),
        )
    ),
    ("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
)
