"""Templates for common licence notices, labelled with their SPDX identifiers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a licence notice. ``essentials`` lists the phrases that a match must contain verbatim."""

    license: str
    wording: str
    essentials: tuple[str, ...]


# The opening grants of the MIT, ISC and BSD licences, the additional clause in BSD-3-Clause, and the
# standard file headers recommended by the Apache, Mozilla and GNU licences.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def _build_gnu_templates(
    spdx_id: str, name: str, version: str
) -> list[LicenseTemplate]:
    required_phrases = (name, f"version {version}")
    return [
        LicenseTemplate(
            f"{spdx_id}-only",
            f"Licensed under the {name}, version {version}.",
            required_phrases,
        ),
        LicenseTemplate(
            f"{spdx_id}-or-later",
            _GNU_HEADER.format(name=name, version=version),
            required_phrases,
        ),
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[LicenseTemplate]:
    full_notice = f"Licensed under a Creative Commons {name} 4.0 International License."
    return [
        LicenseTemplate(
            f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.", (f"CC {code} 4.0",)
        ),
        LicenseTemplate(
            f"CC-{code}-4.0", full_notice, (f"Creative Commons {name} 4.0",)
        ),
    ]


TEMPLATES = (
    LicenseTemplate(
        "MIT", "Released under the MIT License.", ("under the MIT License",)
    ),
    LicenseTemplate(
        "MIT",
        _MIT_GRANT,
        ("hereby granted, free of charge", "permission notice shall be included"),
    ),
    LicenseTemplate(
        "ISC", _ISC_GRANT, ("with or without fee", "permission notice appear")
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_GRANT, ("source and binary forms",)),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
        ("source and binary forms", "endorse or promote"),
    ),
    LicenseTemplate(
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0.",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, ("Apache License", "2.0")),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, ("Mozilla Public License", "2.0")),
    *(
        template
        for gnu_license in _GNU_LICENSES
        for template in _build_gnu_templates(*gnu_license)
    ),
    *(
        template
        for cc_license in _CREATIVE_COMMONS
        for template in _build_creative_commons_templates(*cc_license)
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "All rights reserved.",
        ("All rights reserved",),
    ),
)
