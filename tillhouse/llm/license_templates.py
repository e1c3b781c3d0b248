"""Templates for detecting licenses by their names and standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text pattern that identifies the license `label`.

    Phrases in braces are required and must match word for word. Other words may be missing or
    shifted, within the scan's tolerances. `certainty` is the score of a full match.
    """

    label: str
    wording: str
    certainty: float = 1.0


def make_mention_template(label: str, license_name: str) -> LicenseTemplate:
    """Build a name-only template with lower certainty, since a mentioned license may not apply."""
    return LicenseTemplate(label, f"{{{license_name}}}", certainty=0.5)


FAMILY_NAMES = (
    make_mention_template("mit", "MIT License"),
    make_mention_template("apache", "Apache License"),
    make_mention_template("gpl", "General Public License"),
)

# Maps SPDX identifier prefixes to license labels.
_SPDX_IDENTIFIERS = {
    "MIT": "mit",
    "Apache": "apache",
    "GPL": "gpl",
    "LGPL": "lgpl",
    "AGPL": "agpl",
    "BSD": "bsd",
    "MPL": "mpl",
    "EPL": "epl",
    "ISC": "isc",
    "CC0": "cc0",
    "Unlicense": "unlicense",
}

# Creative Commons license conditions (abbreviation to full name) and versions.
_CC_CONDITIONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _make_gnu_notice_template(
    label: str, software_type: str, license_name: str
) -> LicenseTemplate:
    return LicenseTemplate(
        label,
        f"This {software_type} is {{free software}}: you can redistribute it and/or modify it under the "
        f"terms of the {{{license_name}}} as published by the Free Software Foundation",
    )


NOTICES = (
    LicenseTemplate("mit", "Released {under the MIT} License"),
    LicenseTemplate("mit", "Licensed {under the MIT} License"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "{without restriction}, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate("apache", "Licensed under the {Apache} License, {Version 2.0}"),
    LicenseTemplate("apache", "{www.apache.org/licenses/LICENSE-2.0}"),
    LicenseTemplate("gpl", "licensed under the {GNU General Public} License, version"),
    _make_gnu_notice_template("gpl", "program", "GNU General Public"),
    _make_gnu_notice_template("lgpl", "library", "GNU Lesser General Public"),
    _make_gnu_notice_template("agpl", "program", "GNU Affero General Public"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the {Mozilla Public} License, v. 2.0. "
        "If a copy of the MPL was not distributed with this file",
    ),
    LicenseTemplate(
        "epl",
        "This program and the accompanying materials are made available under the terms of the "
        "{Eclipse Public} License",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = (
    *FAMILY_NAMES,
    make_mention_template("lgpl", "Lesser General Public License"),
    make_mention_template("agpl", "Affero General Public License"),
    make_mention_template("mpl", "Mozilla Public License"),
    make_mention_template("bsd", "BSD License"),
    make_mention_template("cc0", "CC0 1.0"),
    *NOTICES,
    *(
        LicenseTemplate(label, f"{{SPDX-License-Identifier: {prefix}}}")
        for prefix, label in _SPDX_IDENTIFIERS.items()
    ),
    *(
        LicenseTemplate(f"cc-{abbreviation}", f"{{{name} {version}}}")
        for abbreviation, full_name in _CC_CONDITIONS.items()
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
        for version in _CC_VERSIONS
    ),
)
