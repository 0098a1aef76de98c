"""Text templates for the notices and names of common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license ``wording`` with key phrases in square brackets.

    If there are no brackets, the entire wording is one key phrase.
    """

    label: str
    wording: str


# The shortest common references to three licenses. These must match word for word.
PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Standard notices, opening clauses and short names of public licenses.
NOTICES = (
    LicenseTemplate(
        "agpl-3",
        "under the terms of the [GNU Affero General Public License] as published by the Free "
        "Software Foundation, either [version 3] of the License",
    ),
    LicenseTemplate("agpl-3", "GNU Affero General Public License, version 3"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2].0",
    ),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in [source and binary forms], with or without modification, [are "
        "permitted] provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseTemplate("gpl-2", "under the [GNU General Public License], [version 2]"),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseTemplate("gpl-3", "under the [GNU General Public License], [version 3]"),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with "
        "or without fee] is hereby granted, provided that the above copyright notice",
    ),
    LicenseTemplate("lgpl", "under the [GNU Lesser General Public License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "[without restriction]",
    ),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)

TEMPLATES = PHRASES + NOTICES
