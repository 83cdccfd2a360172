"""Text templates used to detect licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text to match, and the label of the license it identifies."""

    label: str
    text: str
    min_score: float = 1.0
    """Minimum fraction of the template's words that a span must match. At 1, they must be consecutive."""


# Short phrases that explicitly name a license.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)

# Additional license names and SPDX identifiers.
LICENSE_NAMES = (
    LicenseTemplate("agpl-3", "GNU Affero General Public License"),
    LicenseTemplate("apache-2", "SPDX license identifier Apache-2.0"),
    LicenseTemplate("bsd", "SPDX license identifier BSD"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-2", "SPDX license identifier GPL-2.0"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("gpl-3", "SPDX license identifier GPL-3.0"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "SPDX license identifier MIT"),
    LicenseTemplate("mpl-2", "Mozilla Public License Version 2.0"),
    LicenseTemplate("proprietary", "All rights reserved"),
)

# Grant clauses from the standard license notices, fuzzy-matched to tolerate minor rewording.
LICENSE_NOTICES = (
    LicenseTemplate(
        "apache-2",
        """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at
    """,
        0.8,
    ),
    LicenseTemplate(
        "bsd",
        """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.
    """,
        0.8,
    ),
    LicenseTemplate(
        "gpl",
        """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation
    """,
        0.8,
    ),
    LicenseTemplate(
        "isc",
        """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
        0.8,
    ),
    LicenseTemplate(
        "mit",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software
    """,
        0.8,
    ),
    LicenseTemplate(
        "mpl-2",
        """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at
    """,
        0.8,
    ),
    LicenseTemplate(
        "unlicense",
        """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software
    """,
        0.8,
    ),
)

KNOWN_LICENSES = (*BASE_PHRASES, *LICENSE_NAMES, *LICENSE_NOTICES)
