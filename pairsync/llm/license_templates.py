"""Phrases and templates used to detect license notices."""

# Phrases matched as consecutive words anywhere in a document, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Public license names and distinctive sentences from their standard notices, keyed by label. Licenses whose notices
# differ by only a word or two are listed by name only, since a short template must match in full.
LICENSE_TEMPLATES = {
    "agpl": ("GNU Affero General Public License", "SPDX-License-Identifier: AGPL"),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache",
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    "bsd": (
        "BSD 2-Clause",
        "BSD 3-Clause",
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": (
        "CC0 1.0",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "gpl": ("GNU General Public License", "SPDX-License-Identifier: GPL"),
    "isc": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "lgpl": ("GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"),
    "mit": (
        "the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "mpl": (
        "Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
    ),
}
