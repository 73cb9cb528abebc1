"""Default phrases and templates for license detection."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice text and the label assigned to documents that contain it. Matching ignores case and punctuation."""

    label: str
    text: str


# Phrases that require an exact word-for-word match.
PHRASES = (
    Notice("cc-by", "CC BY"),
    Notice("gpl", "General Public License"),
    Notice("reserved", "All rights reserved"),
)

# The usual names of common public licenses, and distinctive sentences from their standard texts or headers.
TEMPLATES = (
    Notice("agpl", "GNU Affero General Public License"),
    Notice("apache-2.0", "Apache License, Version 2.0"),
    Notice("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Notice(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    Notice("bsd", "BSD License"),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Notice("cc-by", "Creative Commons Attribution"),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-nc-nd", "CC BY-NC-ND"),
    Notice("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    Notice("cc-by-nc-sa", "CC BY-NC-SA"),
    Notice("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc0", "CC0 1.0"),
    Notice(
        "cc0", "has waived all copyright and related or neighboring rights to this work"
    ),
    Notice("gfdl", "GNU Free Documentation License"),
    Notice("gpl", "SPDX-License-Identifier: GPL"),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Notice("gpl-2.0", "General Public License, version 2"),
    Notice("gpl-3.0", "General Public License, version 3"),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("mit", "MIT License"),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Notice("mpl", "Mozilla Public License"),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
