"""Licence name and notice templates used for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a licence. A match must contain all ``key_phrases`` verbatim.

    If no key phrases are given, the full text is the key phrase. Matching ignores case and punctuation.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Plain names of the three most common licences.
PLAIN_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Additional names, abbreviations and SPDX identifiers.
OTHER_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("agpl", "SPDX-License-Identifier: AGPL"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("bsd", "BSD License"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl", "GNU GPL"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("isc", "ISC License"),
    Template("lgpl", "Lesser General Public License"),
    Template("lgpl", "SPDX-License-Identifier: LGPL"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
    Template("mpl", "SPDX-License-Identifier: MPL"),
    Template("reserved", "All rights reserved"),
)

# Standard notice text of public licences, used to identify a licence that is not mentioned by name.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License "
        "is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
        "implied. See the License for the specific language governing permissions and limitations",
        ("required by applicable law", "without warranties or conditions"),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version",
        ("redistribute it", "GNU General Public"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: Redistributions of source code must retain the "
        "above copyright notice, this list of conditions and the following disclaimer",
        ("redistribution and use", "permitted provided that"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies",
        ("permission to use", "without fee is hereby granted"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
        "a compiled binary, for any purpose, commercial or non-commercial, and by any means",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = (*PLAIN_NAMES, *OTHER_NAMES, *NOTICES)
