"""Default license texts and notices used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. `family` is its category, such as permissive or copyleft."""

    license: str
    family: str
    text: str


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
"""
_MIT_TERMS = """
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at
"""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

# Maps each short license identifier to its published name and version.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Maps Creative Commons condition codes to their license family and full name.
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}

DEFAULT_TEMPLATES = (
    Template("MIT", "permissive", "Released under the MIT License."),
    Template("MIT", "permissive", "Licensed under the MIT License."),
    Template("MIT", "permissive", _MIT),
    Template("MIT", "permissive", _MIT + _MIT_TERMS),
    Template("ISC", "permissive", _ISC),
    Template("BSD", "permissive", _BSD),
    Template(
        "Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0."
    ),
    Template("Apache-2.0", "permissive", _APACHE),
    Template(
        "Unlicense",
        "permissive",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("MPL-2.0", "copyleft", _MOZILLA),
    *(
        Template(license_id, "copyleft", notice.format(name=name, version=version))
        for license_id, (name, version) in _GNU_LICENSES.items()
        for notice in (
            "This work is licensed under the {name}, version {version}.",
            _GNU,
        )
    ),
    *(
        Template(f"CC-{conditions}-4.0", family, notice)
        for conditions, (family, name) in _CREATIVE_COMMONS.items()
        for notice in (
            f"Licensed under CC {conditions} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
    ),
    Template("All-Rights-Reserved", "restricted", "All rights reserved."),
)
