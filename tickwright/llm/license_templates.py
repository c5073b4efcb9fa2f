"""Short notices and standard headers for common public licenses, keyed by SPDX ID."""

# Not a license grant: applies only when the text names no license.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages however caused and on any theory of liability.
"""
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software. The Software is provided "as is", without warranty of any kind, express or implied.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" basis, without
    warranties or conditions of any kind, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.
"""
_GNU = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version. This program is distributed in the hope that it will be
    useful, but without any warranty. See the {name} for more details.
"""


def _build_notices(*names: str) -> tuple[str, ...]:
    prefixes = (
        "",
        "Licensed under the ",
        "Released under the ",
        "This work is licensed under ",
    )
    return tuple(prefix + name for name in names for prefix in prefixes)


def _build_gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return *_build_notices(f"{name}, version {version}"), _GNU.format(
        name=name, version=version
    )


# Creative Commons license names by code, and jurisdiction labels by version.
_CC_LICENSE_TYPES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

_LICENSE_TEXTS = {
    "MIT": (*_build_notices("MIT License"), _MIT),
    "Apache-1.1": _build_notices("Apache Software License, Version 1.1"),
    "Apache-2.0": (*_build_notices("Apache License, Version 2.0"), _APACHE),
    "BSD-2-Clause": (
        *_build_notices("BSD 2-Clause License"),
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        *_build_notices("BSD 3-Clause License"),
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    "ISC": (*_build_notices("ISC License"), _ISC),
    "BSL-1.0": _build_notices("Boost Software License, Version 1.0"),
    "PSF-2.0": _build_notices("Python Software Foundation License Version 2"),
    "EPL-1.0": _build_notices("Eclipse Public License - v 1.0"),
    "EPL-2.0": _build_notices("Eclipse Public License - v 2.0"),
    "MPL-1.1": _build_notices("Mozilla Public License, Version 1.1"),
    "MPL-2.0": (*_build_notices("Mozilla Public License, Version 2.0"), _MOZILLA),
    "GPL-1.0": _build_gnu_templates("GNU General Public License", "1"),
    "GPL-2.0": _build_gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_templates("GNU General Public License", "3"),
    "LGPL-2.0": _build_gnu_templates("GNU Library General Public License", "2"),
    "LGPL-2.1": _build_gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_templates("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _build_gnu_templates("GNU Affero General Public License", "3"),
    "GFDL-1.2": _build_notices("GNU Free Documentation License, Version 1.2"),
    "GFDL-1.3": _build_notices("GNU Free Documentation License, Version 1.3"),
    **{
        f"CC-{code}-{version}": _build_notices(
            f"CC {code} {version}",
            f"Creative Commons {terms} {version} {scope} License",
        )
        for code, terms in _CC_LICENSE_TYPES.items()
        for version, scope in _CC_VERSIONS.items()
    },
    "CC0-1.0": _build_notices(
        "CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

TEMPLATES = {
    **{
        name: (*texts, f"SPDX-License-Identifier: {name}")
        for name, texts in _LICENSE_TEXTS.items()
    },
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}
