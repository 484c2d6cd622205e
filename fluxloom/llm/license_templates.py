"""Default templates for licence scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a licence, identified by its SPDX id where available.

    ``terms`` is ``permissive``, ``copyleft`` or ``restricted``. A match must contain every phrase
    in ``required`` word for word; these distinguish licences with nearly identical wording.
    """

    license: str
    terms: str
    text: str
    required: tuple[str, ...] = ()


# Prefixes and licence names used to build one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)
_LICENSE_NAMES = (
    ("MIT", "permissive", "the MIT License"),
    ("ISC", "permissive", "the ISC License"),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    ("Apache-2.0", "permissive", "the Apache License, Version 2.0"),
    ("CC0-1.0", "permissive", "CC0 1.0"),
    ("CC-BY-4.0", "permissive", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "copyleft", "CC BY-SA 4.0"),
    ("MPL-2.0", "copyleft", "the Mozilla Public License, version 2.0"),
    ("GPL-2.0", "copyleft", "the GNU General Public License, version 2"),
    ("GPL-3.0", "copyleft", "the GNU General Public License, version 3"),
    ("LGPL-3.0", "copyleft", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "copyleft", "the GNU Affero General Public License, version 3"),
    ("CC-BY-NC-4.0", "restricted", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "restricted", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "restricted", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "restricted", "CC BY-NC-ND 4.0"),
)

# Abbreviation formats for GNU licences, and full names of the Creative Commons elements.
_GNU_SHORT_NAMES = ("{} v{}", "{}v{}", "{} version {}")
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Common filler words in notices, in addition to the template vocabulary.
FILLER_WORDS = frozenset("""
    accompanying according also attached called clause contained described expressly found full here
    herein included known named open other provisions said sec section see stated worldwide
    """.split())

# The standard wording of the grants and file headers.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License,
or (at your option) any later version.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _name_variants(license_id: str, name: str) -> list[tuple[str, tuple[str, ...]]]:
    """Return the name variants of a licence, each paired with its required phrases."""
    title, separator, version = name.removeprefix("the ").partition(" License")
    variants = [(name, (title + separator, *version.split()[-1:]))]
    family, *elements = license_id.split("-")
    if family.endswith("GPL"):
        short_names = [fmt.format(family, elements[0][0]) for fmt in _GNU_SHORT_NAMES]
        variants += [(f"the GNU {short}", (short,)) for short in short_names]
    elif family == "CC":
        long_name = " ".join(_CC_ELEMENTS.get(element, element) for element in elements)
        variants += [
            (
                f"a Creative Commons {long_name} International License",
                (f"Commons {long_name}",),
            )
        ]
    elif family in ("Apache", "MPL"):
        variants += [(f"the {license_id} License", (license_id,))]
    return variants


def _spdx_tag(license_id: str, terms: str) -> LicenseTemplate:
    tag = f"SPDX-License-Identifier: {license_id}"
    return LicenseTemplate(license_id, terms, tag, (tag,))


def _gnu_header(license_id: str, variant: str, version: int) -> LicenseTemplate:
    required = (f"GNU {variant}", f"version {version}")
    return LicenseTemplate(
        license_id, "copyleft", _GNU.format(variant, version), required
    )


TEMPLATES = (
    *(
        LicenseTemplate(license_id, terms, f"{prefix} {name}", required)
        for license_id, terms, canonical_name in _LICENSE_NAMES
        for name, required in _name_variants(license_id, canonical_name)
        for prefix in _NOTICE_PREFIXES
    ),
    *(_spdx_tag(license_id, terms) for license_id, terms, _ in _LICENSE_NAMES),
    _spdx_tag("Unlicense", "permissive"),
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_2),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", _BSD_2 + _BSD_THIRD_CLAUSE, ("endorse",)
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE, ("Apache",)),
    LicenseTemplate("Unlicense", "permissive", _UNLICENSE, ("public domain",)),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA, ("Mozilla",)),
    _gnu_header("GPL-2.0", "General", 2),
    _gnu_header("GPL-3.0", "General", 3),
    _gnu_header("LGPL-3.0", "Lesser General", 3),
    _gnu_header("AGPL-3.0", "Affero General", 3),
    LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved"),
)
