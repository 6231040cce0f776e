"""Default templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text pattern. ``text`` is fuzzy-matched, but every key phrase must appear verbatim.

    A template with no key phrases requires an exact match of its full word sequence. A match is discarded if it
    overlaps an ``excluded`` phrase, or if ``needs`` names a label that has no match in the same document.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    excluded: tuple[str, ...] = ()
    needs: str | None = None


PHRASE_TEMPLATES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

# A match on this tag expands to every license in the SPDX expression that follows it.
SPDX_TEMPLATE = LicenseTemplate("spdx", "SPDX-License-Identifier")

# Standard notices and opening grants of common licenses, labelled with their lowercase SPDX identifiers.
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer."
)
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the"
    " Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_LICENSES = (
    ("gpl-1.0", "General Public License", "1"),
    ("gpl-2.0", "General Public License", "2"),
    ("gpl-3.0", "General Public License", "3"),
    ("lgpl-2.0", "Library General Public License", "2"),
    ("lgpl-2.1", "Lesser General Public License", "2.1"),
    ("lgpl-3.0", "Lesser General Public License", "3"),
    ("agpl-3.0", "Affero General Public License", "3"),
)
# Excluded as false positives: other licenses use these phrases to contrast with or allow relicensing to a GNU license.
_GNU_MENTIONS = (
    "ordinary GNU",
    "means either the GNU",
    "2.0, the GNU Lesser",
    "2.1, the GNU Affero",
)
_VERSIONED_NAMES = (
    ("gfdl", "GNU Free Documentation License, Version", ("1.1", "1.2", "1.3")),
    ("mpl", "Mozilla Public License Version", ("1.0", "1.1", "2.0")),
    ("artistic", "Artistic License", ("1.0", "2.0")),
)
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nd", "Attribution-NoDerivs"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivs"),
)
NOTICE_TEMPLATES = (
    SPDX_TEMPLATE,
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("mit-0", "MIT No Attribution"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate("apache-2.0", "Apache License 2.0"),
    LicenseTemplate(
        "apache-2.0", "under the Apache License, Version 2.0", ("apache", "2.0")
    ),
    LicenseTemplate("bsd", _BSD_GRANT, ("source and binary forms", "are permitted")),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
        ("endorse or promote",),
        needs="bsd",
    ),
    LicenseTemplate(
        "artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the"
        " Copyright Holder maintains some semblance of artistic control over the development of the package",
        ("artistic control",),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "epl-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " 2.0",
        ("eclipse public license", "2.0"),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "under the Boost Software License, Version 1.0",
        ("boost software license",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    *(
        LicenseTemplate(f"{code}-{version}", f"{name} {version}")
        for code, name, versions in _VERSIONED_NAMES
        for version in versions
    ),
    *(
        LicenseTemplate(label, f"GNU {name}, version {version}", (), _GNU_MENTIONS)
        for label, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            label,
            _GNU_NOTICE.format(name=name, version=version),
            (f"GNU {name}", f"version {version}"),
        )
        for label, name, version in _GNU_LICENSES
    ),
    *dict.fromkeys(
        LicenseTemplate(f"cc-{code}-{version}", f"{alias} {version}")
        for code, name in _CREATIVE_COMMONS
        for alias in (f"CC {code}", f"Creative Commons {name}")
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
    # Creative Commons restrictions (SA, ND, NC) must be detected even when no version is given.
    *(
        LicenseTemplate(
            f"cc-{code}",
            f"CC {code}",
            (),
            tuple(f"CC {code} {suffix}" for suffix in ("sa", "nd", *"1234")),
        )
        for code in dict(_CREATIVE_COMMONS[1:])
    ),
)
