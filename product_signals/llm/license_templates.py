"""Phrases and templates for licence detection: licence names, short statements and standard notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text template. Licences in one ``family`` are nearly identical, so a statement gets only the best match."""

    label: str
    family: str
    text: str


# Licence names that match wherever their words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_NOTICE_FORMATS = (
    "under the {name}",
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation",
)

_GNU_VERSIONS = ("", "v2", "v3")
_SHORT_GNU_NOTICE_FORMATS = (
    "under {name}",
    "under the {name}",
    "GNU {name}",
    "License: {name}",
    "{name} license",
)

# Licences whose SPDX identifier starts with their label, e.g. Apache-2.0 and GPL-3.0-only.
_SPDX_LABELS = (
    "agpl",
    "apache",
    "bsd",
    "cc0",
    "epl",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
)

_CREATIVE_COMMONS_NAMES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICE_FORMATS = (
    "CC {code}",
    "Creative Commons {name}",
    "creativecommons.org/licenses/{code}",
)

TEMPLATES = (
    *(
        LicenseTemplate(label, "gnu", notice_format.format(name=name))
        for label, name in _GNU_NAMES.items()
        for notice_format in _GNU_NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(
            f"cc-{code}", "creative commons", notice_format.format(code=code, name=name)
        )
        for code, name in _CREATIVE_COMMONS_NAMES.items()
        for notice_format in _CREATIVE_COMMONS_NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(label, "gnu", notice_format.format(name=label + version))
        for label in _GNU_NAMES
        for version in _GNU_VERSIONS
        for notice_format in _SHORT_GNU_NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(
            label,
            "gnu" if label in _GNU_NAMES else label,
            f"SPDX-License-Identifier: {label}",
        )
        for label in _SPDX_LABELS
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate("apache", "apache", "under the Apache License, Version 2.0"),
    LicenseTemplate(
        "apache",
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("epl", "epl", "the Eclipse Public License"),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "all-rights-reserved", "all rights reserved", "All rights reserved"
    ),
)
