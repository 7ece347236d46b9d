"""Default notice templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseNotice:
    """The standard text of a license notice and the key phrases that a file must match word for word."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Maps license names to labels. A match anywhere in a file assigns the label.
LICENSE_NAMES = {
    "GNU General Public License": "gpl",
    "Apache License": "apache",
    "CC BY": "cc-by",
    "MIT License": "mit",
}

# One-line declarations and the opening text of standard headers, labeled by lowercase SPDX identifier.
NOTICES = (
    LicenseNotice(
        "agpl-3.0",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation,"
        " either version 3 of the License",
        ("Affero General Public License", "version 3"),
    ),
    LicenseNotice(
        "all-rights-reserved", "All rights reserved.", ("All rights reserved",)
    ),
    LicenseNotice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "Version 2"),
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        ("source and binary forms", "permitted provided"),
    ),
    LicenseNotice("cc-by-4.0", "Licensed under CC BY 4.0", ("CC BY 4.0",)),
    LicenseNotice(
        "cc-by-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    LicenseNotice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("CC BY-NC",)),
    LicenseNotice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("CC BY-SA",)),
    LicenseNotice(
        "cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)
    ),
    *(
        LicenseNotice(
            f"gpl-{version}.0",
            text,
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
        for text in (
            f"licensed under the GNU General Public License, version {version}",
            "under the terms of the GNU General Public License as published by the Free Software Foundation,"
            f" either version {version} of the License",
        )
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("purpose with or without fee", "hereby granted"),
    ),
    LicenseNotice(
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        ("Lesser General Public License",),
    ),
    LicenseNotice("mit", "Released under the MIT License", ("MIT License",)),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
        ("free of charge", "obtaining a copy"),
    ),
    LicenseNotice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
