"""Text templates for detecting common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class License:
    """A license's SPDX identifier, category and text templates. Matching any one template identifies the license."""

    name: str
    terms: str
    templates: tuple[str, ...]


def _gnu_license(name: str, title: str, version: str) -> License:
    header = (
        f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software "
        f"Foundation, either version {version} of the License, or (at your option) any later version."
    )
    return License(
        name, "copyleft", (f"{title}, version {version}", f"{title} v{version}", header)
    )


def _creative_commons_license(code: str, title: str, terms: str) -> License:
    return License(
        f"CC-{code}-4.0", terms, (f"CC {code} 4.0", f"Creative Commons {title} 4.0")
    )


# Templates are the standard short notices and the grant clauses of the published license texts.
LICENSES = (
    License(
        "MIT",
        "permissive",
        (
            "under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
        ),
    ),
    License(
        "Apache-2.0",
        "permissive",
        ("Apache License, Version 2.0", "under the Apache License 2.0"),
    ),
    License(
        "BSD-2-Clause",
        "permissive",
        (
            "BSD 2-Clause License",
            "in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
        ),
    ),
    License(
        "BSD-3-Clause",
        "permissive",
        (
            "BSD 3-Clause License",
            "nor the names of its contributors may be used to endorse or promote products derived from this software "
            "without specific prior written permission.",
        ),
    ),
    License(
        "ISC",
        "permissive",
        (
            "under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ),
    ),
    License(
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    ),
    _gnu_license("GPL-2.0", "GNU General Public License", "2"),
    _gnu_license("GPL-3.0", "GNU General Public License", "3"),
    _gnu_license("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    _gnu_license("LGPL-3.0", "GNU Lesser General Public License", "3"),
    _gnu_license("AGPL-3.0", "GNU Affero General Public License", "3"),
    _creative_commons_license("BY", "Attribution", "permissive"),
    _creative_commons_license("BY-SA", "Attribution-ShareAlike", "copyleft"),
    _creative_commons_license("BY-ND", "Attribution-NoDerivatives", "restricted"),
    _creative_commons_license("BY-NC", "Attribution-NonCommercial", "restricted"),
    _creative_commons_license(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    _creative_commons_license(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    License("CC0-1.0", "public-domain", ("CC0 1.0",)),
    License(
        "Unlicense",
        "public-domain",
        ("This is free and unencumbered software released into the public domain.",),
    ),
    License("LicenseRef-All-Rights-Reserved", "restricted", ("All rights reserved",)),
)
