"""Default notice templates for the licence scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and the key phrases that any matching text must contain verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that identify a licence family in any context, mapped to their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _build_gnu_templates(label: str, name: str, version: str) -> list[Template]:
    key_phrases = (name, f"version {version}")
    notice = (
        f"under the terms of the {name} as published by the Free Software Foundation, "
        f"either version {version} of the License"
    )
    return [
        Template(label, f"{name}, version {version}", key_phrases),
        Template(label, notice, key_phrases),
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[Template]:
    return [
        Template(
            f"cc-{code}-{version}",
            f"{publisher} {terms} {version}",
            (f"{terms} {version}",),
        )
        for publisher, terms in (("", f"CC {code}"), ("Creative Commons", name))
        for version in ("2.0", "2.5", "3.0", "4.0")
    ]


def _build_spdx_template(identifier: str) -> Template:
    tag = f"SPDX-License-Identifier: {identifier}"
    return Template(identifier.lower(), tag, (tag,))


# Prefixes of SPDX identifiers in file headers; these also cover "BSD-3-Clause" and "GPL-2.0-only".
_SPDX_IDENTIFIERS = (
    "AGPL-3.0 Apache-2.0 BSD BSL-1.0 CC0-1.0 EPL-2.0 GFDL GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 "
    "MIT MPL-2.0 Unlicense Zlib"
).split()

# Names and standard notices of common licences, using the official wording.
TEMPLATES = (
    *_build_gnu_templates("gpl-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("gpl-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("agpl-3.0", "GNU Affero General Public License", "3"),
    *_build_creative_commons_templates("by", "Attribution"),
    *_build_creative_commons_templates("by-sa", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("by-nd", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("by-nc", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "by-nc-sa", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0",)),
    Template("gfdl", "GNU Free Documentation License", ("Free Documentation",)),
    Template("apache-2.0", "Apache License, Version 2.0", ("Apache License", "2.0")),
    Template(
        "mpl-2.0", "Mozilla Public License, v. 2.0", ("Mozilla Public License", "2.0")
    ),
    Template(
        "epl-2.0", "Eclipse Public License v. 2.0", ("Eclipse Public License", "2.0")
    ),
    Template(
        "bsl-1.0", "Boost Software License, Version 1.0", ("Boost Software License",)
    ),
    Template("mit", "under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose", "with or without fee"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
        ("including commercial applications", "redistribute it freely"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
    *map(_build_spdx_template, _SPDX_IDENTIFIERS),
)
