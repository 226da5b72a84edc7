"""Text templates for detecting common licences. Licence ids follow the SPDX list."""

from typing import NamedTuple


class Template(NamedTuple):
    licence: str
    family: str
    text: str


# Licence families, ordered from most to least restrictive.
FAMILIES = ("proprietary", "restricted", "copyleft", "permissive", "public-domain")

# Format strings for one-line licence notices.
NOTICES = (
    "{name}",
    "License: {name}",
    "Licensed under {name}",
    "Licensed under the {name}",
    "Released under {name}",
    "Released under the {name}",
    "Distributed under the {name}",
    "Distributed under the terms of the {name}",
    "Text is available under the {name}",
    "This work is licensed under {name}",
    "This work is licensed under a {name}",
    "This work is licensed under the {name}",
    "This project is licensed under the {name}",
)

# Single-version licences: id, family and common names.
SINGLE_LICENCES = (
    ("Apache-2.0", "permissive", ("Apache License, Version 2.0", "Apache License 2.0")),
    ("BSD-2-Clause", "permissive", ("BSD 2-Clause License",)),
    ("BSD-3-Clause", "permissive", ("BSD 3-Clause License",)),
    (
        "CC0-1.0",
        "public-domain",
        ("CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ),
    ("ISC", "permissive", ("ISC License",)),
    ("MIT", "permissive", ("MIT License",)),
    (
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    ),
)

# The GNU licences: abbreviation, name and versions.
GNU_LICENCES = (
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
)
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)

# The Creative Commons licences: abbreviation, name and family. Each exists in every version below.
CREATIVE_COMMONS_LICENCES = (
    ("BY", "Attribution", "permissive"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
)
CREATIVE_COMMONS_VERSIONS = (("3.0", "Unported"), ("4.0", "International"))

# The distinguishing sentence or paragraph from each licence's text or standard header.
PASSAGES = (
    Template("All-Rights-Reserved", "proprietary", "All rights reserved."),
    Template(
        "Apache-2.0",
        "permissive",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "BSD-2-Clause",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    Template(
        "BSD-3-Clause",
        "permissive",
        "Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written "
        "permission.",
    ),
    Template(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    Template(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def standard_templates() -> list[Template]:
    """Build the default templates: passages, GNU headers, notices for every name, and SPDX tags."""
    templates = list(PASSAGES)
    named_licences = list(SINGLE_LICENCES)
    for abbrev, name, versions in GNU_LICENCES:
        for version in versions:
            licence = f"{abbrev}-{float(version)}"
            names = f"{name}, version {version}", f"{name} v{float(version)}"
            named_licences.append((licence, "copyleft", names))
            header = GNU_HEADER.format(name=name, version=version)
            templates.append(Template(licence, "copyleft", header))
    for abbrev, name, family in CREATIVE_COMMONS_LICENCES:
        for version, scope in CREATIVE_COMMONS_VERSIONS:
            names = (
                f"CC {abbrev} {version}",
                f"Creative Commons {name} {version} {scope} License",
            )
            named_licences.append((f"CC-{abbrev}-{version}", family, names))
    for licence, family, names in named_licences:
        texts = [notice.format(name=name) for name in names for notice in NOTICES]
        texts.append(f"SPDX-License-Identifier: {licence}")
        templates += [Template(licence, family, text) for text in texts]
    return templates
