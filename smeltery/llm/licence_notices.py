"""Reference licence notices, used to train the classifier and to confirm its predictions."""

from __future__ import annotations

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence family's names, SPDX identifiers and excerpts from its standard text."""

    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()

    def notices(self) -> list[str]:
        statements = [
            template.format(name)
            for name in self.names
            for template in STATEMENT_TEMPLATES
        ]
        return [
            *statements,
            *(f"SPDX-License-Identifier: {name}" for name in self.identifiers),
            *self.passages,
        ]


# Common phrasings for declaring a licence by name.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Available under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "License: {}",
)

FAMILIES = {
    "mit": LicenceFamily(
        ("MIT License", "MIT Licence", "MIT"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ),
    ),
    "apache": LicenceFamily(
        ("Apache License, Version 2.0", "Apache License", "Apache 2.0"),
        ("Apache-2.0",),
        (
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        ),
    ),
    "bsd": LicenceFamily(
        ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License"),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license",
        ),
    ),
    "isc": LicenceFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ),
    ),
    "gpl": LicenceFamily(
        (
            "GNU General Public License, version 3",
            "GNU General Public License",
            "GNU GPL",
            "GPLv2",
            "GPLv3",
        ),
        ("GPL-2.0", "GPL-3.0"),
        (
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        ),
    ),
    "lgpl": LicenceFamily(
        (
            "GNU Lesser General Public License, version 3",
            "GNU Lesser General Public License",
            "GNU LGPL",
            "LGPLv3",
        ),
        ("LGPL-2.1", "LGPL-3.0"),
        (
            "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        ),
    ),
    "agpl": LicenceFamily(
        (
            "GNU Affero General Public License, version 3",
            "GNU Affero General Public License",
            "GNU AGPL",
            "AGPLv3",
        ),
        ("AGPL-3.0",),
        (
            "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        ),
    ),
    "mpl": LicenceFamily(
        ("Mozilla Public License, version 2.0", "Mozilla Public License", "MPL 2.0"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "cc-by": LicenceFamily(
        ("CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0"), ("CC-BY-4.0",)
    ),
    "cc-by-sa": LicenceFamily(
        ("CC BY-SA 4.0", "CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 4.0"),
        ("CC-BY-SA-4.0",),
    ),
    "cc-by-nd": LicenceFamily(
        (
            "CC BY-ND 4.0",
            "CC BY-ND 3.0",
            "Creative Commons Attribution-NoDerivatives 4.0",
        ),
        ("CC-BY-ND-4.0",),
    ),
    "cc-by-nc": LicenceFamily(
        (
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 3.0",
            "Creative Commons Attribution-NonCommercial 4.0",
        ),
        ("CC-BY-NC-4.0",),
    ),
    "public-domain": LicenceFamily(
        ("CC0 1.0", "Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
    "proprietary": LicenceFamily(
        passages=(
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced without prior written permission.",
            "Unauthorized copying of this file is strictly prohibited.",
        )
    ),
}

# Training examples for the "unknown" class: licences outside ``FAMILIES``, and ordinary text with licence vocabulary.
HARD_NEGATIVES = LicenceFamily(
    (
        "Artistic License, Version 2.0",
        "Boost Software License",
        "Eclipse Public License",
        "European Union Public Licence",
        "Open Font License, version 1.1",
        "GNU Free Documentation License, version 1.3",
        "Open Government Licence 3.0",
        "same terms",
    ),
    ("Zlib", "EPL-2.0", "BSL-1.0"),
    (
        "A driving license is required by law.",
        "She studied at MIT and was released from her contract.",
        "The Apache server was updated to version 2.0.",
        "The general public may use this work.",
        "All seats are reserved, and all of us have rights.",
        "Permission is granted free of charge to any person with a ticket.",
        "The software was released under pressure.",
        "The domain is open to the public.",
    ),
)
