"""License notice templates used to train the classifier and confirm its predictions."""

from itertools import chain
from typing import NamedTuple

UNKNOWN = "unknown"

# Common names and SPDX identifiers for each license family.
NAMES = {
    "MIT": ["the MIT License", "the MIT Licence", "the Expat License", "MIT"],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache-2.0",
    ],
    "BSD": [
        "the BSD 3-Clause License",
        "the BSD License",
        "a BSD-style license",
        "BSD-2-Clause",
    ],
    "MPL": ["the Mozilla Public License 2.0", "the MPL", "MPL-2.0"],
    "GPL": [
        "the GNU General Public License, version 3",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPLv3",
        "LGPL-2.1",
    ],
    "AGPL": [
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPLv3",
        "AGPL-3.0",
    ],
    "CC-BY": ["a Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-SA": [
        "a Creative Commons Attribution-ShareAlike 4.0 License",
        "CC BY-SA 4.0",
    ],
    "CC-BY-ND": [
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
        "CC BY-ND 4.0",
    ],
    "CC-BY-NC": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ],
    "public-domain": [
        "the Creative Commons Zero waiver",
        "the Unlicense",
        "CC0",
        "CC0 1.0",
    ],
}

GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This project is distributed under the terms of {}.",
    "The text is available under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

GNU_KINDS = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}

# Excerpts from license texts and their standard notices.
PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    **{
        family: [
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {kind} Public License as published by the Free Software Foundation"
        ]
        for family, kind in GNU_KINDS.items()
    },
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}

# Copyright statements that often precede a grant in the same paragraph without changing its family.
COPYRIGHT_PREFIXES = [
    "",
    "Copyright (c) the authors. ",
    "Copyright the contributors. All rights reserved. ",
]

# Synthetic negatives that share vocabulary with notices but grant none of the licenses above.
OTHER_NAMES = [
    "the Artistic License",
    "a commercial license",
    "the Eclipse Public License 2.0",
]
MENTION_TEMPLATES = [
    "What is the difference between {} and other licenses?",
    "They wrote about {}.",
]
HARD_NEGATIVES = [
    "They studied at MIT and then worked on free software.",
    "The Apache web server was updated to version 2.0.",
    "You need a license to drive, and the general public has the right to know.",
    "All seats are reserved, and the rights of passengers are protected.",
    "The film was released under a different title.",
    "Mozilla published a new version of its browser for BSD and GNU systems.",
    "The commons is a creative place for work in any domain.",
    "Permission to build was granted, subject to the following conditions.",
    "The source code of this program is in the file.",
]


class TrainingExample(NamedTuple):
    family: str
    text: str


def templates() -> list[TrainingExample]:
    """Return all notice templates, labeled by license family."""
    grants = [
        TrainingExample(family, grant.format(name))
        for family, names in NAMES.items()
        for name in names
        for grant in GRANT_TEMPLATES
    ]
    return grants + [
        TrainingExample(family, text)
        for family, texts in PASSAGES.items()
        for text in texts
    ]


def build_training_examples() -> list[TrainingExample]:
    """Return every template with each copyright prefix, plus negatives labeled ``unknown``."""
    notices = [
        TrainingExample(family, prefix + text)
        for family, text in templates()
        for prefix in COPYRIGHT_PREFIXES
    ]
    unsupported_grants = [
        grant.format(name) for name in OTHER_NAMES for grant in GRANT_TEMPLATES
    ]
    mentions = [
        text.format(name)
        for name in chain(*NAMES.values())
        for text in MENTION_TEMPLATES
    ]
    return notices + [
        TrainingExample(UNKNOWN, text)
        for text in unsupported_grants + mentions + HARD_NEGATIVES
    ]
