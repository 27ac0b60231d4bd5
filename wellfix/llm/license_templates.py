"""License notice templates, and synthetic labelled paragraphs generated from them."""

import random
import re
from collections.abc import Iterator
from itertools import chain

NONE = "none"
UNKNOWN = "unknown"
RESERVED = "all-rights-reserved"

# Common names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "apache": [
        "Apache License",
        "Apache Licence",
        "Apache Software License",
        "Apache-2.0",
    ],
    "bsd": [
        "BSD License",
        "BSD Licence",
        "BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "gpl": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "mit": ["MIT License", "MIT Licence", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL-1.1", "MPL-2.0"],
    "public-domain": ["CC0", "Creative Commons Zero", "Unlicense"],
    RESERVED: [],
}

# Opening sentences of the standard notices for each license family.
NOTICES = {
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met."
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
    RESERVED: [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
}

_NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]
_VERSIONS = [
    "",
    "",
    "",
    " 4.0",
    " 3.0",
    " 1.0",
    ", version 3",
    ", Version 2.0",
    " v2 or later",
    " 4.0 International",
]
_COPYRIGHT_TEMPLATES = [
    "",
    "",
    "",
    "Copyright (c) {}.",
    "Copyright {}. All rights reserved.",
]

# Licenses outside the known families, custom license terms, and hard negatives that only resemble a notice.
_UNKNOWN_LICENSE_NAMES = [
    "{} License",
    "{} Licence",
    "{} Public License",
    "{} Software License",
    "{} {} License",
    "{}-1.0",
]
_UNKNOWN_LICENSE_TERMS = [
    "You may not copy, modify or redistribute this work without the written permission of the author.",
    "This software is licensed for personal and non-commercial use only.",
    "Use is subject to the terms of the end user license agreement.",
    "Permission to use, copy and distribute this document is granted provided that this notice is kept.",
]
_NON_LICENSE_TEXTS = [
    "She studied at MIT and now works for the Mozilla Foundation.",
    "The Apache lived in the south, and the gnu lives in Africa.",
    "He had to renew his fishing license in the spring.",
    "A licence is needed to sell alcohol to the general public.",
    "Version 2.0 of the software was released under great pressure, and 3.0 is due in 4 weeks.",
    "All seats are reserved, and the rights of passengers are protected by law.",
    "The doctor is licensed to practise in this state.",
    "This work is creative, and the commons are open to the public.",
    "You can find a copy of the source code and the documentation in the library.",
    "The letter was sent by the board, with a cc to the author.",
    "The domain of this function is the set of terms that are free.",
    "The server runs Apache on BSD, and the file is available for use.",
]
_STOP_WORDS = "a an and are as at be by for from in is it not of on or that the this to under was with you 0 1 2 3 4"

# Placeholder for any out-of-vocabulary word.
RARE_WORD = "zzz"


def templates(family: str) -> list[str]:
    """Return a family's names and notices. A paragraph must contain one of them to count as a notice of that family."""
    return LICENSE_NAMES.get(family, []) + NOTICES.get(family, [])


def _negative_fragments() -> list[str]:
    """Return unigrams from notices, and unigrams and bigrams from license names, that identify no license alone."""
    names = [
        re.findall(r"\w+", name)
        for name in [*chain.from_iterable(LICENSE_NAMES.values()), *NOTICES[RESERVED]]
    ]
    words = re.findall(
        r"\w+",
        " ".join(
            [
                *_NOTICE_TEMPLATES,
                *_UNKNOWN_LICENSE_TERMS,
                *chain.from_iterable(NOTICES.values()),
            ]
        ),
    )
    ngrams = (
        " ".join(name[start : start + size])
        for name in names
        for size in (1, 2)
        for start in range(len(name))
    )
    return sorted({*words, *ngrams} - set(map(" ".join, names)))


def generate_labelled_paragraphs(
    per_class: int, seed: int
) -> Iterator[tuple[str, str]]:
    """Yield `per_class` random (paragraph, label) pairs per family, 4x as many for `unknown` and 12x for `none`."""
    rng = random.Random(seed)
    stop_words = _STOP_WORDS.split()
    fragments = _negative_fragments()

    def make_filler() -> str:
        """Generate filler text that is not a notice but may contain fragments of one."""
        length = rng.choice([0, 0, 5, 30, 200])
        words = rng.choices(stop_words + [RARE_WORD] * len(stop_words), k=length)
        distractors = rng.choices(fragments, k=rng.choice([0, 0, 1, 2, 4]))
        return f" {RARE_WORD} ".join(
            [
                " ".join(words),
                *distractors,
                *rng.sample(_NON_LICENSE_TEXTS, rng.choice([0, 0, 0, 1])),
            ]
        )

    def make_notice(names: list[str], sentences: list[str]) -> str:
        if sentences and (not names or rng.random() < 0.3):
            words = rng.choice(sentences).split()
            return " ".join(
                word for word in words if len(words) < 10 or rng.random() > 0.1
            )
        return rng.choice(_NOTICE_TEMPLATES).format(
            rng.choice(names) + rng.choice(_VERSIONS)
        )

    unknown_names = [name.replace("{}", RARE_WORD) for name in _UNKNOWN_LICENSE_NAMES]
    for _ in range(per_class):
        for family, names in [*LICENSE_NAMES.items(), *[(UNKNOWN, unknown_names)] * 4]:
            sentences = (
                _UNKNOWN_LICENSE_TERMS if family == UNKNOWN else NOTICES.get(family, [])
            )
            copyright_line = rng.choice(_COPYRIGHT_TEMPLATES).format(RARE_WORD)
            yield f"{make_filler()} {copyright_line} {make_notice(names, sentences)} {make_filler()}", family
        for _ in range(12):
            yield f"{make_filler()} {' '.join(rng.sample(_NON_LICENSE_TEXTS, rng.choice([0, 0, 1, 2])))} {make_filler()}", NONE
