"""Default templates for license scanning: license names and sentences from their standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license template that matches blocks containing at least `min_percent` of the distinct words in `text`.

    If `is_phrase` is set, the exact word sequence must also appear.
    """

    label: str
    text: str
    min_percent: int = 80
    is_phrase: bool = False


def phrase_template(label: str, text: str) -> Template:
    """Create an exact-phrase template, for text too short to identify by word overlap alone."""
    return Template(label, text, 100, True)


CORE_NAMES = (
    phrase_template("mit", "MIT License"),
    phrase_template("apache", "Apache License"),
    phrase_template("gpl", "General Public License"),
)

OTHER_NAMES = (
    phrase_template("agpl", "Affero General Public License"),
    phrase_template("lgpl", "Lesser General Public License"),
    phrase_template("mpl", "Mozilla Public License"),
    phrase_template("epl", "Eclipse Public License"),
    phrase_template("bsd", "BSD License"),
    phrase_template("cc0", "CC0 1.0"),
    phrase_template("cc-by", "CC BY 4.0"),
    phrase_template("cc-by-sa", "CC BY-SA"),
    phrase_template("cc-by-nc", "CC BY-NC"),
    phrase_template("cc-by-nd", "CC BY-ND"),
    phrase_template("all-rights-reserved", "All rights reserved"),
    phrase_template("mit", "SPDX-License-Identifier: MIT"),
    phrase_template("apache", "SPDX-License-Identifier: Apache"),
    phrase_template("gpl", "SPDX-License-Identifier: GPL"),
    phrase_template("bsd", "SPDX-License-Identifier: BSD"),
)

NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        95,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        90,
    ),
    Template(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial license",
        100,
    ),
    Template(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike license",
        100,
    ),
)

TEMPLATES = (*CORE_NAMES, *OTHER_NAMES, *NOTICES)
