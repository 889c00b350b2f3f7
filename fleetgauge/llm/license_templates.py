"""Templates for common licence notices. Braces mark the phrases that a notice must contain."""

import re
from typing import NamedTuple

# After lowercasing A-Z, words consist of digits, a-z and non-ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


class Template(NamedTuple):
    """One variant of the notice text for the licence identified by ``label``."""

    label: str
    text: str

    def words(self) -> list[str]:
        """Return all words in the notice."""
        return _words(self.text)

    def key_phrases(self) -> list[range]:
        """Return the range of word positions for each required phrase."""
        phrases = [
            range(
                len(_words(self.text[: match.start()])),
                len(_words(self.text[: match.end()])),
            )
            for match in re.finditer(r"\{[^{}]*\}", self.text)
        ]
        if not phrases or not all(phrases):
            raise ValueError(
                f"A template of {self.label} needs key phrases with words in braces."
            )
        return phrases


# Short references to a licence by name.
MENTIONS = (
    Template("mit", "{under the MIT License}"),
    Template("apache-2", "{Apache License, Version 2}"),
    Template("cc-by-nc", "{CC BY-NC}"),
)

# Opening text of standard licence notices, licence names and SPDX tags.
NOTICES = (
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), {to deal in the Software'
        " without restriction}",
    ),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    Template("apache-2", "http://www.{apache.org/licenses/LICENSE-2.0}"),
    Template("gpl-2", "licensed under the {GNU General Public License, version 2}"),
    Template("gpl-3", "licensed under the {GNU General Public License, version 3}"),
    Template(
        "gpl-2",
        "under the terms of the {GNU General Public License} as published by the"
        " {Free Software Foundation; either version 2} of the License",
    ),
    Template(
        "gpl-3",
        "under the terms of the {GNU General Public License} as published by the"
        " {Free Software Foundation, either version 3} of the License",
    ),
    Template("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    Template("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    Template("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    Template("agpl", "under the terms of the {GNU Affero General Public License}"),
    Template("mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification,"
        " {are permitted provided that} the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or {distribute this software for any purpose with"
        " or without fee} is hereby granted",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
    Template("cc0", "{CC0 1.0} Universal"),
    Template("cc-by", "{CC BY 4.0}"),
    Template("cc-by", "{Creative Commons Attribution 4.0} International"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = (*MENTIONS, *NOTICES)


def _words(text: str) -> list[str]:
    return re.findall(f"[^{SEPARATORS}]+", text.encode().lower().decode())
