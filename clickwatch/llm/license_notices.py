"""The notices by which licences are recognised, in the words that the licences themselves use."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """Phrases of a licence, which must follow each other with at most ``gap`` other words in between."""

    label: str
    phrases: tuple[str, ...]
    gap: int = 0
    base: bool = False


#: Names of licences in plain words; every place counts.
NAMES = (
    Notice("mit", ("mit license",), base=True),
    Notice("apache", ("apache license",), base=True),
    Notice("gpl", ("general public license",), base=True),
)

#: Licence texts, by phrases that all their copies have.
TEXTS = (
    Notice("mit", ("permission is hereby granted free of charge to any person obtaining a copy", "to deal in the software without restriction", "the above copyright notice and this permission notice shall be included"), 40),
    Notice("isc", ("permission to use copy modify", "distribute this software for any purpose with or without fee is hereby granted"), 2),
    Notice("bsd-2-clause", ("redistribution and use in source and binary forms with or without modification are permitted", "redistributions in binary form must reproduce the above copyright notice"), 40),
    Notice(
        "bsd-3-clause",
        ("redistribution and use in source and binary forms with or without modification are permitted", "redistributions in binary form must reproduce the above copyright notice", "contributors may be used to endorse or promote products"),
        40,
    ),
    Notice("bsl-1.0", ("boost software license", "1 0"), 2),
    Notice("unlicense", ("this is free and unencumbered software released into the public domain",)),
    Notice("zlib", ("altered source versions must be plainly marked as such and must not be misrepresented as being the original software",)),
    Notice("cc0-1.0", ("cc0 1 0",)),
)

#: Licences that are cited by name and version: label, names, versions.
VERSIONED = (
    ("apache", ("apache license",), ("2.0", "1.1")),
    ("gpl", ("gnu general public license", "gnu gpl"), ("3", "3.0", "2", "2.0")),
    ("lgpl", ("lesser general public license", "library general public license", "gnu lgpl"), ("3", "3.0", "2.1", "2", "2.0")),
    ("agpl", ("affero general public license", "gnu agpl"), ("3", "3.0")),
    ("mpl", ("mozilla public license",), ("2.0", "1.1", "1.0")),
    ("epl", ("eclipse public license",), ("2.0", "1.0")),
)
CREATIVE_COMMONS = {"by": "attribution", "nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
CC_KINDS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
#: Licences that files name in a line ``SPDX-License-Identifier``.
SPDX = (
    "mit isc unlicense zlib 0bsd bsd-2-clause bsd-3-clause bsl-1.0 apache-2.0 gpl-2.0 gpl-3.0 lgpl-2.1 lgpl-3.0 agpl-3.0 mpl-1.1 mpl-2.0 "
    "epl-1.0 epl-2.0 cc0-1.0 cc-by-4.0 cc-by-sa-4.0 cc-by-nc-4.0 cc-by-nc-sa-4.0"
).split()


def _words(text: str) -> str:
    return text.replace("-", " ").replace(".", " ")


def _versioned() -> list[Notice]:
    out = []
    for label, names, versions in VERSIONED:
        for name in names:
            if label != "apache" and label != "gpl":  # the plain names above already say these
                out.append(Notice(label, (name,)))
            for version in versions:
                full = f"{label}-{version}" if "." in version else f"{label}-{version}.0"
                # "as published by the Free Software Foundation, either version 3 of the License"
                out += [Notice(full, (name, f"{v} {_words(version)}"), 9) for v in ("version", "v")]
                out.append(Notice(full, (name, f"v{_words(version)}"), 1))
    for kind in CC_KINDS:
        spoken = " ".join(CREATIVE_COMMONS[k] for k in kind.split("-"))
        for name in (f"cc {_words(kind)}", f"creative commons {spoken}"):
            out.append(Notice(f"cc-{kind}", (name,)))
            out += [Notice(f"cc-{kind}-{v}", (name, _words(v)), 1) for v in ("4.0", "3.0", "2.5", "2.0", "1.0")]
    return out


NOTICES = NAMES + TEXTS + tuple(_versioned()) + tuple(Notice(i, ("spdx license identifier", _words(i))) for i in SPDX)
