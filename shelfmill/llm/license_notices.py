"""Templates and phrases for detecting common license notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice and its label. Notices in the same ``family`` are so similar that only the best match counts."""

    label: str
    family: str
    text: str


# Phrases that determine a label whenever their words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names and opening clauses of public licenses, in their official wording.
TEMPLATES = (
    Template("mit", "mit", "under the MIT License"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template("apache-2", "apache", "Licensed under the Apache License, Version 2.0"),
    Template("apache-2", "apache", "apache.org/licenses/LICENSE-2.0"),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mpl-2", "mpl", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("gpl", "gnu", "GNU General Public License"),
    Template("gpl-2", "gnu", "GNU General Public License, version 2"),
    Template("gpl-3", "gnu", "GNU General Public License, version 3"),
    Template(
        "gpl-2",
        "gnu",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    Template(
        "gpl-3",
        "gnu",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    Template("lgpl", "gnu", "GNU Lesser General Public License"),
    Template("agpl", "gnu", "GNU Affero General Public License"),
    Template("cc-by", "cc", "CC BY 4.0"),
    Template("cc-by", "cc", "Creative Commons Attribution 4.0 International"),
    Template("cc-by-sa", "cc", "CC BY-SA"),
    Template("cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "cc", "CC BY-ND"),
    Template("cc-by-nd", "cc", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-nc", "cc", "CC BY-NC"),
    Template("cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "reserved", "All rights reserved"),
)
