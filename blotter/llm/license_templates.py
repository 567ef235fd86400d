"""License notice templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice's `text` and the `key_phrases` required for a match (by default, the whole text)."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The names of four license families. Each matches wherever its words appear consecutively.
BASE_PHRASES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Standard notice wording, used to identify versions, restrictions and licenses that aren't mentioned by name.
NOTICES = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    *(
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
            f"Foundation, either {version} of the License, or (at your option) any later version",
            (name, version),
        )
        for label, name, version in (
            ("gpl-2.0", "GNU General Public License", "version 2"),
            ("gpl-3.0", "GNU General Public License", "version 3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
            ("lgpl-3.0", "GNU Lesser General Public License", "version 3"),
            ("agpl-3.0", "GNU Affero General Public License", "version 3"),
        )
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "permitted provided"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution License",
        ("Creative Commons Attribution",),
    ),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Template("all-rights-reserved", "All rights reserved"),
)
