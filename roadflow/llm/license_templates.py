"""Templates of common licence notices, used for licence detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice, or a distinctive excerpt of a longer licence, and its ``label``."""

    label: str
    text: str


# Phrases that identify a licence wherever their words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# GNU licence labels, mapped to the qualifier in each licence's name.
_GNU_VARIANTS = {"gpl": "", "lgpl": "Lesser ", "agpl": "Affero "}

# Creative Commons licence abbreviations, mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard notices and opening grant clauses of widely used public licences.
_NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "epl",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",
    ),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
    ),
    (
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    *[
        (label, notice.format(f"GNU {variant}General Public License"))
        for label, variant in _GNU_VARIANTS.items()
        for notice in (
            "Licensed under the {}",
            "is free software: you can redistribute it and/or modify it under the terms of the {} "
            "as published by the Free Software Foundation",
        )
    ],
    *[
        (f"cc-{short_name.lower()}", notice)
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for notice in (
            f"Licensed under CC {short_name}",
            f"Creative Commons {full_name} License",
        )
    ],
]

TEMPLATES = tuple(LicenseTemplate(*notice) for notice in _NOTICES)
