"""Built-in text templates for common licenses, keyed by SPDX identifier where one exists."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.frames import create_local_df

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

# Maps each license to its grant text or file header, and to the one-line notices that refer to it.
_LICENSE_TEMPLATES = {
    "All-Rights-Reserved": ["All rights reserved."],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "Apache License, Version 2.0",
        "Apache License 2.0",
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS, "BSD 2-Clause License"],
    "BSD-3-Clause": [_BSD_CONDITIONS + _BSD_ENDORSEMENT, "BSD 3-Clause License"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "the ISC License",
    ],
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
        above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
        "the MIT License",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
        "Mozilla Public License Version 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "Zlib": [
        """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions"""
    ],
}

# GNU license titles and versions, and Creative Commons license elements.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSE_CODES = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license`` and ``text`` columns. A license can have multiple templates."""
    templates = [
        (license_id, text)
        for license_id, texts in _LICENSE_TEMPLATES.items()
        for text in texts
    ]
    templates += [*_generate_gnu_templates(), *_generate_cc_templates()]
    spdx_ids = sorted(
        {license_id for license_id, _ in templates} - {"All-Rights-Reserved"}
    )
    spdx_tags = [
        (license_id, f"License-Identifier: {license_id}") for license_id in spdx_ids
    ]
    return create_local_df(spark, templates + spdx_tags, "license string, text string")


def _generate_gnu_templates() -> Iterator[tuple[str, str]]:
    for family, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            name = f"{family}-{float(version)}"
            yield name, f"{title}, version {version}"
            yield name, f"{title} as published by the Free Software Foundation, either version {version} of the License"


def _generate_cc_templates() -> Iterator[tuple[str, str]]:
    for code in _CC_LICENSE_CODES:
        title = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        for version in ("3.0", "4.0"):
            yield f"CC-{code}-{version}", f"CC {code} {version}"
            yield f"CC-{code}-{version}", f"Creative Commons {title} {version}"
