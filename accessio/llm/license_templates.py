"""Text templates for detecting references to and grants of common licenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accessio.operators.frames import stack

# Short notices and distinctive excerpts from the public license texts, keyed by SPDX identifier.
LICENSE_TEMPLATES = {
    "AGPL-3.0": ("GNU Affero General Public License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
    ),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "Free Software Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "Free Software Foundation, either version 3 of the License",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL-3.0": ("Lesser General Public License, version 3",),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MPL-2.0": (
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}


def create_standard_templates(spark: SparkSession) -> DataFrame:
    """Return ``LICENSE_TEMPLATES`` as a DataFrame with ``license`` and ``text`` columns."""
    rows = (
        {"license": spdx_id, "text": text}
        for spdx_id, texts in LICENSE_TEMPLATES.items()
        for text in texts
    )
    return spark.range(1, numPartitions=1).select(stack(rows))
