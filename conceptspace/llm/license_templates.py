"""Text templates for detecting common licenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

MIN_NOTICE_SIMILARITY = 0.7

# Short phrases that identify a license, mapped to its label. These must match word for word.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by 4.0": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution 4.0": "cc-by",
    "cc0 1.0 universal": "cc0",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license version 2": "mpl-2",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2": "apache-2",
    "spdx license identifier gpl 2": "gpl-2",
    "spdx license identifier gpl 3": "gpl-3",
    "spdx license identifier bsd 2": "bsd-2",
    "spdx license identifier bsd 3": "bsd-3",
    "all rights reserved": "all-rights-reserved",
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Each license's standard notice or opening grant. Fuzzy-matched because small edits are common.
LICENSE_NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "apache-2": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "gpl-2": _GNU_NOTICE.format("General", 2),
    "gpl-3": _GNU_NOTICE.format("General", 3),
    "lgpl": _GNU_NOTICE.format("Lesser General", 3),
    "agpl-3": _GNU_NOTICE.format("Affero General", 3),
    "bsd-2": _BSD_CLAUSES,
    "bsd-3": (
        f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "mpl-2": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by "
        "any means."
    ),
}


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in phrases and notices as ``(template, label, text, min_similarity)`` rows.

    The ``template`` name is the phrase itself for phrases and ``"<label> notice"`` for notices.
    """
    rows = [(phrase, label, phrase, 1.0) for phrase, label in LICENSE_PHRASES.items()]
    rows += [
        (f"{label} notice", label, text, MIN_NOTICE_SIMILARITY)
        for label, text in LICENSE_NOTICES.items()
    ]
    inline_table = inline(array(*(struct(*map(lit, row)) for row in rows)))
    column_names = ("template", "label", "text", "min_similarity")
    return spark.range(0, 1, numPartitions=1).select(inline_table.alias(*column_names))
