"""Default license names and standard notices used as templates for license scanning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The four license families that are always reported, keyed by identifying phrase.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Additional license phrases, which also require an exact match.
OTHER_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "spdx license identifier apache": "apache",
    "spdx license identifier gpl": "gpl",
    "spdx license identifier mit": "mit",
}

_GNU_NOTICE_TEMPLATE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} Public "
    "License as published by the Free Software Foundation"
)

# Openings of standard notices as (label, anchor, text). Notices are often edited, so they are
# fuzzy-matched; the anchor words distinguish each one from similar notices.
NOTICES = (
    ("agpl", "gnu affero general", _GNU_NOTICE_TEMPLATE.format("GNU Affero General")),
    (
        "apache",
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "www.apache.org/licenses",
    ),
    (
        "bsd",
        "source and binary",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("gpl", "gnu general public", _GNU_NOTICE_TEMPLATE.format("GNU General")),
    (
        "isc",
        "or without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    ("lgpl", "gnu lesser general", _GNU_NOTICE_TEMPLATE.format("GNU Lesser General")),
    (
        "mit",
        "free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    (
        "mpl",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``label``, ``anchor`` (null for phrases) and ``text``."""
    phrases = [
        (label, None, text) for text, label in (BASE_PHRASES | OTHER_PHRASES).items()
    ]
    rows = [
        F.struct(*[F.lit(value).cast("string") for value in template])
        for template in (*phrases, *NOTICES)
    ]
    templates_df = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    return templates_df.toDF("label", "anchor", "text")
