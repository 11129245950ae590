"""Licence headers as they stand in files, and credentials in very long texts."""

import time

from pyspark.sql import functions as F

from spindle.llm import licenses, secrets

HEADERS = {
    "BSD": """ * Copyright (c) 2020, The Authors. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "GPL-3.0": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.""",
    "LGPL": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "Apache-2.0": """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal""",
}
PROSE = ["The committee met in the old town hall and talked about\nthe new bridge until late at night",
         "Under the terms of the contract, the software is delivered in version 2 of the plan.",
         "She gave the general public a tour of the foundation, free of charge."]


def test_wrapped_headers_are_found_and_prose_is_not(spark):
    texts = [*HEADERS.values(), *PROSE * 20, HEADERS["MIT"].replace("\n", " ") + "\n" + "Licensed under CC BY-SA 4.0",
             PROSE[0] + "\nReleased under the BSD License"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, paragraph string")
    got = sorted((r["doc_id"], r["family"]) for r in licenses.find_licenses(docs).collect())
    last = len(texts) - 1
    assert got == [*enumerate(HEADERS), (last - 1, "CC-BY-SA"), (last - 1, "MIT"), (last, "BSD")]


def test_every_paragraph_counts_in_training(spark, monkeypatch):
    counted = []
    calibrate = licenses.LicenseClassifier.calibrate
    monkeypatch.setattr(licenses.LicenseClassifier, "calibrate", lambda self, plain, templates: (
        counted.append(plain.agg(F.sum("_count")).first()[0]), calibrate(self, plain, templates)))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(PROSE[1]).alias("text"))
    assert licenses.find_licenses(docs).count() == 0
    assert counted == [3000]


def test_a_long_text_full_of_hashes_takes_seconds(spark):
    # Hashes made up for this test.
    text = " ".join(f"{i:032x} zz-{i:020d}" for i in range(60_000))
    start = time.monotonic()
    row = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["n_hex"] >= 60_000
    assert time.monotonic() - start < 60


def test_overlaps_match_brute_force():
    spans = [("hex", 5, 9), ("assign", 2, 30), ("access", 40, 41)]
    overlaps = secrets.overlap_test(spans)
    for a in range(50):
        for b in range(a + 1, 51):
            assert overlaps(a, b) == any(x < b and a < y for _, x, y in spans)
    assert not secrets.overlap_test([])(0, 5)
