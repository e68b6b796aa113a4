"""The usual headers of source files, unaltered and wrapped as they are in files."""

import pytest

from pushboard.llm import licenses

HEADERS = {
    "lgpl": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "agpl": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "mpl": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "apache": """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal""",
}


@pytest.fixture(scope="module")
def model():
    return licenses.learn([f"the {word} was seen near the old town on that day" for word in ("cat", "car", "ship", "king", "tree", "band", "film", "road")])


def _families(spark, texts, model):
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    return sorted((row["doc_id"], row["family"]) for row in found.collect())


def test_headers_of_source_files(spark, model):
    found = _families(spark, [f"An older note.\n\n{header}\n\nThe end." for header in HEADERS.values()], model)
    assert {at: family for at, family in found if family != licenses.UNKNOWN} == dict(enumerate(HEADERS))


def test_names_in_identifier_lines(spark, model):
    names = [(family, name) for family, names in licenses.SPDX_NAMES.items() for name in names.split()]
    found = _families(spark, [f"// SPDX-License-Identifier: {name}\nint x;" for _, name in names], model)
    assert found == [(at, family) for at, (family, _) in enumerate(names)]


def test_short_lines_stay_apart(spark, model):
    assert _families(spark, ["Licensed under the MIT License\nLicensed under CC BY 4.0", None, ""], model) == [(0, "cc-by"), (0, "mit")]


def test_an_empty_table_has_no_notices(spark, model):
    assert _families(spark, ["x"][:0] or [None], model) == []
