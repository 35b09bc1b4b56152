"""Licenses of one family are told apart."""

from lakeside.llm import licenses
from lakeside.llm.license_texts import TEMPLATES

CC = "This work is licensed under a Creative Commons {} International License."
GNU = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public
License as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later
version. This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
THIRD = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
CASES = [
    ("CC-BY-4.0", CC.format("Attribution 4.0")), ("CC-BY-SA-4.0", CC.format("Attribution-ShareAlike 4.0")),
    ("CC-BY-NC-4.0", CC.format("Attribution-NonCommercial 4.0")),
    ("CC-BY-ND-4.0", CC.format("Attribution-NoDerivatives 4.0")),
    ("CC-BY-NC-SA-4.0", CC.format("Attribution-NonCommercial-ShareAlike 4.0")),
    ("CC-BY-NC-ND-4.0", CC.format("Attribution-NonCommercial-NoDerivatives 4.0")),
    ("BSD-2-Clause", BSD), ("BSD-3-Clause", BSD + THIRD),
    *[(f"{name}-or-later", GNU.format(work, kind, version)) for work in ("program", "library", "file")
      for name, kind, version in [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                                  ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]],
]


def test_each_license_is_reported_under_its_own_name(spark):
    cases = CASES + TEMPLATES
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = sorted((r.doc, r.license) for r in licenses.find_licenses(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(cases)]
