"""Licences are found in the usual headers of source files, wrapped and inside comments."""

from __future__ import annotations

import textwrap

from clickback.llm import licenses

GNU = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
       "the Free Software Foundation{} either version {} of the License, or (at your option) any later version.\n\n"
       "This {} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
       "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} Public License for more details.")
HEADERS = {
    "GPL-3.0-or-later": GNU.format("program", ":", "General", ",", "3", "program", "General"),
    "GPL-2.0-or-later": GNU.format("program", ";", "General", ";", "2", "program", "General"),
    "LGPL-2.1-or-later": GNU.format("library", ";", "Lesser General", ";", "2.1", "library", "Lesser General"),
    "AGPL-3.0-or-later": GNU.format("program", ":", "Affero General", ",", "3", "program", "Affero General"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                  "with the License. You may obtain a copy of the License at",
}


def test_wrapped_headers(spark):
    rows = []
    for name, header in HEADERS.items():
        paragraphs = ["Copyright (C) 2020 Example Authors", *header.split("\n\n")]
        lines = "\n\n".join(textwrap.fill(p, 70) for p in paragraphs).split("\n")
        rows += [(f"{name} plain", "\n".join(lines)), (f"{name} hash", "\n".join(f"# {line}".rstrip() for line in lines)),
                 (f"{name} star", "/*\n" + "\n".join(f" * {line}".rstrip() for line in lines) + "\n */\nint x;")]
    found = licenses.recognise_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r["doc_id"]: r["licenses"] for r in found} == {name: [name.split()[0]] for name, _ in rows}
