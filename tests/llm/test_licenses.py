"""Every licence is found by its published wording."""

from __future__ import annotations

import pytest

from satscope.llm import licenses

MIT = '''Copyright (c) 2020 A. Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
'''
APACHE = '''# Copyright 2020 A. Holder
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
'''
BSD_2 = '''Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
'''
BSD_3 = '''3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
'''
ISC = '''Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
'''
MPL = '''  This Source Code Form is subject to the terms of the Mozilla Public
  License, v. 2.0. If a copy of the MPL was not distributed with this
  file, You can obtain one at http://mozilla.org/MPL/2.0/.
'''
GPL_2 = '''This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
'''
GPL_3 = '''This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
'''
LGPL_21 = '''This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
'''
GPL_2_ONLY = '''This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.
'''
COMMONS = "This work is licensed under a Creative Commons {} 4.0 International License."
CASES = [
    (MIT, "MIT", False),
    ("Released under the MIT License.", "MIT", False),
    (APACHE, "Apache-2.0", False),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0", False),
    (BSD_2, "BSD-2-Clause", False),
    (BSD_2 + BSD_3, "BSD-3-Clause", False),
    (ISC, "ISC", False),
    (MPL, "MPL-2.0", True),
    (GPL_2, "GPL-2.0-or-later", True),
    (GPL_3, "GPL-3.0-or-later", True),
    (GPL_3.replace("This program", "Copyright (C) 2020 A Holder\nExample"), "GPL-3.0-or-later", True),
    (LGPL_21.replace("Lesser", "Library").replace("2.1", "2"), "LGPL-2.0-or-later", True),
    (LGPL_21, "LGPL-2.1-or-later", True),
    (GPL_3.replace("General", "Lesser General"), "LGPL-3.0-or-later", True),
    (GPL_3.replace("General", "Affero General"), "AGPL-3.0-or-later", True),
    (GPL_2_ONLY, "GPL-2.0-only", True),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0-only", True),
    (GPL_2.replace("either version 2 of the License, or\n(at your option) any later version", "version 2.1").replace("General", "Lesser General"), "LGPL-2.1-only", True),
    ("Photos (Licensed under CC BY-SA 4.0).", "CC-BY-SA-4.0", True),
    (COMMONS.format("Attribution"), "CC-BY-4.0", False),
    (COMMONS.format("Attribution-ShareAlike"), "CC-BY-SA-4.0", True),
    (COMMONS.format("Attribution-NonCommercial"), "CC-BY-NC-4.0", True),
    (COMMONS.format("Attribution-NoDerivatives"), "CC-BY-ND-4.0", True),
    (COMMONS.format("Attribution-NonCommercial-ShareAlike"), "CC-BY-NC-SA-4.0", True),
    (COMMONS.format("Attribution-NonCommercial-NoDerivatives"), "CC-BY-NC-ND-4.0", True),
]


@pytest.fixture(scope="module")
def found(spark):
    texts = [text for text, _, _ in CASES] + ["Some words of a page.\n\n" + text + "\nMore words." for text, _, _ in CASES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: (r["licenses"], r["restricted"]) for r in licenses.scan_licenses(docs).collect()}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_published_wording_is_found(found, case):
    _, name, restricted = CASES[case]
    assert found[case] == found[case + len(CASES)] == ([name], restricted)


def test_other_texts_have_no_licence(spark):
    texts = [None, "", "This program is free software: take it.", "It was not released under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["licenses"] for r in licenses.scan_licenses(docs).collect()] == [[]] * len(texts)
