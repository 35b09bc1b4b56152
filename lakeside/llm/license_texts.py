"""Wording of common licenses and license notices, by SPDX identifier. Names of owners and years are left out.

What stands in brackets names the license or its version: a text must have exactly these words.
"""

#: All notices of this family have one wording, so each needs its own entry to be told from the others.
_GNU = """This {work} is free software; you can redistribute it and/or modify it under the terms of the [GNU {kind}
General Public License] as published by the Free Software Foundation; either [version {version} of] the License, or (at
your option) any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}
General Public License for more details."""
_GNU_KINDS = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library", "2"), ("LGPL-2.1", "Lesser", "2.1"),
              ("LGPL-3.0", "Lesser", "3"), ("AGPL-3.0", "Affero", "3")]
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_CC_KINDS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_NOTICES = [("GPL-1.0", "GNU General Public License", "1"), ("GPL-2.0", "GNU General Public License", "2"),
            ("GPL-3.0", "GNU General Public License", "3"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
            ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3"),
            ("EPL-1.0", "Eclipse Public License", "1.0"), ("EPL-2.0", "Eclipse Public License", "2.0"),
            ("MPL-1.1", "Mozilla Public License", "1.1"), ("MPL-2.0", "Mozilla Public License", "2.0")]

TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the [MIT] License."),
    *[(name, f"Licensed under the [{words}] license.") for name, words in
      [("MIT", "MIT"), ("Zlib", "zlib"), ("ISC", "ISC"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause")]],
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""),
    ("Apache-2.0", "Licensed under the [Apache] License, Version [2.0]."),
    ("Apache-2.0", """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""),
    *[(name, f"{start} under the [{words}], version [{version}].") for name, words, version in _NOTICES
      for start in ("This work is licensed", "Licensed")],
    *[(f"{name}-or-later", _GNU.format(work=work, kind=kind, version=version))
      for work in ("program", "library") for name, kind, version in _GNU_KINDS],
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + """ Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *[(f"CC-{short}-4.0", f"Licensed under [CC {short} 4.0].") for short in _CC_KINDS],
    *[(f"CC-{short}-{version}", f"This work is licensed under a [Creative Commons {long} {version}] {region} License.")
      for short, long in _CC_KINDS.items() for version, region in (("4.0", "International"), ("3.0", "Unported"))],
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]
