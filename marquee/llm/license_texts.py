"""Licence texts and notices to look for: (identifier, whether redistribution and commercial use are free, text)."""

from collections.abc import Iterator
from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

"""

ZERO_BSD = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

"""

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_TWO = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

"""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.

"""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Licences in ``full_licenses`` that tie redistribution to conditions on the source code.
COPYLEFT = ("GPL", "LGPL", "GFDL", "MPL")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def full_texts() -> Iterator[tuple[str, bool, str]]:
    """The licences stored as files, each also without the advice on its use that follows the terms."""
    for file in sorted(files(__package__).joinpath("full_licenses").iterdir(), key=lambda file: file.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        for version in {text, terms, terms + end}:
            yield name, not name.startswith(COPYLEFT), version


KNOWN_TEXTS = (
    *full_texts(),
    ("MIT", True, MIT),
    ("MIT", True, "The MIT License (MIT)\n\n" + MIT),
    ("MIT", True, "MIT License\n\n" + MIT),
    ("MIT", True, "Released under the MIT License."),
    ("MIT", True, "Licensed under the MIT License."),
    ("MIT", True, "This project is licensed under the MIT License."),
    ("ISC", True, ISC + ISC_DISCLAIMER),
    ("ISC", True, "ISC License\n\n" + ISC + ISC_DISCLAIMER),
    ("0BSD", True, ZERO_BSD + ISC_DISCLAIMER),
    ("BSD-2-Clause", True, BSD_TWO + BSD_DISCLAIMER),
    ("BSD-3-Clause", True, BSD_TWO + BSD_THIRD_CLAUSE + BSD_DISCLAIMER),
    ("Apache-2.0", True, "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", True, "This work is licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", False, "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", False, "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", False, "This work is licensed under the GNU General Public License, version 2."),
    ("CC0-1.0", True, "This work is licensed under CC0 1.0."),
    ("CC-BY-4.0", True, "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", True, "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", False, "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", False, "This work is licensed under CC BY-NC 4.0."),
)

#: Spellings and words that mean the same in a licence, in canonical (lower-case, unpunctuated) form.
EQUIVALENTS = (
    ("licence", "license"), ("licenced", "licensed"), ("licences", "licenses"), ("sub license", "sublicense"),
    ("sub licence", "sublicense"), ("copyright owner", "copyright holder"), ("copyright owners", "copyright holders"),
    ("non commercial", "noncommercial"), ("non infringement", "noninfringement"), ("per cent", "percent"),
    ("merchantibility", "merchantability"), ("organisation", "organization"), ("favour", "favor"), ("whilst", "while"),
    ("wilful", "willful"), ("fulfil", "fulfill"), ("acknowledgement", "acknowledgment"), ("creative commons by", "cc by"),
    ("v2", "version 2"), ("v3", "version 3"), ("https", "http"),
)
