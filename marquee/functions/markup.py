"""Lenient HTML element selection, used per page inside Arrow-batched tasks.

The standard library's ``html.parser`` tokenises the page; a small open
element stack gives the rules the listing jobs rely on:

* unclosed tags are allowed; an end tag closes the nearest open element of
  its name (and everything opened inside it); a stray end tag is ignored;
* void elements such as ``br`` never open an element;
* comments are not markup, and the content of ``script`` and ``style`` is
  neither markup nor text;
* character references are decoded in text (``&nbsp;`` gives U+00A0).

A match is an element of the wanted tag whose ``class`` attribute, split on
whitespace, contains the wanted token. Every match is reported, nested ones
included, in start-tag order, with its nesting depth among matches and the
concatenation of all its descendant text.
"""

from __future__ import annotations

from html.parser import HTMLParser

# HTML void elements: they have no content and no end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "meta", "param", "source", "track", "wbr",
})

# Elements whose content is raw text rather than markup or page text.
RAW_TEXT_ELEMENTS = frozenset({"script", "style"})


class _ElementSelector(HTMLParser):
    def __init__(self, tag: str, class_token: str):
        super().__init__(convert_charrefs=True)
        self.tag = tag
        self.class_token = class_token
        self.stack: list[tuple[str, int | None]] = []  # (tag, match index)
        self.open_matches: list[int] = []
        self.raw_depth = 0
        self.matches: list[list] = []  # [depth, text parts]

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        match_index = None
        if tag == self.tag:
            classes = dict(attrs).get("class")
            if classes and self.class_token in classes.split():
                match_index = len(self.matches)
                self.matches.append([len(self.open_matches), []])
                self.open_matches.append(match_index)
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth += 1
        self.stack.append((tag, match_index))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                for closed_tag, match_index in self.stack[i:]:
                    if closed_tag in RAW_TEXT_ELEMENTS:
                        self.raw_depth -= 1
                    if match_index is not None:
                        self.open_matches.remove(match_index)
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.raw_depth or not self.open_matches:
            return
        for match_index in self.open_matches:
            self.matches[match_index][1].append(data)


def select_elements(html: str | None, tag: str = "div", class_token: str = "poster__footer"):
    """``[(pos, depth, text), ...]`` for every matching element of one page."""
    if not html:
        return []
    parser = _ElementSelector(tag.lower(), class_token)
    parser.feed(html)
    parser.close()
    return [(pos, depth, "".join(parts))
            for pos, (depth, parts) in enumerate(parser.matches, start=1)]
