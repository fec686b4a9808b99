"""Text normalisation: Unicode whitespace stripping and the forms used to
compare listed titles with catalogue titles loosely or by similarity."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters Python's str.isspace() accepts, in code point order: tab, LF,
# VT, FF, CR, the four information separators U+001C..U+001F, space, NEL,
# no-break space, ogham space mark, U+2000..U+200A, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends, as Python's str.strip() does."""
    text = F.col(text) if isinstance(text, str) else text
    return F.btrim(text, F.lit(UNICODE_WHITESPACE))


def loose_form(text: str | None) -> str | None:
    """NFC, then full case folding, then whitespace runs collapsed and stripped."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", text).casefold()
    return " ".join(folded.split())


@F.pandas_udf(StringType())
def loose_form_udf(texts: pd.Series) -> pd.Series:
    """Arrow-batched form of :func:`loose_form` for a text column."""
    return texts.map(loose_form, na_action="ignore")


class _LettersOnly(dict):
    """Keeps letters, marks and decimal digits; anything else becomes a space."""

    def __missing__(self, code: int) -> int:
        category = unicodedata.category(chr(code))
        self[code] = code if category[0] in "LM" or category == "Nd" else 32
        return self[code]


_letters_only = _LettersOnly()


def search_form(text: str) -> str:
    """NFKC, full case folding, words joined by single spaces, and a space at both ends."""
    folded = unicodedata.normalize("NFKC", text).casefold()
    words = [word for word in folded.translate(_letters_only).split(" ") if word]
    return f" {' '.join(words)} "


@F.pandas_udf(StringType())
def search_form_udf(texts: pd.Series) -> pd.Series:
    """Arrow-batched form of :func:`search_form` for a text column."""
    return texts.map(search_form, na_action="ignore")
