"""Text of HTML pages."""

from __future__ import annotations

import html
import re

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Comments, elements whose content is no text, and tags; the groups tell whether the first two are left open.
MARKUP = re.compile(
    r"<!--.*?(?:-->|(\Z))"
    r"|<(script|style)(?=[\s/>])[^>]*>.*?(?:</\2(?=[\s/>])[^>]*>|(\Z))"
    r"|<[a-z/!?][^>]*>",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
NUMBERED = re.compile(r"&#(?:[xX][0-9a-fA-F]+|[0-9]+);?")


def strip_markup(page: str) -> str:
    """A page's text, with a space for each comment, script, style and tag.

    An open comment, script or style takes the rest of the page.  A ``<`` that
    starts no tag, or one without its ``>``, is text.
    """
    # Behind the last ">" only a comment can begin; looking for tags there could take very long.
    end = page.rfind(">") + 1
    left_open = False

    def blank(found: re.Match) -> str:
        nonlocal left_open
        left_open = found[1] is not None or found[3] is not None
        return " "

    text = MARKUP.sub(blank, page[:end])
    return text if left_open else text + page[end:].partition("<!--")[0]


def decode_references(text: str) -> str:
    """Character references as HTML defines them, each decoded once."""
    # Numbers of control characters, which the decoder drops, still separate words.
    return html.unescape(NUMBERED.sub(lambda m: m[0] if html.unescape(m[0]) else " ", text))


@F.udf(returnType=StringType(), useArrow=True)
def page_text(page):
    """Visible text of an HTML page, menus and title included; null for null."""
    return None if page is None else decode_references(strip_markup(page))
