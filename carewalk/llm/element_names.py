"""Extract keywords from HTML attributes to classify an element's role in a page."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import lru_cache
from itertools import takewhile

# Keywords that identify adverts, and the superset that identifies any boilerplate.
ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert banner branding breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright decorative dialog disclaimer disqus foot footer gdpr header login logo masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing "
    "sidebar signup social subscribe tagline toolbar topbar trending widget".split()
)
# Keywords that identify article content.
ARTICLE_NAMES = frozenset("article entry post story".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Tokens after a qualifier describe a state or topic rather than a role, e.g. "has-comments" and "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())
# Keywords that often appear inside compound names, e.g. "mainmenu" and "commentlist".
_COMPOUND_MARKER_PATTERN = re.compile(
    "^ads(?=by|ense)|advert|comment(?!ar[yi]|ator)|cookie|footer|menu$|nav$|newsletter|sidebar"
)
# A longer aria-label describes an element's content rather than its role.
_MAX_LABEL_WORDS = 2


def element_names(tag: str, attributes: Mapping[str, str | None]) -> frozenset[str]:
    """Return lowercase keywords from an element's attributes and, for a custom element, its tag name."""
    names = [attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")]
    if (
        len(label_words := (attributes.get("aria-label") or "").split())
        <= _MAX_LABEL_WORDS
    ):
        names += label_words
    if attributes.get("aria-hidden") == "true":
        names.append("decorative")
    return _tokenize_names(" ".join([*names, tag] if "-" in tag else names))


@lru_cache(maxsize=1024)
def _tokenize_names(names: str) -> frozenset[str]:
    tokens = {
        token
        for name in names.split()
        for token in takewhile(
            lambda token: token not in _QUALIFIERS, map(str.lower, _WORD.findall(name))
        )
    }
    return frozenset(tokens.union(*map(_COMPOUND_MARKER_PATTERN.findall, tokens)))
