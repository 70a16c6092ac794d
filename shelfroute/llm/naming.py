"""Classify HTML elements by their class, id or role. These names are only heuristic signals."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

_AD_KEYWORDS = "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
# Keywords that indicate non-article content.
_BOILERPLATE_KEYWORDS = set(_AD_KEYWORDS).union(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup related replies reply share sharing sidebar signup social subscribe"
    " toolbar topbar widget".split()
)
# Keywords that describe an element's structure or position but not its purpose.
_GENERIC_UI_KEYWORDS = set(
    "area articles bar block body bottom box button buttons container content form icons inner item"
    " items left links list outer panel posts right section stories text top wrap wrapper".split()
)
_ARTICLE_KEYWORDS = set("article entry post story".split())
_LAYOUT_KEYWORDS = set("content layout".split())
# Modifiers such as ``has-sidebar`` or ``tag-social`` describe the layout or topic.
_MODIFIER_PATTERN = re.compile(
    r"(?:^|\s)(?:category|tag)[-_]\S*|(?<![a-z])(?:has|no|with|and)[-_]\S*"
)


class NameClassification(NamedTuple):
    """Content signals derived from an element's names.

    ``furniture`` flags boilerplate (``cookie-bar``), ``hint`` flags possible boilerplate
    (``related-work``), and ``story`` flags article content (``post``).
    """

    furniture: bool = False
    hint: bool = False
    story: bool = False


@lru_cache(maxsize=4096)
def read_names(names: str, in_content: bool) -> NameClassification:
    """Classify an element, mainly by the last non-generic word in each of its names.

    ``header`` is ignored inside content and in article names, since articles can have headers.
    """
    is_boilerplate = has_boilerplate_hint = is_article = False
    for name in _MODIFIER_PATTERN.sub(
        " ", re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()
    ).split():
        words = re.findall("[a-z]+", name)
        if in_content or _ARTICLE_KEYWORDS.intersection(words):
            words = [word for word in words if word != "header"]
        if _BOILERPLATE_KEYWORDS.isdisjoint(words):
            is_article |= bool(words) and words[0] in _ARTICLE_KEYWORDS
            continue
        head_word = next(
            word for word in reversed(words) if word not in _GENERIC_UI_KEYWORDS
        )
        is_boilerplate |= (
            words[0] in _AD_KEYWORDS
            or head_word in _BOILERPLATE_KEYWORDS
            and words[0] not in _LAYOUT_KEYWORDS
        )
        has_boilerplate_hint = True
    return NameClassification(is_boilerplate, has_boilerplate_hint, is_article)
