"""Classify HTML elements into page regions using their tag, class, id and role as markers.

A marker is only a hint: `sidebar` may name a wrapper around the whole article, and `social` a
section about social policy. The block labeller makes the final decision.
"""

import re

# Markers for each kind of content or boilerplate region, as (tags, class/id/role keywords).
CONTENT_KINDS = {
    "article": ("article", ""),
    "main": ("main", "main"),
    "story": ("", "article content post entry story"),
}
CLUTTER_KINDS = {
    "navigation": (
        "nav menu",
        "nav navigation navbar menu breadcrumb breadcrumbs pagination",
    ),
    "header": ("header", "header banner masthead topbar"),
    "footer": ("footer", "footer contentinfo copyright"),
    "sidebar": ("aside", "aside sidebar complementary widget"),
    "form": ("form", "form login search newsletter subscribe"),
    "comments": ("", "comment comments reply replies"),
    "advert": ("", "ad ads advert adverts advertisement promo sponsor sponsored"),
    "notice": ("dialog", "cookie cookies consent notice alert dialog popup modal"),
    "sharing": ("", "share sharing social related recommended"),
}
KINDS = {
    name: (tags.split(), keywords.split())
    for name, (tags, keywords) in (CONTENT_KINDS | CLUTTER_KINDS).items()
}
# Words that describe a region's layout or position rather than its topic.
LAYOUT_WORDS = """
    area bar block body bottom box buttons container inner item items layout left link links list
    outer page panel posts primary right section site text thread top user wrap wrapper
""".split()

# Match types, strongest first: a tag or a name made up only of known words, then a keyword within
# a longer class or id.
OUTRIGHT, IN_CLASS, IN_ID = WAYS = range(3)

_KIND_BY_TAG = {
    tag: kind for kind, (tags, _) in enumerate(KINDS.values()) for tag in tags
}
_KIND_BY_WORD = {
    word: kind for kind, (_, keywords) in enumerate(KINDS.values()) for word in keywords
}
_KNOWN_WORDS = {*_KIND_BY_WORD, *LAYOUT_WORDS}
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-sidebar` or `tag-social` do not identify an element's own kind.
_QUALIFIERS = {"has", "with", "no", "tag", "category"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def classify_element(tag: str, attributes: str) -> dict[int, int]:
    """Map the index of each kind that an element matches to its strongest match type."""
    markers = {_KIND_BY_TAG[tag]: OUTRIGHT} if tag in _KIND_BY_TAG else {}
    # Classes on `html` and `body` describe the overall page layout, not a specific region.
    for attribute, names in (
        _NAMING_ATTRIBUTE.findall(attributes) if tag not in ("html", "body") else ()
    ):
        is_id = attribute.lower() == "id"
        for name in () if is_id and tag in _HEADINGS else names.split():
            words = [word.lower() for word in _WORD.findall(name)]
            match_type = (
                OUTRIGHT
                if _KNOWN_WORDS.issuperset(words)
                else IN_ID if is_id else IN_CLASS
            )
            if _QUALIFIERS.isdisjoint(words[:1]):
                for kind in (
                    _KIND_BY_WORD[word] for word in words if word in _KIND_BY_WORD
                ):
                    markers[kind] = min(match_type, markers.get(kind, match_type))
    return markers
