"""Generate labelled synthetic training pages by placing a page's texts in random layouts.

A site typically has a single layout, so a model trained on it would learn to trust every marker.
The synthetic layouts add misleading wrappers, boilerplate inside articles, articles inside
boilerplate, and pages without markers.
"""

import random
from collections.abc import Sequence
from functools import partial
from html import escape

from townscope.llm.html_marks import CLUTTER_KINDS, KINDS, LAYOUT_WORDS

_BODY_TAGS = (
    "p p p p p p h2 h3 h4 li td th pre blockquote figcaption dd dt caption div".split()
)
# Kinds that are boilerplate even inside an article, and kinds whose keywords can also be topics.
_IN_CONTENT_KINDS = [kind for kind in CLUTTER_KINDS if kind != "header"]
_TOPIC_KINDS = [kind for kind in CLUTTER_KINDS if kind not in ("advert", "comments")]


class _PageBuilder:
    """Generates one page in document order, recording whether each block is content."""

    def __init__(
        self, content: Sequence[str], boilerplate: Sequence[str], rng: random.Random
    ):
        self.content = content
        self.clutter = boilerplate or content
        self.rng = rng
        self.targets: list[bool] = []

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def several(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.rng.randint(min_count, max_count))
        )

    def leaf(
        self,
        tag: str,
        is_content: bool,
        max_words: int | None = None,
        link: bool = False,
        join: int = 1,
    ) -> str:
        """Generate one block, often with the other class's text so words alone are not decisive."""
        texts = self.content if is_content != self.chance(0.25) else self.clutter
        text = escape(
            " ".join(" ".join(self.rng.choices(texts, k=join)).split()[:max_words])
        )
        self.targets.append(is_content)
        return f"<{tag}><a>{text}</a></{tag}>" if link else f"<{tag}>{text}</{tag}>"

    def name(self, *kinds: str, topical: bool = False) -> str:
        """Generate a class or id name from one keyword per kind and an optional neutral word."""
        words = [self.rng.choice(KINDS[kind][1]) for kind in kinds]
        words += (
            ["topic"]
            if topical
            else self.rng.sample(LAYOUT_WORDS, self.rng.randint(0, 1))
        )
        return "-".join(words)

    def marked(self, kind: str, inner_html: str) -> str:
        """Wrap `inner_html` in an element marked as `kind` by its tag, class or id."""
        tags, keywords = KINDS[kind]
        if tags and (not keywords or self.chance(0.5)):
            tag = self.rng.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        kinds = (
            (kind, "story")
            if kind in _IN_CONTENT_KINDS and self.chance(0.15)
            else (kind,)
        )
        name = self.name(*kinds, topical=self.chance(0.25))
        attribute = "id" if self.chance(0.3) and kind not in _TOPIC_KINDS else "class"
        return f'<div {attribute}="{name}">{inner_html}</div>'

    def links(self) -> str:
        tag = self.rng.choice(["li", "li", "div"])
        max_words = self.rng.randint(1, 4)
        return f"<ul>{self.several(lambda: self.leaf(tag, False, max_words, link=True), 1, 7)}</ul>"

    def aside(self, kinds: Sequence[str]) -> str:
        """Generate marked boilerplate, which may contain any block, including nested articles."""
        kind = self.rng.choice(kinds)

        def generate_item() -> str:
            tag = (
                "h1"
                if kind == "header" and self.chance(0.3)
                else self.rng.choice(_BODY_TAGS)
            )
            block = self.leaf(tag if self.chance(0.7) else "div", False)
            if kind in ("comments", "sidebar", "sharing", "footer") and self.chance(
                0.35
            ):
                return self.marked(self.rng.choice(["article", "story"]), block)
            return (
                self.marked(self.rng.choice(_IN_CONTENT_KINDS), block)
                if self.chance(0.1)
                else block
            )

        if self.chance(0.7 if kind == "navigation" else 0.15):
            return self.marked(kind, self.several(generate_item, 0, 1) + self.links())
        return self.marked(
            kind, self.several(generate_item, 1, 6 if kind == "comments" else 2)
        )

    def margin(self, allow_prose: bool) -> str:
        """Generate boilerplate around the article.

        Unmarked prose only counts as boilerplate when the article itself is marked.
        """
        if self.chance(0.7 if allow_prose else 0.35):
            return self.aside(list(CLUTTER_KINDS))
        if self.chance(0.4):
            return f"<div>{self.links()}</div>"
        if allow_prose and self.chance(0.6):
            kind = self.rng.choice(_IN_CONTENT_KINDS)
            block = self.leaf(self.rng.choice(_BODY_TAGS), False)
            return f'<div id="{self.name(kind, topical=True) * self.chance(0.4)}">{block}</div>'
        return self.leaf("div", False, self.rng.randint(1, 16))

    def body(self, is_marked: bool) -> str:
        """Generate an article's blocks. Marked ones allow links, bare text and more boilerplate."""
        divs_only = self.chance(0.12)

        def generate_paragraph() -> str:
            if divs_only:
                return self.leaf("div", True, join=4)
            tag = self.rng.choice(_BODY_TAGS if is_marked else _BODY_TAGS[:-1])
            max_words = self.rng.choice([None, None, None, 1, 3, 8])
            return self.leaf(tag, True, max_words, link=is_marked and self.chance(0.08))

        def generate_section() -> str:
            if self.chance(0.14 if is_marked else 0.04):
                return self.aside(_IN_CONTENT_KINDS)
            if self.chance(0.12):
                name = self.name(
                    self.rng.choice(_TOPIC_KINDS), topical=True
                ) * self.chance(0.8)
                return f'<section id="{name}">{self.several(generate_paragraph, 1, 3)}</section>'
            return generate_paragraph()

        headline = (
            self.leaf("h1", True, self.rng.randint(1, 10)) if self.chance(0.75) else ""
        )
        if headline and is_marked and self.chance(0.25):
            headline = self.marked(
                "header", headline + self.several(generate_paragraph, 0, 1)
            )
        intro = self.several(generate_section, 0, 1) + (
            generate_paragraph() if divs_only else self.leaf("p", True)
        )
        return (
            headline
            + intro
            + self.several(generate_section, 0, self.rng.choice([2, 6, 6, 18]))
        )

    def wrapped(self, inner_html: str, probability: float) -> str:
        """With the given probability, wrap `inner_html` in an element that resembles boilerplate."""
        if not self.chance(probability):
            return f"<div>{inner_html}</div>" if self.chance(0.3) else inner_html
        if self.chance(0.3):
            return f"<form>{inner_html}</form>"
        kind = self.rng.choice(["sidebar", "sidebar", "advert", *_TOPIC_KINDS])
        if self.chance(0.5):
            name = self.name(self.rng.choice(["story", "main"]), kind)
            return f'<div class="{name}">{inner_html}</div>'
        name = self.name(kind, topical=kind != "sidebar" or self.chance(0.5))
        attribute = self.rng.choice(["class", "id"])
        return f'<div {attribute}="{name}">{inner_html}</div>'

    def core(self, is_marked: bool) -> str:
        """Generate the page's main region: the article and any adjacent boilerplate."""
        if not is_marked:
            return self.body(is_marked)
        kind = self.rng.choice(["article", "article", "article", "story", "main"])
        prefix = self.aside(_IN_CONTENT_KINDS) if self.chance(0.2) else ""
        body = self.body(is_marked)
        body = self.marked("story", body) if self.chance(0.2) else body
        if kind == "article" and self.chance(0.3):
            misleading_class = self.name(
                self.rng.choice(["comments", *CLUTTER_KINDS]), topical=True
            )
            content_class = self.name("story") * self.chance(0.6)
            body = (
                f'<article class="{content_class} {misleading_class}">{body}</article>'
            )
        else:
            body = self.marked(kind, body)
        main_html = (
            prefix + body + self.several(lambda: self.aside(_IN_CONTENT_KINDS), 0, 2)
        )
        return (
            self.marked(self.rng.choice(["main", "story"]), main_html)
            if self.chance(0.5)
            else main_html
        )

    def page(self) -> str:
        if self.chance(0.03):
            return self.several(lambda: self.aside(list(CLUTTER_KINDS)), 1, 2)
        if self.chance(0.06):
            tag = self.rng.choice(["div", self.rng.choice(_BODY_TAGS)])
            return self.leaf(tag, True, self.rng.choice([None, 1, 3, 8]))
        is_marked = self.chance(0.72)
        generate_boilerplate = partial(self.several, partial(self.margin, is_marked), 0)
        top = generate_boilerplate(3)
        middle = self.wrapped(self.core(is_marked) + generate_boilerplate(1), 0.25)
        return self.wrapped(top + middle + generate_boilerplate(2), 0.15)


def random_layout(
    content: Sequence[str], boilerplate: Sequence[str], rng: random.Random
) -> tuple[str, list[bool]]:
    """Return a random page built from non-blank texts, and whether each block is content."""
    builder = _PageBuilder(content, boilerplate, rng)
    return (
        f"<html><body>{builder.page()}" if rng.random() < 0.7 else builder.page()
    ), builder.targets
