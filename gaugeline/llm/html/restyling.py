"""Augment the training data by rendering a page's blocks in a random layout.

A single site may account for nearly all sampled pages. A network trained only on those would classify any paragraph
next to the article as main text, because it has seen no examples of comments or adverts there.
"""

import html
from itertools import compress
from random import Random
from string import ascii_lowercase

from gaugeline.llm.html.blocks import Block, Page
from gaugeline.llm.html.markup import (
    ARTICLE_NAMES,
    ARTICLE_TAGS,
    BOILERPLATE_NAMES,
    BOILERPLATE_TAGS,
)

# Tag paths that contain text in both articles and boilerplate, often only a few words.
_TEXT_PATHS = ("blockquote", "div", "h2", "h3", "ol li", "pre", "table tr td", "ul li")

# Probability that a block gets a different tag, its own wrapper, or boilerplate inserted after it.
_CHANGE_PROBABILITY = 0.3

_UNMARKED_PROBABILITY = 0.4


def restyle(page: Page, is_main: list[bool], rng: Random) -> str:
    """Return HTML with the page's main text as the article and random blocks as boilerplate around and inside it.

    Some layouts have no semantic tags or names at all, and place boilerplate only outside the article.
    """
    is_unmarked = rng.random() < _UNMARKED_PROBABILITY

    def should_perturb() -> bool:
        return rng.random() < _CHANGE_PROBABILITY

    def wrap_in_tags(path: str, content: str, class_name: str = "") -> str:
        for tag in reversed(path.split()):
            noise_class = (
                "".join(rng.choices(ascii_lowercase, k=8)) if should_perturb() else ""
            )
            content = f"<{tag} class='{class_name} {noise_class}'>{content}</{tag}>"
        return content

    def wrap_in_container(
        tags: frozenset[str], names: frozenset[str], content: str
    ) -> str:
        if is_unmarked:
            return wrap_in_tags("table tr td" if should_perturb() else "div", content)
        if rng.getrandbits(1):
            return wrap_in_tags(rng.choice(sorted(tags)), content)
        return wrap_in_tags(
            rng.choice(("div", "section")), content, rng.choice(sorted(names))
        )

    def render_block(block: Block, in_article: bool) -> str:
        path = rng.choice(_TEXT_PATHS) if should_perturb() else "p"
        text = html.escape(
            block.text
            if path == "p" or should_perturb()
            else block.text[: rng.randint(1, 20)]
        )
        text = text if in_article or block.link_share < 0.5 else f"<a>{text}</a>"
        if in_article and block.element.tag == "h1":
            return (
                wrap_in_tags("header", wrap_in_tags("h1", text))
                if should_perturb()
                else wrap_in_tags("h1", text)
            )
        return wrap_in_tags(f"div {path}" if should_perturb() else path, text)

    def render_boilerplate() -> str:
        blocks = rng.choices(page.blocks, k=rng.randint(1, 4))
        content = (
            html.escape(blocks[0].text)
            if should_perturb()
            else "".join(render_block(block, False) for block in blocks)
        )
        return wrap_in_container(BOILERPLATE_TAGS, BOILERPLATE_NAMES, content)

    if not page.blocks:
        return ""
    parts = (render_block(block, True) for block in compress(page.blocks, is_main))
    article = "".join(
        part + (render_boilerplate() if should_perturb() and not is_unmarked else "")
        for part in parts
    )
    for _ in range(rng.randint(1, 2)):
        before, after = (
            "".join(render_boilerplate() for _ in range(rng.randint(0, 2)))
            for _ in range(2)
        )
        article = (
            before + wrap_in_container(ARTICLE_TAGS, ARTICLE_NAMES, article) + after
        )
    return f"<html><body>{article}"
