"""Generate labelled training pages from an unlabelled crawl.

Pages that wrap their article in ``<article>`` or ``<main>`` can be labelled automatically, but a
model trained only on those would overfit to the tags. Each article is therefore also rendered in
synthetic layouts with random boilerplate, whose sections are marked by semantic tags, class names
or table cells, or left unmarked.
"""

import random
from collections.abc import Callable, Iterator
from functools import partial
from html import escape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from grantlake.llm.html_blocks import (
    PAGE_PART_KEYWORDS,
    is_in_marked_article,
    extract_leaf_blocks,
)

_SEMANTIC_TAGS = {
    "article": ("article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
}


def has_article_markup() -> Column:
    """Return whether a page's ``html`` contains an ``<article>`` or ``<main>`` element."""
    return col("html").rlike(r"<(?i:article|main)[\s>]")


def auto_label_pages(pages: DataFrame, layouts: int = 3) -> DataFrame:
    """Return ``html`` and ``main_text`` for pages with article markup and ``layouts`` variants of each."""
    article_pages = pages.filter(has_article_markup()).select("html")
    return article_pages.mapInArrow(
        partial(_label_batches, layouts), "html string, main_text string"
    )


def _label_batches(
    layouts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html in batch["html"].to_pylist():
            article = [
                block.text
                for block in extract_leaf_blocks(html)
                if is_in_marked_article(block.element)
            ]
            if article:
                rng = random.Random(html)
                variants = [
                    (html, article),
                    *(_SyntheticLayout(article, rng).page() for _ in range(layouts)),
                ]
                rows = [
                    {"html": markup, "main_text": "\n".join(lines)}
                    for markup, lines in variants
                ]
                yield pa.RecordBatch.from_pylist(rows)


class _SyntheticLayout:
    """A random page layout for an article, with boilerplate sampled from the article's words."""

    def __init__(self, article: list[str], rng: random.Random):
        self._dice = rng
        self._article = article[: rng.choice([1, 2, 3, 5, 8, 12, 25])]
        if self._chance(0.1):
            self._article = [
                " ".join(text.split()[: rng.randint(1, 6)]) for text in article[:2]
            ]
        self._words = " ".join(article).split()
        self._marking = rng.choice(["tags", "names", "names", "mixed", "none", "cells"])
        self._main_text: list[str] = []

    def page(self) -> tuple[str, list[str]]:
        """Return the page's HTML and its main text blocks."""
        top = self._some(
            self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        middle = self._story() + self._some(
            self._comments, self._sidebar, self._advert, self._form
        )
        if self._chance(0.3):
            middle = self._part("article", middle)
        bottom = self._some(self._footer, self._notice, self._menu)
        wrapper = self._dice.choice(
            ["{}", "{}", "<div>{}</div>", "<table><tr><td>{}</table>"]
        )
        return wrapper.format(top + middle + bottom), self._main_text

    def _story(self) -> str:
        headline = self._main(
            self._dice.choice(["h1"] * 5 + ["h2"]), self._phrase(2, 12)
        )
        if self._chance(0.1):
            headline, self._main_text = "", []
        paragraph_tag = self._dice.choice(["p"] * 5 + ["div"])
        paragraphs = [
            self._main(paragraph_tag, text) + self._insert() for text in self._article
        ]
        wrapper = self._dice.choice(
            ["{}"] * 4 + ["<div>{}</div>", "<section>{}</section>"]
        )
        body = "".join(
            wrapper.format("".join(paragraphs[i : i + 3]))
            for i in range(0, len(paragraphs), 3)
        )
        if self._chance(0.3):
            body = self._dice.choice(
                [self._part("article", body), f"<section>{body}</section>"]
            )
        if self._marking in ("tags", "names") and self._chance(0.3):
            body += self._some(self._comments, self._footer, self._form)
        if self._marking == "tags" and self._chance(0.3):
            headline = f"<header>{headline}</header>"
        return self._part("article", headline + body)

    def _insert(self) -> str:
        """Return optional HTML to follow a paragraph: another kind of main content, or boilerplate."""
        match self._dice.randrange(30):
            case 0 | 1 | 2:
                return self._main(
                    self._dice.choice(["h2", "h3", "h4"]), self._phrase(1, 8)
                )
            case 3 | 4:
                tag = self._dice.choice(["ul", "ol"])
                items = self._several(lambda: self._main("li", self._line(1, 20)))
                return f"<{tag}>{items}</{tag}>"
            case 5:
                return f"<blockquote>{self._main('p', self._line(5, 40))}</blockquote>"
            case 6:
                return self._main(
                    self._dice.choice(["pre", "blockquote"]), self._line(3, 30)
                )
            case 7:
                return f"<figure><img>{self._main('figcaption', self._line(3, 15))}</figure>"
            case 8:
                header_cells = self._several(
                    lambda: self._main("th", self._phrase(1, 2))
                )
                data_cells = self._several(lambda: self._main("td", self._phrase(1, 5)))
                return f"<table><tr>{header_cells}<tr>{data_cells}</table>"
            case 9 | 10 | 11 | 12 if self._marking in ("tags", "names"):
                builders = [
                    self._advert,
                    self._advert,
                    self._sidebar,
                    self._form,
                    self._notice,
                ]
                return self._dice.choice([*builders, self._menu])()
        return ""

    def _main(self, tag: str, text: str) -> str:
        self._main_text.append(text)
        words = escape(text).split()
        if self._chance(0.2):
            start = self._dice.randrange(len(words))
            words[start : start + 3] = [
                f'<a href="/">{" ".join(words[start : start + 3])}</a>'
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        site_title = (
            f"<h1>{escape(self._phrase(1, 5))}</h1>"
            if self._chance(0.4)
            else self._text(1, 12)
        )
        return self._part("header", site_title + self._some(self._menu, self._links))

    def _footer(self) -> str:
        notice = self._text(2, 25, self._dice.choice(["&copy; ", ""]))
        return self._part("footer", self._some(self._links) + notice)

    def _sidebar(self) -> str:
        build_teaser = partial(self._text, 5, 50)
        return self._part(
            "sidebar", self._some(self._heading) + self._some(self._links, build_teaser)
        )

    def _notice(self) -> str:
        return self._part("notice", self._text(5, 40) + self._some(self._button))

    def _advert(self) -> str:
        return self._part(
            "advert", self._text(1, 35) if self._chance(0.7) else self._link(12)
        )

    def _form(self) -> str:
        fields = f"<label>{escape(self._phrase(1, 4))}</label><input>{self._button()}"
        return f"<form>{self._some(self._heading, partial(self._text, 4, 25))}{fields}</form>"

    def _comments(self) -> str:
        template = self._dice.choice(
            ["<div>{}</div>", "<li>{}</li>", "<article>{}</article>", "{}"]
        )

        def build_comment() -> str:
            return template.format(
                self._some(partial(self._text, 1, 4)) + self._text(3, 90)
            )

        comments = "".join(
            self._several(build_comment) for _ in range(self._dice.choice([1, 1, 3]))
        )
        return self._part("comments", self._some(self._heading) + comments)

    def _part(self, part: str, content: str) -> str:
        markup_style = self._marking
        if markup_style == "mixed":
            markup_style = self._dice.choice(["tags", "names", "none"])
        if markup_style == "cells":
            return f"<table><tr><td>{content}</td></tr></table>"
        if markup_style == "tags" and part in _SEMANTIC_TAGS:
            tag = self._dice.choice(_SEMANTIC_TAGS[part])
            return f"<{tag}>{content}</{tag}>"
        class_name = (
            ""
            if markup_style == "none"
            else self._dice.choice(PAGE_PART_KEYWORDS[part].split())
        )
        tag = self._dice.choice(
            ["div", "div", "div", "span" if part == "advert" else "section"]
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _links(self) -> str:
        max_words = self._dice.choice([1, 3, 12])
        if self._chance(0.3):
            return f"<div>{self._several(lambda: self._link(max_words) + ' | ')}</div>"
        return f"<ul>{self._several(lambda: '<li>' + self._link(max_words))}</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{escape(self._phrase(1, max_words))}</a>'

    def _heading(self) -> str:
        tag = self._dice.choice(["h2", "h3", "h4"])
        return f"<{tag}>{escape(self._phrase(1, 4))}</{tag}>"

    def _button(self) -> str:
        return f"<button>{escape(self._phrase(1, 2))}</button>"

    def _text(self, min_words: int, max_words: int, prefix: str = "") -> str:
        template = self._dice.choice(["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{} "])
        return template.format(prefix + escape(self._line(min_words, max_words)))

    def _line(self, min_words: int, max_words: int) -> str:
        return self._phrase(min_words, max_words) + self._dice.choice([".", ".", ""])

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._dice.choices(self._words, k=self._dice.randint(min_words, max_words))
        )

    def _several(self, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._dice.randint(2, 5)))

    def _some(self, *builders: Callable[[], str]) -> str:
        sampled = self._dice.sample(builders, self._dice.randint(0, len(builders)))
        return "".join(builder() for builder in sampled)

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability
