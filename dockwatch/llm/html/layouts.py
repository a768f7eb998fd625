"""Generate synthetic training pages by placing placeholder articles in random layouts.

This allows training without labelled data. The model uses structure, lengths and links but not
vocabulary, so placeholder text works as well as real prose. Layouts use semantic elements,
containers with descriptive class names, plain containers and tables.
"""

from __future__ import annotations

import random

from dockwatch.llm.html.tree import ARTICLE_WORDS, BOILERPLATE_WORDS


class _PageGenerator:
    """Generates one random page and records its content blocks. Every text block is unique within the page."""

    def __init__(self, seed: int) -> None:
        self._random, self._count = random.Random(seed), 0
        self._style = self._random.choice(
            ["semantic", "semantic", "named", "named", "bare"]
        )
        self._has_headline, self._paragraph = self._chance(0.85), (
            "p" if self._chance(0.8) else "div"
        )
        self.blocks = []

    def page(self) -> str:
        if self._chance(0.1):
            return self._random.choice(
                [self._article, self._plain_text, self._paragraphs, self._paragraphs]
            )()
        header = self._some(0.7, self._masthead, self._menu) + self._some(
            0.4, self._notice, self._advert
        )
        columns = [
            self._article() + self._some(0.4, self._comments, self._form),
            self._some(0.6, self._sidebar),
        ]
        self._random.shuffle(columns)
        layout_template = self._random.choice(
            [
                "{}{}",
                "{}{}",
                "<div>{}{}</div>",
                "<table><tr><td>{}</td><td>{}</td></tr></table>",
            ]
            + ["<main>{}{}</main>", '<div id="content">{}{}</div>']
            * (self._style != "bare")
        )
        body = (
            header
            + layout_template.format(*columns)
            + self._some(0.3, self._advert)
            + self._some(0.9, self._footer)
        )
        return self._random.choice(
            ["{}"] * 12 + ["<div>{}</div>"] * 7 + ["<form>{}</form>"]
        ).format(body)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int, period_prob: float = 0.1) -> str:
        self._count += 1
        return (
            "word " * (self._random.randint(min_words, max_words) - 1)
            + f"n{self._count}"
            + "." * self._chance(period_prob)
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _box(self, tag: str, inner_html: str, always_marked: bool = False) -> str:
        """Wrap boilerplate in a semantic element, a named container or a plain one, depending on the page style."""
        if self._style == "semantic" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        if not always_marked and (self._style == "bare" or self._chance(0.2)):
            return (
                f"<div>{inner_html}</div>"
                if self._chance(0.8)
                else f"<table><tr><td>{inner_html}</td></tr></table>"
            )
        return f'<div class="{self._random.choice(sorted(BOILERPLATE_WORDS))}">{inner_html}</div>'

    def _links(self, max_words: int = 3) -> str:
        if self._chance(0.7):
            return f"<ul>{self._several(2, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        return self._several(
            2, 6, lambda: self._link(max_words) + self._random.choice([" ", " | "])
        )

    def _masthead(self) -> str:
        site_name = self._random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(
            self._link()
        )
        return self._box(
            "header", site_name + f"<p>{self._words(2, 9, 0.4)}</p>" * self._chance(0.5)
        )

    def _menu(self) -> str:
        return self._box("nav", self._links())

    def _notice(self) -> str:
        return self._box(
            "div",
            f"<p>{self._words(6, 25, 0.9)} {self._link() * self._chance(0.6)}</p>",
        )

    def _advert(self, always_marked: bool = False) -> str:
        return self._box(
            "div",
            self._random.choice(["{}", "<p>{}</p>"]).format(self._words(3, 20, 0.7)),
            always_marked,
        )

    def _sidebar(self) -> str:
        teasers = self._several(0, 2, lambda: f"<p>{self._words(6, 25, 0.8)}</p>")
        return self._box(
            "aside", f"<h3>{self._words(1, 3)}</h3>{self._links(8)}{teasers}"
        )

    def _comments(self, always_marked: bool = False) -> str:
        tag = self._random.choice(["div", "article", "li"])
        template = f"<{tag}><b>{{}}</b><p>{{}}</p></{tag}>"
        comments = self._several(
            1, 4, lambda: template.format(self._words(1, 3), self._words(4, 120, 0.9))
        )
        return self._box(
            "div",
            f"<h3>{self._words(1, 2)}</h3>{comments}",
            always_marked or not self._has_headline,
        )

    def _form(self) -> str:
        return f"<form><p>{self._words(3, 20, 0.6)}</p><label>{self._words(1, 3)}</label><input></form>"

    def _footer(self) -> str:
        footer_text = self._random.choice(["{}", "<p>{}</p>"]).format(
            self._words(3, 18, 0.7)
        )
        return self._box("footer", footer_text + self._some(0.5, self._links))

    def _content(
        self, tag: str, min_words: int, max_words: int, period_prob: float = 0.85
    ) -> str:
        text = self._words(min_words, max_words, period_prob)
        self.blocks.append(text)
        if tag == "p" and self._chance(0.06):
            return f"<p><a href=/>{text}</a></p>"
        return f"<{tag}>{text.replace('word', '<a href=/>word</a>', self._chance(0.2))}</{tag}>"

    def _passage(self) -> str:
        random_value = self._random.random()
        if random_value < 0.07:
            return self._content("h2", 1, 8, 0.3)
        if random_value < 0.12:
            return f"<ul>{self._several(2, 4, lambda: self._content('li', 1, 15, 0.4))}</ul>"
        if random_value < 0.14:
            return f"<table><tr>{self._several(2, 4, lambda: self._content('td', 1, 5, 0.1))}</tr></table>"
        if random_value < 0.17:
            return f"<blockquote>{self._content('p', 5, 40)}</blockquote>"
        if random_value < 0.23:
            return self._advert(always_marked=True)
        if random_value < 0.26:
            return self._box("aside", self._links(8))
        return self._content(self._paragraph, 1, self._random.choice([4, 30, 80, 150]))

    def _plain_text(self) -> str:
        return self._content("span", 1, self._random.choice([5, 150]))

    def _paragraphs(self) -> str:
        return self._several(
            1,
            3,
            lambda: self._content(
                self._paragraph, 1, self._random.choice([3, 40]), 0.5
            ),
        )

    def _article(self) -> str:
        headline = self._content("h1", 1, 12, 0.4) if self._has_headline else ""
        if self._style == "semantic" and self._chance(0.25):
            headline = f"<header>{headline}<p>{self._words(2, 6)}</p></header>"
        section_template = self._random.choice(
            ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        lead_word_range = (
            (40, 120) if self._style == "bare" else (1, self._random.choice([8, 100]))
        )
        intro = headline + self._content(self._paragraph, *lead_word_range)
        inner_html = (
            section_template.format(intro) if self._style == "semantic" else intro
        )
        inner_html += self._several(
            0, 3, lambda: section_template.format(self._several(1, 4, self._passage))
        )
        inner_html += self._some(
            0.2, lambda: self._comments(always_marked=True), self._form
        )
        if self._style == "named":
            return f'<div class="{self._random.choice(sorted(ARTICLE_WORDS))}">{inner_html}</div>'
        return (
            f"<article>{inner_html}</article>"
            if self._style == "semantic"
            else f"<div>{inner_html}</div>"
        )


def composed_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n\n".join(generator.blocks)
