"""Generate random web pages with known article text. All text, ads and comments are synthetic."""

import random

from tests.llm.texts import words

# HTML tag for each page section in the "semantic" style. Unlisted sections use a div with a class.
SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "story": "article",
    "comments": "section",
}
STYLES = ["semantic", "named", "anonymous"]


class Page:
    """A synthetic web page with its ``html`` and ground-truth ``article`` text.

    Depending on ``style``, sections use semantic tags, descriptive class names or obfuscated ones.
    """

    def __init__(self, seed: int, style: str):
        self._draw = random.Random(seed)
        self._style = style
        self._blocks = []
        main_column = self._story() + self._maybe(
            self._advert, self._comments, self._form
        )
        columns = [self._part("column", main_column), self._maybe(self._sidebar)]
        self._draw.shuffle(columns)
        top_sections = self._maybe(self._notice, self._header, self._menu, self._advert)
        body = (
            self._part("page", "".join(columns)) if self._chance(0.7) else main_column
        )
        self.html = (
            f"<html><body>{top_sections}{body}{self._maybe(self._footer, self._notice)}"
        )
        self.article = " ".join(self._blocks)

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _maybe(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(0.6))

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            words(self._draw.randint(min_words, max_words), self._draw.random())
        )

    def _part(self, name: str, inner_html: str) -> str:
        if self._style == "semantic" and name in SEMANTIC_TAGS:
            return f"<{SEMANTIC_TAGS[name]}>{inner_html}</{SEMANTIC_TAGS[name]}>"
        name = f"x{sum(name.encode())}" if self._style == "anonymous" else name
        return f'<div class="{name}">{inner_html}</div>'

    def _own(self, tag: str, min_words: int, max_words: int) -> str:
        self._blocks.append(self._words(min_words, max_words))
        first_word, space, rest = self._blocks[-1].partition(" ")
        first_word = (
            f"<a href=/>{first_word}</a>"
            if tag == "p" and self._chance(0.3)
            else first_word
        )
        return f"<{tag}>{first_word}{space}{rest}</{tag}>"

    def _story(self) -> str:
        title = self._own("h1", 3, 10)
        text = self._own("p", 30, 90) + self._several(self._story_block, 0, 9)
        text = self._part("text", text) if self._chance(0.4) else text
        return self._part("story", title + text)

    def _story_block(self) -> str:
        def build_row() -> str:
            return f"<tr>{self._own('td', 1, 2)}{self._own('td', 1, 12)}</tr>"

        tag = self._draw.choice(["p", "p", "p", "p", "h2", "blockquote", "ul", "table"])
        if tag == "ul":
            return f"<ul>{self._several(lambda: self._own('li', 2, 12), 2, 6)}</ul>"
        if tag == "table":
            return f"<table>{self._several(build_row, 2, 6)}</table>"
        return self._own(tag, 2, 8 if tag == "h2" else 90)

    def _links(self) -> str:
        return f"<ul>{self._several(lambda: f'<li><a href=/>{self._words(1, 4)}</a>', 3, 10)}</ul>"

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        site_name = f"<a href=/>{self._words(1, 3)}</a>"
        site_name = f"<h1>{site_name}</h1>" if self._chance(0.3) else site_name
        return self._part("header", f"{site_name}<p>{self._words(3, 12)}</p>")

    def _notice(self) -> str:
        return self._part(
            "cookie-notice", f"<p>{self._words(15, 45)}</p><button>OK</button>"
        )

    def _advert(self) -> str:
        return self._part(
            "advert", f"{self._words(4, 15)} <a href=/>{self._words(1, 3)}</a>"
        )

    def _form(self) -> str:
        return f"<form><p>{self._words(8, 25)}</p><input><button>Send</button></form>"

    def _sidebar(self) -> str:
        blurb = f"<h3>{self._words(1, 2)}</h3><p>{self._words(10, 50)}</p>"
        return self._part("sidebar", blurb + self._links())

    def _footer(self) -> str:
        return self._part(
            "footer", f"<p>{self._words(8, 40)}</p>{self._maybe(self._links)}"
        )

    def _comments(self) -> str:
        byline = self._draw.choice(
            ["<a href=/>{}</a>", "<b>{}</b>", "<div><span>{}</span></div>"]
        )

        def build_comment() -> str:
            text = self._several(lambda: f"<p>{self._words(5, 70)}</p>", 1, 2)
            return self._part("entry", byline.format(self._words(1, 3)) + text)

        heading = f"<h3>{self._words(1, 2)}</h3>"
        return self._part("comments", heading + self._several(build_comment, 1, 12))
