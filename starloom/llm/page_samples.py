"""Sample web pages of many layouts in which the main text is known.

Main text starts with the mark MAIN. The words are random letters, so that only
the layout can be learned from.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MAIN = "\ue000"

PAGES = 600


class _Writer:
    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)

    def pick(self, *options: str) -> str:
        return self.rng.choice(options)

    def some(self, low: int, high: int) -> range:
        """Few more often than many."""
        return range(low + int((high - low + 1) * self.rng.random() ** 2))

    def words(self, low: int, high: int) -> str:
        words = ["".join(self.rng.choices("aeinorst", k=self.rng.randint(1, 9))) for _ in self.some(low, high)]
        return (" ".join(words)).capitalize()

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(1, 24) + self.pick(".", ".", ".", ",", "!") for _ in self.some(low, high))

    def links(self, low: int, high: int) -> str:
        item = self.pick("<li><a href='/x'>{}</a></li>", "<a href='/x'>{}</a> ", "<li class=item><a href='/x'><span>{}</span></a></li>")
        items = "".join(item.format(self.words(1, 4)) for _ in self.some(low, high))
        return f"<ul>{items}</ul>" if item[1] == "l" else items

    def element(self, tags: str, names: str, inner: str) -> str:
        """An element by its tag alone, or by the words of its attributes."""
        tag = self.pick(*tags.split())
        name = self.pick(*names.split())
        if tag == "div" or self.rng.random() < 0.4:
            more = self.pick("", "", " box", " block-2", " wide")
            return f'<{tag} {self.pick("class", "class", "id")}="{name}{more}">{inner}</{tag}>'
        return f"<{tag}>{inner}</{tag}>"

    def menu(self) -> str:
        return self.element("nav nav div", "nav menu navbar breadcrumbs", self.links(2, 12))

    def header(self) -> str:
        return self.element("header header div", "header masthead banner", self.pick("", f"<h1>{self.words(1, 4)}</h1>", f"<p>{self.words(2, 9)}</p>") + self.pick("", self.menu()))

    def footer(self) -> str:
        return self.element("footer footer div", "footer copyright bottom", self.pick("&copy; ", "", "<p>") + self.sentences(1, 3) + self.pick("", self.links(2, 8)))

    def advert(self) -> str:
        return self.element("div div aside", "ad ads advert sponsored promo", self.pick(self.sentences(1, 3), f"<a href=x>{self.words(2, 9)}</a>", f"<p>{self.sentences(1, 4)}</p>"))

    def notice(self) -> str:
        return self.element("div div section", "cookie-notice consent notice alert popup", f"<p>{self.sentences(1, 4)}</p>" + self.pick("", "<button>ok</button>"))

    def side(self) -> str:
        inner = "".join(f"<{h}>{self.words(1, 4)}</{h}>" + self.pick(self.links(2, 9), f"<p>{self.sentences(1, 6)}</p>") for h in ["h3"] * len(self.some(1, 3)))
        return self.element("aside aside div", "sidebar widget related popular", inner)

    def form(self) -> str:
        return self.element("form form div", "newsletter subscribe search login contact", f"<{self.pick('p', 'label')}>{self.sentences(1, 3)}<input type=text><button>{self.words(1, 2)}</button>")

    def comments(self) -> str:
        tag, name = self.pick("li", "div", "article"), self.pick("comment", "reply", "comment-body")
        inner = "".join(f'<{tag} class="{name}"><b>{self.words(1, 2)}</b><p>{self.sentences(1, 9)}</p></{tag}>' for _ in self.some(1, 8))
        return self.element("section section div", "comments discussion replies", self.pick("", f"<h3>{self.words(1, 3)}</h3>") + inner)

    def article(self) -> str:
        main = lambda text: MAIN + text
        parts = [self.pick("", *[f"<{h}>{main(self.words(2, 12))}</{h}>" for h in ("h1", "h1", "h2")])]
        if self.rng.random() < 0.15:  # the title in a header of the article's own
            parts = [f"<header>{parts[0]}</header>"]
        for _ in self.some(1, 14):
            text = main(self.sentences(1, 14))
            parts.append(self.pick(
                *[f"<p>{text}</p>"] * 8, f"<p><b>{text}<br>", f"<p>{text}", f"<h2>{main(self.words(1, 8))}</h2><p>{text}</p>", f"<blockquote><p>{text}</p></blockquote>",
                f"<p>{text} <a href=x>{main(self.words(1, 4))}</a> {main(self.words(2, 20))}.</p>", f"<div>{text}</div>", f"<pre>{text}</pre>",
                f"<{self.pick('ul', 'ol')}>" + "".join(f"<li>{main(self.sentences(1, 2))}</li>" for _ in self.some(1, 6)) + "</ul></ol>",
                "<table>" + "".join(f"<tr><td>{main(self.words(1, 3))}<td>{main(self.words(1, 6))}" for _ in self.some(1, 6)) + "</table>"))
            if self.rng.random() < 0.06:
                parts.append(self.pick(self.advert(), self.form(), self.side()))
        body = "".join(parts) + self.pick("", "", "", self.element("div", "share social", self.links(2, 5)))
        if self.rng.random() < 0.3:
            body = self.element("div", "content entry-content text", body)
        return self.element("article article main div section", "article content post main story entry", body)

    def page(self) -> str:
        chance = lambda share, part: part() if self.rng.random() < share else ""
        middle = [chance(0.25, self.side), self.article(), chance(0.25, self.comments), chance(0.25, self.side), chance(0.15, self.form)]
        middle = "".join(middle)
        if self.rng.random() < 0.4:
            middle = self.element("div main", "wrapper container page layout", middle)
        return "".join([
            "<html><body>", chance(0.2, self.notice), chance(0.4, self.header), chance(0.7, self.menu), chance(0.4, self.advert), middle,
            chance(0.15, self.advert), chance(0.1, self.comments), chance(0.8, self.footer), chance(0.15, self.notice), self.pick("</body></html>", "")])


def sample_pages(pages: int = PAGES, seed: int = 3) -> Iterator[str]:
    """The same pages for the same arguments."""
    for i in range(pages):
        yield _Writer(seed * 1_000_003 + i).page()
