"""Invented web pages with known main text, to train the page classifier on.

Layouts vary in what a classifier could lean on: semantic elements, speaking
class names or neither, long and short articles, adverts and share bars inside
the article, reader comments that look like its paragraphs.
"""

from __future__ import annotations

import random

# Stands in front of every piece of main text; real pages do not use it.
MARK = "\ue000"

SYLLABLES = "an ber co den el fi gra ho in jo ka lo mi ne or pa que ri sta tu va wen".split()
CONTENT_NAMES = ["content", "article-body", "post", "entry-content", "main", "story", "text", "page-body"]
ASIDE_PARTS = {
    "nav": ["nav", "menu", "main-menu", "navbar", "breadcrumb"],
    "header": ["header", "site-header", "masthead", "topbar"],
    "aside": ["sidebar", "widget", "related", "recommended"],
    "footer": ["footer", "site-footer", "copyright", "legal"],
    "form": ["search", "newsletter", "subscribe", "login"],
    "section": ["comments", "comment-list", "reader-comments", "discussion"],
    "div": ["ad", "advert", "banner", "promo", "sponsored", "cookie-notice", "notice", "popup", "share",
            "social", "consent"],
}


class _Page:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.semantic = self.random.random() < 0.6
        self.named = self.random.random() < 0.7

    def words(self, least: int, most: int) -> str:
        r = self.random
        found = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) + r.choices(["", ",", "."], [12, 1, 1])[0]
                 for _ in range(r.randint(least, most))]
        return " ".join(found).capitalize() + r.choice([".", ".", ""])

    def element(self, tag: str, name: str, inner: str) -> str:
        """An element, or a div, with or without a speaking class or id."""
        tag = tag if self.semantic else "div"
        named = f' {self.random.choice(["class", "id"])}="{name}"' if self.named or tag == "div" and \
            self.random.random() < 0.7 else ""
        return f"<{tag}{named}>{inner}</{tag}>"

    def links(self) -> str:
        items = "".join(f'<li><a href="/{i}">{self.words(1, 3)}</a></li>'
                        for i in range(self.random.randint(2, 9)))
        return f"<ul>{items}</ul>"

    def part(self, tag: str) -> str:
        r, name = self.random, self.random.choice(ASIDE_PARTS[tag])
        if tag == "nav":
            inner = self.links()
        elif tag == "form":
            inner = f"<label>{self.words(1, 5)}</label><input><button>{self.words(1, 2)}</button>"
        elif tag == "section":
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f'<div class="comment"><b>{self.words(1, 2)}</b><p>{self.words(4, 60)}</p></div>'
                for _ in range(r.randint(1, 6)))
            return f'<{tag} class="{name}">{inner}</{tag}>'
        elif tag == "footer":
            inner = f"&copy; {self.words(2, 25)}"
        else:
            inner = r.choice([self.words(2, 25), f"<p>{self.words(3, 25)}</p>", self.links(),
                              f"<h3>{self.words(1, 4)}</h3>{self.links()}"])
        return self.element(tag, name, inner)

    def main(self) -> str:
        r = self.random
        blocks = [f"<h1>{MARK}{self.words(2, 12)}</h1>"] if r.random() < 0.85 else []
        for _ in range(r.choice([1, 1, 2, 3, 5, 8, 14])):
            text = MARK + self.words(r.choice([1, 3, 10, 30]), 120)
            if r.random() < 0.2:
                text = text.replace(" ", f' <a href="#">{self.words(1, 4)}</a> ', 1)
            kind = r.random()
            if kind < 0.75:
                blocks.append(r.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>"]).format(text))
            elif kind < 0.85:
                blocks.append(f"<h2>{MARK}{self.words(1, 8)}</h2><p>{text}</p>")
            elif kind < 0.92:
                items = "".join(f"<li>{MARK}{self.words(2, 20)}</li>" for _ in range(r.randint(2, 6)))
                blocks.append(f"<ul>{items}</ul>")
            elif kind < 0.96:
                blocks.append(f"<blockquote>{text}</blockquote>")
            else:
                blocks.append(f"<table><tr><td>{text}</td><td>{MARK}{self.words(1, 4)}</td></tr></table>")
        if r.random() < 0.3:
            blocks.insert(r.randint(0, len(blocks)), self.part("div"))
        if r.random() < 0.15:
            blocks.append(self.part("section"))
        return self.element(r.choice(["article", "main"]), r.choice(CONTENT_NAMES), "".join(blocks))

    def html(self) -> str:
        r = self.random
        before = [self.part(t) for t in ("header", "nav", "div", "form", "aside") if r.random() < 0.45]
        after = [self.part(t) for t in ("section", "aside", "div", "form", "nav", "footer") if r.random() < 0.45]
        r.shuffle(before)
        body = "".join([*before, self.main(), *after])
        if r.random() < 0.4:
            body = f'<div class="{r.choice(["wrapper", "container", "page"])}">{body}</div>'
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{body}</body></html>"


def page(seed: int) -> str:
    """One page; its main text carries MARK."""
    return _Page(seed).html()
