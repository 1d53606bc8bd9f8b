"""A small synthetic dataset of labelled pages for training the default extractor.

The pages combine common site components in three markup styles: semantic elements, descriptive
class names, and plain divs. The text is filler, since the extractor only learns from word counts.
"""

import random

import pyarrow as pa

# Maps each page component to its semantic element and a typical class name.
_PARTS = {
    "notice": ("dialog", "cookie-notice"),
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "advert": ("aside", "advert"),
    "column": ("main", "main-column"),
    "article": ("article", "post"),
    "byline": ("footer", "byline"),
    "related": ("aside", "related"),
    "comments": ("section id='comments'", "comments"),
    "sidebar": ("aside", "sidebar"),
    "signup": ("form", "newsletter"),
    "footer": ("footer", "site-footer"),
}
_STYLES = (
    ["semantic"],
    ["semantic", "named"],
    ["named"],
    ["semantic", "named", "bare"],
    ["bare"],
)
_BODIES = [["{}"]] * 3 + [["<div>{}</div>"] * count for count in (1, 1, 3)]


def generate_labelled_pages(num_pages: int = 1000, seed: int = 0) -> pa.Table:
    """Generate a table of pages with their ``html`` and the expected extracted ``text``."""
    rng = random.Random(seed)
    pages = [_PageGenerator(rng, _STYLES[i % len(_STYLES)]) for i in range(num_pages)]
    html = [page.render() for page in pages]
    return pa.table(
        {"html": html, "text": ["\n".join(page.main_text) for page in pages]}
    )


class _PageGenerator:
    def __init__(self, rng: random.Random, styles: list[str]):
        self.main_text: list[str] = []
        self._chance = rng
        self._styles = styles
        self._phrases = 0
        # Vary the boilerplate: some pages have almost none, while others have long passages of it.
        self._clutter = rng.choice([0, 0.5, 1, 1, 1, 1])
        self._wordiness = 1 if "bare" in styles else rng.choice([1, 2, 6])
        self._paragraph = rng.choice(
            ["<p>{}</p>"] * 4 + ["<div>{}</div>", "{}<br><br>"]
        )

    def render(self) -> str:
        site_name = self._chance.choice([self._link, self._words])(1, 3)
        masthead = self._chance.choice(
            [f"<div>{site_name}</div>"] * 3 + [f"<h1>{site_name}</h1>"]
        )
        masthead += self._maybe(0.5, f"<p>{self._words(2, 9)}</p>")
        top = [
            self._maybe(0.4, self._part("notice", self._blurb(8, 40))),
            self._maybe(0.7, self._part("header", masthead)),
            self._maybe(0.9, self._part("menu", self._links(1, 2))),
            self._maybe(0.5, self._part("advert", self._blurb(2, 25))),
        ]
        main_column = self._part("article", self._article()) + self._maybe(
            0.5, self._comments()
        )
        main_column += self._maybe(0.2, "".join(self._teaser() for _ in range(3)))
        headlines = f"<h3>{self._words(1, 3)}</h3>{self._links(2, 9)}"
        sidebar = self._part(
            "sidebar", headlines + self._maybe(0.4, self._blurb(10, 50))
        )
        middle = [self._chance.choice([main_column, self._part("column", main_column)])]
        middle.insert(self._chance.randrange(2), self._maybe(0.6, sidebar))
        bottom = [
            self._maybe(
                0.3, self._part("signup", f"{self._blurb(4, 20)}<input name='mail'>")
            ),
            self._maybe(
                0.9, self._part("footer", self._blurb(3, 30) + self._links(1, 2))
            ),
        ]
        return f"<html><body>{''.join(top + middle + bottom)}</body></html>"

    def _article(self) -> str:
        html = ""
        if self._chance.random() < 0.9:
            html = self._main("<h1>{}</h1>", 1, 14)
            if "bare" not in self._styles and self._chance.random() < 0.3:
                html = f"<header>{html}<p>{self._words(2, 8)}</p></header>"
        html += self._maybe(
            0.3, self._part("byline", f"{self._words(1, 4)} {self._link(2, 2)}")
        )
        max_words = self._chance.choice([12, 60, 160, 160])
        # Paragraphs either follow the headline directly or sit in one or more wrapper elements.
        for wrapper in self._chance.choice(_BODIES):
            paragraphs = [
                self._main(
                    self._paragraph, 1, self._chance.choice([8, max_words, max_words])
                )
                + self._insert()
                for _ in range(self._chance.choice([1, 2, 3, 5, 8]))
            ]
            html += wrapper.format("".join(paragraphs))
        return html

    def _insert(self) -> str:
        """Return a random element to insert between two paragraphs, or an empty string."""
        match self._chance.randrange(20):
            case 0 | 1:
                return self._main("<h2>{}</h2>", 1, 9)
            case 2:
                return f"<ul>{''.join(self._main('<li>{}</li>', 1, 20) for _ in range(3))}</ul>"
            case 3:
                return self._main("<blockquote><p>{}</p></blockquote>", 4, 50)
            case 4:
                return f"<table><tr>{''.join(self._main('<td>{}', 1, 4) for _ in range(3))}</table>"
            case 5:
                return self._part("advert", self._blurb(2, 20))
            case 6:
                return self._part("related", self._links(2, 9))
        return ""

    def _comments(self) -> str:
        entries = (
            f"<div><div>{self._link(1, 2)} {self._words(1, 3)}</div>"
            f"<p>{self._words(2, 60 * self._wordiness)}</p></div>"
            for _ in range(self._chance.randint(1, 5))
        )
        return self._part("comments", f"<h3>{self._words(1, 2)}</h3>{''.join(entries)}")

    def _teaser(self) -> str:
        return self._part(
            "article", f"<h3>{self._link(3, 9)}</h3><p>{self._words(8, 25)}</p>"
        )

    def _main(self, template: str, min_words: int, max_words: int) -> str:
        """Render an article block, possibly with a link, and record its text in ``main_text``."""
        words = self._words(min_words, max_words).split()
        self.main_text.append(" ".join(words))
        if len(words) > 1 and self._chance.random() < 0.25:
            num_link_words = self._chance.randint(1, min(len(words) * 3 // 4, 12))
            words[-num_link_words:] = [
                f"<a href='/'>{' '.join(words[-num_link_words:])}</a>"
            ]
        return template.format(" ".join(words))

    def _part(self, name: str, inner_html: str) -> str:
        element, class_name = _PARTS[name]
        start_tags = {
            "semantic": element,
            "named": f"div class='{class_name}'",
            "bare": "div",
        }
        start_tag = start_tags[self._chance.choice(self._styles)]
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def _blurb(self, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words * self._wordiness)
        text += self._maybe(0.5, f" {self._link(1, 4)}")
        return self._chance.choice(["{}", "<p>{}</p>"]).format(text)

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._chance.randint(2, 5))
        ]
        return self._chance.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href='/'>{self._words(min_words, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        self._phrases += 1
        return " ".join(
            [f"w{self._phrases:03}"] * self._chance.randint(min_words, max_words)
        )

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._chance.random() < probability * self._clutter else ""
