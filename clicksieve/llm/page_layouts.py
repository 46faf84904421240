"""Generate synthetic labelled pages in common web layouts.

They augment the extractor's training set with regions and markup styles that may be missing from
a sample of real pages. Only the structure of the text matters, so the words are random.
"""

import random

from clicksieve.llm.page_blocks import REGION_NAMES

_SEMANTIC_TAG_BY_REGION = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_REGIONS_BEFORE_ARTICLE = ("notice", "header", "menu", "advert", "sidebar")
_REGIONS_WITHIN_ARTICLE = ("advert", "extras", "sidebar", "form", "notice", "menu")
_REGIONS_AT_ARTICLE_END = ("extras", "footer", "comments")
_REGIONS_AFTER_ARTICLE = ("comments", "form", "sidebar", "advert", "footer", "notice")


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pages as ``(html, main_text)`` pairs."""
    return [
        _LayoutGenerator(random.Random(f"{seed}/{index}")).page()
        for index in range(count)
    ]


class _LayoutGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._dice = rng
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        before = self._regions(_REGIONS_BEFORE_ARTICLE, 0.6)
        article = self._article()
        after = self._regions(_REGIONS_AFTER_ARTICLE)
        template = self._dice.choice(
            [
                "{}<article>{}</article>{}",
                "{}<main><article>{}</article></main>{}",
                "{}<main><article>{}</article>{}</main>",
                "{}<main>{}</main>{}",
                '{}<div class="post">{}</div>{}',
                '<div>{}<div id="content"><section>{}</section></div>{}</div>',
                "{}<div>{}</div>{}",
                "<table><tr><td>{}</td><td>{}</td><td>{}</td></tr></table>",
            ]
        )
        body = template.format(before, article, after)
        standalone_link = (
            f"<div>{self._link()}</div>" if self._dice.random() < 0.3 else ""
        )
        return (
            f"<html><body>{standalone_link}{body}{standalone_link}</body></html>",
            "\n".join(self._main_text),
        )

    def _article(self) -> str:
        parts = []
        if self._dice.random() < 0.85:
            title = self._kept(
                "<h1>{}</h1>", self._dice.choice([self._phrase, self._prose])()
            )
            byline = f'<p class="byline">{self._phrase()}</p>'
            parts.append(
                self._dice.choice([title, title, f"<header>{title}{byline}</header>"])
            )
        parts.append(self._kept("<p>{}</p>", self._prose()))
        for _ in range(self._dice.randint(0, 9)):
            parts += [self._regions(_REGIONS_WITHIN_ARTICLE, 0.04), self._passage()]
        return "".join(parts) + self._regions(_REGIONS_AT_ARTICLE_END, 0.15)

    def _passage(self) -> str:
        outer, inner, max_items, generate_text = self._dice.choice(
            [
                *[("{}", "<p>{}</p>", 3, self._prose)] * 5,
                ("{}", "<p>{}</p>", 1, self._phrase),
                ("{}", '<p><a href="/">{}</a></p>', 1, self._phrase),
                ("{}", "<p>{}</p>", 1, lambda: f"© {self._prose()}"),
                ("{}", "<div>{}</div>", 2, self._prose),
                ("{}", "{}<hr>", 1, self._prose),
                ("{}", "<h2>{}</h2>", 1, self._phrase),
                ("{}", "<h3>{}</h3>", 1, self._phrase),
                ("{}", "<pre>{}</pre>", 1, self._phrase),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, self._prose),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1, self._phrase),
                ("<ul>{}</ul>", "<li>{}</li>", 4, self._phrase),
                ("<ol>{}</ol>", "<li>{}</li>", 3, self._prose),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 4, self._phrase),
            ]
        )
        count = self._dice.randint(1, max_items)
        return outer.format(
            "".join(self._kept(inner, generate_text()) for _ in range(count))
        )

    def _regions(self, regions: tuple[str, ...], probability: float = 0.5) -> str:
        return "".join(
            self._region(name) for name in regions if self._dice.random() < probability
        )

    def _region(self, region: str) -> str:
        links = [self._link() for _ in range(self._dice.randint(2, 5))]
        link_lists = [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        snippet = f"<b>{self._phrase()}</b><p>{self._prose()}</p>"
        threads = [
            f"<{tag}>{snippet}</{tag}>" * len(links) for tag in ("div", "article")
        ]
        variants = {
            "menu": link_lists,
            "extras": link_lists,
            "header": [
                f"<h1>{links[0]}</h1>",
                f"<h1>{self._phrase()}</h1>",
                snippet,
                *link_lists,
            ],
            "footer": [f"© {self._prose()}", f"<p>{self._prose()}</p>", *link_lists],
            "comments": [f"<h3>{self._phrase()}</h3>{thread}" for thread in threads]
            + [snippet],
        }.get(
            region,
            [self._prose(), snippet, f"<h2>{self._phrase()}</h2>{link_lists[1]}"],
        )
        inner_html = self._dice.choice(variants)
        if region in _SEMANTIC_TAG_BY_REGION and self._dice.random() < 0.5:
            return f"<{_SEMANTIC_TAG_BY_REGION[region]}>{inner_html}</{_SEMANTIC_TAG_BY_REGION[region]}>"
        tag = self._dice.choice(["div", "div", "section"])
        return f'<{tag} class="{self._dice.choice(REGION_NAMES[region].split())}">{inner_html}</{tag}>'

    def _kept(self, template: str, text: str) -> str:
        self._main_text.append(text)
        return template.format(text)

    def _link(self) -> str:
        return f'<a href="/">{self._phrase()}</a>'

    def _phrase(self) -> str:
        return self._words(self._dice.randint(1, 6))

    def _prose(self) -> str:
        return self._words(round(2 ** self._dice.uniform(2.5, 6.5))) + "."

    def _words(self, count: int) -> str:
        return " ".join(f"w{self._dice.randrange(10_000)}" for _ in range(count))
