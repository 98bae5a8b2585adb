"""Generate synthetic web pages with random layouts, along with their expected article text."""

import random

from tests.llm.support import prose

# Template slots: _NESTINGS takes (headline, body); _PAGE_LAYOUTS takes (before, article, after).
_NESTINGS = ("{}{}", "{}{}", "{}<div>{}</div>", "<div>{}</div><div>{}</div>")
_PAGE_LAYOUTS = ("{}{}{}", "{}<div>{}{}</div>", "<table><tr><td>{}<td>{}<td>{}</table>")


class _PageGenerator:
    """Generate page sections whose class names are semantic with `hint_probability`, or random."""

    def __init__(self, seed: int, hint_probability: float):
        self.dice = random.Random(seed)
        self.hinted = hint_probability

    def words(self, min_words: int, max_words: int) -> str:
        return prose(self.dice.getrandbits(32), self.dice.randint(min_words, max_words))

    def maybe(self, markup: str, probability: float = 0.5) -> str:
        return markup * (self.dice.random() < probability)

    def box(self, css_class: str, content: str, tag: str = "div") -> str:
        if self.dice.random() >= self.hinted:
            return f"<div class=k{self.dice.getrandbits(16)}>{content}</div>"
        tag = self.dice.choice([tag, "div"])
        return f"<{tag} class={css_class}>{content}</{tag}>"

    def remark(self, css_class: str, min_words: int, max_words: int) -> str:
        template = self.dice.choice(["{}.", "<p>{}.</p>"])
        return self.box(css_class, template.format(self.words(min_words, max_words)))

    def links(self, max_words: int) -> str:
        count = self.dice.randint(3, 8)
        links = [f"<a href=/>{self.words(1, max_words)}</a>" for _ in range(count)]
        return self.dice.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )

    def comments(self) -> str:
        template = self.dice.choice(
            [
                "<div class=e1><div>{}</div><p>{}.</p></div>",
                "<div class=e1><b>{}</b> {}.</div>",
                "<p><a href=/u>{}</a>: {}.</p>",
            ]
        )
        count = self.dice.randint(1, 6)
        body = "".join(
            template.format(self.words(1, 2), self.words(3, 70)) for _ in range(count)
        )
        label = self.dice.choice([f"{count} comments", self.words(1, 2)])
        return self.box(
            "comments", self.maybe(f"<h3>{label}</h3>", 0.7) + body, "section"
        )

    def article(self, headline: str) -> tuple[str, list[str]]:
        style = self.dice.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div class=t>{}</div>", "{}<br><br>"]
        )
        texts, body = [headline], ""
        for block_index in range(self.dice.choice([1, 2, 3, 5, 8, 20])):
            template, count, max_words, suffix = (
                style,
                1,
                self.dice.choice([4, 40, 40, 200]),
                ".",
            )
            if block_index and self.dice.random() < 0.25:
                template, count, max_words, suffix = self.dice.choice(
                    [
                        ("<h2>{}</h2>", 1, 6, ""),
                        ("<ul><li>{}<li>{}<li>{}</ul>", 3, 9, ""),
                        ("<blockquote><p>{}</p></blockquote>", 1, 30, "."),
                    ]
                )
            texts += [self.words(1, max_words) + suffix for _ in range(count)]
            body += self.maybe(self.remark("advert", 5, 25), 0.05 * bool(block_index))
            body += template.format(*texts[-count:])
        nesting = self.dice.choice(_NESTINGS)
        return (
            self.box("story", nesting.format(f"<h1>{headline}</h1>", body), "article"),
            texts,
        )


def generate_random_page(seed: int, hint_probability: float) -> tuple[str, list[str]]:
    """Return the HTML of a random page and the text blocks of its article."""
    site = _PageGenerator(seed, hint_probability)
    site_name = site.words(1, 2)
    headline = site.words(3, 10)
    article, texts = site.article(headline)
    logo = site.dice.choice(
        ["<h1>{}</h1>", "<a href=/>{}</a>", "<div>{}</div>"]
    ).format(site_name)
    about = f"<h3>{site.words(1, 3)}</h3>{site.maybe(f'<p>{site.words(10, 60)}.</p>')}"
    before = [
        site.box("header", logo, "header"),
        site.box("menu", site.links(2), "nav"),
    ]
    after = [site.maybe(site.comments(), 0.7)]
    for boilerplate in (
        site.remark("cookie", 15, 45),
        site.remark("advert", 5, 25),
        site.box("sidebar", about + site.links(8), "aside"),
        f"<form><p>{site.words(8, 20)}.</p><input><button>Send</button></form>",
    ):
        site.dice.choice([before, after, []]).append(boilerplate)
    copyright_html = f"<p>© {site.words(2, 30)}.</p>{site.maybe(site.links(2))}"
    footer = site.box("footer", copyright_html, "footer")
    layout = site.dice.choice(_PAGE_LAYOUTS)
    title = site.dice.choice([headline, f"{headline} | {site_name}", site_name])
    body = layout.format("".join(before), article, "".join(after)) + footer
    return f"<html><head><title>{title}</title></head><body>{body}</body></html>", texts
