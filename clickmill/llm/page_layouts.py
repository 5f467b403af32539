"""Synthetic labelled pages for bootstrapping an extractor when no annotated real pages are available.

Randomly generated articles are rendered in common site layouts: semantic elements, divs with descriptive class names
or divs with opaque ones, with any mix of menus, sidebars, notices, adverts, forms and reader comments.
"""

import string
from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickmill.llm.page_trees import CONTENT_WORDS, BOILERPLATE_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "article": "article",
}
_GENERIC_CLASS_WORDS = "box col container inner row wrap"
_CLASS_WORDS_BY_ROLE = {
    **BOILERPLATE_WORDS,
    "article": CONTENT_WORDS,
    "body": CONTENT_WORDS,
    "plain": _GENERIC_CLASS_WORDS,
}

# Site markup styles, as (probability of a semantic tag, probability of a descriptive class name).
_MARKUP_STYLE_PROBS = [(1, 1), (1, 1), (1, 0.5), (0.5, 0.9), (0, 1), (0, 0.7), (0, 0)]


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of ``(html, main_text)``. Each page is deterministic given its seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [make_page(seed) for seed in batch["id"].to_pylist()]
            yield pa.record_batch(list(map(list, zip(*pages))), ["html", "main_text"])

    return spark.range(first_seed, first_seed + num_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def make_page(seed: int) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    page = _SyntheticPage(seed)
    return page.markup(), "\n".join(page.main_blocks)


class _SyntheticPage:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._semantic, self._named = self._random.choice(_MARKUP_STYLE_PROBS)
        self._busy = self._random.choice([0.1, 0.3, 0.6, 1])
        self._paragraph_words = self._random.choices(
            [2, 5, 15, 40, 40, 90, 90, 400], k=self._random.randint(1, 3)
        )
        self._paragraph_tag = "div" if self._chance(0.1) else "p"
        self.main_blocks = []

    def markup(self) -> str:
        if self._chance(0.04):
            return (
                self._article()
                if self._chance(0.4)
                else self._times(1, 3, self._paragraph)
            )
        top = self._some((0.5, self._notice), (0.8, self._header), (8, self._menu))
        top += self._advert() * self._chance(0.5)
        content = (
            self._frame("article")("")
            if self._chance(0.04 * self._named)
            else self._article()
        )
        content += self._some(
            (0.4, self._teasers), (0.3, self._advert), (0.7, self._comments)
        )
        if self._chance(0.3):
            content = self._frame(
                "body", "main" if self._chance(self._semantic) else "div"
            )(content)
        columns = [
            self._some((0.3, self._sidebar)),
            content,
            self._some((0.6, self._sidebar)),
        ]
        content = "".join(columns)
        if self._chance(0.08):
            content = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        elif self._chance(0.05):
            content = f'<div class="with-sidebar">{content}</div>'
        elif self._chance(0.3):
            content = self._frame("plain")(content)
        body = (
            top
            + content
            + self._some((0.3, self._form), (9, self._footer), (0.3, self._notice))
        )
        if self._chance(0.3):
            body = self._frame("plain", "form" if self._chance(0.1) else "div")(body)
        return f"<html><head><title>{self._words(2, 8)}</title></head><body>{body}</body></html>"

    def _chance(self, prob: float) -> bool:
        return self._random.random() < prob

    def _some(self, *components: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            render()
            for weight, render in components
            if self._chance(weight * self._busy)
        )

    def _times(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._random.choices(
            range(2, 10), k=self._random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._random.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        period_prob = self._random.choice([0, 0.08, 0.15, 0.3])
        words = self._words(min_words, max_words).split()
        return " ".join(
            word + "." * self._chance(period_prob) for word in words
        ) + "." * (period_prob > 0)

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._prose(1, max_words)}</a> '

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.3):
            return self._times(2, 8, lambda: self._link(max_words))
        return (
            f"<ul>{self._times(2, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        )

    def _text_block(self, min_words: int, max_words: int) -> str:
        text = f"{self._prose(min_words, max_words)} {self._link() * self._chance(0.4)}"
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _frame(self, role: str, tag: str = "div") -> Callable[[str], str]:
        """Return a function that wraps HTML in an element for ``role``, using this page's markup style."""
        is_semantic = role in _SEMANTIC_TAGS and self._chance(self._semantic)
        tag, class_name = _SEMANTIC_TAGS[role] if is_semantic else tag, ""
        if self._chance(self._named * (0.3 if is_semantic else 1)):
            class_name = self._random.choice(_CLASS_WORDS_BY_ROLE[role].split())
            if role in BOILERPLATE_WORDS and self._chance(0.2):
                class_name = (
                    f"{self._random.choice(CONTENT_WORDS.split())}-{class_name}"
                )
        elif not is_semantic and self._chance(0.8):
            class_name = f"x{self._random.randrange(1000)}"
        return lambda inner: (
            f'<{tag} class="{class_name}">{inner}</{tag}>'
            if class_name
            else f"<{tag}>{inner}</{tag}>"
        )

    def _subtitle(self) -> str:
        return f"<h3>{self._prose(1, 3)}</h3>" * self._chance(0.6)

    def _menu(self) -> str:
        return self._frame("menu")(self._links())

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1"])
        site_name = f"<{tag}>{self._link(3) if self._chance(0.6) else self._words(1, 4)}</{tag}>"
        return self._frame("header")(
            site_name
            + self._some((0.4, lambda: self._text_block(3, 12)), (0.6, self._menu))
        )

    def _footer(self) -> str:
        wrap = self._frame("footer")
        return wrap(
            self._some((0.6, self._links))
            + self._times(1, 2, lambda: self._text_block(3, 40))
        )

    def _notice(self) -> str:
        return self._frame("notice")(
            self._text_block(6, 50) + "<button>ok</button>" * self._chance(0.6)
        )

    def _advert(self) -> str:
        return self._frame("advert")(
            self._link(12) if self._chance(0.3) else self._text_block(2, 40)
        )

    def _form(self) -> str:
        fields = self._times(1, 3, lambda: f"<label>{self._words(1, 3)}</label><input>")
        return self._frame("form", "form")(
            self._subtitle() + self._text_block(3, 25) + fields
        )

    def _teasers(self) -> str:
        wrap = self._frame(
            "plain", "article" if self._chance(0.3 * self._semantic) else "div"
        )
        teasers = self._times(
            2, 4, lambda: wrap(f"<h4>{self._link(8)}</h4><p>{self._prose(5, 25)}</p>")
        )
        return self._frame("sidebar")(
            self._subtitle() + (teasers if self._chance(0.4) else self._links(9))
        )

    def _sidebar(self) -> str:
        about = self._subtitle() + self._times(0, 3, lambda: self._text_block(8, 70))
        return self._frame("sidebar")(
            about
            + self._some((1, self._teasers), (0.3, self._advert), (0.2, self._form))
        )

    def _byline(self) -> str:
        return self._frame("byline")(
            self._links()
            if self._chance(0.5)
            else f"{self._words(1, 4)} {self._link()}"
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        wrap = self._frame(self._random.choice(["comments", "comments", "plain"]), tag)
        wrap_body = self._frame("body")
        author_template = self._random.choice(
            ["<div>{}</div>", "<b>{}</b>", '<a href="/">{}</a>', "<p>{}</p>", ""]
        )
        is_nested = self._chance(0.3)
        has_reply = self._chance(0.5)
        max_words = self._random.choice([20, 60, 120])

        def render_comment() -> str:
            text = self._times(1, 2, lambda: f"<p>{self._prose(3, max_words)}</p>")
            comment_html = author_template.format(self._words(1, 4)) + (
                wrap_body(text) if is_nested else text
            )
            return wrap(comment_html + self._link() * has_reply)

        return self._frame("comments")(
            self._subtitle()
            + self._times(1, 7, render_comment)
            + self._some((0.4, self._form))
        )

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 5 and self._chance(0.25):
            link_start = self._random.randrange(len(words) - 3)
            words[link_start : link_start + 3] = [
                f'<a href="/">{" ".join(words[link_start : link_start + 3])}</a>'
            ]
        return f"<{tag}>{'<b>' * self._chance(0.2)}{' '.join(words)}{'<br>' * self._chance(0.2)}</{tag}>"

    def _paragraph(self) -> str:
        return self._main(
            self._paragraph_tag,
            self._prose(1, self._random.choice(self._paragraph_words)),
        )

    def _passage(self) -> str:
        def render_row() -> str:
            return f"<tr>{self._times(2, 3, lambda: self._main('td', self._words(1, 4)))}</tr>"

        def render_list() -> str:
            max_words = self._random.choice([2, 8, 25])
            return f"<ul>{self._times(2, 5, lambda: self._main('li', self._prose(1, max_words)))}</ul>"

        return self._paragraph() + self._some(
            (
                0.08 / self._busy,
                lambda: self._main("h2", self._words(1, 8)) + self._paragraph(),
            ),
            (0.06 / self._busy, render_list),
            (0.05, lambda: f"<blockquote>{self._paragraph()}</blockquote>"),
            (
                0.04,
                lambda: f"<figure><img>{self._main('figcaption', self._prose(2, 14))}</figure>",
            ),
            (0.03, lambda: f"<table>{self._times(2, 3, render_row)}</table>"),
            (0.1 * self._named, self._advert),
            (0.03 * self._named, self._notice),
            (0.03, self._teasers),
            (0.02, self._form),
        )

    def _article(self) -> str:
        title = (
            self._main(self._random.choice(["h1"] * 6 + ["h2"]), self._prose(1, 12))
            if self._chance(0.93)
            else ""
        )
        title += self._some((0.4, self._byline))
        if self._chance(0.2):
            title = self._frame("header")(title)
        if self._chance(0.06):
            halves = [self._times(1, 5, self._passage) for _ in range(2)]
            first_half = self._frame("plain")(title + halves[0])
            second_half = self._frame("plain")(halves[1])
            title = ""
            body = first_half + self._advert() * self._chance(self._named) + second_half
        elif self._chance(0.15):
            wrap_section = self._frame("plain", "section" if self._semantic else "div")
            render_heading = (
                (lambda: self._main("h2", self._words(1, 8)))
                if self._chance(0.6)
                else str
            )
            body = self._times(
                2,
                4,
                lambda: wrap_section(
                    render_heading() + self._times(1, 4, self._passage)
                ),
            )
        else:
            body = self._times(
                1, self._random.choice([1, 2, 4, 4, 8, 8, 16, 40]), self._passage
            )
        if self._chance(0.3):
            body = self._frame("body")(body)
        body += self._some(
            (0.3, self._byline),
            (0.15 * self._named, self._footer),
            (0.2, self._comments),
        )
        wrap = self._frame("article")
        return title + wrap(body) if self._chance(0.08) else wrap(title + body)
