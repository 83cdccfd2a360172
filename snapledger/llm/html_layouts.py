"""Synthetic training pages for main text extraction, for use when no labelled pages are available.

Each page is randomly assembled from common site components, so its main text is known by construction. Markup varies
by site: some use semantic tags, some descriptive class names, some neither, and some misleading names. The text is
filler, since the model only uses structure, names and lengths.
"""

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapledger.llm.html_tree import ROLE_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "related": "aside",
}
_NEUTRAL_NAMES = (
    "box",
    "col",
    "container",
    "grid",
    "inner",
    "item",
    "list",
    "page",
    "row",
    "site",
    "wrapper",
    "x7f",
)
_MISLEADING_NAMES = (
    "has-sidebar",
    "layout-sidebar-right",
    "with-ads",
    "no-header",
    "comments-open",
    "tag-social",
)
_GENRES = (
    "commentary",
    "reviews",
    "top-story",
    "legal-advice",
    "popular",
    "social-affairs",
)
_PAGES_PER_TASK = 200


def generate_pages(spark: SparkSession, n_pages: int, seed: int = 0) -> DataFrame:
    """Generate synthetic pages with ``page_id``, ``html`` and ``main_text``. Deterministic for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, main_text = zip(
                *(
                    generate_page(f"{seed}:{page_id}")
                    for page_id in batch["id"].to_pylist()
                ),
                strict=True,
            )
            yield pa.record_batch(
                {"page_id": batch["id"], "html": html, "main_text": main_text}
            )

    page_ids = spark.range(n_pages, numPartitions=n_pages // _PAGES_PER_TASK + 1)
    return page_ids.mapInArrow(
        generate_batches, "page_id bigint, html string, main_text string"
    )


def generate_page(seed: str) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    generator = _SiteGenerator(random.Random(seed))
    return generator.page(), "\n\n".join(generator.main_blocks)


class _SiteGenerator:
    """Generates page components in one randomly sampled site style."""

    def __init__(self, rng: random.Random):
        self._draw = rng
        self._semantic_share = rng.choice([0, 0, 0.6, 1, 1])
        self._named_share = rng.choice([0, 0.6, 1, 1])
        self._nesting_share = rng.choice([0, 0, 0.2, 0.5])
        self._clutter = rng.choice([0.05, 0.25, 0.5, 0.8, 1])
        self._paragraph_tag = rng.choices(["p", "div", "br"], [12, 2, 1])[0]
        self._paragraph_words = rng.choice([2, 8, 20, 40, 60, 100])
        self._wordiness = rng.choice([0.1, 0.5, 1, 1, 1, 4])
        self._is_small = self._chance(0.6)
        self._insert_share = rng.choice([0, 0, 0, 0, 0.2])
        self.main_blocks: list[str] = []

    def page(self) -> str:
        """Generate a full page. A small fraction of pages contain only an article, or no article at all."""
        if self._chance(0.1):
            return self._story(is_bare=True)
        if self._chance(0.03):
            return self._block(
                self._draw.choice(["body", "div", "h1", "p", "pre"]),
                self._paragraph_words,
            )
        top = self._some((0.5, self._notice)) + (
            self._masthead() if self._chance(0.7) else ""
        )
        top += self._some((0.6, self._advert), (1.5, self._menu))
        side_column = self._some((0.8, self._sidebar), (0.2, self._advert))
        main_column = self._some(
            (0.2, self._menu), (0.15, self._advert), (0.1, self._notice)
        )
        main_column += (
            "" if self._named_share == 1 and self._chance(0.08) else self._story()
        )
        related, comments, form = map(
            self._announced, (self._related, self._comments, self._form)
        )
        main_column += self._some(
            (0.4, related), (0.25, self._advert), (0.7, comments), (0.25, form)
        )
        if self._chance(0.5):
            main_column = self._part("content", main_column, "main")
        columns = (
            [main_column, side_column]
            if self._chance(0.6)
            else [side_column, main_column]
        )
        if self._chance(0.1):
            columns = [self._links(), *columns] if self._chance(0.5) else columns
            body = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            body = (
                self._wrapper("".join(columns))
                if self._chance(0.4)
                else "".join(columns)
            )
        bottom = self._some(
            (0.15, self._comments), (0.2, self._form), (0.15, self._advert)
        )
        bottom += self._footer() if self._chance(0.75) else ""
        page = top + body + bottom + self._some((0.3, self._notice))
        if self._chance(0.04):
            return f'<form id="form1"><input type="hidden">{page}</form>'
        return self._wrapper(page) if self._chance(0.3) else page

    def _chance(self, prob: float) -> bool:
        return self._draw.random() < prob

    def _length(self, scale: float | None = None) -> int:
        return (
            int((scale or self._paragraph_words) * self._draw.lognormvariate(-0.3, 0.9))
            + 1
        )

    def _words(self, count: int) -> str:
        return " ".join(
            f"{self._draw.getrandbits(self._draw.choice([16, 20, 28])):x}"
            for _ in range(count)
        )

    def _filler(self, typical_words: int) -> str:
        return self._words(self._length(typical_words * self._wordiness))

    def _text(self, tag: str, typical_words: int) -> str:
        return f"<{tag}>{self._filler(typical_words)}</{tag}>"

    def _count(self, min_count: int, max_count: int) -> int:
        return self._draw.randint(
            min_count, min(min_count + 1, max_count) if self._is_small else max_count
        )

    def _repeat(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(builder() for _ in range(self._count(min_count, max_count)))

    def _some(self, *components: tuple[float, Callable[[], str]]) -> str:
        selected = [
            builder
            for prob, builder in components
            if self._chance(prob * self._clutter)
        ]
        return "".join(
            builder()
            for builder in (
                self._draw.sample(selected, len(selected))
                if self._chance(0.3)
                else selected
            )
        )

    def _name(self, role: str) -> str:
        keyword = self._draw.choice(ROLE_WORDS[role].split())
        affix = self._draw.choice(
            [*_NEUTRAL_NAMES, "article", "content", "main", "post", "text"]
        )
        return self._draw.choice(
            [keyword, keyword, f"{affix}-{keyword}", f"{keyword}-{affix}"]
        )

    def _part(
        self,
        role: str,
        inner_html: str,
        semantic_tag: str | None = None,
        is_telling: bool = False,
    ) -> str:
        """Build an element with the given role. ``is_telling`` forces its tag or class to identify the role."""
        while self._chance(self._nesting_share):
            inner_html = (
                f'<div class="{self._draw.choice(_NEUTRAL_NAMES)}">{inner_html}</div>'
            )
        # Boilerplate with more text than the article can only be distinguished from it by markup.
        is_telling |= role != "content" and 20 * self._wordiness > self._paragraph_words
        tag = (
            (semantic_tag or _SEMANTIC_TAGS.get(role))
            if self._chance(self._semantic_share)
            else None
        )
        use_role_class = self._chance(self._named_share * (0.5 if tag else 1)) or (
            is_telling and not tag
        )
        class_name = (
            self._name(role) if use_role_class else self._draw.choice(_NEUTRAL_NAMES)
        )
        if role == "content" and self._chance(0.1):
            class_name += f" {self._draw.choice(_MISLEADING_NAMES)}"
        elif tag == "article" and "<h1>" in inner_html and self._chance(0.1):
            class_name = self._draw.choice(_GENRES)
        tag = tag or self._draw.choice(["div", "div", "section"])
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrapper(self, inner_html: str) -> str:
        if self._chance(0.3):
            return self._part("content", inner_html, "main")
        class_names = (
            (*_MISLEADING_NAMES, "content-sidebar-wrap", "nav-offset")
            if self._chance(0.2)
            else _NEUTRAL_NAMES
        )
        return f'<div class="{self._draw.choice(class_names)}">{inner_html}</div>'

    def _link(self, typical_words: int = 2) -> str:
        return f'<a href="/">{self._words(self._length(typical_words))}</a>'

    def _links(self, typical_words: int = 1) -> str:
        links = [self._link(typical_words) for _ in range(self._count(2, 7))]
        if self._chance(0.6):
            return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        return self._draw.choice([" ", " | ", "<br>"]).join(links)

    def _blurb(self, typical_words: int) -> str:
        if self._chance(0.4):
            return self._filler(typical_words)
        return self._repeat(1, 2, lambda: self._text("p", typical_words))

    def _title(self) -> str:
        return (
            self._text(self._draw.choice(["h2", "h3", "h4", "div"]), 2)
            if self._chance(0.6)
            else ""
        )

    def _announced(self, builder: Callable[[], str]) -> Callable[[], str]:
        """Wrap a builder to randomly prepend a heading outside the component's container."""
        return (
            lambda: (
                self._text(self._draw.choice(["h2", "h3", "h4"]), 3)
                if self._chance(0.3)
                else ""
            )
            + builder()
        )

    def _menu(self) -> str:
        if self._chance(0.15 * self._named_share):
            return f'<ul class="{self._name("menu")}">{self._repeat(3, 7, lambda: f"<li>{self._link(1)}</li>")}</ul>'
        return self._part(
            "menu",
            self._links() + (self._text("span", 3) if self._chance(0.15) else ""),
        )

    def _masthead(self) -> str:
        tag = self._draw.choice(["h1", "h1", "div", "p", "span"])
        brand = (
            f"<{tag}>{self._link()}</{tag}>"
            if self._chance(0.4)
            else self._text(tag, 2)
        )
        extras = self._some(
            (0.5, lambda: self._text("p", 8)), (0.6, self._menu), (0.2, self._form)
        )
        return self._part("header", brand + extras)

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some((0.6, self._links), (0.2, self._menu)) + self._blurb(14),
        )

    def _one_liner(self, role: str, typical_words: int) -> str:
        tag = self._draw.choice(["p", "p", "div", "span"])
        element = (
            f'<{tag} class="{self._name(role)}">{self._filler(typical_words)}</{tag}>'
        )
        return f"<div>{element}</div>" if tag == "span" else element

    def _notice(self, is_telling: bool = False) -> str:
        if self._chance(0.2):
            return self._one_liner("notice", 20)
        dismiss_control = self._draw.choice(
            ["", "<button>OK</button>", f" {self._link()}"]
        )
        return self._part(
            "notice",
            self._blurb(25) + dismiss_control,
            is_telling=is_telling or self._chance(0.6),
        )

    def _advert(self, is_telling: bool = False) -> str:
        if self._chance(0.2):
            return self._one_liner("advert", 12)
        if self._chance(0.3):
            return self._part(
                "advert", f'<a href="/"><img>{self._words(self._length(8))}</a>'
            )
        ad_html = self._blurb(14) + (self._link() if self._chance(0.4) else "")
        return self._part("advert", ad_html, is_telling=is_telling or self._chance(0.7))

    def _form(self) -> str:
        fields = self._repeat(
            1,
            3,
            lambda: self._draw.choice(
                ["<input>", f"<p>{self._text('label', 2)}<input></p>"]
            ),
        )
        intro = self._title() + (self._blurb(14) if self._chance(0.6) else "")
        if self._chance(0.5):
            return f"<form>{intro}{fields}<button>Send</button></form>"
        return self._part(
            "form", f"{intro}<form>{fields}<button>Send</button></form>", "section"
        )

    def _teaser(self) -> str:
        tag = "article" if self._semantic_share == 1 else "div"
        return f"<{tag}><h3>{self._link(7)}</h3>{self._text('p', 18)}</{tag}>"

    def _related(self, is_telling: bool = False) -> str:
        if self._chance(0.65):
            return self._part(
                "related", self._title() + self._links(self._draw.choice([1, 7]))
            )
        return self._part(
            "related",
            self._title() + self._repeat(2, 4, self._teaser),
            is_telling=is_telling,
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            inner_html = self._title() + (
                self._links(4) if self._chance(0.6) else self._text("p", 30)
            )
            return f"<div>{inner_html}</div>" if wrap_in_div else inner_html

        wrap_in_div = self._chance(0.5)
        extras = self._some((0.3, self._advert), (0.2, self._form), (0.2, self._teaser))
        return self._part("sidebar", self._repeat(1, 3, build_widget) + extras)

    def _comments(self, is_telling: bool = False) -> str:
        typical_words = self._draw.choice([10, 30, 70])
        tag = self._draw.choice(["div", "div", "li", "article"])
        has_author = self._chance(0.75)
        has_reply = self._chance(0.5)
        has_author_link = self._chance(0.5)
        class_name = (
            self._name("comments") if self._chance(0.7 * self._named_share) else "item"
        )

        def build_comment() -> str:
            author = f"<div>{self._link() if has_author_link else self._text('b', 2)} {self._words(2)}</div>"
            reply = f"<div>{self._link(1)}</div>"
            return f'<{tag} class="{class_name}">{author * has_author}{self._blurb(typical_words)}{reply * has_reply}</{tag}>'

        thread = self._repeat(1, 6, build_comment)
        inner_html = (
            self._title()
            + (f"<ol>{thread}</ol>" if tag == "li" else thread)
            + self._some((0.4, self._form))
        )
        if class_name != "item" and tag != "li" and self._chance(0.5):
            return inner_html
        return self._part(
            "comments",
            inner_html,
            is_telling=is_telling or not (has_author or has_reply),
        )

    def _kept(self, n_words: int, link_prob: float = 0.0) -> str:
        """Record a new main text block and return its inner HTML, which may include links or emphasis."""
        words = self._words(n_words).split()
        self.main_blocks.append(" ".join(words))
        if link_prob:
            words = [
                f'<a href="/">{word}</a>' if self._chance(link_prob) else word
                for word in words
            ]
        if n_words > 3 and self._chance(self._insert_share):
            position = self._draw.randrange(n_words)
            words[position] = self._with_insert(words[position])
        return f"<b>{' '.join(words)}</b>" if self._chance(0.1) else " ".join(words)

    def _with_insert(self, word: str) -> str:
        """Give an article word an advert class, as for a sponsor mention, or append a real inline advert to it."""
        class_name = self._name("advert")
        if self._chance(0.35):
            return f'<span class="{class_name}">{word}</span>'
        ad_text = self._words(3 + self._length(8))
        tag, href_attr = self._draw.choice([("span", ""), ("a", ' href="/"')])
        return f'{word} <{tag} class="{class_name}"{href_attr}>{ad_text}</{tag}>'

    def _block(self, tag: str, typical_words: int, link_prob: float = 0.0) -> str:
        return f"<{tag}>{self._kept(self._length(typical_words), link_prob)}</{tag}>"

    def _paragraph(self) -> str:
        link_prob = self._draw.choice([0, 0, 0, 0, 0.05, 0.1, 0.4])
        if self._paragraph_tag == "br":
            return f"{self._kept(self._length(), link_prob)}<br><br>"
        return self._block(self._paragraph_tag, self._paragraph_words, link_prob)

    def _insertion(self, is_last: bool = False) -> str:
        """Generate non-paragraph article content. The last element of a passage is never a heading."""
        width = self._draw.randint(2, 4)
        link_prob = self._draw.choice([0, 0, 0.2])
        if not is_last and self._chance(0.25):
            return self._block(self._draw.choice(["h2", "h3"]), 5) + self._some(
                (0.15, self._interruption)
            )
        builders = [
            lambda: f"<ul>{self._repeat(2, 6, lambda: self._block('li', 2**width, link_prob))}</ul>",
            lambda: f"<dl>{self._repeat(1, 3, lambda: self._block('dt', 2) + self._block('dd', 12))}</dl>",
            lambda: f"<blockquote>{self._repeat(1, 2, lambda: self._block('p', 25))}</blockquote>",
            lambda: self._block(self._draw.choice(["pre", "blockquote", "div"]), 20),
            lambda: f"<figure><img>{self._block('figcaption', 9)}</figure>",
            lambda: f"<div>{self._repeat(1, 3, self._paragraph)}</div>",
            lambda: f"<table>{self._repeat(2, 4, lambda: self._table_row(width))}</table>",
        ]
        return self._draw.choice(builders)()

    def _table_row(self, n_columns: int) -> str:
        return f"<tr>{self._repeat(n_columns, n_columns, lambda: self._block('td', 2))}</tr>"

    def _interruption(self) -> str:
        """Generate boilerplate to embed within the article."""
        builders = [
            lambda: self._advert(is_telling=True),
            lambda: self._advert(is_telling=True),
            lambda: self._notice(is_telling=True),
            lambda: self._related(is_telling=True),
            lambda: self._part(
                "sidebar", self._title() + self._blurb(25), is_telling=True
            ),
            self._form,
            self._menu,
        ]
        return self._draw.choice(builders)()

    def _passage(self, n_paragraphs: int, rich_content_prob: float) -> str:
        def build_segment() -> str:
            rich_content = self._insertion() if self._chance(rich_content_prob) else ""
            return (
                rich_content
                + self._paragraph()
                + self._some((0.15, self._interruption))
            )

        segments = self._repeat(n_paragraphs, n_paragraphs, build_segment)
        return segments + (
            self._insertion(is_last=True) if self._chance(rich_content_prob) else ""
        )

    def _story(self, is_bare: bool = False) -> str:
        """Generate the article: in one container, unwrapped, with its headline outside the container, or split in two."""
        layout = (
            "loose"
            if is_bare
            else self._draw.choices(
                ["whole", "loose", "headless", "split"], [11, 1, 1, 1]
            )[0]
        )
        header = ""
        if self._chance(0.85):
            header = self._block(
                "h1" if self._chance(0.8) else "h2", 8, float(self._chance(0.05))
            )
            header += (
                self._block(self._draw.choice(["p", "div"]), 6, 0.15)
                if self._chance(0.3)
                else ""
            )
            header = (
                self._part("header", header)
                if layout == "whole" and self._chance(0.25)
                else header
            )
        rich_content_prob = self._draw.choice([0, 0.2, 0.5])
        if layout == "split":
            halves = [
                self._part(
                    "content", self._passage(self._length(3), rich_content_prob), "div"
                )
                for _ in range(2)
            ]
            return header + self._some((1, self._interruption)).join(halves)
        if self._chance(0.2):
            body = self._repeat(
                2,
                4,
                lambda: f"<section>{self._passage(self._length(2), rich_content_prob)}</section>",
            )
        else:
            body = self._passage(
                self._length(2 if self._is_small else 8), rich_content_prob
            )
        body = self._part("content", body, "div") if self._chance(0.35) else body
        footer = self._some(
            (0.25, self._announced(lambda: self._related(is_telling=True))),
            (
                0.2,
                lambda: self._part(
                    "footer",
                    self._blurb(8) + self._some((0.6, self._links)),
                    is_telling=True,
                ),
            ),
            (0.35, self._announced(lambda: self._comments(is_telling=True))),
            (0.1, self._announced(self._form)),
        )
        if layout == "headless":
            return header + self._part("content", body + footer, "article")
        return (
            self._part("content", header + body + footer, "article")
            if layout == "whole"
            else header + body + footer
        )
