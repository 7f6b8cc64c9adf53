"""Synthetic web pages with known main text, for training an extractor without labelled data.

The words are random; only the structural variety matters. Layouts use semantic tags, named or
anonymous ``div`` elements, and tables. Articles range from one word to many paragraphs, with
boilerplate before, beside, inside and after them.
"""

from collections.abc import Callable, Iterator
from random import Random

from credlens.llm.dom import FLAG_TOKENS, ElementFlag

_NEUTRAL_NAMES = (
    "box col container grid inner layout page row section wrap wrapper x1".split()
)
_MISLEADING_NAMES = (
    "has-sidebar",
    "with-nav",
    "no-ads",
    "menu-closed",
    "comments-open",
)


def generate_synthetic_pages(
    num_pages: int, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield an ``(html, main_text)`` pair for each generated page."""
    rng = Random(seed)
    for _ in range(num_pages):
        page = _PageBuilder(rng)
        yield page.markup(), "\n".join(page.main_blocks)


class _PageBuilder:
    """Builds the HTML for one page in a random style, recording its main text in ``main_blocks``."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._style = rng.choices(["semantic", "named", "anonymous"], [4, 3, 3])[0]
        self._busy = rng.choice([0.0, 0.3, 0.5, 0.5, 0.8, 0.8])
        self._title_tag = rng.choices(["h1", "h2", None], [15, 2, 3])[0]
        self._longest_blurb = 70
        self.main_blocks: list[str] = []

    def markup(self) -> str:
        has_container = self._chance(0.92)
        article = self._article(has_container)
        # Only allow paragraph-length anonymous boilerplate when the article is easy to identify.
        is_identifiable = has_container and (
            self._style != "anonymous" or self._title_tag == "h1"
        )
        if is_identifiable and self._chance(0.2):
            self._style = "anonymous"
        elif not is_identifiable and self._style == "anonymous":
            self._longest_blurb = 10

        top = self._some(self._notice, self._header, self._menu, self._advert)
        main_column = self._some(self._menu, self._advert) + article
        main_column += self._some(
            self._advert, self._teasers, self._comments, self._form
        )
        if self._chance(0.5):
            tag = "main" if self._style == "semantic" and self._chance(0.7) else "div"
            main_column = self._element(
                tag,
                ElementFlag.CONTENT_TOKEN if self._chance(0.5) else None,
                main_column,
            )
        columns = [main_column, self._some(self._sidebar)]
        self._random.shuffle(columns)
        middle = "".join(columns)
        bottom = self._some(self._footer, self._notice)
        body = top + self._wrapped(middle) + bottom
        if self._style != "semantic" and self._chance(0.2):
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        return f"<html><head><title>{self._words(2, 8)}</title></head><body>{self._wrapped(body)}"

    def _article(self, has_container: bool) -> str:
        has_role_hints = self._style != "anonymous"
        min_words = 1 if has_role_hints or not self._busy else 12
        max_words = self._random.choice([min_words + 2, 30, 80, 80, 200, 600])
        blocks = [f"<p>{self._main(min_words, max_words)}</p>"]
        for _ in range(self._random.choice([0, 0, 1, 2, 3, 5, 8, 12, 30])):
            blocks.append(self._article_block(max_words))
            if has_role_hints and self._chance(0.12):
                blocks.append(
                    self._some(self._advert, self._teasers, self._form, self._notice)
                )
        body = "".join(blocks)
        if self._chance(0.3):
            body = self._element("div", ElementFlag.CONTENT_TOKEN, body)
        title = ""
        if self._title_tag:
            title = f"<{self._title_tag}>{self._main(1, 14)}</{self._title_tag}>"
            if has_role_hints and self._chance(0.2):
                title = self._element(
                    "header", ElementFlag.HEADER_TOKEN, title + self._some(self._advert)
                )
        if has_role_hints and self._chance(0.4):
            body += self._some(self._menu, self._footer, self._comments)
        if not has_container:
            return title + body
        tag = self._random.choice(["article"] * 5 + ["main", "div"])
        if has_role_hints and self._chance(0.1):
            return title + self._element(tag, ElementFlag.CONTENT_TOKEN, body)
        return self._element(tag, ElementFlag.CONTENT_TOKEN, title + body)

    def _article_block(self, max_words: int) -> str:
        kinds = [
            "p",
            "h2",
            "blockquote",
            "pre",
            "div",
            "loose",
            "section",
            "list",
            "table",
            "link",
        ]
        kind = self._random.choices(kinds, [30, 4, 2, 1, 2, 2, 2, 2, 1, 0.5])[0]
        if kind == "loose":
            return f"{self._main(1, max_words)}<br>"
        if kind == "section":
            return f"<section><h3>{self._main(1, 8)}</h3><p>{self._main(1, max_words)}</p></section>"
        if kind == "list":
            return (
                "<ul>"
                + "".join(f"<li>{self._main(1, 15)}" for _ in self._times(2, 6))
                + "</ul>"
            )
        if kind == "table":
            rows = (
                f"<tr><td>{self._main(1, 3)}<td>{self._main(1, 6)}"
                for _ in self._times(1, 4)
            )
            return f"<table>{''.join(rows)}</table>"
        if kind == "link":
            return f"<p><a href='/'>{self._main(1, 8)}</a></p>"
        return f"<{kind}>{self._main(1, 9 if kind == 'h2' else max_words)}</{kind}>"

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "p", "a"])
        site_name = (
            self._words(1, 4) if self._style != "anonymous" else self._link(1, 4)
        )
        brand = f"<{tag}>{site_name}</{tag}>"
        return self._element(
            "header",
            ElementFlag.HEADER_TOKEN,
            brand + self._some(self._blurb, self._menu),
        )

    def _menu(self) -> str:
        links = [self._link(1, 2) for _ in self._times(1, 7)]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        inner_html = list_html if self._chance(0.6) else " | ".join(links)
        return self._element("nav", ElementFlag.FURNITURE_TOKEN, inner_html)

    def _notice(self) -> str:
        return self._element(
            "div", ElementFlag.FURNITURE_TOKEN, self._blurb() + self._link(1, 2)
        )

    def _advert(self) -> str:
        inner_html = (
            self._link(2, 9) if self._longest_blurb < 30 else self._words(1, 30)
        )
        tag = self._random.choice(["div", "div", "p", "aside"])
        return self._element(tag, ElementFlag.FURNITURE_TOKEN, inner_html)

    def _teasers(self) -> str:
        tag = "article" if self._style == "semantic" and self._chance(0.4) else "div"
        items = (
            f"<{tag}>{self._link(3, 9)}{self._some(self._blurb)}</{tag}>"
            for _ in self._times(1, 4)
        )
        inner_html = f"<h3>{self._words(1, 3)}</h3>{''.join(items)}"
        return self._element("aside", ElementFlag.FURNITURE_TOKEN, inner_html)

    def _sidebar(self) -> str:
        inner_html = (
            self._some(self._blurb, self._menu, self._teasers, self._advert)
            or self._menu()
        )
        return self._element("aside", ElementFlag.FURNITURE_TOKEN, inner_html)

    def _comments(self) -> str:
        tag = "article" if self._style == "semantic" and self._chance(0.4) else "div"
        make_author = self._random.choice([self._link, self._words])
        posts = (
            f"<{tag}><b>{make_author(1, 2)}</b><p>{self._words(3, 120)}</p></{tag}>"
            for _ in self._times(1, 5)
        )
        inner_html = f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.7) + "".join(
            posts
        )
        has_descriptive_id = self._style != "anonymous" or self._longest_blurb < 30
        section_id = self._name(
            ElementFlag.COMMENT_TOKEN if has_descriptive_id else None
        )
        return f"<section id='{section_id}'>{inner_html}</section>"

    def _form(self) -> str:
        return f"<form>{self._some(self._blurb)}<label>{self._words(1, 6)}</label><input></form>"

    def _footer(self) -> str:
        text = self._words(2, self._longest_blurb // 2)
        return self._element(
            "footer",
            ElementFlag.FURNITURE_TOKEN,
            self._some(self._menu, self._blurb) + text,
        )

    def _blurb(self) -> str:
        return f"<p>{self._words(3, self._longest_blurb)}</p>"

    def _wrapped(self, inner_html: str) -> str:
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 2, 4])):
            inner_html = self._element("div", None, inner_html)
        if ("<h1" in inner_html or "<main" in inner_html) and self._chance(0.06):
            wrapper_id = self._random.choice(_MISLEADING_NAMES)
            return self._random.choice(
                [
                    f"<form>{inner_html}</form>",
                    f"<div id='{wrapper_id}'>{inner_html}</div>",
                ]
            )
        return inner_html

    def _element(self, tag: str, flag: ElementFlag | None, inner_html: str) -> str:
        """Render an element whose tag or class may indicate its role, depending on the page style."""
        if self._style != "semantic" and tag != "p" or self._chance(0.1):
            tag = "div"
        has_descriptive_class = self._style != "anonymous" and (
            tag in ("div", "p") or self._chance(0.3)
        )
        return f"<{tag} class='{self._name(flag if has_descriptive_class else None)}'>{inner_html}</{tag}>"

    def _name(self, flag: ElementFlag | None) -> str:
        name = self._random.choice(
            FLAG_TOKENS[flag].split() if flag else _NEUTRAL_NAMES
        )
        if flag and self._chance(0.2):
            return f"{self._random.choice(FLAG_TOKENS[ElementFlag.CONTENT_TOKEN].split())}-{name}"
        return name

    def _main(self, min_words: int, max_words: int) -> str:
        self.main_blocks.append(text := self._words(min_words, max_words))
        first_word, _, rest = text.partition(" ")
        return (
            f"<a href='/'>{first_word}</a> {rest}"
            if rest and self._chance(0.15)
            else text
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href='/'>{self._words(min_words, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        bit_widths = self._random.choices(
            [12, 16, 20, 28, 36], k=len(self._times(min_words, max_words))
        )
        return " ".join(f"{self._random.getrandbits(width):x}" for width in bit_widths)

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(self._busy))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
