"""Synthetic labelled HTML pages, for training when no labelled data is available.

The tree model uses page structure rather than wording, so pages of filler words with known main
text can substitute for real ones. Layouts include semantic HTML, ``div`` elements with and without
descriptive class names, and tables.
"""

import random
from collections.abc import Callable
from typing import NamedTuple

from bordereau.llm.page_features import BOILERPLATE_WORDS, CONTENT_WORDS

_FILLER_WORDS = [f"w{i}" for i in range(5000)]
_NEUTRAL_NAMES = ["box", "col", "row", "wrap", "inner", "container", "x1", "c7", ""]


class LabelledPage(NamedTuple):
    """An HTML page and its main text, with one block per line."""

    html: str
    text: str


def generate_example_pages(count: int, seed: int = 0) -> list[LabelledPage]:
    """Generate ``count`` labelled pages, deterministically for a given seed."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    """Generates one page in a randomly chosen markup style and records its main text."""

    def __init__(self, chance: random.Random):
        self._chance = chance
        self._style = chance.choice(
            ["semantic", "semantic", "named", "named", "nameless", "table"]
        )
        self._paragraph_tag = chance.choice(["p"] * 6 + ["div", "br"])
        self._longest_paragraph = chance.choice(
            [4 if self._has_signs() else 30, 40, 80, 150]
        )
        self._lines: list[str] = []

    def page(self) -> LabelledPage:
        top = self._some(self._notice, self._header, self._menu, self._advert)
        main = self._article()
        main += self._some(self._advert, self._teasers, self._comments, self._form)
        columns = [self._some(self._sidebar), main, self._some(self._sidebar)]
        if self._style == "table":
            body = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            columns[1] = self._chance.choice(
                [main, self._box("main", CONTENT_WORDS, main)]
            )
            body = self._wrapped("".join(columns))
        body = self._wrapped(top + body + self._some(self._footer, self._notice))
        return LabelledPage(f"<html><body>{body}</body></html>", "\n".join(self._lines))

    def _article(self) -> str:
        heading = self._chance.choice(["h1", "h1", "h1", "h2", None])
        title = f"<{heading}>{self._content(1, 10)}</{heading}>" if heading else ""
        if self._has_signs():
            title += self._sometimes(
                0.3, lambda: self._box("div", ["byline"], self._words(2, 6))
            )
            if heading == "h1" and self._chance.random() < 0.25:
                title = self._box("header", ["entry-header"], title)
        layout = self._chance.choice(["flat", "flat", "flat", "body", "sections"])
        if layout == "flat":
            body = self._passage(12)
        elif layout == "body":
            body = self._box("div", CONTENT_WORDS, self._passage(12))
        else:
            sections = [self._passage(5) for _ in range(self._chance.randint(2, 4))]
            body = "".join(
                f'<section class="part">{section}</section>' for section in sections
            )
        builders = [self._share_bar, self._form]
        if self._has_signs():
            builders += [self._comments, self._teasers, self._footer, self._notice]
        boilerplate = self._sometimes(0.5, lambda: self._some(*builders))
        tag = self._chance.choice(["article", "article", "main", "div"])
        return self._box(tag, CONTENT_WORDS, title + body + boilerplate)

    def _passage(self, max_blocks: int) -> str:
        builders = [self._paragraph] * 12
        builders += [self._subheading, self._list, self._quotation, self._table]
        builders += (
            [self._advert, self._sidebar] if self._has_signs() else [self._share_bar]
        )
        count = self._chance.randint(0 if self._has_signs() else 2, max_blocks)
        return self._paragraph() + "".join(
            self._chance.choice(builders)() for _ in range(count)
        )

    def _paragraph(self) -> str:
        words = self._content(1, self._longest_paragraph).split(" ")
        if len(words) > 8 and self._chance.random() < 0.3:
            words[2], words[4] = f'<a href="/">{words[2]}', f"{words[4]}</a>"
        tag, text = self._paragraph_tag, " ".join(words)
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _subheading(self) -> str:
        return f"<h2>{self._content(1, 7)}</h2>"

    def _list(self) -> str:
        return f"<ul>{self._repeated(2, 5, lambda: f'<li>{self._content(1, 20)}</li>')}</ul>"

    def _quotation(self) -> str:
        template = self._chance.choice(
            ["<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>"]
        )
        return template.format(self._content(3, 40))

    def _table(self) -> str:
        def build_row() -> str:
            return (
                f"<tr><td>{self._content(1, 4)}</td><td>{self._content(1, 8)}</td></tr>"
            )

        return f"<table>{self._repeated(1, 3, build_row)}</table>"

    def _header(self) -> str:
        template = self._chance.choice(
            ['<h1><a href="/">{}</a></h1>', "<h1>{}</h1>", "<div>{}</div>"]
        )
        inner = template.format(self._words(1, 3)) + self._some(
            self._remark, self._menu, self._form
        )
        return self._box("header", ["header", "site-header", "masthead"], inner)

    def _menu(self) -> str:
        items = self._repeated(2, 7, lambda: f"<li>{self._link(2)}</li>")
        inner = self._chance.choice([f"<ul>{items}</ul>", self._links()])
        return self._box("nav", BOILERPLATE_WORDS, inner)

    def _share_bar(self) -> str:
        return self._box("div", BOILERPLATE_WORDS, self._links())

    def _notice(self) -> str:
        inner = self._remark() + self._some(lambda: "<button>OK</button>", self._links)
        return self._box("div", BOILERPLATE_WORDS, inner)

    def _advert(self) -> str:
        inner = self._chance.choice(
            [self._words(2, 25), self._link(12), self._remark()]
        )
        return self._box("div", BOILERPLATE_WORDS, inner)

    def _teasers(self) -> str:
        def build_teaser() -> str:
            inner = f"<h3>{self._link(8)}</h3>{self._some(self._remark)}"
            return self._box(tag, _NEUTRAL_NAMES, inner)

        tag = self._chance.choice(["article", "div"])
        inner = f"<h2>{self._words(1, 3)}</h2>{self._repeated(1, 3, build_teaser)}"
        return self._box("section", BOILERPLATE_WORDS, inner)

    def _sidebar(self) -> str:
        inner = f"<h3>{self._words(1, 3)}</h3>{self._some(self._remark, self._menu, self._advert)}"
        return self._box("aside", BOILERPLATE_WORDS, inner)

    def _comments(self) -> str:
        def build_comment() -> str:
            body = self._repeated(1, 2, lambda: f"<p>{self._words(3, 90)}</p>")
            author = self._chance.choice([self._link(2), self._words(1, 4), ""])
            return self._box(tag, class_names, f"<div>{author}</div>{body}")

        tag = self._chance.choice(["article", "div", "div"])
        class_names = self._chance.choice(
            [["comment"], ["comment-body"], _NEUTRAL_NAMES]
        )
        heading = self._some(lambda: f"<h3>{self._words(1, 3)}</h3>")
        return self._box(
            "section", ["comments"], heading + self._repeated(1, 5, build_comment)
        )

    def _form(self) -> str:
        return f"<form>{self._some(self._remark)}<label>{self._words(1, 4)}</label><input></form>"

    def _footer(self) -> str:
        inner = self._some(
            self._remark, self._links, lambda: f"&copy; {self._words(2, 20)}"
        )
        return self._box("footer", ["footer"], inner)

    def _remark(self) -> str:
        return f"<p>{self._words(4, 40)}</p>"

    def _links(self) -> str:
        return " | ".join(self._link(2) for _ in range(self._chance.randint(2, 6)))

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _has_signs(self) -> bool:
        return self._style in ("semantic", "named")

    def _box(self, semantic_tag: str, semantic_classes: list[str], inner: str) -> str:
        tag = semantic_tag if self._style == "semantic" else "div"
        is_generic_tag = tag in ("div", "section")
        use_semantic_class = self._has_signs() and (
            is_generic_tag or self._chance.random() < 0.3
        )
        class_name = self._chance.choice(
            semantic_classes if use_semantic_class else _NEUTRAL_NAMES
        )
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _wrapped(self, inner: str) -> str:
        class_name = self._chance.choice([*_NEUTRAL_NAMES, "content"])
        return self._chance.choice([inner, f'<div class="{class_name}">{inner}</div>'])

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(self._sometimes(0.55, builder) for builder in builders)

    def _sometimes(self, probability: float, builder: Callable[[], str]) -> str:
        return builder() if self._chance.random() < probability else ""

    def _repeated(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _content(self, min_words: int, max_words: int) -> str:
        self._lines.append(self._words(min_words, max_words))
        return self._lines[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._chance.choices(
            _FILLER_WORDS, k=self._chance.randint(min_words, max_words)
        )
        is_sentence = self._chance.random() < (0.85 if max_words > 12 else 0.2)
        return " ".join(words) + ("." if is_sentence else "")
