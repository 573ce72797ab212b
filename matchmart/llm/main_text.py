"""Main text of web pages, by a linear-chain conditional random field over text blocks.

A page is read as the sequence of its leaf blocks: runs of text that no block
element interrupts.  Each block is described by the elements around it, with
the words of their class, id and role, and by its own text.  The field scores
every block by its description and every pair of neighbours by their labels;
Viterbi decoding finds the best labelling of the page as a whole.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Container
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.arrow import map_batches
from matchmart.tables import load

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style template noscript title head svg canvas iframe object select option textarea button".split())
#: What can stand in a page's head; anything else ends it, as its end tag may be left out.
IN_HEAD = set("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that end when another of their kind, or of the second group, begins.
SELF_CLOSING = {"p": "p h1 h2 h3 h4 h5 h6 ul ol dl div table section article aside nav header footer form blockquote pre figure main address".split(), "li": ["li"], "td": ["td", "th", "tr"], "tr": ["tr"], "dt": ["dt", "dd"], "dd": ["dt", "dd"]}
#: Marks the main text in labelled pages, and what in it is not.
MAIN, OTHER = "data-main", "data-other"


@dataclass
class Block:
    """A leaf block's text and description; ``main`` is known for labelled pages only."""

    text: str
    features: list[str] = field(default_factory=list)
    main: bool = False


class _Blocks(HTMLParser):
    """Collects leaf blocks.  What is open is counted, so that deep nesting costs no search.

    ``known`` limits the descriptions of surrounding elements to those a model
    knows; other ones would not change its labels.
    """

    def __init__(self, known: Container[str] | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.known = known
        self.open: list[tuple[str, list[str], bool | None]] = []
        self.tags: Counter[str] = Counter()
        self.around: Counter[str] = Counter()  # descriptions of the open elements
        self.structure = [""]  # open elements that are not inline
        self.marks = [False]
        self.unseen = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.describe(text), self.marks[-1]))
        self.parts, self.linked = [], 0

    def describe(self, text: str) -> list[str]:
        found = {*self.around, f"tag {self.structure[-1]}"}
        found.add(f"length {min(len(text).bit_length(), 9)}")
        found.add(f"links {min(4 * self.linked // len(text), 3)}")
        if text[-1] in ".!?:\"'”»…":
            found.add("ends like a sentence")
        if re.search("©|all rights reserved", text.lower()):
            found.add("copyright")
        return sorted(found)

    def open_element(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        names = {name for name, _ in attrs}
        mark = True if MAIN in names else False if OTHER in names else None
        about = []
        if tag not in INLINE:
            about = [name for name in (f"in {tag}", *(f"word {word}" for word in re.findall("[a-z]+", named.lower()))) if self.known is None or name in self.known]
            self.structure.append(tag)
        if mark is not None:
            self.marks.append(mark)
        self.around.update(about)
        self.tags[tag] += 1
        self.unseen += tag in UNSEEN
        self.open.append((tag, about, mark))

    def close_element(self, tag: str) -> None:
        """Close the innermost open element of that kind and all within it."""
        closed = None
        while closed != tag:
            closed, about, mark = self.open.pop()
            for name in about:
                self.around[name] -= 1
                if not self.around[name]:
                    del self.around[name]
            if closed not in INLINE:
                self.structure.pop()
            if mark is not None:
                self.marks.pop()
            self.tags[closed] -= 1
            self.unseen -= closed in UNSEEN

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_element("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE and tag != "br" and not self.unseen:
            self.end_block()
        if tag in VOID:
            return
        while tag in SELF_CLOSING.get(self.structure[-1], ()):
            self.close_element(self.structure[-1])
        self.open_element(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            if tag not in INLINE and not self.unseen:
                self.end_block()
            self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.unseen:
            self.parts.append(data)
            if self.tags["a"]:
                self.linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Markup such as ``<![foo[`` that has no meaning is a comment up to the next ``>``, as browsers read it."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)


def leaf_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The text blocks of a page in page order, without scripts, styles and form controls."""
    parser = _Blocks(known)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


@dataclass
class ChainField:
    """Weights of a two-label linear-chain field: of descriptions for the main label, and of label pairs."""

    weights: dict[str, float]
    pairs: np.ndarray

    def evidence(self, blocks: list[Block]) -> np.ndarray:
        return np.array([sum(self.weights.get(name, 0.0) for name in block.features) for block in blocks])

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The labelling of highest score (Viterbi); of equal ones that with fewer main blocks."""
        best, back = [0.0, 0.0], []
        pairs = self.pairs.tolist()
        for i, score in enumerate(self.evidence(blocks).tolist()):
            step = [[best[a] + (pairs[a][b] if i else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(ways[1] > ways[0]) for ways in step])
            best = [max(step[0]), max(step[1]) + score]
        label, labels = int(best[1] > best[0]), []
        for ways in reversed(back):
            labels.append(bool(label))
            label = ways[label]
        return labels[::-1]


def train(pages: list[list[Block]], epochs: int = 30, rate: float = 0.3, decay: float = 1e-3) -> ChainField:
    """Maximise the conditional likelihood of labelled pages by stochastic gradient ascent."""
    model = ChainField(defaultdict(float), np.zeros((2, 2)))
    for epoch in range(epochs):
        step = rate / (1 + epoch / 5)
        for blocks in pages:
            n, gold = len(blocks), [int(block.main) for block in blocks]
            score = np.clip(model.evidence(blocks), -30, 30)
            own = np.stack([np.ones(n), np.exp(score)], axis=1)
            pair = np.exp(model.pairs)
            forward, backward = own.copy(), np.ones((n, 2))
            forward[0] /= forward[0].sum()
            for i in range(1, n):
                forward[i] *= forward[i - 1] @ pair
                forward[i] /= forward[i].sum()
            for i in range(n - 2, -1, -1):
                backward[i] = pair @ (own[i + 1] * backward[i + 1])
                backward[i] /= backward[i].sum()
            marginal = forward * backward
            marginal /= marginal.sum(axis=1, keepdims=True)
            for block, label, chance in zip(blocks, gold, marginal[:, 1], strict=True):
                for name in block.features:
                    model.weights[name] += step * (label - chance - decay * model.weights[name])
            for i in range(1, n):
                both = forward[i - 1][:, None] * pair * (own[i] * backward[i])[None, :]
                model.pairs -= step * both / both.sum()
                model.pairs[gold[i - 1], gold[i]] += step
    model.weights = dict(model.weights)
    return model


#: Layouts of labelled pages.  T stands for a title, S for a short text, P for a paragraph and L for a list of links.
LAYOUTS = (
    "<nav>L</nav><div class=ad>P</div><article data-main><h1>T</h1><p>P<p>S<p>P<h2>T</h2><p>P<p>S</article><footer>&copy; S P</footer>",
    "<header><h1>S</h1><nav>L</nav></header><main data-main><h1>T</h1><p>P</p><blockquote>P</blockquote><ul><li>S<li>P</ul><p>P</p>"
    "<aside data-other><h3>S</h3><p>P</p>L</aside><p>P</p></main><footer><p>S</p>L</footer>",
    "<div id=header>S</div><div class=menu>L</div><div class=content data-main><h1>T</h1><p>P</p><p>S</p><p>P</p><table><tr><td>S<td>S</table></div>"
    "<div class=sidebar><h3>S</h3><p>P</p>L</div><div id=comments><h3>S</h3><p>P</p><p>S</p></div><div id=footer>P</div>",
    "<div class='cookie notice banner'><p>P</p></div><div class='post entry' data-main><h2>T</h2><p>P</p><p>P</p><pre>P</pre>"
    "<div class='share social' data-other>L</div></div><section class='comments'><div class=comment><p>P</p></div><div class=comment><p>S</p></div>"
    "</section><form><p>S</p><label>S</label></form><footer>S</footer>",
    "<aside class='advert sponsored'><p>P</p></aside><article data-main><header><h1>T</h1><p>S</p></header><section><h2>T</h2><p>P</p><p>P</p></section>"
    "<section class=comments data-other><h2>S</h2><p>P</p><p>P</p></section></article><div class=related><h3>S</h3>L</div><footer>P</footer>",
    "<ul class=nav>L</ul><div data-main><h1>T</h1><p>P</p><p>P</p><p>S</p><p>P</p></div><div class=newsletter><form><p>P</p></form></div><div class=copyright>S</div>",
    "<div role=alert><p>P</p></div><div role=navigation>L</div><div role=main data-main><h1>T</h1><p>S</p><p>P</p><p>P</p></div><div role=contentinfo>P</div>",
    "<nav>L</nav><article data-main><h1>T</h1><p>P</p><div class='ad promo' data-other>P</div><p>S</p><p>P</p><form data-other><p>S</p></form></article>"
    "<div class='reader comments'><p>P</p><p>P</p></div><footer>L</footer>",
)


def labelled_pages(copies: int = 12, seed: int = 1) -> list[list[Block]]:
    """Training pages: every layout filled several times with made-up words of varying length."""
    chance = random.Random(seed)

    def words(low: int, high: int, end: str) -> str:
        return " ".join("x" * chance.randint(1, 10) for _ in range(chance.randint(low, high))) + end

    fill = {
        "T": lambda: words(2, 12, chance.choice(["", "", "."])),
        "S": lambda: words(1, 6, chance.choice(["", "."])),
        "P": lambda: words(5, 150, "."),
        "L": lambda: "<ul>" + "".join(f"<li><a href=x>{words(1, 3, '')}</a></li>" for _ in range(chance.randint(2, 8))) + "</ul>",
    }
    return [leaf_blocks(re.sub(r"\b[TSPL]\b", lambda x: fill[x[0]](), f"<html><body>{layout}")) for _ in range(copies) for layout in LAYOUTS]


def main_text(pages: DataFrame, model: ChainField | None = None) -> DataFrame:
    """Main text of every page: (page_id, url, text, n_chars).

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined in page order by an empty line.  A page without main
    text, a null or an empty one gives an empty text.  Repeated rows stay
    repeated; other columns are ignored.  Without a model, one is trained on
    ``labelled_pages``.
    """
    model = model or train(labelled_pages())

    def extract(page_id: list, url: list, html: list) -> dict:
        texts = []
        for page in html:
            blocks = leaf_blocks(page or "", model.weights)
            texts.append("\n\n".join(block.text for block, main in zip(blocks, model.decode(blocks), strict=True) if main))
        return {"page_id": page_id, "url": url, "text": texts, "n_chars": [len(text) for text in texts]}

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_batches(rows, extract, "page_id long, url string, text string, n_chars long")


def main_text_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(load(spark, tables_dir, "pages"))
