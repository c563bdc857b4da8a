"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Evidence propagates both up and down the tree: a one-word paragraph is kept along with its article,
and a long reader comment is dropped along with its section. Text nodes with a content probability
above 0.5 are joined with newlines, with character references decoded and whitespace collapsed.
A ``br`` ends a block. Pages are processed within their input partition, without a shuffle.

Edge cases: null or empty HTML, or a page with no main text, yields ''. Malformed markup is repaired
as in a browser, and pages are parsed in full regardless of length or nesting depth. Rows are
processed independently. Labelled pages with a null field are excluded from training.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.llm.dom import Node, parse_page
from bordereau.llm.page_examples import LabelledPage, generate_example_pages
from bordereau.llm.page_features import KINDS, extract_features
from bordereau.llm.ragged import lengths_to_offsets
from bordereau.llm.texts import map_texts
from bordereau.llm.tree_model import TreeModel

EXAMPLE_PAGES = 400
SAMPLE_PAGES = 500
SAMPLE_PAGE_BYTES = 200_000


@dataclass(frozen=True)
class Extractor:
    """A trained model that classifies a page's nodes as main content or boilerplate."""

    model: TreeModel

    @classmethod
    def from_pages(cls, examples: Sequence[LabelledPage]) -> "Extractor":
        """Train on labelled pages. An element is labelled as content if it has any main text."""
        pages = [parse_page(html) for html, _ in examples]
        labels = [
            _label_main_text_nodes(page, text)
            for page, (_, text) in zip(pages, examples, strict=True)
        ]
        features = extract_features(pages)
        is_content = features.forest.subtree_sums(np.concatenate(labels)) > 0
        return cls(TreeModel.fit(features, is_content, len(KINDS)))

    def main_text(self, html: Column) -> Column:
        """Return a column with the main text extracted from each page."""
        return map_texts(html, self.main_texts, "string")

    def main_texts(self, html_batch: pa.Array) -> pa.Array:
        """Extract the main text from an Arrow batch of pages. See :meth:`main_text`."""
        pages = [parse_page(html) for html in html_batch.to_pylist()]
        marginals = self.model.marginals(extract_features(pages))
        content_masks = np.split(
            marginals > 0.5, lengths_to_offsets([len(page) for page in pages])[1:-1]
        )
        return pa.array(
            "\n".join(node.text for node in compress(page, is_content) if node.text)
            for page, is_content in zip(pages, content_masks, strict=True)
        )


def fit_extractor(
    labelled: DataFrame | None = None,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
    examples: int = EXAMPLE_PAGES,
) -> Extractor:
    """Train on ``examples`` built-in pages plus a sample of labelled ``html`` and ``text`` rows.

    The sample has at most ``sample_pages`` pages of at most ``sample_page_bytes`` each.
    """
    pages = generate_example_pages(examples)
    if labelled is not None:
        page_bytes = F.octet_length("html") + F.octet_length("text")
        eligible_df = labelled.select("html", "text").filter(
            page_bytes <= sample_page_bytes
        )
        sample_df = eligible_df.orderBy(F.xxhash64("html", "text")).limit(sample_pages)
        pages += [LabelledPage(*row) for row in sample_df.collect()]
    if not pages:
        raise ValueError("there are no pages to learn from")
    return Extractor.from_pages(pages)


def _label_main_text_nodes(page: list[Node], text: str) -> np.ndarray:
    """Return a boolean mask of the text nodes that align with lines of the main text."""
    text_indices = [i for i, node in enumerate(page) if node.text]
    lines = [" ".join(line.split()) for line in text.split("\n")]
    alignment = SequenceMatcher(
        None, [page[i].text for i in text_indices], lines, autojunk=False
    )
    is_main = np.zeros(len(page), bool)
    for start, _, length in alignment.get_matching_blocks():
        is_main[text_indices[start : start + length]] = True
    return is_main
