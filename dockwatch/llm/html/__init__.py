"""Extract the main text of web pages with a tree-structured graphical model.

A block is a run of text between block element boundaries. Character references are decoded and
whitespace is collapsed within each block. Blocks with a content probability of at least 0.5 are
joined with blank lines in document order. Scripts, styles, controls and hidden elements are ignored.

A null or empty page gives an empty string. Pages are parsed in full regardless of size, depth or
malformed markup. Rows are processed independently without a shuffle: duplicate rows and null ids are
preserved, and empty input gives empty output. An existing ``text`` column is overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.batches import with_derived_columns, decode_texts
from dockwatch.llm.html.features import Forest
from dockwatch.llm.html.layouts import composed_page
from dockwatch.llm.html.model import ContentModel
from dockwatch.llm.html.tree import parse_page
from dockwatch.llm.sampling import sample_by_hash

__all__ = ["ContentModel", "extract_main_text", "fit_content_model", "label_by_markup"]

_BLOCK_SEPARATOR = "\n\n"


def label_by_markup(pages: DataFrame, max_pages: int = 1000) -> DataFrame:
    """Derive training labels from the markup of up to ``max_pages`` sampled pages.

    Return ``html`` and ``main_html`` for pages with exactly one ``article`` element, which must
    contain only headings, paragraphs and emphasis.
    """
    parts = F.split("html", "</?article>", 4)
    disallowed_tag_pattern = r"<(?!/?(?:h[1-6]|p|b|i|em|strong|br)\s*/?>)"
    sample_df = sample_by_hash(pages.select("html"), max_pages, "html")
    articles_df = sample_df.filter(F.size(parts) == 3).select(
        "html", F.get(parts, 1).alias("main_html")
    )
    return articles_df.filter(~F.col("main_html").rlike(disallowed_tag_pattern))


def _fit_content_model(examples: Iterable[tuple[str, Iterable[str]]]) -> ContentModel:
    pages, is_content = [], []
    for html, content_blocks in examples:
        pages.append(parse_page(html))
        is_content += map(set(content_blocks).__contains__, pages[-1].texts)
    return ContentModel.fit(Forest(pages), np.array(is_content))


def fit_content_model(
    labelled: DataFrame | None = None,
    max_pages: int = 60,
    max_page_chars: int = 100_000,
    synthetic_pages: int = 400,
) -> ContentModel:
    """Train a content model on labelled pages with columns ``html`` and ``main_html`` (the main content's markup).

    At most ``max_pages`` pages of up to ``max_page_chars`` characters are sampled by hash. To cover layouts
    missing from the sample, ``synthetic_pages`` pages from :mod:`~dockwatch.llm.html.layouts` are added.
    """
    examples = [
        (html, text.split(_BLOCK_SEPARATOR))
        for html, text in map(composed_page, range(synthetic_pages))
    ]
    if labelled is not None:
        within_size_limit = (F.length("html") <= max_page_chars) & (
            F.length("main_html") <= max_page_chars
        )
        eligible_df = labelled.select("html", "main_html").filter(within_size_limit)
        sample_rows = sample_by_hash(eligible_df, max_pages, "html").collect()
        examples += [
            (html, parse_page(main_html).texts) for html, main_html in sample_rows
        ]
    if not examples:
        raise ValueError("There is no labelled page to train on")
    return _fit_content_model(examples)


def extract_main_texts(pages: list[str], model: ContentModel) -> list[str]:
    """Return the main text of each page in a non-empty list."""
    forest = Forest(list(map(parse_page, pages)))
    is_content = (forest.is_text & (model.marginals(forest) >= 0.5)).tolist()
    page_slices = map(slice, forest.offsets, forest.offsets[1:])
    return [
        _BLOCK_SEPARATOR.join(compress(forest.texts[nodes], is_content[nodes]))
        for nodes in page_slices
    ]


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing each page's main text."""

    def extract_batch(column: pa.Array) -> list[list[str]]:
        return [extract_main_texts(decode_texts(column), model)]

    return with_derived_columns(
        pages,
        "html",
        "text string",
        extract_batch,
        keep_source=False,
        piece_bytes=1 << 20,
    )
