"""Main text extraction from web pages using a conditional random field (CRF) over text blocks.

The CRF labels a page's leaf blocks jointly, using each block's ancestor tags, named regions and
text as features. It is trained on pages whose main text is known. When no labels are provided,
they are derived from pages whose markup identifies the article. Training pages are also included
with their markup names anonymised, so the model generalises to pages without semantic markup.
"""

import difflib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clicksieve.llm.arrays import chunk_batches
from clicksieve.llm.columns import text_or_empty
from clicksieve.llm.crf import LinearChainCRF, FeatureSequence, fit_crf
from clicksieve.llm.page_blocks import CONTENT, Page, block_features
from clicksieve.llm.page_layouts import generate_synthetic_pages
from clicksieve.llm.sampling import bounded_sample

TRAINING_PAGES = 200
SYNTHETIC_PAGES = 300


def extract_main_text(pages: DataFrame, extractor: LinearChainCRF) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (newline-joined article blocks) for each row.

    Character references are decoded, and whitespace within a block, including ``<br>``, collapses
    to one space. The HTML is parsed in full, even if long, deeply nested or malformed. The text is
    empty if the HTML is null or has no article. Duplicate rows and null ids or URLs are preserved,
    other columns are ignored, and empty input returns no rows. No shuffle is required.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "html"):
            texts = [
                extract_page_text(html, extractor) for html in chunk["html"].to_pylist()
            ]
            yield chunk.drop_columns(["html"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    return input_df.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )


def extract_page_text(html: str, extractor: LinearChainCRF) -> str:
    page = Page(html)
    content_blocks = itertools.compress(
        page.blocks, extractor.decode(block_features(page))
    )
    return "\n".join(block.text for block in content_blocks)


def train_extractor(
    pages: DataFrame,
    label_col: str | None = None,
    *,
    max_pages: int = TRAINING_PAGES,
    layouts: int = SYNTHETIC_PAGES,
) -> LinearChainCRF:
    """Train the CRF on up to ``max_pages`` sampled pages plus ``layouts`` synthetic pages.

    Args:
        label_col: Column containing each page's main text, one block per line. Rows where it is
            null are skipped. If omitted, sampled pages whose markup identifies the article are used.
    """
    labelled = pages.dropna(subset=label_col) if label_col else pages
    input_df = labelled.select(
        "page_id",
        text_or_empty("html").alias("html"),
        (col(label_col) if label_col else lit(None).cast("string")).alias("text"),
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if examples := _build_training_examples(row["html"], row["text"]):
                    yield pa.RecordBatch.from_pylist(
                        [{"steps": x, "labels": y} for x, y in examples]
                    )

    sample = bounded_sample(input_df, "page_id", max_pages)
    real_examples = sample.mapInArrow(
        extract_features, "steps array<array<string>>, labels array<boolean>"
    )
    synthetic_examples = [
        example
        for page in generate_synthetic_pages(layouts)
        for example in _build_training_examples(*page)
    ]
    return fit_crf([*map(tuple, real_examples.collect()), *synthetic_examples])


def _build_training_examples(
    html: str, text: str | None
) -> list[tuple[FeatureSequence, list[bool]]]:
    """Return original and anonymised examples for a page, or an empty list if it can't be labelled."""
    page = Page(html)
    labels = (
        _label_blocks_from_markup(page)
        if text is None
        else _label_blocks_from_text(page, text)
    )
    if not labels or (text is None and not any(labels)):
        return []
    return [
        (block_features(page, anonymous=anonymous), labels)
        for anonymous in (False, True)
    ]


def _label_blocks_from_markup(page: Page) -> list[bool]:
    """Label ``article`` or ``main`` blocks in no other region as content, plus a header's ``h1``."""
    return [
        bool(lineage.tags & {"article", "main"})
        and lineage.regions
        <= ({CONTENT, "header"} if "h1" in lineage.tags else {CONTENT})
        for lineage in page.lineages
    ]


def _label_blocks_from_text(page: Page, text: str) -> list[bool]:
    """Label blocks by sequence alignment with the text's lines, since an advert may repeat a line."""
    block_texts = [block.text for block in page.blocks]
    labels = [False] * len(block_texts)
    matcher = difflib.SequenceMatcher(
        None, block_texts, text.split("\n"), autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels
