"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of leaf blocks. Each block is featurized by its tag path and hashed words, and
a bidirectional LSTM labels it as content or boilerplate using the whole page as context.

Training is weakly supervised. Blocks with unambiguous markers are labelled heuristically. Their
texts are then reused in many synthetic layouts with misleading or missing markers, so that the
model learns when a marker is reliable.
"""

import math
import random
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from townscope.llm.adam import Adam
from townscope.llm.batches import (
    add_columns,
    expand_lengths,
    flatten_bytes,
    lengths_to_offsets,
    token_bounds,
)
from townscope.llm.corpus import bounded_sample, steps
from townscope.llm.hashing import PrefixHashes
from townscope.llm.html_blocks import BLOCK_TAGS, Block, Path, split_blocks
from townscope.llm.html_layouts import random_layout
from townscope.llm.html_marks import CONTENT_KINDS, KINDS, OUTRIGHT, WAYS
from townscope.llm.lstm import BiLstm

_FEATURES_PER_KIND = len(WAYS) + 4
_WORD_BUCKETS = 32
_NUM_NUMERIC_FEATURES = 5
# Container tags, which only group other blocks, are encoded as `div` when they are innermost.
_NUM_LEAF_TAGS = BLOCK_TAGS.index("caption") + 1
_NUM_FEATURES = (
    len(KINDS) * _FEATURES_PER_KIND
    + _NUM_LEAF_TAGS
    + _WORD_BUCKETS
    + _NUM_NUMERIC_FEATURES
)
_CONTENT = slice(len(CONTENT_KINDS))
_CLUTTER = slice(len(CONTENT_KINDS), None)

_PROSE_CHARS = 80
_BATCH_PAGES = 32


def _featurize_path(path: Path, page_chars: int) -> np.ndarray:
    """Return features for the nearest marked ancestor of each kind.

    The features are its match type (one-hot), its proximity among marked ancestors, whether a
    content marker is at least as close, its fraction of the page's text, and whether it contains
    an `h1`.
    """
    features = np.zeros((len(KINDS), _FEATURES_PER_KIND), np.float32)
    levels = [element.level if element else 0 for element in path]
    max_level = max(levels)
    content_level = max(levels[_CONTENT])
    for kind, element in enumerate(path):
        if element:
            proximity = 1 / (1 + max_level - element.level)
            text_fraction = min(element.chars / page_chars, 1)
            features[kind, element.marks[kind]] = 1
            features[kind, len(WAYS) :] = (
                proximity,
                content_level >= element.level,
                text_fraction,
                element.headlines > 0,
            )
    return features.ravel()


def _featurize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature row per block: path, tag, hashed words, length, link density and depth."""
    blocks = list(chain(*pages))
    path_features = []
    has_content_marker = []
    if not blocks:
        return np.zeros((0, _NUM_FEATURES), np.float32)
    for page in pages:
        page_chars = sum(len(block.text) for block in page)
        features_by_path = {
            path: _featurize_path(path, page_chars)
            for path in {block.path for block in page}
        }
        path_features += [features_by_path[block.path] for block in page]
        has_content_marker += [
            any(any(path[_CONTENT]) for path in features_by_path)
        ] * len(page)
    texts, _, tags, depths, link_chars = zip(*blocks)
    data, offsets = flatten_bytes(pa.array(texts, pa.large_string()))
    starts, ends = token_bounds(data != 0x20, offsets)
    lengths = np.diff(np.searchsorted(starts, offsets))
    buckets = (PrefixHashes(data).of_tokens(starts, ends) % _WORD_BUCKETS).view(
        np.int64
    )
    block_indices, _ = expand_lengths(lengths)
    counts = np.bincount(
        block_indices * _WORD_BUCKETS + buckets, minlength=len(texts) * _WORD_BUCKETS
    )
    link_density = np.minimum(np.array(link_chars) / [len(text) for text in texts], 1)
    numeric_features = [
        np.tanh(lengths / 30),
        link_density,
        np.tanh(np.array(depths) / 10),
        has_content_marker,
        lengths > 0,
    ]
    columns = [
        np.stack(path_features),
        np.eye(_NUM_LEAF_TAGS)[[tag if tag < _NUM_LEAF_TAGS else 0 for tag in tags]],
        counts.reshape(-1, _WORD_BUCKETS) / lengths[:, None],
        np.stack(numeric_features, axis=1),
    ]
    return np.hstack(columns, dtype=np.float32)


def _weak_labels(blocks: Sequence[Block]) -> list[float]:
    """Return 1 for content, 0 for boilerplate, and NaN for conflicting or weak evidence."""
    has_marked_content = any(
        any(block.path[_CONTENT]) and not any(block.path[_CLUTTER]) for block in blocks
    )
    half_page_chars = sum(len(block.text) for block in blocks) / 2

    def label_block(block: Block) -> float:
        boilerplate_ancestors = [element for element in block.path[_CLUTTER] if element]
        if any(block.path[_CONTENT]):
            return math.nan if boilerplate_ancestors else 1
        is_boilerplate = any(
            OUTRIGHT in element.marks.values() and element.chars < half_page_chars
            for element in boilerplate_ancestors
        )
        if (
            has_marked_content
            or is_boilerplate
            or 2 * block.link_chars > len(block.text)
        ):
            return 0
        return (
            1
            if len(block.text) >= _PROSE_CHARS and not boilerplate_ancestors
            else math.nan
        )

    return [label_block(block) for block in blocks]


def _generate_examples(
    html: str, num_layouts: int, max_blocks: int, max_words: int
) -> Iterator[bytes]:
    """Yield packed features for a page and its synthetic layouts, with labels as the last column."""
    blocks = split_blocks(html)
    rng = random.Random(zlib.crc32(html.encode()))
    pages, labels = [blocks], [_weak_labels(blocks)]
    boilerplate, content = (
        [
            " ".join(block.text.split()[:max_words])
            for block, label in zip(blocks, labels[0])
            if label == target_label
        ]
        for target_label in (0, 1)
    )
    for _ in range(num_layouts if content else 0):
        layout_html, layout_labels = random_layout(content, boilerplate, rng)
        pages.append(split_blocks(layout_html))
        labels.append(layout_labels)
    rows = np.column_stack([_featurize_blocks(pages), list(chain(*labels))]).astype(
        np.float16
    )
    for start, end in pairwise(lengths_to_offsets([len(page) for page in pages])):
        sample_indices = (
            np.linspace(start, end - 1, min(end - start, max_blocks))
            .round()
            .astype(int)
        )
        yield rows[sample_indices].tobytes()


def _train(examples: Sequence[bytes], units: int, updates: int, seed: int) -> BiLstm:
    pages = [
        np.frombuffer(example, np.float16).reshape(-1, _NUM_FEATURES + 1)
        for example in examples
        if example
    ]
    pages.sort(key=len)
    rng = np.random.default_rng(seed)
    model = BiLstm.random(_NUM_FEATURES, units, rng)
    optimizer = Adam(model.parameters)
    for step in range(updates if pages else 0):
        # A batch runs for as many time steps as its longest page, so batch pages of similar length.
        quantiles = (rng.random() + 0.3 * rng.random(_BATCH_PAGES)) % 1
        batch = [pages[int(quantile * len(pages))] for quantile in quantiles]
        rows = np.vstack(batch, dtype=np.float32)
        offsets = lengths_to_offsets(list(map(len, batch)))
        gradients = model.gradients(rows[:, :-1], offsets, rows[:, -1])
        optimizer.step(gradients, 0.04 * (1 - step / updates))
    return model


def fit_labeller(
    pages: DataFrame,
    max_pages: int = 500,
    max_blocks: int = 48,
    max_words: int = 120,
    layouts: int = 5_000,
    units: int = 24,
    updates: int = 700,
    seed: int = 0,
) -> BiLstm:
    """Train a block labeller on the `html` column of `pages`.

    The training set has at most `max_pages` distinct pages, sampled by hash, plus about `layouts`
    synthetic pages that reuse up to `max_words` words from each of their blocks. Each page
    contributes at most `max_blocks` evenly spaced blocks. If there are no blocks, the model is
    returned untrained.
    """
    spark = pages.sparkSession
    with steps(spark, "labeller") as checkpoint:
        sample_df = checkpoint(bounded_sample(pages.select("html").dropna(), max_pages))
        layouts_per_page = math.ceil(layouts / max(sample_df.count(), 1))

        def build_examples(htmls: pa.Array) -> list:
            page_examples = (
                _generate_examples(html, layouts_per_page, max_blocks, max_words)
                for html in htmls.to_pylist()
            )
            return [list(map(list, page_examples))]

        repartitioned_df = sample_df.repartition(spark.sparkContext.defaultParallelism)
        examples = add_columns(
            repartitioned_df, "html", "pages array<binary>", build_examples, keep=[]
        ).toArrow()
    return _train(sorted(chain(*examples["pages"].to_pylist())), units, updates, seed)


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a `text` column with each page's content blocks in order, separated by blank lines.

    Every block of the full `html` is labelled, and no shuffle is needed. Null pages and pages
    without content get an empty string. Rows are processed independently, so duplicate rows get
    the same text and empty input gives empty output. An existing `text` column is replaced.
    """

    def extract(htmls: pa.Array) -> list:
        parsed_pages = [split_blocks(html or "") for html in htmls.to_pylist()]
        offsets = lengths_to_offsets([len(blocks) for blocks in parsed_pages])
        is_content = (
            labeller.logits(_featurize_blocks(parsed_pages), offsets) > 0
        ).tolist()
        texts = [
            "\n\n".join(block.text for block in compress(blocks, is_content[start:end]))
            for blocks, (start, end) in zip(parsed_pages, pairwise(offsets))
        ]
        return [texts]

    return add_columns(pages, "html", "text string", extract, keep)
