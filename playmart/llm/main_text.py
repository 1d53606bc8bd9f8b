"""Extract the main text of web pages using shallow text features (Kohlschuetter et al., 2010).

Each page is parsed into a flat list of text blocks. A decision tree classifies each block as main
content or boilerplate, using its markup context and the word count and link density of the block
and its two neighbours. Only block extraction runs in Python; neighbour features, prediction and
concatenation are column expressions.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    split,
    struct,
    transform,
    xxhash64,
)

from playmart.functions.binding import let
from playmart.llm.columns import unique_column_name
from playmart.llm.html_blocks import BLOCK_FEATURES, page_blocks
from playmart.llm.html_examples import generate_labelled_pages
from playmart.llm.tasks import apply_text_udf
from playmart.llm.trees import Tree, predict_tree, fit_tree

_NEIGHBOUR_OFFSETS = {"previous": -1, "next": 1}


def train_block_tree(
    labelled_pages: DataFrame,
    max_pages: int = 2_000,
    max_depth: int = 12,
    split_cost: float = 6,
) -> Tree:
    """Train a block classifier on ``html`` and its ground-truth main ``text``, one block per line.

    Training uses up to ``max_pages`` pages, sampled by lowest hash. Each block is weighted by the
    square root of its word count. Rows with a null ``html`` or ``text`` are ignored. If there are
    no training blocks, the tree classifies everything as main content.
    """
    sample = (
        labelled_pages.select("html", "text").dropna().orderBy(xxhash64("html", "text"))
    )
    pages = (
        sample.limit(max_pages)
        .select(_extract_blocks(), split("text", "\n"))
        .toDF("blocks", "lines")
    )

    def build_example(block: Column, index: Column) -> Column:
        features = (
            value.alias(name)
            for name, value in _build_block_features(col("blocks"), index).items()
        )
        return struct(
            *features, array_contains("lines", block["text"]).alias("is_main")
        )

    examples = pages.select(inline(transform("blocks", build_example))).toArrow()
    features = {name: examples[name].to_numpy() for name in examples.column_names}
    labels = features.pop("is_main")
    return fit_tree(features, labels, np.sqrt(features["words"]), max_depth, split_cost)


def default_block_tree(spark: SparkSession) -> Tree:
    """Train a block classifier on the library's built-in labelled pages."""
    return train_block_tree(spark.createDataFrame(generate_labelled_pages()))


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Extract the main content from each row's full ``html``, adding ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and selected blocks
    are joined with ``\\n`` in page order. A line break ends a block. Scripts, styles, controls and
    hidden elements are always excluded. Null pages, empty pages and pages with no selected blocks
    yield an empty string. Malformed markup is parsed on a best-effort basis.

    Duplicate rows are preserved, empty input yields empty output, and existing columns with the
    output names are overwritten. No shuffle is required.
    """

    def build_main_text(blocks: Column) -> Column:
        main_blocks = F.filter(
            blocks,
            lambda _, index: predict_tree(tree, _build_block_features(blocks, index)),
        )
        return array_join(main_blocks["text"], "\n")

    blocks_col = unique_column_name(pages, "blocks")
    extracted = pages.withColumn(blocks_col, _extract_blocks()).withColumn(
        "text", let(col(blocks_col), build_main_text)
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint")).drop(
        blocks_col
    )


def _extract_blocks() -> Column:
    features_ddl = ", ".join(f"{name}: double" for name in BLOCK_FEATURES)
    return apply_text_udf(
        page_blocks, f"array<struct<text: string, {features_ddl}>>", "html"
    )


def _build_block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Build the feature columns for a block. Features of missing neighbours default to zero."""
    features = {name: blocks[index][name] for name in BLOCK_FEATURES}
    for prefix, offset in _NEIGHBOUR_OFFSETS.items():
        for name in ("words", "link_density"):
            features[f"{prefix}_{name}"] = coalesce(
                get(blocks, index + offset)[name], lit(0.0)
            )
    return features
