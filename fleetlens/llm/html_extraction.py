"""Extract the main text of web pages by classifying blocks with a conditional random field."""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    lit,
    pmod,
    transform,
    xxhash64,
)

from fleetlens.llm.arrays import split_batches
from fleetlens.llm.crf import LinearChainCRF, fit_crf
from fleetlens.llm.frames import with_text_columns
from fleetlens.llm.html_blocks import Ancestry, Block, extract_leaf_blocks

_CONTENT_ROLES = ("article", "main")
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
_FEATURES_SCHEMA = "texts array<string>, features array<array<string>>"
_SENTENCE_TERMINATORS = '.!?…。！？؟।"”'


def train_extractor(labelled: DataFrame, max_pages: int = 2000) -> LinearChainCRF:
    """Train a CRF on a hash-based sample of at most `max_pages` rows of `html` and `main_blocks`.

    `main_blocks` lists the text of each main-content block. Rows with a null in either column are
    dropped. A model trained without any labelled blocks extracts nothing.
    """

    def featurize(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for html_batch in split_batches(batches):
            pages = [extract_leaf_blocks(html) for html in html_batch.to_pylist()]
            texts = [[block.text for block in blocks] for blocks in pages]
            yield {
                "texts": pa.array(texts, pa.list_(pa.string())),
                "features": pa.array(
                    map(block_features, pages), pa.list_(pa.list_(pa.string()))
                ),
            }

    labelled = labelled.select(
        "html", "main_blocks", xxhash64("html").alias("draw")
    ).dropna()
    sampled = labelled.filter(pmod("draw", lit(labelled.count() or 1)) < max_pages)
    labels = transform("texts", lambda text: array_position("main_blocks", text) > 0)
    training_data = (
        with_text_columns(sampled, "html", featurize, _FEATURES_SCHEMA)
        .select("draw", "features", labels.alias("labels"))
        .orderBy("draw")
        .limit(max_pages)
        .toArrow()
    )
    return fit_crf(
        training_data["features"].to_pylist(), training_data["labels"].to_pylist()
    )


def extract_main_text(
    df: DataFrame, model: LinearChainCRF, html_column: str = "html"
) -> DataFrame:
    """Add `main_blocks`, the block texts classified as content, and `text`, their concatenation.

    Pages are parsed in full. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with a single space. Null or empty pages yield empty text. All
    rows, including duplicates, and other columns are preserved; existing `main_blocks` and `text`
    columns are replaced. No shuffle is needed, and model size is bounded by the fixed lists of tags
    and roles.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for html_batch in split_batches(batches):
            pages = [extract_leaf_blocks(html) for html in html_batch.to_pylist()]
            is_main = iter(
                model.decode([block_features(blocks) for blocks in pages]).tolist()
            )
            main_blocks = [
                [block.text for block in blocks if next(is_main)] for blocks in pages
            ]
            yield {"main_blocks": pa.array(main_blocks, pa.list_(pa.string()))}

    extracted = with_text_columns(df, html_column, extract, "main_blocks array<string>")
    return extracted.withColumn("text", array_join("main_blocks", " "))


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the active ancestry and text feature names for each block of a page."""
    roles_by_ancestry = _resolve_roles(blocks)
    content_roles = {
        role
        for roles in roles_by_ancestry.values()
        for role in takewhile(_is_content, roles)
    }
    landmark = next((role for role in _CONTENT_ROLES if role in content_roles), None)
    features_by_ancestry = {
        ancestry: _extract_ancestry_features(ancestry, roles, landmark)
        for ancestry, roles in roles_by_ancestry.items()
    }
    features = []
    for block in blocks:
        zone, ancestry_features = features_by_ancestry[block.ancestry]
        text, link_feature = block.text, f"links={round(block.link_share * 3)}"
        length_feature = f"length={min(len(text).bit_length(), 9)}"
        sentence_feature = f"sentence={text[-1] in _SENTENCE_TERMINATORS}"
        names = [
            *ancestry_features,
            f"{zone} {length_feature}",
            f"{zone} {link_feature}",
            f"{zone} {sentence_feature}",
        ]
        names += [f"{zone} sign={symbol}" for symbol in "©|" if symbol in text]
        features.append(names)
    for names, (block, next_block) in zip(features, pairwise(blocks)):
        if block.ancestry.tag in _SUBHEADINGS:
            new_roles = set(roles_by_ancestry[next_block.ancestry]).difference(
                roles_by_ancestry[block.ancestry]
            )
            names += [f"heads={role}" for role in sorted(new_roles)]
    return features


def _is_content(role: str) -> bool:
    return role in _CONTENT_ROLES


def _resolve_roles(blocks: list[Block]) -> dict[Ancestry, list[str]]:
    """Map each ancestry to its roles, ignoring wrappers and marking secondary articles related."""
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.ancestry] += len(block.text) * (1 - block.link_share)
    wrappers = _find_wrappers(text_lengths)
    roles_by_ancestry = {
        ancestry: [mark[0] for mark in ancestry.marks if mark not in wrappers]
        for ancestry in text_lengths
    }
    content_ancestries = [
        ancestry
        for ancestry, roles in roles_by_ancestry.items()
        if roles and all(map(_is_content, roles))
    ]
    secondary_articles = _find_secondary_articles(
        {ancestry: text_lengths[ancestry] for ancestry in content_ancestries}
    )
    return {
        ancestry: ["related"] * (ancestry.article in secondary_articles) + roles
        for ancestry, roles in roles_by_ancestry.items()
    }


def _find_wrappers(text_lengths: dict[Ancestry, float]) -> set[tuple[str, int]]:
    """Return (role, element id) for wrappers of the content and headline, e.g. a page-wide form.

    If the page has no content landmark, a wrapper must contain a headline and more than half of
    the non-link text.
    """
    headlines = [ancestry for ancestry in text_lengths if ancestry.tag == "h1"]
    enclosing_marks = [
        set(takewhile(lambda mark: not _is_content(mark[0]), headline.marks))
        for headline in headlines
        if any(map(_is_content, headline.roles))
    ]
    if enclosing_marks:
        return set.intersection(*enclosing_marks)
    if any(
        ancestry.marks and _is_content(ancestry.roles[0]) for ancestry in text_lengths
    ):
        return set()
    length_by_mark = Counter()
    half_length = sum(text_lengths.values()) / 2
    for ancestry, length in text_lengths.items():
        length_by_mark.update(dict.fromkeys(ancestry.marks, length))
    return {
        mark
        for headline in headlines
        for mark in headline.marks
        if length_by_mark[mark] > half_length
    }


def _find_secondary_articles(content_lengths: dict[Ancestry, float]) -> set[int]:
    """Return the ids of article elements without the headline, such as teasers and comments.

    If the headline is outside any article element, articles with at least as much non-link text as
    the non-article content are excluded, since they may be the main body.
    """
    length_by_article = Counter()
    for ancestry, length in content_lengths.items():
        length_by_article[ancestry.article] += length
    headline_articles = {
        ancestry.article for ancestry in content_lengths if ancestry.tag == "h1"
    }
    candidates = (
        length_by_article.keys() - headline_articles - {0}
        if headline_articles
        else set()
    )
    return {
        article
        for article in candidates
        if 0 not in headline_articles
        or length_by_article[article] < length_by_article[0]
    }


def _extract_ancestry_features(
    ancestry: Ancestry, roles: list[str], landmark: str | None
) -> tuple[str, list[str]]:
    """Return a block's zone, which is crossed with its text features, and its ancestry features.

    `landmark` is the role that identifies the page's main content, or None if there is none.
    """
    boilerplate_roles = [role for role in roles if not _is_content(role)]
    location = (
        "unmarked" if not landmark else "inside" if landmark in roles else "outside"
    )
    zone = f"{location}+role" if boilerplate_roles else location
    return zone, [
        "any",
        zone,
        " ".join([location, *boilerplate_roles[-1:], f"tag={ancestry.tag}"]),
        *(f"in={tag}" for tag in sorted(ancestry.tags)),
        *(f"role={role}" for role in boilerplate_roles),
        *(f"{location} role={role}" for role in boilerplate_roles),
        *(f"nearest={role}" for role in roles[-1:]),
    ]
