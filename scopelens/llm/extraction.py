"""Main text of web pages by a linear-chain conditional random field.

The chain runs over the leaf blocks of a page. Features are the tags and names
around a block and the shape of its text; the best labelling of the whole page
is decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import random
from typing import Iterable, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from scopelens.llm.arrow import map_rows
from scopelens.llm.html_blocks import Block, leaf_blocks
from scopelens.llm.page_samples import labelled_page

TRAINING_PAGES = 1200


def block_features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    return ["any", *block.within, f"words {min(words.bit_length(), 6)}", f"links {round(block.link_share * 2)}",
            f"sentence {block.text[-1] in '.!?:'}", f"rights {'©' in block.text}"]


class ChainModel(NamedTuple):
    index: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        """Per block and label the sum of its features' weights; unknown names count nothing."""
        known = [[self.index[f] for f in block_features(b) if f in self.index] for b in blocks]
        return np.array([self.weights[k].sum(axis=0) for k in known]).reshape(len(blocks), 2)


def viterbi(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """The labels with the highest total; the lower label wins a tie."""
    if not len(scores):
        return []
    best, back = scores[0], []
    for row in scores[1:]:
        paths = best[:, None] + moves
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + row
    labels = [int(best.argmax())]
    for step in reversed(back):
        labels.append(int(step[labels[-1]]))
    return labels[::-1]


def marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each block's label, and the expected count of each move."""
    n = len(scores)
    forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
    forward[0] = scores[0]
    for i in range(1, n):
        forward[i] = scores[i] + np.logaddexp.reduce(forward[i - 1][:, None] + moves, axis=0)
        backward[n - 1 - i] = np.logaddexp.reduce(moves + scores[n - i] + backward[n - i], axis=1)
    total = np.logaddexp.reduce(forward[-1])
    pairs = np.exp(forward[:-1, :, None] + moves + (scores[1:] + backward[1:])[:, None, :] - total)
    return np.exp(forward + backward - total), pairs.sum(axis=0)


def fit_chain(pages: Iterable[tuple[str, list[int]]], epochs: int = 8, rate: float = 0.3,
              decay: float = 1e-3) -> ChainModel:
    """Maximise the likelihood of labelled pages by scaled gradient steps.

    Names around blocks that the pages never show stay out of the model.
    """
    index: dict[str, int] = {}
    rows = []
    for page, labels in pages:
        blocks = leaf_blocks(page)
        if len(blocks) != len(labels):
            raise ValueError("a training page needs one label for each leaf block")
        rows.append(([[index.setdefault(f, len(index)) for f in block_features(b)] for b in blocks], np.array(labels)))
    weights, moves = np.zeros((len(index), 2)), np.zeros((2, 2))
    past, past_moves = np.full(weights.shape, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(epochs):
        for known, labels in rows:
            node, pairs = marginals(np.array([weights[k].sum(axis=0) for k in known]), moves)
            node[np.arange(len(labels)), labels] -= 1
            np.subtract.at(pairs, (labels[:-1], labels[1:]), 1)
            for k, g in zip(known, node):
                step = g + decay * weights[k]
                past[k] += step ** 2
                weights[k] -= rate * step / np.sqrt(past[k])
            past_moves += pairs ** 2
            moves -= rate * pairs / np.sqrt(past_moves)
    return ChainModel(index, weights, moves)


def train(pages: int = TRAINING_PAGES, seed: int = 0) -> ChainModel:
    rng = random.Random(seed)
    return fit_chain([labelled_page(rng) for _ in range(pages)])


def main_text(page: str | None, model: ChainModel) -> str:
    """The article's blocks in page order, parted by an empty line; empty if there is none."""
    blocks = leaf_blocks(page)
    return "\n\n".join(b.text for b, y in zip(blocks, viterbi(model.scores(blocks), model.moves)) if y)


def extract_pages(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """The main text of every page; null html counts as empty."""
    shared = pages.sparkSession.sparkContext.broadcast(tuple(model or train()))

    def make():
        own = ChainModel(*shared.value)

        def extract(page_id, url, html):
            text = main_text(html, own)
            yield page_id, url, text, len(text)
        return extract

    return map_rows(pages.select("page_id", "url", "html"), make, "page_id long, url string, text string, n_chars long")
