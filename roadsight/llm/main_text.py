"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM reads, for each block,
hashed vectors of its element path and of its words, and labels it as main text or
not with the whole page as context, before and after it.

Pages whose authors marked up an article teach the model: blocks within are main
text unless they belong to something set into it.  The training pages are varied,
since most pages name their parts in other ways: articles get other containers,
and sidebars, notices, forms or comments are inserted between and within them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.html_blocks import Block, blocks
from roadsight.llm.text import slices

#: Pages that the model is trained on, at most.
TRAINING_PAGES = 600
PATH, WORDS, HIDDEN = 512, 64, 16
LONGEST = 80

ARTICLE = re.compile(r"article|main|\.main|\.article")
#: Words in element names, classes and ids that mark what does not belong to an article.
ASIDE = re.compile(r"nav|aside|footer|header|form|button|select|title|menu|sidebar|advert|ad|ads|banner|cookie|notice|comments?|"
                   r"related|share|social|promo|newsletter|breadcrumbs?")
CONTAINERS = [("main",), ("div", ".content"), ("div", ".post"), ("div", ".entry-content"), ("section", ".story"), ("div", ".article-body"),
              ("article", ".post"), ("div", ".text"), ("td", ".body")]
INSERTS = [("aside",), ("aside", ".sidebar"), ("div", ".comments"), ("section", ".comment-list"), ("div", ".comment"), ("div", ".notice"),
           ("div", ".cookie-notice"), ("form",), ("form", ".search"), ("div", ".ad"), ("div", ".advert"), ("header",), ("div", ".menu"),
           ("nav", ".breadcrumb"), ("div", ".related"), ("div", ".share"), ("footer",), ("div", ".newsletter")]


def _is_aside(path: Iterable[str]) -> bool:
    return any(ASIDE.fullmatch(word) for name in path for word in re.split(r"[.\-_]", name) if word)


def marked_up(page: list[Block]) -> list[bool] | None:
    """Which blocks belong to the article, if the page's markup tells."""
    labels = [any(ARTICLE.fullmatch(n) for n in b.path) and not _is_aside(b.path) for b in page]
    return labels if any(labels) else None


def vary(page: list[Block], labels: list[bool], pick: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The page with another article container and with blocks inserted that are no main text."""
    container = CONTAINERS[pick.integers(len(CONTAINERS))]
    if pick.random() < 0.6:
        page = [b._replace(path=tuple(x for n in b.path for x in (container if ARTICLE.fullmatch(n) else (n,)))) for b in page]
    out: list[tuple[Block, bool]] = []
    for block, label in zip(page, labels):
        if pick.random() < 0.15:
            kind = INSERTS[pick.integers(len(INSERTS))]
            around = block.path[:-1] if pick.random() < 0.5 else ("html", "body")
            for _ in range(pick.integers(1, 4)):
                words = page[pick.integers(len(page))].text.split()
                text = " ".join(words[:pick.integers(1, 30)])
                out.append((Block(text, (*around, *kind, *(("p",) if pick.random() < 0.5 else ())), float(pick.random() < 0.3)), False))
        out.append((block, label))
    return [b for b, _ in out], [x for _, x in out]


@lru_cache(maxsize=1 << 16)
def _bucket(word: str) -> int:
    return crc32(word.encode("utf-8", "replace")) % WORDS


def _path_vectors(paths: Sequence[tuple[str, ...]]) -> np.ndarray:
    out = np.zeros((len(paths), PATH), np.float32)
    for row, path in zip(out, paths):
        row[[crc32(name.encode("utf-8", "replace")) % PATH for name in path]] = 1
    return out


def _text_vectors(page: Sequence[Block]) -> np.ndarray:
    """Hashed words, length and share of links of every block."""
    words = [block.text.split() for block in page]
    count = np.array([len(own) for own in words])
    bucket = np.fromiter(map(_bucket, chain.from_iterable(words)), np.int64, int(count.sum()))
    out = np.empty((len(page), WORDS + 3), np.float32)
    out[:, :WORDS] = np.bincount(np.repeat(np.arange(len(page)) * WORDS, count) + bucket,
                                 minlength=len(page) * WORDS).reshape(-1, WORDS) / count[:, None]
    out[:, WORDS] = np.minimum(count, 100) / 100
    out[:, WORDS + 1] = [block.linked for block in page]
    out[:, WORDS + 2] = 1
    return out


def vectors(page: Sequence[Block]) -> np.ndarray:
    """One row for each block: hashed path, hashed words, length and share of links."""
    return np.concatenate((_path_vectors([block.path for block in page]), _text_vectors(page)), axis=1)


class Labeller(NamedTuple):
    """Weights of both directions: input, recurrent; and of the output layer."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """Run one direction over pages of equal length (pages, blocks, values)."""
    gates = x @ w
    h = c = np.zeros((len(x), HIDDEN), np.float32)
    states, memory = [], []
    for t in range(x.shape[1]):
        z = gates[:, t] + h @ u
        i, f, o = np.split(_sigmoid(z[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(z[:, 3 * HIDDEN:])
        new = f * c + i * g
        memory.append((i, f, o, g, c, new, h))
        c, h = new, o * np.tanh(new)
        states.append(h)
    return np.stack(states, axis=1), memory


def _learn_back(x: np.ndarray, u: np.ndarray, memory: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights of one direction."""
    dw, du = 0.0, 0.0
    dh_next = dc_next = 0.0
    for t in range(x.shape[1] - 1, -1, -1):
        i, f, o, g, before, c, h = memory[t]
        dh = slope[:, t] + dh_next
        tc = np.tanh(c)
        dc = dh * o * (1 - tc**2) + dc_next
        dz = np.concatenate((dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g**2)), axis=1)
        dw, du = dw + x[:, t].T @ dz, du + h.T @ dz
        dh_next, dc_next = dz @ u.T, dc * f
    return dw, du


def label(model: Labeller, pages: Sequence[list[Block]]) -> list[np.ndarray]:
    """Chance of each block of every page to be main text.

    All pages are read together, each in both directions; the longest come first,
    so that those still being read are always the first ones.  Blocks with the
    same path share its part of the gates.
    """
    size = np.array([len(page) for page in pages], np.int64)
    everything = list(chain.from_iterable(pages))
    if not everything:
        return [np.zeros(0, np.float32) for _ in pages]
    known: dict[tuple[str, ...], int] = {}
    path = np.array([known.setdefault(block.path, len(known)) for block in everything])
    paths = list(known)
    by_path = np.concatenate([_path_vectors(paths[at:at + 4096]) @ model.inputs[:, :PATH] for at in range(0, len(paths), 4096)], axis=1)
    gates = _text_vectors(everything) @ model.inputs[:, PATH:]
    gates += by_path[:, path]
    order = np.argsort(-size, kind="stable")
    end = np.cumsum(size)
    ends = np.stack(((end - size)[order], end[order] - 1))
    alive = len(pages) - np.searchsorted(np.sort(size), np.arange(size.max()), "right")
    side, step = np.array([[0], [1]]), np.array([[1], [-1]])
    states = np.empty((2, len(everything), HIDDEN), np.float32)
    h = c = np.zeros((2, len(pages), HIDDEN), np.float32)
    for t, count in enumerate(alive.tolist()):
        at = ends[:, :count] + t * step
        z = gates[side, at] + h[:, :count] @ model.recurrent
        gate = _sigmoid(z[..., :3 * HIDDEN])
        c = gate[..., HIDDEN:2 * HIDDEN] * c[:, :count] + gate[..., :HIDDEN] * np.tanh(z[..., 3 * HIDDEN:])
        h = gate[..., 2 * HIDDEN:] * np.tanh(c)
        states[side, at] = h
    chance = _sigmoid(states[0] @ model.output[:HIDDEN] + states[1] @ model.output[HIDDEN:-1] + model.output[-1])
    return np.split(chance, end[:-1])


def train(pages: list[str], seed: int = 5, steps: int = 900) -> Labeller:
    """Train on the pages that mark up an article, each as it is and varied."""
    pick = np.random.default_rng(seed)
    size = PATH + WORDS + 3
    weights = [pick.normal(0, 0.1, (2, size, 4 * HIDDEN)).astype(np.float32), pick.normal(0, 0.2, (2, HIDDEN, 4 * HIDDEN)).astype(np.float32),
               pick.normal(0, 0.3, 2 * HIDDEN + 1).astype(np.float32)]
    known = [(page, labels) for page in map(blocks, pages) if (labels := marked_up(page))]
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for page, labels in known:
        for varied in (False, True, True):
            own, right = vary(page, labels, pick) if varied else (page, labels)
            at = int(pick.integers(max(1, len(own) - LONGEST + 1)))
            own, right = own[at:at + LONGEST], right[at:at + LONGEST]
            by_length.setdefault(len(own), []).append((vectors(own), np.array(right, np.float32)))
    lengths = sorted(by_length)
    share = np.array([len(by_length[n]) for n in lengths], float)
    speed, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if known else 1):
        group = by_length[lengths[pick.choice(len(lengths), p=share / share.sum())]]
        chosen = pick.choice(len(group), min(16, len(group)), replace=False)
        x, y = np.stack([group[n][0] for n in chosen]), np.stack([group[n][1] for n in chosen])
        w, u, v = weights
        ahead, first = _read(x, w[0], u[0])
        back, second = _read(x[:, ::-1], w[1], u[1])
        state = np.concatenate((ahead, back[:, ::-1], np.ones((*y.shape, 1), np.float32)), axis=2)
        error = (_sigmoid(state @ v) - y) / y.size
        slope = error[..., None] * v
        one = _learn_back(x, u[0], first, slope[..., :HIDDEN])
        two = _learn_back(x[:, ::-1], u[1], second, slope[:, ::-1, HIDDEN:2 * HIDDEN])
        for n, gradient in enumerate((np.stack((one[0], two[0])), np.stack((one[1], two[1])), np.einsum("bt,bth->h", error, state))):
            speed[n] = 0.9 * speed[n] + 0.1 * gradient
            spread[n] = 0.99 * spread[n] + 0.01 * gradient**2
            weights[n] = weights[n] - (0.01 * speed[n] / (1 - 0.9**step) / (np.sqrt(spread[n] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return Labeller(*weights)


def _extracted(model: Labeller):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            pages = [blocks(page) for page in batch.column("html").to_pylist()]
            texts = [" ".join(block.text for block, main in zip(page, chance >= 0.5) if main)
                     for page, chance in zip(pages, label(model, pages))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array([t.encode("utf-8", "replace").decode() for t in texts], pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    return task


def extract_main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Main blocks are joined by one space in page order.  Null and empty pages, and
    pages without main text, have an empty text.  Repeated pages give repeated
    rows; columns other than page_id, url and html are ignored.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(
        _extracted(model), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, by a labeller trained on up to 600 of them, drawn by a hash of their id."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    chosen = pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id")).limit(TRAINING_PAGES)
    sample = [r.html for r in pages.join(chosen, "page_id", "left_semi").orderBy("page_id").select("html").toLocalIterator()]
    return extract_main_text(pages, train(sample))
