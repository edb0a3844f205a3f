"""Blocks of text and the element tree of a raw web page, and simple tree matching."""

from __future__ import annotations

import functools
import html
import re
from dataclasses import dataclass
from itertools import groupby

import numpy as np

# Elements whose text is never shown as part of an article.
ASIDES = frozenset("head nav header footer aside form menu dialog button select textarea noscript template "
                   "iframe svg".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Names of classes and ids that mark menus, notices, adverts and comments, unless they also
# name the article.
SIDE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                       "cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo related "
                       "share sidebar social sponsored subscribe".split())
MAIN_NAMES = frozenset("article content entry main post story".split())
SIDE_ROLES = frozenset("banner complementary contentinfo navigation search".split())
# Comments, declarations, elements with raw text, and tags with their attributes.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<raw>script|style|title)\b.*?(?:</(?P=raw)\s*>|\Z)"""
                    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)""",
                    re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

ARTICLE = re.compile(r"<(?:article|main)\b", re.IGNORECASE)

# Elements nested deeper than this count as part of the one above them.
MAX_DEPTH = 100

Tree = tuple[str, tuple["Tree", ...]]


@dataclass(slots=True)
class Block:
    """A run of text, whether it stands in an article element, and its place in the tree: a
    node, and which of the equal elements in it, counted from the first and from the last."""

    text: str
    in_article: bool
    node: int
    from_first: str = ""
    from_last: str = ""


@functools.lru_cache(maxsize=20_000)
def is_aside(tag: str, rest: str) -> bool:
    """True for elements that hold something other than the article."""
    if tag in ASIDES:
        return True
    for name, *values in ATTRIBUTE.findall(rest):
        value = "".join(values).lower()
        if name.lower() == "role":
            if value in SIDE_ROLES:
                return True
            continue
        for word in value.split():
            parts = set(re.split(r"[-_]+", word))
            if parts & SIDE_NAMES and not parts & MAIN_NAMES:
                return True
    return False


def read_page(source: str) -> tuple[list[Block], Tree]:
    """Text blocks outside of asides in page order, and the tree of block elements around
    them, in which an article or main element is a leaf and equal neighbours are one node.

    Names such as "sidebar" may also stand on an element around the whole page. So where they
    would hide all of its articles, only elements made for asides are left out.
    """
    found = _read(source, True)
    if ARTICLE.search(source) and not any(b.in_article for b in found[0]):
        plain = _read(source, False)
        if any(b.in_article for b in plain[0]):
            return plain
    return found


def _read(source: str, by_name: bool) -> tuple[list[Block], Tree]:
    blocks: list[Block] = []
    text: list[str] = []
    # Of each open element: tag, in an aside, in an article, number of its tree node.
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    nodes: list[tuple[str, list[int]]] = [("", [])]

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append(Block(joined, stack[-1][2], stack[-1][3]))
        text.clear()

    at = 0
    for match in MARKUP.finditer(source):
        if match.start() > at and not stack[-1][1]:
            text.append(source[at:match.start()])
        at = match.end()
        tag = match["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        inline = tag in INLINE
        if inline and tag in VOID:
            text.append(" ")
            continue
        if not inline:
            flush()
        if match["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
                if inline and stack[depth][0] not in INLINE:
                    break
            continue
        if tag in VOID:
            continue
        if not inline:
            _close_open_paragraph(stack, tag)
        _, aside, article, node = stack[-1]
        hidden = aside or is_aside(tag, match["rest"] if by_name and tag not in ("html", "body") else "")
        if hidden and not aside:
            flush()
        if not inline and not hidden and not article and len(stack) <= MAX_DEPTH:
            nodes[node][1].append(len(nodes))
            node = len(nodes)
            nodes.append((tag, []))
        stack.append((tag, hidden, article or tag in ("article", "main"), node))
    if at < len(source) and not stack[-1][1]:
        text.append(source[at:])
    flush()
    tree, places = _fold(nodes)
    for block in blocks:
        block.node, block.from_first, block.from_last = places[block.node]
    return blocks, tree


def _close_open_paragraph(stack: list[tuple[str, bool, bool, int]], tag: str) -> None:
    """A block element ends an open paragraph; a list item, cell or row the one before it."""
    ends = {"li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"),
            "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}.get(tag, ("p",))
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth][0] in ends:
            del stack[depth:]
            return
        if stack[depth][0] not in INLINE and stack[depth][0] != "p":
            return


def _fold(nodes: list[tuple[str, list[int]]]) -> tuple[Tree, list[tuple[int, str, str]]]:
    """The tree with every run of equal sibling subtrees as one node, so that long pages stay
    small; and of each given node its preorder number there and its places in the runs."""
    known: dict[tuple, int] = {}
    trees: list[Tree] = []
    sizes: list[int] = []
    shape = [0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        tag, children = nodes[i]
        folded = tuple(s for s, _ in groupby(shape[c] for c in children))
        shape[i] = known.setdefault((tag, folded), len(trees))
        if shape[i] == len(trees):
            trees.append((tag, tuple(trees[s] for s in folded)))
            sizes.append(1 + sum(sizes[s] for s in folded))
    places = [(0, "", "")] * len(nodes)
    for i, (_, children) in enumerate(nodes):
        at, first, last = places[i]
        at += 1
        for s, run in groupby(children, key=shape.__getitem__):
            run = list(run)
            for k, child in enumerate(run):
                places[child] = (at, f"{first}{k or ''},", f"{last}{len(run) - 1 - k or ''},")
            at += sizes[s]
    return trees[shape[0]], places


def count_nodes(tree: Tree) -> int:
    return 1 + sum(map(count_nodes, tree[1]))


@functools.lru_cache(maxsize=200)
def match_trees(page: Tree, wrapper: Tree, from_last: bool = False) -> tuple[tuple[int, int], ...]:
    """Simple tree matching: the largest order-preserving match of nodes with equal tags whose
    parents match too, as pairs of preorder numbers. Of equally large ones, the match is taken
    that pairs the first equal siblings, or the last ones."""
    pairs, scores = [], {}
    todo = [(page, 0, wrapper, 0)] if page[0] == wrapper[0] else []
    while todo:
        a, a_at, b, b_at = todo.pop()
        pairs.append((a_at, b_at))
        if a[1] and b[1]:
            a_starts, b_starts = _starts(a, a_at), _starts(b, b_at)
            todo += [(a[1][i], a_starts[i], b[1][j], b_starts[j]) for i, j in _align(a[1], b[1], scores, from_last)]
    return tuple(sorted(pairs))


def _equal_start(a: tuple[Tree, ...], b: tuple[Tree, ...]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _align(a: tuple[Tree, ...], b: tuple[Tree, ...], scores: dict, from_last: bool) -> list[tuple[int, int]]:
    """Pairs of siblings in the largest match. Equal subtrees at either end always belong to
    one; the rest is halved where the best matches of both halves meet, which takes little
    memory for any number of siblings."""
    if from_last:
        turned = _align(a[::-1], b[::-1], scores, False)
        return [(len(a) - 1 - i, len(b) - 1 - j) for i, j in turned]
    head = _equal_start(a, b)
    tail = _equal_start(a[head:][::-1], b[head:][::-1])
    pairs = [(i, i) for i in range(head)] + [(len(a) - i, len(b) - i) for i in range(1, tail + 1)]
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    if not a or not b:
        return pairs
    if len(a) == 1:
        found = [_score(a[0], y, scores) for y in b]
        return pairs + ([(head, head + found.index(max(found)))] if max(found) else [])
    half = len(a) // 2
    cut = int(np.argmax(_best(a[:half], b, scores) + _best(a[half:][::-1], b[::-1], scores)[::-1]))
    return (pairs + [(head + i, head + j) for i, j in _align(a[:half], b[:cut], scores, False)]
            + [(head + half + i, head + cut + j) for i, j in _align(a[half:], b[cut:], scores, False)])


def _score(a: Tree, b: Tree, scores: dict) -> int:
    """Size of the largest match of two subtrees; ``scores`` keeps those of earlier calls."""
    if a[0] != b[0] or not a[1] or not b[1]:
        return int(a[0] == b[0])
    key = (id(a), id(b)) if id(a) < id(b) else (id(b), id(a))
    if key not in scores:
        scores[key] = count_nodes(a) if a == b else 1 + int(_best(a[1], b[1], scores)[-1])
    return scores[key]


def _best(a: tuple[Tree, ...], b: tuple[Tree, ...], scores: dict) -> np.ndarray:
    """Sizes of the largest matches of the siblings ``a`` with the first 0, 1, ... of ``b``."""
    best = np.zeros(len(b) + 1, dtype=np.int64)
    rows: dict[int, np.ndarray] = {}
    for x in a:
        if id(x) not in rows:
            rows[id(x)] = np.array([_score(x, y, scores) for y in b])
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + rows[id(x)]))
    return best


def _starts(tree: Tree, at: int) -> list[int]:
    out, at = [], at + 1
    for child in tree[1]:
        out.append(at)
        at += count_nodes(child)
    return out
