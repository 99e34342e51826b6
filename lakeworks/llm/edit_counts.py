"""Token counts that follow edits without encoding whole texts again.

A text is cut at white space into leaves of some hundred characters, where tokens never
cross.  A segment tree holds characters and tokens per leaf and their sums above.  It is
kept beside the text, so that edits of any later day start from it.  An edit walks down
the tree to the leaves that it touches, with the leaf before and after as context; only
their text is encoded again and cut into leaves anew, and the sums above them are updated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from lakeworks.llm import bpe
from lakeworks.llm.packing import RankedBpe

#: A leaf ends at the first white space after this many characters.
LEAF_CHARS = 256
_CUT = re.compile(r"[ \t\n\r]")

#: Start, end (exclusive) and the text that takes their place.
Edit = tuple[int, int, str]


def leaves_of(text: str) -> Iterator[str]:
    """Parts of at least ``LEAF_CHARS`` characters that end with white space, and the rest."""
    at = 0
    while at < len(text):
        space = _CUT.search(text, at + LEAF_CHARS)
        end = space.end() if space else len(text)
        yield text[at:end]
        at = end


class TokenTree:
    """Segment tree over the leaves of one text: characters and tokens of each node.

    Node 1 is the root, node i has the children 2i and 2i+1, and the second half of all
    nodes are the leaves.  Leaves may be empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        """A tree over leaves with these characters and tokens."""
        size = 1 << max(0, len(leaves) - 1).bit_length()
        tree = cls([0] * (2 * size), [0] * (2 * size))
        for node, (chars, tokens) in enumerate(leaves, size):
            tree.chars[node], tree.tokens[node] = chars, tokens
        for node in range(size - 1, 0, -1):
            tree._sum(node)
        return tree

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        """The tree of a text, all of whose leaves ``count`` encodes."""
        return cls.over([(len(leaf), count(leaf)) for leaf in leaves_of(text)])

    @property
    def total(self) -> int:
        """Tokens of the whole text."""
        return self.tokens[1]

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf_at(self, place: int) -> tuple[int, int, int]:
        """The node of the leaf that holds a character, and where the leaf begins and ends; the last one for the end of the text."""
        node, begin = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if place >= begin + self.chars[node] and self.chars[node + 1]:
                begin += self.chars[node]
                node += 1
        return node, begin, begin + self.chars[node]

    def _touched(self, edits: list[Edit]) -> Iterator[tuple[int, int, int, int, list[Edit]]]:
        """First and last leaf, begin and end of each region that edits touch, with these edits; regions share no leaf."""
        region = None
        for edit in edits:
            first, begin, _ = self._leaf_at(edit[0])
            first, begin, _ = self._leaf_at(max(begin - 1, 0))
            _, _, end = self._leaf_at(max(edit[0], edit[1] - 1))
            last, _, end = self._leaf_at(end)
            if region and first <= region[1]:
                region = (region[0], last, region[2], end, [*region[4], edit])
            else:
                if region:
                    yield region
                region = (first, last, begin, end, [edit])
        if region:
            yield region

    def edit(self, text: str, edits: list[Edit], count: Callable[[str], int]) -> str:
        """Apply edits, in order and without overlap, to the text of this tree; returns the new text."""
        out, done, changed = [], 0, {}
        for first, last, begin, end, inside in self._touched(edits):
            out.append(text[done:begin])
            parts, at = [], begin
            for start, stop, by in inside:
                parts += [text[at:start], by]
                at = stop
            fresh = "".join([*parts, text[at:end]])
            changed[first, last] = [(len(leaf), count(leaf)) for leaf in leaves_of(fresh)]
            out.append(fresh)
            done = end
        out.append(text[done:])
        if all(len(leaves) <= last - first + 1 for (first, last), leaves in changed.items()):
            self._put(changed)
        else:
            self._widen(changed)
        return "".join(out)

    def _put(self, changed: dict[tuple[int, int], list[tuple[int, int]]]) -> None:
        """Put new leaves in the place of old ones and update the sums above them."""
        nodes = set()
        for (first, last), leaves in changed.items():
            empty = [(0, 0)] * (last - first + 1 - len(leaves))
            for node, (chars, tokens) in enumerate(leaves + empty, first):
                self.chars[node], self.tokens[node] = chars, tokens
                nodes.add(node // 2)
        while nodes := nodes - {0}:
            for node in nodes:
                self._sum(node)
            nodes = {node // 2 for node in nodes}

    def _widen(self, changed: dict[tuple[int, int], list[tuple[int, int]]]) -> None:
        """Sum all leaves anew, as there are more than fit in the place of the old ones."""
        leaves, at = [], len(self.chars) // 2
        old = list(zip(self.chars, self.tokens, strict=True))
        for (first, last), new in changed.items():
            leaves += [*old[at:first], *new]
            at = last + 1
        wide = TokenTree.over([leaf for leaf in leaves + old[at:] if leaf[0]])
        self.chars, self.tokens = wide.chars, wide.tokens


TREE = StructField("token_tree", StructType([StructField("chars", ArrayType(IntegerType())), StructField("tokens", ArrayType(IntegerType()))]))
COUNTS = [StructField(name, LongType()) for name in ("tokens_before", "tokens_after", "encoded_chars")]
_TREE_TYPE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
_ROWS = 256


def token_trees(docs: DataFrame, text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``docs`` with the segment tree of each whole text in the column ``token_tree``, to be stored with the texts.

    Its field ``tokens`` has the number of tokens of the whole text in second place.  The
    tree takes about 16 bytes for 256 characters.  A null text is empty; a column that
    already has this name is replaced.
    """
    name = bpe.share_tokenizer(docs, tokenizer)
    docs = docs.drop(TREE.name)
    text_at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(bpe.load_shared(name, RankedBpe))
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, len(batch), _ROWS)):
                trees = [vars(TokenTree.of(text.as_py() or "", count)) for text in part.column(text_at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(trees, _TREE_TYPE)], [*part.schema.names, TREE.name])

    return docs.mapInArrow(run, StructType([*docs.schema, TREE]))


def counter(encoder: bpe.WordBpe) -> Callable[[str], int]:
    """Counts the tokens of a text."""
    return lambda text: len(encoder.encode(text)) // 4


def in_order(edits: list[dict] | None, length: int) -> list[Edit]:
    """Edits by their places in a text of this length; one that begins inside another only removes the rest of its range."""
    out, done = [], 0
    whole = [x for x in edits or [] if x and x["start"] is not None and x["end"] is not None]
    for edit in sorted(whole, key=lambda x: (x["start"], x["end"])):
        start = min(max(edit["start"], done), length)
        end = min(max(edit["end"], start), length)
        by = "" if edit["start"] < done else edit["by"] or ""
        if by or end > start:
            out.append((start, end, by))
        done = end
    return out


def apply_edits(docs: DataFrame, edits_column: str, text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``docs`` with edited texts, their token trees, and the token counts before and after.

    ``edits_column`` has an array of structs with ``start``, ``end`` and ``by``: replace
    the code points from start to end (exclusive), numbered as in the text before any
    edit.  An edit that begins inside an earlier one only removes the rest of its range.
    Places beyond the text are its end, edits without a place are left out, and a null
    ``by`` removes text.  Null stands for no edits; a null text is empty, and stays null
    without edits.

    The column ``token_tree`` is used where ``docs`` has it, as ``token_trees`` or an
    earlier call made it; trees that are missing or of another length than the text are
    built.  New columns are ``tokens_before``, ``tokens_after`` and ``encoded_chars``
    (characters that were encoded again for the edits); columns with these names are replaced.
    """
    if TREE.name not in docs.columns:
        docs = token_trees(docs, text_column, tokenizer)
    name = bpe.share_tokenizer(docs, tokenizer)
    docs = docs.drop(*(x.name for x in COUNTS))
    text_at, edits_at, tree_at = map(docs.columns.index, (text_column, edits_column, TREE.name))

    def follow(count: Callable[[str], int], text: str | None, edits: list[dict] | None, kept: dict | None) -> tuple[str | None, dict, int, int, int]:
        encoded = 0

        def count_again(part: str) -> int:
            nonlocal encoded
            encoded += len(part)
            return count(part)

        fits = kept and kept["chars"] and kept["tokens"] and kept["chars"][1] == len(text or "")
        tree = TokenTree(**kept) if fits else TokenTree.of(text or "", count)
        before = tree.total
        if ordered := in_order(edits, len(text or "")):
            text = tree.edit(text or "", ordered, count_again)
        return text, vars(tree), before, tree.total, encoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(bpe.load_shared(name, RankedBpe))
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, len(batch), _ROWS)):
                rows = zip(*(part.column(i) for i in (text_at, edits_at, tree_at)), strict=True)
                texts, trees, *counts = zip(*(follow(count, *(x.as_py() for x in row)) for row in rows), strict=True)
                columns = [*part.columns, *(pa.array(x, pa.int64()) for x in counts)]
                columns[text_at], columns[tree_at] = pa.array(texts, part.column(text_at).type), pa.array(trees, _TREE_TYPE)
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, *(x.name for x in COUNTS)])

    return docs.mapInArrow(run, StructType([*docs.schema, *COUNTS]))
