"""Token counts that follow edits without encoding the whole text again.

A document carries a segment tree. Its leaves are runs of whole pre-tokens, with their characters and tokens, and
every other node holds the sums below it. An edit finds its leaves by the character sums, encodes those alone and
corrects the sums above them. The tree is an ordinary column, so it can be stored and edited in a later job. Its seal,
a hash of the text and the vocabulary, shows whether it still belongs to them.

Both steps are one pass without a shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.batches import per_row, share
from tallyhouse.llm.bpe import Vocabulary, independent_parts
from tallyhouse.llm.columns import whole_text, with_fields

LEAF_CHARACTERS = 256
EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"

_TREE = pa.struct(
    {
        "characters": pa.list_(pa.int32()),
        "tokens": pa.list_(pa.int32()),
        "seal": pa.binary(),
    }
)
_COUNTED = pa.struct({"token_tree": _TREE, "n_tokens": pa.int64()})
_EDITED = pa.struct(
    [
        *_COUNTED,
        ("text", pa.string()),
        ("n_tokens_before", pa.int64()),
        ("n_reencoded_chars", pa.int64()),
    ]
)


class TokenTree:
    """Sums in heap order: node 1 is the root, ``n`` has the children ``2n`` and ``2n + 1``, and leaves may be empty."""

    def __init__(self, characters: list[int], tokens: list[int]):
        self.characters, self.tokens = characters, tokens

    @classmethod
    def of(
        cls, text: str, vocabulary: Vocabulary, leaf_characters: int = LEAF_CHARACTERS
    ) -> "TokenTree":
        """Encode a whole text, leaf by leaf."""
        leaves = list(independent_parts(text, leaf_characters))
        return cls(
            _sums(list(map(len, leaves))), _sums(list(map(vocabulary.count, leaves)))
        )

    def replace(
        self,
        text: str,
        start: int,
        end: int,
        new: str,
        vocabulary: Vocabulary,
        leaf_characters: int = LEAF_CHARACTERS,
    ) -> int:
        """Follow the replacement of ``text[start:end]``, and return how many characters had to be encoded.

        The leaves of the characters on both sides are taken too, since the edit may join or split their pre-tokens.
        """
        first, left = self._leaf_at(max(start - 1, 0))
        last, last_start = self._leaf_at(max(min(end, len(text) - 1), 0))
        region = text[left:start] + new + text[end : last_start + self.characters[last]]
        room = last - first + 1
        # Leaves may swell to twice their size before they are split, which needs a wider tree.
        fitting = max(leaf_characters, -(-len(region) // room))
        leaves = list(
            independent_parts(
                region, fitting if fitting <= 2 * leaf_characters else leaf_characters
            )
        )
        for sums, values in (
            (self.characters, map(len, leaves)),
            (self.tokens, map(vocabulary.count, leaves)),
        ):
            if len(leaves) <= room:
                _set_leaves(sums, first, [*values, *[0] * (room - len(leaves))])
            else:
                sums[:] = _sums(
                    list(
                        filter(
                            None,
                            [*sums[len(sums) // 2 : first], *values, *sums[last + 1 :]],
                        )
                    )
                )
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the position at which it starts."""
        node, start = 1, 0
        while 2 * node < len(self.characters):
            node *= 2
            if position >= start + self.characters[node]:
                start += self.characters[node]
                node += 1
        return node, start


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` for each whole text, and the ``token_tree`` that ``apply_edits`` needs.

    A null or empty text has 0 tokens. Every row is counted on its own; no rows give no rows.
    """
    shared = share(docs.sparkSession, vocabulary)

    def count(texts: pa.Array) -> pa.Array:
        counted = [
            _counted(TokenTree.of(text, shared.value), text, shared.value)
            for text in texts.to_pylist()
        ]
        return pa.array(counted, _COUNTED)

    return with_fields(docs, per_row(count, _spelled(_COUNTED), whole_text()))


def apply_edits(docs: DataFrame, edits: Column, vocabulary: Vocabulary) -> DataFrame:
    """Edit each ``text``; update ``token_tree`` and ``n_tokens``; add ``n_tokens_before`` and ``n_reencoded_chars``.

    ``edits`` is of ``EDITS_TYPE``. Each replaces ``length`` code points from ``start``, counted from 0, in the text
    as the edits before it left it. Ranges are cut to the text. A null list, edit or start changes nothing, and a null
    length, replacement or text is empty. A document without a tree, or with one of another text or vocabulary, is
    counted first, in the same pass.
    """
    shared = share(docs.sparkSession, vocabulary)

    def edit_all(*columns: pa.Array) -> pa.Array:
        rows = zip(*[column.to_pylist() for column in columns])
        return pa.array([_edited(*row, shared.value) for row in rows], _EDITED)

    tree = (
        F.col("token_tree")
        if ("token_tree", _spelled(_TREE)) in docs.dtypes
        else F.lit(None).cast(_spelled(_TREE))
    )
    return with_fields(
        docs,
        per_row(
            edit_all, _spelled(_EDITED), whole_text(), tree, edits.cast(EDITS_TYPE)
        ),
    )


def _edited(
    text: str,
    stored: dict | None,
    edits: list[dict | None] | None,
    vocabulary: Vocabulary,
) -> dict:
    fits = stored and stored["seal"] == _seal(text, vocabulary)
    tree = (
        TokenTree(stored["characters"], stored["tokens"])
        if fits
        else TokenTree.of(text, vocabulary)
    )
    before, encoded = tree.tokens[1], 0
    for edit in edits or []:
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
            new = edit["replacement"] or ""
            encoded += tree.replace(text, start, end, new, vocabulary)
            text = text[:start] + new + text[end:]
    return _counted(tree, text, vocabulary) | {
        "text": text,
        "n_tokens_before": before,
        "n_reencoded_chars": encoded,
    }


def _spelled(kind: pa.DataType) -> str:
    return from_arrow_type(kind).simpleString()


def _counted(tree: TokenTree, text: str, vocabulary: Vocabulary) -> dict:
    return {
        "token_tree": vars(tree) | {"seal": _seal(text, vocabulary)},
        "n_tokens": tree.tokens[1],
    }


def _seal(text: str, vocabulary: Vocabulary) -> bytes:
    return xxhash.xxh3_64_digest(text.encode(), seed=vocabulary.checksum)


def _sums(leaves: Sequence[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * (2 * width)
    _set_leaves(sums, width, leaves)
    return sums


def _set_leaves(sums: list[int], first: int, values: Sequence[int]) -> None:
    """Overwrite consecutive leaves and add up their ancestors again."""
    last = first + len(values) - 1
    sums[first : last + 1] = values
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
