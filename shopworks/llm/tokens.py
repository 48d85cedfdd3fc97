"""Token ids of texts in public vocabularies."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cache

import numpy as np

#: How byte-level BPE vocabularies split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = "<|endoftext|>"


def merge_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


@cache
def encoder(path: str, dtype: str = "<u4", special: bool = False) -> Callable[[str], bytes]:
    """A function from a text to its ids, as integers of the numpy type ``dtype``; made once in each process.

    A ``.tiktoken`` file holds the merge ranks of a byte-level BPE vocabulary, a ``.json`` file any model of the
    ``tokenizers`` library. For the same vocabulary both give the same ids, the first in a third of the time.
    The strings of special tokens are encoded as ordinary text, or with ``special`` as these tokens, which is the
    default of ``tokenizers``. A rank file has one, ``END_OF_TEXT``, whose id follows the ranks.
    """
    if path.endswith(".tiktoken"):
        import tiktoken

        ranks = merge_ranks(path)
        known = {END_OF_TEXT: len(ranks)} if special else {}
        model = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=known)
        return lambda text: np.array(model.encode(text, allowed_special="all", disallowed_special=()), dtype).tobytes()

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(path)
    known.encode_special_tokens = not special
    return lambda text: np.array(known.encode(text, add_special_tokens=False).ids, dtype).tobytes()
