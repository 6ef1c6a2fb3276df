"""Byte-pair token ids of texts, from a vocabulary file of ranks.

The file has one token per line, its bytes in base64 and its rank.  The driver reads it
and sends its content along with the tasks, so executors need no copy.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's texts are split before pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Tokens that the vocabulary has besides its ranks.
ADDED_TOKENS = {"<|endoftext|>": 50256}


def vocabulary(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The content of a rank file in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


#: White space, as the split pattern understands it, and the length from which a run of it is encoded apart:
#: the pattern tries all ways to end a run, and a million characters are too many for it.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = 100_000


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def encoding(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(content), special_tokens=ADDED_TOKENS)


@lru_cache(maxsize=2)
def _undivided(content: bytes) -> tiktoken.Encoding:
    """An encoding that merges pairs anywhere in a text."""
    return tiktoken.Encoding("undivided", pat_str=r"[\s\S]+", mergeable_ranks=_ranks(content), special_tokens={})


def _parts(text: str, added: bool) -> Iterator[tuple[str, bool]]:
    """``text`` in parts whose ids can be found one by one, and whether a part is one run of white space.

    The last character of a run belongs to what follows, if text does.
    """
    done = 0
    for run in re.finditer(f"[{WHITE_SPACE}]{{{LONG_RUN},}}", text) if len(text) >= LONG_RUN else ():
        ends = run.end() == len(text) or (added and text.startswith(tuple(ADDED_TOKENS), run.end()))
        stop = run.end() - (not ends)
        yield text[done:run.start()], False
        yield text[run.start():stop], True
        done = stop
    yield text[done:], False


def token_ids(text: str | None, content: bytes, end: int, added: bool = False) -> np.ndarray:
    """The ids of a text, ``end`` after them.  Null texts are empty.

    An added token that stands in the text has its own id if ``added``, and is text like any other if not.
    """
    usual = {"allowed_special": "all" if added else set(), "disallowed_special": ()}
    ids = [_undivided(content).encode_to_numpy(part) if run else encoding(content).encode_to_numpy(part, **usual) for part, run in _parts(text or "", added) if part]
    return np.concatenate([*ids, [end]]).astype(np.uint32)
