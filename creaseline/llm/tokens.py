"""Token ids of whole texts, fast on text that repeats its words.

A byte-pair tokenizer never merges across the space between two words, so a text's ids
are those of its words in a row. Each word is encoded once per worker and then looked up.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Iterable

import numpy as np

from creaseline.llm.common import ships_with_tasks

LETTERS, MARKS, SOLID = r"A-Za-zÀ-ÖØ-öø-ÿ", r".,;:!?*$%&#|", r"[^\s\x00-\x20\x7f-\xa0]"
#: A word, a run of punctuation or a line break with nothing before or after that could join it;
#: else all up to the next space between two visible characters.
PIECE = re.compile(
    rf" ?[{LETTERS}]++(?=[ {MARKS}\n]{SOLID}|[{MARKS}]|\Z)| ?[{MARKS}]++(?=[ \n]{SOLID}|[{LETTERS}]|\Z)|\n(?={SOLID})"
    rf"|.+?(?:(?<={SOLID})(?= {SOLID})|\Z)", re.DOTALL)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens.

    Strings of special tokens in a text count as ordinary text. At most ``keep`` words are
    remembered; beyond that the memory starts anew, which changes only the speed.
    """

    def __init__(self, path: str, keep: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.plain, self.marked = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.special = [t.content for t in self.plain.get_added_tokens_decoder().values() if t.special]
        self.mark, self.mark_id = self.special[-1], self.plain.token_to_id(self.special[-1])
        self.keep, self.known = keep, {}

    def learn(self, words: Iterable[str]) -> None:
        """Encode words not known yet, many in one call with a special token between them."""
        new = list(set(words).difference(self.known))
        odd = [w for w in new if any(s in w for s in self.special)]
        for w in odd:
            self.known[w] = np.asarray(self.plain.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
        new = [w for w in new if w not in self.known] if odd else new
        for i in range(0, len(new), 1000):
            part = new[i:i + 1000]
            ids = np.asarray(self.marked.encode_batch_fast([self.mark.join(part)], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(ids == self.mark_id).tolist()
            data = ids.tobytes()
            for w, a, b in zip(part, [-1, *cuts], [*cuts, len(ids)], strict=True):
                self.known[w] = data[4 * a + 4:4 * b]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        if len(self.known) > self.keep:
            self.known = {}
        pieces = [PIECE.findall(t) if t else [] for t in texts]
        self.learn(w for p in pieces for w in p)
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


class SpanEncoder:
    """Finds the character spans of a text's tokens, looked up by word as in ``WordEncoder``."""

    def __init__(self, path: str, keep: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.keep, self.known = keep, {}

    def spans(self, text: str) -> np.ndarray:
        """Each token's first character and the one after its last."""
        if len(self.known) > self.keep:
            self.known = {}
        pieces = PIECE.findall(text)
        new = list(set(pieces).difference(self.known))
        for piece, coded in zip(new, self.plain.encode_batch(new, add_special_tokens=False), strict=True):
            self.known[piece] = np.array(coded.offsets, "i8").tobytes()
        found = [self.known[p] for p in pieces]
        within = np.frombuffer(b"".join(found), "i8").reshape(-1, 2)
        ends = np.cumsum(np.fromiter(map(len, pieces), "i8", len(pieces)))
        starts = np.append(0, ends)[:-1] if len(ends) else ends
        return within + np.repeat(starts, np.fromiter(map(len, found), "i8", len(found)) // 16)[:, None]


def word_encoder(path: str, kind: type = WordEncoder) -> WordEncoder | SpanEncoder:
    """The encoder of this worker process, with the words that it learned in earlier tasks.

    Code shipped with a task starts anew each time, so encoders are kept in a module of their own.
    """
    kept = vars(sys.modules.setdefault("creaseline_word_encoders", types.ModuleType("creaseline_word_encoders")))
    name = f"{kind.__name__} {path}"
    if name not in kept:
        kept[name] = kind(path)
    return kept[name]


def end_marked(ids: bytes, end_id: int) -> bytes:
    """A document's ids with the id that ends it."""
    return ids + int(end_id).to_bytes(4, "little")


ships_with_tasks(__name__)
