"""Token ids of whole texts at corpus speed.

Byte-level BPE treats each word by itself, so a word's ids are remembered and
most of a text is looked up. A text is cut only where the tokenizer's own
pattern always cuts: before a space or line break that a visible character follows.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CUT = re.compile(r"(?= \S)")
#: For Arrow: texts with white space after a space or line break, or a zero character, are encoded one by one.
ODD_SPACE = r"[ \n][\s\p{Z}\x{85}\x0b\x1c-\x1f]|\x00"
END_MARKS = ".,;:!?"
MEMO_WORDS = 300_000


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE writes for each byte: itself if printable, else the next from code 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file as little-endian unsigned 32-bit ids.

    ``add_special_tokens`` is off; a special token that a text spells out gets
    its own id, as the tokenizer gives it. Such texts are run through the
    tokenizer whole, and so is every text if it isn't plain byte-level BPE.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = f.read()
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        split = parts.get("pre_tokenizer") or {}
        model = parts["model"]
        self.by_word = (
            model.get("type") == "BPE" and not model.get("dropout") and not parts.get("normalizer")
            and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        )
        self.added = [t["content"] for t in parts.get("added_tokens") or []]
        self.alone = "|".join([ODD_SPACE, *map(re.escape, self.added)])
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _new_word(self, word: str) -> bytes:
        """Ids of a piece that isn't in the younger memo; letters, end marks and a leading line break are told apart."""
        ids = self.older.get(word)
        if ids is None:
            core = word.rstrip(END_MARKS)
            if word[:1] == "\n" and word[1:2].strip():
                ids = self._word("\n") + self._word(word[1:])
            elif core[core[:1] == " ":].isalpha():
                if len(core) < len(word):
                    ids = self._word(core) + self._word(word[len(core):])
                else:
                    ids = self._piece(word.encode().decode("latin-1").translate(BYTE_LETTERS))
            else:
                ids = b"".join([self._piece(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)])
        if len(self.words) >= MEMO_WORDS:
            self.words, self.older = {}, self.words
        self.words[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        return self.words.get(word) or self._new_word(word)

    def _piece(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of one text."""
        if not text:
            return b""
        if not self.by_word or any(t in text for t in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join([self._word(w) for w in CUT.split(text)])

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has. A null text has none.

        Arrow cuts the texts and numbers their different words; only those are
        looked up or encoded.
        """
        texts = pc.fill_null(texts, "")
        alone = pc.match_substring_regex(texts, self.alone) if self.by_word else pa.array([True] * len(texts))
        cut = pc.replace_substring(pc.replace_substring(pc.if_else(alone, "", texts), " ", "\0 "), "\n", "\0\n")
        parts = pc.split_pattern(cut, "\0")
        coded = parts.flatten().dictionary_encode()
        known, new = self.words.get, self._new_word
        found = [known(w) or new(w) for w in coded.dictionary.to_pylist()]
        pool = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        codes = coded.indices.to_numpy(zero_copy_only=False)
        each = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(each)))
        ids = pool[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], each)]
        edges = ends[np.concatenate(([0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))))]
        lengths = np.diff(edges)
        if odd := np.flatnonzero(alone.to_numpy(zero_copy_only=False)).tolist():
            rows = np.split(ids, edges[1:-1])
            for i in odd:
                rows[i] = np.frombuffer(self.encode(texts[i].as_py()), "<u4")
                lengths[i] = len(rows[i])
            ids = np.concatenate(rows)
        return ids, lengths


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file; its folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept with its remembered words for the tasks that a worker process runs in turn."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
