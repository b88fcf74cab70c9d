"""Token ids of whole texts under a word-level BPE tokenizer file, one merge per distinct chunk."""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer

from carestar.llm.ragged_bpe import RaggedMerger

#: The characters of plain texts: Latin letters in composed form, which normalising only lower-cases.
LATIN = range(0xA1, 0x250)
PLAIN = re.compile(f"[ \n\x21-\x7e{chr(LATIN[0])}-{chr(LATIN[-1])}]*")
#: Remembered words per Python worker; the memory is emptied when full, which costs only time.
REMEMBERED = 200_000


def _latin(kind: str) -> str:
    """The plain characters of one general category, to stand inside a character class."""
    return "".join(c for c in map(chr, [*range(0x21, 0x7F), *LATIN]) if unicodedata.category(c)[0] == kind)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class WordTokenizer:
    """Token ids as the tokenizers library gives them without added special tokens.

    Texts of Latin characters are lower-cased and cut into words by the file's own pattern,
    and each distinct word is merged once, in batches. In other texts, and in those that may
    hold a special token, the chunks between spaces go through the library itself.
    """

    def __init__(self, source: str):
        self.library = Tokenizer.from_str(source)
        spec = json.loads(source)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"] or ""
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or not end or spec["post_processor"]:
            raise ValueError("only lower-casing tokenizers with an end-of-word mark are supported")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = re.compile(pattern.replace(r"\p{L}", _latin("L")).replace(r"\p{N}", _latin("N")))
        self.added = [t["content"][:2] for t in spec["added_tokens"]]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.merger = RaggedMerger(
            [vocab[a] for a, _ in pairs], [vocab[b] for _, b in pairs], np.arange(len(pairs)),
            [vocab[a + b] for a, b in pairs], max(vocab.values()) + 1,
        )
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        self.seen: dict[str, bytes] = {}
        self.seen_chunks: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        plain = [bool(PLAIN.fullmatch(t)) and not any(a in t for a in self.added) for t in texts]
        split = [
            self.words.findall(t.lower()) if easy else t.replace("\n", " ").split(" ") for t, easy in zip(texts, plain)
        ]
        for seen, easy, learn in ((self.seen, True, self._merge), (self.seen_chunks, False, self._ask)):
            if len(seen) > REMEMBERED:
                seen.clear()
            new = list({w for words, is_plain in zip(split, plain) if is_plain == easy for w in words if w not in seen})
            for at in range(0, len(new), 50_000):
                learn(new[at : at + 50_000])
        return [
            b"".join(map((self.seen if easy else self.seen_chunks).__getitem__, words))
            for words, easy in zip(split, plain)
        ]

    def _ask(self, chunks: list[str]) -> None:
        for c, found in zip(chunks, self.library.encode_batch(chunks, add_special_tokens=False)):
            self.seen_chunks[c] = np.array(found.ids, "<u4").tobytes()

    def _merge(self, words: list[str]) -> None:
        flat = [w.encode() for w in words]
        ends = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)))
        data = np.frombuffer(b"".join(flat), np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        ids, sizes = self.merger.merge(symbols, np.diff(ends, prepend=0))
        upto, data = (4 * np.cumsum(sizes)).tolist(), ids.astype("<u4").tobytes()
        self.seen.update(zip(words, (data[a:b] for a, b in zip([0, *upto], upto))))
