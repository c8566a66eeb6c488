"""Token ids of whole texts, with every distinct word of a task encoded once.

A tokenizer that drops white space and never joins characters across it gives a text
the ids of its words one after another. Most words repeat, so each task keeps the ids of
the words it has met and looks the rest of a text up. Trailing ASCII punctuation after a
letter or digit counts as a word of its own where the tokenizer splits it off as well,
and words that differ only in ASCII case are one word where it ignores case. These
properties are tried on the tokenizer first; without them whole texts are encoded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from linkwatch.llm.hashing import span_hashes, text_slices, words

CACHE_IDS = 4_000_000
_PUNCTUATION = ".,;:!?"
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _letters(raw: np.ndarray) -> np.ndarray:
    """Bytes of ASCII letters and of the two-byte letters from U+00C0 to U+017F.

    The multiplication and division signs are none; the dotted capital I becomes two characters in lower case.
    """
    after = np.append(raw[1:], np.uint8(0))
    lead = (raw == 0xC3) & (after != 0x97) & (after != 0xB7) | (raw == 0xC4) & (after != 0xB0) | (raw == 0xC5)
    out = _ASCII_LETTER[raw] | lead
    out[1:] |= lead[:-1]
    return out


class WordTokens:
    """Ids of texts under the tokenizer file ``path``; special tokens are not added."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        one = lambda text: self._ids([text])[0]
        self.by_word = one("Ab x\t\n9 é") == one("Ab") + one("x") + one("9") + one("é") and one(" \n") == []
        self.mark = np.zeros(256, dtype=bool)
        self.mark[[ord(c) for c in _PUNCTUATION if all(one(w + c) == one(w) + one(c) for w in ("Ab", "x9", "é"))]] = True
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=bool)
        if suffix:
            self.ends_word[[i for word, i in self.tokenizer.get_vocab().items() if word.endswith(suffix)]] = True
        self.ignores_case = one("Ab Cd") == one("ab cd")
        self._clear()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letter_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and their number for words of letters alone, encoded as one text and cut at the ids that end a word."""
        ids = np.array(self._ids([" ".join(texts)])[0], dtype=np.uint32)
        last = np.flatnonzero(self.ends_word[ids])
        return (ids, np.diff(last, prepend=-1)) if len(last) == len(texts) else None

    def _encode_words(self, texts: list[str], plain: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of all words, and the first place and number of each word's ids; ``plain`` marks words of letters."""
        order = np.argsort(~plain, kind="stable")
        n_plain = int(plain.sum()) if self.ends_word.any() else 0
        joined = self._letter_words([texts[i] for i in order[:n_plain]]) if n_plain else None
        ids, count = joined or (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        rest = self._ids([texts[i] for i in order[len(count) :]])
        ids = np.append(ids, np.array([i for x in rest for i in x], dtype=np.uint32))
        count = np.append(count, np.array([len(x) for x in rest], dtype=np.int64))
        first, sizes = np.empty(len(texts), dtype=np.int64), np.empty(len(texts), dtype=np.int64)
        first[order], sizes[order] = np.cumsum(count) - count, count
        return ids, first, sizes

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _look_up(self, keys: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place of each word in the cache; unknown words are encoded first."""
        distinct, at, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.ids) > CACHE_IDS:
            self._clear()
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any():
            text, begin, end = raw.tobytes(), starts[at[new]], ends[at[new]]
            odd = np.concatenate(([0], np.cumsum(~_letters(raw))))
            ids, first, count = self._encode_words(
                [text[a:b].decode() for a, b in zip(begin.tolist(), end.tolist())], odd[end] == odd[begin]
            )
            keys, first = np.append(self.keys, distinct[new]), np.append(self.first, len(self.ids) + first)
            order = np.argsort(keys, kind="stable")
            self.keys, self.first, self.count = keys[order], first[order], np.append(self.count, count)[order]
            self.ids = np.append(self.ids, ids)
        return np.searchsorted(self.keys, distinct)[inverse]

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (ids, row offsets) for runs of whole texts in order; a null is an empty text."""
        for row, raw, offs in text_slices(column):
            n_rows = len(offs) - 1
            if not self.by_word:
                ids = self._ids([t or "" for t in column.slice(row, n_rows).to_pylist()])
                yield np.array([i for x in ids for i in x], dtype=np.uint32), np.cumsum([0, *map(len, ids)])
                continue
            starts, ends, rows = words(raw, offs)
            before = raw[ends - 2]
            cut = ends - (self.mark[raw[ends - 1]] & (ends - starts > 1) & (_letters(raw)[ends - 2] | (before >= 48) & (before < 58)))
            tail = np.flatnonzero(cut < ends)
            order = np.argsort(np.append(starts, cut[tail]), kind="stable")
            starts, ends, rows = (np.append(a, b)[order] for a, b in ((starts, cut[tail]), (cut, ends[tail]), (rows, rows[tail])))
            # Special tokens such as <|name|> are found before case is ignored.
            lower = self.ignores_case and b"<|" not in raw.tobytes()
            place = self._look_up(span_hashes(raw, starts, ends, lower), raw, starts, ends)
            count = self.count[place]
            total = np.concatenate(([0], np.cumsum(count)))
            source = np.repeat(self.first[place] - total[:-1], count) + np.arange(total[-1])
            yield self.ids[source], total[np.searchsorted(rows, np.arange(n_rows + 1))]
