"""Token ids of a word-based BPE vocabulary, encoded once per distinct word.

The vocabulary file is one of the ``tokenizers`` library whose pre-tokens never
span white space and end with a marked token. So each distinct word of a batch
is encoded once and its ids are copied to every place where the word stands. A
byte stands for the end mark, which lets a faster BPE with the same merge ranks
encode all distinct pre-tokens in one call.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from tidewater.llm.words import slices, split_words

END = "\x00"


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokenizer:
    """Encodes Arrow batches of texts by a word vocabulary (a ``tokenizers`` JSON file)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.slow = Tokenizer.from_str(json.dumps(spec))
        self.slow.encode_special_tokens = True
        mark = spec["model"]["end_of_word_suffix"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split).findall
        letters, special = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                ended = token.endswith(mark) and token != mark
                ranks[bytes(letters[c] for c in token.removesuffix(mark if ended else "")) + END.encode() * ended] = i
        self.ends = np.zeros(max(ranks.values()) + 2, bool)
        for token, i in ranks.items():
            self.ends[i] = token.endswith(END.encode())
        # The end mark's own byte never stays alone: the last letter takes it up first.
        ranks[END.encode()] = len(self.ends) - 1
        self.fast = tiktoken.Encoding("words", pat_str=f"[^{END}]*{END}", mergeable_ranks=ranks, special_tokens={})

    def _distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and where each word's ids start."""
        parts, counts, odd = [], np.ones(len(words), np.int64), {}
        for i, w in enumerate(words):
            if w.isascii() and w.isalpha():
                parts.append(w.lower())
            elif END in w:
                odd[i] = np.array(self.slow.encode(w, add_special_tokens=False).ids, np.int64)
                counts[i] = 0
            else:
                found = self.pieces(w.lower() if w.isascii() else self.slow.normalizer.normalize_str(w))
                parts += found
                counts[i] = len(found)
        ids = np.array(self.fast.encode_ordinary(END.join([*parts, ""])), np.int64) if parts else np.zeros(0, np.int64)
        ends = np.concatenate(([0], np.flatnonzero(self.ends[ids]) + 1))
        starts = ends[np.concatenate(([0], np.cumsum(counts)))]
        if not odd:
            return ids, starts
        rows = [odd.get(i, ids[starts[i] : starts[i + 1]]) for i in range(len(words))]
        return np.concatenate(rows), np.concatenate(([0], np.cumsum([len(r) for r in rows])))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for _, part in slices(texts):
            words, starts = split_words(part, lower=False)
            ids, at = self._distinct(words.dictionary.to_pylist())
            index = words.indices.to_numpy()
            sizes = np.diff(at)[index]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            flat = ids[np.repeat(at[:-1][index] - ends[:-1], sizes) + np.arange(ends[-1])] if len(index) else ids[:0]
            cuts = ends[starts]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                yield flat[a:b]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return WordTokenizer(path)
