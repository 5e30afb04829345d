"""Fast tokenization of many texts with one public vocabulary file.

Most words of a corpus recur, so each worker keeps the ids of the words it has met and hands only
new words to the tokenizer.  That gives the tokenizer's own ids for vocabularies that never join
characters across white space.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable

import numpy as np

from roundlake.llm.words import split_words

# Letters for which lower-casing one character at a time and composing accents changes nothing else.
PLAIN_WORD = re.compile(r"[\x21-\x7eÀ-įĲ-ž]+")


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; the default is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Token ids of many texts at once.

    ``most_words`` bounds the memory of known words: the store is emptied when it is full.
    """

    def __init__(self, definition: str, most_words: int = 1_500_000):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.most_words = most_words
        self._forget()
        # The same merges for words that are already lower-cased and split, many to a call.
        self.pieces = Tokenizer.from_str(definition)
        self.pieces.normalizer = None
        self.pieces.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.split = split_pattern(definition)
        model = json.loads(definition)["model"]
        ending = model.get("end_of_word_suffix")
        self.is_end = np.zeros(self.whole.get_vocab_size(), dtype=bool)
        self.is_end[[i for token, i in model["vocab"].items() if ending and token.endswith(ending)]] = True

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # hashes of known words, ascending
        self.known_at = np.zeros(0, dtype=np.int64)  # where their ids begin in the pool
        self.known_size = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype="<u4")

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin (with the end of the last).

        NULL counts as empty.
        """
        words = split_words(texts)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.most_words:
            self._forget()
        is_new = ~np.isin(distinct, self.known, assume_unique=True)
        if is_new.any():
            self._learn(distinct[is_new], [words.text(i) for i in first[is_new]])
        at = np.searchsorted(self.known, distinct)
        sizes = self.known_size[at][which]
        ends = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.known_at[at][which] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends])[words.bounds]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._word_ids(words)
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        begins = len(self.pool) + np.cumsum(sizes) - sizes
        self.pool = np.concatenate([self.pool, *ids])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.known_at = np.concatenate([self.known_at, begins])[order]
        self.known_size = np.concatenate([self.known_size, sizes])[order]

    def _word_ids(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word; plain words go to the tokenizer in long lines, others by themselves."""
        ids: list[np.ndarray] = [np.zeros(0, dtype="<u4")] * len(words)
        is_plain = [bool(self.split and PLAIN_WORD.fullmatch(w)) and not any(s in w for s in self.special) for w in words]
        other = [i for i, plain in enumerate(is_plain) if not plain]
        for i, found in zip(other, self.whole.encode_batch_fast([words[i] for i in other], add_special_tokens=False)):
            ids[i] = np.array(found.ids, dtype="<u4")
        plain = [i for i, p in enumerate(is_plain) if p]
        if plain:
            pieces = self.split.findall(" ".join([words[i] for i in plain]).lower())
            piece_ids = self._piece_ids(list(dict.fromkeys(pieces)))
            at = 0
            for i in plain:  # a word is the pieces that add up to its length
                left, found = len(words[i]), []
                while left:
                    found.append(piece_ids[pieces[at]])
                    left -= len(pieces[at])
                    at += 1
                ids[i] = found[0] if len(found) == 1 else np.concatenate(found)
        return ids

    def _piece_ids(self, pieces: list[str]) -> dict[str, np.ndarray]:
        lines = [" ".join(pieces[i : i + 100]) for i in range(0, len(pieces), 100)]
        ids = np.array([i for found in self.pieces.encode_batch_fast(lines, add_special_tokens=False) for i in found.ids], dtype="<u4")
        ends = (np.flatnonzero(self.is_end[ids]) + 1).tolist()
        if len(ends) != len(pieces):
            raise ValueError("the tokenizer does not end every word with an end-of-word token")
        return {piece: ids[begin:end] for piece, begin, end in zip(pieces, [0, *ends], ends)}


def split_pattern(definition: str):
    """The tokenizer's own word pattern, if words can be split and encoded apart; otherwise None."""
    import regex

    parsed = json.loads(definition)
    steps = (parsed.get("pre_tokenizer") or {}).get("pretokenizers") or []
    normal = [n["type"] for n in (parsed.get("normalizer") or {}).get("normalizers") or []]
    keeps_matches = steps and steps[0]["type"] == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert")
    if keeps_matches and normal == ["NFC", "Replace", "Lowercase"] and parsed["model"].get("end_of_word_suffix"):
        return regex.compile(steps[0]["pattern"]["Regex"])
    return None


_encoders: dict[int, WordEncoder] = {}


def worker_encoder(definition: str) -> WordEncoder:
    """The worker process's encoder for a vocabulary, kept from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]
