"""Token ids of texts by a public tokenizer file, word by word.

Merging the bytes of a word into tokens is the costly part of tokenizing, and
most words of a corpus repeat.  A task therefore keeps the ids of the words it
has met and merges each new word once.  Words meet at white space, across which
the supported tokenizers never merge.  Special strings, the tokens added to a
vocabulary, are never torn apart: a word that holds one is encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from enrolstat.llm.texthash import text_slices

# A task forgets its words beyond this many (some 110 MB) and starts anew.
MAX_WORDS = 500_000
SPLIT_BYTES = 250_000
_JOINED = 64
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# White space that forms tokens of its own, unlike a single space, a line break or a
# blank line; and all such pairs of ASCII characters but two line breaks.
_RUN = re.compile(r"\s | \s|[^\S\n]\n|\n\n(?!\S)")
_PAIRS = [a + b for a in " \t\n\r\x0b\x0c" for b in " \t\n\r\x0b\x0c" if " " in a + b or b == "\n" != a]
# Python takes these for white space, tokenizers do not.
_CONTROL = re.compile(r"[\x1c-\x1f]")
# A word with the white space character before it, or the white space before that.
_PIECE = re.compile(r"\s?\S+|\s+(?!\S)")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, on one thread; a process reads it once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_words(path: str) -> dict[str, int]:
    """The words that are proven to be one token, with its id.

    A vocabulary entry counts as proven only if encoding its text, a space and
    letters, alone gives that single id back: some entries are never reached
    by the merges.
    """
    tokenizer = load_tokenizer(path)
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    texts = tokenizer.decode_batch([[i] for i in ids])
    alone = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {text[1:]: i for i, text, found in zip(ids, texts, alone)
            if found.ids == [i] and text[:1] == " " and text[1:].isalpha()}


def _any_of(added: list) -> re.Pattern:
    """Finds any of the added tokens; case is of no account for those that are
    looked for in normalized text."""
    return re.compile("|".join(f"(?i:{re.escape(t.content)})" if t.normalized else re.escape(t.content)
                               for t in added) or r"\A(?!)")


class WordTokens:
    """Ids of words, as little-endian 32-bit integers, merged once per word.

    A word stands for itself with one space before it, or, if it begins with
    white space, with that.
    """

    def __init__(self, path: str, proven: dict[str, int] | None = None):
        self.tokenizer = load_tokenizer(path)
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        added = list(self.tokenizer.get_added_tokens_decoder().values())
        self.special = _any_of(added)
        # These reach beyond a word, so texts that hold one are encoded whole.
        self.wide = _any_of([t for t in added if t.lstrip or t.rstrip or re.search(r"\s", t.content)])
        self.marks: dict[str, bytes] = {}
        self.ends: dict[str, bool] = {}
        self.line_break = self.encode("\n")
        self.table = {w: np.uint32(i).astype("<u4").tobytes() for w, i in (proven or {}).items()}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Make sure that the table holds every given word."""
        new = words.difference(self.table)
        if len(self.table) + len(new) > MAX_WORDS:
            self.table = {w: t for w, t in self.table.items() if w in words}
        whole = {w for w in new if self.special.search(w)} if self.special.search(" ".join(new)) else set()
        simple = {w for w in new if w.isalpha() and (not self.folds_case or w.islower())} - whole
        bodies = {w: self._body(w) for w in new - simple - whole}
        self._merge(simple.union(bodies.values()).difference(self.table))
        for word in whole:
            self.table[word] = self.encode(_spaced(word))
        for word, body in bodies.items():
            if body != word:
                end = word[len(body):]
                if end not in self.marks:
                    self.marks[end] = self.encode(end) if end else b""
                self.table[word] = self.table[body] + self.marks[end]

    def _body(self, word: str) -> str:
        """The word without its case, where that is of no account, and without
        the punctuation at its end, which is a token run of its own."""
        body = word.rstrip(_PUNCTUATION)
        if not body[-1:].isalpha() or body != word and not self._ends_run(body[-1]):
            return word
        return body.lower() if self.folds_case and body.isascii() and body.lstrip("\n").isalpha() else body

    def _ends_run(self, letter: str) -> bool:
        """Whether punctuation after a letter is apart from it.  It is not where the
        normalized letter ends in an accent, as that of a dotted capital I does."""
        if letter not in self.ends:
            text = letter + "."
            if self.tokenizer.normalizer is not None:
                text = self.tokenizer.normalizer.normalize_str(text)
            self.ends[letter] = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[-1][1] == (len(text) - 1, len(text))
        return self.ends[letter]

    def _merge(self, words: set[str]) -> None:
        breaks = 0 if self.folds_case else 1   # line breaks are tokens unless white space is dropped
        alone = [w for w in words if w.isalpha()]
        first = [w for w in words if w[:1] == "\n" and w[1:].isalpha()]
        odd = words.difference(alone, first)
        for plain, space, tokens in ((alone, " ", 1), (first, "", 1 + breaks)):
            groups = [plain[i:i + _JOINED] for i in range(0, len(plain), _JOINED)]
            joined = [space + space.join(g) for g in groups]
            for group, found in zip(groups, self.tokenizer.encode_batch(joined, add_special_tokens=False)):
                ids, part = np.array(found.ids, "<u4").tobytes(), found.word_ids
                parts = np.arange(1, len(group) + 1) * tokens
                if part and part[-1] + 1 == parts[-1]:
                    cuts = (4 * np.searchsorted(part, parts)).tolist()
                    self.table.update(zip(group, [ids[a:b] for a, b in zip([0, *cuts], cuts)]))
                else:
                    odd.update(group)
        for word in odd:
            self.table[word] = self.encode(_spaced(word))


def _spaced(word: str) -> str:
    """A word as it stands in a text: with a space, or the white space it begins with."""
    return word if word[:1].isspace() else " " + word


_CACHE: dict[str, WordTokens] = {}


def word_tokens(path: str, proven: dict[str, int] | None = None) -> WordTokens:
    """The table of this process for a tokenizer file; later tasks go on with it."""
    if path not in _CACHE:
        _CACHE[path] = WordTokens(path, proven)
    return _CACHE[path]


def split_words(text: str, special: re.Pattern) -> list[str] | None:
    """The text, after a line break, as words that can be encoded alone.

    White space of several characters is a word, but for the last of them, which
    belongs to what follows.  None if the text has to be encoded whole, as one with
    such white space and a ``special`` string is: nothing follows there.
    """
    lines = "\n\n" in text
    run = _RUN.search(text) if lines or not text.isascii() else any(pair in text for pair in _PAIRS)
    pieces = run or text[:1].isspace()
    if (lines or run) and special.search(text) or pieces and _CONTROL.search(text):
        return None
    if not pieces:
        return ("\n" + text.replace("\n", " \n")).split(" ")
    pieces = ["\n", *_PIECE.findall(text)] if text[0].isspace() else _PIECE.findall("\n" + text)
    return [w[1:] if w[0] == " " and not w[1:2].isspace() else w for w in pieces]


def encoded(texts: pa.Array, known: WordTokens) -> Iterator[list[bytes]]:
    """The ids of the pieces of each text, after those of a line break.

    Texts are split a quarter megabyte at a time, so that their words do not all lie in
    memory at once.  A null counts as an empty text.
    """
    for _, some in text_slices(texts, SPLIT_BYTES):
        split = [None if known.wide.search(t) else split_words(t, known.special) for t in some]
        known.learn(set().union(*filter(None, split)))
        for text, words in zip(some, split):
            if words is None:
                yield [known.line_break, known.encode(text)]
            else:
                yield list(map(known.table.__getitem__, words))
