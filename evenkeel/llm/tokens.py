"""Token ids of whole texts by a ``tokenizers`` vocabulary file.

The library's pre-tokenizers never join text across a space that follows a visible character,
so a text's ids are those of its words, each with the space before it. Words repeat, so most
of them are looked up instead of encoded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

from tokenizers import Tokenizer

# Bounds the memory of the words looked up, at about 150 bytes each.
KNOWN_WORDS = 1_000_000
GROUP_CHARS = 1 << 19
SPACES = re.compile(r"\s ")
BETWEEN = re.compile(r"(?<=\S)(?= )")
LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº")
# Letters, then ASCII marks other than the apostrophe: always tokens of their own.
MARKED = re.compile(f"([{LETTERS}]+)" + r"([!-&(-/:-@\[-`{-~]*)")
# Line ends that touch other white space or an end of the word; all others are tokens of their own.
LOOSE_LINE = re.compile(r"\s\n|\n\s|^\n|\n$")


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # A word of these letters is one token of the pre-tokenizer, made letter by letter.
        self.signs = str.maketrans({c: self._signs(c) for c in LETTERS})
        self.space = self._signs(" ")
        # Ids by word: a string stands for that word after a space, a tuple for one without.
        self.known: dict[str | tuple[str], bytes] = {}

    def _signs(self, letter: str) -> str:
        normal = self.tokenizer.normalizer
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal.normalize_str(letter) if normal else letter)
        return "".join(part for part, _ in parts)

    def _learn(self, words: Iterable[str | tuple[str]]) -> None:
        """Make the ids of new words known, each from its parts where these are tokens of their own."""
        known, tokenize, signs, space = self.known, self.tokenizer.model.tokenize, self.signs, self.space
        whole, lines = [], {}
        marked: dict[str | tuple[str], tuple] = {}

        def learn(word: str | tuple[str]) -> None:
            bare = type(word) is tuple
            text = word[0] if bare else word
            parts = MARKED.fullmatch(text)
            if not parts:
                whole.append(word)
                return
            letters, marks = parts.groups()
            own = (letters,) if bare else letters
            if own not in known:
                made = letters.translate(signs)
                known[own] = array("I", [t.id for t in tokenize(made if bare else space + made)]).tobytes()
            if marks:
                marked[word] = own, (marks,)
                if (marks,) not in known:
                    known[marks,] = b""
                    whole.append((marks,))

        for word in words:
            text = word[0] if type(word) is tuple else word
            if "\n" in text and not LOOSE_LINE.search(text):
                first, *rest = text.split("\n")
                parts = [(first,) if type(word) is tuple else first]
                for line in rest:
                    parts += [("\n",), (line,)]
                lines[word] = parts
                for part in parts:
                    if part not in known and part not in marked:
                        learn(part)
            else:
                learn(word)
        texts = [w[0] if type(w) is tuple else " " + w for w in whole]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        known.update(zip(whole, [array("I", f.ids).tobytes() for f in found], strict=True))
        for word, (letters, marks) in marked.items():
            known[word] = known[letters] + known[marks]
        for word, parts in lines.items():
            known[word] = b"".join([known[part] for part in parts])

    def _group(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            # Frequent words are met, and so stand, first.
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
        get, new = self.known.get, set()
        result, gaps, unknown = [], [], []
        for text in texts:
            if SPACES.search(text):
                first, *words = BETWEEN.split(text)
                words = [word[1:] for word in words]
            else:
                first, *words = text.split(" ")
            words.insert(0, (first,))
            ids = list(map(get, words))
            result.append(ids)
            gaps.append([n for n, own in enumerate(ids) if own is None])
            unknown.append([words[n] for n in gaps[-1]])
            new.update(unknown[-1])
        self._learn(new)
        for ids, places, words in zip(result, gaps, unknown, strict=True):
            for n, word in zip(places, words, strict=True):
                ids[n] = self.known[word]
        return [b"".join(ids) for ids in result]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return Encoder(path)
