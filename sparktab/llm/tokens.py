"""Token ids of whole batches of texts, by encoding every distinct word once.

For tokenizers that never join text across white space, a text's ids are its
words' ids one after the other.  Words repeat far more than texts do, so a
worker keeps the ids of the words it has seen and looks them up in bulk.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_WORDS = 400_000  # a worker forgets its words beyond this many, which bounds its memory


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, to be broadcast: tasks then need no local copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


_SPACE, _PLAIN, _CLOSING = (np.isin(np.arange(256), np.frombuffer(own, np.uint8)) for own in (
    b" \t\n\r\x0b\x0c", b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b".,"))
_END = b"\xff"  # in no UTF-8 text: the word that closes a text
_WORD_END = "</w>"  # closes a word's last token in vocabularies that mark it


class _Codes(dict):
    """Numbers words in the order in which they are first asked for; ``new`` lists those not encoded yet."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        code = self[word] = len(self)
        return code


class WordTokens:
    """Encodes rows of UTF-8 text with a lower-casing tokenizer that drops white space and splits there."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # ids that end a word
        self.closes[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes()
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)

    def _learn(self, words: list[bytes], end_id: int) -> None:
        """Encode words that have no ids yet."""
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = np.fromiter(map(str.isalpha, texts), bool, len(texts))
        lengths, ids = np.zeros(len(words), np.int64), [np.zeros(0, np.uint32)] * 2
        if plain.any():  # plain words are encoded many at a time: only their last tokens close a word
            alike = list(compress(texts, plain))
            joined = [" ".join(alike[i:i + 1000]) for i in range(0, len(alike), 1000)]
            ids[0] = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            ends = np.flatnonzero(self.closes[ids[0]])
            if len(ends) == plain.sum():
                lengths[plain] = np.diff(ends, prepend=-1)
            else:
                plain[:], ids[0] = False, ids[1]
        encoded = self.tokenizer.encode_batch_fast(list(compress(texts, ~plain)), add_special_tokens=False)
        found = [[end_id] if w == _END else e.ids for w, e in zip(compress(words, ~plain), encoded)]
        lengths[~plain] = [len(x) for x in found]
        ids[1] = np.fromiter(chain.from_iterable(found), np.uint32)
        starts = np.zeros(len(words), np.int64)
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        self.starts = np.concatenate((self.starts, starts + len(self.ids)))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, *ids))

    def encode(self, texts: list[bytes | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, each text closed by ``end_id``, and where each text starts."""
        if len(self.codes) > MOST_WORDS:
            self._forget()
        whole = b"".join([(t or b"") + b" \xff " for t in texts])
        if whole.count(_END) != len(texts):  # bytes that aren't UTF-8
            whole = b"".join([(t or b"").decode("utf-8", "replace").encode() + b" \xff " for t in texts])
        if not (b"<|" in whole or b"\xcc" in whole or b"\xcd" in whole):  # special tokens and combining marks depend on case
            whole = whole.lower()
        words = _split(whole).dictionary_encode()
        codes = np.fromiter(map(self.codes.__getitem__, words.dictionary.to_pylist()), np.int64, len(words.dictionary))
        if self.codes.new:
            self._learn(self.codes.new, end_id)
            self.codes.new = []
        at = codes[words.indices.to_numpy()]
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        closed = ends[at == self.codes[_END]] if len(at) else ends
        return ids, np.concatenate(([0], closed)).astype(np.int64)


def _split(text: bytes) -> pa.Array:
    """Words of a text.  A stop or comma after a plain letter or digit at a word's end, encoded apart anyway, is one of its own."""
    data = np.frombuffer(text, np.uint8)
    closing = np.flatnonzero(_CLOSING[data[1:-1]] & _PLAIN[data[:-2]] & _SPACE[data[2:]]) + 1
    data = np.insert(data, closing, 32)
    offsets = np.array([0, len(data)], np.int64)
    whole = pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pc.ascii_split_whitespace(whole).flatten().view(pa.large_binary())


def id_bytes(definition: str, end_id: int) -> int:
    """Bytes that hold any id of a tokenizer, ``end_id`` included: 2 or 4."""
    from tokenizers import Tokenizer

    return 2 if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16 else 4


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The worker's own encoder, kept from task to task."""
    return WordTokens(definition)
