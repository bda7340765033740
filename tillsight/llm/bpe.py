"""Byte-pair encoding of whole texts by speculation: propose the longest tokens, verify every adjacent pair.

A word's encoding is right exactly when each two neighbouring tokens in it are what the merge rules make of
those two tokens' joined text. So an automaton proposes the longest vocabulary entries, from each word's end on, one
vectorised lookup tests all neighbouring pairs of a batch, and only words with a failing pair are merged step by
step. The merge rules come from a tokenizer file; nothing is trained here.

Reads tokenizer files with word ends: composed characters in lower case, words found by a pattern, byte-level
symbols, an end-of-word suffix. Special tokens written out in a text become their ids. Decoding joins the
vocabulary entries of the ids with blanks, as such files without a decoder ask for.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm import text_arrays

#: Words whose encoding a worker remembers; beyond this it forgets them all and starts again.
REMEMBERED_WORDS = 400_000
#: Neighbouring token pairs whose compatibility a worker remembers, in a table of this many slots.
PAIR_SLOTS = 1 << 20


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte, as a table for ``str.translate``."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordEncoder:
    """Splits texts into words and encodes each new word once."""

    decodes = True

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        model = content["model"]
        self.suffix: str = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.pieces = {number: piece for piece, number in (self.vocabulary | self.special).items()}
        self.rules = [tuple(pair) for pair in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(self.rules)}
        self.byte_symbols = _byte_symbols()
        pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(pattern).findall
        # The same pattern for lower-case ASCII texts, which takes half the time.
        self.find_ascii_words = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.proposals = ahocorasick.Automaton()
        for piece, number in self.vocabulary.items():
            # Words are read backwards; a blank, which is never a byte's symbol, stands for the end of a word.
            ends = len(piece) > len(self.suffix) and piece.endswith(self.suffix)
            self.proposals.add_word(" " + piece.removesuffix(self.suffix)[::-1] if ends else piece[::-1], number)
        self.proposals.make_automaton()
        self.pair_keys = np.full(PAIR_SLOTS, -1, dtype=np.int64)
        self.pair_fits = np.zeros(PAIR_SLOTS, dtype=bool)
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}

    def merged(self, text: str) -> list[str]:
        """The vocabulary entries that the merge rules make of a word, or of a part of one, in byte symbols."""
        ends = len(text) > len(self.suffix) and text.endswith(self.suffix)
        symbols = list(text.removesuffix(self.suffix) if ends else text)
        if ends:
            symbols[-1] += self.suffix
        while len(symbols) > 1:
            best = min(map(self.ranks.get, zip(symbols, symbols[1:]), repeat(len(self.rules))))
            if best == len(self.rules):
                break
            left, right = self.rules[best]
            joined, k = [], 0
            while k < len(symbols):
                if symbols[k] == left and k + 1 < len(symbols) and symbols[k + 1] == right:
                    joined.append(left + right)
                    k += 2
                else:
                    joined.append(symbols[k])
                    k += 1
            symbols = joined
        return symbols

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the merge rules make each pair of neighbouring tokens of the pair's joined text."""
        keys = left << 20 | right
        slots = (keys * 0x9E3779B1 >> 12) & (PAIR_SLOTS - 1)
        fits = self.pair_fits[slots]
        unknown = np.flatnonzero(self.pair_keys[slots] != keys)
        if len(unknown):
            new, where = np.unique(keys[unknown], return_inverse=True)
            pairs = ([self.pieces[key >> 20], self.pieces[key & 0xFFFFF]] for key in new.tolist())
            found = np.array([self.merged("".join(pair)) == pair for pair in pairs])
            fits[unknown] = found[where]
            slots, kept = np.unique((new * 0x9E3779B1 >> 12) & (PAIR_SLOTS - 1), return_index=True)
            self.pair_keys[slots], self.pair_fits[slots] = new[kept], found[kept]
        return fits

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word; the words are not empty and already in lower case."""
        shown = [word.encode().decode("latin-1").translate(self.byte_symbols) for word in words]
        backwards = (" " + " ".join(shown))[::-1]
        backwards = " " + backwards[:-1]
        found = np.array(list(self.proposals.iter_long(backwards)), dtype=np.int64)[::-1]
        ends, ids = len(backwards) - found[:, 0], found[:, 1]
        owners = np.searchsorted(np.cumsum([len(word) + 1 for word in shown]), ends)
        inner = np.flatnonzero(owners[1:] == owners[:-1])
        failing = np.unique(owners[inner[~self.compatible(ids[inner], ids[inner + 1])]])
        bounds, ids = np.searchsorted(owners, np.arange(len(words) + 1)).tolist(), ids.tolist()
        encoded = [ids[first:last] for first, last in zip(bounds, bounds[1:])]
        for k in failing.tolist():
            encoded[k] = [self.vocabulary[piece] for piece in self.merged(shown[k] + self.suffix)]
        return encoded

    def packed_words(self, words: list[str]) -> list[bytes]:
        """The same as 32-bit integers in bytes."""
        return [array("i", ids).tobytes() for ids in self.encode_words(words)]

    def words(self, text: str) -> list[str]:
        """The words and special tokens of a text, in order."""
        if "<|" not in text:
            return self._plain_words(text)
        found: list[str] = []
        for k, part in enumerate(self.split_special(text)):
            found += [part] if k % 2 else self._plain_words(part)
        return found

    def _plain_words(self, text: str) -> list[str]:
        if text.isascii():
            return self.find_ascii_words(text.lower())
        # Each letter is lowered by itself, so a sigma at a word's end stays an ordinary one.
        return self.find_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def forget(self) -> None:
        """Free the memory of remembered words."""
        self.ids.clear()
        self.decoded.clear()

    def learn(self, words: set[str]) -> None:
        """Remember ids (as 32-bit integers in bytes) and decoded text of the words that are new."""
        new = [word for word in words if word not in self.ids]
        if len(self.ids) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = list(words)
        plain = [word for word in new if word not in self.special]
        for word, ids in zip(plain, self.packed_words(plain) if plain else []):
            self.ids[word] = ids
            if self.decodes:
                self.decoded[word] = " ".join([self.pieces[number] for number in array("i", ids)])
        for word in set(new) & set(self.special):
            self.ids[word], self.decoded[word] = array("i", [self.special[word]]).tobytes(), word

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
        """For each text, its token ids and its words; null counts as empty."""
        split = [self.words(text) if text else [] for text in texts]
        self.learn(set().union(*split))
        for words in split:
            yield np.frombuffer(b"".join(map(self.ids.__getitem__, words)), dtype="<i4"), words

    def decode(self, words: list[str]) -> str:
        return " ".join(map(self.decoded.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str, kind: type[WordEncoder] = WordEncoder) -> WordEncoder:
    """One encoder per worker process and tokenizer."""
    return kind(tokenizer_json)


def encode_texts(
    documents: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text", decode: bool = True
) -> DataFrame:
    """Encode every whole text and decode it again: one row (id, token_ids, decoded) per input row.

    ``tokenizer_json`` is the tokenizer file's content. Null, empty and blank texts have no tokens and decode to
    the empty text. Repeated rows and null ids are kept as they are; other columns of the input are ignored. Without
    ``decode`` the column ``decoded`` is null.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        encoder.decodes = decode
        encoder.forget()
        for batch in batches:
            _, bounds = text_arrays.string_buffers(batch.column(1))
            for first, last in text_arrays.slices(bounds):
                ids, decoded = [], []
                for numbers, words in encoder.encode(batch.column(1).slice(first, last - first).to_pylist()):
                    ids.append(numbers)
                    decoded.append(encoder.decode(words) if decode else None)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(decoded, pa.string())],
                    names=["id", "token_ids", "decoded"],
                )
        encoder.forget()  # the worker process stays for other tasks

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "id long, token_ids array<int>, decoded string").withColumnRenamed("id", id_column)
