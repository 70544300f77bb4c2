"""Byte-level BPE encoding by speculation and verification, and decoding.

A word's tokens are first guessed greedily: the longest vocabulary entry at
each position. The guess is the true BPE encoding exactly when every token is
what its own bytes encode to and no merge crosses the border of two
neighbours. Both are properties of single tokens and adjacent pairs, so the
borders of all new words are tested together in numpy; only words that fail
are merged one step at a time.

Texts are split as byte-level tokenizers do, special tokens are recognized in
the text, and decoding returns the bytes as UTF-8 with invalid sequences
replaced. The vocabulary is a ``tokenizers`` JSON file that every executor can
read at the same path.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rostra.llm.blocks import by_slices, slices

WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and numbers that Unicode 16 added, as character ranges: the tokenizers
# library knows them, while the tables of a Python version may not.
NEW_LETTERS = (
    "\u1c89-\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d4a-\U00010d65\U00010d6f-\U00010d85"
    "\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5\U000113b7\U000113d1"
    "\U000113d3\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c\U00018cff"
    "\U0001e5d0-\U0001e5ed\U0001e5f0"
)
NEW_NUMBERS = (
    "\U00010d40-\U00010d49\U000116d0-\U000116e3\U00011bf0-\U00011bf9\U00016130-\U00016139\U00016d70-\U00016d79"
    "\U0001ccf0-\U0001ccf9\U0001e5f1-\U0001e5fa"
)
# Texts of printable ASCII and Latin letters only need shorter character classes.
LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af"
PLAIN = re.compile(rf"[\t\n\r -~{LATIN}]*")
# Encoded words kept per worker process before the memory is cleared, and their bytes.
REMEMBERED_WORDS, REMEMBERED_BYTES = 250_000, 8_000_000
# Words up to this many bytes are merged side by side in numpy, longer ones alone.
SHORT_WORD = 64
NEVER = np.iinfo(np.int64).max
GAP = 0xFF  # a byte that UTF-8 never uses


def word_pattern(letters: str, numbers: str) -> re.Pattern:
    """How byte-level BPE cuts a text into words before merging."""
    return re.compile(
        rf" ?[{letters}]++|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]++| ?[^{WHITE}{numbers}{letters}]++"
        rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
    )


PLAIN_WORDS = word_pattern(LATIN, "0-9")


@lru_cache(maxsize=1)
def all_words() -> re.Pattern:
    """The cut for texts in any script."""
    kinds = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])

    def ranges(kind: str) -> str:
        own = np.flatnonzero(kinds == kind)
        cuts = np.flatnonzero(np.diff(own) != 1)
        pairs = zip(own[np.append(0, cuts + 1)].tolist(), own[np.append(cuts, len(own) - 1)].tolist())
        return "".join(f"{chr(a)}-{chr(b)}" for a, b in pairs)

    return word_pattern(ranges("L") + NEW_LETTERS, ranges("N") + NEW_NUMBERS)


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start``, ``start + 1``, ... of runs of the given sizes, run by run."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind a binary array, and where each value starts and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets.astype(np.int64)


class ByteBpe:
    """One vocabulary file, ready to encode and decode."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_letters()
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is no byte-level BPE vocabulary")
        if spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path}: normalizers and prefix spaces are not supported")
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError(f"{path}: special tokens must match exactly as written")
        self.special = special
        self.special_split = (
            re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
            if special
            else None
        )

        self.size = 1 + max([*vocab.values(), *special.values()])
        self.bytes_of = [b""] * self.size
        for text, token in vocab.items():
            self.bytes_of[token] = bytes(letters[c] for c in text)
        for text, token in special.items():
            self.bytes_of[token] = text.encode()

        # Merge number r joins left + right into a token; a token's parts and
        # the number of the merge that makes it describe its merge tree.
        self.left = np.full(self.size, -1)
        self.right = np.full(self.size, -1)
        self.made_at = np.full(self.size, -1)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for r, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, token = vocab[a], vocab[b], vocab[a + b]
            if self.made_at[token] >= 0:
                raise ValueError(f"{path}: {a + b!r} is made by two merges")
            self.left[token], self.right[token], self.made_at[token] = left, right, r
            self.merges[left, right] = (r, token)
        keys = np.array([a * self.size + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], NEVER)
        self.pair_merge = np.append(np.array([r for r, _ in self.merges.values()])[order], NEVER)
        self.made = np.zeros(len(model["merges"]), np.int64)  # the token of each merge
        for r, token in self.merges.values():
            self.made[r] = token
        # Most pairs never merge, which a small table of hashes tells faster than a search.
        self.may_merge = np.zeros(1 << 21, bool)
        self.may_merge[self.slot(keys)] = True

        # Tokens that their own bytes encode to; the others are never guessed.
        joined = np.flatnonzero(self.made_at >= 0)
        own = np.ones(self.size, dtype=bool)
        own[joined] = self.separate(self.left[joined], self.right[joined], self.made_at[joined])
        for token in joined[np.argsort(self.made_at[joined])]:
            own[token] &= own[self.left[token]] and own[self.right[token]]
        self.token_of = {self.bytes_of[t]: t for t in vocab.values() if own[t]}
        self.guesses = ahocorasick.Automaton()
        for text, token in self.token_of.items():
            self.guesses.add_word(text.decode("latin-1"), token)
        self.guesses.make_automaton()
        self.byte_token = np.array([self.token_of[bytes([b])] for b in range(256)])
        self.spelled = raw(pa.array(self.bytes_of, pa.binary()))
        self.forget()

    def forget(self) -> None:
        """Drop all remembered words but the special tokens."""
        self.known = {text: i for i, text in enumerate(self.special)}
        self.known_bytes = 0
        self.tokens = np.array(list(self.special.values()), np.int32)
        self.sizes = np.ones(len(self.special), np.int64)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x9E3779B1 >> 12) & (len(self.may_merge) - 1)

    def merge_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of the merge that joins each pair of tokens, or ``NEVER``."""
        merge, key = np.full(len(a), NEVER), a * self.size + b
        likely = np.flatnonzero(self.may_merge[self.slot(key)])
        key = key[likely]
        at = np.searchsorted(self.pair_keys, key)
        merge[likely] = np.where(self.pair_keys[at] == key, self.pair_merge[at], NEVER)
        return merge

    def separate(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """For each adjacent pair, whether no merge before ``until`` crosses its border.

        Merges happen in the order of their numbers, so the pieces that touch
        at the border can be replayed backwards: the piece made last is taken
        apart first. A pair of touching pieces merges if its merge comes
        before either piece is used up by its own side; of two equal merges
        the left one comes first.
        """
        a, b = np.array(a), np.array(b)
        a_until = np.broadcast_to(until, a.shape).copy()
        b_until = a_until.copy()
        fine = np.ones(len(a), dtype=bool)
        rows = np.arange(len(a))
        while len(rows):
            merge = self.merge_of(a, b)
            crossed = (merge < a_until) & (merge <= b_until) & (merge != NEVER)
            fine[rows[crossed]] = False
            a_made, b_made = self.made_at[a], self.made_at[b]
            a_last = a_made > b_made
            go = ~crossed & ((a_made >= 0) | (b_made >= 0))
            a_until = np.where(a_last, a_made, a_until)[go]
            b_until = np.where(a_last, b_until, b_made)[go]
            a, b = np.where(a_last, self.right[a], a)[go], np.where(a_last, b, self.left[b])[go]
            rows = rows[go]
        return fine

    def guess(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Longest vocabulary entry at each position: all tokens, and their number per word."""
        data, offsets = raw(words)
        data, sizes = data[offsets[0] : offsets[-1]], np.diff(offsets)
        spaced = np.full(len(data) + len(words), GAP, np.uint8)
        spaced[np.arange(len(data)) + np.repeat(np.arange(len(words)), sizes)] = data
        found = map(itemgetter(1), self.guesses.iter_long(spaced.tobytes().decode("latin-1")))
        tokens = np.fromiter(found, np.int64)
        gaps = np.flatnonzero(tokens == self.byte_token[GAP])
        return np.delete(tokens, gaps), np.diff(np.append(-1, gaps)) - 1

    def merge_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words at once, one merge per word and step."""
        tokens = self.byte_token[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), list(map(len, words)))
        merge = np.full(len(tokens), NEVER)  # of each token with the next one
        changed = np.arange(len(tokens))
        done, owners = [np.array([], np.int64)], [np.array([], np.int64)]
        while len(tokens):
            changed = changed[(changed >= 0) & (changed + 1 < len(tokens))]
            merge[changed] = self.merge_of(tokens[changed], tokens[changed + 1])
            merge[np.append(word[1:] != word[:-1], True)] = NEVER
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(merge, starts), sizes)
            ended = lowest == NEVER
            done.append(tokens[ended])
            owners.append(word[ended])
            hits = np.flatnonzero((merge == lowest) & ~ended)
            first = hits[np.append(True, word[hits][1:] != word[hits][:-1])[: len(hits)]]
            tokens[first] = self.made[merge[first]]
            keep = ~ended
            keep[first + 1] = False
            moved = (np.cumsum(keep) - 1)[first]
            tokens, word, merge = tokens[keep], word[keep], merge[keep]
            changed = np.concatenate([moved, moved - 1])
        owner = np.concatenate(owners)
        return np.concatenate(done)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def merge(self, word: bytes) -> list[int]:
        """Exact merging of one word: lowest merge number first, leftmost among equals."""
        tokens = [self.token_of[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        heap = [
            (m[0], i, a, b)
            for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
            if (m := self.merges.get((a, b)))
        ]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j] = self.merges[a, b][1], -1
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(tokens) and (m := self.merges.get((tokens[x], tokens[y]))):
                    heapq.heappush(heap, (m[0], x, tokens[x], tokens[y]))
        return [t for t in tokens if t >= 0]

    def learn(self, words: pa.Array) -> None:
        """Encode words, given as UTF-8 bytes, and remember their tokens."""
        tokens, sizes = self.guess(words)
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        bad = np.unique(owner[inside[~self.separate(tokens[inside], tokens[inside + 1])]])
        long = np.diff(raw(words)[1])[bad] > SHORT_WORD
        redone = [self.merge_short(words.take(pa.array(bad[~long])).to_numpy(zero_copy_only=False).tolist())]
        alone = [self.merge(word) for word in words.take(pa.array(bad[long])).to_pylist()]
        redone.append((np.array(list(chain.from_iterable(alone)), np.int64), np.array(list(map(len, alone)), np.int64)))
        failed = np.concatenate([bad[~long], bad[long]])
        starts = np.cumsum(sizes) - sizes
        again, again_sizes = map(np.concatenate, zip(*redone))
        starts[failed] = len(tokens) + np.cumsum(again_sizes) - again_sizes
        sizes[failed] = again_sizes
        tokens = np.concatenate([tokens, again])[places(starts, sizes)]
        self.tokens = np.concatenate([self.tokens, tokens.astype(np.int32)])
        self.sizes = np.concatenate([self.sizes, sizes])

    def words(self, text: str) -> list[str]:
        """The words of a text, special tokens among them as words of their own."""
        find = (PLAIN_WORDS if PLAIN.fullmatch(text) else all_words()).findall
        if not any(token in text for token in self.special):
            return find(text)
        parts = self.special_split.split(text)
        return [w for p in parts for w in ([p] if p in self.special else find(p))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words of all texts by number, tokens of each word, and words of each text.

        The tokens of word ``i`` are ``self.tokens[starts[i]:][:sizes[i]]`` for the
        returned ``starts`` and ``sizes``. Null is the empty text.
        """
        cut = [self.words(t or "") for t in texts]
        words = pa.array(list(chain.from_iterable(cut)), pa.string()).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS or self.known_bytes > REMEMBERED_BYTES:
            self.forget()
        number = list(map(self.known.get, distinct))
        new = [i for i, n in enumerate(number) if n is None]
        if new:
            spelled = words.dictionary.take(pa.array(new)).cast(pa.binary())
            self.known_bytes += spelled.nbytes
            for i in new:
                number[i] = self.known[distinct[i]] = len(self.known)
            self.learn(spelled)
        used = np.array(number, np.int64)[words.indices.to_numpy()]
        starts = np.cumsum(self.sizes) - self.sizes
        return starts[used], self.sizes[used], np.array(list(map(len, cut)), np.int64)

    def decode(self, tokens: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Texts whose tokens end at ``ends``; bytes that are no UTF-8 become U+FFFD."""
        data, offsets = self.spelled
        sizes = np.diff(offsets)[tokens]
        text = data[places(offsets[tokens], sizes)]
        cuts = np.append(0, np.cumsum(sizes))[np.append(0, ends)].astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(cuts), pa.py_buffer(text)])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", errors="replace") for t in found.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    """The vocabulary at ``path``, loaded once per worker process."""
    return ByteBpe(path)


def encode(text: Column | str, path: str) -> Column:
    """Token ids of a text column as ``array<int>``.

    Null encodes as the empty text, which has no tokens.
    """

    def ids(texts: list[str | None]) -> pa.Array:
        bpe = vocabulary(path)
        starts, sizes, words = bpe.encode(texts)
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(words))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bpe.tokens[places(starts, sizes)]))

    @F.arrow_udf("array<int>")
    def encode_batch(column: pa.Array) -> pa.Array:
        return by_slices(column, ids, pa.list_(pa.int32()))

    return encode_batch(text)


def count_tokens(text: Column | str, path: str) -> Column:
    """Number of tokens of a text column; null has none."""

    def counts(texts: list[str | None]) -> pa.Array:
        _, sizes, words = vocabulary(path).encode(texts)
        return pa.array(np.diff(np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(words))]), pa.int64())

    @F.arrow_udf("bigint")
    def count_batch(column: pa.Array) -> pa.Array:
        return by_slices(column, counts, pa.int64())

    return count_batch(text)


def decode(ids: Column | str, path: str) -> Column:
    """Text of an ``array<int>`` column of token ids; null stays null."""

    @F.arrow_udf("string")
    def decode_batch(column: pa.Array) -> pa.Array:
        bpe, done = vocabulary(path), [pa.array([], pa.string())]
        for part in slices(column):
            ends = np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))
            texts = bpe.decode(part.flatten().to_numpy(zero_copy_only=False), ends)
            done.append(pc.if_else(part.is_null(), pa.scalar(None, pa.string()), texts))
        return pa.concat_arrays(done)

    return decode_batch(ids)
