"""Byte-level BPE as a streaming transducer with bounded lookahead.

A text is first cut into pretokens (a word with the space before it, a number,
a run of marks, a run of white space), which never merge with each other. Within
a pretoken, the merge list decides how far to the right a token can depend on:
that number of bytes is worked out once from the list. A token is emitted as
soon as so many bytes are known after its start, so even a pretoken of any
length passes through a small window. Short words are remembered in a cache of
bounded size; the new ones of a block of text are merged together, one rule of
every word at a time.

Decoding joins the tokens' bytes and turns them into text with an incremental
UTF-8 decoder, which holds at most one unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pharmalloc.llm import arrays

TOKENIZER = "byte_bpe_50k.json"
CACHE_WORDS = 300_000
CHUNK = 1 << 16
# Pretokens of more characters than this go through the window.
LONG = 256
# Characters of text whose new words are merged together.
BLOCK = 1 << 21

SPACE = r"\t-\r \x85\xa0  -     　"
# The split pattern of the byte-level vocabulary.
PRETOKEN = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
RUNS = [regex.compile(p) for p in (r"\p{L}+", r"\p{N}+", rf"[^{SPACE}\p{{L}}\p{{N}}]+", rf"[{SPACE}]+")]
# A space before anything but white space always opens a pretoken.
CUT = regex.compile(rf" (?=[^{SPACE}])")
ODD_SPACE = regex.compile(rf" (?:[{SPACE}]|$)")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Words(dict):
    """Ids of words by their text, worked out by ``make`` where they are missing."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, text: str) -> bytes:
        return self.make(text)


class Bpe:
    """A vocabulary with its merge list, from the JSON text of a ``tokenizers`` file."""

    def __init__(self, source: str):
        data = json.loads(source)
        model, as_byte = data["model"], byte_characters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, i in vocab.items():
            self.bytes_of[i] = bytes(as_byte[c] for c in text)
        for text, i in self.special.items():
            self.bytes_of[i] = text.encode()
        self.single = [0] * 256
        for c, b in as_byte.items():
            self.single[b] = vocab[c]
        self.rank = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(merges)}
        self.made = [vocab[a + b] for a, b in merges]
        self.lookahead = self.sufficient_lookahead()
        # The rules again as arrays: pairs as one number each, in order, with their ranks.
        pairs = np.array([a * len(self.bytes_of) + b for a, b in self.rank], np.int64)
        self.rule_order = np.argsort(pairs)
        self.rule_pairs = pairs[self.rule_order]
        self.words = Words(self.word)  # by the text after the space that opens a word
        self.pretokens: dict[str, bytes] = {}
        self.at_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def sufficient_lookahead(self) -> int:
        """Bytes after a token's start that settle the token, whatever follows them.

        Whether a rule (a, b) applies depends on b being there. Something to the
        right can use b up first, by an earlier rule (b, c); the same holds for
        the right-hand parts of b at the time they were merged. Each such rule
        again looks past its own right side, so the reach of a rule follows from
        those of earlier ones.
        """
        reach = [0] * len(self.bytes_of)  # furthest reach so far of rules that start with a token
        inner = [0] * len(self.bytes_of)  # the same for its right-hand parts, when they were merged
        most = 0
        for (a, b), new in zip(self.rank, self.made):
            here = len(self.bytes_of[b]) + max(reach[b], inner[b])
            inner[new] = max(inner[new], reach[b], inner[b])
            reach[a] = max(reach[a], here)
        for i, token in enumerate(self.bytes_of):
            most = max(most, len(token) + max(reach[i], inner[i]))
        return most

    def merge(self, raw: bytes) -> list[int]:
        """The tokens of a few bytes: lowest rule first, from left to right."""
        none, rank = len(self.made), self.rank.get
        parts = [self.single[b] for b in raw]
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != none:
            i = ranks.index(low)
            parts[i : i + 2] = [self.made[low]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), none)
        return parts

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's rule; the number of rules where there is none."""
        pairs = left * len(self.bytes_of) + right
        at = np.minimum(np.searchsorted(self.rule_pairs, pairs), len(self.rule_pairs) - 1)
        return np.where(self.rule_pairs[at] == pairs, self.rule_order[at], len(self.made))

    def merge_all(self, raws: list[bytes]) -> list[bytes]:
        """What ``merge`` gives for each of many short byte strings, none of them empty, as 32-bit integers."""
        if not raws:
            return []
        none, made = len(self.made), np.array([*self.made, 0])
        size = np.fromiter(map(len, raws), np.int64, len(raws))
        parts = np.array(self.single)[np.frombuffer(b"".join(raws), np.uint8)]
        word, out = np.arange(len(raws)), [b""] * len(raws)
        ranks = np.append(self.pair_ranks(parts[:-1], parts[1:]), none)
        ranks[np.cumsum(size) - 1] = none  # the last part of a word has no partner
        while len(word):
            first = np.cumsum(size) - size
            # Rank and place in one number: the least is the lowest rule, furthest left.
            least = np.minimum.reduceat((ranks << 32) | np.arange(len(ranks)), first)
            low, at = least >> 32, least & 0xFFFFFFFF
            ready = low == none
            if ready.any():
                ids = parts[np.repeat(ready, size)].astype("<u4").tobytes()
                end = 4 * np.cumsum(size[ready])
                for w, a, b in zip(word[ready].tolist(), (end - 4 * size[ready]).tolist(), end.tolist()):
                    out[w] = ids[a:b]
            at, low = at[~ready], low[~ready]
            keep = np.repeat(~ready, size)
            keep[at + 1] = False
            parts[at] = made[low]
            ends = np.repeat(first + size - 1, size)[at] == at + 1
            place = np.cumsum(keep) - 1
            word, size = word[~ready], size[~ready] - 1
            parts, ranks, at = parts[keep], ranks[keep], place[at]
            follows = at[~ends]
            ranks[at[ends]] = none
            ranks[follows] = self.pair_ranks(parts[follows], parts[follows + 1])
            before = at[at > np.cumsum(size) - size]
            ranks[before - 1] = self.pair_ranks(parts[before - 1], parts[before])
        return out

    def settled(self, raw: bytes, final: bool) -> tuple[list[int], int]:
        """The tokens of ``raw`` that no later byte can change, and how many bytes they take."""
        out, done, window = [], 0, 4 * self.lookahead
        while done < len(raw):
            part = raw[done : done + window]
            ends_here = final and done + len(part) == len(raw)
            at = 0
            for token in self.merge(part):
                if not ends_here and at + self.lookahead > len(part):
                    break
                out.append(token)
                at += len(self.bytes_of[token])
            if at == 0:
                break
            done += at
        return out, done

    def pretoken(self, text: str) -> bytes:
        """The ids of one pretoken, as little-endian 32-bit integers."""
        ids = self.pretokens.get(text)
        if ids is None:
            raw = text.encode()
            found = self.merge(raw) if len(raw) <= LONG else self.settled(raw, True)[0]
            ids = np.array(found, "<u4").tobytes()
            if len(self.pretokens) >= CACHE_WORDS:
                self.pretokens.clear()
            if len(text) <= LONG:
                self.pretokens[text] = ids
        return ids

    def word(self, text: str) -> bytes:
        """The ids of a space and the text after it, which holds no further word."""
        ids = b"".join(map(self.pretoken, PRETOKEN.findall(" " + text)))
        if len(text) <= LONG:
            if len(self.words) >= CACHE_WORDS:
                self.words.clear()
            self.words[text] = ids
        return ids

    def learn(self, texts: Iterable[str]) -> None:
        """Puts the short words of some texts into the cache, merging the new ones together."""
        seen: set[str] = set()
        for text in texts:
            seen.update(split_words(text)[1:])
        if len(self.words) >= CACHE_WORDS:
            self.words.clear()
            self.pretokens.clear()
        new = [w for w in seen.difference(self.words) if len(w) < LONG]
        if not new:
            return
        # No pretoken reaches over a space that opens a word, so all words are cut at once.
        pretokens = PRETOKEN.findall(" " + " ".join(new))
        fresh = list(set(pretokens).difference(self.pretokens))
        self.pretokens.update(zip(fresh, self.merge_all([p.encode() for p in fresh])))
        ids = list(map(self.pretokens.__getitem__, pretokens))
        last = np.searchsorted(running_lengths(pretokens), running_lengths(new) + np.arange(1, len(new) + 1))
        ends, whole = running_lengths(ids)[last].tolist(), b"".join(ids)
        self.words.update(zip(new, map(whole.__getitem__, map(slice, [0, *ends], ends))))

    def complete(self, text: str) -> bytes:
        """The ids of text that starts and ends between two pretokens."""
        first, *rest = split_words(text)
        return b"".join([*map(self.pretoken, PRETOKEN.findall(first)), *map(self.words.__getitem__, rest)])

    def last_cut(self, text: str) -> int:
        """Where the last pretoken that a space opens begins; 0 if none does."""
        at = text.rfind(" ")
        while at > 0 and not CUT.match(text, at):
            at = text.rfind(" ", 0, at)
        return max(at, 0)

    def stream(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """The ids of a text without special tokens that arrives in chunks, each part as soon as it is settled."""
        rest, run, raw = "", None, b""
        for chunk in chunks:
            rest += chunk
            if run is not None:
                rest, run, raw, ids = self.follow(rest, run, raw)
                yield ids
            if run is None and (cut := self.last_cut(rest)):
                self.learn([rest[:cut]])
                yield self.complete(rest[:cut])
                rest = rest[cut:]
            if run is None and len(rest) > CHUNK:
                *whole, rest = PRETOKEN.findall(rest)
                yield b"".join(map(self.pretoken, whole))
                if len(rest) > LONG:
                    # A pretoken of that length is a run of one kind after its first character.
                    run = next(r for r in RUNS if r.match(rest, 1))
                    rest, run, raw, ids = self.follow(rest[1:], run, rest[0].encode())
                    yield ids
        if run is not None:
            yield np.array(self.settled(raw + rest.encode(), True)[0], "<u4").tobytes()
        elif rest:
            yield self.complete(rest)

    def follow(self, text: str, run: regex.Pattern, raw: bytes) -> tuple[str, regex.Pattern | None, bytes, bytes]:
        """Carries one long pretoken on: (text left, its kind or None once it has ended, bytes held, ids)."""
        found = run.match(text)
        end = found.end() if found else 0
        ended = end < len(text)
        # The last white space before other text belongs to what follows.
        take = end - 1 if end and (run is RUNS[3] or not ended) else end
        raw += text[:take].encode()
        out, done = self.settled(raw, ended)
        return text[take:], None if ended else run, b"" if ended else raw[done:], np.array(out, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian 32-bit integers."""
        if self.at_special and self.at_special.search(text):
            out, at = [], 0
            for hit in self.at_special.finditer(text):
                out += [self.encode(text[at : hit.start()]), self.special[hit[0]].to_bytes(4, "little")]
                at = hit.end()
            return b"".join([*out, self.encode(text[at:])])
        if len(text) <= CHUNK:
            return self.complete(text) if text else b""
        return b"".join(self.stream(text[i : i + CHUNK] for i in range(0, len(text), CHUNK)))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[tuple[str, bytes]]:
        """Every text with its ids, in order. Null counts as empty."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= BLOCK:
                yield from self.encode_block(held)
                held, size = [], 0
        yield from self.encode_block(held)

    def encode_block(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        self.learn(t for t in texts if len(t) <= CHUNK)
        return ((t, self.encode(t)) for t in texts)

    def decode(self, ids: bytes, step: int = CHUNK) -> Iterator[str]:
        """The text of ids, piece by piece; bytes that are no UTF-8 become U+FFFD."""
        decoder, numbers = codecs.getincrementaldecoder("utf-8")("replace"), np.frombuffer(ids, "<u4")
        for i in range(0, len(numbers), step):
            yield decoder.decode(b"".join(map(self.bytes_of.__getitem__, numbers[i : i + step].tolist())))
        yield decoder.decode(b"", final=True)


def split_words(text: str) -> list[str]:
    """The text before the first space that opens a word, and what follows each of them."""
    return CUT.split(text) if ODD_SPACE.search(text) else text.split(" ")


def running_lengths(parts: list) -> np.ndarray:
    return np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))


@cache
def loaded(source: str) -> Bpe:
    """The vocabulary of a file's text, built once per Python worker."""
    return Bpe(source)


def tokenizer_source(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the 50k byte-level vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def encode_columns(df: DataFrame, source: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``ids``, the tokens of every text as little-endian 32-bit integers. Null texts count as empty."""

    def encode(texts: pa.Array) -> list[list]:
        bpe = loaded(source)
        return [[ids for _, ids in bpe.encode_all(t.as_py() for t in texts)]]

    return arrays.add_columns(df, text, [T.StructField("ids", T.BinaryType())], encode, keep)


def round_trip(df: DataFrame, source: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encodes and decodes every text: number of tokens, digest of the ids, digest of the decoded text.

    ``restored`` tells whether decoding gives the text back. Null texts count as empty.
    """

    def digest(texts: pa.Array) -> list[list]:
        bpe, rows = loaded(source), []
        for whole, ids in bpe.encode_all(t.as_py() for t in texts):
            seen = hashlib.sha256()
            for part in bpe.decode(ids):
                seen.update(part.encode())
            same = seen.digest() == hashlib.sha256(whole.encode()).digest()
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), seen.hexdigest(), same))
        return [list(c) for c in zip(*rows)] if rows else [[]] * 4

    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
        T.StructField("restored", T.BooleanType()),
    ]
    return arrays.add_columns(df, text, fields, digest, keep)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded whole and decoded again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return round_trip(docs, tokenizer_source(), keep=["doc_id"])
