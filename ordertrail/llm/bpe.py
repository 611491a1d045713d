"""Byte-pair encoding and decoding with a pair occurrence index.

A batch's distinct words are laid out as one long row of symbols, and every
adjacent pair that the vocabulary can merge is filed under its merge rank
with all the positions where it occurs.  Ranks are applied in ascending
order, each to all its positions at once; the pairs that a merge creates are
filed under their own ranks.  The work follows the number of distinct words
and of ranks in use, not the length of the texts.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertrail.llm.words import byte_slices

_SPACES = regex.compile(r"\s+")


def read_vocabulary(path: str | None = None) -> dict:
    """A tokenizer's JSON definition; by default the word-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return json.load(file)


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself where printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Encodes words by the merges of a BPE vocabulary whose words end in a suffix such as ``</w>``."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._pieces = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokens = np.empty(max([*vocabulary.values(), *self.special.values()]) + 1, dtype=object)
        for text, number in (vocabulary | self.special).items():
            self.tokens[number] = text
        letters = byte_letters()
        self._inner = np.array([vocabulary[c] for c in letters], dtype=np.int64)
        self._last = np.array([vocabulary[c + end] for c in letters], dtype=np.int64)
        size = len(self.tokens)
        pairs = np.array([vocabulary[a] * size + vocabulary[b] for a, b in model["merges"]], dtype=np.int64)
        self._order = np.argsort(pairs, kind="stable")
        self._keys, self._size = pairs[self._order], size
        self._merged = np.array([vocabulary[a + b] for a, b in model["merges"]], dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 for those that never merge."""
        wanted = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._order[at], -1)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of every word (not empty, UTF-8)."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self._inner[raw]
        symbols[ends - 1] = self._last[raw[ends - 1]]
        n = len(symbols)
        following, previous = np.arange(1, n + 1), np.arange(-1, n - 1)
        following[ends - 1] = n  # n stands for "none"
        previous[ends - lengths] = n
        ranks = np.full(n + 1, -1)
        inside = np.flatnonzero(following < n)
        ranks[inside] = self._rank(symbols[inside], symbols[inside + 1])

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def file(positions: np.ndarray) -> None:
            """File positions under their pair's rank."""
            positions = positions[ranks[positions] >= 0]
            if not len(positions):
                return
            positions = positions[np.argsort(ranks[positions], kind="stable")]
            own = ranks[positions]
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            for rank, group in zip(own[starts].tolist(), np.split(positions, starts[1:]), strict=True):
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(group)

        file(inside)
        alive = np.ones(n, dtype=bool)
        while active:
            rank = heapq.heappop(active)
            groups = index.pop(rank)
            at = groups[0] if len(groups) == 1 else _distinct(np.concatenate(groups))
            at = at[ranks[at] == rank]
            if len(at) > 1:
                at = _apart(at, following)
            if not len(at):
                continue
            gone = following[at]
            after = following[gone]
            symbols[at] = self._merged[rank]
            alive[gone] = False
            ranks[gone] = -1
            following[at] = after
            linked = after < n
            previous[after[linked]] = at[linked]
            ranks[at] = -1
            ranks[at[linked]] = self._rank(symbols[at[linked]], symbols[after[linked]])
            before = previous[at]
            before = before[before < n]
            ranks[before] = self._rank(symbols[before], symbols[following[before]])
            file(_distinct(np.concatenate([at, before])))
        stops = (np.cumsum(alive)[ends - 1] * 4).tolist()
        packed = symbols[alive].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Packed token ids of texts without white space: specials, then normal form, then words."""
        pieces: dict[str, int] = {}
        parts: list[list[int | bytes]] = []
        for chunk in chunks:
            found: list[int | bytes] = []
            for i, text in enumerate(self._split_special.split(chunk) if "<|" in chunk else (chunk,)):
                if i % 2:
                    found.append(self.special[text].to_bytes(4, "little"))
                    continue
                if not text.isascii():
                    # One letter at a time: a final capital sigma has no form of its own.
                    text = _SPACES.sub(" ", unicodedata.normalize("NFC", text)).replace("Σ", "σ")
                found += [pieces.setdefault(p, len(pieces)) for p in self._pieces.findall(text.lower())]
            parts.append(found)
        ids = self.encode_words([p.encode() for p in pieces])
        return [b"".join([x if isinstance(x, bytes) else ids[x] for x in p]) for p in parts]


def _distinct(at: np.ndarray) -> np.ndarray:
    at = np.sort(at)
    return at[np.concatenate([[True], at[1:] != at[:-1]])]


def _apart(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of pairs that overlap (as in ``aaa``), every other one from the left; ``at`` ascends."""
    touching = np.concatenate([[False], following[at[:-1]] == at[1:]])
    if not touching.any():
        return at
    start = np.maximum.accumulate(np.where(touching, 0, np.arange(len(at))))
    return at[(np.arange(len(at)) - start) % 2 == 0]


def encode_texts(docs: DataFrame, definition: dict, decode: bool = False) -> DataFrame:
    """Add ``token_ids`` to every row: its whole text's ids, packed as little-endian unsigned 32-bit integers.

    That is the layout in which training loaders map token files.  With
    ``decode``, ``decoded`` holds the ids turned back into text, as
    ``decode_ids`` does.  A NULL or empty text has no ids.  Other columns pass
    through; those named like an added one are replaced.  Rows never move; the
    vocabulary (a file of fixed size) goes to every task.
    """
    added = ["token_ids", *(["decoded"] if decode else [])]
    kept = [c for c in docs.columns if c not in added]
    source = docs.select(*kept)
    fields = [T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    schema = T.StructType([*source.schema.fields, *fields[:len(added)]])
    vocabulary = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairIndexEncoder(vocabulary.value)
        known: dict[str, int] = {}
        packed: list[bytes] = []
        for batch in byte_slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            chunks = pc.ascii_split_whitespace(texts)
            coded = chunks.flatten().dictionary_encode()
            new = [c for c in coded.dictionary.to_pylist() if c not in known]
            known.update(zip(new, range(len(packed), len(packed) + len(new)), strict=True))
            packed += encoder.encode_chunks(new)
            place = np.fromiter((known[c] for c in coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
            place = place[coded.indices.to_numpy()] if len(place) else place
            first = np.asarray(chunks.offsets) - chunks.offsets[0].as_py()
            ids = [b"".join([packed[i] for i in place[a:b].tolist()]) for a, b in zip(first[:-1], first[1:], strict=True)]
            columns = [*batch.columns, pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([decode_ids(x, encoder.tokens) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *added])

    return source.mapInArrow(encode, schema)


def decode_ids(packed: bytes, tokens: np.ndarray) -> str:
    """The tokens' texts, joined by one space: these vocabularies define no other decoder."""
    return " ".join(tokens[np.frombuffer(packed, "<u4")].tolist())


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text of every document."""
    return encoded.select("doc_id", F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
