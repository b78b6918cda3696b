"""Byte-level BPE encoding and decoding with a rank queue."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

# Splits a text into pieces that are encoded one by one; belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS = 4_000_000
CACHED_PIECES = 200_000
CACHED_CHARS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class RankQueue:
    """Positions by merge rank.  A set bit marks each rank that has positions, and a summary bit each
    block of 256 ranks that has set bits, so the lowest rank is two find-first-set steps away."""

    def __init__(self):
        self.summary, self.blocks, self.places = 0, {}, {}

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, begin, end in zip(ranks[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(ranks)]):
            if rank in self.places:
                self.places[rank].append(places[begin:end])
                continue
            self.places[rank] = [places[begin:end]]
            self.blocks[rank >> 8] = self.blocks.get(rank >> 8, 0) | 1 << (rank & 255)
            self.summary |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions from left to right."""
        block = (self.summary & -self.summary).bit_length() - 1
        bits = self.blocks[block]
        rank = block << 8 | (bits & -bits).bit_length() - 1
        self.blocks[block] = bits & (bits - 1)
        if not self.blocks[block]:
            self.summary &= self.summary - 1
        places = self.places.pop(rank)
        return rank, places[0] if len(places) == 1 else np.unique(np.concatenate(places))


class Merges:
    """Ranks of all pairs of tokens that make up a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = np.array(sorted(pairs.items()) or [(-1, -1)], np.int64).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where it is no token."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs[0], pair), self.pairs.shape[1] - 1)
        return np.where(self.pairs[0, at] == pair, self.pairs[1, at], -1)


def encode_pieces(pieces: list[bytes], merges: Merges, strict: bool = False) -> list[bytes]:
    """Token ids of every non-empty piece, as the bytes of 32-bit integers.

    All pieces share one linked list of symbols, in which the last of each has no successor, and one queue.
    The lowest rank is merged wherever it stands, which gives each piece the order of merges it has alone.
    A merge leaves old queue entries behind; they disagree with the rank noted at their place and are
    skipped.  Vocabularies made by merging never offer a lower rank after a merge; for any other, every
    piece is merged by itself, one place at a time (``strict``).
    """
    end = np.cumsum([len(piece) for piece in pieces])
    symbol = merges.single[np.frombuffer(b"".join(pieces), np.uint8)]
    size = len(symbol)
    after, before, alive = np.arange(1, size + 1), np.arange(-1, size - 1), np.ones(size, bool)
    after[end - 1] = before[np.concatenate([[0], end[:-1]])] = -1
    noted, queue = np.full(size, -1), RankQueue()

    def note(places):
        noted[places] = ranks = merges.rank(symbol[places], symbol[after[places]])
        queue.push(ranks[ranks >= 0], places[ranks >= 0])
        return ranks

    note(np.flatnonzero(after >= 0))
    while queue.summary:
        rank, places = queue.pop()
        places = places[noted[places] == rank]
        if strict and len(places) > 1:
            queue.push(np.full(len(places) - 1, rank), places[1:])
            places = places[:1]
        gone = after[places]
        if (places[1:] == gone[:-1]).any():  # of overlapping pairs, as in "aaa", the left one merges
            kept, last = [], -1
            for place, other in zip(places.tolist(), gone.tolist()):
                if place != last:
                    kept.append(place)
                    last = other
            places = np.array(kept)
            gone = after[places]
        alive[gone] = False
        noted[gone] = noted[places] = -1
        symbol[places], follower = rank, after[gone]
        after[places] = follower
        inner = follower >= 0
        before[follower[inner]] = places[inner]
        left = before[places]
        ranks = note(np.unique(np.concatenate([places[inner], left[left >= 0]])))
        if not strict and ((ranks >= 0) & (ranks < rank)).any():
            return [encode_pieces([piece], merges, strict=True)[0] for piece in pieces]
    ids, stops = symbol[alive].astype(np.int32).tobytes(), (4 * np.cumsum(alive)[end - 1]).tolist()
    return [ids[begin:stop] for begin, stop in zip([0, *stops], stops)]


class PieceIds(dict):
    """Ids of the pieces seen so far, whole tokens as they are.  It is emptied when full; long pieces do not stay."""

    def __init__(self, ranks: dict[bytes, int], merges: Merges):
        super().__init__()
        self.ranks, self.merges = ranks, merges

    def learn(self, pieces: set[str]) -> None:
        if len(self) > CACHED_PIECES:
            self.clear()
        rest = []
        for piece in pieces.difference(self):
            if (whole := self.ranks.get(piece.encode())) is not None:
                self[piece] = np.int32(whole).tobytes()
            else:
                rest.append(piece)
        if rest:
            self.update(zip(rest, encode_pieces([piece.encode() for piece in rest], self.merges)))

    def forget_long(self, pieces: set[str]) -> None:
        for piece in pieces:
            if len(piece) > CACHED_CHARS:
                self.pop(piece, None)


def _encode(ranks: dict[bytes, int], pattern: str):
    merges = Merges(ranks)

    def encode_slice(texts, split, known):
        found = [split(text) for text in texts]
        pieces = set().union(*found)
        known.learn(pieces)
        ids = [np.frombuffer(b"".join(map(known.__getitem__, row)), np.int32) for row in found]
        known.forget_long(pieces)
        return ids

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        split, known = regex.compile(pattern).findall, PieceIds(ranks, merges)
        for column in batches:
            ids, texts, chars = [], [], 0
            for text in column:
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars > SLICE_CHARS:
                    ids += encode_slice(texts, split, known)
                    texts, chars = [], 0
            ids += encode_slice(texts, split, known)
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate(ids) if ids else np.empty(0, np.int32))

    return encode


def _decode(ranks: dict[bytes, int]):
    tokens = {rank: token for token, rank in ranks.items()}

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist() if ids.is_valid else ()))
                            for ids in lists], pa.binary())

    return decode


def encoder(ranks: dict[bytes, int], pattern: str = PATTERN):
    """A column function: text to its token ids.  NULL and empty texts give no ids."""
    encode = _encode(ranks, pattern)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode(batches)

    return ids


def decoder(ranks: dict[bytes, int]):
    """A column function: token ids to the bytes they stand for.  NULL and no ids give no bytes."""
    decode = _decode(ranks)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from decode(batches)

    return decoded


def round_trip(ranks: dict[bytes, int], pattern: str = PATTERN):
    """A column function: text to its token ids and the bytes that these decode to, ``ids`` and ``decoded``.

    Both steps share one Python process, where an encoder and a decoder side by side take one each.
    """
    encode, decode = _encode(ranks, pattern), _decode(ranks)

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode(batches):
            yield pa.StructArray.from_arrays([ids, *decode([ids])], ["ids", "decoded"])

    return both
