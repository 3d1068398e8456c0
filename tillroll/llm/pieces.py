"""Sample subword segmentations that always decode to the same text.

Training on varied segmentations of a word makes a model robust.  All
segmentations of a text form a lattice of vocabulary pieces.  A forward pass
sums the probability of all ways to each position; walking back from the end
and drawing one piece at a time in proportion then samples a segmentation by
its exact probability.  No piece crosses from a word into the space that
follows it, so the lattice falls apart into words, and each distinct word is
summed up only once for many texts.

Draws depend on the row's key and the seed alone: the same row is cut in the
same way wherever and whenever it is processed.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import mixed, slices
from tillroll.settings import ship_code
from tillroll.sources.tables import read_table

SPACE = "▁"
#: A word with the spaces before it, or the spaces at the end of a text.
WORD = re.compile(r" *[^ ]+| +")
#: Log weight of a character spelled in bytes; that is done only where no piece fits.
BYTE_WEIGHT = -20.0
#: Characters of distinct words whose lattices a task remembers.
KNOWN_CHARS = 1_000_000
#: Positions that share a step of the forward pass; fewer are summed one by one.
FEW_NODES = 16
#: Bytes of text sampled at once, and rows decoded at once.
SAMPLED_BYTES, DECODED_ROWS = 1 << 20, 200


class Pieces:
    """Vocabulary of a SentencePiece model with a weight for every piece.

    Unigram models hold log probabilities.  The scores of merge-based models
    are ranks, and a piece of rank r gets the weight 1 / (r + 10), as word
    frequencies fall with their rank.  ``temperature`` above 1 evens out the
    weights; near 0 the likeliest segmentation is drawn nearly always.
    """

    def __init__(self, model: str, temperature: float = 1.0):
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(vocabulary.vocab_size())
        self.bytes = {int(vocabulary.id_to_piece(i)[1:-1], 16): i for i in ids if vocabulary.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so some texts could not be decoded again")
        self.ascii = np.array([self.bytes[b] for b in range(128)])
        plain = {i: vocabulary.id_to_piece(i) for i in ids
                 if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))}
        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        plain = {i: p for i, p in plain.items() if not crossing.search(p)}
        scores = {i: vocabulary.get_score(i) for i in plain}
        ranked = all(float(s).is_integer() for s in scores.values())
        values = {i: p.replace(SPACE, " ") for i, p in plain.items()}
        self.values = {i: v.encode() for i, v in values.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.longest = max(map(len, values.values()), default=1)

        # Prefix tree of all pieces: node 0 is the root, and a sorted key (node, character) leads to the next node.
        nodes: dict[str, int] = {"": 0}
        steps = sorted({(nodes.setdefault(v[:i], len(nodes)) << 21 | ord(v[i]), nodes.setdefault(v[: i + 1], len(nodes)))
                        for v in values.values() for i in range(len(v))})
        self.keys, self.next = (np.array(x, np.int64) for x in zip(*steps))
        self.piece, self.weight = np.full(len(nodes), -1, np.int32), np.zeros(len(nodes))
        for i, v in values.items():
            self.piece[nodes[v]] = i
            self.weight[nodes[v]] = (-np.log(10 - min(scores[i], 0)) if ranked else scores[i]) / temperature
        self._forget()

    def _forget(self) -> None:
        """Start with no known words.

        ``number`` has the known words; ``lengths`` and ``base`` their
        characters and the place of the first in ``node``, the lattice node
        after each character.  ``first`` and ``last`` are a node's incoming
        edges, which have a piece, its length, and in ``sums`` the summed
        probability of the node's edges up to this one.
        """
        self.number: dict[str, int] = {}
        self.lengths, self.base, self.node, self.first, self.last, self.pieces = (np.empty(0, np.int32) for _ in range(6))
        self.sizes, self.sums = np.empty(0, np.int16), np.empty(0, np.float32)

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.values.__getitem__, ids)).decode("utf-8", "surrogatepass")

    def _edges(self, codes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, piece and log weight of every piece found in ``codes``, with ``room`` characters left in the word.

        A character without a piece of its own gets that of its byte, or if
        it has several, -1 - its code in their place.
        """
        start, node, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        for length in range(1, self.longest + 1):
            key = node << 21 | codes[start + length - 1]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[place] == key
            start, node = start[known], self.next[place[known]]
            whole = self.piece[node] >= 0
            found.append((start[whole], np.full(whole.sum(), length), self.piece[node[whole]], self.weight[node[whole]]))
            if length == 1:
                alone = np.ones(len(codes), dtype=bool)
                alone[start[whole]] = False
                alone = np.flatnonzero(alone)
                spelled = np.where(codes[alone] < 128, self.ascii[np.minimum(codes[alone], 127)], -1 - codes[alone])
                found.append((alone, np.ones(len(alone), np.int64), spelled, np.full(len(alone), BYTE_WEIGHT)))
            more = room[start] > length
            start, node = start[more], node[more]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _learn(self, new: list[str]) -> None:
        """Forward pass over ``new`` words, all at once: the probability of each piece that ends at a position."""
        lengths = np.array([len(w) for w in new], np.int64)
        codes = np.frombuffer("".join(new).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        base = np.cumsum(lengths) - lengths
        offset = np.arange(len(codes)) - np.repeat(base, lengths)
        start, size, piece, weight = self._edges(codes, np.repeat(lengths, lengths) - offset)
        depth = offset[start] + size  # characters of the word up to the edge's end
        order = np.argsort(depth * len(codes) + start + size, kind="stable")
        start, size, piece, weight, depth = start[order], size[order], piece[order], weight[order], depth[order]
        end = start + size - 1
        first = np.flatnonzero(np.diff(end, prepend=-1))
        count = np.diff(first, append=len(end))
        total, share = np.zeros(len(codes)), np.empty(len(end))
        steps = np.searchsorted(depth[first], np.arange(1, lengths.max() + 2))
        few = int(np.argmax(np.append(np.diff(steps), 0) < FEW_NODES))  # no later step has more nodes
        for a, b in zip(steps[:few], steps[1 : few + 1]):  # nodes at the same depth of their words
            edges = slice(first[a], first[b] if b < len(first) else len(end))
            ways = np.where(offset[start[edges]] > 0, total[start[edges] - 1], 0) + weight[edges]
            own = first[a:b] - first[a]
            most = np.maximum.reduceat(ways, own)
            total[end[first[a:b]]] = sums = most + np.log(np.add.reduceat(np.exp(ways - np.repeat(most, count[a:b])), own))
            share[edges] = np.exp(ways - np.repeat(sums, count[a:b]))
        self._sum_singly(first[steps[few] :], offset, total, share, start, weight, end)
        running = np.cumsum(share)
        running -= np.repeat(running[first] - share[first], count)
        node = np.empty(len(codes), np.int64)
        node[end[first]] = np.arange(len(first)) + len(self.first)
        grown = {"lengths": lengths, "base": base + len(self.node), "node": node, "first": first + len(self.sums),
                 "last": first + count - 1 + len(self.sums), "pieces": piece, "sizes": size, "sums": running}
        for name, values in grown.items():
            known = getattr(self, name)
            setattr(self, name, np.concatenate([known, values.astype(known.dtype)]))

    @staticmethod
    def _sum_singly(first: np.ndarray, offset: np.ndarray, total: np.ndarray, share: np.ndarray, start: np.ndarray,
                    weight: np.ndarray, end: np.ndarray) -> None:
        """The forward pass for the deep positions of a few long words, which begin at the edges ``first``."""
        if not len(first):
            return
        low = int(first[0])
        before = np.where(offset[start[low:]] > 0, start[low:] - 1, -1).tolist()
        sums, weights, ends = total.tolist(), weight[low:].tolist(), end[first].tolist()
        shares, borders = [], [*(first - low).tolist(), len(weights)]
        for node, a, b in zip(ends, borders, borders[1:]):
            ways = [(sums[p] if p >= 0 else 0.0) + w for p, w in zip(before[a:b], weights[a:b])]
            most = max(ways)
            sums[node] = whole = most + math.log(sum(math.exp(w - most) for w in ways))
            shares += [math.exp(w - whole) for w in ways]
        share[low:] = shares

    def sample(self, texts: Sequence[str], keys: np.ndarray) -> list[np.ndarray]:
        """One segmentation of each text, drawn by its key."""
        split = [WORD.findall(t) for t in texts]
        counts = np.array([len(s) for s in split], dtype=np.int64)
        if len(self.node) > KNOWN_CHARS:
            self._forget()
        known, number = len(self.number), self.number
        word = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(split)), np.int64, int(counts.sum()))
        if len(number) > known:
            self._learn(list(islice(number, known, None)))

        # Backward: draw the last piece of every word, then the one before it, and so on.
        place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        seeds = mixed(np.repeat(keys, counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        active, at, drawn = np.arange(len(word)), self.lengths[word], []
        while len(active) >= FEW_NODES:
            node = self.node[self.base[word[active]] + at - 1]
            chance = (mixed(seeds[active] + np.uint64(len(drawn))) >> np.uint64(11)) * 2.0**-53
            edge, last = self.first[node], self.last[node]
            behind = np.flatnonzero((self.sums[edge] <= chance) & (edge < last))
            while len(behind):
                edge[behind] += 1
                behind = behind[(self.sums[edge[behind]] <= chance[behind]) & (edge[behind] < last[behind])]
            drawn.append((active, self.pieces[edge]))
            at = at - self.sizes[edge]
            active, at = active[at > 0], at[at > 0]
        rest = {int(w): self._draw_singly(int(word[w]), int(a), seeds[w], len(drawn)) for w, a in zip(active, at)}
        taken = np.zeros(len(word), np.int64)
        for active, _ in drawn:
            taken[active] += 1
        for w, found in rest.items():
            taken[w] += len(found)
        ends = np.cumsum(taken)
        out = np.empty(int(taken.sum()), np.int32)
        for step, (active, piece) in enumerate(drawn):
            out[ends[active] - 1 - step] = piece
        for w, found in rest.items():  # these stand before the pieces drawn for all words together
            out[ends[w] - taken[w] : ends[w] - taken[w] + len(found)] = found[::-1]
        borders = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return [self._spelled(out[a:b]) for a, b in zip(borders, borders[1:])]

    def _draw_singly(self, word: int, at: int, seed: np.uint64, step: int) -> list[int]:
        """The pieces of the first ``at`` characters of a word, last piece first, after ``step`` draws."""
        chances = ((mixed(seed + np.arange(step, step + at, dtype=np.uint64)) >> np.uint64(11)) * 2.0**-53).tolist()
        found, base = [], int(self.base[word])
        while at:
            node = self.node[base + at - 1]
            edge, last = int(self.first[node]), int(self.last[node])
            while edge < last and self.sums[edge] <= chances[len(found)]:
                edge += 1
            found.append(int(self.pieces[edge]))
            at -= int(self.sizes[edge])
        return found

    def _spelled(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` with the bytes of characters that have no piece."""
        if not len(ids) or ids.min() >= 0:
            return ids
        parts = [[i] if i >= 0 else [self.bytes[b] for b in chr(-1 - i).encode("utf-8", "surrogatepass")] for i in ids.tolist()]
        return np.array(list(chain.from_iterable(parts)), np.int32)


@lru_cache(maxsize=2)
def _loaded(model: str, temperature: float) -> Pieces:
    return Pieces(model, temperature)


def _shipped(docs: DataFrame, model: str) -> str:
    """Name under which every executor finds the model file."""
    docs.sparkSession.sparkContext.addFile(model)
    return model.rstrip("/").rsplit("/", 1)[-1]


def encode_sampled(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", seed: int = 0,
                   temperature: float = 1.0) -> DataFrame:
    """``id_col`` and ``pieces``, one sampled segmentation of every row's text.

    ``model`` is the path of a SentencePiece model with byte pieces.  Rows
    with equal ids draw alike, so repeated rows get equal pieces.  NULL texts
    have NULL pieces, empty ones an empty array.
    """
    ship_code(docs.sparkSession)
    name = _shipped(docs, model)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, F.lit(seed)).alias("key"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(SparkFiles.get(name), temperature)
        try:
            for batch in slices(batches, "text", SAMPLED_BYTES):
                texts = batch["text"].to_pylist()
                ids = pieces.sample([t or "" for t in texts], batch["key"].to_numpy().view(np.uint64))
                found = pa.array([None if t is None else i for t, i in zip(texts, ids)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["id"], found], ["id", "pieces"])
        finally:
            pieces._forget()  # Spark keeps the process for other tasks

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, pieces array<int>").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model: str, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """``id_col``, ``pieces`` and the ``text`` they spell; NULL pieces have a NULL text."""
    ship_code(encoded.sparkSession)
    name = _shipped(encoded, model)
    rows = encoded.select(F.col(id_col).alias("id"), F.col(pieces_col).alias("pieces"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(SparkFiles.get(name), 1.0)
        parts = (b.slice(i, DECODED_ROWS) for b in batches for i in range(0, b.num_rows, DECODED_ROWS))
        for batch in parts:
            texts = [None if ids is None else pieces.decode(ids) for ids in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["pieces"], pa.array(texts, pa.string())], ["id", "pieces", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, pieces array<int>, text string").withColumnRenamed("id", id_col)


def piece_model(folder: str | None = None) -> str:
    """Path of the piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and the text decoded from it."""
    model = piece_model(tokenizer_dir)
    return decode_pieces(encode_sampled(read_table(spark, folder, "documents"), model), model)
