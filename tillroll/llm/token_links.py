"""Align the tokens of two tokenizers over a corpus.

Where a byte-level BPE and a SentencePiece model cut a text differently,
tokens that share bytes are linked.  How many documents hold a linked pair of
ids tells which token of one vocabulary stands for which of the other.

Counting pairs over all documents is the large part.  A task links a slice of
documents and spills their pair records as runs: parted by the first id,
sorted by pair, and compressed.  A run's pairs and their numbers of documents
then meet the runs of all other slices in a k-way merge with a heap.  Sorted by
the first id, the merged pairs also give the highest count of each id, and the
totals stream back to each slice, where the records wait for them.  So a
pair's documents never travel, and a pair that all documents hold costs one
entry for each slice.

Both tokenizers end a token before a single space between two visible
characters, so each distinct word is encoded and linked only once in a task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.words import slices
from tillroll.settings import ship_code
from tillroll.sources.store import stored_step
from tillroll.sources.tables import read_table

SPACE = "▁"
#: A single space between visible characters.
BORDER = re.compile(r"(?<=\S) (?=\S)")
#: Characters of a long text that are split into words at once, and words whose groups are hashed at once.
PART_CHARS, PART_WORDS = 1 << 20, 1 << 17
#: Characters of distinct words that a task remembers, and that it encodes at once.
KNOWN_CHARS, LEARNED_CHARS = 16 << 20, 1 << 20
#: A pair of ids is one number: the first id times this, plus the second.
SECOND_IDS = 1 << 24
#: Entries that a merge takes from a run at a time, and sorts at a time.
BLOCK, MERGED = 1 << 12, 1 << 18


class Vocabularies:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_bpe: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.first = Tokenizer.from_file(byte_bpe)
        self.first.encode_special_tokens = True
        alphabet = ByteLevel.alphabet()
        spare = iter(sorted(c for c in alphabet if ord(c) > 255))
        value = {chr(b) if chr(b) in alphabet else next(spare): b for b in range(256)}
        self.first_bytes = {i: bytes(value[c] for c in t) for t, i in self.first.get_vocab(with_added_tokens=False).items()}
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", n) for n in names):
            raise ValueError("the model has pieces that span several words")
        self.second_bytes = {i: bytes([int(n[1:-1], 16)]) if self.second.is_byte(i) else n.replace(SPACE, " ").encode()
                             for i, n in enumerate(names)}
        self.bytes = (self.first_bytes, self.second_bytes)
        self.sizes, self.names = [], []
        for value, end in zip(self.bytes, "|;"):
            count = max(value) + 1
            self.sizes.append(np.array([len(value.get(i, b"")) for i in range(count)]))
            #: Each id as it is written within a group, and at the end of its side of the group.
            self.names.append(np.array([[f"{i}{mark}" for i in range(count)] for mark in f",{end}"], object))

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text in both vocabularies; texts begin with the space that stands before a word."""
        first = [e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        # A line feed never merges with what follows, so behind it a text is encoded as it stands.
        second = self.second.encode(["\n" + t for t in texts], num_threads=1)
        return first, [ids[2:] for ids in second]


class Words(dict):
    """Number of every word seen, with its groups and links, which ``learn`` fills in."""

    def __init__(self, vocabularies: Vocabularies):
        self.vocabularies = vocabularies
        self.new: list[str] = []
        self.chars = 0
        self.edged = bytearray()  # whether white space, or nothing, stands at an end of the word
        self.groups: list[bytes] = []
        #: For each word: tokens in both vocabularies, groups, links, and whether the tokens spell it.
        self.facts = np.empty((0, 5), np.int64)
        self.starts, self.links = np.empty(0, np.int64), np.empty(0, np.int64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        self.chars += len(word) + 50
        self.edged.append(not word or word.strip() != word)
        return number

    def numbers(self, text: str, exact: bool) -> np.ndarray:
        """The words of ``text``, split at every space, or if ``exact`` only at those that stand alone."""
        found, start = [], 0
        while start <= len(text):
            border = BORDER.search(text, start + PART_CHARS) if len(text) > start + PART_CHARS else None
            part = text[start : border.start() if border else len(text)]
            split = BORDER.split(part) if exact else part.split(" ")
            found.append(np.fromiter(map(self.__getitem__, split), np.int64, len(split)))
            start = border.end() if border else len(text) + 1
        return np.concatenate(found)

    def learn(self) -> None:
        """Encode and link all new words."""
        size, part, parts = 0, [], []
        for word in self.new:
            part.append(" " + word)
            size += len(word)
            if size > LEARNED_CHARS:
                parts.append(part)
                size, part = 0, []
        for part in [*parts, part]:
            if part:
                self._link(part)
        self.new = []

    def _link(self, words: list[str]) -> None:
        sides, whole = self.vocabularies.encode(words), [w.encode() for w in words]
        spelled = np.ones(len(words), bool)
        for side, value in zip(sides, self.vocabularies.bytes):
            if b"".join(map(value.__getitem__, chain.from_iterable(side))) != b"".join(whole):
                spelled &= [b"".join(map(value.__getitem__, ids)) == w for ids, w in zip(side, whole)]
        for i in np.flatnonzero(~spelled).tolist():
            sides[0][i], sides[1][i] = [], []
        counts = [np.array([len(s) for s in side], np.int64) for side in sides]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, int(c.sum())) for side, c in zip(sides, counts)]
        ends = [np.cumsum(size[i]) for size, i in zip(self.vocabularies.sizes, ids)]
        every = np.sort(np.concatenate(ends), kind="stable")
        again = np.diff(every, prepend=0) == 0
        common, every = every[again], every[~again]
        # Between two neighbouring ends of either side lies exactly one linked pair.
        links = ids[0][np.searchsorted(ends[0], every)] * SECOND_IDS + ids[1][np.searchsorted(ends[1], every)]
        borders = [np.concatenate([[0], np.cumsum(c)]) for c in counts]
        last = np.where(counts[0] > 0, np.concatenate([[0], ends[0]])[borders[0][1:]], 0)
        last = np.maximum.accumulate(last)
        within = [np.diff(np.searchsorted(x, last, "right"), prepend=0) for x in (common, every)]

        # Spell the groups: first ids, a bar, second ids, a semicolon.
        group = [np.searchsorted(common, e) for e in ends]
        names = [name[(np.diff(g, append=-1) != 0).astype(int), i] for name, g, i in zip(self.vocabularies.names, group, ids)]
        order = np.argsort(np.concatenate([group[0] * 2, group[1] * 2 + 1]), kind="stable")
        names = np.concatenate(names)[order].tolist()
        cuts = borders[0] + borders[1]
        self.groups += ["".join(names[a:b])[:-1].encode() for a, b in zip(cuts, cuts[1:])]
        self.facts = np.concatenate([self.facts, np.stack([*counts, *within, spelled], axis=1)])
        self.starts = np.concatenate([self.starts, np.cumsum(within[1]) - within[1] + len(self.links)])
        self.links = np.concatenate([self.links, links])

    def digest(self, numbers: np.ndarray) -> str:
        """Hash of all groups of a text."""
        out = hashlib.sha256()
        for i in range(0, len(numbers), PART_WORDS):
            out.update(b";" * (i > 0) + b";".join(map(self.groups.__getitem__, numbers[i : i + PART_WORDS].tolist())))
        return out.hexdigest()

    def records(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair, text and number of links of every pair that a text holds, sorted by pair and text."""
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        word = np.concatenate([np.empty(0, np.int64), *texts])
        both, times = np.unique(owner * len(self) + word, return_counts=True)
        owner, word = np.divmod(both, max(len(self), 1))
        sizes = self.facts[word, 3]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(self.starts[word], sizes)
        pairs, pair = np.unique(self.links[place], return_inverse=True)
        key = pair * len(texts) + np.repeat(owner, sizes)
        order = np.argsort(key, kind="stable")
        key, times = key[order], np.repeat(times, sizes)[order]
        firsts = np.flatnonzero(np.diff(key, prepend=-1))
        pair, owner = np.divmod(key[firsts], max(len(texts), 1))
        return pairs[pair], owner, np.add.reduceat(times, firsts) if len(firsts) else times


class Run(NamedTuple):
    """Sorted pairs, and for each the number of documents."""

    pairs: np.ndarray
    counts: np.ndarray


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def merge_runs(runs: Sequence[Run]) -> Run:
    """All pairs of ``runs`` once, with the sum of their counts.

    A heap tells which run goes on with the smallest pair.  Its next block
    joins those that wait; once they are many, all below the heap's smallest
    pair are final.
    """
    heap = [(int(r.pairs[0]), i, 0) for i, r in enumerate(runs) if len(r.pairs)]
    heapify(heap)
    waiting, size, done = [Run(np.empty(0, np.int64), np.empty(0, np.int64))], 0, []
    while heap:
        _, i, start = heappop(heap)
        block = Run(*(x[start : start + BLOCK] for x in runs[i]))
        waiting.append(block)
        size += len(block.pairs)
        if start + BLOCK < len(runs[i].pairs):
            heappush(heap, (int(runs[i].pairs[start + BLOCK]), i, start + BLOCK))
        if size >= MERGED or not heap:
            pairs, counts = (np.concatenate(x) for x in zip(*waiting))
            order = np.argsort(pairs, kind="stable")
            firsts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
            pairs, counts = pairs[order][firsts], np.add.reduceat(counts[order], firsts)
            final = np.searchsorted(pairs, heap[0][0]) if heap else len(pairs)
            done.append(Run(pairs[:final], counts[:final]))
            waiting, size = [Run(pairs[final:], counts[final:])], 0
    return Run(*(np.concatenate(x) for x in zip(*done))) if done else waiting[0]


def _link_rows(byte_bpe: str, pieces: str, parts: int, fields: list[str]):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = Vocabularies(SparkFiles.get(byte_bpe), SparkFiles.get(pieces))
        words, number = Words(vocabularies), TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            if words.chars > KNOWN_CHARS:
                words = Words(vocabularies)
            texts = [t.as_py() or "" for t in batch["text"]]
            found = [words.numbers(t, exact=False) if t else np.empty(0, np.int64) for t in texts]
            edged = np.array(words.edged, bool)
            found = [words.numbers(t, exact=True) if edged[f].any() else f for t, f in zip(texts, found)]
            words.learn()
            found = [f if words.facts[f, 4].all() else f[:0] for f in found]
            facts = np.array([words.facts[f, :4].sum(axis=0) for f in found]).reshape(-1, 4)
            digests = [words.digest(f) if len(f) else "" for f in found]
            count = batch.num_rows
            columns = {"slice": pa.array([number] * count, pa.int64()), "id": batch["id"], "doc": pa.array(range(count), pa.int32()),
                       "groups_sha256": pa.array(digests, pa.string())}
            columns |= {n: pa.array(facts[:, i]) for i, n in enumerate(("n_a", "n_b", "n_groups", "n_links"))}
            yield _filled(columns, fields, batch["id"].type)

            pairs, owners, times = words.records(found)
            part = pairs // SECOND_IDS % parts
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows = {n: [] for n in ("slice", "part", "pairs", "counts", "owners", "times")}
            for i in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[i] : cuts[i + 1]]
                firsts = np.flatnonzero(np.diff(pairs[own], prepend=-1))
                spill = (pairs[own][firsts], np.diff(firsts, append=len(own)).astype(np.int32), owners[own].astype(np.int32), times[own].astype(np.int32))
                for name, value in zip(rows, (number, i, *map(packed, spill))):
                    rows[name].append(value)
            kinds = (pa.int64(), pa.int32(), *[pa.binary()] * 4)
            yield _filled({n: pa.array(v, k) for (n, v), k in zip(rows.items(), kinds)}, fields, batch["id"].type)
            number += 1

    return link


#: Columns of linked slices: those of a document, and those of a run.
_KINDS = {"slice": pa.int64(), "id": None, "doc": pa.int32(), "groups_sha256": pa.string(), "n_a": pa.int64(), "n_b": pa.int64(),
          "n_groups": pa.int64(), "n_links": pa.int64(), "part": pa.int32(), "pairs": pa.binary(), "counts": pa.binary(),
          "owners": pa.binary(), "times": pa.binary()}


def _filled(columns: dict[str, pa.Array], fields: list[str], id_kind: pa.DataType) -> pa.RecordBatch:
    """A batch with all ``fields``; those without a column are NULL."""
    size = len(columns["slice"])
    return pa.RecordBatch.from_arrays([columns[n] if n in columns else pa.nulls(size, _KINDS[n] or id_kind) for n in fields], fields)


def _count_pairs(runs: pa.Table) -> pa.Table:
    """For every run of a part: documents of each of its pairs in all runs, and whether its first id has no more frequent pair."""
    own = [Run(unpacked(p, np.int64), unpacked(c, np.int32)) for p, c in zip(runs["pairs"].to_pylist(), runs["counts"].to_pylist())]
    merged = merge_runs(own)
    ids = merged.pairs // SECOND_IDS
    firsts = np.flatnonzero(np.diff(ids, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(merged.counts, firsts), np.diff(firsts, append=len(ids)))
    best = merged.counts == highest
    places = [np.searchsorted(merged.pairs, r.pairs) for r in own]
    return pa.table({"slice": runs["slice"], "part": runs["part"],
                     "totals": pa.array([packed(merged.counts[p].astype(np.int64)) for p in places], pa.binary()),
                     "best": pa.array([packed(best[p]) for p in places], pa.binary())})


def _add_up(records: pa.Table, totals: pa.Table) -> pa.Table:
    """Sums of a slice's documents over their linked pairs."""
    found = {t["part"]: t for t in totals.to_pylist()}
    rows = records.to_pylist()
    owners = [unpacked(r["owners"], np.int32) for r in rows]
    sums = np.zeros((1 + max((int(o.max()) for o in owners), default=-1), 2), np.int64)
    for row, owner in zip(rows, owners):
        pair = np.repeat(np.arange(len(counts := unpacked(row["counts"], np.int32))), counts)
        times, own = unpacked(row["times"], np.int32).astype(np.int64), found[row["part"]]
        np.add.at(sums[:, 0], owner, times * unpacked(own["best"], np.bool_)[pair])
        np.add.at(sums[:, 1], owner, times * unpacked(own["totals"], np.int64)[pair])
    return pa.table({"slice": pa.array([r["slice"] for r in rows[:1]] * len(sums), pa.int64()), "doc": pa.array(range(len(sums)), pa.int32()),
                     "n_best": sums[:, 0], "count_sum": sums[:, 1]})


def link_tokens(docs: DataFrame, byte_bpe: str, pieces: str, id_col: str = "doc_id", text_col: str = "text",
                parts: int | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    ``byte_bpe`` is the file of a byte-level BPE tokenizer, ``pieces`` that
    of a SentencePiece model.  Both encode a space and the text, without
    special tokens.  Tokens are linked if they share bytes; byte positions
    where tokens of both end cut them into groups.

    Returns one row per input row: ``id_col``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids stands in
    as many documents as any pair of its first id), ``count_sum`` (the
    documents that hold a link's pair, summed over all links) and
    ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2``).  Rows with equal
    ids count as documents of their own.  Texts that are NULL or empty, or
    that either tokenizer changes, have no tokens: zeros and an empty hash.

    ``parts`` is the number of parts in which pairs are counted, each in one
    task; by default four for each shuffle partition.
    """
    spark = docs.sparkSession
    ship_code(spark)
    names = []
    for path in (byte_bpe, pieces):
        spark.sparkContext.addFile(path)
        names.append(path.rstrip("/").rsplit("/", 1)[-1])
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"slice long, id {kind}, doc int, groups_sha256 string, n_a long, n_b long, n_groups long, n_links long, "
              "part int, pairs binary, counts binary, owners binary, times binary")
    linked = stored_step(rows.mapInArrow(_link_rows(*names, parts, list(_KINDS)), schema), "token-links")
    runs = linked.where("part is not null")
    totals = runs.select("slice", "part", "pairs", "counts").groupBy("part").applyInArrow(
        _count_pairs, "slice long, part int, totals binary, best binary")
    sums = runs.select("slice", "part", "counts", "owners", "times").groupBy("slice").cogroup(totals.groupBy("slice")).applyInArrow(
        _add_up, "slice long, doc int, n_best long, count_sum long")
    return linked.where("part is null").join(sums, ["slice", "doc"], "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def run_token_links(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Correspondence of byte-level and SentencePiece tokens in every document."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return link_tokens(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
