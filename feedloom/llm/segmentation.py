"""Sampled SentencePiece segmentations without replacement, and decoding of piece ids.

A text has very many segmentations into vocabulary pieces.  Each gets a probability from the
pieces it uses, and a Gumbel variable added to its logarithm; the k largest sums are k distinct
samples.  They are found without listing the rest: a tree of partial segmentations is
searched from the best node on, where a node's value is the largest below it, and the values
of its children are drawn so that their largest equals its own.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import slices

SAMPLES = 2
SPACE = chr(0x2581)
_SLOT_BITS = 19
# Lattice edges a task remembers before it starts anew, at about 20 bytes each.
_REMEMBERED = 2_000_000
# Characters of new words added to a lattice at once; temporary arrays take about 200 times this.
_ADDED = 200_000
# Words of several texts that are drawn together; temporary arrays take about 1 KB for each.
_DRAWN = 20_000
# How far a path's log-probability falls before its alternatives are looked at only if they may matter.
_NEAR = 30
# Values drawn beside one another mostly differ by more than exp(-_CLOSE), and always by more than
# exp(-_TIE), as they are doubles of ordinary size.
_CLOSE, _TIE = 14, 100
# Piece ids decoded at once.
_DECODED = 1_000_000


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> tuple:
    """The model's processor and the bytes that each of its pieces stands for."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    out = [b""] * pieces.get_piece_size()
    for i in range(len(out)):
        if pieces.is_byte(i):
            out[i] = bytes([int(pieces.id_to_piece(i)[3:5], 16)])
        elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
            out[i] = pieces.id_to_piece(i).replace(SPACE, " ").encode()
    return pieces, out


class Vocabulary:
    """Pieces of a model with a weight each, as a tree of their characters."""

    def __init__(self, model: bytes) -> None:
        pieces, data = _pieces(model)
        ids = {pieces.id_to_piece(i): i for i, x in enumerate(data) if x and not pieces.is_byte(i)}
        self.bytes = np.full(256, pieces.unk_id(), np.int32)  # piece of each byte
        for i in range(len(data)):
            if pieces.is_byte(i):
                self.bytes[data[i][0]] = i
        # Merged pieces are listed by falling frequency, which is about inverse to the rank.
        size = len(data)
        self.lowest = -math.log(10 + size)
        # Every start of a piece is a node; the empty one is node 0.
        nodes = {p[:n]: 0 for p in ids for n in range(len(p) + 1)}
        nodes = {p: n for n, p in enumerate(sorted(nodes))}
        self.piece, self.weight = np.full(len(nodes), -1, np.int32), np.zeros(len(nodes))
        for p, i in ids.items():
            self.piece[nodes[p]] = i
            self.weight[nodes[p]] = -math.log(10 + min(size, max(0, -pieces.get_score(i))))
        steps = sorted((nodes[p[:-1]] << 21 | ord(p[-1]), n) for p, n in nodes.items() if p)
        self.steps, self.nodes = (np.array(x, np.int64) for x in zip(*steps, strict=True))
        # Most steps are found by a hash; only one that shares its slot is searched for.
        slot, shared = np.unique(self._slot(self.steps), return_inverse=True)
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.slots[slot[shared]] = np.arange(len(self.steps))
        self.shared = np.zeros(1 << _SLOT_BITS, bool)
        self.shared[slot[np.bincount(shared) > 1]] = True
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ids)
        self.apart = apart
        self.units = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+")

    def words(self, text: str) -> list[str]:
        if self.apart and text and text[0] != " " and "  " not in text and SPACE not in text:
            return (SPACE + text.replace(" ", f" {SPACE}")).split(" ")  # the same units, found faster
        return self.units.findall(SPACE + text.replace(" ", SPACE)) if text else []

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return (key * 0x1E3779B97F4A7C15) >> (63 - _SLOT_BITS) & (1 << _SLOT_BITS) - 1

    def _step(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``key``, a node and a character each, lead on, and to which nodes."""
        slot = self._slot(key)
        step = self.slots[slot]
        hit = self.steps[step] == key
        missed = np.flatnonzero(self.shared[slot] & ~hit)
        step[missed] = np.minimum(np.searchsorted(self.steps, key[missed]), len(self.steps) - 1)
        hit[missed] = self.steps[step[missed]] == key[missed]
        return hit, self.nodes[step[hit]]

    def edges(self, codes: np.ndarray, at: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces found from each place ``at`` on, with ``left`` characters to its word's end.

        Returns how many each place has, then the length, piece and weight of each, by place and length.
        A character outside the vocabulary comes last at its place, as a negative number.
        """
        row, node, length, found = np.arange(len(at)), np.zeros(len(at), np.int64), 0, []
        many, alone = np.zeros(len(at), np.int64), np.ones(len(at), bool)
        while len(row):
            hit, node = self._step(node << 21 | codes[at[row] + length])
            row, length = row[hit], length + 1
            whole = self.piece[node] >= 0
            rows = row[whole]
            found.append((rows, many[rows], length, self.piece[node[whole]], self.weight[node[whole]]))
            many[rows] += 1
            if length == 1:
                alone[rows] = False
            more = left[row] > length
            row, node = row[more], node[more]
        rows = np.flatnonzero(alone)
        code = codes[at[rows]]
        size = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        found.append((rows, many[rows], 1, -1 - code, self.lowest * size))
        many[rows] += 1
        ends = np.cumsum(many)
        lengths, pieces, weights = np.empty(ends[-1], np.int64), np.empty(ends[-1], np.int32), np.empty(ends[-1])
        for rows, turn, length, piece, weight in found:
            edge = ends[rows] - many[rows] + turn
            lengths[edge], pieces[edge], weights[edge] = length, piece, weight
        return many, lengths, pieces, weights


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    """The model's vocabulary, kept for a worker's next task."""
    return Vocabulary(model)


class Lattice:
    """Edges from each place in a word to where a piece may end, with their probabilities."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)  # words in the order they came
        self.first = np.zeros(0, np.int64)  # state at each word's start
        # Where each state's edges begin, then each edge's piece, next state and chance.
        self.arrays = np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0)

    def _new(self, words: list[str], state: int, edge: int) -> tuple[np.ndarray, ...]:
        """States of new words, one for each character; an edge's chance is that of all paths behind it.

        States are ordered by what is left of their words, so that all words are worked on together,
        from their ends to their beginnings.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        size = np.array([len(w) for w in words])
        ends = np.cumsum(size)
        left = np.repeat(ends, size) - np.arange(len(codes))
        at = np.argsort(left.astype(np.min_scalar_type(size.max())), kind="stable")
        row = np.empty(len(at), np.int64)
        row[at] = np.arange(len(at))
        self.first = np.concatenate([self.first, row[ends - size] + state])
        left = left[at]
        many, length, piece, weight = self.vocabulary.edges(codes, at, left)
        last = length == np.repeat(left, many)
        behind = row[np.where(last, 0, np.repeat(at, many) + length)]
        behind[last] = len(at)
        # Logarithm of the summed weight of all paths from each state to its word's end, and a last 0.
        total, chance = np.zeros(len(at) + 1), weight
        edges, rows = np.concatenate([[0], np.cumsum(many)]), np.concatenate([[0], np.cumsum(np.bincount(left)[1:])])
        for low, high in pairwise(rows.tolist()):
            a, b = edges[low], edges[high]
            value, first, each = weight[a:b] + total[behind[a:b]], edges[low:high] - a, many[low:high]
            top = value[first]
            total[low:high] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, each)), first))
            chance[a:b] = value - np.repeat(total[low:high], each)
        return edge + edges[1:], piece, np.where(last, -1, behind + state), chance

    def add(self, words: list[str]) -> None:
        """Add words that aren't in the lattice yet."""
        parts, at = [self.arrays], 0
        state, edge = len(self.arrays[0]) - 1, len(self.arrays[1])
        ends = np.cumsum([len(w) for w in words])
        while at < len(words):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _ADDED, "right")))
            parts.append(self._new(words[at:to], state, edge))
            state, edge, at = state + len(parts[-1][0]), edge + len(parts[-1][1]), to
        self.arrays = tuple(np.concatenate(x) for x in zip(*parts, strict=True))


class Sampler:
    """Draws segmentations of one text after another over a shared lattice."""

    def __init__(self, model: bytes) -> None:
        self.lattice = Lattice(_vocabulary(model))

    def prepare(self, texts: list[str]) -> list[np.ndarray]:
        """State at the start of each word of each text; they hold until the next call."""
        if len(self.lattice.arrays[1]) > _REMEMBERED:
            self.lattice.clear()
        words, numbers = [self.lattice.vocabulary.words(t) for t in texts], self.lattice.numbers
        known = len(numbers)
        found = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64)
        if len(numbers) > known:
            self.lattice.add(list(islice(numbers, known, None)))
        return np.split(self.lattice.first[found], np.cumsum([len(w) for w in words])[:-1])

    def _walk(self, draws: list[np.random.Generator], ahead: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Best path on from each state ahead in each text to its word's end, and what was drawn on the way.

        All words of all texts take each step together.  Returns where each word's path begins,
        then for each place on the paths its state, the chosen edge, the largest drawn value and
        where the drawn values of its edges begin; last, all drawn values and the least distance of
        two of them, as a negative logarithm.
        """
        edge_at, _, after, chance = self.lattice.arrays
        state, steps, seen = np.concatenate(ahead), [], 0
        word, texts = np.arange(len(state)), np.cumsum([0] + [len(a) for a in ahead])
        length, tie = np.zeros(len(state), np.int64), _CLOSE
        while len(state):
            low, many = edge_at[state], edge_at[state + 1] - edge_at[state]
            ends = np.concatenate([[0], np.cumsum(many)])
            edge = np.arange(ends[-1]) + np.repeat(low - ends[:-1], many)
            sizes = np.diff(ends[np.searchsorted(word, texts)]).tolist()
            drawn = np.concatenate([d.standard_exponential(n) for d, n in zip(draws, sizes, strict=True) if n])
            drawn = chance[edge] - np.log(drawn, out=drawn)
            top = np.maximum.reduceat(drawn, ends[:-1])
            best = drawn >= np.repeat(top - math.exp(-_CLOSE), many)
            if np.count_nonzero(best) > len(state):
                best, tie = drawn == np.repeat(top, many), _TIE
            chosen = edge[best]
            steps.append((word, state, chosen, top, ends[:-1] + seen, drawn))
            length[word] += 1
            seen += len(drawn)
            state = after[chosen]
            more = np.flatnonzero(state >= 0)
            word, state = word[more], state[more]
        first = np.concatenate([[0], np.cumsum(length)])
        places = [np.empty(first[-1], x.dtype) for x in steps[0][1:5]]
        for n, (word, *values, _) in enumerate(steps):
            at = first[word] + n
            for all_places, x in zip(places, values, strict=True):
                all_places[at] = x
        return first, *places, np.concatenate([step[-1] for step in steps]), tie

    def _others(
        self, values: list[float], sums: list[np.ndarray], k: int, cuts: np.ndarray, places: list[np.ndarray], drawn: np.ndarray, tie: float
    ) -> Iterator[list[tuple[int, int, float]]]:
        """Place, edge and largest value below for the best edges that each text's path didn't take.

        There are at least ``k`` + 1 of them if the path has as many.  Its sums fall from place to
        place, and the values below with them, so most of a long path needn't be looked at: an
        edge loses its place's distance from the text's value, less at most ``tie``.
        """
        edge_at, (state, chosen, top, at) = self.lattice.arrays[0], places
        behind = np.concatenate([x[:-1] for x in sums])
        fall, near = np.repeat(values, np.diff(cuts)) - behind, behind >= -_NEAR
        while True:
            rows = np.flatnonzero(near)
            low = edge_at[state[rows]]
            many = edge_at[state[rows] + 1] - low
            ends = np.cumsum(many)
            turn = np.arange(many.sum()) - np.repeat(ends - many, many)
            place, edge, own = np.repeat(rows, many), np.repeat(low, many) + turn, drawn[np.repeat(at[rows], many) + turn]
            other = np.flatnonzero(edge != chosen[place])
            place, edge, own = place[other], edge[other], own[other]
            with np.errstate(divide="ignore"):
                gap = fall[place] - own + np.log1p(-np.exp(own - top[place]))
            best, bars = [], []
            for a, b in pairwise(np.searchsorted(place, cuts).tolist()):
                # The smaller the gap, the larger the value below.
                best.append(np.argpartition(gap[a:b], k)[: k + 1] + a if b - a > k else np.arange(a, b))
                bars.append(gap[best[-1]].max() if b - a > k else math.inf)
            far = np.minimum.reduceat(np.where(near, math.inf, fall - top), cuts[:-1])
            if ((far == math.inf) | (far - tie > bars)).all():
                break
            near[:] = True
        for value, b in zip(values, best, strict=True):
            below = value - np.maximum(0, gap[b]) - np.log1p(np.exp(-np.abs(gap[b])))
            yield list(zip(place[b].tolist(), edge[b].tolist(), below.tolist(), strict=True))

    def sample_all(self, draws: list[np.random.Generator], texts: list[np.ndarray], k: int) -> list[list[tuple]]:
        """What ``sample`` returns for each of ``texts``, given by its states; each has its own draws."""
        _, _, after, chance = self.lattice.arrays
        heaps = [[(-d.gumbel(), 0, (np.zeros(0, np.int64),), 0.0, states)] for d, states in zip(draws, texts, strict=True)]
        found, ties = [[] for _ in texts], count(1)
        while True:
            nodes = []
            for heap, done, draw in zip(heaps, found, draws, strict=True):
                while heap and len(done) < k:
                    node = heapq.heappop(heap)
                    if len(node[-1]):
                        nodes.append((heap, done, draw, node))
                        break
                    done.append(node[2:4])
            if not nodes:
                break
            first, *places, drawn, tie = self._walk([draw for _, _, draw, _ in nodes], [node[-1] for *_, node in nodes])
            words = np.cumsum([0] + [len(node[-1]) for *_, node in nodes])
            cuts, chosen = first[words], places[1]
            bounds, gains = list(pairwise(cuts.tolist())), chance[chosen]
            sums = [node[3] + np.concatenate([[0.0], np.cumsum(gains[a:b])]) for (*_, node), (a, b) in zip(nodes, bounds, strict=True)]
            others = self._others([-node[0] for *_, node in nodes], sums, k, cuts, places, drawn, tie)
            for (heap, done, _, node), (a, b), word, own, best in zip(nodes, bounds, words.tolist(), sums, others, strict=False):
                _, _, edges, _, ahead = node
                for p, edge, below in best:
                    rest = ahead[np.searchsorted(first, p, "right") - word :]
                    if after[edge] >= 0:
                        rest = np.concatenate([after[edge : edge + 1], rest])
                    heapq.heappush(heap, (-below, next(ties), (*edges, chosen[a:p], np.array([edge])), own[p - a] + chance[edge], rest))
                done.append(((*edges, chosen[a:b]), own[-1]))
        bars = [-heap[0][0] if heap else -math.inf for heap in heaps]  # the next sample's value
        return [
            [(np.concatenate(edges), total, _log_inclusion(total - bar)) for edges, total in done]
            for done, bar in zip(found, bars, strict=True)
        ]

    def sample(self, draw: np.random.Generator, states: np.ndarray, k: int) -> list[tuple[np.ndarray, float, float]]:
        """Edges, log-probability and log-probability of inclusion of ``k`` distinct segmentations."""
        return self.sample_all([draw], [states], k)[0]

    def ids(self, paths: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of paths of edges, with bytes for characters outside the vocabulary, and each path's bounds."""
        pieces = self.lattice.arrays[1][np.concatenate(paths)]
        unknown = pieces < 0
        codes = -1 - pieces[unknown]
        size = np.ones(len(pieces), np.int64)
        size[unknown] += (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        bounds = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0] + [len(p) for p in paths])]
        pieces = np.repeat(pieces, size)
        data = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
        pieces[pieces < 0] = self.lattice.vocabulary.bytes[np.frombuffer(data, np.uint8)]
        return pieces, bounds


def _log_inclusion(x: float) -> float:
    """Logarithm of the chance that a Gumbel variable shifted by ``x`` exceeds 0."""
    if x > 30:
        return 0.0
    return x if x < -30 else math.log(-math.expm1(-math.exp(x)))


def _encode(model: bytes, k: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(model)
        for batch in slices(batches):
            keys = batch.column("doc_id").to_pylist()
            texts = sampler.prepare([t or "" for t in batch.column("text").to_pylist()])
            words, at = np.cumsum([len(t) for t in texts]), 0
            rows, paths = [], []
            while at < len(keys):
                to = max(at + 1, int(np.searchsorted(words, (words[at - 1] if at else 0) + _DRAWN, "right")))
                draws = [np.random.default_rng([seed, key & (2**64 - 1)]) for key in keys[at:to]]
                for key, samples in zip(keys[at:to], sampler.sample_all(draws, texts[at:to], k), strict=True):
                    for rank, (edges, total, inclusion) in enumerate(samples, 1):
                        rows.append((key, rank, total, inclusion))
                        paths.append(edges)
                at = to
            pieces, bounds = sampler.ids(paths)
            ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(pieces))
            key, rank, total, inclusion = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), pa.array(rank, pa.int32()), pa.array(total), pa.array(inclusion), ids],
                ["doc_id", "sample", "log_probability", "log_inclusion", "ids"],
            )

    return run


def sample_segmentations(docs: DataFrame, model_file: str, k: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Draw ``k`` distinct segmentations of every whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns a row for each sample: ``doc_id``,
    ``sample`` from 1, ``log_probability``, ``log_inclusion`` (of being among the ``k``, given the next
    best value) and ``ids``.  A text with fewer segmentations gives fewer rows; a null or empty
    one gives a single row without ids.  Draws depend on ``seed`` and ``doc_id`` alone, so a task
    that runs again returns the same.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _encode(model, k, seed), "doc_id long, sample int, log_probability double, log_inclusion double, ids array<int>"
    )


def _short(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``_DECODED`` ids, or one longer list."""
    ends, at = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False)), 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _DECODED, "right")))
        # A copy, as a part of a batch would still hold all of its ids.
        yield batch.take(pa.array(range(at, to), pa.int64()))
        at = to


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, which the piece ids in ``ids`` stand for; null ids give a null text."""
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(_pieces(model)[1], pa.binary())
        for batch in chain.from_iterable(map(_short, batches)):
            ids = batch.column("ids")
            parts = pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values))
            texts = pc.if_else(ids.is_valid(), pc.binary_join(parts, b""), None).to_pylist()
            # The first space is the one that encoding puts before every text.
            texts = [x if x is None else x.removeprefix(b" ").decode(errors="replace") for x in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    encoded = encoded.drop("text")
    return encoded.mapInArrow(run, encoded.withColumn("text", F.lit("").cast("string")).schema)


def segmentation_samples(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Sampled segmentations of ``documents`` in ``folder``, each decoded again.

    Hashes stand for the piece ids and for the text that they decode to.  The model defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = decode_pieces(sample_segmentations(spark.read.parquet(f"{folder}/documents.parquet"), file), file)
    return samples.select(
        "doc_id", "sample", F.size("ids").alias("n_pieces"), "log_probability", "log_inclusion",
        F.xxhash64("ids").alias("ids_hash"), F.xxhash64("text").alias("text_hash"),
    )
