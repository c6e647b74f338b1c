"""Sampling subword segmentations with a SentencePiece vocabulary, and decoding them.

A text's segmentations are the paths of a lattice whose edges are vocabulary pieces.
:func:`sample_segmentations` draws the ``samples`` best of all paths by their
log-probability plus Gumbel noise, which is sampling without replacement: the results are
distinct, and each comes with the probability with which it was to be included.

The search is A* over sets of paths. Backward sums over the lattice turn piece weights
into conditional probabilities, so the probability of any set "this beginning, then not
one of these pieces" is known exactly, and with it the distribution of the set's best
perturbed value. The set with the highest value is taken from the queue, its best path is
drawn, and what remains of it is divided by the place where a path first differs from
the one drawn.

Pieces never cross a new word, so the lattice is built once for each distinct word of a
block of texts. All steps are vector operations over the whole block. Random numbers are
hashes of the row's key, so a row's results depend on nothing but its key and its text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_buffers import SegmentHash, mixed, text_blocks

SAMPLES = 2
SEED = 42
BLOCK_BYTES = 1 << 19


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each (start, count), one after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class Vocabulary:
    """The pieces of a SentencePiece model as arrays.

    A unigram model's scores are log-probabilities. The scores of a BPE model are merge
    ranks; its pieces get the probabilities of Zipf's law at those ranks.
    """

    def __init__(self, path: str):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
        scores = np.array([sp.get_score(i) for i in ids])
        if np.array_equal(scores, np.round(scores)):
            shares = 1 / (2.7 - scores)
            scores = np.log(shares / shares.sum())
        self.bytes_of = [b""] * len(sp)
        self.byte_ids = np.full(256, sp.unk_id(), np.int64)
        for i in range(len(sp)):
            if sp.is_byte(i):
                code = int(sp.id_to_piece(i)[3:5], 16)
                self.byte_ids[code], self.bytes_of[i] = i, bytes([code])
        for i in ids:
            self.bytes_of[i] = sp.id_to_piece(i).replace("▁", " ").encode()
        self.bytes_of[sp.unk_id()] = " ⁇ ".encode()
        #: By length: the first piece for each value of the leading hash bits; the sorted hashes, ids and weights.
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        lengths = np.array([len(self.bytes_of[i]) for i in ids])
        for length in np.unique(lengths[lengths > 0]).tolist()[::-1]:
            own = np.flatnonzero(lengths == length)
            joined = np.frombuffer(b"".join(self.bytes_of[ids[k]] for k in own), np.uint8)
            starts = np.arange(len(own)) * length
            hashes = SegmentHash(joined).from_starts(starts)(starts + length)
            order = np.argsort(hashes)
            hashes = hashes[order]
            slots = np.full(1 << 18, -1, np.int32)
            slots[(hashes >> np.uint64(46))[::-1]] = np.arange(len(own), dtype=np.int32)[::-1]
            self.by_length[length] = slots, hashes, np.array(ids)[own][order], scores[own][order]
        self.least = float(scores.min()) if len(scores) else 0.0
        self.flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.sizes = np.array([len(x) for x in self.bytes_of])
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def normalized(self, texts: list[str]) -> list[bytes]:
        return [x.replace("▁", " ").encode() for x in self.processor.normalize(texts)]

    def decode(self, pieces: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of runs of piece ids, without the space put before each text."""
        data = self.flat[_ranges(self.offsets[pieces], self.sizes[pieces])].tobytes()
        ends = np.r_[0, np.cumsum(self.sizes[pieces])][np.r_[0, np.cumsum(counts)]].tolist()
        return [data[a + (data[a : a + 1] == b" ") : b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _other_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, model: np.ndarray) -> np.ndarray:
    """The words whose bytes are not those of their ``model``. Words follow each other without a gap."""
    sizes = ends - starts
    differs = sizes != sizes[model]
    away = np.where(differs, 0, starts[model] - starts)
    place = np.repeat(away.astype(np.int32), sizes)
    place += np.arange(len(data), dtype=np.int32)
    unequal = np.flatnonzero(data != data[place])
    differs[np.searchsorted(starts, unequal, "right") - 1] = True
    return np.flatnonzero(differs)


class Lattice:
    """All segmentations of the words of a block of normalised texts.

    ``root`` is the first node of each word's lattice and ``texts`` the range of words of
    each text. Edges of a node follow each other; ``chance`` is an edge's probability
    given its node, ``upto`` the sum of the node's chances up to the edge. An edge
    to node -1 ends the word.
    """

    def __init__(self, words: Vocabulary, texts: list[bytes]):
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)
        n = len(data)
        space, line = data == 32, data == 10
        first = np.zeros(n + 1, bool)
        first[:n] = line
        first[1:n] |= line[: n - 1] | (space[1:] & ~space[:-1])
        first[bounds] = True
        starts = np.flatnonzero(first[:n])
        ends = np.r_[starts[1:], n]
        self.texts = np.searchsorted(starts, bounds)
        hashes = SegmentHash(data)
        _, example, kind = np.unique(hashes.of(starts, ends), return_index=True, return_inverse=True)
        other = _other_bytes(data, starts, ends, example[kind])
        if len(other):  # different words with one hash: each of them counts as a word of its own
            kind[other] = len(example) + np.arange(len(other))
            example = np.r_[example, other]
        self._build(words, data, hashes, starts[example], ends[example])
        self.root = self._first_nodes[kind]

    def _build(self, words: Vocabulary, data: np.ndarray, hashes: SegmentHash, starts: np.ndarray, ends: np.ndarray) -> None:
        sizes = ends - starts
        place = _ranges(starts, sizes)
        end = np.repeat(ends, sizes)
        letter = (data & 0xC0) != 0x80
        begins = letter[place]
        place, end = place[begins], end[begins]
        left = end - place
        order = np.argsort(left.astype(np.uint16) if len(left) and left.max() < 1 << 16 else left, kind="stable")
        place, end = place[order], end[order]
        node_at = np.full(len(data) + 1, -1, np.int64)
        node_at[place] = np.arange(len(place))
        self._first_nodes = node_at[starts]
        sources, targets, pieces, weights, codes = [], [], [], [], []
        covered = np.zeros(len(place), bool)
        letter = np.r_[letter, True]
        width = np.ones(len(place), np.int64)
        for step in (1, 2, 3):
            width += (width == step) & ~letter[np.minimum(place + step, len(data))]
        left = end - place
        upto = hashes.from_starts(place)
        for length, (slots, known, ids, scores) in words.by_length.items():
            long = int(np.searchsorted(left, length))
            found = upto(place[long:] + length, slice(long, None))
            at = slots[found >> np.uint64(46)]
            fits = np.flatnonzero(at >= 0)
            found, at = found[fits], at[fits]
            other = np.flatnonzero(known[at] < found)  # a slot's first piece has the least hash
            at[other] = np.minimum(np.searchsorted(known, found[other]), len(known) - 1)
            hit = known[at] == found
            fits, at = fits[hit] + long, at[hit]
            covered[fits[width[fits] == length]] = True
            sources.append(fits)
            targets.append(place[fits] + length)
            pieces.append(ids[at])
            weights.append(scores[at])
        bare = np.flatnonzero(~covered)  # characters that are no piece are spelled out in bytes
        sources.append(bare)
        targets.append(place[bare] + width[bare])
        pieces.append(-1 - place[bare])
        weights.append(words.least * width[bare])
        source, target, piece, weight = map(np.concatenate, (sources, targets, pieces, weights))
        order = np.argsort(source, kind="stable")
        source, target, self.piece, weight = source[order], target[order], piece[order], weight[order]
        self.target = np.where(target == end[source], -1, node_at[np.minimum(target, len(data))])
        self.first = np.r_[0, np.cumsum(np.bincount(source, minlength=len(place)))]
        self.bytes, self.byte_ids = data, words.byte_ids
        self.width = np.where(self.piece < 0, width[source], 1)
        total = np.zeros(len(place) + 1)  # log of the summed weights from a node to its word's end; 0 at the end
        for a, b in zip(*(x.tolist() for x in (np.flatnonzero(np.r_[True, left[1:] != left[:-1]]), np.r_[np.flatnonzero(left[1:] != left[:-1]) + 1, len(left)])) if len(left) else ((), ())):
            lo, hi = self.first[a], self.first[b]
            values = weight[lo:hi] + total[self.target[lo:hi]]
            cuts = self.first[a:b] - lo
            most = np.maximum.reduceat(values, cuts)
            total[a:b] = most + np.log(np.add.reduceat(np.exp(values - most[source[lo:hi] - a]), cuts))
        self.chance = np.exp(weight + total[self.target] - total[source])
        sums = np.cumsum(self.chance)
        self.source, self.options = source, np.diff(self.first)
        self.upto = sums - np.r_[0.0, sums][self.first[source]]

    def paths(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each start node a path to its word's end, drawn by the conditional chances:
        the edges of all paths in turn, and the number of edges of each. Node -1 has none."""
        counts = np.zeros(len(nodes), np.int64)
        steps, at, step = [], np.flatnonzero(nodes >= 0), 0
        node = nodes[at]
        while len(at):
            drawn = _uniform(keys[at] + np.uint64(step))
            edge, last = self.first[node], self.first[node + 1] - 1
            beyond = np.flatnonzero((self.upto[edge] <= drawn) & (edge < last))
            while len(beyond):  # long pieces come first and are likely, so this is short
                edge[beyond] += 1
                beyond = beyond[(self.upto[edge[beyond]] <= drawn[beyond]) & (edge[beyond] < last[beyond])]
            steps.append((at, edge))
            counts[at] += 1
            node = self.target[edge]
            going = node >= 0
            at, node, step = at[going], node[going], step + 1
        out, before = np.zeros(counts.sum(), np.int64), np.cumsum(counts) - counts
        for step, (at, edge) in enumerate(steps):
            out[before[at] + step] = edge
        return out, counts

    def piece_ids(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of edges in turn, and how many each edge has."""
        width = self.width[edges]
        ids = np.repeat(self.piece[edges], width)
        spelled = np.flatnonzero(ids < 0)
        if len(spelled):
            within = _ranges(np.zeros(len(edges), np.int64), width)[spelled]
            ids[spelled] = self.byte_ids[self.bytes[-1 - ids[spelled] + within]]
        return ids, width


def _uniform(keys: np.ndarray) -> np.ndarray:
    return ((mixed(keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53 * (1 - 1e-15)


def _gumbel_below(log_chance: np.ndarray, keys: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """The highest perturbed value of sets of the given log-probabilities, known to lie
    below ``limit``."""
    with np.errstate(divide="ignore", over="ignore"):
        free = log_chance - np.log(-np.log(_uniform(keys)))
        return np.where(np.isneginf(log_chance), -np.inf, -np.logaddexp(-limit, -free))


def sampled_paths(lattice: Lattice, keys: np.ndarray, samples: int) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], np.ndarray]:
    """Up to ``samples`` distinct paths of each text, best perturbed value first.

    Returns for each round the texts that still had a path, the edges of their paths in
    turn, the number of edges of each and their log-probabilities; and for each text the
    highest perturbed value of all paths that were not drawn.
    """
    n = len(keys)
    first_word, words = lattice.texts[:-1], np.diff(lattice.texts)
    text, at_word = np.arange(n), np.zeros(n, np.int64)
    limit = -np.log(-np.log(_uniform(keys)))
    head = np.zeros(0, np.int64)
    head_counts, barred = np.zeros(n, np.int64), np.zeros((n, 0), np.int64)
    begin = np.full(n, -1)  # where a path goes on inside a word
    rounds, queue = [], []
    for number in range(samples):
        salt = mixed(keys[text] + np.uint64(number + 1))
        rest = words[text] - at_word
        nodes = np.insert(lattice.root[_ranges(first_word[text] + at_word, rest)], np.cumsum(rest) - rest, begin)
        place = _ranges(at_word - 1, rest + 1)
        tails, tail_counts = lattice.paths(nodes, np.repeat(salt, rest + 1) + (place + 2).astype(np.uint64) * np.uint64(1 << 20))
        by_text = np.add.reduceat(tail_counts, np.cumsum(rest + 1) - rest - 1) if len(text) else np.zeros(0, np.int64)
        counts = head_counts + by_text
        start = np.cumsum(counts) - counts
        edges = np.zeros(counts.sum(), np.int64)
        edges[_ranges(start, head_counts)] = head
        edges[_ranges(start + head_counts, by_text)] = tails
        owner = np.repeat(np.arange(len(text)), counts)
        step = np.arange(len(edges)) - start[owner]
        chance = lattice.chance[edges]
        logs = np.log(chance)
        sums = np.r_[0.0, np.cumsum(logs)]
        before = sums[:-1] - sums[start][owner] if len(edges) else sums[:0]
        log_path = sums[start + counts] - sums[start]
        rounds.append((text, edges, counts, log_path))
        # What is left of the set, by the first step that differs from the path drawn.
        left = np.where(lattice.options[lattice.source[edges]] > 1, np.maximum(1 - chance, 1e-300), 0.0)
        branch = start + head_counts - 1
        again = np.flatnonzero(head_counts > 0) if number else np.zeros(0, np.int64)
        left[step < head_counts[owner] - 1] = 0
        if len(again):
            barred = np.c_[barred, np.where(head_counts > 0, edges[np.minimum(branch, max(len(edges) - 1, 0))], -1)]
            left[branch[again]] = _open_edges(lattice, edges[branch[again]], barred[again])[1].sum(axis=1)
        with np.errstate(divide="ignore"):
            best = _gumbel_below(before + np.log(left), salt[owner] + (step + (1 << 40)).astype(np.uint64), limit[owner])
        queue.append({"text": text, "edges": edges, "start": start, "counts": counts, "best": best, "barred": barred, "branch": branch, "head": head_counts})
        # The most promising set of each text.
        top, top_of, top_at = np.full(n, -np.inf), np.full(n, -1), np.zeros(n, np.int64)
        for which, q in enumerate(queue):
            full = np.flatnonzero(q["counts"])
            if not len(full):
                continue
            most = np.maximum.reduceat(q["best"], q["start"][full])
            hit = np.flatnonzero(q["best"] == np.repeat(most, q["counts"][full]))
            of = np.repeat(full, q["counts"][full])[hit]
            of, one = np.unique(of, return_index=True)
            better = most[np.searchsorted(full, of)] > top[q["text"][of]]
            of, one = of[better], one[better]
            texts = q["text"][of]
            top[texts], top_of[texts], top_at[texts] = q["best"][hit[one]], which, hit[one]
        if number == samples - 1:
            return rounds, top
        text = np.flatnonzero(top > -np.inf)
        heads, head_counts, begin, at_word = [], np.zeros(len(text), np.int64), np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        barred = np.full((len(text), number + 1), -1)
        for which, q in enumerate(queue):
            own = np.flatnonzero(top_of[text] == which)
            row = np.searchsorted(q["text"], text[own])
            at = top_at[text[own]]
            q["best"][at] = -np.inf
            same = (at == q["branch"][row]) & (q["head"][row] > 0)
            width = q["barred"].shape[1]
            barred[own, :width] = np.where(same[:, None], q["barred"][row], -1)
            barred[own, number] = q["edges"][at]
            options, chances = _open_edges(lattice, q["edges"][at], barred[own])
            sums = np.cumsum(chances, axis=1)
            drawn = _uniform(keys[text[own]] + np.uint64((number + 1) << 50)) * sums[:, -1]
            chosen = options[np.arange(len(own)), np.minimum((sums <= drawn[:, None]).sum(axis=1), (chances > 0).shape[1] - 1 - (chances[:, ::-1] > 0).argmax(axis=1))]
            counts = at - q["start"][row] + 1
            part = q["edges"][_ranges(q["start"][row], counts)]
            part[np.cumsum(counts) - 1] = chosen
            head_counts[own], begin[own] = counts, lattice.target[chosen]
            ended = np.r_[0, np.cumsum(lattice.target[q["edges"]] < 0)]
            at_word[own] = ended[at] - ended[q["start"][row]] + 1
            heads.append((own, part, counts))
        start = np.cumsum(head_counts) - head_counts
        head = np.zeros(head_counts.sum(), np.int64)
        for own, part, counts in heads:
            head[_ranges(start[own], counts)] = part
        limit = top[text]
    return rounds, top


def _open_edges(lattice: Lattice, edges: np.ndarray, barred: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All edges that leave the same nodes as ``edges``, and their chances, 0 if barred."""
    node = lattice.source[edges]
    counts = lattice.first[node + 1] - lattice.first[node]
    options = lattice.first[node][:, None] + np.arange(counts.max(initial=1))
    inside = options < lattice.first[node + 1][:, None]
    options = np.where(inside, options, edges[:, None])
    inside &= ~(options[:, :, None] == barred[:, None, :]).any(axis=2)
    return options, np.where(inside, lattice.chance[options], 0.0)


def sample_segmentations(
    df: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES, seed: int = SEED, decoded: bool = False
) -> DataFrame:
    """(id, sample, pieces, log_prob, inclusion): up to ``samples`` distinct segmentations
    of every text, numbered from 1.

    ``log_prob`` is the segmentation's log-probability and ``inclusion`` the probability of
    being among the results, given the highest perturbed value left out; their quotient
    weights a result. With ``decoded`` a further column of that name has the text that the
    pieces give again, without a second pass. A text with fewer segmentations gives all it has; null and empty texts
    have one, without pieces. Rows with equal ids and texts give equal results.
    """
    key = F.xxhash64(F.col(id_col).cast("string"), F.lit(seed))
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), key.alias("key"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, sample int, pieces array<int>, log_prob double, inclusion double" + ", decoded string" * decoded
    names = ["id", "sample", "pieces", "log_prob", "inclusion"] + ["decoded"] * decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model_path)
        for batch in batches:
            keys = batch.column(2).to_numpy().view(np.uint64)
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                texts = batch.column(1).slice(block.first, len(block)).to_pylist()
                lattice = Lattice(words, words.normalized(texts))
                rounds, left_out = sampled_paths(lattice, mixed(keys[block.first : block.last]), samples)
                for number, (text, edges, counts, log_path) in enumerate(rounds):
                    pieces, widths = lattice.piece_ids(edges)
                    ends = np.r_[0, np.cumsum(widths)][np.r_[0, np.cumsum(counts)]]
                    with np.errstate(over="ignore"):
                        inclusion = -np.expm1(-np.exp(log_path - left_out[text]))
                    columns = [
                        batch.column(0).take(pa.array(text + block.first)),
                        pa.array(np.full(len(text), number + 1, np.int32)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(pieces.astype(np.int32))),
                        pa.array(log_path),
                        pa.array(inclusion),
                    ]
                    if decoded:
                        columns.append(pa.array(words.decode(pieces, np.diff(ends)), pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, schema)


def decode_pieces(df: DataFrame, model_path: str, pieces_col: str = "pieces", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text of each array of piece ids in the new column ``text_col``.

    A null array gives an empty text; an existing column of that name is replaced.
    """
    kept = [c for c in df.columns if c != text_col]
    at = kept.index(pieces_col)
    schema = df.select(*(F.col(f"`{c}`") for c in kept)).schema.add(text_col, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model_path)
        for batch in batches:
            lists = batch.column(at)
            counts = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            texts = words.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema=pa.schema([*batch.schema, ("text", pa.string())])).rename_columns([*kept, text_col])

    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations_with_digest(documents: DataFrame, model_path: str) -> DataFrame:
    """Two sampled segmentations of every document, and a digest of the text they decode to."""
    found = sample_segmentations(documents, model_path, decoded=True)
    return found.select(F.col("id").alias("doc_id"), "sample", "pieces", "log_prob", "inclusion", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_segmentations_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`segmentations_with_digest` of all documents."""
    return segmentations_with_digest(spark.read.parquet(f"{folder}/documents.parquet"), piece_model_path())
