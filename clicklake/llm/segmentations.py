"""Sampled SentencePiece segmentations of texts, without repeats, and back to text.

All segmentations of a text form a lattice whose paths have probabilities.  Each
path gets a Gumbel-perturbed log-probability, and the ``samples`` paths with the
highest values are a sample without replacement.  They are found without listing
the others: a best-first (A*) search keeps, for each decision on the paths found
so far, the exact maximum over everything that would leave the path there, and
follows the highest of these next.  Random numbers are hashes of the row's key,
so a row always gets the same segmentations, wherever it is processed.

No piece reaches over the start of a run of spaces, so the lattices of words are
built once for all the places where a word occurs.  A process keeps those of the
first words that it meets, which include the frequent ones, for its later texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.shingles import mix

SAMPLES = 2
#: Characters whose lattices are built at once; a longer text is treated alone.
CHUNK_CHARS = 1 << 18
#: Rows of word lattices that a process keeps, about 60 bytes each.
KEPT_ROWS = 3 << 19
#: Decisions less likely than ``exp(-FAR)`` can't hold one of a text's highest values: the random part is at most 38.
FAR = 80
_GAP = "▁"  # stands for a space in pieces
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEED = np.uint64(0x243F6A8885A308D3)
_NONE, _BEGINNING = np.int32(-1), np.int32(-2)


class Vocabulary:
    """The pieces of a SentencePiece model file, with log-probabilities and a hashed lookup.

    Scores of a unigram model are log-probabilities already.  A merge list has
    ranks instead; these become probabilities by Zipf's law.  The model must
    keep texts as they are (no normalisation) and fall back to bytes.
    """

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        scores = np.array([model.get_score(i) for i in range(len(pieces))])
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(len(pieces))]
        self.first_byte = next(i for i in range(len(pieces)) if model.is_byte(i))
        plain = [i for i in range(len(pieces)) if not special[i] and not model.is_byte(i)]
        if any(_GAP in pieces[i].lstrip(_GAP) for i in plain):
            raise ValueError("a piece reaches over the start of a run of spaces")
        if scores[plain].min() < -1000:
            rank = np.clip(-scores, 0, len(pieces))
            scores = -np.log(rank + 3) - np.log(np.log(len(pieces)))
        self.scores = scores.astype(np.float32)
        self.byte_score = float(scores[plain].min())
        self.text = [p.replace(_GAP, " ") for p in pieces]
        self.text[self.first_byte : self.first_byte + 128] = map(chr, range(128))
        self.codes = _codes("".join(self.text))
        self.sizes = np.array([len(t) for t in self.text])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.longest = max(len(pieces[i]) for i in plain)
        known = {pieces[i] for i in plain}
        #: how many pieces can begin at one character, or one character written as bytes
        self.width = max(
            sum(p[:n] in known for n in range(1, len(p) + 1)) + (p[0] not in known) for p in known
        )
        self.keys, self.values = _beginnings([pieces[i] for i in plain], np.array(plain))
        self.tables = _tables(self.keys)

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each hash, ``_BEGINNING`` where longer pieces begin like this, else ``_NONE``."""
        (shift, table), *others = self.tables
        place = table[(keys >> shift).astype(np.int64)]
        found = np.where(self.keys[place] == keys, self.values[place], _NONE)
        for shift, table in others:
            place = table[(keys >> shift).astype(np.int64) & (len(table) - 1)]
            used = np.flatnonzero(place)
            used = used[self.keys[place[used]] == keys[used]]
            found[used] = self.values[place[used]]
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation, without the space put before the first word."""
        low = self.first_byte
        if not ((ids >= low + 128) & (ids < low + 256)).any():
            sizes = self.sizes[ids]
            ends = np.cumsum(sizes)
            at = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())
            return self.codes[at[1:]].tobytes().decode("utf-32-le", "surrogatepass")
        parts = [bytes([i - low]) if low <= i < low + 256 else self.text[i].encode() for i in ids.tolist()]
        return b"".join(parts).decode("utf-8", "replace")[1:]


@cache
def vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a model file, read once by each Python process."""
    return Vocabulary(model_file)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch follows, and the factor for each start."""
    powers = np.full(len(codes) + 1, _BASE, np.uint64)
    inverse = np.full(len(codes) + 1, _INVERSE, np.uint64)
    powers[0] = inverse[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers[:-1], out=sums[1:])
    return sums, inverse


def _beginnings(pieces: list[str], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all beginnings of the pieces, and the piece that each one is, or ``_BEGINNING``.

    The first of them stands for no text.
    """
    sums, inverse = _sums(_codes("".join(pieces)))
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes) - sizes
    keys, values = [], []
    for n in range(1, sizes.max() + 1):
        at = np.flatnonzero(sizes >= n)
        keys.append(mix((sums[starts[at] + n] - sums[starts[at]]) * inverse[starts[at]]))
        values.append(np.where(sizes[at] == n, ids[at], _BEGINNING).astype(np.int32))
    keys, values = np.concatenate(keys), np.concatenate(values)
    order = np.lexsort((-values, keys))  # of equal ones the piece comes first
    keys, first = np.unique(keys[order], return_index=True)
    values = values[order][first]
    if (values >= 0).sum() < len(pieces):
        raise ValueError("two pieces have the same hash")
    return np.insert(keys, 0, 0), np.insert(values, 0, _NONE)


def _tables(keys: np.ndarray) -> list[tuple[np.uint64, np.ndarray]]:
    """Tables of the keys' places, addressed by some bits of a key; each holds those that had no free slot before."""
    tables, bits = [], max(19, len(keys).bit_length() + 2)
    left = np.arange(1, len(keys))
    while len(left):
        shift = 64 - bits * (len(tables) + 1)
        if shift < 0:
            raise ValueError("too many pieces have similar hashes")
        slot = (keys[left] >> np.uint64(shift)).astype(np.int64) & ((1 << bits) - 1)
        _, first = np.unique(slot, return_index=True)
        table = np.zeros(1 << bits, np.int32)
        table[slot[first]] = left[first]
        tables.append((np.uint64(shift), table))
        left = np.delete(left, first)
    return tables


@dataclass
class Lattice:
    """The lattices of distinct words: a row for each character, and one for each word's end.

    The ways to go on from a row stand together, the shortest first, from
    ``first`` of this row up to that of the next; a word's end has none.  A way
    is the piece that begins there (``ids``; below -1: a character written as
    bytes), its ``length`` if the word goes on behind it, else 0, and its
    ``chance``.  ``reach`` is the chance of this or an earlier way of the row,
    infinite for the last.
    """

    first: np.ndarray
    ids: np.ndarray
    length: np.ndarray
    chance: np.ndarray
    reach: np.ndarray


def _totals(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """The sum of each run of ``values``; runs of over 2 are summed in pairs, which rounds less."""
    if not len(starts):
        return values[:0]
    totals = np.add.reduceat(values, starts)
    many = np.flatnonzero(counts > 2)
    if len(many):
        there = np.arange(width) < counts[many][:, None]
        filled = np.zeros(there.shape, values.dtype)
        filled[there] = values[(starts[many][:, None] + np.arange(width))[there]]
        totals[many] = filled.sum(axis=1)
    return totals


def build_lattice(codes: np.ndarray, left: np.ndarray, words: Vocabulary) -> Lattice:
    """Lattices of words given by their characters, each word followed by one row with nothing ``left``."""
    sums, inverse = _sums(codes)
    ways = np.zeros(len(codes), np.int64)
    at, found = np.flatnonzero(left), []
    for n in range(1, words.longest + 1):
        at = at[left[at] >= n]
        if not len(at):
            break
        ids = words.ids(mix((sums[at + n] - sums[at]) * inverse[at]))
        hit, piece = at[ids >= 0], ids[ids >= 0]
        if n == 1:  # characters without a piece are written as bytes
            hit, piece = at, np.where(ids >= 0, ids, -2 - codes[at].astype(np.int32))
        found.append((hit, ways[hit], piece, np.full(len(hit), n, np.uint8)))
        ways[hit] += 1
        at = at[ids != _NONE]
    first = np.concatenate(([0], np.cumsum(ways)))
    ids, length = np.empty(first[-1], np.int32), np.empty(first[-1], np.uint8)
    for row, way, piece, n in found:
        place = first[row] + way
        ids[place], length[place] = piece, n
    score = words.scores[np.maximum(ids, 0)]
    rare = np.flatnonzero(ids < 0)
    code = -2 - ids[rare]
    score[rare] = words.byte_score * (1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))

    # from each word's end to its start: the total weight of all ways to go on
    ahead = np.zeros(len(codes), np.float32)
    order = np.argsort(left.astype(np.min_scalar_type(left.max())), kind="stable")  # small types sort fast
    counts = ways[order]
    ends = np.concatenate(([0], np.cumsum(counts)))
    moved = np.repeat(first[order] - ends[:-1], counts) + np.arange(len(ids))
    after, score = np.repeat(order, counts) + length[moved], score[moved]
    levels = np.searchsorted(left[order], np.arange(1, int(left.max()) + 2))
    for low, high in zip(levels[:-1], levels[1:], strict=True):
        here, n, starts = slice(ends[low], ends[high]), counts[low:high], ends[low:high] - ends[low]
        total = score[here] + ahead[after[here]]
        top = np.maximum.reduceat(total, starts)
        chance = np.exp(total - np.repeat(top, n))
        whole = _totals(chance, starts, n, words.width)
        ahead[order[low:high]] = top + np.log(whole)
        score[here] = chance / np.repeat(whole, n)
    chance = np.empty_like(score)
    chance[moved] = score
    length[moved[left[after] == 0]] = 0
    reach = chance.copy()
    at, end = first[:-1][ways > 1] + 1, first[1:][ways > 1]
    while len(at):
        reach[at] += reach[at - 1]
        more = at + 1 < end
        at, end = at[more] + 1, end[more]
    last = first[1:][ways > 0] - 1
    reach = reach / np.repeat(reach[last].astype(np.float64), ways[ways > 0])
    reach[last] = np.inf
    return Lattice(first, ids, length, chance, reach)


class KnownWords:
    """The lattices of words by the words' hashes; those of the first ``KEPT_ROWS`` rows or so stay."""

    def __init__(self, words: Vocabulary) -> None:
        self.words = words
        self.rows = self.ways = 0
        self.hashes, self.nodes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.store = Lattice(*(np.zeros(1, t) for t in (np.int64, np.int32, np.uint8, np.float32, np.float64)))

    def lattice(
        self, codes: np.ndarray, hashes: np.ndarray, begins: np.ndarray, lengths: np.ndarray
    ) -> tuple[Lattice, np.ndarray]:
        """A lattice with all the words that begin at ``begins`` of ``codes``, and each one's first row.

        ``hashes`` are ascending and distinct.  The lattice holds until the next call.
        """
        place = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == hashes[inside]
        nodes = np.empty(len(hashes), np.int64)
        nodes[known] = self.nodes[place[known]]
        if known.all():
            return self.store, nodes
        size = lengths[~known] + 1  # a row for the end
        first = np.cumsum(size) - size
        offset = np.arange(size.sum()) - np.repeat(first, size)
        at = np.minimum(np.repeat(begins[~known], size) + offset, len(codes) - 1)
        new = build_lattice(codes[at], np.repeat(size - 1, size) - offset, self.words)
        nodes[~known] = first + self.rows
        end, last = self.rows + len(at), self.ways + len(new.ids)
        new.first += self.ways
        for name, values in vars(new).items():
            self._put(name, values, *((self.rows, KEPT_ROWS) if name == "first" else (self.ways, 4 * KEPT_ROWS)))
        if end <= KEPT_ROWS:
            self.rows, self.ways = end, last
            self.hashes = np.insert(self.hashes, place[~known], hashes[~known])
            self.nodes = np.insert(self.nodes, place[~known], nodes[~known])
        return self.store, nodes

    def _put(self, name: str, values: np.ndarray, start: int, usual: int) -> None:
        """Writes ``values`` behind the kept ones, in an array with room for later texts."""
        stored, end = getattr(self.store, name), start + len(values)
        if not end <= len(stored) <= 2 * max(end, usual):
            room = np.empty(max(end, usual) * 5 // 4, stored.dtype)
            room[:start] = stored[:start]
            setattr(self.store, name, room)
            stored = room
        stored[start:end] = values


@cache
def known_words(words: Vocabulary) -> KnownWords:
    """The words that this process has met, by vocabulary."""
    return KnownWords(words)


def _blend(h: np.ndarray | np.uint64, *parts: np.ndarray | int) -> np.ndarray:
    """A hash of ``h`` and the parts, one after the other."""
    for part in parts:
        h = mix(np.atleast_1d((h ^ np.asarray(part).astype(np.uint64)) * _BASE + np.uint64(1)))
    return h


def _fraction(h: np.ndarray) -> np.ndarray:
    """Hashes as numbers over 0 and up to 1."""
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _uniform(*parts: np.ndarray | int) -> np.ndarray:
    """Random numbers over 0 and up to 1, each a hash of its parts."""
    return _fraction(_blend(_SEED, *parts))


@dataclass
class Words:
    """The words of some texts in order: each one's text, number in the text, and first node."""

    text: np.ndarray
    number: np.ndarray
    node: np.ndarray
    first: np.ndarray  # the number of words before each text, and before the end


@dataclass
class Paths:
    """One segmentation of each of some texts, as decisions in order of word and step.

    ``way`` is what was taken at ``node``, and ``start`` the first decision of
    each text.  The other columns are of the decisions ``near`` enough to a
    text's start to be left for another path: ``taken`` is the set (bits) of
    ways followed from there so far, ``rest`` the highest perturbed
    log-probability of all the others, and ``before`` the log-probability of
    the text's earlier decisions.
    """

    word: np.ndarray
    step: np.ndarray
    node: np.ndarray
    way: np.ndarray
    start: np.ndarray
    log_chance: np.ndarray  # of each text's whole path
    near: np.ndarray
    text: np.ndarray
    taken: np.ndarray
    rest: np.ndarray
    before: np.ndarray


def _free(lattice: Lattice, width: int, node: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Probabilities of the ways at each node that are not taken, filled up with zeros."""
    ways = np.arange(width)
    at = lattice.first[node][:, None] + ways
    free = (at < lattice.first[node + 1][:, None]) & ((taken[:, None] >> ways) & 1 == 0)
    chance = np.zeros(at.shape, np.float32)
    chance[free] = lattice.chance[at[free]]
    return chance


def _others(lattice: Lattice, width: int, node: np.ndarray, way: np.ndarray) -> np.ndarray:
    """The probability at each node of all ways but one."""
    first = lattice.first[node]
    counts = lattice.first[node + 1] - first
    starts = np.cumsum(counts) - counts
    chance = lattice.chance[np.repeat(first - starts, counts) + np.arange(counts.sum())]
    chance[starts + way - first] = 0
    return _totals(chance, starts, counts, width)


def _choose(lattice: Lattice, node: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """The way taken at each node: the first that reaches over the drawn share."""
    way = lattice.first[node]
    on = np.flatnonzero(lattice.reach[way] <= drawn)
    while len(on):
        at = way[on] + 1
        way[on] = at
        on = on[lattice.reach[at] <= drawn[on]]
    return way


def _walk(lattice: Lattice, key: np.ndarray, n_path: int, words: Words, word, step, node) -> list[np.ndarray]:
    """Random decisions from each ``node`` to its word's end: their word, step, node and way."""
    found = []
    seed = _blend(_blend(_SEED, key, n_path)[words.text[word]], words.number[word])
    while len(node):
        way = _choose(lattice, node, _fraction(_blend(seed, step)))
        found.append((word, step, node, way))
        length = lattice.length[way]
        go = np.flatnonzero(length)
        seed, word, step, node = seed[go], word[go], step[go] + 1, node[go] + length[go]
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4


def _limited(location: np.ndarray, limit: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Gumbel values at ``location``, given that they don't exceed ``limit``."""
    with np.errstate(invalid="ignore"):
        value = location - np.logaddexp(location - limit, np.log(-np.log(drawn)))
    return np.where(np.isneginf(location), -np.inf, np.minimum(value, limit))


def _log(x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(x)


def _finish(
    lattice: Lattice, width: int, key: np.ndarray, n_path: int, value: np.ndarray, words: Words, new: list, old: list
) -> Paths:
    """The path of ``new`` decisions after ``old`` ones; ``value`` is each text's perturbed log-probability."""
    word, step, node, way = (np.concatenate(x) for x in zip(old, new, strict=True))
    # each word's decisions are steps 0, 1 and so on, so their places follow from counting
    steps = np.bincount(word, minlength=len(words.text))
    starts = np.concatenate(([0], np.cumsum(steps)))
    at = starts[word] + step
    fresh = np.ones(len(at), bool)
    fresh[at[: len(old[0])]] = False
    node, way = _placed(node, at), _placed(way, at)
    word = np.repeat(np.arange(len(steps)), steps)
    step = np.arange(len(at)) - starts[word]
    start = starts[words.first]
    text = np.repeat(np.arange(len(key)), np.diff(start))
    log_chance = np.log(np.maximum(lattice.chance[way], np.float32(1e-30))).astype(np.float64)
    before = np.concatenate(([0.0], np.cumsum(log_chance)))
    before = before[:-1] - before[start[:-1]][text]
    near = np.flatnonzero(fresh & (before > -FAR))
    whole = np.bincount(text, weights=log_chance, minlength=len(key))
    text, before = text[near], before[near]
    taken = np.left_shift(1, way[near] - lattice.first[node[near]])
    left = _others(lattice, width, node[near], way[near])
    drawn = _uniform(key[text], n_path + (1 << 20), words.number[word[near]], step[near])
    rest = _limited(before + _log(left), value[text], drawn)
    return Paths(word, step, node, way, start, whole, near, text, taken, rest, before)


def _placed(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``values``, each moved to its place ``at``."""
    moved = np.empty_like(values)
    moved[at] = values
    return moved


def _leave_highest(lattice: Lattice, width: int, key: np.ndarray, n_path: int, paths: list[Paths], words: Words) -> Paths:
    """Follows, for each text, the highest untaken way of all ``paths``, if there is one."""
    highest = np.full(len(key), -np.inf)
    source, place = np.full(len(key), -1), np.zeros(len(key), np.int64)
    for n, p in enumerate(paths):
        best = np.full(len(key), -np.inf)
        np.maximum.at(best, p.text, p.rest)
        better = best > highest
        at = np.flatnonzero(p.rest == best[p.text])[::-1]
        where = np.zeros(len(key), np.int64)
        where[p.text[at]] = at
        highest, source, place = np.where(better, best, highest), np.where(better, n, source), np.where(better, where, place)
    old, starts, turned = [], [], np.full(len(key), len(words.text))
    for n, p in enumerate(paths):
        docs = np.flatnonzero(source == n)
        at = place[docs]
        turn = p.near[at]
        word, step, node = p.word[turn], p.step[turn], p.node[turn]
        turned[docs] = word
        sizes = turn - p.start[docs]
        kept = np.repeat(turn - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        old.append([x[kept] for x in (p.word, p.step, p.node, p.way)])
        reach = np.cumsum(_free(lattice, width, node, p.taken[at]), axis=1)
        drawn = _uniform(key[docs], n_path, words.number[word], step, 1)
        way = (reach[:, :-1] <= (drawn * reach[:, -1])[:, None]).sum(axis=1)
        p.taken[at] |= np.left_shift(1, way)
        left = _free(lattice, width, node, p.taken[at]).sum(axis=1)
        drawn = _uniform(key[docs], n_path, words.number[word], step, 2)
        p.rest[at] = _limited(p.before[at] + _log(left), highest[docs], drawn)
        way += lattice.first[node]
        old.append([word, step, node, way])
        length = lattice.length[way]
        go = np.flatnonzero(length)
        starts.append([word[go], step[go] + 1, node[go] + length[go]])
    later = np.flatnonzero(np.arange(len(words.text)) > turned[words.text])
    starts.append([later, np.zeros(len(later), np.int64), words.node[later]])
    starts = [np.concatenate(x) for x in zip(*starts, strict=True)]
    old = [np.concatenate(x) for x in zip(*old, strict=True)]
    return _finish(lattice, width, key, n_path, highest, words, _walk(lattice, key, n_path, words, *starts), old)


def sample(texts: list[str], keys: np.ndarray, pieces: Vocabulary, samples: int) -> list[tuple]:
    """Up to ``samples`` distinct segmentations of each text, most likely fewer only for very short ones.

    ``keys`` are 64-bit random seeds, one per text.  Returns tuples of the
    text's number, the sample's number, the piece ids, their log-probability and
    the log-probability of their inclusion in such a sample, given the highest
    perturbed value left out.  An empty text has one segmentation, without pieces.
    """
    result = [(i, 0, np.zeros(0, np.int32), 0.0, 0.0) for i, t in enumerate(texts) if not t]
    numbers = [i for i, t in enumerate(texts) if t]
    if not numbers:
        return result
    joined = "".join(_GAP + texts[i].replace(" ", _GAP) for i in numbers)
    sizes = np.array([len(texts[i]) + 1 for i in numbers])
    codes, key = _codes(joined), keys[numbers]
    gap = codes == ord(_GAP)
    gap[1:] &= ~gap[:-1]
    text_starts = np.cumsum(sizes) - sizes
    gap[text_starts] = True
    begins = np.flatnonzero(gap)
    lengths = np.diff(np.append(begins, len(codes)))
    sums, inverse = _sums(codes)
    hashes = (sums[begins + lengths] - sums[begins]) * inverse[begins]
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    lattice, nodes = known_words(pieces).lattice(codes, hashes[first], begins[first], lengths[first])

    first_word = np.searchsorted(begins, np.append(text_starts, len(codes)))
    text = np.repeat(np.arange(len(key)), np.diff(first_word))
    words = Words(text, np.arange(len(begins)) - first_word[text], nodes[same], first_word)
    value = -np.log(-np.log(_uniform(key, 0)))
    walked = _walk(lattice, key, 0, words, np.arange(len(text)), np.zeros(len(text), np.int64), words.node)
    paths = [_finish(lattice, pieces.width, key, 0, value, words, walked, [np.zeros(0, np.int64)] * 4)]
    for n in range(1, samples):
        paths.append(_leave_highest(lattice, pieces.width, key, n, paths, words))
    left_out = np.full(len(key), -np.inf)
    for p in paths:
        np.maximum.at(left_out, p.text, p.rest)
    for n, p in enumerate(paths):
        ids, starts = _pieces(lattice, p, pieces)
        over = p.log_chance - left_out
        with np.errstate(over="ignore", divide="ignore"):
            included = np.where(over < -30, over, np.log(-np.expm1(-np.exp(np.maximum(over, -30)))))
        result += [
            (numbers[i], n, ids[starts[i] : starts[i + 1]], float(p.log_chance[i]), float(included[i]))
            for i in np.flatnonzero(np.diff(p.start))
        ]
    return result


def _pieces(lattice: Lattice, p: Paths, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids along each path, characters without a piece as bytes, and where each text's begin."""
    ids = lattice.ids[p.way]
    rare = np.flatnonzero(ids < -1)
    if not len(rare):
        return ids, p.start
    data = [chr(-2 - i).encode("utf-8", "replace") for i in ids[rare].tolist()]
    counts = np.ones(len(ids), np.int64)
    counts[rare] = [len(b) for b in data]
    ends = np.concatenate(([0], np.cumsum(counts)))
    ids = np.repeat(ids, counts)
    places = np.repeat(ends[rare], counts[rare]) + np.concatenate([np.arange(len(b)) for b in data])
    ids[places] = np.frombuffer(b"".join(data), np.uint8).astype(np.int32) + words.first_byte
    return ids, ends[p.start]


def segmentations(df: DataFrame, key: str, text: str, model_file: str, samples: int = SAMPLES) -> DataFrame:
    """``samples`` distinct sampled segmentations of each text, one row each.

    Columns: ``key``, ``sample`` (from 0), ``ids``, ``n_pieces``,
    ``log_probability``, ``log_inclusion`` and ``exact``, whether decoding the
    ids gives the text back.  A null text counts as empty and has one row
    without pieces; rows with equal keys and texts have equal results, a null
    key counts as 0.  ``model_file`` must exist on every executor.
    """
    rows = df.select(
        F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"),
        F.xxhash64(F.coalesce(F.col(key), F.lit(0))).alias("__seed"),
    )

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary(model_file)
        for batch in batches:
            for part in _parts(batch):
                texts = part["__text"].tolist()
                found = sample(texts, part["__seed"].to_numpy().view(np.uint64), words, samples)
                keys = part[key]
                yield pd.DataFrame({
                    key: keys.iloc[[f[0] for f in found]].to_numpy(),
                    "sample": np.array([f[1] for f in found], np.int32),
                    "ids": [f[2] for f in found],
                    "n_pieces": np.array([len(f[2]) for f in found], np.int32),
                    "log_probability": [f[3] for f in found],
                    "log_inclusion": [f[4] for f in found],
                    "exact": [words.decode(f[2]) == texts[f[0]] for f in found],
                })

    kind = df.schema[key].dataType.simpleString()
    return rows.mapInPandas(
        segment,
        f"{key} {kind}, sample int, ids array<int>, n_pieces int, "
        "log_probability double, log_inclusion double, exact boolean",
    )


def _parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows in runs of about ``CHUNK_CHARS`` characters."""
    run = batch["__text"].str.len().cumsum() // CHUNK_CHARS
    for _, part in batch.groupby(run, sort=False):
        yield part
