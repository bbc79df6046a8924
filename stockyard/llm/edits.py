"""Links between lines that differ in few words, found over blocks of a SimHash.

Two lines are similar if one becomes the other by inserting, deleting or replacing
at most a tenth as many words as the longer one has. The fingerprint of a line has
blocks of 64 bits, and every word votes on the bits of one block alone. So an edit
changes at most two blocks, and with two blocks more than edits some nearly
always stay as they are. Lines that share such a block are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the longer line for each edit allowed.
WORDS_PER_EDIT = 10
#: Lines of up to so many words, of a class between two of them, have the same number of blocks.
CLASSES = (10 * 1.5 ** np.arange(1, 60)).astype(np.int64)
#: A line is paired with up to so many others of a block; where one has more, the block's lines are compared until they are linked.
PAIRED = 128
#: Cells of the distance tables that are filled together, and words from which on a pair is compared along its diagonals.
CELLS, LONG = 1 << 22, 4_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: The bits of a byte, each in a byte of its own, so that votes for eight bits are added at once.
_SPREAD = np.packbits(np.pad(np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(-1, 8, 1), ((0, 0), (0, 0), (7, 0))), axis=2).reshape(-1, 8).copy().view(np.uint64)[:, 0]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    return (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def word_classes(words: np.ndarray, n: int) -> np.ndarray:
    """A number below ``n``, a power of two, for each hashed word."""
    return (_mixed(words) >> np.uint64(65 - n.bit_length())).astype(np.int64)


def signs(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each line its number of words, up to 32,767, in front of 48 bits that tell which words occur an odd number of times."""
    odd = np.bitwise_xor.reduceat(np.uint64(1) << (words >> np.uint64(3)) % np.uint64(48), first)
    return np.minimum(sizes, (1 << 15) - 1) << 48 | odd.view(np.int64)


def _possible(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Whether lines of these signs can be similar: an edit changes at most two bits, one if it changes the length."""
    n, m = s >> 48, t >> 48
    edits, apart = np.maximum(n, m) // WORDS_PER_EDIT, np.abs(n - m)
    return np.bitwise_count((s ^ t) & ((1 << 48) - 1)) <= 2 * edits - apart


def block_keys(words: np.ndarray, first: np.ndarray, sizes: np.ndarray, rarity: np.ndarray, telling: float) -> list[np.ndarray]:
    """The keys of each line, for lines of hashed words.

    ``rarity`` tells how many bits of information a word carries, by the first bits of its hash. Blocks
    whose words carry less than ``telling`` bits are joined with those behind them. Lines
    that a longer one of the next class may be similar to also get keys of that class.
    """
    longest = sizes + sizes // (WORDS_PER_EDIT - 1)
    own, over = np.searchsorted(CLASSES, sizes, "right"), np.searchsorted(CLASSES, longest, "right")
    some = np.flatnonzero((sizes >= WORDS_PER_EDIT) | (longest >= WORDS_PER_EDIT))
    line = np.r_[some, some[over[some] > own[some]]]
    kind = np.r_[own[some], over[some[over[some] > own[some]]]]
    if not len(line):
        return [np.empty(0, np.int64)] * len(sizes)
    blocks = np.maximum(4, CLASSES[kind] // WORDS_PER_EDIT + 2)
    start = np.r_[0, np.cumsum(blocks)[:-1]]
    n = sizes[line]
    item = np.repeat(np.arange(len(line)), n)
    hashes = words[np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n) + first[line][item]]
    told = rarity[word_classes(hashes, len(rarity))]
    # a word that comes again in its line counts as another one
    mark = hashes ^ _mixed(item.astype(np.uint64))
    order = np.argsort(mark)
    again = np.r_[False, mark[order][1:] == mark[order][:-1]]
    at = np.arange(len(order))
    hashes[order] += (at - np.maximum.accumulate(np.where(again, 0, at))).astype(np.uint64) * _MIX
    slot = start[item] + ((hashes >> np.uint64(32)) * blocks[item].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    told = np.bincount(slot, told, int(blocks.sum()))
    order = np.argsort(slot)
    slot, votes = slot[order], _mixed(hashes[order]).view(np.uint8).reshape(-1, 8)
    begin = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
    count = np.diff(np.r_[begin, len(slot)])
    bits = np.zeros((len(told), 8), np.uint8)
    for k in range(8):  # a block has about ten words, far fewer than a byte can count
        ones = np.add.reduceat(_SPREAD[votes[:, k]], begin).view(np.uint8).reshape(-1, 8)
        bits[slot[begin], k] = np.packbits(ones > count[:, None] // 2, axis=1)[:, 0]
    value = _mixed(bits.view(np.uint64)[:, 0] ^ np.uint64(1))
    # join blocks until a key tells enough
    of, at = np.repeat(np.arange(len(line)), blocks), np.arange(len(told))
    place = at - start[of]
    key, held, steps = value ^ _mixed((place + 1000 * kind[of]).astype(np.uint64)), told.copy(), np.zeros(len(told), np.int64)
    short = np.flatnonzero((held < telling) & (blocks[of] > 1))
    while len(short):
        steps[short] += 1
        more = start[of[short]] + (place[short] + steps[short]) % blocks[of[short]]
        key[short] = _mixed(key[short]) ^ value[more]
        held[short] += told[more]
        short = short[(held[short] < telling) & (steps[short] < blocks[of[short]] - 1)]
    behind = steps[start[of] + (place + 1) % blocks[of]]
    kept = np.where(steps < blocks[of] - 1, behind + 1 > steps, place == 0)  # a key whose words hold another key finds nothing more
    line, key = line[of[kept]], key[kept].view(np.int64)
    order = np.argsort(line, kind="stable")
    return np.split(key[order], np.cumsum(np.bincount(line, minlength=len(sizes)))[:-1])


def similar(index: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all lines reachable by steps from one line to a similar one.

    ``index(key, hash, signs)`` has a row for each key of each distinct line;
    ``sketches(hash, sketch)`` has a character for each word. Both may repeat rows.
    """
    found = index.repartition("key").sortWithinPartitions("key", "signs", "hash").mapInPandas(_met, "key long, a long, b long").checkpoint()
    pairs = found.where("b IS NOT NULL").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    wanted = found.select(F.explode(F.array("a", "b")).alias("hash")).where("hash IS NOT NULL").distinct()
    sketches = sketches.join(wanted, "hash", "left_semi").groupBy("hash").agg(F.max("sketch").alias("sketch")).checkpoint()
    both = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
    both = both.withColumn("edits", F.floor(F.greatest(F.length("x"), F.length("y")) / WORDS_PER_EDIT).cast("int"))
    long = F.greatest(F.length("x"), F.length("y")) > LONG

    @F.pandas_udf("boolean")
    def near(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([a is not None and within(_words(a), _words(b)) for a, b in zip(x, y)], dtype=bool)

    links = both.where(F.when(long, near(F.when(long, F.col("x")), F.when(long, F.col("y")))).otherwise(F.expr("levenshtein(x, y, edits) >= 0"))).select("a", "b")
    crowded = found.where("b IS NULL").select("key", F.col("a").alias("hash"))
    if crowded.isEmpty():
        return links
    crowded = crowded.join(sketches, "hash")
    return links.unionByName(crowded.repartition("key").sortWithinPartitions("key").mapInPandas(_searched, "a long, b long"))


def _words(sketch: str) -> np.ndarray:
    return np.frombuffer(sketch.encode("utf-32-le"), np.uint32)


def _whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key``, dealt so that each key's stand together."""
    held: list[pd.DataFrame] = []
    for x in batches:
        key = x["key"].to_numpy()
        if held and len(key) and key[-1] != held[0]["key"].iloc[-1]:
            last = int(np.searchsorted(key, key[-1]))
            yield pd.concat([*held, x[:last]], ignore_index=True)
            held, x = [], x[last:]
        if len(x):
            held.append(x)
    if held:
        yield pd.concat(held, ignore_index=True)


def _met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(key, a, b)`` for possible pairs; ``(key, a, null)`` for each line of a key that has too many of them."""
    for x in _whole(batches):
        key, a, s = x["key"].to_numpy(), x["hash"].to_numpy(), x["signs"].to_numpy()
        new = np.r_[True, (key[1:] != key[:-1]) | (a[1:] != a[:-1])]
        key, a, s = key[new], a[new], s[new]
        n = s >> 48
        own = np.r_[0, (key[1:] != key[:-1]).cumsum()]
        crowded, partners = np.zeros(own[-1] + 1, bool), np.zeros(len(a), np.int32)
        i, d, left, right = np.arange(len(a)), 0, [a[:0]], [a[:0]]
        while len(i):
            d += 1
            i = i[: np.searchsorted(i, len(a) - d)]
            # lines of a key are in order of length: one that is too long for another is followed by longer ones
            i = i[(own[i] == own[i + d]) & (n[i + d] - n[i] <= n[i + d] // WORDS_PER_EDIT)]
            near = i[_possible(s[i], s[i + d])]
            left.append(near)
            right.append(near + d)
            partners[near] += 1
            if (full := partners[near] > PAIRED).any():
                crowded[own[near[full]]] = True
                i = i[~crowded[own[i]]]
        left, right = np.concatenate(left), np.concatenate(right)
        alone = ~crowded[own[left]]
        yield pd.DataFrame({"key": key[left[alone]], "a": a[left[alone]], "b": a[right[alone]]})
        many = crowded[own]
        yield pd.DataFrame({"key": key[many], "a": a[many], "b": pd.Series(pd.NA, range(many.sum()), "Int64")})


def _searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links among the lines of each key, which are searched outward from one after another."""
    for x in _whole(batches):
        for _, own in x.groupby("key"):
            yield from _reached(own["hash"].to_numpy(), [_words(s) for s in own["sketch"]])


def _reached(ids: np.ndarray, words: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """For each line in turn, the similar ones that no earlier line reached."""
    n = np.array([len(w) for w in words])
    odd = np.stack([np.packbits(np.bincount(w & 127, minlength=128).astype(np.uint8) & 1).view(np.uint64) for w in words])
    left, edge = np.arange(len(ids)), []
    while len(left):
        if not edge:
            edge, left = [left[0]], left[1:]
        i = edge.pop()
        # an edit changes at most two of the words that occur an odd number of times, one if it changes the length
        edits, apart = np.maximum(n[left], n[i]) // WORDS_PER_EDIT, np.abs(n[left] - n[i])
        near = left[np.bitwise_count(odd[left] ^ odd[i]).sum(axis=1, dtype=np.int64) <= np.where(apart <= edits, 2 * edits - apart, -1)]
        near = near[_overlapping(words[i], [words[j] for j in near])]
        if n[i] > LONG:
            near = np.array([j for j in near if within(words[i], words[j])], np.int64)
        elif len(near):
            near = near[distances(words[i], [words[j] for j in near]) <= np.maximum(n[near], n[i]) // WORDS_PER_EDIT]
        if len(near):
            yield pd.DataFrame({"a": ids[i], "b": ids[near]})
            edge.extend(near)
            left = np.setdiff1d(left, near, assume_unique=True)


def _overlapping(line: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Whether enough words are the same in any order; an edit changes the counts of words by two, or one if it changes the length."""
    out, own = np.ones(len(others), bool), np.bincount(line & 1023, minlength=1024)
    for k in range(0, len(others), 1024):
        part = others[k : k + 1024]
        n = np.array([len(x) for x in part])
        classes = np.repeat(np.arange(len(part)) * 1024, n) + (np.concatenate(part) & 1023)
        counts = np.bincount(classes, minlength=1024 * len(part)).reshape(-1, 1024)
        edits, apart = np.maximum(n, len(line)) // WORDS_PER_EDIT, np.abs(n - len(line))
        out[k : k + 1024] = np.abs(counts - own).sum(axis=1) <= 2 * edits - apart
    return out


def distances(line: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Number of edits by words between a line and each of the others."""
    sizes = np.array([len(x) for x in others])
    step, out = max(1, CELLS // (int(sizes.max()) + 1)), []
    for k in range(0, len(others), step):
        own = sizes[k : k + step]
        at = np.arange(own.max() + 1, dtype=np.int32)
        words = np.zeros((len(own), len(at) - 1), np.uint32)
        words[at[:-1] < own[:, None]] = np.concatenate(others[k : k + step])
        row = np.tile(at, (len(own), 1))
        for i, word in enumerate(line, 1):
            new = np.full_like(row, i)
            new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (words != word))
            row = np.minimum.accumulate(new - at, axis=1) + at
        out.append(row[np.arange(len(own)), own])
    return np.concatenate(out)


def within(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two lines are similar, in time that grows with their edits and not with their length.

    For one edit more at a time, every diagonal of the distance table is walked as far as the words agree.
    """
    n, m = len(x), len(y)
    most = max(n, m) // WORDS_PER_EDIT
    if abs(n - m) > most:
        return False
    powers = np.full(max(n, m) + 1, _MIX).cumprod()
    sums = [np.r_[np.uint64(0), (_mixed(w.astype(np.uint64) + np.uint64(1)) * powers[: len(w)]).cumsum()] for w in (x, y)]

    def walked(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree from ``x[i]`` and ``y[j]`` on."""
        length, step = np.zeros_like(i), 1 << max(n, m).bit_length()
        while step:
            more = length + step
            own = np.flatnonzero((i + more <= n) & (j + more <= m))
            a, b, k = i[own], j[own], more[own]
            lower = np.minimum(a, b)
            same = (sums[0][a + k] - sums[0][a]) * powers[b - lower] == (sums[1][b + k] - sums[1][b]) * powers[a - lower]
            length[own[same]] += step
            step //= 2
        return length

    # furthest[k] is how far x agrees on the diagonal y - x = k - most - 1
    far, diagonal = np.full(2 * most + 3, -2, np.int64), np.arange(2 * most + 3) - most - 1
    for edits in range(most + 1):
        k = np.arange(most + 1 - edits, most + 2 + edits)
        i = np.maximum(np.maximum(far[k] + 1, far[k + 1] + 1 if edits < most + 1 else far[k]), far[k - 1]) if edits else np.zeros(1, np.int64)
        i = np.minimum(i, np.minimum(n, m - diagonal[k]))
        real = (i >= 0) & (i + diagonal[k] >= 0)
        i[real] += walked(i[real], i[real] + diagonal[k][real])
        far[k] = np.where(real, i, -2)
        if far[m - n + most + 1] >= n:
            return True
    return False
