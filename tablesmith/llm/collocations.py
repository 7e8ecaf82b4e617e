"""Phrases whose words keep company more often than their parts suggest.

Pairs of neighbouring words are counted first, by their hashes. A phrase is no more
frequent than any pair in it, so texts are cut at the pairs that are too rare; most
words then stand alone and are only counted as such.

Counting works on windows: at every other word, the words from there on, at most five and
within one piece between cuts. A task counts its windows in a trie over word numbers that
is a few levels deep; below it, small hash tables hold the rest of each window, and
one that grows too large bursts into a level of the trie. When the trie outgrows its
memory, its largest subtrees leave as sorted runs. Runs are dealt out by ranges of
phrases and merged in order, where the count of a phrase is the sum over the windows
that begin with it: a window thus stands for all its beginnings, and no phrase is
shuffled by itself. A range may end inside a common phrase, so the sums at both its
ends are added up afterwards.
"""

from __future__ import annotations

import gc
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
BREAKS = b".,;:!?\n\x0b\x0c\r"
GAP = b"\xff"  # stands between pieces; UTF-8 has no such byte
PIECES = bytes.maketrans(BREAKS, GAP * len(BREAKS))
END = 0  # number of the missing words after the end of a piece
BURST_ENTRIES = 2048
TRIE_ENTRIES = 400_000
SAMPLED_KEYS = 100  # per partition, to find ranges of equal size
WORD_KEYS = 100_000
PAIRS_AT_ONCE = 2_000_000
PAIR_BITS = 1 << 26  # 8 MB, however many pairs are frequent; where two share a bit, more windows are counted
BLOCK_BITS = 1 << 15  # of Spark's bitmap functions
RUNS = pa.schema([("phrase", pa.string()), ("occurrences", pa.int64())])


def _escaped(word: bytes) -> str:
    """Words are joined by the zero character, which sorts before all others, so it must not occur in them."""
    return word.decode().replace("\1", "\1\2").replace("\0", "\1\1")


def _plain(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\0"), F.lit(" ")), F.lit("\1\1"), F.lit("\0")),
                     F.lit("\1\2"), F.lit("\1"))


def _words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with a ``GAP`` between pieces."""
    return text.lower().translate(PIECES).replace(GAP, b" " + GAP + b" ").split()


class WordKeys(dict):
    """Hashes of words, each worked out once while there is room; zero for a gap."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_KEYS:
            self.clear()
        key = self[word] = 0 if word == GAP else xxhash.xxh64_intdigest(word) or 1
        return key

    def pairs(self, language: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the pairs of neighbours in a language, and whether each of the ``words`` is one (not a gap)."""
        own = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        mixed = own[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ own[1:] ^ np.uint64(xxhash.xxh64_intdigest(language))
        return mixed.view(np.int64), own != 0


def pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the pairs of neighbouring words in texts (binary ``language`` and ``text``), counted in parts."""
    def counted() -> pa.RecordBatch:
        return pa.record_batch(list(np.unique(np.concatenate(held), return_counts=True)), names=["pair", "occurrences"])

    keys, held, size = WordKeys(), [np.zeros(0, np.int64)], 0
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            pairs, is_word = keys.pairs(language, _words(text.as_py()))
            held.append(pairs[is_word[:-1] & is_word[1:]])
            size += len(held[-1])
            if size > PAIRS_AT_ONCE:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for every hash (by its last bits) of a pair that occurs ``least`` times or more, as bytes."""
    place = (F.pmod("pair", F.lit(PAIR_BITS)) + 1).alias("place")
    blocks = (texts.mapInArrow(pair_counts, "pair long, occurrences long")
              .groupBy("pair").agg(F.sum("occurrences").alias("occurrences")).where(F.col("occurrences") >= least).select(place)
              .groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    table = np.zeros((PAIR_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for block, bits in blocks:
        table[block - 1] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


class Bucket(dict):
    """The rest of each window, as word numbers, with its count."""


class Branch(dict):
    """The next word's number, with the ``Branch`` or ``Bucket`` below it."""


class WindowTrie:
    """Counts windows of words by language until told to let go of some."""

    def __init__(self, limit: int) -> None:
        self.limit = limit
        self.languages: dict[str, Branch] = {}
        self.numbers: dict[bytes, int] = {}
        self.names = [""]
        self.entries = 0

    def add(self, language: str, words: list[bytes], windows: int) -> None:
        """Count the windows that begin at the first ``windows`` of the ``words``."""
        numbers, names = self.numbers, self.names
        for word in words:
            if word not in numbers:
                numbers[word] = len(names)
                names.append(_escaped(word))
        self._count(self.languages.setdefault(language, Branch()), tuple([numbers[word] for word in words]), windows)

    def _count(self, root: Branch, words: tuple[int, ...], windows: int) -> None:
        padded = words + (END,) * (WORDS - 1)
        for at in range(windows):
            end, node = at + WORDS, root
            while type(node) is Branch:
                above, word = node, padded[at]
                node = above.get(word)
                if node is None:
                    node = above[word] = Bucket()
                at += 1
            rest = padded[at:end]
            if rest in node:
                node[rest] += 1
            else:
                node[rest] = 1
                self.entries += 1
                if len(node) > BURST_ENTRIES and len(rest) > 1:
                    above[word] = self._burst(node)

    @staticmethod
    def _burst(bucket: Bucket) -> Branch:
        branch = Branch()
        for rest, count in bucket.items():
            branch.setdefault(rest[0], Bucket())[rest[1:]] = count
        return branch

    def shrink(self) -> Iterator[pa.RecordBatch]:
        """If memory is full, spill down to a quarter of it; a vocabulary that takes up half of it goes as well."""
        if self.entries + len(self.names) > self.limit:
            yield from self.spill(0 if len(self.names) > self.limit // 2 else self.limit // 4)

    def spill(self, leave: int) -> Iterator[pa.RecordBatch]:
        """Let go of the largest subtrees, each as a sorted run, until at most ``leave`` windows are left."""
        sizes = [(_size(node), language, word) for language, root in self.languages.items() for word, node in root.items()]
        going, left = [], self.entries
        for size, language, word in sorted(sizes, reverse=True):
            if left <= leave:
                break
            going.append((language, self.names[word], word))
            left -= size
        phrases, counts = [], []
        for language, name, word in sorted(going):
            run = sorted(self._windows(self.languages[language].pop(word), f"{language}\0{name}"))
            phrases += [phrase for phrase, _ in run]
            counts += [count for _, count in run]
            if len(phrases) > 50_000:
                yield pa.record_batch([phrases, counts], schema=RUNS)
                phrases, counts = [], []
        yield pa.record_batch([phrases, counts], schema=RUNS)
        self.entries = left
        if not left:
            self.languages, self.numbers, self.names = {}, {}, [""]

    def _windows(self, node: Branch | Bucket, before: str) -> Iterator[tuple[str, int]]:
        names = self.names
        if type(node) is Bucket:
            for rest, count in node.items():
                yield "\0".join([before, *[names[word] for word in rest if word]]), count
        else:
            for word, below in node.items():
                yield from self._windows(below, f"{before}\0{names[word]}" if word else before)


def _size(node: Branch | Bucket) -> int:
    return len(node) if type(node) is Bucket else sum(map(_size, node.values()))


def _lone_words(alone: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    """Let go of the counts of words outside phrases, a sorted run for each language."""
    for language, counts in alone.items():
        run = sorted((f"{language}\0{_escaped(word)}", count) for word, count in counts.items())
        yield pa.record_batch([[phrase for phrase, _ in run], [count for _, count in run]], schema=RUNS)
    alone.clear()


def window_runs(batches: Iterable[pa.RecordBatch], trie_entries: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count the windows of texts (binary ``language`` and ``text``), cut at all but ``frequent`` pairs, as sorted runs."""
    trie, step = WindowTrie(trie_entries), max(1, trie_entries // 10)
    keys, alone = WordKeys(), defaultdict(Counter)
    gc.disable()  # the trie has no cycles, and looking for some in its many entries takes long
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            words = _words(text.as_py())
            pairs, is_word = keys.pairs(language, words)
            place = pairs & PAIR_BITS - 1
            joined = (frequent[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool) & is_word[:-1] & is_word[1:]
            language = _escaped(language)
            bounds = np.concatenate(([0], np.flatnonzero(~joined) + 1, [len(words)]))
            starts, lengths = bounds[:-1], np.diff(bounds)
            single = np.zeros(len(words), bool)
            single[starts[lengths == 1]] = True
            alone[language].update(compress(words, (single & is_word).tolist()))
            if sum(map(len, alone.values())) > trie_entries // 4:
                yield from _lone_words(alone)
            for start, length in zip(starts[lengths > 1].tolist(), lengths[lengths > 1].tolist()):
                for at in range(start, start + length, step):
                    end = start + length
                    trie.add(language, words[at:min(end, at + step + WORDS - 1)], min(step, end - at))
                    yield from trie.shrink()
    yield from _lone_words(alone)
    yield from trie.spill(0)
    gc.enable()


def merge_runs(least: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum sorted windows to counts of their beginnings: those of at least ``least``, and those cut off by the range."""
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_at: list[list | None] = [None] * (WORDS + 1)  # phrase, count, whether the range may hold only a part of it
        begun = False
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = batch["occurrences"].to_numpy()
            words = pc.split_pattern(batch["phrase"], "\0")
            number = pc.dictionary_encode(words.flatten()).indices.to_numpy() + 1
            length = pc.list_value_length(words).to_numpy()
            row = np.repeat(np.arange(len(length)), length)
            place = np.arange(len(number)) - np.repeat(np.cumsum(length) - length, length)
            table = np.zeros((len(length), WORDS + 1), np.int64)
            table[row, place] = number
            new = np.logical_or.accumulate(table[1:] != table[:-1], axis=1)
            found: list[tuple[str, int]] = []
            for depth in range(WORDS + 1):
                starts = np.flatnonzero(np.concatenate(([True], new[:, depth])))
                sums = np.add.reduceat(counts, starts)
                there = table[starts, depth] > 0
                keep = np.flatnonzero(there & (sums >= least))
                named = {at: "\0".join(words[int(starts[at])].as_py()[:depth + 1])
                         for at in {0, len(starts) - 1, *keep.tolist()} if there[at]}
                before = open_at[depth]
                if before and named.get(0) == before[0]:
                    sums[0] += before[1]
                    at_edge = before[2]
                else:
                    if before and (before[2] or before[1] >= least):
                        found.append((before[0], before[1]))
                    at_edge = not begun
                last = len(starts) - 1
                open_at[depth] = [named[last], int(sums[last]), at_edge and not last] if there[last] else None
                if last and there[0] and (at_edge or sums[0] >= least):
                    found.append((named[0], int(sums[0])))
                found += [(named[at], int(sums[at])) for at in keep.tolist() if 0 < at < last]
            begun = True
            if found:
                yield pa.record_batch([list(column) for column in zip(*found)], schema=RUNS)
        rest = [(held[0], held[1]) for held in open_at if held]
        if rest:
            yield pa.record_batch([list(column) for column in zip(*rest)], schema=RUNS)

    return merge


def count_phrases(documents: DataFrame, least: int, trie_entries: int = TRIE_ENTRIES) -> DataFrame:
    """Count all phrases of one to five words that occur ``least`` times or more in a language.

    Returns ``phrase``, the language and the words joined by zero characters, and
    ``occurrences``; the language alone counts all its words. A task holds up to
    ``trie_entries`` different windows, of about 200 bytes each.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).cast("binary").alias("language"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, 10 * parts / max(1, documents.count()))
    frequent = frequent_pairs(texts, least)
    runs = lambda batches: window_runs(batches, trie_entries, frequent)
    sampled = texts.sample(share, seed=7).mapInArrow(runs, "phrase string, occurrences long").select("phrase")
    keys = sorted(row[0] for row in sampled.orderBy(F.xxhash64("phrase")).limit(SAMPLED_KEYS * parts).collect())
    bounds = keys[SAMPLED_KEYS::SAMPLED_KEYS]

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            # Each batch is sorted, so it is enough to look for the bounds in it.
            phrase = batch["phrase"]
            starts = [bisect_left(range(len(phrase)), bound, key=lambda at: phrase[at].as_py()) for bound in bounds]
            ranges = np.searchsorted(starts, np.arange(len(phrase)), side="right") if bounds else np.zeros(len(phrase))
            yield pa.record_batch([*batch.columns, pa.array(ranges.astype(np.int32))], names=["phrase", "occurrences", "range"])

    return (texts.mapInArrow(dealt, "phrase string, occurrences long, range int")
            .repartitionById(parts, F.col("range")).sortWithinPartitions("phrase")
            .select("phrase", "occurrences").mapInArrow(merge_runs(least), "phrase string, occurrences long")
            .groupBy("phrase").agg(F.sum("occurrences").alias("occurrences")).where(F.col("occurrences") >= least))


def phrase_collocations(documents: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """Rank each language's phrases of two to five words by their weakest cut.

    Texts (``text``, ``lang``; null: empty, ``und``) are lower-cased (A to Z) and split
    into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at spaces and
    tabs. A phrase that occurs ``a`` >= ``least`` times is cut after each of its words;
    with ``l`` and ``r`` occurrences of both parts and ``n`` words in the language, the
    cut scores ``1000 * a * n / (l * r)``, rounded down, and the lowest counts (of equal
    ones the first). Phrases that only occur inside one longer phrase are left out.
    Repeated rows count each time. Returns up to ``top`` rows for each language:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. All counts are exact.
    """
    counted = count_phrases(documents, least).checkpoint()
    word = F.split("phrase", "\0")
    part = lambda start, length: F.concat_ws("\0", F.slice("word", 1, 1), F.slice("word", start, length))
    phrases = (counted.withColumn("word", word).where(F.size("word") > 2)
               .select("phrase", F.col("occurrences").alias("a"), "word", (F.size("word") - 1).alias("words")))

    # A longer phrase of equal count has one of one more word in between, so those suffice.
    inside = (phrases.where(F.col("words") > 2)
              .select(F.explode(F.array(part(F.lit(2), F.col("words") - 1), part(F.lit(3), F.col("words") - 1))).alias("phrase"), "a")
              .groupBy("phrase").agg(F.max("a").alias("longer")))
    own = phrases.join(inside, "phrase", "left").where(F.coalesce("longer", F.lit(0)) < F.col("a"))

    cuts = (own.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("phrase", "a", "cut", F.element_at("word", 1).alias("language"), part(F.lit(2), F.col("cut")).alias("left"),
                    part(F.col("cut") + 2, F.col("words") - F.col("cut")).alias("right")))
    named = lambda key, count: counted.select(F.col("phrase").alias(key), F.col("occurrences").alias(count))
    scored = (cuts.join(named("left", "l"), "left").join(named("right", "r"), "right").join(named("language", "n"), "language")
              .withColumn("score", F.expr("(1000 * cast(a as decimal(17,0)) * cast(n as decimal(17,0)))"
                                          " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")))
    weakest = (scored.groupBy("phrase", "a", "language", "n")
               .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))
    ranked = weakest.select(_plain(F.col("language")).alias("lang"),
                            _plain(F.expr("substring(phrase, length(language) + 2)")).alias("phrase"),
                            "a", "weakest.l", "weakest.r", "n", "weakest.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
