"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Pieces of equal length are interchangeable, so an instance of any size is
described by how many pieces there are of each length: at most one number per
length. On these counts, sets of pieces that provably dominate every other
way to fill a sequence are fixed first (the reduction of Martello and Toth),
in as many copies as there are pieces for. The smaller rest is packed by best
fit, longest pieces first. The plan then says, for the n-th piece of each
length, its sequence and its place there.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capledger.llm.common import byte_slices, lookup, names_besides, saved

CAPACITY = 4096
END_OF_TEXT = 1
#: Words whose ids a task remembers at once.
CACHED_WORDS = 400_000
#: Texts tokenized together.
SLICE_BYTES = 1 << 20
#: Marks that often follow a word.
MARKS = ".,;:!?"
#: A byte-level vocabulary writes every byte as one visible character: those that are none take the places from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class _WordIds(dict):
    """The ids of words as little-endian 32-bit numbers; each new word is tokenized once.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words. Nor does it join letters and digits with what
    follows them, so a word before a comma needs no tokenizing of its own.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def learn(self, words: list[str]) -> None:
        """Tokenize the words not known yet."""
        if len(self) > CACHED_WORDS:
            self.clear()
        new = {w for w in words if w not in self}
        bare = {w: core for w in new if (core := w.rstrip(MARKS)) != w and core[-1:].lower()[-1:].isalpha()}
        self._tokenize({*bare.values(), *(w[len(core):] for w, core in bare.items()), *(new - bare.keys())} - self.keys())
        self.update({w: self[core] + self[w[len(core):]] for w, core in bare.items()})

    def _tokenize(self, words: set[str]) -> None:
        """Lower-case letters go straight to the merges; anything else is tokenized as a text."""
        others = []
        for word in words:
            if word.isalpha() and (word.isascii() or word == word.lower() and is_normalized("NFC", word)):
                made = self.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_NAMES))
                self[word] = b"".join([t.id.to_bytes(4, "little") for t in made])
            else:
                others.append(word)
        made = self.tokenizer.encode(" ".join(others), add_special_tokens=False)
        begins = np.cumsum([0, *(len(w) + 1 for w in others)])
        cuts = 4 * np.searchsorted([a for a, _ in made.offsets], begins)
        ids = np.array(made.ids, "<u4").tobytes()
        self.update(zip(others, (ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)), strict=True))

    def of_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        names = coded.dictionary.to_pylist()
        self.learn(names)
        ids = [self[w] for w in names]
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        ids, code = np.frombuffer(b"".join(ids), "<u4"), coded.indices.to_numpy()
        # Every word's ids stand together in the list of all; this is where each id of the texts is found there.
        ends = np.concatenate([[0], np.cumsum(sizes[code])])
        place = np.repeat((np.cumsum(sizes) - sizes)[code] - ends[:-1], sizes[code]) + np.arange(ends[-1])
        bounds = ends[np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])]
        return np.split(ids[place], bounds[1:-1])


@lru_cache(maxsize=1)
def _words_of(tokenizer_json: str) -> _WordIds:
    """The words known so far, kept from task to task, since Spark reuses its Python workers."""
    return _WordIds(tokenizer_json)


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = CAPACITY) -> DataFrame:
    """``(id, piece, start, length, ids)``: every document's token ids, cut only where it exceeds ``capacity``.

    ``tokenizer_json`` is the tokenizer's definition (the content of its
    file): byte-level BPE that lower-cases texts, splits them at white space and
    splits letters from digits and punctuation. Each document ends with the id
    ``END_OF_TEXT``, so an empty or null text is one piece of one token.
    ``ids`` holds little-endian 32-bit numbers. Repeated rows give repeated
    pieces; other columns are left out.
    """
    rows = docs.select(F.col(id_col), F.col(text_col))
    width = 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _words_of(tokenizer_json)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
            for a, b in byte_slices(sizes, SLICE_BYTES):
                owner, start, ids = [], [], []
                for i, text in enumerate(known.of_texts(batch.column(1)[a:b])):
                    whole = text.tobytes() + end
                    for at in range(0, len(whole), width):
                        owner.append(i)
                        start.append(at // 4)
                        ids.append(whole[at:at + width])
                start = np.array(start, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b].take(pa.array(owner, pa.int64())),
                     pa.array((start // capacity).astype(np.int32)), pa.array(start),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    [id_col, "piece", "start", "length", "ids"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(pieces, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


class Plan:
    """Where the pieces of each length go: runs of equally filled sequences.

    A run puts ``per`` pieces of ``length`` into each sequence from
    ``sequence`` on, the first at ``offset``, starting with the ``first``-th
    piece of that length.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.used = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.fix_dominating()
        self.fixed = self.sequences
        self.best_fit()

    def put(self, length: int, per: int, sequence: int, offset: int, sequences: int) -> None:
        self.runs.append((length, int(self.used[length]), per, sequence, offset))
        self.used[length] += per * sequences
        self.left[length] -= per * sequences

    def fix(self, *lengths: int) -> None:
        """Fill as many new sequences with these lengths as there are pieces for."""
        n = min(int(self.left[x]) // lengths.count(x) for x in set(lengths))
        offset = 0
        for x in lengths:
            self.put(x, 1, self.sequences, offset, n)
            offset += x
        self.sequences += n

    def largest(self, room: int, taken: tuple[int, ...] = ()) -> int:
        """The largest length up to ``room`` with a piece left beside those taken; 0 if none."""
        for x in np.flatnonzero(self.left[:max(room, 0) + 1])[::-1]:
            if self.left[x] > taken.count(x):
                return int(x)
        return 0

    def smallest(self, above: int, n: int, taken: int) -> list[int]:
        """The ``n`` smallest lengths over ``above``, as often as there are pieces, without one piece of ``taken``."""
        found: list[int] = []
        for x in np.flatnonzero(self.left[above + 1:]) + above + 1:
            found += [int(x)] * min(n - len(found), int(self.left[x]) - (x == taken))
            if len(found) == n:
                break
        return found

    def fix_dominating(self) -> None:
        """Fix every set that is at least as good as any other set with its longest piece.

        A piece and one that fills the sequence exactly: whatever else could
        stand beside the first fits where the second one was. A piece and the
        largest that fits, if no two fit beside it. A piece and the two
        largest that fit, if no three fit and no other pair has a smaller
        member above the second of them.
        """
        for x in range(self.capacity, 0, -1):
            while self.left[x]:
                room = self.capacity - x
                if room == 0:
                    self.fix(x)
                    continue
                if self.left[room] > (room == x):
                    self.fix(x, room)
                    continue
                low = self.smallest(0, 3, x)
                first = self.largest(room, (x,))
                if not first:
                    self.fix(x)
                elif len(low) < 2 or low[0] + low[1] > room:
                    self.fix(x, first)
                elif len(low) < 3 or sum(low) > room:
                    second = self.largest(room - first, (x, first))
                    over = self.smallest(second, 2, x)
                    if not second or len(over) == 2 and over[0] + over[1] <= room:
                        break
                    self.fix(x, first, second)
                else:
                    break

    def best_fit(self) -> None:
        """Put the longest pieces left where they leave the least room, many equal sequences at a time."""
        open_at: dict[int, list[tuple[int, int]]] = {}  # by room: runs of sequences (first, how many)
        rooms: list[int] = []

        def add(room: int, sequence: int, n: int) -> None:
            if room and n:
                if room not in open_at:
                    bisect.insort(rooms, room)
                    open_at[room] = []
                open_at[room].append((sequence, n))

        for x in np.flatnonzero(self.left)[::-1].tolist():
            while n := int(self.left[x]):
                k = bisect.bisect_left(rooms, x)
                if k == len(rooms):
                    per = min(self.capacity // x, n)
                    room, sequence, many = self.capacity, self.sequences, n // per
                    self.sequences += many
                else:
                    room = rooms[k]
                    sequence, many = open_at[room].pop()
                    if not open_at[room]:
                        del open_at[room], rooms[k]
                    per = min(room // x, n)
                    used = min(many, n // per)
                    add(room, sequence + used, many - used)
                    many = used
                self.put(x, per, sequence, self.capacity - room, many)
                add(room - per * x, sequence, many)


def packed(pieces: DataFrame, capacity: int = CAPACITY, id_cols: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """All rows and columns of ``pieces`` with ``sequence_id`` and ``offset``; columns of those names are replaced.

    ``length`` must lie between 1 and ``capacity``. The pieces of a sequence
    follow each other without gaps from offset 0. ``pieces`` is read twice, so
    it should be a saved table. Ties between pieces of equal length are
    broken by ``id_cols``; equal rows, and rows with null ids, get places of
    their own. An empty table gives an empty result.
    """
    names = names_besides(pieces, "sequence_id", "offset")
    # A length can belong to any share of all pieces, so each is numbered in parts.
    parts = max(64, pieces.count() // 200_000)
    rows = pieces.select(*names, F.pmod(F.xxhash64(*id_cols), F.lit(parts)).alias("__part"))
    counts = saved(rows.groupBy("length", "__part").count())
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = lookup(counts.select(F.col("length").alias("__length"), F.col("__part").alias("__of"),
                                  F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first")), 32)
    plan = Plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 5)
    sent = pieces.sparkSession.sparkContext.broadcast(runs)
    own = F.row_number().over(Window.partitionBy("length", "__part").orderBy(*id_cols)) - 1
    numbered = (rows.withColumn("__own", own)
                .join(firsts, (F.col("length") == F.col("__length")) & (F.col("__part") == F.col("__of")))
                .select(*names, (F.col("__first") + F.col("__own")).alias("__rank")))

    # Only lengths and ranks go through Python; the pieces themselves may be large.
    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, first, per, sequence, offset = sent.value.T
        # Runs are sorted by length and first piece; both fit in one number.
        keys = (length.astype(np.uint64) << np.uint64(48)) + first.astype(np.uint64)
        own_length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        k = np.searchsorted(keys, (own_length.astype(np.uint64) << np.uint64(48)) + rank.astype(np.uint64), "right") - 1
        among = rank - first[k]
        return pa.StructArray.from_arrays(
            [pa.array(sequence[k] + among // per[k]), pa.array(offset[k] + among % per[k] * own_length)], ["sequence_id", "offset"])

    return numbered.withColumn("__place", place("length", "__rank")).select(*names, "__place.*")
