"""Store token ids in document order, compressed with Re-Pair grammars.

A file holds blocks of consecutive documents. In each block the most frequent
pairs of neighbouring ids are replaced by new symbols, round after round, until
hardly any pair repeats; a block keeps its rules and, for each symbol, how many
ids it stands for, so any document of a block can be decoded without the ones
before it. The end id after each document is never part of a rule.

The files are Parquet with one row per block, so Spark's commit makes them
whole or absent and any store that Spark reaches can hold them.

Defined results: a null text has the end id alone; rows without a doc_id come
first; rows that repeat an id are all kept, next to each other; an empty table
gives empty files.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm.common import whole_text

#: A block and its pair counts fit a core's cache.
BLOCK_IDS = 1_000_000
_BITS = 18
_BINS = 1 << _BITS
#: Words whose ids a Python worker remembers before it forgets the later half.
REMEMBERED = 1_000_000
#: Bytes of text whose words are looked up together.
LOOKED_UP = 8_000_000
#: How the byte-level vocabulary spells a space and a line end.
_OPENING = ("\u0120", "\u010a")
_HEAD = re.compile(r"[^ \n]*")
_RUN = r"[\s\x0b\x{85}\pZ]{2}(?:[\s\x0b\x{85}\pZ]|\z)"  # for Arrow, whose \s is ASCII only
#: Latin, Greek and Cyrillic letters, then marks: the split pattern parts such a word between the two and nowhere else.
_PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481]+)([.,;:!?]*)")
#: How the byte-level vocabulary spells bytes that are no visible Latin-1 characters.
_SPELLED = dict(zip([*range(33), *range(127, 161), 173], range(256, 324)))
#: Marks document ends while rules are made, so that none crosses them; the end id itself may also stand for text.
_END = -1
BLOCKS = "part int, block int, size long, doc_ids array<long>, ends array<long>, first_rule int, rules binary, lengths binary, symbols binary"


def repair(ids: np.ndarray, first_rule: int, least: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (pairs, in order) that spell ``ids``; negative ids stay as they are.

    Each round counts pairs in hashed bins and takes the pair last seen in each
    frequent bin; where chosen pairs overlap, the left one wins.
    """
    seq, rules, next_rule = ids.astype(np.int32), [], first_rule
    while len(seq) > 1:
        left, right = seq[:-1], seq[1:]
        bins = ((left * np.int32(-1640531527) + right * np.int32(-2048144777)) >> np.int32(32 - _BITS)) & np.int32(_BINS - 1)
        bins = bins.astype(np.intp)  # once, not at each lookup
        bins[(left | right) < 0] = _BINS  # the bin of pairs that no rule may replace
        counts = np.bincount(bins, minlength=_BINS + 1)[:_BINS]
        frequent = np.append(counts >= max(least, int(counts.max()) // 64), False)
        at = np.flatnonzero(frequent.take(bins))
        own, a, b = bins.take(at), left.take(at), right.take(at)
        pair = np.zeros((2, _BINS), dtype=np.int32)
        pair[0, own], pair[1, own] = a, b
        same = np.flatnonzero((pair[0].take(own) == a) & (pair[1].take(own) == b))
        at, own = at.take(same), own.take(same)
        start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
        apart = np.flatnonzero((at - start) & 1 == 0)
        at, own = at.take(apart), own.take(apart)
        used = np.flatnonzero(np.bincount(own, minlength=_BINS) >= least)
        if not len(used):
            break
        number = np.zeros(_BINS, dtype=np.int32)
        number[used] = next_rule + np.arange(len(used))
        symbols = number.take(own)
        at, symbols = at[symbols > 0], symbols[symbols > 0]
        rules.append(pair[:, used].T)
        next_rule += len(used)
        stay = np.ones(len(seq), dtype=bool)
        stay[at + 1] = False
        seq[at] = symbols
        few = len(at) < len(seq) // 200
        seq = seq[stay]
        if few:
            break
    return seq, np.concatenate(rules) if rules else np.empty((0, 2), np.int32)


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for."""
    out: list[int] = []
    for a, b in rules.tolist():
        out.append((1 if a < first_rule else out[a - first_rule]) + (1 if b < first_rule else out[b - first_rule]))
    return np.array(out, dtype=np.int64)


def symbol_lengths(symbols: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    n, ruled = np.ones(len(symbols), dtype=np.int64), symbols >= first_rule
    n[ruled] = lengths[symbols[ruled] - first_rule]
    return n


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for: slices of a table that spells every symbol, document ends last."""
    spelled = []
    for a, b in rules.tolist():
        spelled.append([*([a] if a < first_rule else spelled[a - first_rule]), *([b] if b < first_rule else spelled[b - first_rule])])
    size = first_rule + int(lengths.sum())
    words = np.empty(size + 1, dtype=np.int32)
    words[:first_rule], words[size] = np.arange(first_rule), _END
    words[first_rule:size] = np.fromiter((x for s in spelled for x in s), dtype=np.int32, count=size - first_rule)
    begins = np.concatenate([np.arange(first_rule), first_rule + np.cumsum(lengths) - lengths, [size]]).astype(np.int32)
    n = symbol_lengths(symbols, lengths, first_rule)
    at = np.repeat(begins[symbols] - (np.cumsum(n) - n).astype(np.int32), n)
    at += np.arange(len(at), dtype=np.int32)
    return words[at].astype("<u4")


def spell(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that a few ``symbols`` stand for, by their own rules alone."""
    while (ruled := symbols >= first_rule).any():
        longer = np.repeat(symbols, 1 + ruled)
        at = (np.cumsum(1 + ruled) - 2)[ruled]
        longer[at], longer[at + 1] = rules[symbols[ruled] - first_rule].T
        symbols = longer
    return symbols.astype("<u4")


class WordEncoder:
    """Ids of whole texts by the tokenizers library, which sees each distinct word once.

    The byte-level split pattern lets no piece begin before a space or line
    end and go on after it, unless white space comes before. So the ids of a
    text are those of its words, each with the one space or line end before it.
    Of new words, plain ones go straight to the library's model, as splitting
    them would cost about as much as their ids. Others go to the library many at
    a time; the tokens that begin with a space or line end tell them apart again.
    A text where three characters of white space meet, or two at its end, goes
    to the library whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core already
        self.library, self.known = Tokenizer.from_str(definition), {}
        self.library.encode_special_tokens = True
        self.size = self.library.get_vocab_size()
        self.opening = np.array([(self.library.id_to_token(i) or "").startswith(_OPENING) for i in range(self.size)])

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("i", e.ids).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        known, marks, tokenize, others = self.known, {"": b""}, self.library.model.tokenize, []
        for word in words:
            if not (plain := _PLAIN.fullmatch(word)):
                others.append(word)
                continue
            letters, tail = plain.groups()
            if (ids := known.get(letters)) is None:
                piece = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_SPELLED)
                ids = array("i", [t.id for t in tokenize(_OPENING[0] + piece)]).tobytes()
            if tail not in marks:
                (marks[tail],) = self._ids([tail])
            known[word] = ids + marks[tail]
        words = others
        open_end = [w for w in words if not w or w[-1].isspace()]  # white space that the next word could join
        self.known.update(zip(open_end, self._ids([w if w[:1] == "\n" else " " + w for w in open_end])))
        words = [w for w in words if w and not w[-1].isspace()]
        for start in range(0, len(words), 500):
            some = words[start : start + 500]
            (ids,) = self._ids([(" " + " ".join(some)).replace(" \n", "\n")])
            at = (4 * np.flatnonzero(self.opening[np.frombuffer(ids, dtype=np.int32)])).tolist()
            self.known.update(zip(some, (ids[i:j] for i, j in zip(at, [*at[1:], len(ids)])), strict=True))

    def _spell(self, words: list[str]) -> list[bytes]:
        """The ids of each of the distinct ``words``."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))  # common words are met early
            new = [w for w in words if w not in self.known]
        self._learn(new)
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        runs = pc.match_substring_regex(pa.array(texts, pa.large_string()), _RUN).to_pylist()
        heads = [t if run else _HEAD.match(t)[0] for t, run in zip(texts, runs)]
        rests = [t[len(h) :].replace("\n", " \n") for t, h in zip(texts, heads)]
        words = pc.split_pattern(pa.array(["".join(rests)], pa.large_string()), " ").values[1:].dictionary_encode()
        spelled = self._spell(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        at = words.indices.to_numpy()
        sizes = np.fromiter(map(len, spelled), dtype=np.int64, count=len(spelled)) // 4
        begins, n = np.cumsum(sizes) - sizes, sizes[at]
        ends = np.concatenate([[0], np.cumsum(n)])
        places = np.repeat((begins[at] - ends[:-1]).astype(np.int32), n)
        places += np.arange(len(places), dtype=np.int32)
        ids = np.frombuffer(b"".join(spelled), dtype=np.int32)[places]
        cuts = ends[np.cumsum([0] + [r.count(" ") for r in rests])].tolist()
        return [head + ids[i:j].tobytes() for head, i, j in zip(self._ids(heads), cuts, cuts[1:])]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_token_blocks(docs: DataFrame, definition: str, path: str, end_id: int) -> None:
    """Encode ``text`` with the tokenizer of the JSON ``definition`` and write the blocks to the new folder ``path``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(shared.value), TaskContext.get().partitionId(), 0
        ids, parts, size = [], [], 0
        end = np.array([_END], dtype=np.int32).tobytes()

        def block() -> pa.RecordBatch:
            symbols, rules = repair(np.frombuffer(b"".join(parts), dtype=np.int32), encoder.size)
            ends = np.flatnonzero(symbols == _END)
            symbols[ends] = end_id
            row = {
                "part": part, "block": number, "size": size, "doc_ids": ids, "ends": ends.tolist(),
                "first_rule": encoder.size, "rules": rules.tobytes(), "lengths": rule_lengths(rules, encoder.size).tobytes(),
                "symbols": symbols.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=layout)

        long = pa.list_(pa.int64())
        layout = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("size", pa.int64()), ("doc_ids", long), ("ends", long), ("first_rule", pa.int32()),
                            ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
        for batch in batches:
            filled = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // LOOKED_UP
            cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                some = batch.slice(start, stop - start)
                for doc, own in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    ids.append(doc)
                    parts += own, end
                    size += len(own) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield block()
                        ids, parts, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    rows.mapInArrow(pack, BLOCKS).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it) and its packed ``ids`` with the end id."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    if blocks.count() <= 1_000_000:  # one short row for each block of some million ids
        starts = F.broadcast(starts)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], dtype=np.int32).reshape(-1, 2)
                lengths = np.frombuffer(row["lengths"], dtype=np.int64)
                symbols = np.frombuffer(row["symbols"], dtype=np.int32)
                ids = expand(symbols, rules, lengths, row["first_rule"])
                n = symbol_lengths(symbols, lengths, row["first_rule"])
                ends = np.cumsum(n)[np.array(row["ends"], dtype=np.int64)].tolist()
                begins = [0, *ends[:-1]]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["before"] + b for b in begins], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    return blocks.drop("size").join(starts, ["part", "block"]).mapInArrow(unpack, "doc_id long, start long, ids binary")


def read_documents(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and packed ``ids`` (with the end id) of the documents whose ``doc_id`` is in ``wanted``.

    Only blocks that hold one of them are read in full, and of these only the
    symbols of the wanted documents are expanded. Rows that repeat an id are
    all returned; ids that the files lack, and null, find nothing.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    places = blocks.select("part", "block", F.posexplode("doc_ids").alias("at", "doc_id"))
    found = places.join(wanted.select("doc_id"), "doc_id", "left_semi").groupBy("part", "block").agg(F.collect_list("at").alias("places"))
    columns = ["places", "doc_ids", "ends", "first_rule", "rules", "symbols"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], dtype=np.int32).reshape(-1, 2)
                symbols, ends = np.frombuffer(row["symbols"], dtype=np.int32), [-1, *row["ends"]]
                ids = [spell(symbols[ends[i] + 1 : ends[i + 1] + 1], rules, row["first_rule"]).tobytes() for i in row["places"]]
                yield pa.record_batch([pa.array([row["doc_ids"][i] for i in row["places"]], pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return blocks.join(found, ["part", "block"]).select(*columns).mapInArrow(unpack, "doc_id long, ids binary")
