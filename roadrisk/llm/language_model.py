"""Log probability of texts under a word model with backoff.

The model counts all words, pairs and triples of words of a corpus, however rare.
They form an automaton: a state is the last two words, an arc adds a word, and where
the corpus never had that word after the state, a failure arc leads at a price to the
state without its first word. One walk over a text adds up the prices of its arcs.

The automaton of a whole corpus fits no machine, and a text needs little of it. So
documents are cut into blocks of bounded size. Each block sends its distinct sequences
once, as sorted codes cut into ranges; each range adds up what all blocks sent and
returns how often the others had each code. With that, a block builds the arcs that its
own texts take, with the counts of the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.textscan import chunks, mix, scan_words, text_bytes

END, START = np.uint64(1), np.uint64(2)
CODE_BITS = 56
_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModelConfig:
    """prior: weight, in occurrences, of the shorter context's probability.

    block_bytes and range_bytes: text for one block and for one range of codes; they
    bound the memory of a task and change no result.
    """

    smoothing: float = 0.1
    prior: float = 2.0
    block_bytes: int = 8 << 20
    range_bytes: int = 8 << 20


def _packed(**columns) -> bytes:
    """Columns as compressed Arrow data."""
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _pack_numbers(values: np.ndarray) -> bytes:
    """Numbers from 0 on, with each of their bytes in a column of its own, which compresses far better."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8)
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return _packed(**{str(k): np.ascontiguousarray(planes[:, k]) for k in range(max(width, 1))})


def _unpack_numbers(data: bytes) -> np.ndarray:
    columns = _unpacked(data).columns
    planes = np.zeros((len(columns[0]), 8), np.uint8)
    for k, column in enumerate(columns):
        planes[:, k] = column
    return planes.view(np.uint64).ravel()


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """(block, texts): documents packed together, about ``size`` bytes of text each."""

    def run(batches):
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for rows in chunks(offsets, size):
                part = batch.slice(rows.start, rows.stop - rows.start)
                texts = _packed(doc_id=part.column(0), text=part.column(1), learn=part.column(2))
                yield pa.RecordBatch.from_pydict({"texts": pa.array([texts], pa.binary())})

    rows = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    return rows.mapInArrow(run, "texts binary").select(F.monotonically_increasing_id().alias("block"), "texts")


@dataclass(frozen=True)
class _Sequences:
    """Words, pairs and triples of a block.

    codes: distinct and sorted, those of single words even; n: how often the block's part of the corpus has each;
    first: where each text begins; words, pairs, triples: for each token, the place in codes of what ends with it.
    """

    codes: np.ndarray
    n: np.ndarray
    first: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray


def _sequences(texts: pa.RecordBatch) -> _Sequences:
    found, first, at = [], [np.zeros(1, np.int64)], 0
    for words in scan_words(texts.column(1)):
        ends = words.first[1:] + np.arange(len(words.first) - 1)
        found.append(np.insert(words.hash, words.first[1:], END))
        first.append(ends + 1 + at)
        at += len(found[-1])
    tokens, first = np.concatenate(found), np.concatenate(first)

    def before(values):
        shifted = np.concatenate([[START], values[:-1]])
        shifted[first[:-1]] = START
        return shifted

    pairs = mix(before(tokens) * _RATIO + tokens)
    triples = mix(before(pairs) * _RATIO + pairs)
    cut, one = np.uint64(64 - CODE_BITS), np.uint64(1)
    codes = np.concatenate([tokens >> cut & ~one, pairs >> cut | one, triples >> cut | one])
    order = np.argsort(codes)
    codes = codes[order]
    new = np.concatenate([[True], codes[1:] != codes[:-1]])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    learn = np.repeat(np.asarray(texts.column(2).to_numpy(zero_copy_only=False), bool), np.diff(first))
    codes = codes[new]
    return _Sequences(codes, np.bincount(place, np.tile(learn, 3), len(codes)).astype(np.int64), first, *np.split(place, 3))


def _sent(blocks: DataFrame, range_bits: int) -> DataFrame:
    """(part, block, gaps, n): the gaps between sorted codes of each block, with a row for every range of codes."""
    edges = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(CODE_BITS - range_bits)

    def run(batches):
        for batch in batches:
            for block, texts in zip(batch.column(0), batch.column(1), strict=True):
                own = _sequences(_unpacked(texts.as_py()))
                cuts = [*np.searchsorted(own.codes, edges).tolist(), len(own.codes)]
                for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part], pa.int64()), "block": pa.array([block.as_py()], pa.int64()),
                        "gaps": pa.array([_pack_numbers(np.diff(own.codes[a:b], prepend=np.uint64(0)))], pa.binary()), "n": pa.array([_pack_numbers(own.n[a:b])], pa.binary())})

    return blocks.mapInArrow(run, "part long, block long, gaps binary, n binary")


def _add_up(sent: pa.Table) -> pa.Table:
    """For each block, how often the others have its codes of one range, and the range's words in all and distinct ones."""
    codes = [np.cumsum(_unpack_numbers(x.as_py()), dtype=np.uint64) for x in sent["gaps"]]
    cuts = np.cumsum([len(x) for x in codes])[:-1]
    codes, own = np.concatenate(codes), np.concatenate([_unpack_numbers(x.as_py()).view(np.int64) for x in sent["n"]])
    others, total, distinct = np.zeros(len(codes), np.int64), 0, 0
    if len(codes):
        order = np.argsort(codes, kind="stable")  # merges the sorted runs
        codes = codes[order]
        new = np.concatenate([[True], codes[1:] != codes[:-1]])
        n = np.add.reduceat(own[order], np.flatnonzero(new))
        others[order] = n[np.cumsum(new) - 1]
        others -= own
        of_words = n[codes[new] & np.uint64(1) == 0]
        total, distinct = int(of_words.sum()), int(np.count_nonzero(of_words))
    rows = sent.num_rows
    return pa.table({"block": sent["block"], "part": sent["part"], "others": pa.array([_pack_numbers(x) for x in np.split(others, cuts)], pa.binary()),
                     "total": np.full(rows, total), "distinct": np.full(rows, distinct)})


def _walk(texts: pa.RecordBatch, others: np.ndarray, total: int, distinct: int, config: LanguageModelConfig) -> dict[str, object]:
    """Scores of a block's texts, from the arcs that they take."""
    own = _sequences(texts)
    n = own.n + others
    starts = int(n[own.words[own.first[1] - 1]])  # every text has one end, and one start

    def arcs(longer, state, shorter):
        """Chance of each token after a state: its own arc, or the failure arc and what follows from there."""
        seen = np.concatenate([[starts], n[state[:-1]]])
        seen[own.first[:-1]] = starts
        fail = config.prior / (seen + config.prior)
        return n[longer] / (seen + config.prior) + fail * shorter

    alone = (n[own.words] + config.smoothing) / (total + config.smoothing * (distinct + 1))
    chance = arcs(own.triples, own.pairs, arcs(own.pairs, own.words, alone))
    begin = own.first[:-1]
    return {"doc_id": texts.column(0), "n_tokens": np.diff(own.first), "n_known": np.add.reduceat(n[own.words] > 0, begin, dtype=np.int64),
            "train_tokens": np.full(len(begin), total), "base_score": np.add.reduceat(np.log10(alone), begin), "score": np.add.reduceat(np.log10(chance), begin)}


def score_texts(docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()) -> DataFrame:
    """Log10 probability of every text under a model of those marked for learning.

    docs: doc_id (long; rows with equal or null ids are scored apart), text, and learn, a
    boolean that is true for texts of the corpus (null: false). Tokens are runs of
    characters other than ASCII white space, A-Z in lower case, and one end for each
    text; a null text is empty. A token without context has the probability
    (c + 0.1) / (N + 0.1 * (V + 1)) with its count c, all N and the V distinct tokens.
    After a context that the corpus has C times, c times with this token, it has
    (c + 2 * p) / (C + 2), where p is its probability after the context without its
    first word.

    Returns doc_id, n_tokens, n_known (tokens that the corpus has), train_tokens (N),
    base_score (without context) and score. Over an empty corpus every token has
    probability 1. No documents give no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Both uses of blocks read this one exchange, which already groups them for the walk.
    blocks = _blocks(docs, config.block_bytes).repartition("block")
    range_bits = max(0, (size // config.range_bytes).bit_length())
    counts = _sent(blocks, range_bits).groupBy("part").applyInArrow(_add_up, "block long, part long, others binary, total long, distinct long")

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("part")
        others = np.concatenate([_unpack_numbers(x.as_py()).view(np.int64) for x in counts["others"]])
        total, distinct = (int(np.asarray(counts[x]).sum()) for x in ("total", "distinct"))
        return pa.table(_walk(_unpacked(texts["texts"][0].as_py()), others, total, distinct, config))

    return (blocks.groupBy("block").cogroup(counts.groupBy("block"))
            .applyInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
