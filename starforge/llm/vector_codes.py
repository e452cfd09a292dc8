"""Compress vectors to short codes: each part of a vector becomes the number of the
nearest entry in that part's codebook, learned from all vectors by k-means."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import broadcast_if_small
from starforge.session import checkpoint_dir

SCALE = 4096
BLOCK_VALUES = 1 << 20
_MARGIN = 1e-9  # far more than the rounding of the bounds, which are distances in doubles

# What is kept of each part of a vector, and its value before the first round, which no bound accepts.
_STATE = [("codes", np.uint8, 0), ("stamps", np.uint8, 0), ("nearest", np.float64, -1.0), ("second", np.float64, -np.inf)]


@dataclass
class Codebooks:
    """``rounds[t]`` has the entries of round ``t``: parts x entries x width, whole numbers."""

    rounds: list[np.ndarray]

    @property
    def entries(self) -> np.ndarray:
        return self.rounds[-1]

    def displacements(self) -> tuple[np.ndarray, np.ndarray]:
        """How far each entry lies from where it was in each earlier round, and how far
        the farthest of the others does: both rounds x parts x entries.

        This is the length of the summed moves.  Summing the lengths instead would
        count back-and-forth moves in full and loosen every bound.
        """
        moved = np.stack([np.sqrt(((self.entries - old).astype(np.float64) ** 2).sum(axis=2)) for old in self.rounds])
        others = np.repeat(moved[:, :, None, :], moved.shape[2], axis=2)
        others[:, :, np.arange(moved.shape[2]), np.arange(moved.shape[2])] = 0.0
        return moved, others.max(axis=3)


def assign(vectors: np.ndarray, state: dict[str, np.ndarray], books: Codebooks) -> tuple[np.ndarray, int]:
    """Bring ``state`` (rows x parts) up to the newest codebooks; returns how the sum
    and number of each entry's members change, and how many parts were compared in full.

    A part keeps its code while its distance to that entry, plus the entry's move since
    the distance was taken, stays below its distance to the second nearest, less the
    farthest move of any other.  Both distances carry the round they were taken in.
    Other parts are compared with every entry, exactly and with ties to the lower number.
    """
    entries, now = books.entries, len(books.rounds) - 1
    parts, count, width = entries.shape
    moved, others = books.displacements()
    change, compared = np.zeros((parts, count, width + 1), dtype=np.int64), 0
    for p in range(parts):
        code, stamp = state["codes"][:, p], state["stamps"][:, p]
        upper = state["nearest"][:, p] + moved[stamp, p, code]
        lower = state["second"][:, p] - others[stamp, p, code]
        rows = np.flatnonzero(~(upper * (1 + _MARGIN) < lower * (1 - _MARGIN)))
        compared += len(rows)
        if not len(rows):
            continue
        mine = vectors[rows, p * width:(p + 1) * width].astype(np.int64)
        distances = np.stack([((mine - entry) ** 2).sum(axis=1) for entry in entries[p]], axis=1)
        best = distances.argmin(axis=1)
        two = np.partition(distances, 1, axis=1)[:, :2] if count > 1 else np.hstack([distances, distances])
        first = state["nearest"][rows, p] < 0
        changed = first | (best != code[rows])
        counted = np.hstack([mine, np.ones((len(rows), 1), dtype=np.int64)])
        np.add.at(change[p], best[changed], counted[changed])
        np.subtract.at(change[p], code[rows][changed & ~first], counted[changed & ~first])
        state["codes"][rows, p], state["stamps"][rows, p] = best, now
        state["nearest"][rows, p] = np.sqrt(two[:, 0])
        state["second"][rows, p] = np.sqrt(two[:, 1]) if count > 1 else np.inf
    return change, compared


def _to_blocks(width: int, parts: int):
    """Rows to blocks: ids and labels as lists, vectors as one matrix of the smallest type."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), max(BLOCK_VALUES // width, 1)):
                rows = batch.slice(at, max(BLOCK_VALUES // width, 1))
                lists = rows.column("embedding")
                sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
                values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
                matrix = np.zeros((len(rows), width), dtype=np.int64)
                matrix[np.arange(width) < sizes[:, None]] = values.astype(np.int64)
                kind = np.result_type(*(np.min_scalar_type(x) for x in (matrix.min(), matrix.max(), -1)))
                state = {name: np.full((len(rows), parts), unset, dtype=t) for name, t, unset in _STATE}
                whole = lambda c: pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(c))
                yield pa.RecordBatch.from_arrays(
                    [whole("vec_id"), whole("label"), pa.array([kind.str]), pa.array([matrix.astype(kind).tobytes()]),
                     *[pa.array([state[name].tobytes()]) for name, *_ in _STATE],
                     pa.array([[]], pa.list_(pa.int64())), pa.array([0], pa.int64())],
                    names=["vec_id", "label", "kind", "matrix", *state, "change", "compared"])
    return run


def _opened(block: dict, width: int, parts: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    return (np.frombuffer(block["matrix"], dtype=block["kind"]).reshape(-1, width),
            {name: np.frombuffer(block[name], dtype=t).reshape(-1, parts).copy() for name, t, _ in _STATE})


def _next_round(books: Codebooks, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                row = batch.slice(n, 1)
                inner = row.select(["kind", "matrix", *[name for name, *_ in _STATE]]).to_pylist()[0]
                vectors, state = _opened(inner, width, len(books.entries))
                change, compared = assign(vectors, state, books)
                new = {name: pa.array([a.tobytes()]) for name, a in state.items()}
                new |= {"change": pa.array([change.ravel().tolist()], pa.list_(pa.int64())),
                        "compared": pa.array([compared], pa.int64())}
                yield pa.RecordBatch.from_arrays([new.get(c, row.column(c)) for c in row.schema.names], row.schema.names)
    return run


def _coded(books: Codebooks, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                row = batch.slice(n, 1)
                inner = row.select(["kind", "matrix", *[name for name, *_ in _STATE]]).to_pylist()[0]
                vectors, state = _opened(inner, width, len(books.entries))
                assign(vectors, state, books)
                chosen = books.entries[np.arange(len(books.entries)), state["codes"]].reshape(len(vectors), width)
                yield pa.RecordBatch.from_arrays(
                    [row.column("vec_id").flatten(), row.column("label").flatten(),
                     pa.array([codes.tobytes() for codes in state["codes"]], pa.binary()),
                     pa.array(((vectors - chosen) ** 2).sum(axis=1), pa.int64())],
                    names=["vec_id", "label", "code", "error"])
    return run


class _Rounds:
    """The stored blocks of the newest round.  The ones before are removed once the
    next are written, so that disk use does not grow with the number of rounds."""

    def __init__(self, blocks: DataFrame):
        self.spark, self.schema, self.path = blocks.sparkSession, blocks.schema, None
        self.replace(blocks)

    def replace(self, blocks: DataFrame) -> None:
        old, self.path = self.path, f"{checkpoint_dir(self.spark).rstrip('/')}/vector-blocks-{uuid.uuid4().hex}"
        blocks.write.parquet(self.path)
        if old:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def learn_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks they refer to.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Components become whole
    steps of 1/4096, and vectors are cut into ``parts`` equal parts.  Each part's codebook
    starts as the ``entries`` (at most 256) vectors with the smallest ids; each of the
    ``rounds`` assigns all parts and moves every entry to the mean of its members, rounded
    down.  An entry without members stays.  The codes (``vec_id``, ``label``, ``code`` with
    a byte for each part, and the squared ``error``) belong to the last codebooks.

    Vectors that are null or hold a null or non-finite component are left out.  Shorter
    ones are filled with zeros.  Fewer vectors than ``entries`` give fewer entries, and
    none give empty codebooks.  Rows that repeat an id are coded each.  Squared distances
    have to fit in 64 bits, so components may reach about 2**17 for a thousand dimensions.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = (vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
             .where(F.col("embedding").isNotNull() & F.forall("embedding", finite)))
    longest = whole.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(-(-longest // parts), 1) * parts
    first = whole.orderBy("vec_id", "embedding").limit(entries).collect()
    start = np.zeros((len(first), width), dtype=np.int64)
    for i, row in enumerate(first):
        start[i, :len(row["embedding"])] = np.floor(np.array(row["embedding"]) * SCALE)
    books = Codebooks([start.reshape(len(first), parts, width // parts).transpose(1, 0, 2)])
    kind = {c: whole.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    coded = f"vec_id {kind['vec_id']}, label {kind['label']}, code binary, error long"
    if not first:
        return spark.createDataFrame([], coded), books

    blocks = (f"vec_id array<{kind['vec_id']}>, label array<{kind['label']}>, kind string, matrix binary, "
              + ", ".join(f"{name} binary" for name, *_ in _STATE) + ", change array<long>, compared long")
    stored = _Rounds(whole.mapInArrow(_to_blocks(width, parts), blocks))
    totals = np.zeros((parts, len(first), width // parts + 1), dtype=np.int64)
    for _ in range(rounds):
        stored.replace(stored.read().mapInArrow(_next_round(books, width), blocks))
        change = stored.read().select(F.posexplode("change").alias("at", "by")).groupBy("at").agg(F.sum("by").alias("by"))
        for at, by in change.where("by != 0").collect():
            totals.flat[at] += by
        members = totals[:, :, -1:]
        books.rounds.append(np.where(members > 0, totals[:, :, :-1] // np.maximum(members, 1), books.entries))
    return stored.read().mapInArrow(_coded(books, width), coded), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error of all vectors of the same label; null is a label."""
    of_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(of_label), F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label")
