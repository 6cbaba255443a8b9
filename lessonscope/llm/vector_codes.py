"""Compression of vectors to short codes, one codebook entry for each part.

Vectors are cut into parts, and each part is replaced by the nearest entry of
its own codebook.  Entries are looked up by equal-average search: a part and an
entry whose component sums differ by s are at least s * s / width apart (squared), so
the entries are sorted by sum and looked at outwards from the part's own sum
until that bound exceeds the best distance found.  All arithmetic is on integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonscope.operators.joins import join_small
from lessonscope.session import work_dir

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Entries with neighbouring sums that are compared in one matrix product.
BLOCK = 32
# Parts compared at once, which bounds the memory of a task.
ROWS = 8192
# Beyond this, whole numbers have gaps in double precision.
EXACT = 2 ** 53
FIRST = ["vec_id is null", "vec_id", "vector"]
CODES = "vec_id bigint, label string, code string, error bigint"


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each part, the lower one of a tie, and its squared distance."""
    width = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    # Within a block, entries are in index order, so that the first minimum is the lowest.
    blocks = [np.sort(b) for b in np.array_split(order, -(-len(order) // BLOCK))]
    sums = [entries[b].sum(axis=1) for b in blocks]
    lowest, highest = np.array([s.min() for s in sums]), np.array([s.max() for s in sums])

    peak = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max()))
    kind = np.float64 if 4 * width * peak * peak < EXACT else np.int64
    own, inner = parts.sum(axis=1), (parts * parts).sum(axis=1)
    typed = parts.astype(kind)
    found = np.zeros(len(parts), dtype=np.int64)
    best = np.full(len(parts), np.iinfo(np.int64).max // max(width, 1))
    home = np.minimum(np.searchsorted(highest, own), len(blocks) - 1)

    def compare(rows: np.ndarray, block: int) -> np.ndarray:
        """Looks at a block for the rows that it may improve, and returns these rows."""
        gap = np.maximum(np.maximum(lowest[block] - own[rows], own[rows] - highest[block]), 0)
        rows = rows[gap * gap <= best[rows] * width]
        if rows.size:
            near = entries[blocks[block]]
            apart = (near * near).sum(axis=1) - (2 * (typed[rows] @ near.T.astype(kind))).astype(np.int64)
            nearest = apart.argmin(axis=1)
            distance = apart[np.arange(len(rows)), nearest] + inner[rows]
            index = blocks[block][nearest]
            better = (distance < best[rows]) | ((distance == best[rows]) & (index < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], index[better]
        return rows

    for start in np.unique(home):
        below = above = compare(np.flatnonzero(home == start), start)
        for step in range(1, len(blocks)):
            if start - step >= 0 and below.size:
                below = compare(below, start - step)
            if start + step < len(blocks) and above.size:
                above = compare(above, start + step)
    return found, best


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of equal size as rows of whole numbers, components scaled and rounded down."""
    components = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(components * SCALE).astype(np.int64).reshape(-1, size)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite and small enough to add up.

    Sums and distances of components up to 2^20 / size fit in 64 bits.  (NaN
    counts as the largest number.)
    """
    size = F.size(vector)
    limit = F.lit(2.0 ** 30 / SCALE)
    return ((size > 0) & (F.size(F.array_compact(vector)) == size)
            & (F.array_min(vector) * size >= -limit) & (F.array_max(vector) * size <= limit))


def _slices(size: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal where the size allows."""
    cuts = [size * n // parts for n in range(parts + 1)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _chunks(batches, size: int):
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            yield rows, whole_numbers(rows.column("vector"), size)


def _refined(vectors: DataFrame, books: list[np.ndarray], size: int) -> list[np.ndarray]:
    """Every entry replaced by the mean of the parts that are nearest to it.

    Tasks send one sum for each component of each entry; the driver gets as many numbers
    as the codebooks have.
    """
    slices = _slices(size, len(books))
    entries = len(books[0])

    def sums(batches):
        # Columns: the components of an entry, and how many parts it got.
        total = np.zeros((entries, size + len(slices)), dtype=np.int64)
        for _, numbers in _chunks(batches, size):
            for part, (cut, book) in enumerate(zip(slices, books)):
                found, _ = nearest_entries(numbers[:, cut], book)
                order = np.argsort(found, kind="stable")
                used, first = np.unique(found[order], return_index=True)
                total[used, cut] += np.add.reduceat(numbers[order, cut], first, axis=0)
                total[:, size + part] += np.bincount(found, minlength=entries)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    total = np.zeros((entries, size + len(slices)), dtype=np.int64)
    for cell, value in (vectors.select("vector").mapInArrow(sums, "cell bigint, total bigint")
                        .groupBy("cell").agg(F.sum("total")).collect()):
        total.ravel()[cell] = value
    refined = []
    for part, (cut, book) in enumerate(zip(slices, books)):
        count = total[:, size + part, None]
        refined.append(np.where(count > 0, total[:, cut] // np.maximum(count, 1), book))
    return refined


def train_codebooks(vectors: DataFrame, size: int, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook for each part, from ``vec_id`` and ``vector`` of size ``size``.

    Codebooks start as the parts of the vectors with the smallest identifiers
    (null last, then by vector) and are refined over all vectors ``rounds`` times.
    """
    first = vectors.select("vec_id", "vector").orderBy(*map(F.expr, FIRST)).limit(entries).collect()
    numbers = whole_numbers(pa.array([r.vector for r in first], pa.list_(pa.float64())), size)
    books = [numbers[:, cut] for cut in _slices(size, parts)]
    for _ in range(rounds if first else 0):
        books = _refined(vectors, books, size)
    return books


def encode(vectors: DataFrame, books: list[np.ndarray], size: int) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits for each part) and ``error``."""
    slices = _slices(size, len(books))
    digits = np.array([f"{n:02x}" for n in range(ENTRIES)])

    def codes(batches):
        for rows, numbers in _chunks(batches, size):
            code, error = np.full(len(numbers), ""), np.zeros(len(numbers), dtype=np.int64)
            for cut, book in zip(slices, books):
                found, distance = nearest_entries(numbers[:, cut], book)
                code, error = np.char.add(code, digits[found]), error + distance
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), rows.column("label"), pa.array(code, pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"])
    return vectors.select("vec_id", "label", "vector").mapInArrow(codes, CODES)


def compress(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> DataFrame:
    """Every vector as a code of ``parts`` codebook entries, with the error that this makes.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.  Components count in
    1024ths, rounded down.  Returns ``vec_id``, ``code``, ``error`` (squared distance to
    the coded vector), ``label_error`` (errors of all vectors with the same label, null
    being one) and ``codebooks_sha256`` (of all entries' components).

    Left out are null vectors and those with a null, infinite or NaN component, with a
    component beyond 2^20 / size, or of another size than that of the smallest
    identifier's vector.  Repeated rows stay repeated.  An empty table
    gives an empty result; other columns are ignored.
    """
    work_dir(embeddings.sparkSession)
    if not 0 < entries <= ENTRIES:
        raise ValueError(f"a codebook has 1 to {ENTRIES} entries")
    vectors = embeddings.select("vec_id", F.col("label").cast("string").alias("label"),
                                F.col("embedding").alias("vector")).where(usable(F.col("embedding")))
    first = vectors.select("vec_id", "vector").orderBy(*map(F.expr, FIRST)).first()
    length = len(first.vector) if first else parts
    vectors = vectors.where(F.size("vector") == length)
    books = train_codebooks(vectors, length, parts, entries, rounds)
    digest = hashlib.sha256(",".join(str(n) for book in books for n in book.ravel()).encode()).hexdigest()
    coded = encode(vectors, books, length).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return join_small(coded, by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
