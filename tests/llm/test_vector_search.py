"""Vector search and hard negatives against plain loops, on small made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.llm.bit_sliced import SlicedSegment, add_slices, top_k
from postsift.llm.hard_negatives import mine_hard_negatives
from postsift.llm.query_blocks import LARGEST, quantised, vector_rows

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block string"


def whole(vector, width):
    found = [int(np.clip(np.floor(float(np.float32(x)) * 256), -LARGEST, LARGEST)) for x in vector]
    return found + [0] * (width - len(found))


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, many copies, short and empty ones, NULLs, infinity and components of every size."""
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    vectors = [[x + draw.gauss(0, .3) for x in centres[i % 4]] for i in range(300)]
    vectors += [vectors[5]] * 80 + [[0.0] * 8, [1.0, 2.0], [], None, [None] * 8, [float("nan")] * 8, [1.0, float("inf")]]
    vectors += [[3e9, -1.0, 0.5], [-4000.5] * 8, [0.001] * 8]
    rows = [(i, v, None if i % 23 == 7 else i % 4 if i % 5 else 0, "s", "b") for i, v in enumerate(vectors)]
    return rows + [(None, vectors[0], 1, "s", "b"), (17, vectors[17], 17 % 4, "s", "b")]


@pytest.fixture(scope="module")
def usable(rows):
    return [(-1 if i is None else i, whole(v, 8), label) for i, v, label, *_ in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return vector_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", quantised(F.col("embedding"), 256), F.col("label"))


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def ranked(query_id, query, rows):
    """Other rows by score, ties by smaller id."""
    return sorted((-product(query, v), i, label) for i, v, label in rows if i != query_id)


def test_top_k_equals_plain_search(table, usable):
    queries = F.col("id") % 3 == 2
    got = [(r.query_id, r.rank, -1 if r.vec_id is None else r.vec_id, r.score) for r in top_k(table, table.where(queries), 7).collect()]
    asked = {i: v for i, v, _ in usable if i % 3 == 2 and i >= 0}
    want = [(i, rank + 1, other, -score) for i, v in asked.items() for rank, (score, other, _) in enumerate(ranked(i, v, usable)[:7])]
    assert sorted(got) == sorted(want)


def test_top_k_of_few_and_no_rows(table):
    few = table.where("id in (1, 2)")
    assert [(r.query_id, r.rank, r.vec_id) for r in top_k(few, few, 5).orderBy("query_id").collect()] == [(1, 1, 2), (2, 1, 1)]
    assert top_k(table.where("false"), few, 5).count() == top_k(few, few.where("false"), 5).count() == 0


def test_slices_add_up_and_bound_scores():
    draw = np.random.default_rng(1)
    bits = {w: draw.integers(0, 1 << 63, (5 + w, 2), dtype=np.uint64) for w in (0, 2, 3)}
    ones = lambda stack: np.unpackbits(stack.view(np.uint8), axis=-1, bitorder="little").astype(int)
    sums = add_slices(bits)
    assert (sum(ones(s) << i for i, s in enumerate(sums)) == sum(ones(s).sum(0) << w for w, s in bits.items())).all()

    vectors = draw.integers(-300, 300, (100, 16))
    segment = SlicedSegment(np.arange(100), vectors)
    for query in (vectors[3], np.zeros(16, int), -5 * vectors[9]):
        sums, offset, error, unit = segment.sums(query)
        about = offset + unit * sum((ones(s)[:100] << i for i, s in enumerate(sums)), np.zeros(100))
        assert (abs(about - vectors @ query) <= error).all()


def test_hard_negatives_equal_plain_search(table, usable):
    anchors = F.col("id") % 7 == 1
    got = [tuple(-1 if x is None else x for x in r) for r in mine_hard_negatives(table, table.where(anchors), 4, 3).collect()]
    known = [r for r in usable if r[2] is not None]
    want = []
    for anchor, vector, label in {i: (i, v, label) for i, v, label in known if i % 7 == 1 and i >= 0}.values():
        order = ranked(anchor, vector, known)
        for near, positive, _ in [r for r in order if r[2] == label][:4]:
            fits = [r for r in order if r[2] != label and 80 * -near <= 100 * -r[0] <= 100 * -near][:3]
            want += [(anchor, positive, rank + 1, i, -near, -score) for rank, (score, i, _) in enumerate(fits)]
    assert want and sorted(got) == sorted(want)
    assert mine_hard_negatives(table.where("false"), table.where(anchors)).count() == 0
