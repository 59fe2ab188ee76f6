"""Searches over embeddings, whitening and periodic runs against brute force, on small rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from credence.llm import characteristic, periodic_runs, top_products, whitening

NUMBERS = np.random.default_rng(5)
SCHEMA = "vec_id long, embedding array<float>, label int, c string, v int"


def vectors(spark, rows):
    """Rows with extra columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x", 2) for i, v in rows], SCHEMA)


ODD_VECTORS = [None, [], [0.1] * 3, [None] + [0.1] * 7, [float("nan")] + [0.1] * 7, [float("inf")] * 8, [-float("inf")] + [0.0] * 7]


def some_vectors(n):
    """Random vectors, of which some are equal; the first ids hold odd ones."""
    rows = NUMBERS.normal(size=(n, 8)).astype(np.float32)
    rows[n // 2 : n // 2 + n // 5] = rows[0]
    return list(enumerate(ODD_VECTORS)) + [(i + len(ODD_VECTORS), v.tolist()) for i, v in enumerate(rows)]


@pytest.mark.parametrize("n", [3, 200])
def test_largest_products_match_brute_force(spark, monkeypatch, n):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 32)
    rows = some_vectors(n)
    table = vectors(spark, rows + rows[8:10] + [(None, rows[9][1])])
    got = top_products.largest_products(table, F.col("vec_id") % 3 == 0, k=5, scale=256).collect()
    whole = {i: np.floor(256 * np.array(v, dtype=np.float64)).astype(int) for i, v in rows[len(ODD_VECTORS):]}
    wanted = []
    for q in whole:
        if q % 3 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            wanted += [(q, place + 1, i, -score) for place, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_large_products_are_exact(spark):
    a, b = 2**22 + 1, 2**22 + 3
    got = top_products.largest_products(vectors(spark, [(0, [a, a, 1]), (1, [b, a, 0]), (2, [0, 0, 0])]), F.col("vec_id") == 0, k=2, scale=256)
    assert [r["score"] for r in got.orderBy("rank").collect()] == [256 * 256 * (a * b + a * a), 0]


def test_whitening_matches_a_plain_decomposition(spark):
    rows = some_vectors(300)
    table = vectors(spark, rows + [(None, rows[-1][1])])
    got = whitening.whiten_vectors(table, components=5, scale=64).where("id is not null").orderBy("id", "component").collect()
    x = np.floor(64 * np.array([v for _, v in rows[len(ODD_VECTORS):]], dtype=np.float64))
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    wanted = (x - sums / n) @ axes[:, :5] / np.sqrt(values[:5])
    assert [r["id"] for r in got[::5]] == [i for i, _ in rows[len(ODD_VECTORS):]]
    assert np.allclose(np.abs([r["whitened"] for r in got]), np.abs(wanted).ravel(), atol=1e-9)
    assert [int(r["deviation"]) for r in got[::5]] == ((n * x - sums) ** 2).sum(axis=1).astype(int).tolist()
    assert np.allclose([r["explained"] for r in got[:5]], values[:5] / values.sum(), rtol=1e-12)
    assert {r["n"] for r in got} == {n} and max(r["identity_error"] for r in got) < 1e-9


def test_only_directions_in_which_vectors_differ_are_components(spark):
    flat = whitening.whiten_vectors(vectors(spark, [(0, [1, 1, 0]), (1, [2, 2, 0]), (2, [4, 4, 0]), (2, [4, 4, 0])]))
    assert [(r["id"], r["component"]) for r in flat.orderBy("id").collect()] == [(0, 1), (1, 1), (2, 1), (2, 1)]
    assert whitening.whiten_vectors(vectors(spark, [(0, [1, 1]), (1, [1, 1])])).count() == 0


def test_empty_tables_of_vectors(spark):
    for rows in ([], [(1, None)]):
        assert top_products.largest_products(vectors(spark, rows), F.lit(True)).count() == 0
        assert whitening.whiten_vectors(vectors(spark, rows)).count() == 0


def test_repeated_eigenvalues_have_orthogonal_vectors():
    matrix = np.diag([4, 4, 4, 1, 0]).astype(object)
    moduli = characteristic.primes(3)
    polynomial = characteristic.from_residues(characteristic.polynomials_modulo(matrix, moduli), moduli)
    assert polynomial == [0, 64, -112, 60, -13, 1] and characteristic.positive_roots(polynomial) == 4
    found = [characteristic.root(polynomial, place, 14) for place in (1, 2, 3, 4)]
    assert [(v >> characteristic.ROOT_BITS, larger) for v, larger in found] == [(4, 0), (4, 0), (4, 0), (1, 3)]
    axes = np.array(characteristic.eigenvectors(matrix, found[0][0], 3))
    assert np.allclose(axes @ axes.T, np.eye(3)) and np.allclose(axes[:, 3:], 0)


def plain_runs(words):
    """All runs by trying every period at every word."""
    n, runs = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                runs.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, q, length) for (start, length), q in runs.items())


def periodic_texts():
    rnd = random.Random(3)
    texts = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a " * 3000, "a b " * 700 + "a a a a a a", "\x0b".join("xyz" * 40)]
    for _ in range(150):
        words = []
        while len(words) < rnd.choice([10, 100, 900]):
            block = [rnd.choice("abcdefgh") for _ in range(rnd.choice([1, 1, 2, 3, 4, 7, 8, 12, 31, 32, 60]))]
            words += (block * 12)[: rnd.randint(1, len(block) * rnd.choice([1, 4, 5, 11]))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("tile_blocks", [2, 3, 64])
def test_periodic_runs_match_brute_force(spark, monkeypatch, tile_blocks):
    texts = periodic_texts()
    rows = [(k, t, "x", 1) for k, t in enumerate(texts + texts[:5])] + [(None, texts[6], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, runs int")
    if tile_blocks != 64:
        # Tiles of another size give the same runs; the search is called here, since tasks read the constant themselves.
        monkeypatch.setattr(periodic_runs, "TILE_BLOCKS", tile_blocks)
        check_fragments(texts)
        return
    got = periodic_runs.collapse_periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (row["text"] or "").split()
        runs = plain_runs(words)
        dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
        assert list(map(tuple, row["runs"])) == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def check_fragments(texts):
    """Fragments of each period, stitched here, are the runs."""
    for text in texts[7:80]:
        words = text.split()
        codes = np.array([ord(w[0]) for w in words] + [0], dtype=np.int64)
        found, octave = set(), 1
        while 4 * octave <= len(words):
            windows = np.array([hash(codes[i : i + octave].tobytes()) % (1 << 63) for i in range(len(codes))], dtype=np.uint64)
            pieces = {}
            for q, start, end in sorted(periodic_runs.octave_fragments(codes, windows, octave)):
                row = pieces.setdefault(q, [])
                if row and start <= row[-1][1]:
                    row[-1][1] = max(end, row[-1][1])
                else:
                    row.append([start, end])
            found |= {(s, q, e - s + q) for q, row in pieces.items() for s, e in row if e - s + q >= max(6, 4 * q)}
            octave *= 2
        assert sorted(found) == plain_runs(words)


def test_no_documents_no_runs(spark):
    assert periodic_runs.collapse_periodic_runs(spark.createDataFrame([], "text string")).count() == 0
