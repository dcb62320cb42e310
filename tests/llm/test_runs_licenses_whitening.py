"""Periodic runs, license scans and whitening against brute force, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillsight.llm import license_scan, periodic_runs, whitening
from tillsight.llm.queries import run_digests

DOCUMENT = "doc_id bigint, text string, label string, n_words string"
VECTOR = "vec_id bigint, embedding array<double>, n string"


# ---------------------------------------------------------------- periodic runs

def _runs(words: list) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run of two periods or more, by trying all."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= period:
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, end, period) for (start, end), period in found.items())


def test_runs_match_brute_force_in_batches_of_texts():
    draw = random.Random(7)
    for case in range(300):
        texts = [[draw.randrange(1 + case % 5) for _ in range(draw.randrange(30))]
                 for _ in range(draw.randrange(1, 5))]
        texts[0] = texts[0][:6] * (case % 6) + texts[0]
        lengths = [len(text) for text in texts]
        ends = np.repeat(np.cumsum(lengths), lengths)
        got = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), ends)
        offsets = np.cumsum(lengths) - lengths
        want = [(start + at, end + at, period) for text, at in zip(texts, offsets)
                for start, end, period in _runs(text)]
        assert sorted(zip(*(column.tolist() for column in got))) == sorted(want)


def test_collapsed_texts_keep_the_first_period(spark):
    # Invented lines that repeat, of odd and very long texts.
    rows = [(1, "so  it goes " * 5 + "on", "x", "y"), (2, None, None, None), (3, " \n", "", ""),
            (4, "no no no no", "", ""), (None, "a " * 6, "", ""), (1, "so it goes", "", ""),
            (5, " ".join(map(str, range(5000))) + " end" * 70_000, "", "")]
    got = periodic_runs.periodic_runs(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert [(row.doc_id, row.n_words, [tuple(run) for run in row.runs]) for row in got] == [
        (1, 16, [(0, 15, 3)]), (2, 0, []), (3, 0, []), (4, 4, []), (None, 6, [(0, 6, 1)]),
        (1, 3, []), (5, 75_000, [(5000, 70_000, 1)])]
    assert [row.collapsed_text[:13] for row in got[:6]] == [
        "so it goes on", "", "", "no no no no", "a", "so it goes"]
    assert got[6].collapsed_text.endswith(" 4999 end")
    assert periodic_runs.periodic_runs(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_longest_run_goes_to_the_first_of_equals(spark):
    row = run_digests(spark.createDataFrame([(1, "b " * 6 + "x " + "a " * 6, "", "")],
                                            DOCUMENT)).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 6, 1, 6000)


# ---------------------------------------------------------------- license scans

def test_phrases_and_notices_are_found_where_they_stand(spark):
    notice = next(iter(license_scan.NOTICES)).split()
    changed = " ".join([*notice[:20], "newly", "added", *notice[20:40], *notice[41:]])
    texts = [None, "", "MIT\tlicense, mit-license; emit license", "CC BY-NC 4.0", "gnu general public",
             "the GNU General Public License " * 3, f"Intro. {changed} end.",
             " ".join(notice[:12]), "all rights\n(reserved)", "word " * 60_000 + "apache License",
             "mİt license été"]
    rows = [(i, text, "x", "7") for i, text in enumerate(texts)]
    rows += [rows[3], (None, "mit license", None, None)]
    got = {row.doc_id: row for row in license_scan.scan_licenses(
        spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert len(got) == len(texts) + 1
    described = [(got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word,
                  got[i].base_labels, got[i].labels) for i in range(len(texts))]
    assert described == [
        (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (6, 2, 0, 2, "mit", "mit"),
        (5, 1, 0, 0, "cc-by", "cc-by"), (3, 0, None, None, "", ""), (15, 3, 1, 11, "gpl", "gpl"),
        (len(changed.replace("/", " ").split()) + 2, 0, None, None, "", "mit"),
        (12, 0, None, None, "", ""), (3, 0, None, None, "", "reserved"),
        (60_002, 1, 60_000, 60_000, "apache", "apache"), (3, 0, None, None, "", "")]
    assert got[None].base_labels == "mit"
    span = got[6].spans[0]
    assert span.start == 1 and 0.6 <= span.share < 1 and got[7].score < 0.6
    assert license_scan.scan_licenses(spark.createDataFrame([], DOCUMENT)).count() == 0


# ---------------------------------------------------------------- whitening

def test_characteristic_polynomial_and_roots_are_exact(spark):
    # Eigenvalues 0, 2, 2 and 5 in another basis.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = turn @ np.diag([0, 2, 2, 5]).astype(object) @ turn.T  # four times these values
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -1280, 384, -36, 1]
    assert [whitening.roots_above(polynomial, x) for x in (-1, 0, 7, 8, 19, 20)] == [4, 3, 3, 1, 1, 0]
    assert [whitening.root(polynomial, k, 10) for k in (1, 2, 3)] == [20 << 10, 8 << 10, 8 << 10]
    explained, vectors = whitening.components(spark, matrix, 4)
    assert np.allclose(explained, [20 / 36, 8 / 36, 8 / 36], atol=1e-15)
    assert np.abs(vectors.T @ vectors - np.eye(3)).max() < 1e-15
    assert np.abs(matrix.astype(float) @ vectors - vectors * [20, 8, 8]).max() < 1e-13


def test_whitened_vectors_match_a_decomposition_in_doubles(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(60, 5)) * [9, 5, 2, 1, 0.5] + 1000
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    odd = [(100, None, ""), (101, [], ""), (102, [1.0, None, 1.0, 1.0, 1.0], ""),
           (103, [float("nan")] * 5, ""), (104, [1.0, float("inf"), 1.0, 1.0, 1.0], ""),
           (105, [1.0, 2.0], "")]
    rows += [rows[0], (None, rows[1][1], None)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, VECTOR), count=4).toPandas()
    grid = np.floor(64 * np.array([row[1] for row in rows]))
    centred = grid - grid.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(grid))
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    white = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(np.abs(white) - np.abs(want)).max() < 1e-9
    assert np.abs(white.T @ white / len(white) - np.eye(4)).max() < 1e-12
    assert got["identity_error"].max() < 1e-12 and set(got["n"]) == {62}
    total = grid.astype(int).sum(axis=0)
    assert got["deviation"][::4].tolist() == ((62 * grid.astype(int) - total) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, VECTOR)).count() == 0


def test_very_large_entries_stay_exact(spark):
    rows = [(1, [1e15, 0.0], ""), (2, [-1e15, 1.0], ""), (3, [0.0, 5.0], "")]
    got = whitening.whiten(spark.createDataFrame(rows, VECTOR)).toPandas()
    assert len(got) == 6 and got["identity_error"].max() < 1e-4
