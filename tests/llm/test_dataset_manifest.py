"""The dataset manifest against a tree built leaf by leaf."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerworks.llm.dataset_manifest import leaf_digest, manifest, proof_report

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(fields) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def levels_above(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def path(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for nodes in levels[:-1]:
        run = at - at % 16
        found.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])))
        at //= 16
    return found


@pytest.fixture(scope="module")
def rows():
    """Made up: one source of three levels, one of a full run, lone leaves, nulls, odd letters and 20 sources in all."""
    sizes = {"hot": 600, None: 17, "ß": 16, "Z": 1} | {f"s{i}": 1 + i for i in range(16)}
    made, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 1
            text = None if number % 11 == 0 else "" if number % 13 == 0 else f"Text {number} ÄB"
            made.append((number, source, None if number % 7 == 0 else "de", number if number % 5 else None, text, "clash"))
    return made


def test_proofs_match_a_plain_tree(spark, rows):
    """Every fifth document is tried with a changed text, which must not be verified."""
    changed = leaf_digest(text=F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.doc_id: r for r in proof_report(documents, changed).collect()}
    assert len(found) == len(rows)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(r for r in rows if r[1] == s) for s in sources}
    trees = {s: levels_above([leaf(r[:5]) for r in members[s]]) for s in sources}
    top = levels_above([trees[s][-1][0] for s in sources])
    for place, source in enumerate(sources):
        for at, row in enumerate(members[source]):
            beside = path(trees[source], at) + path(top, place)
            text = row[4]
            if text and row[0] % 5 == 0:
                text = text.lower()
            folded = leaf((*row[:4], text))
            for left, right in beside:
                folded = digest(left + folded + right)
            assert found[row[0]] == (row[0], trees[source][0][at], trees[source][-1][0], top[-1][0],
                                     digest("".join(a + b for a, b in beside)), folded, folded == top[-1][0])


def test_odd_tables(spark):
    """Repeated rows are leaves of their own, a lone leaf is the root, and an empty table has no root."""
    one = spark.createDataFrame([(None, None, None, None, None, None)], SCHEMA)
    assert [(r.leaf, r.root, r.proof) for r in manifest(one).collect()] == [(digest("-----"), digest("-----"), [])]
    twice = proof_report(one.unionAll(one)).collect()
    assert [(r.doc_id, r.root, r.verified) for r in twice] == [(None, digest(digest("-----") * 2), True)] * 2
    assert manifest(one.limit(0)).count() == 0
