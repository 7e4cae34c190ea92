"""The filter audit against running every order of filters in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations
from math import factorial

from tallyspark.llm.filter_audit import audit_filters, document_filter_audit, failed_filters, lattice_edges

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    rng = random.Random(5)
    plain = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.choice([150, 199, 200, 260]))) for _ in range(40)]
    texts = plain + [" ".join(["same old words"] * 80), "A" * 50, "one # sign", "", " ", None, "\t\n", "x " * 30_000]
    texts += [p.replace("w1", "W1").replace("w2", "| ") for p in plain[:15]]
    rows = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""])) for i in range(400)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in rng.sample(range(450), 200)]
    return rows, labels


def by_running_all_orders(rows, labels):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))

    def failures(i, text):
        text = text or ""
        words = WORD.findall(text)
        found = {"A"} if len(words) < 200 else set()
        found |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        found |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        return found | ({"E"} if i is not None and i > first[text] else set())

    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    parts = defaultdict(list)
    for i, text, source in rows:
        parts[source or ""].append((i, failures(i, text)))
    result, shapley = {}, defaultdict(int)
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[part, f] += len(removed)
                failing = sum(f in d[1] for d in docs)
                result[part, "".join(order), step] = (
                    len(left), len(removed), failing - len(removed), sum(d[1] == {f} for d in docs),
                    sum(d[0] in good for d in removed), sum(d[0] in toxic for d in removed),
                )
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def seen(df):
    rows = [tuple(r) for r in df.collect()]
    found = {r[:3]: r[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def audited(spark, rows, labels):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, failed string")
    return audit_filters(failed_filters(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_audit_equals_running_every_order(spark):
    rows, labels = made_up_documents()
    rows += [rows[7], rows[7], (None, "", "web"), (None, rows[3][1], "web")]
    found = seen(audited(spark, rows, labels))
    assert found == by_running_all_orders(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_audit_of_few_rows_and_none(spark):
    assert seen(audited(spark, [], [])) == {}
    rows = [(1, " ".join(f"w{i}" for i in range(200)), "clean")]
    assert seen(audited(spark, rows, [])) == by_running_all_orders(rows, [])


def test_all_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{sf0001}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert seen(document_filter_audit(spark, sf0001)) == by_running_all_orders(rows, labels)


def test_every_order_crosses_one_edge_per_step():
    for n in range(1, 7):
        edges = lattice_edges(n)
        assert len(edges) == n * 2 ** (n - 1)
        for size in range(n):
            assert sum(orders for state, _, orders in edges if state.bit_count() == size) == factorial(n)
