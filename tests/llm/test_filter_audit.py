"""The filter audit against filters that are run one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from llm_rows import documents

from custlake.llm import filter_audit
from custlake.llm.filter_audit import Ranges, Trie, audit_filters

LABELS = "doc_id long, quality int, toxic int, part string"


def fails(text, copied):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": copied}


def by_hand(rows, labels):
    """Every part's figures from running the filters on the rows themselves."""
    least = {}
    for id_, text, _ in rows:
        if id_ is not None:
            least[text or ""] = min(id_, least.get(text or "", id_))
    marked = [(part or "", fails(text or "", id_ is not None and id_ > least[text or ""]),
               labels.get(id_, (0, 0))) for id_, text, part in rows]
    out = {}
    for part in {m[0] for m in marked}:
        own, shapley = [m for m in marked if m[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [m for m in left if m[1][name]]
                left = [m for m in left if not m[1][name]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(m[1][name] for m in own) - len(gone),
                    sum(m[1][name] and sum(m[1].values()) == 1 for m in own),
                    sum(m[2][0] == 1 for m in gone), sum(m[2][1] == 1 for m in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_audit_matches_filters_run_in_turn(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 2000)
    rng = random.Random(4)
    texts = [None, "", " ", "ÀB", " ", "A" * 9, "x" * 5000, "x" * 5001]
    texts += [" ".join(rng.choice(["été", "Ab", "c#", *map(str, range(k))]) for _ in range(rng.randrange(90, 130)))
              for k in (1, 5, 200, 900) for _ in range(6)]
    rows = [(k, rng.choice(texts), rng.choice(["en", "de", None, ""])) for k in range(200)]
    rows += [rows[0]] * 5 + [(None, texts[3], "en")] * 3
    labels = {k: (k % 2, (k + 1) % 3) for k in range(0, 200, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 mask", "2 part")
    known = spark.createDataFrame([(k, *v, "mine") for k, v in labels.items()], LABELS)
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in audit_filters(docs, known).collect()}
    assert got == by_hand(rows, labels)


def test_no_documents(spark):
    assert audit_filters(documents(spark, []), spark.createDataFrame([], LABELS)).count() == 0


def test_equal_texts_alone_end_at_one_node():
    trie, rng = Trie(), random.Random(1)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(8))) for _ in range(400)]
    nodes = [trie.insert(t) for t in texts]
    assert len(set(nodes)) == len(set(texts)) == len(set(zip(nodes, texts)))


def test_ranges_part_texts_that_begin_alike():
    texts = [b"same " * 50 + str(k).encode() for k in range(1000)]
    ranges = Ranges.dealt([(t, len(t)) for t in texts], 10)
    tasks = [ranges.task(t) for t in texts]
    assert max(map(tasks.count, set(tasks))) < 300
    # Texts alike in all that a sample holds are still shared out.
    alike = Ranges.dealt([(t[:100], len(t)) for t in texts], 10)
    tasks = [alike.task(t) for t in texts]
    assert max(map(tasks.count, set(tasks))) < 300
