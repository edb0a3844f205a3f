"""Fill-in-the-middle texts against a plain version of the same rule, and back."""

from __future__ import annotations

import hashlib
import re

from lodestream.llm import fill_middle
from tests.llm.rows import ODD_TEXTS, documents

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(doc_id, text):
    """Plan and output text of one document."""
    text = text or ""
    units = UNIT.findall(text)
    digest = sha(f"42:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return (len(units), "plain", None, None), text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return (len(units), "spm", len(prefix), len(middle)), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return (len(units), "psm", len(prefix), len(middle)), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_output_and_restored_text(spark):
    long = " ".join(f"wörd{i}" for i in range(30_000))
    texts = [*ODD_TEXTS * 3, "has a <P> mark", "almost <P mark <", long, long, long + "\n ", "y" * 200_000] * 2
    docs = documents(spark, texts)
    pieces = fill_middle.cut_pieces(docs)
    rows = fill_middle.digest_texts(pieces).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    forms = set()
    for row in rows:
        plan, output = plain_version(row["doc_id"], texts[row["doc_id"]])
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"]) == plan
        assert (row["output_sha256"], row["restored_sha256"]) == (sha(output), sha(texts[row["doc_id"]] or ""))
        forms.add(row["form"])
    assert forms == {"plain", "spm", "psm"}
    for row in fill_middle.join_texts(pieces).collect():
        assert (row["form"], row["text"]) == (lambda p, t: (p[1], t))(*plain_version(row["doc_id"], texts[row["doc_id"]]))


def test_large_ids_stay_exact_beside_null_ones_and_repeats_remain(spark):
    rows = [(2**60 + 1, "one two three"), (None, "one two three"), (7, "a b"), (7, "a b"), (7, "other text"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fill_middle.digest_texts(fill_middle.cut_pieces(docs)).collect()
    assert sorted((str(r["doc_id"]), r["restored_sha256"]) for r in got) == sorted((str(i), sha(t or "")) for i, t in rows)
    for row in got:
        assert row["output_sha256"] in {sha(plain_version(i, t)[1]) for i, t in rows if i == row["doc_id"]}


def test_empty_table(spark):
    none = documents(spark, ["x"]).limit(0)
    assert fill_middle.digest_texts(fill_middle.cut_pieces(none)).count() == 0
