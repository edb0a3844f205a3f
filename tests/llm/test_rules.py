"""Quality rules and personal data against plain Python. All personal data is made up."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodestream.llm import pii, quality
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = " ".join(f"word{i}" for i in range(60)) + "."


def counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts(spark):
    texts = [*ODD_TEXTS, "a b c a b c a b", "a a a a", "x y z\nx y z\n\nq", PLAIN, "# * | a&b"]
    rows = quality.judge_documents(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        wanted = counts(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == wanted
        assert row["base_failed"] == (wanted[0] < 50 or 100 * wanted[4] > 50 * wanted[0])
        assert not (row["kept"] and row["base_failed"])


def test_lines_are_cleaned_first(spark):
    symbols = "\n".join(" ".join(f"w{i}x{j}***" for i in range(10)) for j in range(9))
    rows = {r["doc_id"]: r for r in quality.judge_documents(
        documents(spark, [f"{PLAIN}\nHome\n{PLAIN[:9]}", symbols, f"{PLAIN}\n{symbols}"])).collect()}
    assert rows[0]["kept"] and rows[0]["clean_text"] == f"{PLAIN}\n{PLAIN[:9]}"
    assert not rows[1]["kept"] and not rows[2]["kept"]


def test_a_phrase_fails_short_lines_only(spark):
    texts = [f"{PLAIN} See our privacy policy for more.", f"{PLAIN}\nSee our privacy policy for more."]
    rows = {r["doc_id"]: r["clean_text"] for r in quality.judge_documents(documents(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: PLAIN}


def luhn(digits: str) -> bool:
    double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in double) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}


def spans(text: str | None) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (form, right) in FORMS.items()
            for m in re.finditer(form, text or "") if right(m[0])]


TEXTS = [*ODD_TEXTS, "é☃ a.b@c.de x@y z@w.v_u@t.s", "a@b.c..d@e.f @g.h a@b.c.", "1.2.3.4.5.6.7.8 001.2.3.255 256.1.1.1 9.9.9",
         "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111", "79927398713 4111111111111111 12", "+1 (555) 010-0199 +12 +1 2",
         "+49 30 1234567890123456", "1 " * 9000, "9" * 30_000, "a" * 30_000 + "@x", "a@" + "b." * 300 + "c", "4 " * 16 + "\n5105105105105100"]


def test_known_forms(spark):
    rows = pii.find_personal_data(documents(spark, TEXTS)).select(
        "doc_id", pii._written(pii._all_spans()).alias("spans"), F.size("added").alias("added")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row["spans"] == ",".join(spans(TEXTS[row["doc_id"]])) and row["added"] == 0


@pytest.fixture(scope="module")
def calls(spark):
    texts = [f"Please ring me +1 (555) 010-{i:04d} today" for i in range(20)]
    texts += ["Now ring me 555-010-7777 or not", "We sold 555-010-8888 units", None]
    return documents(spark, texts)


def test_context_finds_unseen_numbers(calls):
    rows = {r["doc_id"]: r["added"] for r in pii.find_personal_data(calls).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in rows[20]] == [("phone", 12, 24)]
    assert not rows[21] and not rows[22] and not rows[0]


def test_context_finds_as_many_unseen_numbers_as_known_ones(spark):
    texts = [f"Now ring me 555-010-{7000 + i} or not" for i in range(100)]
    texts += [f"Please ring me +1 (555) 010-{i:04d} today" for i in range(100)]
    # Amounts that stand behind all sorts of words, among them some that announce a few phones.
    texts += [f"We {words} {100_000 + i} units" for i in range(10) for words in ("limit to", "sold over", "made nearly")]
    texts += [f"We limit to +1 (555) 020-{i:04d} today" for i in range(10)]
    rows = {r["doc_id"]: r["added"] for r in pii.find_personal_data(documents(spark, texts)).collect()}
    assert all([(s["kind"], s["start"], s["end"]) for s in rows[i]] == [("phone", 12, 24)] for i in range(100))
    assert not any(rows[i] for i in range(100, len(texts)))


def test_masking(calls):
    masked = pii.mask_documents(calls)
    assert masked.columns == calls.columns
    rows = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert rows[3] == "Please ring me [phone] today" and rows[20] == "Now ring me [phone] or not"
    assert rows[21] == "We sold 555-010-8888 units" and rows[22] is None


def test_many_identifiers_in_one_text(spark):
    # Made-up addresses and numbers, on both sides of every block border, with wide characters.
    many = [f"é☃ 10.{i % 250}.{i % 7}.{i % 99} or a{i}@b.cd, 555-010-{i % 9000 + 1000}; " for i in range(40_000)]
    docs = documents(spark, ["".join(many), "😀" * 600 + "a@b.cd" + "x " * 600 + "1.2.3.4"])
    rows = {r["doc_id"]: r for r in pii.find_personal_data(docs).select(
        "doc_id", pii._written(pii._all_spans()).alias("spans"), F.size("number").alias("free")).collect()}
    assert rows[0]["spans"] == ",".join(spans("".join(many))) and rows[0]["free"] == len(many)
    masked = {r["doc_id"]: r["text"] for r in pii.mask_documents(docs).collect()}
    assert masked[0] == "".join(f"é☃ [ip] or [email], 555-010-{i % 9000 + 1000}; " for i in range(40_000))
    assert masked[1] == "😀" * 600 + "[email]" + " x" * 599 + " [ip]"


def test_masking_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "to a@b.cd", "s", 5, "r"), (None, None, None, None, None)],
                                 "doc_id long, text string, spans string, row_key int, row string")
    assert {tuple(r) for r in pii.mask_documents(docs).collect()} == {
        (1, "to [email]", "s", 5, "r"), (None, None, None, None, None)}


def test_documents_table(spark, sf):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    for row in pii.run_pii(spark, sf).collect():
        wanted = spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(",".join(wanted).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in FORMS] == [sum(s.startswith(k) for s in wanted) for k in FORMS]
        assert set(wanted) <= set(row["spans"].split(",")) | {""}


def test_empty_table(spark):
    none = documents(spark, ["x"]).limit(0)
    assert pii.find_personal_data(none).count() == quality.judge_documents(none).count() == 0
