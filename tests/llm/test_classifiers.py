"""Language and toxicity models: held-out accuracy and odd rows."""

from __future__ import annotations

from lodestream.llm import html_text, language, shingle_join, token_counts, toxicity, vectors
from lodestream.llm.pieces import tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents


def test_language_of_unseen_documents(spark, sf):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language.run_language(spark, sf).collect() if r["held_out"] and truth[r["doc_id"]]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    texts = [*ODD_TEXTS, "1234 !!"]
    known = documents(spark, ["the of and", "der die das"] * 8, lang=["en", "de"] * 8)
    model = language.fit_language_model(known)
    rows = {r["doc_id"]: r for r in language.predict_language(documents(spark, texts), model).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        letters = any(c.isalpha() for c in text or "")
        assert rows[i]["lang_pred"] in ({"en", "de"} if letters else {"und"})
    untrained = language.predict_language(documents(spark, ["some words"]), language.fit_language_model(known.limit(0)))
    assert untrained.first()["lang_pred"] == "und"


def test_documents_stay_when_no_language_is_known(spark):
    docs = documents(spark, ["some words", "12 !", None, "des mots"], lang=[None] * 4)
    kept = language.keep_known_languages(docs, language.fit_language_model(docs))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["lang"]) for r in kept.collect()) == [(0, None), (3, None)]


def test_toxic_sentences_are_learned_from_document_labels(spark):
    # Made-up texts; "zorg" stands for an insult.
    second = [f"You zorg{chr(97 + i % 26)}" if i % 3 == 0 else "You helped" for i in range(240)]
    texts = [f"A calm line {i}. {s}. Bye now" for i, s in enumerate(second)]
    docs = documents(spark, texts, toxic=[int(i % 3 == 0) for i in range(240)])
    model = toxicity.fit_toxicity_model(docs)
    new = documents(spark, ["All is well. Such a zorgling today. Good night", "All is well. Good night", *ODD_TEXTS])
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(new, model).collect()}
    assert rows[0]["score"] >= 0.5 and [(s["start"], s["end"]) for s in rows[0]["spans"]] == [(12, 34)]
    assert all(rows[i]["score"] < 0.5 and not rows[i]["spans"] for i in range(1, len(rows)))


def test_toxicity_of_documents(spark, sf):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{sf}/labels.parquet").collect()}
    rows = toxicity.run_toxicity(spark, sf).collect()
    known = [r for r in rows if labels.get(r["doc_id"]) is not None]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in known) >= 0.93 * len(known)


def test_no_labels(spark):
    docs = documents(spark, ["some text"], toxic=[None])
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs)).first()["score"] < 0.5


def test_length_and_odd_letters_do_not_make_a_text_toxic():
    # Made-up weights; "zorg" stands for an insult.
    model = toxicity.SentenceModel({"zorg": 12.0, "line": 2.0}, -7.0)
    clean = "A calm line. Nothing to say here. "
    assert model.document(clean * 150_000)[0] < 0.5
    assert model.document("".join(f"Calm line {i}. " for i in range(150_000)))[0] < 0.5
    assert model.document("You ZORG now")[0] > 0.9 and model.document("You ZORG now in İzmir", True)[1][0][:2] == (0, 21)


def test_ids_stay_exact_beside_null_ones(spark):
    docs = spark.createDataFrame([(2**60 + 1, "some words"), (None, "more words")], "doc_id long, text string")
    for rows in (toxicity.score_toxicity(docs, toxicity.SentenceModel({}, -9.0)), language.predict_language(docs, None),
                 shingle_join.link_documents(docs), token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")),
                 html_text.extract_text(docs.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")),
                 vectors.link_vectors(docs.selectExpr("doc_id AS vec_id", "array(1f, 2f) AS embedding"))):
        assert {r[0] for r in rows.select(next(c for c in rows.columns if c.endswith("_id"))).collect()} == {None, 2**60 + 1}
