"""Each stage of the corpus pipeline on odd rows, and all of them together."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string, row string"

ENGLISH = "the house stood near the river and every morning people walked over the old bridge to their work in town while children played".split()
GERMAN = "das haus stand am fluss und jeden morgen gingen die leute über die alte brücke zur arbeit in die stadt während kinder spielten".split()


def _row(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, len(text or ""), "own score", "own language", "own row")


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents; the last columns have names that stages use inside."""
    draw = random.Random(4)
    rows = [_row(i, " ".join(draw.choices(GERMAN if i % 3 == 0 else ENGLISH, k=60)), "de" if i % 3 == 0 else "en", f"s{i % 4 // 3}") for i in range(100, 220)]
    rows += [_row(1, rows[1][1]), _row(2, None), _row(3, ""), _row(4, "12 34"), _row(None, rows[4][1], None, None), _row(None, rows[5][1])]
    rows += [_row(5, rows[7][1] + " first text"), _row(5, rows[8][1] + " other text", "de"), rows[2], rows[2]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _ids(rows):
    return sorted((r["doc_id"] for r in rows.collect()), key=str)


def _own_columns(rows):
    return set(map(tuple, rows.select("score", "lang_pred", "row").distinct().collect()))


def test_languages(spark, documents):
    kept = pipeline.keep_known_languages(spark, documents, "")
    assert kept.columns == documents.columns and _own_columns(kept) == {("own score", "own language", "own row")}
    assert _ids(kept) == [i for i in _ids(documents) if i not in (2, 3, 4)]
    assert {(r["doc_id"] % 3 == 0, r["lang"]) for r in kept.where("doc_id >= 100").collect()} == {(True, "de"), (False, "en")}


def test_near_duplicates(spark, documents):
    kept = pipeline.drop_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns and _own_columns(kept) == {("own score", "own language", "own row")}
    found = _ids(kept)
    assert found.count(None) == 2 and len(set(found)) == len(found) - 1
    assert 1 in found and 101 not in found and 2 in found and 3 not in found
    texts = [pipeline.drop_near_duplicates(spark, documents.repartition(n), "").where("doc_id = 5").collect() for n in (1, 7)]
    assert texts[0] == texts[1] and len(texts[0]) == 1


def test_secrets(spark, documents):
    """Made-up credentials for the test."""
    key = 'password = "%s"'
    extra = [_row(None, "one " + key % "Xk29fLq81mZp"), _row(None, "two " + key % "Qw83nVb62rTy"), _row(7, "nine " + key % "Lp47sDf90gHj")]
    plain = [_row(i, f"commit: {i:040x}") for i in range(300, 330)]
    docs = documents.unionByName(spark.createDataFrame(extra + plain, SCHEMA))
    hidden = pipeline.hide_secrets(spark, docs, "")
    assert hidden.columns == docs.columns and hidden.count() == docs.count()
    texts = {r["text"] for r in hidden.collect()}
    assert {f'{n} password = "[secret]"' for n in ("one", "two", "nine")} <= texts
    assert {r[1] for r in plain} <= texts


def test_mixing_and_packing(spark, documents):
    mixed = pipeline.mix_sources(spark, documents, "")
    assert mixed.columns == documents.columns and set(_ids(mixed)) == set(_ids(documents))
    pieces = pipeline.pack_sequences(spark, documents, "")
    assert set(_ids(pieces)) == set(_ids(documents))


def test_the_whole_pipeline(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    packed = {r["doc_id"] for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert {1, 100, None} <= packed and not packed & {2, 3, 4, 101}
    documents.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0
