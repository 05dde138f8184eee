"""Each stage of the corpus pipeline on rows that share ids or repeat. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from reviewmart.session import ship_package

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, words=40):
    draw = random.Random(seed)
    return " ".join(draw.choice("river stone light house garden winter paper music bridge cloud".split()) + str(draw.randint(0, 99)) for _ in range(words))


@pytest.fixture()
def tables(spark, tmp_path):
    ship_package(spark)
    base, near = _text(1, 200), _text(1, 200) + " end"
    leak = _text(9, 30)
    rows = [
        (1, base), (2, base), (2, _text(2)),  # of 1 and 2 the text of 2 stays, and so does its other text
        (3, _text(3)), (3, _text(3)), (3, _text(3)),  # one row three times
        (4, near), (4, _text(4)),  # nearly the text of 2, and another one
        (5, None), (6, ""), (None, _text(6)), (None, _text(6)), (7, "so " + leak + " it goes"), (7, _text(7)),
        *((100 + i, _text(100 + i) + " vile" * 4 + " awful" * 3) for i in range(30)), *((200 + i, _text(200 + i)) for i in range(60)),
    ]
    frames = {
        "documents": spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], COLUMNS),
        "labels": spark.createDataFrame([(i, 1, int(i < 200)) for i in [*range(100, 130), *range(200, 260)]], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string"),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path), rows


def _rows(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=repr)


def test_stages_keep_one_row_of_each_text(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert _rows(kept) == sorted((r for r in rows if not r[0] or not 100 <= r[0] < 200), key=repr)
    unique = corpus_pipeline.drop_exact_duplicates(spark, kept, folder)
    texts = {t or "": i for i, t in sorted(((i, t) for i, t in rows if not i or not 100 <= i < 200), key=lambda r: r[0] or 0)}
    assert sorted(((i, t or "") for i, t in _rows(unique)), key=repr) == sorted(((i, t) for t, i in texts.items()), key=repr)
    assert unique.columns == docs.columns
    apart = corpus_pipeline.drop_near_duplicates(spark, unique, folder)
    gone = set(_rows(unique)) - set(_rows(apart))
    assert gone == {(4, _text(1, 200) + " end")} and apart.columns == docs.columns
    clean = corpus_pipeline.drop_benchmark_leaks(spark, apart, folder)
    assert {i for i, _ in set(_rows(apart)) - set(_rows(clean))} == {7} and (7, _text(7)) in _rows(clean)
    tokens = corpus_pipeline.tokenise(spark, clean, folder)
    assert tokens.count() == clean.count()


def test_near_duplicates_keep_one_of_repeated_rows(spark, tables):
    folder, _ = tables
    docs = spark.createDataFrame([(3, _text(3), "en", "s", 0)] * 3 + [(None, _text(4), "en", "s", 0)] * 2, COLUMNS)
    assert _rows(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == [(3, _text(3)), (None, _text(4))]
    assert corpus_pipeline.drop_exact_duplicates(spark, docs.where("false"), folder).count() == 0


def test_the_whole_pipeline(spark, tables):
    folder, _ = tables
    found = corpus_pipeline.run(spark, folder)
    assert found.count() == 67 and found.columns == ["doc_id", "source", "ids"]
