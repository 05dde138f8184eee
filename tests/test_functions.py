"""Edge cases of the column helpers, cleaning rules and sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reviewmart.functions.columns import epoch_millis_to_day, rating_sentiment, split_words
from reviewmart.operators import clean, text
from reviewmart.sources import sinks


def test_sentiment_labels(spark):
    df = spark.createDataFrame([(2.0,), (2.5,), (3.5,), (4.0,), (None,), (float("nan"),), (6.0,), (0.0,)], "r double")
    got = [r[0] for r in df.select(rating_sentiment("r")).collect()]
    assert got == ["Negative", "Neutral", "Neutral", "Positive", "Neutral", "Neutral", "Positive", "Negative"]


def test_utc_days_ignore_session_zone(spark):
    df = spark.createDataFrame([(-1,), (1704067199999,), (1704067200000,), (None,)], "ms long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(epoch_millis_to_day("ms")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.date(1969, 12, 31), dt.date(2023, 12, 31), dt.date(2024, 1, 1), None]


def test_whitespace_tokens(spark):
    line = " a A\u001fa, 　b​c\x0bd\x85e "
    df = spark.createDataFrame([(1, line), (2, None), (3, ""), (4, " \t  ")], "line_id long, value string")
    got = [tuple(r) for r in text.tokenize_whitespace(df).orderBy("line_id", "position").collect()]
    assert got == [(1, 1, "a"), (1, 2, "A"), (1, 3, "a,"), (1, 4, "b​c"), (1, 5, "d"), (1, 6, "e")]
    assert [t for t in line.split()] == [g[2] for g in got]
    counts = {r.word: r["count"] for r in text.word_count(df).collect()}
    assert counts == {"a": 1, "A": 1, "a,": 1, "b​c": 1, "d": 1, "e": 1}
    assert df.select(F.size(split_words("value"))).collect()[1][0] is None


def test_drop_incomplete(spark):
    df = spark.createDataFrame(
        [(float("nan"), "x"), (4.0, None), (4.0, ""), (3.0, "  "), (None, "y")], "user_rating double, review_text string"
    )
    assert sorted(r.review_text for r in clean.drop_incomplete_reviews(df).collect()) == ["", "  "]


def test_text_and_table_sinks_refuse_existing_targets(spark, scratch):
    counts = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count long")
    path = os.path.join(scratch, "counts")
    sinks.write_word_counts_text(counts, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["a\t2", "b\t1"]
    with pytest.raises(Exception):
        sinks.write_word_counts_text(counts, path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS sink_db LOCATION '{scratch}/wh'")
    sinks.save_table_create(counts, "sink_db.tallies")
    with pytest.raises(Exception):
        sinks.save_table_create(counts, "sink_db.tallies")
    sinks.save_table_overwrite(counts.limit(1).where(F.col("word") == "a"), "sink_db.tallies")
    assert [tuple(r) for r in spark.table("sink_db.tallies").collect()] == [("a", 2)]


def test_text_files_and_sql_over_a_view(spark, scratch):
    from reviewmart.plans.refresh import save_word_counts
    from reviewmart.sources.text import read_text_lines

    path = os.path.join(scratch, "lines.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("to be or\nnot to be\n\n")
    lines = read_text_lines(spark, path)
    assert lines.count() == 3
    save_word_counts(lines, os.path.join(scratch, "out"))
    got = sorted(r.value for r in spark.read.text(os.path.join(scratch, "out")).collect())
    assert got == ["be\t2", "not\t1", "or\t1", "to\t2"]
    totals = sinks.sql_over_view(
        spark,
        spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "word string, word_count long"),
        "words",
        "SELECT word, SUM(word_count) AS word_count FROM words GROUP BY word",
    )
    assert sorted(map(tuple, totals.collect())) == [("a", 3), ("b", 5)]
    assert sinks.scan_table(spark, "words").count() == 3
