"""The small golden feed pair, end to end from gzip JSON Lines files."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from reviewmart.operators import clean
from reviewmart.operators.staging import staged_rows
from reviewmart.plans import refresh

# Made-up review and listing lines, one of each kind of trouble.
REVIEW_LINES = [
    '{"rating":5,"title":"Great","text":"Love it","asin":"item1","parent_asin":"prod1","user_id":"user1","timestamp":1704067200000,"verified_purchase":true,"helpful_vote":2,"images":[]}',
    '{"rating":5,"title":"Great","text":"Love it","asin":"item1","parent_asin":"prod1","user_id":"user1","timestamp":1704067200000,"verified_purchase":true,"helpful_vote":2,"images":[{"attachment_type":"IMAGE"}]}',
    '{"rating":1,"title":"Bad","text":"Broke","asin":"item1","parent_asin":"prod1","user_id":"user0","timestamp":1704067200000,"verified_purchase":true,"helpful_vote":5}',
    '{"rating":2,"title":"Poor","text":"Too dry","asin":"item1","parent_asin":"prod1","user_id":"user2","timestamp":1704153599999,"verified_purchase":false,"helpful_vote":0}',
    '{"rating":3.5,"title":"Fine","text":"","asin":"item2","parent_asin":"prod1","user_id":"user3","timestamp":1704153600000}',
    '{"rating":4,"title":"Good","text":"Works","asin":"item3","parent_asin":"prod2","user_id":"user1","timestamp":1704153600000,"verified_purchase":true,"helpful_vote":1}',
    '{"title":"Unrated","asin":"item4","parent_asin":"prod3","user_id":"user4"}',
    '{"rating":1,"title":"Orphan","text":"No product","asin":"item9","parent_asin":"prod9","user_id":"user5","timestamp":1704326400000,"verified_purchase":true,"helpful_vote":9}',
    "not json",
]
META_LINES = [
    '{"parent_asin":"prod1","title":"Soap","average_rating":4.5,"description":["mild","bar"],"features":[],"main_category":"Demo","price":3.5,"rating_number":10,"store":"store1"}',
    '{"parent_asin":"prod1","title":"Soap","average_rating":4.5,"description":["mild","bar"],"features":[],"main_category":"Demo","price":3.5,"rating_number":10,"store":"store1"}',
    '{"parent_asin":"prod2","title":"Comb","price":5.0}',
    '{"parent_asin":"prod2","title":"Comb","price":6.0}',
    '{"parent_asin":"prod3","title":"Brush","price":"None"}',
    '{"parent_asin":"prod4","title":"Unreviewed"}',
]


def _write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


@pytest.fixture()
def golden_root(scratch):
    _write_gz(f"{scratch}/raw/review/Demo.jsonl.gz", REVIEW_LINES)
    _write_gz(f"{scratch}/raw/meta/meta_Demo.jsonl.gz", META_LINES)
    return scratch


def test_full_refresh_twice_gives_same_tables(spark, golden_root):
    raw_r, raw_p = refresh.read_category_feeds(spark, golden_root, ["Demo"])
    first = sorted(tuple(r) for r in refresh.full_refresh(spark, raw_r, raw_p, golden_root, "golden_db").collect())
    summary_1 = sorted(tuple(r) for r in spark.table("golden_db.demo_product_summary").collect())
    second = sorted(tuple(r) for r in refresh.full_refresh(spark, raw_r, raw_p, golden_root, "golden_db").collect())
    summary_2 = sorted(tuple(r) for r in spark.table("golden_db.demo_product_summary").collect())
    assert first == second and summary_1 == summary_2
    assert ("Demo", "not_null", "average_rating", 1, False) in first
    assert len(first) == 4
    assert spark.table("golden_db.demo_reviews_over_time").agg(F.sum("review_count")).collect()[0][0] == 7
    assert spark.table("golden_db.demo_stg_reviews").count() == 7


def test_clean_to_parquet_replaces_output(spark, golden_root, scratch):
    raw_r, raw_p = refresh.read_category_feeds(spark, golden_root, ["Demo"])
    raw_r, raw_p = raw_r.drop("category"), raw_p.drop("category")
    out_r, out_m = f"{scratch}/out/review", f"{scratch}/out/meta"
    refresh.clean_to_parquet(raw_r, raw_p, out_r, out_m)
    assert spark.read.parquet(out_r).count() == 8
    # 24 partitions; Spark writes no file for the ones left empty.
    assert 1 <= len([f for f in os.listdir(out_r) if f.endswith(".parquet")]) <= 24
    refresh.clean_to_parquet(raw_r.limit(0), raw_p.where(F.col("title") == "Comb"), out_r, out_m, partitions=2)
    assert spark.read.parquet(out_r).count() == 0
    assert spark.read.parquet(out_m).count() == 2


def test_word_outputs_are_new(spark, scratch):
    lines = spark.createDataFrame([("a b a",), ("B\tb",)], "value string")
    refresh.save_word_counts(lines, f"{scratch}/wc")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/wc").collect()) == ["B\t1", "a\t2", "b\t2"]
    with pytest.raises(Exception):
        refresh.save_word_counts(lines, f"{scratch}/wc")
    tallies = spark.createDataFrame([("w", 2), ("w", 3), ("W", 1)], "word string, word_count long")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS words_db LOCATION '{scratch}/words'")
    out = refresh.save_word_totals(tallies, "words_db.totals")
    assert sorted(map(tuple, out.collect())) == [("W", 1), ("w", 5)]
    with pytest.raises(Exception):
        refresh.save_word_totals(tallies, "words_db.totals")


def test_command_line_refresh(spark, golden_root, capsys):
    from reviewmart.cli import main

    assert main(["refresh", "--root", golden_root, "--category", "Demo", "--database", "cli_db"]) == 0
    out = capsys.readouterr().out
    assert "Demo\tnot_null\taverage_rating\t1\tFalse" in out
    assert main(["refresh", "--root", golden_root, "--category", "Demo", "--database", "cli_db",
                 "--fail-on-check"]) == 1
    assert main(["job", "no_such_job", "--tables", golden_root, "--output", f"{golden_root}/x"]) == 2


def test_command_line_clean_publish_and_word_count(spark, golden_root):
    from reviewmart.cli import main

    out_r, out_m = f"{golden_root}/clean/review", f"{golden_root}/clean/meta"
    assert main([
        "clean", "--input-review", f"{golden_root}/raw/review/Demo.jsonl.gz",
        "--input-meta", f"{golden_root}/raw/meta/meta_Demo.jsonl.gz",
        "--output-review", out_r, "--output-meta", out_m, "--files", "3",
    ]) == 0
    assert spark.read.parquet(out_r).count() == 8 and spark.read.parquet(out_m).count() == 6
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cli_pub LOCATION '{golden_root}/wh'")
    assert main(["publish", "--input-review", out_r, "--input-meta", out_m, "--table", "cli_pub.review_product"]) == 0
    assert spark.table("cli_pub.review_product").count() == 7
    text_path = f"{golden_root}/words.txt"
    with open(text_path, "w", encoding="utf-8") as f:
        f.write("a b\nb\n")
    assert main(["word-count", text_path, f"{golden_root}/wc"]) == 0
    assert sorted(r.value for r in spark.read.text(f"{golden_root}/wc").collect()) == ["a\t1", "b\t2"]


def test_publishing_again_where_the_catalog_lost_the_table(spark, golden_root, scratch):
    from reviewmart.sources.sinks import publish_view, save_table_overwrite

    spark.sql(f"CREATE DATABASE IF NOT EXISTS again_db LOCATION '{scratch}/again'")
    for rows in ([("a", 1), ("b", 2)], [("c", 3)]):
        frame = spark.createDataFrame(rows, "k string, n bigint")
        save_table_overwrite(frame, "again_db.wide")
        view = publish_view(frame, "`again_db`.`staged`")
        assert sorted(map(tuple, spark.table("again_db.wide").collect())) == sorted(map(tuple, view.collect())) == rows
        # A new session with a catalog of its own knows neither, but their files are still there.
        spark.sql("DROP TABLE again_db.wide")
        spark.sql("DROP TABLE again_db.staged_rows")
    # The view shows what is stored under it now.
    save_table_overwrite(spark.createDataFrame([("d", 4)], "k string, n bigint"), "again_db.staged_rows")
    assert spark.sql("SELECT n FROM again_db.staged").collect() == [(4,)]
