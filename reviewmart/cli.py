"""Command line for the batch jobs, for use with ``spark-submit``.

    spark-submit --py-files reviewmart.zip reviewmart/cli.py clean \\
        --input-review R --input-meta M --output-review OR --output-meta OM
    python -m reviewmart.cli publish --input-review OR --input-meta OM --table db.review_product
    python -m reviewmart.cli refresh --root ROOT --category All_Beauty --database reviews
    python -m reviewmart.cli word-count INPUT OUTPUT
    python -m reviewmart.cli job product_summary --tables LANDING --output OUT

Inputs and outputs are any Hadoop-style URIs; settings such as the master,
memory and ``spark.checkpoint.dir`` come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from reviewmart.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reviewmart", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("clean", help="clean both JSON Lines feeds into Parquet")
    c.add_argument("--input-review", required=True)
    c.add_argument("--input-meta", required=True)
    c.add_argument("--output-review", required=True)
    c.add_argument("--output-meta", required=True)
    c.add_argument("--files", type=int, default=24, help="output files per dataset (0: adaptive)")
    c.add_argument("--mode", default="PERMISSIVE", help="JSON parse mode")

    pb = sub.add_parser("publish", help="join cleaned datasets into the wide table")
    pb.add_argument("--input-review", required=True)
    pb.add_argument("--input-meta", required=True)
    pb.add_argument("--table", required=True)

    r = sub.add_parser("refresh", help="rebuild categories from raw feeds to checked marts")
    r.add_argument("--root", required=True, help="folder holding raw/review and raw/meta")
    r.add_argument("--category", action="append", required=True)
    r.add_argument("--database", required=True)
    r.add_argument("--fail-on-check", action="store_true", help="exit 1 when a check fails")

    w = sub.add_parser("word-count", help="count words of text files into a new folder")
    w.add_argument("input")
    w.add_argument("output")

    j = sub.add_parser("job", help="run a named job over a landing folder and write Parquet")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--output", required=True)
    return p


def _jobs():
    from reviewmart.jobs import approx, core, feeds, incremental, models, refresh, reviews, streaming, text

    named = {}
    for module in (core, feeds, reviews, text, approx, models, refresh, incremental, streaming):
        for attr in dir(module):
            if attr.endswith("_job"):
                named[attr[: -len("_job")]] = getattr(module, attr)
    return named


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"reviewmart-{args.command}")
    if args.command == "clean":
        from reviewmart.plans.refresh import clean_to_parquet
        from reviewmart.sources.jsonl import read_products_jsonl, read_reviews_jsonl

        clean_to_parquet(
            read_reviews_jsonl(spark, args.input_review, args.mode),
            read_products_jsonl(spark, args.input_meta, args.mode),
            args.output_review,
            args.output_meta,
            args.files or None,
        )
    elif args.command == "publish":
        from reviewmart.plans.refresh import publish_review_product

        publish_review_product(spark, args.input_review, args.input_meta, args.table)
    elif args.command == "refresh":
        from reviewmart.plans.refresh import full_refresh, read_category_feeds

        reviews, products = read_category_feeds(spark, args.root, args.category)
        report = full_refresh(spark, reviews, products, args.root, args.database).collect()
        for row in report:
            print("\t".join(str(v) for v in row))
        if args.fail_on_check and not all(row.passed for row in report):
            return 1
    elif args.command == "word-count":
        from reviewmart.plans.refresh import save_word_counts
        from reviewmart.sources.text import read_text_lines

        save_word_counts(read_text_lines(spark, args.input), args.output)
    elif args.command == "job":
        jobs = _jobs()
        if args.name not in jobs:
            print(f"unknown job {args.name}; known: {', '.join(sorted(jobs))}", file=sys.stderr)
            return 2
        jobs[args.name](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
