"""Command-line jobs, for ``spark-submit`` or ``python -m humeur.jobs``.

    track   --tables DIR --feed PATH --subject-id N --out DIR --checkpoint DIR [--interval "10 seconds"]
    train   --tables DIR --registry DIR [--task sentiment|language]
    select  --tables DIR --out DIR
    places  --feed PATH --out DIR --checkpoint DIR [--limit N] [--reset]
    compact TABLE --out DIR        (TABLE: archive, places or opinion)
    query   NAME --tables DIR --out DIR

``--tables`` names the folder of the lexicon, tracked-subject, model-store and archive
tables; ``--feed`` a landing folder of feed files (offset, received_at, value).
"""

from __future__ import annotations

import argparse
import importlib

from humeur.session import build_session
from humeur.streaming.common import AVAILABLE_NOW, Trigger

PLAN_MODULES = ("subjects", "text", "posts", "feed", "archive", "models", "lexicon", "streams")


def _trigger(args) -> Trigger:
    return AVAILABLE_NOW if args.once else Trigger(processing_time=args.interval)


def track(spark, args) -> None:
    from humeur.plans.streams import tracking_setup
    from humeur.sources.feed import read_feed_stream
    from humeur.streaming.tracking import OUTPUTS, run_tracking

    setup = tracking_setup(spark, args.tables, args.subject_id, OUTPUTS)
    run_tracking(read_feed_stream(spark, args.feed), setup, args.out, args.checkpoint, _trigger(args))


def train(spark, args) -> None:
    from humeur.plans import models
    fit = models.train_language_model if args.task == "language" else models.train_sentiment_model
    fit(spark, args.tables, registry_dir=args.registry).show(5)


def select(spark, args) -> None:
    from humeur.plans import models
    models.select_best_model(spark, args.tables, output_dir=args.out).show()


def places(spark, args) -> None:
    from humeur.sources.feed import read_feed_stream
    from humeur.streaming import feed_jobs
    from humeur.streaming.places import run_bounded_places

    generation = feed_jobs.new_generation() if args.reset else _current_generation(spark, args.out)
    stream = read_feed_stream(spark, args.feed)
    if args.limit:
        run_bounded_places(stream, f"{args.out}/places", f"{args.out}/progress", args.checkpoint, generation,
                           limit=args.limit, trigger=_trigger(args))
    else:
        feed_jobs.run_collect_places(stream, f"{args.out}/places", args.checkpoint, generation, _trigger(args))


def _current_generation(spark, out: str) -> int:
    from pyspark.sql.utils import AnalysisException

    from humeur.streaming import feed_jobs
    try:
        newest = spark.read.parquet(f"{out}/places").agg({"generation": "max"}).first()[0]
    except AnalysisException:
        newest = None
    return int(newest) if newest is not None else feed_jobs.new_generation()


def compact(spark, args) -> None:
    from humeur.streaming import feed_jobs, opinion

    {"archive": feed_jobs.compact_archive, "places": feed_jobs.compact_places,
     "opinion": opinion.compact_opinion_log}[args.table](spark, args.out)


def query(spark, args) -> None:
    for name in PLAN_MODULES:
        module = importlib.import_module(f"humeur.plans.{name}")
        fn = getattr(module, args.name, None)
        if callable(fn):
            fn(spark, args.tables).write.mode("errorifexists").parquet(args.out)
            return
    raise SystemExit(f"unknown query {args.name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="humeur")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("track")
    for flag in ("--tables", "--feed", "--out", "--checkpoint"):
        p.add_argument(flag, required=True)
    p.add_argument("--subject-id", type=int, required=True)
    p.add_argument("--interval", default="10 seconds")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p = sub.add_parser("train")
    p.add_argument("--tables", required=True)
    p.add_argument("--registry", required=True)
    p.add_argument("--task", choices=("sentiment", "language"), default="sentiment")
    p = sub.add_parser("select")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("places")
    for flag in ("--feed", "--out", "--checkpoint"):
        p.add_argument(flag, required=True)
    p.add_argument("--limit", type=int, default=0)
    p.add_argument("--reset", action="store_true", help="start a new generation of the place table")
    p.add_argument("--interval", default="2 seconds")
    p.add_argument("--once", action="store_true")
    p = sub.add_parser("compact")
    p.add_argument("table", choices=("archive", "places", "opinion"))
    p.add_argument("--out", required=True, help="the folder that the table's job appends to")
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"humeur-{args.job}")
    {"track": track, "train": train, "select": select, "places": places, "compact": compact,
     "query": query}[args.job](spark, args)


if __name__ == "__main__":
    main()
