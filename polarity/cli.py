"""Command line: ``python -m polarity <command> ...``.

Commands:

* ``assemble DATA OUT``: merge the raw tables of DATA into train/test corpus files.
* ``train DATA STORE``: fit word vectors and the three classifiers, save them in STORE.
* ``tune FAMILY DATA STORE``: grid-search one family, refit and save the winner.
* ``evaluate DATA STORE [--models MODEL ...]``: test F1 of saved models.
* ``stream STORE LOG_ROOT (--folder DIR | --host H --port P) [--duration S] [--models ...]``:
  score a live line stream, then compact the log.
* ``compact LOG TARGET MODEL ...``: one file per model in a new folder.
* ``audit AUDITED_LOG``: precision, recall and F1 per model of a hand-labelled log.

Unknown model or family names are rejected with exit status 2 before anything is written.
"""

from __future__ import annotations

import argparse
import sys

from polarity.operators.models import MODEL_NAMES, UnknownModel, check_names
from polarity.operators.tuning import FAMILIES, UnknownFamily, family


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="polarity", description="Sentiment jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("assemble")
    a.add_argument("data", help="folder of tables, or with --files of raw files")
    a.add_argument("out")
    a.add_argument("--files", nargs=3, metavar=("TWEETS_CSV", "REVIEWS", "SENTENCES"),
                   help="raw files in DATA: the tweet CSV, the review folder, the sentence files")
    a.add_argument("--files-per-split", type=int, default=None, help="CSV files of each split")
    t = sub.add_parser("train")
    t.add_argument("data")
    t.add_argument("store")
    t.add_argument("--csv", action="store_true", help="DATA holds the CSV files of a corpus")
    t.add_argument("--overwrite", action="store_true")
    t.add_argument("--vector-partitions", type=int, default=None,
                   help="partitions the word vectors train in (default 1)")
    u = sub.add_parser("tune")
    u.add_argument("family")
    u.add_argument("data")
    u.add_argument("store")
    u.add_argument("--csv", action="store_true", help="DATA holds the CSV files of a corpus")
    u.add_argument("--overwrite", action="store_true")
    e = sub.add_parser("evaluate")
    e.add_argument("data")
    e.add_argument("store")
    e.add_argument("--csv", action="store_true", help="DATA holds the CSV files of a corpus")
    e.add_argument("--models", nargs="+", default=list(MODEL_NAMES))
    s = sub.add_parser("stream")
    s.add_argument("store")
    s.add_argument("log_root")
    s.add_argument("--folder")
    s.add_argument("--host")
    s.add_argument("--port", type=int)
    s.add_argument("--duration", type=float, default=120.0)
    s.add_argument("--models", nargs="+", default=list(MODEL_NAMES))
    c = sub.add_parser("compact")
    c.add_argument("log")
    c.add_argument("target")
    c.add_argument("models", nargs="+")
    d = sub.add_parser("audit")
    d.add_argument("audited_log")
    return p


def _corpus(spark, args):
    """The corpus in ``args.data``: its table, or the CSV files that ``assemble`` wrote."""
    if args.csv:
        from polarity.sources.corpus_csv import read_corpus_csv

        return read_corpus_csv(spark, args.data)
    from polarity.session import read_table

    return read_table(spark, args.data, "corpus_rows")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        if args.command == "tune":
            family(args.family)
        if args.command in ("evaluate", "stream"):
            check_names(args.models)
        if args.command == "compact":
            check_names(args.models)
    except (UnknownFamily, UnknownModel) as exc:
        print(f"polarity: {exc}", file=sys.stderr)
        return 2

    from polarity.session import build_session

    spark = build_session(f"polarity-{args.command}")
    if args.command == "assemble":
        from polarity.plans.file_jobs import assemble_corpus, assemble_corpus_from_files

        if args.files:
            tweets, reviews, sentences = (f"{args.data.rstrip('/')}/{f}" for f in args.files)
            assemble_corpus_from_files(spark, tweets, reviews, sentences, args.out,
                                       files_per_split=args.files_per_split)
        else:
            assemble_corpus(spark, args.data, args.out, files_per_split=args.files_per_split)
    elif args.command == "train":
        from polarity.operators.models import ModelStore
        from polarity.operators.training import train_and_save

        train_and_save(_corpus(spark, args), ModelStore(args.store), MODEL_NAMES,
                       overwrite=args.overwrite, vector_partitions=args.vector_partitions)
    elif args.command == "tune":
        from polarity.plans.tuning_jobs import select_best_model

        select_best_model(spark, args.data, args.family, store_root=args.store,
                          overwrite=args.overwrite, corpus=_corpus(spark, args)).show(truncate=False)
    elif args.command == "evaluate":
        from polarity.operators import metrics
        from polarity.operators.models import ModelStore, score_with_models
        from polarity.operators.training import labelled_rows

        models = ModelStore(args.store).load(args.models)
        test = labelled_rows(_corpus(spark, args), "test")
        scored = score_with_models(test, models, ["row_index", "label"])
        metrics.with_f1(metrics.confusion_counts(scored, ["model"])).show()
    elif args.command == "stream":
        from polarity.operators.models import ModelStore
        from polarity.streaming.lines import read_line_stream
        from polarity.streaming.scoring import LogPaths, run_stream_for

        models = ModelStore(args.store).load(args.models)
        lines = read_line_stream(spark, folder=args.folder, host=args.host, port=args.port)
        run_stream_for(spark, lines, models, LogPaths(args.log_root),
                       duration_seconds=args.duration)
    elif args.command == "compact":
        from polarity.sources.prediction_log import compact_prediction_log

        compact_prediction_log(spark, args.log, args.target, args.models)
    elif args.command == "audit":
        from polarity.operators import metrics
        from polarity.sources.prediction_log import read_prediction_log

        log = read_prediction_log(spark, args.audited_log, hand_label=True) \
            .withColumnRenamed("hand_label", "label")
        metrics.precision_recall_f1(metrics.confusion_counts(log, ["model"])).show()
    return 0


__all__ = ["main", "FAMILIES"]
