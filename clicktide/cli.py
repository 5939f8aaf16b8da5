"""Command line: run any job or continuous job with an input path and parameters.

    python -m clicktide list
    python -m clicktide run hot-items-report --input DATA_DIR --out OUT [--raw] [--set n=5]
    python -m clicktide stream hot-items --landing DIR --workdir DIR [--once] [--out OUT]

``--input`` is a data folder holding ``<table>.parquet`` tables; with
``--raw`` the behaviour jobs read a folder of raw CSV files instead.
``--set name=value`` overrides a job parameter; values are converted to the
type of the parameter's default.  ``--conf key=value`` sets Spark options.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clicktide.jobs import JOBS
from clicktide.session import build_session
from clicktide.streaming import continuous
from clicktide.streaming.click_folds import ClickFolds, SessionFolds
from clicktide.streaming.click_timers import ClickTimers
from clicktide.streaming.live_reports import LiveReports
from clicktide.streaming.user_totals import UserTotals

CONTINUOUS = {
    "click-ingest": continuous.ClickIngest,
    "behavior-csv-ingest": continuous.BehaviorCsvIngest,
    "running-click-counts": continuous.RunningClickCounts,
    "hot-items": continuous.HotItems,
    "top-urls": continuous.TopUrls,
    "active-users": continuous.ActiveUsers,
    "unique-visitors": continuous.UniqueVisitors,
    "frequent-users": continuous.FrequentUsers,
    "frequent-users-timed": continuous.FrequentUsersTimed,
    "user-window-clicks": continuous.UserWindowClicks,
    "session-clicks": continuous.SessionClicks,
    "word-counts": continuous.WordCounts,
    "arrival-timers": continuous.ArrivalTimers,
    "count-windows": continuous.CountWindows,
    "running-word-counts": continuous.RunningWordCounts,
    "click-text-sink": continuous.ClickTextSink,
    "live-reports": LiveReports,
    "click-timers": ClickTimers,
    "user-totals": UserTotals,
    "click-folds": ClickFolds,
    "session-folds": SessionFolds,
}


def _guess(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def _convert(fn, params: list[str]) -> dict:
    sig = inspect.signature(fn)
    open_ended = any(p.kind is p.VAR_KEYWORD for p in sig.parameters.values())
    out = {}
    for item in params:
        name, _, text = item.partition("=")
        if name not in sig.parameters:
            if open_ended:
                out[name] = _guess(text)
                continue
            raise SystemExit(f"unknown parameter {name!r}; known: {', '.join(sig.parameters)}")
        default = sig.parameters[name].default
        if isinstance(default, bool):
            out[name] = text.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(text)
        elif isinstance(default, float):
            out[name] = float(text)
        else:
            out[name] = text
    return out


def _conf(items: list[str]) -> dict:
    return dict(i.split("=", 1) for i in items)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clicktide", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list jobs and continuous jobs")

    run = sub.add_parser("run", help="run a job once")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--input", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--raw", action="store_true", help="read raw behaviour CSV files")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    run.add_argument("--master")

    stream = sub.add_parser("stream", help="run a continuous job")
    stream.add_argument("job_name", metavar="job", choices=sorted(CONTINUOUS))
    stream.add_argument("--landing", required=True)
    stream.add_argument("--workdir", required=True)
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stream.add_argument(
        "--input-complete", action="store_true", help="with --once: no more files will land, so report what is still open"
    )
    stream.add_argument("--out", help="write the current result here after an --once run")
    stream.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    stream.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    stream.add_argument("--master")

    args = parser.parse_args(argv)
    if args.command == "list":
        print("jobs:", " ".join(sorted(JOBS)))
        print("continuous jobs:", " ".join(sorted(CONTINUOUS)))
        return 0

    spark = build_session(f"clicktide-{getattr(args, 'job', None) or args.job_name}", args.master, **_conf(args.conf))
    if args.command == "run":
        fn = JOBS[args.job]
        params = _convert(fn, args.set)
        if args.raw:
            if "raw" not in inspect.signature(fn).parameters:
                raise SystemExit(f"{args.job} does not read raw CSV files")
            params["raw"] = True
        fn(spark, args.input, args.out, **params)
        return 0

    cls = CONTINUOUS[args.job_name]
    job = cls(args.workdir, **_convert(cls.__init__, args.set))
    if args.once:
        job.run(spark, args.landing, available_now=True)
        if args.input_complete and hasattr(job, "close_input"):
            job.close_input(spark)
        if args.out:
            job.result(spark).write.mode("errorifexists").parquet(args.out)
        return 0
    job.run(spark, args.landing, available_now=False, max_files_per_trigger=None)
    spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
