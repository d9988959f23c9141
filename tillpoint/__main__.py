"""Command-line runner: ``python -m tillpoint JOB --input DIR --output DIR
[--checkpoint DIR] [--model DIR] [--work DIR] [--master URL]``.

Runs one job of ``tillpoint.plans`` over the tables in the input folder and
writes its result to the output folder as Parquet.  Streaming jobs keep their
checkpoints, staged replays and state under the checkpoint folder (which
becomes ``spark.checkpoint.dir``); clusters normally configure it already.
Jobs that keep a model (the online trainer's weight versions, the fitted
classifiers) store it under ``--model`` when given.  The ``live_*`` jobs read a
folder that keeps growing; ``--work`` names the folder in which they go on.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["purchases", "windows", "streams", "regression", "catalog", "text", "live"]


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"tillpoint.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillpoint", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--output", required=True, help="folder for the result (Parquet)")
    parser.add_argument("--checkpoint", help="shared folder for checkpoints and state")
    parser.add_argument("--model", help="folder for the job's model, for jobs that keep one")
    parser.add_argument("--work", help="folder in which a live job keeps its state and results")
    parser.add_argument("--master")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the result")
    args = parser.parse_args(argv)

    from tillpoint.session import build_session

    conf = {"spark.checkpoint.dir": args.checkpoint} if args.checkpoint else {}
    spark = build_session(args.master, f"tillpoint-{args.job}", conf)
    if args.checkpoint and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint)
    job = find_job(args.job)
    kwargs = {}
    if args.model:
        if "model_dir" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} keeps no model")
        kwargs["model_dir"] = args.model
    if args.work:
        kwargs["work_dir"] = args.work
    job(spark, args.input, **kwargs).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
