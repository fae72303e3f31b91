"""Command line: run one job on a data folder and write or show its result.

    python -m feedscope daily_slice_metrics /data/app --param day=2026-03-31
    python -m feedscope metric_alerts /data/app --param as_of="2026-04-02 02:20" --output /out/alerts

Jobs are looked up by name in the ``feedscope.plans`` and ``feedscope.streaming`` modules;
``--param`` values are passed as keyword arguments (strings; numbers are converted).
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = [
    "feedscope.plans.daily", "feedscope.plans.etl", "feedscope.plans.reports",
    "feedscope.plans.alerts", "feedscope.plans.notifications", "feedscope.plans.experiments",
    "feedscope.plans.retention", "feedscope.plans.loaders", "feedscope.plans.engagement",
    "feedscope.plans.alert_rules", "feedscope.plans.experiment_planning",
    "feedscope.plans.predictions", "feedscope.streaming.jobs", "feedscope.streaming.loaders",
]

SHOWN = 50


def find_job(name: str):
    """The public job function called ``name``: first two parameters (spark, data_dir)."""
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if fn is not None and inspect.isfunction(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedscope", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--output", help="write the result as Parquet here (else show it)")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from feedscope.session import build_session

    active = SparkSession.getActiveSession()
    spark = active or build_session(master=args.master)
    params = dict(p.split("=", 1) for p in args.param)
    result = find_job(args.job)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(SHOWN, truncate=False)
        print(f"At most {SHOWN} rows are shown; --output writes all of them.")


if __name__ == "__main__":
    main()
