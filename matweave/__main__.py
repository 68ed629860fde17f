"""Command line: list the jobs, run one over tables, or multiply two text folders.

    python -m matweave list
    python -m matweave run matmul_text --tables /data/tables --out /data/out/product
    python -m matweave multiply /data/m /data/n /data/out/mn
    python -m matweave multiply /data/m /data/n /data/out/mn --form staged --stage /data/stage/mn
    python -m matweave multiply /data/m /data/n /data/out/mn --form bounded --shape 1000 5000 300
    spark-submit --py-files matweave.zip -m matweave run ...   (or a driver script calling main())

A job is any public function in ``matweave.plans`` that takes ``(spark, base_dir)``
and returns a DataFrame.
The session is taken from the environment (``spark-submit`` settings) when one
exists; otherwise a local session is started.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import DataFrame

import matweave.plans
from matweave.operators.bounded import Shape
from matweave.plans.text_products import FORMS, multiply_text


def jobs() -> dict[str, object]:
    """Job name -> function, for every ``(spark, base_dir) -> DataFrame`` function in the plans."""
    found = {}
    for info in pkgutil.iter_modules(matweave.plans.__path__):
        module = importlib.import_module(f"matweave.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if fn.__annotations__.get("return") not in ("DataFrame", DataFrame):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "base_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="matweave")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", required=True, help="folder for the result (must not exist)")
    times = sub.add_parser("multiply", help="multiply two folders of i,j,v text lines")
    times.add_argument("left", help="text folder of the left matrix")
    times.add_argument("right", help="text folder of the right matrix")
    times.add_argument("out", help="folder for the product's text lines (must not exist)")
    times.add_argument("--form", choices=FORMS, default="plain")
    times.add_argument("--stage", help="staged form: folder that keeps the partial products (must not exist)")
    times.add_argument("--shape", nargs=3, type=int, metavar=("M", "N", "P"), help="bounded form: M x N times N x P")
    times.add_argument("--prefix", default="part", help="beginning of the output files' names")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {summary}")
        return
    if args.command == "run" and args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `python -m matweave list`")
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        from matweave.session import local_session

        spark = local_session()
    if args.command == "multiply":
        shape = Shape(*args.shape) if args.shape else None
        multiply_text(spark, args.left, args.right, args.out, args.form, args.stage, shape, args.prefix)
        return
    registry[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
