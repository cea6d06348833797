"""Run one job from the command line.

    python -m viewhouse JOB ROOT [--warehouse PATH] [--out PATH] [--show N] [--master URL]

ROOT is the folder of source tables (``<name>.parquet``).  Jobs that write
use ``--warehouse`` as their warehouse (seeded from ROOT when a table is not
there yet); without it they write to a scratch warehouse.  The result is
shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from viewhouse.plans import audits, external, loads, marts, pipeline, reports

JOB_MODULES = (reports, marts, audits, loads, pipeline, external)


def jobs() -> dict:
    """Every public job runnable as ``job(spark, root)``, by function name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "root"] and optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m viewhouse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root")
    parser.add_argument("--warehouse")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    from viewhouse.session import build_session
    from viewhouse.sources.warehouse import Warehouse

    spark = build_session(args.master) if args.master else build_session()
    job = available[args.job]
    kwargs = {}
    if args.warehouse and "warehouse" in inspect.signature(job).parameters:
        kwargs["warehouse"] = Warehouse(spark, args.warehouse, seed=args.root)
    result = job(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
