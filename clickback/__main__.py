"""Command line: run a job, a dry run, or the daily sync.

    python -m clickback job <name> --warehouse DIR [--as-of 2026-01-01] [--out PATH]
    python -m clickback dry-run --warehouse DIR
    python -m clickback sync --warehouse DIR --store DIR --transport package.module:function
    python -m clickback resume --warehouse DIR --store DIR --tag TAG --transport package.module:function

Jobs are the ``(spark, source_dir, config)`` functions of ``clickback.plans``.
Results are shown, or written as Parquet with ``--out`` (a path that must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from datetime import datetime, timezone

from clickback.config import SyncConfig
from clickback.plans import delivery, history, monitoring, selections, sync
from clickback.session import build_session
from clickback.sources.tables import load_sources, resolve_clock

JOB_MODULES = (selections, delivery, monitoring, history)


def _job(name: str):
    """A job: a public function of the plan modules taking ``(spark, source_dir, ...)``."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def _transport(spec: str):
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


def _config(args) -> SyncConfig:
    as_of = None
    if args.as_of:
        as_of = datetime.fromisoformat(args.as_of)
        as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    return SyncConfig(as_of=as_of, lookback_days=args.lookback_days, max_retries=args.max_retries,
                      include_renewals=args.include_renewals, enhanced=not args.no_personal_data)


def _emit(df, out: str | None) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(50, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickback")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("job", "dry-run", "sync", "resume"):
        p = sub.add_parser(name)
        if name == "job":
            p.add_argument("name")
        p.add_argument("--warehouse", required=True)
        p.add_argument("--as-of")
        p.add_argument("--lookback-days", type=int, default=30)
        p.add_argument("--max-retries", type=int, default=3)
        p.add_argument("--include-renewals", action="store_true")
        p.add_argument("--no-personal-data", action="store_true")
        p.add_argument("--master", default="local[*]")
        p.add_argument("--out")
        if name in ("sync", "resume"):
            p.add_argument("--store", required=True)
            p.add_argument("--transport", required=True)
            p.add_argument("--customer-id", required=True, help="the Google Ads account that receives the conversions")
        if name == "resume":
            p.add_argument("--tag", required=True)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    cfg = _config(args)
    if args.command == "job":
        _emit(_job(args.name)(spark, args.warehouse, cfg), args.out)
    elif args.command == "dry-run":
        _emit(selections.conversion_sync_dry_run(spark, args.warehouse, cfg), args.out)
    else:
        src = load_sources(spark, args.warehouse)
        cfg = resolve_clock(src, cfg)
        store = sync.Store.under(args.store)
        transport = _transport(args.transport)
        if args.command == "sync":
            _emit(sync.sync_run(spark, src, cfg, store, transport, args.customer_id).summary, args.out)
        else:
            _emit(sync.resume_sync(spark, src, cfg, store, args.tag, transport, args.customer_id), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
