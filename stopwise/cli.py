"""Run a job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from stopwise.jobs import JOBS
from stopwise.session import build_session
from stopwise.sources.tables import publish


def _build_parser(
    program: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--out", help="the folder for the result and whatever else is written"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default 20)"
        )
        if "force" in inspect.signature(job).parameters:
            command.add_argument(
                "--force", action="store_true", help="retrain even if saved"
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    program: str = "stopwise",
    jobs: Mapping[str, Callable] = JOBS,
) -> None:
    args = _build_parser(program, jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stopwise").setLevel(logging.INFO)

    job = jobs[args.job]
    cli_kwargs = {"out_dir": args.out, "force": getattr(args, "force", False)}
    job_kwargs = {
        k: v for k, v in cli_kwargs.items() if k in inspect.signature(job).parameters
    }
    try:
        result_df = job(build_session(), args.data_dir, **job_kwargs)
    except FileNotFoundError as error:
        raise SystemExit(f"{program}: {error}") from None
    if args.out:
        result_df = publish(result_df, f"{args.out}/results/{args.job}")
    result_df.show(args.show, truncate=40)
