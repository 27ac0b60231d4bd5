"""Run a job from the command line."""

import argparse
import logging
from collections.abc import Mapping, Sequence

from wellfix.jobs import Job, all_jobs, options, get_job_summary
from wellfix.session import build_session
from wellfix.sources.warehouse import Warehouse


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder, instead of showing some rows",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    for name, default in options(job).items():
        flag = "--" + name.replace("_", "-")
        help_text = f"default: {default!r}"
        if name == "warehouse":
            parser.add_argument(
                flag,
                help="the root folder of the stored tables; default: a new scratch folder",
            )
            parser.add_argument(
                "--schema-prefix",
                default="",
                help="goes before the names of the layers' schemas",
            )
        elif name == "loaded_at":
            parser.add_argument(
                flag,
                help="the time to stamp rows with, in ISO 8601; default: the present",
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, type=type(default[0]), nargs="+", default=default, help=help_text
            )
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    description: str = "Reconcile the well locations that vendors report.",
) -> None:
    jobs = jobs or all_jobs()
    parser = argparse.ArgumentParser(prog="wellfix", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_options(
            subparsers.add_parser(
                name,
                help=get_job_summary(job).replace("%", "%%"),
                description=get_job_summary(job),
            ),
            job,
        )
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("wellfix").setLevel(logging.INFO)
    spark, job = build_session(args.master), jobs[args.job]
    job_kwargs = {name: getattr(args, name) for name in options(job)}
    try:
        if job_kwargs.get("warehouse"):
            job_kwargs["warehouse"] = Warehouse(
                spark, job_kwargs["warehouse"], args.schema_prefix
            )
        result_df = job(spark, args.data_dir, **job_kwargs)
    except ValueError as exc:
        parser.error(str(exc))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
