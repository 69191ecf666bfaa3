"""Run one corpus job on a directory of tables and write its result."""

import argparse
from collections.abc import Sequence

from demandgrid.llm import queries
from demandgrid.session import build_session
from demandgrid.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = {job.__name__: job for job in queries.JOBS}
    parser = argparse.ArgumentParser(
        prog="demandgrid.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {jobs[name].__doc__.splitlines()[0]}" for name in jobs
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="the folder of tables")
    parser.add_argument("--output", required=True, help="folder for the result")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    args = parser.parse_args(argv)
    result_df = jobs[args.job](build_session(args.master), args.data)
    write_table(result_df, args.output, args.job).show(truncate=40)


if __name__ == "__main__":
    main()
