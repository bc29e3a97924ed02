"""Run a corpus job on a folder of tables and write its output to the ``result`` table."""

import argparse
import inspect
from collections.abc import Sequence

from formsieve.llm import jobs
from formsieve.session import get_session, shuffle_settings, unless_configured
from formsieve.sources.scratch import require_disjoint_dirs
from formsieve.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(jobs, inspect.isfunction)
    jobs_by_name = {
        name: job
        for name, job in functions
        if "data_dir" in inspect.signature(job).parameters
    }
    parser = argparse.ArgumentParser(prog="formsieve.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--input", required=True, help="the folder to read")
    parser.add_argument("--output", required=True, help="the folder to write")
    parser.add_argument(
        "--master", help="a Spark master URL, if spark-submit does not set one"
    )
    options = parser.parse_args(argv)

    spark = get_session(options.master)
    require_disjoint_dirs(spark, options.input, options.output)
    with unless_configured(spark, shuffle_settings(spark, [options.input])):
        write_table(
            jobs_by_name[options.job](spark, options.input), options.output, "result"
        )


if __name__ == "__main__":
    main()
