"""Write a corpus report as Parquet: ``python -m dockclock.llm REPORT --data DATA --out OUT``."""

import argparse
from collections.abc import Sequence

from dockclock.llm import jobs
from dockclock.session import build_session

REPORTS = (
    jobs.benchmark_overlap,
    jobs.balanced_shards,
    jobs.document_languages,
    jobs.line_quality,
    jobs.repeated_passages,
    jobs.simhash_groups,
    jobs.source_mix,
    jobs.url_verdicts,
)
# These reports train a model on a table of labelled examples.
TRAINED_REPORTS = (jobs.personal_data_report, jobs.secret_report)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    reports_by_name = {
        report.__name__: report for report in (*REPORTS, *TRAINED_REPORTS)
    }
    parser = argparse.ArgumentParser(prog="dockclock.llm", description=jobs.__doc__)
    parser.add_argument("report", choices=reports_by_name)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--out", required=True, help="a new folder for the result")
    parser.add_argument(
        "--examples", help="a table of annotated passages or labelled findings"
    )
    args = parser.parse_args(argv)
    report = reports_by_name[args.report]
    if report in TRAINED_REPORTS and not args.examples:
        parser.error(f"{args.report} needs --examples")

    spark = build_session(args.report)
    if report in TRAINED_REPORTS:
        docs = jobs.read_table(spark, args.data, "documents")
        result = report(docs, spark.read.parquet(args.examples))
    else:
        result = report(spark, args.data)
    result.write.parquet(args.out)


if __name__ == "__main__":
    main()
