"""Command line for the daily job, for ``spark-submit`` or ``python -m tidyframe``.

    python -m tidyframe publish --owners OWNERS.csv --licenses LICENSES.csv --base OUT [--text-keys] [--atomic] [--retries 3]
    python -m tidyframe validate --base OUT

``publish`` reads the two downloaded files (owners with inferred types, licenses
strictly), writes and validates the five datasets under ``--base`` and prints
their locations as JSON; with ``--atomic`` the run is published through the
manifest. ``validate`` checks the datasets under ``--base`` (the current run of
an atomic base, or the five folders of a plain one) and prints the summary.
Either command exits with status 1 when a check fails.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tidyframe.operators.checks import ValidationError, validation_summary
from tidyframe.plans import snapshot
from tidyframe.sources.csv import read_csv_inferred, read_csv_strict


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidyframe")
    commands = parser.add_subparsers(dest="command", required=True)
    publish = commands.add_parser("publish", help="write and validate the five datasets")
    publish.add_argument("--owners", required=True, help="owners CSV file or folder")
    publish.add_argument("--licenses", required=True, help="licenses CSV file or folder")
    publish.add_argument("--base", required=True, help="where the datasets go")
    publish.add_argument("--text-keys", action="store_true", help="read the owners strictly, every column as text")
    publish.add_argument("--atomic", action="store_true", help="publish through the manifest")
    publish.add_argument("--retries", type=int, default=0, help="reruns after a failure, one minute apart")
    validate = commands.add_parser("validate", help="check the datasets under a base location")
    validate.add_argument("--base", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("tidyframe").getOrCreate()
    if args.command == "publish":
        owners = (read_csv_strict if args.text_keys else read_csv_inferred)(spark, args.owners)
        licenses = read_csv_strict(spark, args.licenses)
        publish = snapshot.publish_snapshot_atomic if args.atomic else snapshot.publish_snapshot
        try:
            paths = snapshot.with_retries(lambda: publish(spark, owners, licenses, args.base), retries=args.retries)
        except ValidationError as error:
            print(str(error), file=sys.stderr)
            return 1
        print(json.dumps(paths, indent=2))
        return 0
    paths = snapshot.current_snapshot(spark, args.base) or snapshot.locations(args.base)
    summary = validation_summary(snapshot.validate_snapshot(spark, paths))
    print(json.dumps(summary, indent=2, default=str))
    return 0 if summary["validated"] else 1


if __name__ == "__main__":
    sys.exit(main())
