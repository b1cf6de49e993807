"""Command-line interface.

Exit codes: 0 success, 1 partial success (some courses or records were not processed), 2 validation
failed before any write, 3 a sync found no active courses.
"""

import logging
from collections.abc import Sequence

from peerlake.cli.arguments import build_parser
from peerlake.errors import PreflightError
from peerlake.session import build_session
from peerlake.workspace import clean_up

log = logging.getLogger("peerlake")


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(args.log_level)
    spark = build_session()
    try:
        try:
            return args.run(spark, args) or 0
        finally:
            clean_up(spark)
    except PreflightError as error:
        log.error("%s", error)
        return 2
