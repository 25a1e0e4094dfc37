"""Export one state's accounts from the catalog to ``<base>/<state>`` as Parquet.

Usage::

    spark-submit tillroll/jobs/accounts_by_state.py STATE --base PATH [--table shop.accounts]

Without a state the job prints its usage and exits with status 1. A state
that is empty or not one plain path segment is rejected before any work.
Only ``<base>/<state>`` is replaced; other states' folders are left as they are.
"""

from __future__ import annotations

import argparse
import sys

USAGE = "usage: accounts_by_state.py STATE --base PATH [--table shop.accounts]"


def parse_args(argv: list[str]) -> argparse.Namespace | None:
    parser = argparse.ArgumentParser(prog="accounts_by_state.py", add_help=True)
    parser.add_argument("state", nargs="?")
    parser.add_argument("--base", required=False)
    parser.add_argument("--table", default="shop.accounts")
    args = parser.parse_args(argv)
    if args.state is None or args.base is None:
        return None
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args is None:
        print(USAGE, file=sys.stderr)
        return 1
    from tillroll.plans.accounts import BadStateError, check_state, export_accounts_in_state
    try:
        check_state(args.state)
    except BadStateError as err:
        print(f"{err}\n{USAGE}", file=sys.stderr)
        return 1
    from tillroll.session import build_session
    spark = build_session("accounts-by-state")
    try:
        folder = export_accounts_in_state(spark.table(args.table), args.base, args.state)
        print(folder)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
