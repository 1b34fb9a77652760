"""Entry point for `python -m txnwatch` and `spark-submit`."""

import sys

from txnwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
