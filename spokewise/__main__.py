"""CLI entry point. Run with `python -m spokewise`, or pass this file to `spark-submit`."""

import sys

from spokewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
