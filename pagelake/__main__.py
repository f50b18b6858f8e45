"""CLI entry point. Run `python -m pagelake`, or pass this file to `spark-submit`."""

import sys

from pagelake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
