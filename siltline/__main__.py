"""Entry point for `python -m siltline` and `spark-submit`."""

import sys

from siltline.cli import main

if __name__ == "__main__":
    sys.exit(main())
