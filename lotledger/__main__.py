"""CLI entry point. Run with `python -m lotledger`, or pass this file to spark-submit."""

import sys

from lotledger.cli import main

sys.exit(main())
