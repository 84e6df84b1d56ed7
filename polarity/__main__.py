"""Run the command line: ``python -m polarity``."""

import sys

from polarity.cli import main

sys.exit(main())
